"""Streaming jobs: files arrive in several waves; a rerun resumes from the
checkpoint and the final result equals the batch result."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

import reference_csv as ref
from compare import norm
from gridmix.operators.revisions import latest_readings
from gridmix.plans import export_jobs
from gridmix.sinks.catalog import publish
from gridmix.streaming import readings_stream
from gridmix.streaming.csv_stream import quarantined_lines, stream_csv_exports_to_long
from gridmix.streaming.refresh import SNAPSHOT_KEY, published_snapshot, refresh_latest
from lines import GOLDEN


def rows(df):
    return Counter(norm(r) for r in df.collect())


def scratch():
    return tempfile.mkdtemp(prefix="gridmix-stream-")


def snapshot_ids(spark, tables, table="readings"):
    return [r[0] for r in spark.read.parquet(f"{tables}/{table}.parquet")
            .select("snapshot_id").distinct().orderBy("snapshot_id").collect()]


def write_part(spark, tables, table, folder, sid, name):
    """Drop one download's rows into the stream folder as a single file."""
    duckdb.sql(
        f"COPY (SELECT * FROM read_parquet('{tables}/{table}.parquet') "
        f"WHERE snapshot_id = {sid}) TO '{folder}/{name}.parquet' (FORMAT parquet)"
    )


def test_readings_to_long_resumes_without_duplicates(spark, small):
    src, home = scratch(), scratch()
    ids = snapshot_ids(spark, small)
    write_part(spark, small, "readings", src, ids[0], "part-a")
    first = readings_stream.stream_readings_to_long(
        spark, src, f"{home}/out", f"{home}/ck", source_glob="*.parquet"
    )
    n_first = first.count()
    for i, sid in enumerate(ids[1:]):
        write_part(spark, small, "readings", src, sid, f"part-{i}-b")
    final = readings_stream.stream_readings_to_long(
        spark, src, f"{home}/out", f"{home}/ck", source_glob="*.parquet"
    )
    readings = spark.read.parquet(f"{small}/readings.parquet")
    expected = export_jobs.wide_to_long(
        readings, ids=("snapshot_id", "row_no", "date_heure", "region")
    )
    assert 0 < n_first < final.count()
    assert rows(final) == rows(expected)


def test_upsert_latest_with_late_older_download(spark, small):
    src, home = scratch(), scratch()
    ids = snapshot_ids(spark, small)
    # Newest files first, so older downloads arrive late.
    for arrival, sid in enumerate(reversed(ids)):
        write_part(spark, small, "readings", src, sid, f"part-{arrival}")
        current = readings_stream.stream_upsert_latest(
            spark, src, small, home, "*.parquet", "snapshots.parquet")
    readings = spark.read.parquet(f"{small}/readings.parquet")
    manifest = spark.read.parquet(f"{small}/snapshots.parquet")
    assert rows(current) == rows(latest_readings(readings, manifest))


def test_upsert_waits_for_a_late_manifest_record(spark, small):
    src, home, manifests = scratch(), scratch(), scratch()
    manifest = spark.read.parquet(f"{small}/snapshots.parquet")
    ids = [r.snapshot_id for r in manifest.where("status = 'complete' and file_format = 'parquet'")
           .select("snapshot_id").distinct().collect()]
    first, rest = ids[0], ids[1:]
    manifest_file(spark, manifests, "m1", [record(spark, small, s) for s in rest])
    for i, sid in enumerate(ids):
        write_part(spark, small, "readings", src, sid, f"part-{i}")
    early = readings_stream.stream_upsert_latest(spark, src, manifests, home, "*.parquet")
    assert early.where(F.col("snapshot_id") == first).count() == 0
    # The record of the first download arrives after its readings.
    manifest_file(spark, manifests, "m2", [record(spark, small, first)])
    final = readings_stream.stream_upsert_latest(spark, src, manifests, home, "*.parquet")
    readings = spark.read.parquet(f"{small}/readings.parquet")
    assert rows(final) == rows(latest_readings(readings, manifest))


def test_csv_exports_stream_in_waves(spark, odd):
    src, home = scratch(), scratch()
    ids = snapshot_ids(spark, odd, "export_lines")
    half = len(ids) // 2
    for i, sid in enumerate(ids[:half]):
        write_part(spark, odd, "export_lines", src, sid, f"a{i}")
    stream_csv_exports_to_long(spark, src, home, "*.parquet")
    for i, sid in enumerate(ids[half:]):
        write_part(spark, odd, "export_lines", src, sid, f"b{i}")
    final = stream_csv_exports_to_long(spark, src, home, "*.parquet")
    assert rows(final) == Counter(norm(r) for r in ref.lenient_long(odd))
    faults = spark.read.parquet(f"{home}/header_faults")
    assert faults.where("ok").count() == 0
    refused = export_jobs.csv_exports_to_long(spark.read.parquet(f"{odd}/export_lines.parquet")).quarantine
    assert refused.count() > 0 and rows(quarantined_lines(spark, home)) == rows(refused)


def manifest_file(spark, folder, name, records):
    staging = scratch()
    df = spark.createDataFrame(
        records,
        "snapshot_id bigint, published_at timestamp, data_year int, time_zone string, "
        "file_format string, status string, source_url string",
    )
    df.coalesce(1).write.parquet(f"{staging}/{name}")
    duckdb.sql(
        f"COPY (SELECT * FROM read_parquet('{staging}/{name}/*.parquet')) "
        f"TO '{folder}/{name}.parquet' (FORMAT parquet)"
    )


def record(spark, tables, sid, status="complete"):
    r = (spark.read.parquet(f"{tables}/snapshots.parquet")
         .where(F.col("snapshot_id") == sid).first())
    return (r.snapshot_id, r.published_at, r.data_year, r.time_zone, r.file_format, status,
            r.source_url)


def test_refresh_follows_newest_complete_and_never_rolls_back(spark, small):
    table = "refresh_test.production_mix"
    from gridmix.config import ExportConfig
    config = ExportConfig(table=table)
    snaps = spark.read.parquet(f"{small}/snapshots.parquet").dropDuplicates(["snapshot_id"])
    ordered = [r.snapshot_id for r in snaps.where("status = 'complete'")
               .orderBy("published_at", "snapshot_id").collect()]
    partial = [r.snapshot_id for r in snaps.where("status != 'complete'").collect()]
    folder, ck = scratch(), scratch()

    manifest_file(spark, folder, "m1", [record(spark, small, ordered[0])] * 2)
    refresh_latest(spark, folder, small, ck, config=config)
    assert published_snapshot(spark, table)[1] == ordered[0]

    later = [record(spark, small, s) for s in ordered[1:]] + [
        record(spark, small, s, "partial") for s in partial]
    manifest_file(spark, folder, "m2", later)
    out = refresh_latest(spark, folder, small, ck, config=config)
    newest = ordered[-1]
    assert published_snapshot(spark, table)[1] == newest
    fmt = snaps.where(F.col("snapshot_id") == newest).first().file_format
    if fmt == "parquet":
        expected = export_jobs.parquet_rows_to_long(export_jobs.readings_of(spark, small, newest))
    else:
        expected = export_jobs.csv_lines_to_long(
            spark, export_jobs.export_lines_of(spark, small, newest))[0]
    assert rows(out) == rows(expected)

    # An older record arriving late changes nothing.
    manifest_file(spark, folder, "m3", [record(spark, small, ordered[0])])
    refresh_latest(spark, folder, small, ck, config=config)
    assert published_snapshot(spark, table)[1] == newest

    # Records of published downloads leave the manifest: what is left of it is older.
    archived = scratch()
    manifest_file(spark, archived, "m1", [record(spark, small, ordered[-1])])
    refresh_latest(spark, archived, small, scratch(), config=config)
    os.replace(f"{archived}/m1.parquet", f"{scratch()}/m1.parquet")
    manifest_file(spark, archived, "m4", [record(spark, small, ordered[0])])
    refresh_latest(spark, archived, small, scratch(), config=config)
    assert published_snapshot(spark, table)[1] == newest

    # Another job replaced the table: the next run restores the newest download.
    publish(spark.read.parquet(f"{small}/mix_store.parquet"), table)
    restored = refresh_latest(spark, folder, small, ck, config=config)
    assert published_snapshot(spark, table)[1] == newest
    assert rows(restored) == rows(expected)


def test_refresh_ignores_an_old_record_after_another_job_published(spark, small):
    from gridmix.config import ExportConfig
    config = ExportConfig(table="refresh_other.production_mix")
    ordered = [r.snapshot_id for r in spark.read.parquet(f"{small}/snapshots.parquet")
               .dropDuplicates(["snapshot_id"]).where("status = 'complete'")
               .orderBy("published_at", "snapshot_id").collect()]
    folder, ck = scratch(), scratch()
    manifest_file(spark, folder, "m1", [record(spark, small, ordered[-1])])
    refresh_latest(spark, folder, small, ck, config=config)
    publish(spark.read.parquet(f"{small}/mix_store.parquet"), config.table)
    manifest_file(spark, folder, "m2", [record(spark, small, ordered[0])])
    refresh_latest(spark, folder, small, ck, config=config)
    assert published_snapshot(spark, config.table)[1] == ordered[-1]


def test_refresh_goes_on_with_a_good_download_after_a_broken_one(spark):
    import datetime as dt
    from gridmix.config import ExportConfig
    config = ExportConfig(table="refresh_mended.production_mix")
    tables, folder, ck = scratch(), scratch(), scratch()
    # Made-up downloads; the header of the first lacks the pumping column.
    lines = [(98, i, x) for i, x in enumerate([GOLDEN[0].replace(";Pompage (MW)", ""), GOLDEN[1]])]
    lines += [(99, i, x) for i, x in enumerate(GOLDEN)]
    spark.createDataFrame(lines, "snapshot_id bigint, line_no bigint, line string").write.parquet(
        f"{tables}/export_lines.parquet")
    at = dt.datetime(2030, 1, 1)
    manifest_file(spark, folder, "m1", [(98, at, 2024, "Europe/Berlin", "csv", "complete", "x")])
    with pytest.raises(Exception):
        refresh_latest(spark, folder, tables, ck, config=config)
    manifest_file(spark, folder, "m2", [
        (99, at + dt.timedelta(days=1), 2024, "Europe/Berlin", "csv", "complete", "x")])
    assert refresh_latest(spark, folder, tables, ck, config=config).count() > 0
    assert published_snapshot(spark, config.table)[1] == 99


def test_refresh_failure_keeps_previous_table(spark, small):
    table = "refresh_fail.production_mix"
    from gridmix.config import ExportConfig
    config = ExportConfig(table=table)
    tables = scratch()
    # A made-up download whose header lacks the pumping column.
    bad_lines = [GOLDEN[0].replace(";Pompage (MW)", ""), GOLDEN[1]]
    spark.createDataFrame(
        [(99, i, line) for i, line in enumerate(bad_lines)],
        "snapshot_id bigint, line_no bigint, line string",
    ).write.parquet(f"{tables}/export_lines.parquet")
    spark.read.parquet(f"{small}/readings.parquet").write.parquet(f"{tables}/readings.parquet")
    publish(spark.read.parquet(f"{small}/mix_store.parquet"), table)
    before = rows(spark.table(table))
    folder, ck = scratch(), scratch()
    import datetime as dt
    manifest_file(spark, folder, "m1", [
        (99, dt.datetime(2030, 1, 1), 2024, "Europe/Berlin", "csv", "complete", "x")])
    with pytest.raises(Exception):
        refresh_latest(spark, folder, tables, ck, config=config)
    assert rows(spark.table(table)) == before
    assert SNAPSHOT_KEY not in dict(spark.sql(f"SHOW TBLPROPERTIES {table}").collect())


def test_upsert_replay_of_a_staged_batch_is_harmless(spark, small):
    home = scratch()
    manifest = spark.read.parquet(f"{small}/snapshots.parquet")
    readings = spark.read.parquet(f"{small}/readings.parquet")
    readings_stream.upsert_batch(readings, 0, manifest, home)
    first = rows(spark.read.parquet(f"{home}/table"))
    # A crash after staging replays the batch: the staged merge is swapped in again.
    readings_stream.upsert_batch(readings, 0, manifest, home)
    assert rows(spark.read.parquet(f"{home}/table")) == first
    expected = latest_readings(readings, manifest)
    got = spark.read.parquet(f"{home}/table").select(*expected.columns)
    assert rows(got) == rows(expected)


def test_stream_jobs_read_tables_stored_as_folders(spark, small):
    from gridmix.streaming.csv_stream import stream_csv_exports_to_long_from_tables
    from gridmix.streaming.refresh import refresh_latest_from_tables

    folders = scratch()
    for t in ("snapshots", "readings", "export_lines"):
        spark.read.parquet(f"{small}/{t}.parquet").repartition(3).write.parquet(
            f"{folders}/{t}.parquet")
    for job in (readings_stream.stream_readings_to_long_from_tables,
                readings_stream.stream_upsert_latest_from_tables,
                stream_csv_exports_to_long_from_tables,
                refresh_latest_from_tables):
        assert rows(job(spark, folders)) == rows(job(spark, small)), job.__name__


def test_refresh_publishes_an_empty_complete_download_as_an_empty_table(spark, small):
    import datetime as dt

    from gridmix.config import ExportConfig

    table = "refresh_empty.production_mix"
    folder, ck = scratch(), scratch()
    # A made-up complete download that has no rows.
    manifest_file(spark, folder, "m1", [
        (42, dt.datetime(2031, 1, 1), 2024, "Europe/Berlin", "parquet", "complete", "x")])
    out = refresh_latest(spark, folder, small, ck, config=ExportConfig(table=table))
    assert out.count() == 0
    assert out.columns == ["date_heure", "region", "filiere", "consommation"]
    assert published_snapshot(spark, table)[1] == 42
