"""Publishing, the remote export source and the text rendering of exports."""

from __future__ import annotations

import tempfile
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from compare import norm
from gridmix.plans import dashboard, export_jobs, readings_jobs
from gridmix.sinks.catalog import publish
from gridmix.sources.exports import parse_single_export
from gridmix.sources.remote import read_exports
from lines import GOLDEN, export_lines


def rows(df):
    return Counter(norm(r) for r in df.collect())


def test_publish_replaces_and_keeps_column_order(spark, small):
    table = "publish_test.production_mix"
    store = spark.read.parquet(f"{small}/mix_store.parquet")
    publish(store, table, ("region",))
    publish(store.where("filiere = 'eolien_mw'"), table, ("region",))
    out = spark.table(table)
    assert out.columns == store.columns
    assert rows(out) == rows(store.where("filiere = 'eolien_mw'"))
    publish(store.where("filiere = 'eolien_mw'"), table, ("region",))
    assert rows(spark.table(table)) == rows(store.where("filiere = 'eolien_mw'"))


def test_failed_write_leaves_previous_table(spark, small):
    table = "publish_fail.production_mix"
    store = spark.read.parquet(f"{small}/mix_store.parquet")
    publish(store, table)
    broken = store.withColumn(
        "consommation",
        F.when(F.col("filiere") == "hydraulique_mw", F.raise_error(F.lit("made-up failure")))
        .otherwise(F.col("consommation")),
    )
    with pytest.raises(Exception, match="made-up failure"):
        publish(broken, table)
    assert rows(spark.table(table)) == rows(store)


def test_superseded_versions_are_dropped(spark, small):
    table = "publish_versions.production_mix"
    store = spark.read.parquet(f"{small}/mix_store.parquet").limit(10)
    for _ in range(4):
        publish(store, table)
    versions = [t.name for t in spark.catalog.listTables("publish_versions")
                if "__v" in t.name]
    assert len(versions) == 2


def test_remote_source_reads_each_url_as_one_slice(spark):
    folder = Path(tempfile.mkdtemp(prefix="gridmix-remote-"))
    a = folder / "a.csv"
    b = folder / "b.csv"
    # Made-up export files with a byte-order mark and CRLF line ends.
    a.write_bytes(("\ufeff" + "\r\n".join(GOLDEN) + "\r\n").encode("utf-8"))
    b.write_bytes("\n".join(GOLDEN[:3]).encode("utf-8"))
    lines = read_exports(spark, [a.as_uri(), b.as_uri()])
    assert lines.rdd.getNumPartitions() == 2
    got = lines.where(F.col("url") == a.as_uri()).orderBy("line_no").collect()
    assert [r.line for r in got] == ["\ufeff" + GOLDEN[0] + "\r"] + [g + "\r" for g in GOLDEN[1:]]
    assert lines.where(F.col("url") == b.as_uri()).count() == 3
    fetched = lines.where(F.col("url") == a.as_uri()).select(
        F.lit(1).cast("long").alias("snapshot_id"), "line_no", "line")
    long, _ = export_jobs.csv_lines_to_long(spark, fetched)
    direct, _ = export_jobs.csv_lines_to_long(spark, export_lines(spark, {1: GOLDEN}))
    assert rows(long) == rows(direct)


def test_rendered_export_reads_back_to_the_parquet_values(spark, small):
    sid = export_jobs.snapshot_or_newest(spark, small, None, "parquet")
    text = readings_jobs.render_export_csv(spark, small)
    lines = text.select(F.lit(sid).cast("long").alias("snapshot_id"), "line_no", "line")
    parsed = parse_single_export(lines).select(
        (F.col("line_no") - 1).alias("row_no"), "region", "date_heure",
        "thermique_mw", F.col("nucléaire_mw").alias("nucleaire_mw"), "eolien_mw", "solaire_mw",
        "hydraulique_mw", "pompage_mw", F.col("bioénergies_mw").alias("bioenergies_mw"))
    original = export_jobs.readings_of(spark, small, sid).select(*parsed.columns)
    assert rows(parsed) == rows(original)


def test_export_to_long_plan_has_no_shuffle_or_python(spark, small):
    sid = export_jobs.snapshot_or_newest(spark, small, None, "parquet")
    long = export_jobs.parquet_rows_to_long(export_jobs.readings_of(spark, small, sid))
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = long._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "Exchange" not in plan and "Python" not in plan
    assert f"EqualTo(snapshot_id,{sid})" in plan
    assert "GreaterThanOrEqual(date_heure,2023-12-31 23:00:00.0)" in plan
    assert "LessThan(date_heure,2024-12-31 23:00:00.0)" in plan
    assert "ReadSchema: struct<snapshot_id:bigint,region:string,date_heure:timestamp," in plan
    assert "thermique_mw" not in plan.split("ReadSchema:")[1].split(">")[0]


def test_regional_mix_reads_one_region_and_sums_repeats_before_shuffling(spark, small):
    plan = dashboard.regional_mix(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(region,Auvergne-Rhône-Alpes)" in plan
    scan_side = plan[plan.rindex("Exchange"):]
    assert "partial_sum" in scan_side


def test_published_table_keeps_empty_text_apart_from_null(spark):
    rows = [(None, "", "eolien_mw", 1.0), (None, None, "eolien_mw", 2.0), (None, "B", "eolien_mw", 3.0)]
    df = spark.createDataFrame(rows, "date_heure timestamp, region string, filiere string, consommation double")
    publish(df, "empty_text.production_mix", ("region", "date_heure"))
    found = spark.table("empty_text.production_mix").collect()
    assert sorted(map(tuple, found), key=lambda r: r[3]) == rows


def test_facet_takes_a_one_shot_iterator(spark):
    from gridmix.operators.filters import filter_facet
    df = spark.createDataFrame([("A",), (None,)], "region string")
    assert filter_facet(df, "region", iter([None])).count() == 0
    assert filter_facet(df, "region", iter(["A"])).count() == 1


def test_measures_are_written_so_that_they_read_back(spark):
    values = [0.00012345678901234567, 1.25e-19, -1.5, -3.0, 1e20, 1.2345e18, 12345678.9, 100.0, 0.0, 5e-324, -1.7e308]
    df = spark.createDataFrame([(v,) for v in values], "v double").select(readings_jobs.format_measure(F.col("v")))
    texts = [r[0] for r in df.collect()]
    assert [float(t) for t in texts] == values
    assert texts[:8] == ["0.00012345678901234567", "0.000000000000000000125", "-1.5", "-3", "1" + "0" * 20, "1234500000000000000", "12345678.9", "100"]
    assert not any("E" in t for t in texts)
