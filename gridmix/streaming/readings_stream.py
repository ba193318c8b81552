"""Streaming jobs over arriving parquet export files.

``stream_readings_to_long`` appends long rows through the file sink, whose
commit log gives each input row exactly once across restarts.

``stream_upsert_latest`` maintains the current-revision wide table. The table
is partitioned by 30-day periods of the reading instant; a micro-batch
rewrites only the periods it touches. The merged periods are first staged
under the batch id, then swapped in with a dynamic partition overwrite, so a
crash at any point is repaired by replaying the batch: a staged batch is
swapped again, an unstaged one is merged again. The merge keeps the newest
revision per key, which makes a replay harmless and lets an older download
that arrives late lose to the newer revision already stored. Readings whose
download has no manifest record yet wait until it arrives.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.config import PARQUET_MEASURES, REGION, TIME, ExportConfig
from gridmix.operators.reshape import to_long
from gridmix.operators.revisions import complete_snapshots, newest_per_key, revision_order
from gridmix.operators.filters import filter_year
from gridmix.session import join_small
from gridmix.streaming.common import (
    MANIFEST_SCHEMA,
    READINGS_SCHEMA,
    file_stream,
    run_to_completion,
    stream_home,
    table_source,
)

LONG_IDS = ("snapshot_id", "row_no", TIME, REGION)
LONG_STREAM_SCHEMA = (
    "snapshot_id bigint, row_no bigint, date_heure timestamp, region string, "
    "filiere string, consommation double"
)
CURRENT_COLUMNS = (REGION, TIME, "snapshot_id", "row_no", *PARQUET_MEASURES)
CURRENT_SCHEMA = (
    "region string, date_heure timestamp, snapshot_id bigint, row_no bigint, "
    + ", ".join(f"{m} double" for m in PARQUET_MEASURES)
)
STORED_SCHEMA = CURRENT_SCHEMA + ", published_at timestamp, period bigint"
# Partition of the current table: 30-day periods of epoch time, so the layout
# does not depend on the session time zone.
PERIOD = "period"
PERIOD_SECONDS = 30 * 86_400


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:  # the sink has written nothing yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def stream_readings_to_long(
    spark: SparkSession,
    source_folder: str,
    output: str,
    checkpoint: str,
    source_glob: str | None = None,
    config: ExportConfig = ExportConfig(),
) -> DataFrame:
    """Append long rows of the year for every arriving reading, then stop.

    Nothing is merged across downloads; ``snapshot_id`` and ``row_no`` name
    the source row.
    """
    rows = file_stream(spark, source_folder, READINGS_SCHEMA, source_glob)
    long = to_long(
        filter_year(rows, TIME, config.year, config.zone),
        LONG_IDS, PARQUET_MEASURES, config.sectors,
    )
    writer = long.writeStream.format("parquet").option("path", output).outputMode("append")
    run_to_completion(writer, checkpoint)
    return _read_or_empty(spark, output, LONG_STREAM_SCHEMA)


def stream_readings_to_long_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    home = stream_home(spark, "stream_readings_to_long", tables_dir)
    folder, glob = table_source(spark, tables_dir, "readings")
    return stream_readings_to_long(spark, folder, f"{home}/long", f"{home}/checkpoint", glob)


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (resolving a path lists it, no job runs)."""
    try:
        spark.read.format("binaryFile").load(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return False
        raise
    return True


def upsert_batch(
    batch: DataFrame, batch_id: int, manifest: DataFrame, home: str
) -> None:
    """Merge one micro-batch of readings into the period-partitioned table.

    ``manifest`` holds every download record seen so far. Rows of a download
    with no record yet are parked and retried with the next batch; rows of
    partial or failed downloads are dropped. The parked rows of each batch are
    written under its id, so a replayed batch reads the same parked rows.
    """
    spark = batch.sparkSession
    table_path = f"{home}/table"
    staged = f"{home}/staging/batch={batch_id}"
    if _exists(spark, f"{staged}/_SUCCESS"):
        _swap_in(spark, staged, table_path)
        return
    rows = batch.where(F.col(REGION).isNotNull() & F.col(TIME).isNotNull()).select(
        *CURRENT_COLUMNS
    )
    parked = f"{home}/parked/batch={batch_id - 1}"
    if batch_id > 0 and _exists(spark, parked):
        rows = rows.unionByName(spark.read.schema(CURRENT_SCHEMA).parquet(parked))
    known = manifest.select("snapshot_id").distinct()
    join_small(rows, known, "snapshot_id", "left_anti").write.mode("overwrite").parquet(
        f"{home}/parked/batch={batch_id}"
    )
    merge_rows(rows, manifest, staged, table_path)


def merge_rows(rows: DataFrame, manifest: DataFrame, staged: str, table_path: str) -> None:
    """Merge the rows of complete downloads into the table by way of ``staged``."""
    spark = rows.sparkSession
    complete = complete_snapshots(manifest).select("snapshot_id", "published_at")
    tagged = join_small(rows, complete, "snapshot_id")
    with_period = tagged.withColumn(
        PERIOD, F.floor(F.unix_seconds(F.col(TIME)) / PERIOD_SECONDS).cast("long")
    )
    periods = [r[PERIOD] for r in with_period.select(PERIOD).distinct().collect()]
    if not periods:
        return
    if _exists(spark, table_path):
        stored = spark.read.schema(STORED_SCHEMA).parquet(table_path)
        stored = stored.where(F.col(PERIOD).isin(periods))
        candidates = with_period.unionByName(stored)
    else:
        candidates = with_period
    merged = newest_per_key(candidates, [REGION, TIME], revision_order())
    merged.write.mode("overwrite").parquet(staged)
    _swap_in(spark, staged, table_path)


def merge_parked(spark: SparkSession, manifest: DataFrame, home: str) -> None:
    """Merge rows that the last batch parked and whose record has arrived since.

    They stay parked for the next batch, where merging them again changes
    nothing.
    """
    commits = f"{home}/checkpoint/commits"
    if not _exists(spark, commits):
        return
    files = spark.read.format("binaryFile").option("pathGlobFilter", "[0-9]*").load(commits)
    last = files.select(F.max(F.element_at(F.split("path", "/"), -1).cast("long"))).first()[0]
    parked = f"{home}/parked/batch={last}"
    if last is None or not _exists(spark, parked):
        return
    rows = spark.read.schema(CURRENT_SCHEMA).parquet(parked)
    merge_rows(rows, manifest, f"{home}/staging/parked-{uuid.uuid4().hex[:12]}", f"{home}/table")


def _swap_in(spark: SparkSession, staged: str, table_path: str) -> None:
    """Replace the periods present in ``staged`` with its rows."""
    (
        spark.read.parquet(staged)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PERIOD)
        .parquet(table_path)
    )


def stream_upsert_latest(
    spark: SparkSession,
    source_folder: str,
    manifest_folder: str,
    home: str,
    source_glob: str | None = None,
    manifest_glob: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert arriving readings into the current-revision table, then stop.

    The manifest in ``manifest_folder`` gives each download's
    ``published_at`` and status and is read afresh for every batch; only
    complete downloads count. Returns the table with the columns of the
    current wide table.
    """

    def manifest(session: SparkSession) -> DataFrame:
        reader = session.read.schema(MANIFEST_SCHEMA)
        if manifest_glob:
            reader = reader.option("pathGlobFilter", manifest_glob)
        return reader.parquet(manifest_folder)

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, batch_id, manifest(batch.sparkSession), home)

    rows = file_stream(spark, source_folder, READINGS_SCHEMA, source_glob, files_per_batch)
    run_to_completion(rows.writeStream.foreachBatch(handle), f"{home}/checkpoint")
    merge_parked(spark, manifest(spark), home)
    table = _read_or_empty(spark, f"{home}/table", STORED_SCHEMA)
    return table.select(*CURRENT_COLUMNS)


def stream_upsert_latest_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    home = stream_home(spark, "stream_upsert_latest", tables_dir)
    folder, glob = table_source(spark, tables_dir, "readings")
    manifest_folder, manifest_glob = table_source(spark, tables_dir, "snapshots")
    return stream_upsert_latest(spark, folder, manifest_folder, home, glob, manifest_glob)
