"""Keep the published long table on the newest complete download.

Download records stream in from the manifest. Each micro-batch is a signal to
look at the whole manifest: its newest complete download (latest
``published_at``, ties to the larger id) is published if it is newer than the
one published already. So a late, older record never rolls the table back, also
after another job replaced it or records were archived, and once a newer
download has arrived, a broken one no longer stands in the way of a restart. The
published snapshot and the manifest it came from are recorded on the published
view in the same catalog operation that swaps it; downloads of another manifest
are not compared with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.config import LONG_SCHEMA, ExportConfig
from gridmix.operators.revisions import complete_snapshots
from gridmix.plans.export_jobs import (
    csv_lines_to_long,
    export_lines_of,
    parquet_rows_to_long,
    publish_long,
    readings_of,
)
from gridmix.sinks.catalog import published_properties
from gridmix.sources.store import read_store
from gridmix.streaming.common import (
    MANIFEST_SCHEMA,
    file_stream,
    run_to_completion,
    stream_home,
    table_source,
)

SNAPSHOT_KEY = "gridmix.snapshot_id"
PUBLISHED_AT_KEY = "gridmix.published_at_micros"
MANIFEST_KEY = "gridmix.manifest"


def published_snapshot(spark: SparkSession, table: str, manifest: str | None = None) -> tuple[int, int] | None:
    """(published_at micros, snapshot id) of the published download, if any.

    With ``manifest``, only a download that came from there counts.
    """
    props = published_properties(spark, table)
    if SNAPSHOT_KEY not in props or (manifest is not None and props.get(MANIFEST_KEY) != manifest):
        return None
    return int(props[PUBLISHED_AT_KEY]), int(props[SNAPSHOT_KEY])


def newest_complete(manifest: DataFrame) -> tuple[int, int, str] | None:
    """Newest complete record of a manifest: (micros, id, format)."""
    row = (
        complete_snapshots(manifest)
        .select(
            F.unix_micros("published_at").alias("micros"), "snapshot_id", "file_format"
        )
        .orderBy(F.col("micros").desc(), F.col("snapshot_id").desc())
        .first()
    )
    if row is None:
        return None
    return int(row["micros"]), int(row["snapshot_id"]), row["file_format"]


def download_to_long(
    spark: SparkSession, tables_dir: str, snapshot_id: int, file_format: str,
    config: ExportConfig,
) -> DataFrame:
    if file_format == "csv":
        long, _ = csv_lines_to_long(spark, export_lines_of(spark, tables_dir, snapshot_id), config)
        return long
    if file_format == "parquet":
        return parquet_rows_to_long(readings_of(spark, tables_dir, snapshot_id), config)
    raise ValueError(f"unknown export format {file_format!r}")


def refresh_latest(
    spark: SparkSession,
    manifest_folder: str,
    tables_dir: str,
    checkpoint: str,
    manifest_glob: str | None = None,
    config: ExportConfig = ExportConfig(),
) -> DataFrame:
    """Process all pending manifest records, then stop; returns the table.

    ``tables_dir`` holds the downloads' content (``export_lines`` and
    ``readings``). A download that fails validation fails the run and leaves
    the previously published table in place.
    """
    table = config.table
    manifest = f"{manifest_folder.rstrip('/')}/{manifest_glob or ''}"

    def publish_newest(session: SparkSession) -> None:
        reader = session.read.schema(MANIFEST_SCHEMA)
        if manifest_glob:
            reader = reader.option("pathGlobFilter", manifest_glob)
        newest = newest_complete(reader.parquet(manifest_folder))
        known = published_snapshot(session, table, manifest)
        if newest is None or (known is not None and newest[:2] <= known):
            return
        micros, sid, fmt = newest
        long = download_to_long(session, tables_dir, sid, fmt, config)
        publish_long(long, config, {
            SNAPSHOT_KEY: str(sid), PUBLISHED_AT_KEY: str(micros), MANIFEST_KEY: manifest})

    records = file_stream(spark, manifest_folder, MANIFEST_SCHEMA, manifest_glob)
    handled = records.writeStream.foreachBatch(lambda batch, _: publish_newest(batch.sparkSession))
    run_to_completion(handled, checkpoint)
    publish_newest(spark)  # another job may have replaced the table since the last record
    if not spark.catalog.tableExists(table):
        return spark.createDataFrame([], LONG_SCHEMA)
    return read_store(spark, table)


def refresh_latest_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The refresh over a folder of tables whose manifest is snapshots.parquet."""
    home = stream_home(spark, "refresh_latest", tables_dir)
    folder, glob = table_source(spark, tables_dir, "snapshots")
    return refresh_latest(spark, folder, tables_dir, f"{home}/checkpoint", manifest_glob=glob)
