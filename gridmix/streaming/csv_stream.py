"""Streaming CSV downloads into long rows.

Each arriving file holds whole downloads, header line included, so every
micro-batch matches its data lines to the headers it carries. Each line is
parsed once: the long rows and the quarantined overlong lines are stored in
one table and told apart by ``reason``. A second table lists the downloads
whose header cannot be loaded. Both are written under the batch id and replace
anything a crashed attempt of the same batch left, so a restart yields each
row exactly once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from gridmix.config import LONG_COLUMNS, ExportConfig
from gridmix.plans.export_jobs import csv_exports_to_long, long_or_refused
from gridmix.streaming.common import (
    LINES_SCHEMA,
    file_stream,
    run_to_completion,
    stream_home,
    table_source,
)

ROWS_SCHEMA = (
    "snapshot_id bigint, line_no bigint, date_heure timestamp, region string, "
    "filiere string, consommation double, reason string, line string"
)


def _stored_rows(spark: SparkSession, home: str) -> DataFrame:
    try:
        return spark.read.schema(ROWS_SCHEMA).parquet(f"{home}/rows")
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":  # no batch has written yet
            return spark.createDataFrame([], ROWS_SCHEMA)
        raise


def quarantined_lines(spark: SparkSession, home: str) -> DataFrame:
    """The overlong lines that the stream at ``home`` has met so far."""
    refused = _stored_rows(spark, home).where("reason is not null")
    return refused.select("snapshot_id", "line_no", "reason", "line")


def stream_csv_exports_to_long(
    spark: SparkSession,
    source_folder: str,
    home: str,
    source_glob: str | None = None,
    config: ExportConfig = ExportConfig(),
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process all arriving CSV download files, then stop; returns the long rows.

    Outputs live under ``home``: ``rows`` and ``header_faults``, each
    partitioned by micro-batch id; ``quarantined_lines`` reads the lines that
    were refused.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        # The lines are read twice, for the headers and for the rows.
        batch.persist()
        try:
            out = csv_exports_to_long(batch, config)
            rows = long_or_refused(out.parsed, config)
            for name, df in (("rows", rows), ("header_faults", out.faults)):
                df.write.mode("overwrite").parquet(f"{home}/{name}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    lines = file_stream(spark, source_folder, LINES_SCHEMA, source_glob, files_per_batch)
    run_to_completion(lines.writeStream.foreachBatch(handle), f"{home}/progress")
    return _stored_rows(spark, home).where("reason is null").select("snapshot_id", "line_no", *LONG_COLUMNS)


def stream_csv_exports_to_long_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stream over a folder of tables whose lines are export_lines.parquet."""
    home = stream_home(spark, "stream_csv_exports_to_long", tables_dir)
    folder, glob = table_source(spark, tables_dir, "export_lines")
    return stream_csv_exports_to_long(spark, folder, home, glob)
