"""Publishing and reading the long table the dashboard serves, in the Spark
catalog or in a relational database reached over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridmix.config import LONG_COLUMNS, PUBLISHED_TABLE, REGION, TIME
from gridmix.session import read_table
from gridmix.sinks.catalog import publish
from gridmix.sinks.jdbc import read_table_ranges, write_table
from gridmix.sources.store import read_store


def replace_table(
    spark: SparkSession, tables_dir: str, table: str = PUBLISHED_TABLE
) -> DataFrame:
    """Publish ``mix_store`` as the long table, replacing the previous
    version atomically, and read it back."""
    rows = read_table(spark, tables_dir, "mix_store").select(*LONG_COLUMNS)
    publish(rows, table, (REGION,))
    return read_store(spark, table)


def store_table_scan(
    spark: SparkSession, tables_dir: str, table: str = PUBLISHED_TABLE
) -> DataFrame:
    """Every row and column of the published long table, as read at start."""
    rows = read_table(spark, tables_dir, "mix_store").select(*LONG_COLUMNS)
    publish(rows, table, (REGION,))
    return read_store(spark, table)


# Reference SQL (DuckDB): the published table holds exactly the input rows.
STORED_LONG_ROWS_SQL = "SELECT date_heure, region, filiere, consommation FROM mix_store"


def export_to_jdbc(
    spark: SparkSession,
    tables_dir: str,
    url: str,
    table: str = PUBLISHED_TABLE,
    snapshot_id: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """The CSV export-to-long job with a relational table as its store.

    The table's schema must exist already. The table content is replaced with
    batched inserts, and the table is read back.
    """
    from gridmix.plans.export_jobs import csv_lines_to_long, export_lines_of, snapshot_or_newest

    sid = snapshot_or_newest(spark, tables_dir, snapshot_id, "csv")
    long, _ = csv_lines_to_long(spark, export_lines_of(spark, tables_dir, sid))
    write_table(long.select(*LONG_COLUMNS), url, table, properties=properties)
    return read_table_ranges(spark, url, table, properties=properties)


def jdbc_batched_write(
    spark: SparkSession, tables_dir: str, url: str, table: str = PUBLISHED_TABLE,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Replace a relational table's content with ``mix_store`` in batches of
    100,000 rows, then read it back."""
    rows = read_table(spark, tables_dir, "mix_store").select(*LONG_COLUMNS)
    write_table(rows, url, table, properties=properties)
    return read_table_ranges(spark, url, table, properties=properties)


def jdbc_partitioned_read(
    spark: SparkSession, tables_dir: str, url: str, table: str = PUBLISHED_TABLE,
    slices: int = 8, lower: str = "2024-01-01 00:00:00", upper: str = "2025-01-01 00:00:00",
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Store ``mix_store`` in a relational table and read it back in
    ``slices`` parallel ranges of the reading instant."""
    rows = read_table(spark, tables_dir, "mix_store").select(*LONG_COLUMNS)
    write_table(rows, url, table, properties=properties)
    return read_table_ranges(spark, url, table, TIME, lower, upper, slices, properties)
