"""Relational database tables through Spark's JDBC data source.

The caller supplies the URL and credentials. Writes replace the table's
content with multi-row batches; reads split the table into parallel ranges of
a column.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from gridmix.config import INSERT_BATCH, LONG_COLUMNS, TIME


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    batch_size: int = INSERT_BATCH,
    num_partitions: int | None = None,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Replace the rows of ``table`` with ``df`` (no index column is written).

    Each task inserts its rows in batches of ``batch_size``; ``num_partitions``
    caps the number of concurrent connections. ``truncate`` keeps the table
    definition when the database allows it, so a rerun leaves the same rows.
    Commits are per task, so a failed write can leave some tasks' rows; load
    into a staging table and swap it with database DDL when readers must never
    see that.
    """
    options = {
        "url": url,
        "dbtable": table,
        "batchsize": str(batch_size),
        "truncate": "true",
        **(properties or {}),
    }
    if num_partitions:
        options["numPartitions"] = str(num_partitions)
    df.write.format("jdbc").options(**options).mode("overwrite").save()


def read_table_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    column: str = TIME,
    lower: str | None = None,
    upper: str | None = None,
    num_partitions: int = 8,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table in ``num_partitions`` parallel ranges of ``column``.

    The bounds only shape the ranges: the first range also takes values below
    ``lower`` and nulls, the last one values above ``upper``, so every row is
    returned exactly once whatever the bounds.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if lower is not None and upper is not None and num_partitions > 1:
        reader = (
            reader.option("partitionColumn", column)
            .option("lowerBound", lower)
            .option("upperBound", upper)
            .option("numPartitions", str(num_partitions))
        )
    df = reader.load()
    cols = {c.lower(): c for c in df.columns}
    if all(c in cols for c in LONG_COLUMNS):
        return df.select(*[df[cols[c]].alias(c) for c in LONG_COLUMNS])
    return df
