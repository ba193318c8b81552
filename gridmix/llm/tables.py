"""Reading document tables and keeping intermediate results on shared storage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.session import new_work_path, read_table

__all__ = ["distinct_documents", "frequent_keys", "join_frequent_apart", "read_table", "remove_table", "temporary_tables", "with_former_ids", "written"]

# Paths written inside an open ``temporary_tables`` block.
_TEMPORARY: ContextVar[list[str] | None] = ContextVar("temporary_tables", default=None)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared work folder and read back.

    Cuts the lineage: later jobs read files that every executor sees, so a lost
    executor costs no recomputation, and rows, once computed, never change.
    """
    spark: SparkSession = df.sparkSession
    path = new_work_path(spark, name)
    made = _TEMPORARY.get()
    if made is not None:
        made.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_table(spark: SparkSession, path: str) -> None:
    """Remove a table that this run has written to ``path``, a new work path."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove what ``written`` stores inside this block when the block ends.

    Results that are still to be read have to be saved before, by other means.
    """
    made: list[str] = []
    token = _TEMPORARY.set(made)
    try:
        yield
    finally:
        _TEMPORARY.reset(token)
        for path in made:
            remove_table(spark, path)


def frequent_keys(counts: DataFrame, keys: list[str]) -> DataFrame:
    """The keys in ``counts`` (keys and ``n``) that would make a task of a shuffle large.

    These are the keys with more than half of an average task's rows, so there
    are at most two for each shuffle partition.
    """
    parts = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return written(counts.where(F.col("n") > total // (2 * parts)).select(*keys), "frequent_keys")


def join_frequent_apart(rows: DataFrame, other: DataFrame, keys: list[str], frequent: DataFrame) -> DataFrame:
    """``rows`` joined with ``other``, which has few rows for each key.

    Rows with a ``frequent`` key stay where they are and get the other side's
    rows sent; only the rest is shuffled. So no key's rows meet in one task.
    """
    sent = other.join(F.broadcast(frequent), keys, "left_semi")  # bounded by frequent_keys
    in_place = rows.join(F.broadcast(sent), keys)
    return in_place.unionByName(rows.join(F.broadcast(frequent), keys, "left_anti").join(other, keys))


def distinct_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """``docs`` with one row for each text of each ``doc_id``, under unique ids.

    A load that ran twice repeats whole rows; they are one document. If no id
    repeats, ``docs`` is returned as it is, with None. Otherwise all rows get
    new ids in the order of the old ones, which come second (row_id, former).
    """
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs, None
    once = docs.dropDuplicates(["doc_id", "text"]).sort("doc_id", F.xxhash64("text"))
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    rows = written(once.select(F.monotonically_increasing_id().alias("row_id"), row), "distinct_documents")
    unique = rows.select(*(F.col("row_id" if c == "doc_id" else f"row.`{c}`").alias(c) for c in docs.columns))
    return unique, rows.select("row_id", F.col("row.doc_id").alias("former"))


def with_former_ids(df: DataFrame, ids: DataFrame | None, *columns: str) -> DataFrame:
    """``df`` with the ids in ``columns`` as they were before ``distinct_documents``."""
    if ids is None:
        return df
    names = df.columns
    for column in columns:
        numbered = df.select(F.col(column).alias("row_id"), F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"))
        df = numbered.join(ids, "row_id").select(*(F.col("former" if c == column else f"row.`{c}`").alias(c) for c in names))
    return df
