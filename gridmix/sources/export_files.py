"""CSV downloads kept as files on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmix.session import join_small, new_work_path

PLACED = "snapshot_id bigint, file string, block bigint, id bigint, line string"


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every file below ``folder``/snapshot_id=<download>/.

    Returns (snapshot_id, line_no, line) as the stored table of lines holds
    them, without a byte-order mark at the start of a file. A download may be one
    file or several that follow each other by name. Files are read in splits, so
    a large one is shared by many tasks: a line's number is its place in its split
    plus the lines of all splits before it. The lines are stored once in the
    shared work folder, which keeps numbers and lines together if a task is run
    again.
    """
    lines = spark.read.schema("value string, snapshot_id bigint").option("lineSep", "\n").text(folder)
    placed = lines.select(
        "snapshot_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"),
    )
    path = new_work_path(spark, "file_lines")
    placed.write.parquet(path)
    stored = spark.read.schema(PLACED).parquet(path)

    splits = stored.groupBy("snapshot_id", "file", "block").agg(F.count("*").alias("n"), F.min("id").alias("first"))
    before = Window.partitionBy("snapshot_id").orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).drop("n", "first")
    numbered = join_small(stored, starts, ["snapshot_id", "file", "block"])  # a row for each split
    return numbered.select("snapshot_id", (F.col("id") + F.col("start")).alias("line_no"), "line")
