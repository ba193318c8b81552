"""Shards of equal row counts that keep similar documents together.

Several columns are quantised to a few levels each, a Hilbert curve through
the grid of levels gives every cell a place, and rows are sorted by it.
Neighbours on the curve are neighbours in every column, so each run of rows,
and each file written from it, covers a narrow range of all of them and
filters on any can skip files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmix.llm.tables import frequent_keys, join_frequent_apart, read_table, written

SHARDS = 16
# Levels of a column: 2 to this power.
BITS = 5
# monotonically_increasing_id() holds the partition above this bit and the row below.
ROW_BITS = 33


def hilbert_index(levels: Sequence[Column], bits: int = BITS) -> Column:
    """Place of a cell, given by its level in each dimension, on the curve.

    From the highest bit down, the lower bits of the levels are turned or
    swapped as the curve's orientation in that part of the grid asks; the
    Gray code of what results is the place.
    """
    n = len(levels)
    masks = F.array(*(F.lit(1 << b) for b in range(bits - 1, 0, -1))) if bits > 1 else F.array().cast("array<int>")

    def turn(point: Column, mask: Column) -> Column:
        low = mask - 1
        axes = [point[i] for i in range(n)]
        for i in range(n):
            swap = axes[0].bitwiseXOR(axes[i]).bitwiseAND(low)
            high = axes[i].bitwiseAND(mask) != 0
            first = F.when(high, axes[0].bitwiseXOR(low)).otherwise(axes[0].bitwiseXOR(swap))
            if i:
                axes[i] = F.when(high, axes[i]).otherwise(axes[i].bitwiseXOR(swap))
            axes[0] = first
        return F.array(*axes)

    turned = F.aggregate(masks, F.array(*(x.cast("int") for x in levels)), turn)

    def place(point: Column) -> Column:
        axes = [point[0]]
        for i in range(1, n):
            axes.append(point[i].bitwiseXOR(axes[-1]))
        flips = F.aggregate(masks, F.lit(0), lambda t, m: F.when(axes[-1].bitwiseAND(m) != 0, t.bitwiseXOR(m - 1)).otherwise(t))
        flipped = F.transform(F.array(*axes), lambda x: x.bitwiseXOR(flips))
        digits = [F.shiftright(flipped[i], b).bitwiseAND(F.lit(1)).cast("long") * (1 << (b * n + n - 1 - i)) for b in range(bits) for i in range(n)]
        return sum(digits[1:], digits[0])

    return F.transform(F.array(turned), place)[0]


def positions(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """``df`` with the place of each row, from 0 without gaps, in ``order``.

    Rows are sorted by ranges over the whole cluster; only each range's count
    is summed up in one place. ``order`` must tell all rows apart, so that
    equal leading values spread over several ranges.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    rows = written(ranged.withColumn("_id", F.monotonically_increasing_id()), name)
    part = F.shiftright("_id", ROW_BITS)
    counts = rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    row = F.col("_id").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    joined = rows.withColumn("_part", part).join(F.broadcast(starts), "_part")  # a row for each partition
    return joined.withColumn(name, row + F.col("_before")).drop("_id", "_part", "_before")


def category_levels(df: DataFrame, column: str, bits: int = BITS) -> DataFrame:
    """Each distinct value of ``column`` with its level in value order."""
    distinct = df.select(column).distinct()
    placed = positions(distinct, [F.col(column)], "_place").crossJoin(
        F.broadcast(distinct.agg(F.count("*").alias("_values")))  # one row
    )
    return placed.select(F.col(column).alias("_value"), F.floor(F.col("_place") * (1 << bits) / F.col("_values")).cast("int").alias(f"_{column}_level"))


def number_level(df: DataFrame, column: str, bits: int = BITS) -> Column:
    """Level of a number: how many of the column's quantiles lie below it."""
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    found = df.agg(F.percentile_approx(column, shares).alias("q")).first()["q"] or []
    cuts = F.array(*map(F.lit, found)) if found else F.array().cast("array<bigint>")
    return F.size(F.filter(cuts, lambda q: q < F.col(column)))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and slot of each document of ``docs`` (doc_id, text, lang, source).

    Source, language and text size are the curve's dimensions. Row counts of
    the shards differ by one at most; slots count from 0 in each. A null text
    has size 1 and the checksum of an empty one; null languages and sources
    are a value of their own. Equal texts follow each other, in the place that
    source and language of the smallest doc_id among them give, so only a
    shard's border can part them. An empty table gives no rows; other columns
    are ignored.
    """
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = written(docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"),
        (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32"),
        F.xxhash64(body).alias("text_key"),
    ), "shard_rows")
    texts = rows.groupBy("text_key").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "source", "lang")).alias("first"))
    rows = written(join_frequent_apart(
        rows.drop("source", "lang"), texts.select("text_key", "first.source", "first.lang"), ["text_key"], frequent_keys(texts, ["text_key"])
    ), "placed_texts")
    leveled = rows.withColumn("_size_level", number_level(rows, "size"))
    for column in ("source", "lang"):
        levels = category_levels(rows, column)
        leveled = leveled.join(levels, F.col(column) == F.col("_value")).drop("_value")
    curve = hilbert_index([F.col("_source_level"), F.col("_lang_level"), F.col("_size_level")])
    keyed = leveled.select("doc_id", "size", "text_crc32", "text_key", curve.alias("curve_index"))
    order = [F.col(c) for c in ("curve_index", "size", "text_key", "doc_id")]
    total = max(rows.count(), 1)
    placed = positions(keyed, order, "_place")
    shard = F.expr(f"_place * {shards} DIV {total}")
    first = F.expr(f"(shard * {total} + {shards - 1}) DIV {shards}")  # first place of the shard
    return placed.withColumn("shard", shard.cast("int")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
        (F.col("_place") - first).alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "curve_index",
    )


def curve_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents of the table in 16 shards along the curve."""
    return shard_documents(read_table(spark, tables_dir, "documents"))
