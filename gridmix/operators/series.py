"""Chart-shaped results: stacked bands, per-sector series and region lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmix.config import REGION, SECTOR, SECTORS, TIME, VALUE


def sector_rank(col: str = SECTOR, order: Sequence[str] = SECTORS):
    """Position of a sector in the stacking order; unknown sectors come after."""
    rank = F.lit(len(order))
    for i, name in reversed(list(enumerate(order))):
        rank = F.when(F.col(col) == F.lit(name), F.lit(i)).otherwise(rank)
    return rank


def stack_bands(
    df: DataFrame,
    keys: Sequence[str] = (REGION,),
    x: str = TIME,
    y: str = VALUE,
    category: str = SECTOR,
    order: Sequence[str] = SECTORS,
) -> DataFrame:
    """Stacked-area bands per instant.

    Repeated (keys, x, category) rows are first summed (non-null values; null
    if all are null). Within each (keys, x) the categories stack in ``order``,
    then any other category by name; ``stack_lower`` is the sum of the earlier
    bands and ``stack_upper`` adds the band's own value, nulls counting as 0.
    A null ``x`` forms its own instant.

    Repeats are summed with a partial aggregate before the first shuffle, so
    a point copied many times is collapsed on the map side instead of landing
    on one task; the stacking window then shuffles the summed rows on
    (keys, x). Both shuffles key on the instant as well as the region, which
    keeps a large region spread across many tasks.
    """
    keys = list(keys)
    instant = keys + [x]
    summed = df.groupBy(*instant, category).agg(F.sum(y).alias(y))
    w = Window.partitionBy(*instant).orderBy(sector_rank(category, order), F.col(category))
    own = F.coalesce(F.col(y), F.lit(0.0))
    lower = F.coalesce(
        F.sum(own).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )
    return (
        summed.withColumn("stack_lower", lower)
        .withColumn("stack_upper", F.col("stack_lower") + own)
        .select(*instant, category, y, "stack_lower", "stack_upper")
    )


def collect_series(
    df: DataFrame,
    keys: Sequence[str] = (SECTOR,),
    x: str = TIME,
    y: str = VALUE,
    points: str = "points",
    chunk_seconds: int | None = None,
) -> DataFrame:
    """One row per ``keys`` with the (x, y) points of that series, repeated and
    null points kept, ordered by x (null first) and then y (null first).

    The published table holds one calendar year at quarter-hour resolution, so
    a series has at most one point per quarter-hour of the year (plus repeats):
    the array of one group is bounded by the table's time span, not its size.
    For longer spans, ``chunk_seconds`` splits each series into consecutive
    time chunks (one row per chunk, keyed by ``chunk_start``; null instants
    form their own chunk), which bounds every array by the chunk length and
    spreads one large series over many tasks; concatenating the chunks in
    ``chunk_start`` order (nulls first) gives the whole series.
    """
    group = list(keys)
    if chunk_seconds:
        start = F.timestamp_seconds(
            F.floor(F.unix_seconds(F.col(x)) / chunk_seconds) * chunk_seconds
        )
        df = df.withColumn("chunk_start", start)
        group.append("chunk_start")
    return df.groupBy(*group).agg(
        F.sort_array(F.collect_list(F.struct(F.col(x).alias(x), F.col(y).alias(y)))).alias(points)
    )


def distinct_values(df: DataFrame, col: str = REGION) -> DataFrame:
    """Distinct values of ``col`` as stored, null included as one row, in
    ascending order with null last (the sort runs on the distinct values)."""
    return df.select(col).distinct().orderBy(F.col(col).asc_nulls_last())


def first_seen(df: DataFrame, col: str = REGION, order_col: str = "row_no") -> DataFrame:
    """Distinct values in order of first appearance.

    ``first_row_no`` is the smallest ``order_col`` holding the value and
    ``position`` its 1-based rank. The ranking runs over the already
    aggregated list of distinct values, one row per region.
    """
    firsts = df.groupBy(col).agg(F.min(order_col).alias("first_row_no"))
    w = Window.orderBy("first_row_no")
    return firsts.withColumn("position", F.row_number().over(w).cast("int"))
