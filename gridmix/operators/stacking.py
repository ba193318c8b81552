"""Stacking a wide row whose keys are known to be unique.

When each (region, instant) has exactly one row, the bands of that instant
all come from one wide row, so they can be stacked with a projection and an
explode: no shuffle and no window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmix.config import SECTOR, SECTORS, VALUE


def stack_wide(
    df: DataFrame, ids: Sequence[str], sectors: Sequence[str] = SECTORS
) -> DataFrame:
    """One row per input row and sector with its value and stack bounds.

    ``stack_lower`` sums the earlier sectors (nulls as 0); ``stack_upper`` adds
    the sector's own value (null as 0).
    """
    bands = []
    lower = F.lit(0.0)
    for s in sectors:
        value = F.col(s).cast("double")
        upper = lower + F.coalesce(value, F.lit(0.0))
        bands.append(
            F.struct(
                F.lit(s).alias(SECTOR),
                value.alias(VALUE),
                lower.alias("stack_lower"),
                upper.alias("stack_upper"),
            )
        )
        lower = upper
    return df.select(*ids, F.inline(F.array(*bands)))
