"""Wide-to-long reshaping of the production measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridmix.config import PARQUET_MEASURES, SECTOR, SECTORS, VALUE


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Fail when any of ``columns`` is absent (a strict projection's check)."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"required columns missing: {', '.join(missing)}")


def to_long(
    df: DataFrame,
    ids: Sequence[str],
    measures: Sequence[str] = PARQUET_MEASURES,
    keep: Sequence[str] | None = SECTORS,
    name_col: str = SECTOR,
    value_col: str = VALUE,
) -> DataFrame:
    """One row per input row and measure: ``name_col`` is the measure's column
    name, ``value_col`` its value; nulls and negatives stay.

    All ``measures`` must exist. When ``keep`` is given only those measures are
    expanded, which yields the same rows as expanding all and then filtering on
    ``name_col``, without building and discarding the others. An empty ``keep``
    yields no rows.
    """
    require_columns(df, list(ids) + list(measures))
    values = list(measures) if keep is None else [m for m in measures if m in set(keep)]
    if not values:
        values, df = [measures[0]], df.where("false")
    cols = [df[c].cast("double").alias(c) for c in values]
    return df.select(*ids, *cols).unpivot(list(ids), values, name_col, value_col)
