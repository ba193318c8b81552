"""Row filters: calendar year, region facet, sector list and single region."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmix.config import DEFAULT_YEAR, DEFAULT_ZONE, REGION, SECTOR, SECTORS, TIME
from gridmix.functions.times import in_year


def filter_year(
    df: DataFrame, col: str = TIME, year: int = DEFAULT_YEAR, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Keep rows whose instant lies in ``year`` as cut in ``zone``; nulls drop.

    The bounds fold to constants, so the predicate reaches the Parquet scan.
    """
    return df.where(in_year(F.col(col), year, zone))


def filter_facet(df: DataFrame, col: str = REGION, selected: Iterable[str] = ()) -> DataFrame:
    """Multi-select facet: an empty selection keeps every row (null included);
    otherwise keep exact matches of any selected name; null never matches."""
    selected = list(selected)
    values = sorted({v for v in selected if v is not None})
    if not selected:
        return df
    if not values:
        return df.where(F.lit(False))
    return df.where(F.col(col).isin(values))


def filter_in(df: DataFrame, col: str = SECTOR, values: Iterable[str] = SECTORS) -> DataFrame:
    """Membership filter: keep rows whose value is in ``values``; an empty
    list keeps nothing."""
    values = list(dict.fromkeys(values))
    if not values:
        return df.where(F.lit(False))
    return df.where(F.col(col).isin(values))


def filter_equal(df: DataFrame, col: str = REGION, value: str | None = None) -> DataFrame:
    """Exact, case- and accent-sensitive match; ``None`` matches nothing and a
    null cell never matches."""
    if value is None:
        return df.where(F.lit(False))
    return df.where(F.col(col) == F.lit(value))
