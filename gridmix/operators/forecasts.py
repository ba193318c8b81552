"""Day-ahead forecasts of consumption from the hour, the weekday and the temperature.

Each zone has its own linear model, fitted by least squares. What a fit needs of
the rows are sums of products, and sums over earlier days are shared by all later
ones. So each row is read once, however many days are forecast.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmix.config import DEFAULT_ZONE, TIME

# Executors' Python workers run this module's functions without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ZONE, CONSUMPTION, TEMPERATURE = "zone_id", "consommation_mw", "temperature_c"
MICROS_PER_DAY = 86_400 * 1_000_000
THURSDAY = 3  # weekday of day 0, 1970-01-01, counted from Monday
# Below the first temperature zones heat, above the second they cool (in °C).
HEATING_BELOW, COOLING_ABOVE = 15.0, 22.0
# Waves a day in the daily profile, and in the weekend's departure from it.
DAY_WAVES, WEEKEND_WAVES = 6, 4
TEST_DAYS = 28
# Holds weights near zero while a zone has few rows, whose mean is then forecast.
RIDGE = 1.0


def finite(value: Column) -> Column:
    """The value, or null if it is not a finite number."""
    return F.when(F.abs(value) < float("inf"), value)


def local_micros(zone: str) -> Column:
    """Wall-clock time in ``zone`` as microseconds since 1970."""
    return F.unix_micros(F.from_utc_timestamp(TIME, zone))


def features(zone: str) -> Column:
    """What a row's forecast depends on; the first feature is always 1."""
    local = local_micros(zone)
    angle = F.pmod(local, F.lit(MICROS_PER_DAY)) * (2 * math.pi / MICROS_PER_DAY)
    weekday = F.pmod(F.col("day") + THURSDAY, F.lit(7))
    weekend = (weekday >= 5).cast("double")
    waves = [wave(angle * k) for k in range(1, DAY_WAVES + 1) for wave in (F.sin, F.cos)]
    warmth = F.col("warmth")
    return F.array(
        F.lit(1.0),
        *waves,
        *((weekday == d).cast("double") for d in range(1, 7)),
        *(weekend * wave for wave in waves[: 2 * WEEKEND_WAVES]),
        (warmth - HEATING_BELOW) / 10,
        F.greatest(HEATING_BELOW - warmth, F.lit(0.0)) / 10,
        F.greatest(warmth - COOLING_ABOVE, F.lit(0.0)) / 10,
    )


def sums_of_products(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Of one zone's block of days: the features' products with each other and with the consumption."""
    rows = rows.sort_values(TIME)  # so that equal rows always give equal sums
    x = np.stack(rows["x"].to_numpy())
    xx, xy = x.T @ x, x.T @ rows[CONSUMPTION].to_numpy()
    return pd.DataFrame({ZONE: [key[0]], "block": [key[1]], "xx": [xx.ravel()], "xy": [xy]})


def weights_by_day(key: tuple, sums: pd.DataFrame, days: Iterable[int]) -> pd.DataFrame:
    """One zone's weights for each day, fitted to all blocks before that day."""
    sums = sums.sort_values("block")
    blocks = sums["block"].to_numpy()
    xy = np.cumsum(np.stack(sums["xy"].to_numpy()), axis=0)
    size = xy.shape[1]
    xx = np.cumsum(np.stack(sums["xx"].to_numpy()), axis=0).reshape(-1, size, size)
    ridge = RIDGE * np.eye(size)
    ridge[0, 0] = 0
    known = [(day, np.searchsorted(blocks, day) - 1) for day in days if blocks[0] < day]
    weights = [np.linalg.solve(xx[i] + ridge, xy[i]) for _, i in known]
    return pd.DataFrame({ZONE: key[0], "day": [day for day, _ in known], "weights": pd.Series(weights, dtype=object)})


def day_ahead_forecasts(consumption: DataFrame, zone: str = DEFAULT_ZONE, test_days: int = TEST_DAYS) -> DataFrame:
    """Forecast and actual consumption of the last ``test_days`` days in ``zone``.

    A day is forecast from the consumption before it and from its own temperatures,
    which are known the day before. Repeated rows count once. A missing temperature
    takes the zone's last one before it, or a mild one if there is none. A forecast
    is null only if the zone has no consumption before the day.

    Once repeats are gone, a zone has at most one row per instant, so all steps of a
    zone may share a task; blocks of days keep each fit's input small.
    """
    day = F.floor(local_micros(zone) / MICROS_PER_DAY)
    last = consumption.agg(F.max(TIME).alias(TIME)).select(day.alias("day")).first()["day"]
    first = (last or 0) - test_days + 1

    once = consumption.select(ZONE, TIME, CONSUMPTION, TEMPERATURE).where(F.col(TIME).isNotNull()).dropDuplicates([ZONE, TIME])
    before = Window.partitionBy(ZONE).orderBy(TIME).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    warmth = F.coalesce(F.last(finite(F.col(TEMPERATURE)), ignorenulls=True).over(before), F.lit(HEATING_BELOW))
    rows = once.select(ZONE, TIME, CONSUMPTION, day.alias("day"), warmth.alias("warmth"))
    rows = rows.select(ZONE, TIME, CONSUMPTION, "day", features(zone).alias("x"))

    # Earlier days lie in blocks of several that end where the test period begins.
    block = F.when(F.col("day") < first, F.col("day") - F.pmod(F.col("day") - first, F.lit(test_days))).otherwise(F.col("day"))
    known = rows.where(finite(F.col(CONSUMPTION)).isNotNull()).select(ZONE, block.alias("block"), TIME, CONSUMPTION, "x")
    sums = known.groupBy(ZONE, "block").applyInPandas(sums_of_products, f"{ZONE} bigint, block bigint, xx array<double>, xy array<double>")
    days = range(first, first + test_days)
    weights = sums.groupBy(ZONE).applyInPandas(lambda key, pdf: weights_by_day(key, pdf, days), f"{ZONE} bigint, day bigint, weights array<double>")

    terms = F.zip_with("x", "weights", lambda x, w: x * w)
    forecast = F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)
    tested = rows.where(F.col("day") >= first).join(weights, [ZONE, "day"], "left")
    return tested.select(ZONE, TIME, F.col(CONSUMPTION).alias("actual_mw"), forecast.alias("forecast_mw"))
