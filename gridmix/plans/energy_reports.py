"""Reports over the newest readings of every region, whatever its spelling.

Exports spell a region in several ways (case, spaces, Unicode form). These
jobs fold the names first, so that one region counts once at an instant.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from gridmix.config import PARQUET_MEASURES, REGION, SECTOR, SECTORS, TIME, VALUE, ExportConfig
from gridmix.operators.audits import QUARTER_HOUR_SECONDS, fold_name
from gridmix.operators.filters import filter_year
from gridmix.operators.forecasts import day_ahead_forecasts
from gridmix.operators.revisions import complete_snapshots, newest_per_key, revision_order
from gridmix.operators.stacking import stack_wide
from gridmix.session import join_small, read_table

DEFAULT = ExportConfig()
REGION_KEY = "region_key"
REPORTED_MEASURES = (*PARQUET_MEASURES, "ech_physiques_mw")
QUARTER_HOUR_MICROS = QUARTER_HOUR_SECONDS * 1_000_000
LONGEST_GAP = 4
POINTS = f"array<struct<{TIME}:timestamp,{VALUE}:double,origin:string>>"


def current_by_region_key(
    spark: SparkSession, tables_dir: str, measures: Sequence[str], config: ExportConfig = DEFAULT
) -> DataFrame:
    """The year's newest reading per folded region name and instant.

    The names are folded once per distinct spelling, not per reading.
    """
    rows = filter_year(read_table(spark, tables_dir, "readings"), TIME, config.year, config.zone)
    rows = rows.where(F.col(REGION).isNotNull()).select(REGION, TIME, "snapshot_id", "row_no", *measures)
    names = rows.select(REGION).distinct().withColumn(REGION_KEY, fold_name(F.col(REGION)))
    manifest = complete_snapshots(read_table(spark, tables_dir, "snapshots"))
    tagged = join_small(rows, manifest.select("snapshot_id", "published_at"), "snapshot_id")
    keyed = join_small(tagged, names, REGION).drop(REGION)
    newest = newest_per_key(keyed, [REGION_KEY, TIME], revision_order())
    return newest.select(REGION_KEY, TIME, *measures)


def month_starts(year: int, zone: str) -> list[Column]:
    """First instants of the year's months in ``zone``, and of the next year."""
    zero = F.lit(0)
    return [
        F.make_timestamp(F.lit(year + m // 12), F.lit(m % 12 + 1), F.lit(1), zero, zero, zero, F.lit(zone))
        for m in range(13)
    ]


def monthly_energy_report(
    spark: SparkSession, tables_dir: str, config: ExportConfig = DEFAULT
) -> DataFrame:
    """Energy in MWh per region, month and measure, and how complete it is.

    ``readings`` counts the values summed, ``expected`` the quarter-hours of
    the month in the zone, clock changes included.
    """
    starts = month_starts(config.year, config.zone)
    number = sum(((F.col(TIME) >= s).cast("int") for s in starts[1:12]), F.lit(1))
    quarters = [
        F.floor((F.unix_seconds(b) - F.unix_seconds(a)) / QUARTER_HOUR_SECONDS)
        for a, b in zip(starts, starts[1:])
    ]
    current = current_by_region_key(spark, tables_dir, REPORTED_MEASURES, config)
    sums = [F.sum(m).alias(m) for m in REPORTED_MEASURES]
    counts = [F.count(m).alias(f"n_{m}") for m in REPORTED_MEASURES]
    months = current.groupBy(REGION_KEY, number.alias("number")).agg(*sums, *counts)
    bands = [
        F.struct(
            F.lit(m).alias(SECTOR),
            (F.col(m) * 0.25).alias("energy_mwh"),
            F.col(f"n_{m}").alias("readings"),
        )
        for m in REPORTED_MEASURES
    ]
    return months.select(
        REGION_KEY, "number", F.inline(F.array(*bands))
    ).select(
        REGION_KEY,
        F.make_date(F.lit(config.year), F.col("number"), F.lit(1)).alias("month"),
        SECTOR,
        "energy_mwh",
        "readings",
        F.element_at(F.array(*quarters), F.col("number")).cast("bigint").alias("expected"),
    )


def national_mix(
    spark: SparkSession, tables_dir: str, config: ExportConfig = DEFAULT
) -> DataFrame:
    """Stacked wind, solar and hydro of all regions together per instant.

    ``regions`` counts those with a value; missing ones are not estimated.
    """
    current = current_by_region_key(spark, tables_dir, config.sectors, config)
    sums = [F.sum(s).alias(s) for s in config.sectors]
    counts = [F.count(s).alias(f"n_{s}") for s in config.sectors]
    totals = current.groupBy(TIME).agg(*sums, *counts)
    stacked = stack_wide(totals, [TIME, *(f"n_{s}" for s in config.sectors)], config.sectors)
    regions = F.coalesce(*(F.when(F.col(SECTOR) == s, F.col(f"n_{s}")) for s in config.sectors))
    return stacked.select(TIME, SECTOR, VALUE, regions.alias("regions"), "stack_lower", "stack_upper")


def with_gaps_filled(
    df: DataFrame, sectors: Sequence[str] = SECTORS, longest_gap: int = LONGEST_GAP
) -> DataFrame:
    """Long rows of ``df`` (one row per region key and instant), short gaps filled.

    Between two successive values of a sector at most ``longest_gap`` + 1
    quarter-hours apart, every quarter-hour gets the value on the straight
    line between them, whether its row held a null or did not exist. ``origin``
    tells ``measured``, ``filled`` and ``missing`` rows apart.

    The windows run over one region's rows, at most a year of quarter-hours.
    """
    at = F.unix_micros(F.col(TIME))
    step, reach = QUARTER_HOUR_MICROS, (longest_gap + 1) * QUARTER_HOUR_MICROS
    by_region = Window.partitionBy(REGION_KEY)
    earlier = by_region.orderBy(F.col(TIME)).rowsBetween(Window.unboundedPreceding, -1)
    later = by_region.orderBy(F.col(TIME).desc()).rowsBetween(Window.unboundedPreceding, -1)
    df = df.select(REGION_KEY, TIME, at.alias("at"), *(F.col(s).cast("double").alias(s) for s in sectors))
    for s in sectors:
        value = F.when(F.col(s).isNotNull(), F.struct("at", F.col(s).alias("value")))
        df = df.withColumn(f"before_{s}", F.last(value, ignorenulls=True).over(earlier))
        df = df.withColumn(f"after_{s}", F.last(value, ignorenulls=True).over(later))

    def point(micros: Column, value: Column, origin: str) -> Column:
        return F.struct(
            F.timestamp_micros(micros).alias(TIME), value.alias(VALUE), F.lit(origin).alias("origin")
        )

    def points(s: str) -> Column:
        before, after, value, here = F.col(f"before_{s}"), F.col(f"after_{s}"), F.col(s), F.col("at")
        first = here - F.pmod(here, F.lit(step)) + step
        instants = F.transform(F.sequence(F.lit(0), F.lit(longest_gap)), lambda k: first + k.cast("bigint") * step)
        line = lambda x: value + (after["value"] - value) * (x - here) / (after["at"] - here)
        between = F.transform(
            F.filter(instants, lambda x: (x < after["at"]) & (after["at"] - here <= reach)),
            lambda x: point(x, line(x), "filled"),
        )
        own = F.array(point(here, value, "measured"))
        # The value before a short gap brings the gap's rows.
        brought = (after["at"] - before["at"] <= reach) & (F.pmod(here, F.lit(step)) == 0)
        return (
            F.when(value.isNotNull(), F.concat(own, F.coalesce(between, F.array().cast(POINTS))))
            .when(brought, F.array().cast(POINTS))
            .otherwise(F.array(point(here, F.lit(None).cast("double"), "missing")))
        )

    series = df.select(
        REGION_KEY, F.inline(F.array(*(F.struct(F.lit(s).alias(SECTOR), points(s).alias("points")) for s in sectors)))
    )
    return series.select(REGION_KEY, SECTOR, F.inline("points")).select(REGION_KEY, TIME, SECTOR, VALUE, "origin")


def fill_short_gaps(
    spark: SparkSession, tables_dir: str, config: ExportConfig = DEFAULT,
    longest_gap: int = LONGEST_GAP,
) -> DataFrame:
    """The year's wind, solar and hydro series with short gaps filled."""
    current = current_by_region_key(spark, tables_dir, config.sectors, config)
    return with_gaps_filled(current, config.sectors, longest_gap)


def forecast_consumption(spark: SparkSession, tables_dir: str, config: ExportConfig = DEFAULT) -> DataFrame:
    """Every zone's consumption over the last four weeks beside its day-ahead forecast."""
    return day_ahead_forecasts(read_table(spark, tables_dir, "consumption"), config.zone)


# Reference SQL (DuckDB) over the tables registered as views under their names.

_CURRENT_ROWS = """
  SELECT * FROM (
    SELECT r.*, lower(trim(nfc_normalize(r.region))) AS region_key, row_number() OVER (
        PARTITION BY lower(trim(nfc_normalize(r.region))), r.date_heure
        ORDER BY s.published_at DESC, r.snapshot_id DESC, r.row_no DESC) AS rn
    FROM readings r
    JOIN (SELECT DISTINCT snapshot_id, published_at FROM snapshots
          WHERE status = 'complete') s USING (snapshot_id)
    WHERE r.region IS NOT NULL
      AND r.date_heure >= TIMESTAMPTZ '2023-12-31 23:00:00+00'
      AND r.date_heure < TIMESTAMPTZ '2024-12-31 23:00:00+00')
  WHERE rn = 1
"""

ENERGY_BY_MONTH_SQL = f"WITH c AS ({_CURRENT_ROWS}), m AS (" + " UNION ALL ".join(
    f"SELECT region_key, CAST(date_trunc('month', timezone('Europe/Berlin', date_heure)) AS DATE) AS month, "
    f"'{m}' AS filiere, {m} AS v FROM c"
    for m in REPORTED_MEASURES
) + """)
SELECT region_key, month, filiere, SUM(v) * 0.25 AS energy_mwh, COUNT(v) AS readings,
  CAST((epoch(timezone('Europe/Berlin', CAST(month + INTERVAL 1 MONTH AS TIMESTAMP)))
        - epoch(timezone('Europe/Berlin', CAST(month AS TIMESTAMP)))) / 900 AS BIGINT) AS expected
FROM m GROUP BY region_key, month, filiere
"""

MIX_OF_ALL_REGIONS_SQL = f"""
WITH t AS (
  SELECT date_heure, SUM(eolien_mw) AS e, SUM(solaire_mw) AS s, SUM(hydraulique_mw) AS h,
         COUNT(eolien_mw) AS ne, COUNT(solaire_mw) AS ns, COUNT(hydraulique_mw) AS nh
  FROM ({_CURRENT_ROWS}) GROUP BY date_heure)
SELECT date_heure, 'eolien_mw' AS filiere, e AS consommation, ne AS regions,
       0.0::DOUBLE AS stack_lower, COALESCE(e, 0) AS stack_upper FROM t
UNION ALL SELECT date_heure, 'solaire_mw', s, ns, COALESCE(e, 0), COALESCE(e, 0) + COALESCE(s, 0) FROM t
UNION ALL SELECT date_heure, 'hydraulique_mw', h, nh, COALESCE(e, 0) + COALESCE(s, 0),
       COALESCE(e, 0) + COALESCE(s, 0) + COALESCE(h, 0) FROM t
"""
