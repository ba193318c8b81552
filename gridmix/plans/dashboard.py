"""Dashboard queries over the published long table and the exports.

The dashboard lists regions, draws one stacked area per region and shows
per-sector series. Each query reads the long table given as ``mix_store`` in
a folder of tables, or the exports for the end-to-end variants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.config import DEFAULT_REGION, LONG_COLUMNS, REGION, SECTOR, TIME, VALUE, ExportConfig
from gridmix.operators.audits import duplicate_points as repeated_points
from gridmix.operators.filters import filter_equal, filter_year
from gridmix.operators.revisions import latest_readings
from gridmix.operators.series import collect_series, distinct_values, stack_bands
from gridmix.operators.stacking import stack_wide
from gridmix.plans.export_jobs import (
    snapshot_or_newest,
    parquet_rows_to_long,
    readings_of,
)
from gridmix.session import read_table

BANDS = (TIME, REGION, SECTOR, VALUE, "stack_lower", "stack_upper")


def store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "mix_store").select(*LONG_COLUMNS)


def mix_of_region(long: DataFrame, region: str | None = DEFAULT_REGION) -> DataFrame:
    """Stacked bands of one region; repeated points are summed first."""
    return stack_bands(filter_equal(long, REGION, region), keys=(REGION,)).select(*BANDS)


def regional_mix(
    spark: SparkSession, tables_dir: str, region: str | None = DEFAULT_REGION
) -> DataFrame:
    """Stacked wind, solar and hydro bands of one region per instant.

    The region predicate reaches the scan, so only that region's rows are
    shuffled for stacking.
    """
    return mix_of_region(store(spark, tables_dir), region)


def stacked_mix_all_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stacked bands for every non-null region and instant at once."""
    long = store(spark, tables_dir).where(F.col(REGION).isNotNull())
    return stack_bands(long, keys=(REGION,)).select(
        REGION, TIME, SECTOR, VALUE, "stack_lower", "stack_upper"
    )


def dashboard_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region values offered by the picker, as stored, null included."""
    return distinct_values(store(spark, tables_dir), REGION)


def filter_region(
    spark: SparkSession, tables_dir: str, region: str | None = DEFAULT_REGION
) -> DataFrame:
    """Published rows of one region, unchanged, repeated rows kept."""
    return filter_equal(store(spark, tables_dir), REGION, region)


def dashboard_region_series(
    spark: SparkSession, tables_dir: str, region: str | None = DEFAULT_REGION
) -> DataFrame:
    """One time-ordered (instant, value) series per sector of one region."""
    return collect_series(filter_equal(store(spark, tables_dir), REGION, region), keys=(SECTOR,))


def sector_series_all_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One time-ordered series per (region, sector) for every non-null region."""
    long = store(spark, tables_dir).where(F.col(REGION).isNotNull())
    return collect_series(long, keys=(REGION, SECTOR))


def mix_from_newest_export(
    spark: SparkSession, tables_dir: str, region: str | None = DEFAULT_REGION,
    snapshot_id: int | None = None, config: ExportConfig = ExportConfig(),
) -> DataFrame:
    """End to end: the newest complete parquet download to long rows, then
    one region's stacked mix."""
    sid = snapshot_or_newest(spark, tables_dir, snapshot_id, "parquet")
    long = parquet_rows_to_long(readings_of(spark, tables_dir, sid), config)
    return mix_of_region(long, region)


def current_mix_region(
    spark: SparkSession, tables_dir: str, region: str | None = DEFAULT_REGION,
    config: ExportConfig = ExportConfig(),
) -> DataFrame:
    """Stacked mix of one region for the year from the newest revision of
    every reading.

    The current table has one row per (region, instant), so each instant's
    bands come from one wide row: stacked by projection, without a shuffle
    after the revision merge.
    """
    current = latest_readings(
        read_table(spark, tables_dir, "readings"), read_table(spark, tables_dir, "snapshots")
    )
    rows = filter_year(filter_equal(current, REGION, region), TIME, config.year, config.zone)
    return stack_wide(rows, [TIME], config.sectors)


def duplicate_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated (region, instant, sector) points of the published table."""
    return repeated_points(store(spark, tables_dir))


# Reference SQL (DuckDB) for the dashboard queries, over the tables registered
# as views under their names; tests compare each query with it.

STACKED_MIX_OF_REGION_SQL = """
WITH g AS (
  SELECT date_heure, region, filiere, SUM(consommation) AS consommation
  FROM mix_store WHERE region = 'Auvergne-Rhône-Alpes'
  GROUP BY date_heure, region, filiere
), o AS (
  SELECT *, COALESCE(SUM(COALESCE(consommation, 0)) OVER (
      PARTITION BY region, date_heure
      ORDER BY CASE filiere WHEN 'eolien_mw' THEN 0 WHEN 'solaire_mw' THEN 1
                            WHEN 'hydraulique_mw' THEN 2 ELSE 3 END, filiere
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS stack_lower
  FROM g
)
SELECT date_heure, region, filiere, consommation, stack_lower,
       stack_lower + COALESCE(consommation, 0) AS stack_upper
FROM o
"""

STACKED_MIX_ALL_REGIONS_SQL = """
WITH g AS (
  SELECT region, date_heure, filiere, SUM(consommation) AS consommation
  FROM mix_store WHERE region IS NOT NULL
  GROUP BY region, date_heure, filiere
), o AS (
  SELECT *, COALESCE(SUM(COALESCE(consommation, 0)) OVER (
      PARTITION BY region, date_heure
      ORDER BY CASE filiere WHEN 'eolien_mw' THEN 0 WHEN 'solaire_mw' THEN 1
                            WHEN 'hydraulique_mw' THEN 2 ELSE 3 END, filiere
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS stack_lower
  FROM g
)
SELECT region, date_heure, filiere, consommation, stack_lower,
       stack_lower + COALESCE(consommation, 0) AS stack_upper
FROM o
"""

REGION_LIST_SQL = "SELECT DISTINCT region FROM mix_store"

ROWS_OF_REGION_SQL = """
SELECT date_heure, region, filiere, consommation FROM mix_store
WHERE region = 'Auvergne-Rhône-Alpes'
"""

SERIES_OF_REGION_SQL = """
SELECT filiere,
       list({'date_heure': date_heure, 'consommation': consommation}
            ORDER BY date_heure ASC NULLS FIRST, consommation ASC NULLS FIRST) AS points
FROM mix_store WHERE region = 'Auvergne-Rhône-Alpes'
GROUP BY filiere
"""

SERIES_ALL_REGIONS_SQL = """
SELECT region, filiere,
       list({'date_heure': date_heure, 'consommation': consommation}
            ORDER BY date_heure ASC NULLS FIRST, consommation ASC NULLS FIRST) AS points
FROM mix_store WHERE region IS NOT NULL
GROUP BY region, filiere
"""

REPEATED_POINTS_SQL = """
SELECT region, date_heure, filiere, COUNT(*) AS copies,
       COUNT(DISTINCT consommation) + MAX(CASE WHEN consommation IS NULL THEN 1 ELSE 0 END)
         AS distinct_values
FROM mix_store
GROUP BY region, date_heure, filiere
HAVING COUNT(*) >= 2
"""

NEWEST_PARQUET_MIX_OF_REGION_SQL = """
WITH s AS (
  SELECT snapshot_id FROM (
    SELECT DISTINCT snapshot_id, published_at FROM snapshots
    WHERE status = 'complete' AND file_format = 'parquet')
  ORDER BY published_at DESC, snapshot_id DESC LIMIT 1
), r AS (
  SELECT * FROM readings
  WHERE snapshot_id = (SELECT snapshot_id FROM s)
    AND date_heure >= TIMESTAMPTZ '2023-12-31 23:00:00+00'
    AND date_heure < TIMESTAMPTZ '2024-12-31 23:00:00+00'
    AND region = 'Auvergne-Rhône-Alpes'
), l AS (
  SELECT date_heure, region, 'eolien_mw' AS filiere, eolien_mw AS consommation FROM r
  UNION ALL SELECT date_heure, region, 'solaire_mw', solaire_mw FROM r
  UNION ALL SELECT date_heure, region, 'hydraulique_mw', hydraulique_mw FROM r
), g AS (
  SELECT date_heure, region, filiere, SUM(consommation) AS consommation
  FROM l GROUP BY date_heure, region, filiere
), o AS (
  SELECT *, COALESCE(SUM(COALESCE(consommation, 0)) OVER (
      PARTITION BY region, date_heure
      ORDER BY CASE filiere WHEN 'eolien_mw' THEN 0 WHEN 'solaire_mw' THEN 1
                            WHEN 'hydraulique_mw' THEN 2 ELSE 3 END
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS stack_lower
  FROM g
)
SELECT date_heure, region, filiere, consommation, stack_lower,
       stack_lower + COALESCE(consommation, 0) AS stack_upper
FROM o
"""

CURRENT_MIX_OF_REGION_SQL = """
WITH c AS (
  SELECT * FROM (
    SELECT r.*, row_number() OVER (
        PARTITION BY r.region, r.date_heure
        ORDER BY s.published_at DESC, r.snapshot_id DESC, r.row_no DESC) AS rn
    FROM readings r
    JOIN (SELECT DISTINCT snapshot_id, published_at FROM snapshots
          WHERE status = 'complete') s USING (snapshot_id)
    WHERE r.region IS NOT NULL AND r.date_heure IS NOT NULL)
  WHERE rn = 1 AND region = 'Auvergne-Rhône-Alpes'
    AND date_heure >= TIMESTAMPTZ '2023-12-31 23:00:00+00'
    AND date_heure < TIMESTAMPTZ '2024-12-31 23:00:00+00'
)
SELECT date_heure, 'eolien_mw' AS filiere, eolien_mw AS consommation,
       0.0 AS stack_lower, COALESCE(eolien_mw, 0) AS stack_upper FROM c
UNION ALL
SELECT date_heure, 'solaire_mw', solaire_mw, COALESCE(eolien_mw, 0),
       COALESCE(eolien_mw, 0) + COALESCE(solaire_mw, 0) FROM c
UNION ALL
SELECT date_heure, 'hydraulique_mw', hydraulique_mw,
       COALESCE(eolien_mw, 0) + COALESCE(solaire_mw, 0),
       COALESCE(eolien_mw, 0) + COALESCE(solaire_mw, 0) + COALESCE(hydraulique_mw, 0) FROM c
"""
