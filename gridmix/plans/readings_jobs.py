"""Queries over parquet export rows (``readings``) and the download manifest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.config import (
    DEFAULT_YEAR,
    DEFAULT_ZONE,
    EXPORT_LABELS,
    PARQUET_MEASURES,
    REGION,
    SECTORS,
    TIME,
)
from gridmix.functions.times import render_local_iso
from gridmix.operators.audits import missing_quarter_hours, region_variants
from gridmix.operators.filters import filter_facet as facet
from gridmix.operators.filters import filter_year as year_filter
from gridmix.operators.region_names import repair_region_names
from gridmix.operators.reshape import to_long
from gridmix.operators.revisions import complete_snapshots, newest_snapshot as newest
from gridmix.operators.revisions import latest_readings as latest
from gridmix.operators.revisions import snapshot_diff as diff
from gridmix.operators.series import first_seen
from gridmix.plans.export_jobs import snapshot_or_newest, readings_of
from gridmix.session import read_table
from gridmix.sinks.catalog import publish
from gridmix.sources.store import rename_region

READING_IDS = ("snapshot_id", "row_no", TIME, REGION)
LATEST_TABLE = "energy.latest_readings"


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "readings")


def unpivot_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven rows per reading, one per measure, nulls kept, nothing filtered."""
    return to_long(readings(spark, tables_dir), READING_IDS, PARQUET_MEASURES, keep=None)


def filter_sectors(
    spark: SparkSession, tables_dir: str, sectors: Sequence[str] = SECTORS
) -> DataFrame:
    """Unpivoted readings restricted to ``sectors``; only those are expanded."""
    return to_long(readings(spark, tables_dir), READING_IDS, PARQUET_MEASURES, keep=sectors)


def filter_year(
    spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Readings of one calendar year cut in ``zone``; the range reaches the scan."""
    return year_filter(readings(spark, tables_dir), TIME, year, zone)


def filter_facet(
    spark: SparkSession, tables_dir: str, selection: Sequence[str] = ()
) -> DataFrame:
    """Readings of the selected regions; an empty selection keeps all."""
    return facet(readings(spark, tables_dir), REGION, selection)


def tolerant_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rename of ``région`` applied to frames without it: readings is
    returned unchanged (the store is renamed too, also a no-op)."""
    rename_region(read_table(spark, tables_dir, "mix_store"))
    return rename_region(readings(spark, tables_dir))


def render_berlin_time(
    spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Each distinct reading instant as local ISO 8601 text with its offset."""
    instants = readings(spark, tables_dir).select(TIME).where(F.col(TIME).isNotNull()).distinct()
    return instants.select(TIME, render_local_iso(F.col(TIME), zone).alias("text"))


def region_first_seen(
    spark: SparkSession, tables_dir: str, snapshot_id: int | None = None
) -> DataFrame:
    """Regions of one parquet download in order of first appearance."""
    sid = snapshot_or_newest(spark, tables_dir, snapshot_id, "parquet")
    return first_seen(readings_of(spark, tables_dir, sid), REGION, "row_no")


def repair_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with its region's one name, so that pickers and charts
    lose no missing or misspelt ones; ``repaired`` marks changed rows."""
    return repair_region_names(readings(spark, tables_dir))


def newest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest complete download, or no row."""
    return newest(read_table(spark, tables_dir, "snapshots"))


def latest_readings(spark: SparkSession, tables_dir: str, table: str = LATEST_TABLE) -> DataFrame:
    """Write the current wide table (newest revision per region and instant)
    and read it back; a rerun on the same input writes the same table."""
    current = latest(readings(spark, tables_dir), read_table(spark, tables_dir, "snapshots"))
    publish(current, table)
    return spark.table(table)


def missing_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region of the current table: span, present and missing quarter-hours."""
    current = latest(readings(spark, tables_dir), read_table(spark, tables_dir, "snapshots"))
    return missing_quarter_hours(current)


def _two_newest_parquet(spark: SparkSession, tables_dir: str) -> tuple[int, int]:
    rows = (
        complete_snapshots(read_table(spark, tables_dir, "snapshots"), "parquet")
        .orderBy(F.col("published_at").desc(), F.col("snapshot_id").desc())
        .limit(2)
        .collect()
    )
    if len(rows) < 2:
        raise LookupError("fewer than two complete parquet exports")
    return int(rows[1]["snapshot_id"]), int(rows[0]["snapshot_id"])


def snapshot_diff(
    spark: SparkSession, tables_dir: str, old_id: int | None = None, new_id: int | None = None
) -> DataFrame:
    """Readings added, removed or changed between two downloads (default: the
    two newest complete parquet downloads)."""
    if old_id is None or new_id is None:
        old_id, new_id = _two_newest_parquet(spark, tables_dir)
    return diff(readings(spark, tables_dir), old_id, new_id)


def region_variant_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region spellings that differ only by case, spaces or Unicode form."""
    return region_variants(readings(spark, tables_dir))


def format_measure(value) -> F.Column:
    """Text of a measure: whole values without a decimal point, others in
    plain decimal notation that reads back exactly, null as empty.

    A number's own text has the digits that tell it from all others; where it
    has an exponent, only the decimal point is moved.
    """
    text = value.cast("string")
    digits = F.regexp_replace(F.regexp_replace(text, r"E.*$", ""), r"\D", "")
    exponent = F.regexp_extract(text, r"E(-?\d+)$", 1).cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    large = F.concat(F.rpad(digits, exponent + 1, "0"), F.lit("."), F.substring(digits, exponent + 2, F.length(digits)))
    plain = F.when(~text.contains("E"), text).otherwise(
        F.concat(F.when(value < 0, "-").otherwise(""), F.when(exponent < 0, small).otherwise(large))
    )
    plain = F.when(value == 0, "0").otherwise(plain)
    return F.coalesce(F.regexp_replace(plain, r"\.0*$|(\.\d*?[1-9])0+$", "$1"), F.lit(""))


def quote_field(text) -> F.Column:
    """Quote a field holding the separator, a quote or a line break."""
    needs = text.rlike('[;"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs, quoted).otherwise(text)


def render_export_csv(
    spark: SparkSession, tables_dir: str, snapshot_id: int | None = None,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """One parquet download rendered as the ';'-separated text export with
    display labels and local times with offsets; line 0 is the header."""
    sid = snapshot_or_newest(spark, tables_dir, snapshot_id, "parquet")
    rows = readings_of(spark, tables_dir, sid)
    fields = [
        F.coalesce(quote_field(F.col(REGION)), F.lit("")),
        F.coalesce(render_local_iso(F.col(TIME), zone), F.lit("")),
        *[format_measure(F.col(m)) for m in PARQUET_MEASURES],
    ]
    body = rows.select(
        (F.col("row_no") + 1).alias("line_no"), F.concat_ws(";", *fields).alias("line")
    )
    header = spark.range(1).select(
        F.lit(0).cast("long").alias("line_no"), F.lit(";".join(EXPORT_LABELS)).alias("line")
    )
    return header.unionByName(body)


# Reference SQL (DuckDB) for the readings queries, over the tables registered
# as views under their names; tests compare each query with it.

_CURRENT_ROWS = """
  SELECT * EXCLUDE (rn, published_at) FROM (
    SELECT r.*, s.published_at, row_number() OVER (
        PARTITION BY r.region, r.date_heure
        ORDER BY s.published_at DESC, r.snapshot_id DESC, r.row_no DESC) AS rn
    FROM readings r
    JOIN (SELECT DISTINCT snapshot_id, published_at FROM snapshots
          WHERE status = 'complete') s USING (snapshot_id)
    WHERE r.region IS NOT NULL AND r.date_heure IS NOT NULL)
  WHERE rn = 1
"""

CURRENT_READINGS_SQL = f"""
SELECT region, date_heure, snapshot_id, row_no, thermique_mw, nucleaire_mw, eolien_mw,
       solaire_mw, hydraulique_mw, pompage_mw, bioenergies_mw
FROM ({_CURRENT_ROWS})
"""

MISSING_QUARTER_HOURS_SQL = f"""
WITH c AS ({_CURRENT_ROWS}), a AS (
  SELECT region, MIN(date_heure) AS first_instant, MAX(date_heure) AS last_instant,
         COUNT(DISTINCT date_heure) AS present,
         CAST(FLOOR(epoch(MAX(date_heure)) / 900) - CEIL(epoch(MIN(date_heure)) / 900) + 1
              AS BIGINT) AS expected
  FROM c GROUP BY region
)
SELECT region, first_instant, last_instant, present, expected, expected - present AS missing
FROM a
"""

ALL_SECTORS_LONG_SQL = "\nUNION ALL\n".join(
    f"SELECT snapshot_id, row_no, date_heure, region, '{m}' AS filiere, {m} AS consommation "
    "FROM readings"
    for m in PARQUET_MEASURES
)

KEPT_SECTORS_LONG_SQL = """
SELECT snapshot_id, row_no, date_heure, region, 'eolien_mw' AS filiere,
       eolien_mw AS consommation FROM readings
UNION ALL SELECT snapshot_id, row_no, date_heure, region, 'solaire_mw', solaire_mw FROM readings
UNION ALL SELECT snapshot_id, row_no, date_heure, region, 'hydraulique_mw', hydraulique_mw
FROM readings
"""

READINGS_OF_YEAR_SQL = """
SELECT * FROM readings
WHERE date_heure >= TIMESTAMPTZ '2023-12-31 23:00:00+00'
  AND date_heure < TIMESTAMPTZ '2024-12-31 23:00:00+00'
"""

ALL_READINGS_SQL = "SELECT * FROM readings"

LOCAL_TIME_TEXT_SQL = """
SELECT DISTINCT date_heure,
  strftime(timezone('Europe/Berlin', date_heure), '%Y-%m-%dT%H:%M:%S')
  || CASE WHEN timezone('Europe/Berlin', date_heure) - timezone('UTC', date_heure)
              = INTERVAL 2 HOUR THEN '+02:00' ELSE '+01:00' END AS text
FROM readings WHERE date_heure IS NOT NULL
"""

_NEWEST_PARQUET = """
  SELECT snapshot_id FROM (
    SELECT DISTINCT snapshot_id, published_at FROM snapshots
    WHERE status = 'complete' AND file_format = 'parquet')
  ORDER BY published_at DESC, snapshot_id DESC LIMIT 1
"""

REGIONS_IN_ARRIVAL_ORDER_SQL = f"""
SELECT region, MIN(row_no) AS first_row_no,
       CAST(row_number() OVER (ORDER BY MIN(row_no)) AS INTEGER) AS position
FROM readings WHERE snapshot_id = ({_NEWEST_PARQUET})
GROUP BY region
"""

NEWEST_COMPLETE_SNAPSHOT_SQL = """
SELECT snapshot_id, published_at, file_format FROM (
  SELECT DISTINCT snapshot_id, published_at, file_format FROM snapshots
  WHERE status = 'complete')
ORDER BY published_at DESC, snapshot_id DESC LIMIT 1
"""

REGION_SPELLING_VARIANTS_SQL = """
WITH v AS (
  SELECT region, lower(trim(nfc_normalize(region))) AS folded, COUNT(*) AS rows
  FROM readings WHERE region IS NOT NULL GROUP BY region
)
SELECT region, folded, rows FROM v
WHERE folded IN (SELECT folded FROM v GROUP BY folded HAVING COUNT(*) >= 2)
"""

_TWO_NEWEST_PARQUET = """
  SELECT snapshot_id, row_number() OVER (ORDER BY published_at DESC, snapshot_id DESC) AS k
  FROM (SELECT DISTINCT snapshot_id, published_at FROM snapshots
        WHERE status = 'complete' AND file_format = 'parquet')
"""

REVISION_CHANGES_SQL = f"""
WITH p AS ({_TWO_NEWEST_PARQUET}),
last AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT r.*, row_number() OVER (
        PARTITION BY r.snapshot_id, r.region, r.date_heure ORDER BY r.row_no DESC) AS rn
    FROM readings r
    WHERE r.region IS NOT NULL AND r.date_heure IS NOT NULL
      AND r.snapshot_id IN (SELECT snapshot_id FROM p WHERE k <= 2))
  WHERE rn = 1
),
a AS (SELECT * FROM last WHERE snapshot_id = (SELECT snapshot_id FROM p WHERE k = 2)),
b AS (SELECT * FROM last WHERE snapshot_id = (SELECT snapshot_id FROM p WHERE k = 1))
SELECT COALESCE(a.region, b.region) AS region, COALESCE(a.date_heure, b.date_heure) AS date_heure,
  CASE WHEN a.region IS NULL THEN 'added' WHEN b.region IS NULL THEN 'removed'
       ELSE 'changed' END AS change
FROM a FULL OUTER JOIN b ON a.region = b.region AND a.date_heure = b.date_heure
WHERE a.region IS NULL OR b.region IS NULL
   OR a.thermique_mw IS DISTINCT FROM b.thermique_mw
   OR a.nucleaire_mw IS DISTINCT FROM b.nucleaire_mw
   OR a.eolien_mw IS DISTINCT FROM b.eolien_mw
   OR a.solaire_mw IS DISTINCT FROM b.solaire_mw
   OR a.hydraulique_mw IS DISTINCT FROM b.hydraulique_mw
   OR a.pompage_mw IS DISTINCT FROM b.pompage_mw
   OR a.bioenergies_mw IS DISTINCT FROM b.bioenergies_mw
"""

REPAIRED_READINGS_SQL = """
WITH names AS (
  SELECT code_zone, region AS name FROM (
    SELECT code_zone, region, row_number() OVER (PARTITION BY code_zone ORDER BY count(*) DESC, region) AS rn
    FROM readings WHERE code_zone IS NOT NULL AND region IS NOT NULL GROUP BY code_zone, region)
  WHERE rn = 1),
by_key AS (
  SELECT lower(trim(nfc_normalize(name))) AS key, min(code_zone) AS code, arg_min(name, code_zone) AS name
  FROM names GROUP BY 1),
new AS (
  SELECT r.*, coalesce(r.code_zone, k.code) AS new_code, coalesce(n.name, k.name, r.region) AS new_region
  FROM readings r LEFT JOIN names n ON n.code_zone = r.code_zone
  LEFT JOIN by_key k ON r.code_zone IS NULL AND k.key = lower(trim(nfc_normalize(r.region))))
SELECT * EXCLUDE (new_code, new_region) REPLACE (new_code AS code_zone, new_region AS region),
  new_code IS DISTINCT FROM code_zone OR new_region IS DISTINCT FROM region AS repaired
FROM new
"""
