"""Export-to-long jobs: from one download to the published long table.

Each job reads a folder of Parquet tables (``snapshots``, ``export_lines``,
``readings``, ``mix_store``), transforms one or more downloads into the long
table of wind, solar and hydro production for the calendar year, and
publishes the result. The transform is a single pass with no shuffle: scan,
parse, year filter, expand to three sectors, write.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.config import (
    LONG_COLUMNS,
    LONG_SCHEMA,
    PARQUET_MEASURES,
    REGION,
    SECTOR,
    TIME,
    VALUE,
    ExportConfig,
)
from gridmix.functions.times import in_year
from gridmix.operators.filters import filter_year
from gridmix.operators.reshape import require_columns, to_long
from gridmix.operators.revisions import (
    complete_snapshots,
    latest_readings,
    newest_snapshot_id,
    upsert_long,
)
from gridmix.session import join_small, read_table
from gridmix.sinks.catalog import publish
from gridmix.sources.exports import (
    header_check,
    lenient_rows,
    parse_many_exports,
    parse_single_export,
    quarantine,
    strict_rows,
)
from gridmix.sources.store import read_store

DEFAULT = ExportConfig()
QUARANTINE_TABLE = "energy.export_quarantine"
LENIENT_QUARANTINE_TABLE = "energy.lenient_export_quarantine"


def wide_to_long(
    wide: DataFrame,
    measures=PARQUET_MEASURES,
    config: ExportConfig = DEFAULT,
    ids=(TIME, REGION),
) -> DataFrame:
    """Year filter, then the kept sectors expanded to long rows."""
    require_columns(wide, list(measures))
    in_year = filter_year(wide, TIME, config.year, config.zone)
    return to_long(in_year, list(ids), list(measures), config.sectors)


def generated_long(
    wide: DataFrame,
    measures=PARQUET_MEASURES,
    config: ExportConfig = DEFAULT,
    ids=(TIME, REGION),
) -> DataFrame:
    """Kept sectors expanded to long rows by a generator, then the year filter.

    Used for parsed text: every output column comes out of the generator, so
    the year predicate stays above it and each line is parsed exactly once
    (a predicate on parsed columns would otherwise be pushed below the parse
    and evaluate it a second time).
    """
    require_columns(wide, list(measures))
    kept = [m for m in measures if m in set(config.sectors)]
    bands = [
        F.struct(
            *[F.col(i).alias(i) for i in ids],
            F.lit(m).alias(SECTOR),
            F.col(m).cast("double").alias(VALUE),
        )
        for m in kept
    ]
    if not bands:
        return wide_to_long(wide, measures, config, ids)
    long = wide.select(F.inline(F.array(*bands)))
    return filter_year(long, TIME, config.year, config.zone)


def csv_lines_to_long(
    spark: SparkSession, lines: DataFrame, config: ExportConfig = DEFAULT, strict: bool = True
) -> tuple[DataFrame, DataFrame | None]:
    """Long rows of one CSV download, and its quarantined lines (lenient only).

    Strict: any overlong line, unparseable time or non-numeric kept measure
    fails the job. Lenient: bad values become null and overlong lines go to
    the quarantine instead of the output. A download with no line at all
    gives an empty table.
    """
    kept = [m for m in config.measures if m in set(config.sectors)]
    parsed = parse_single_export(lines, config, kept)
    if parsed is None:
        return spark.createDataFrame([], LONG_SCHEMA), None
    if strict:
        wide, bad = strict_rows(parsed, config), None
    else:
        wide, bad = lenient_rows(parsed, config), quarantine(parsed)
    return generated_long(wide, kept, config), bad


def parquet_rows_to_long(readings: DataFrame, config: ExportConfig = DEFAULT) -> DataFrame:
    """Long rows of parquet export rows: year filter, three sectors."""
    return wide_to_long(readings, PARQUET_MEASURES, config)


def snapshot_or_newest(spark, tables_dir, snapshot_id, file_format):
    if snapshot_id is not None:
        return snapshot_id
    sid = newest_snapshot_id(read_table(spark, tables_dir, "snapshots"), file_format)
    if sid is None:
        raise LookupError(f"no complete {file_format} export")
    return sid


def export_lines_of(spark: SparkSession, tables_dir: str, snapshot_id: int) -> DataFrame:
    return read_table(spark, tables_dir, "export_lines").where(
        F.col("snapshot_id") == F.lit(snapshot_id)
    )


def readings_of(spark: SparkSession, tables_dir: str, snapshot_id: int) -> DataFrame:
    return read_table(spark, tables_dir, "readings").where(
        F.col("snapshot_id") == F.lit(snapshot_id)
    )


def publish_long(df: DataFrame, config: ExportConfig = DEFAULT, properties=None) -> DataFrame:
    """Publish long rows under ``config.table`` and read the table back."""
    publish(df.select(*LONG_COLUMNS), config.table, config.sort_by, properties)
    return read_store(df.sparkSession, config.table)


def export_to_long(
    spark: SparkSession, tables_dir: str, snapshot_id: int | None = None,
    config: ExportConfig = DEFAULT,
) -> DataFrame:
    """Publish the long table of one CSV download (default: the newest
    complete one), validating strictly; the previous table stays if it fails."""
    sid = snapshot_or_newest(spark, tables_dir, snapshot_id, "csv")
    long, _ = csv_lines_to_long(spark, export_lines_of(spark, tables_dir, sid), config)
    return publish_long(long, config, {"snapshot_id": str(sid)})


def export_to_long_lenient(
    spark: SparkSession, tables_dir: str, snapshot_id: int | None = None,
    config: ExportConfig = DEFAULT, quarantine_table: str = LENIENT_QUARANTINE_TABLE,
) -> DataFrame:
    """As export_to_long, but bad values become null and overlong lines are
    written to the quarantine table with their reason."""
    sid = snapshot_or_newest(spark, tables_dir, snapshot_id, "csv")
    long, bad = csv_lines_to_long(
        spark, export_lines_of(spark, tables_dir, sid), config, strict=False
    )
    if bad is not None:
        publish(bad, quarantine_table)
    return publish_long(long, config, {"snapshot_id": str(sid)})


def export_to_long_parquet(
    spark: SparkSession, tables_dir: str, snapshot_id: int | None = None,
    config: ExportConfig = DEFAULT,
) -> DataFrame:
    """Publish the long table of one parquet download (default: the newest
    complete one)."""
    sid = snapshot_or_newest(spark, tables_dir, snapshot_id, "parquet")
    long = parquet_rows_to_long(readings_of(spark, tables_dir, sid), config)
    return publish_long(long, config, {"snapshot_id": str(sid)})


def backfill_long_history(
    spark: SparkSession, tables_dir: str, config: ExportConfig = DEFAULT,
    table: str = "energy.production_mix_history",
) -> DataFrame:
    """Long rows of every complete parquet download, tagged with its id and
    written partitioned by download so each can be read or replaced alone."""
    manifest = complete_snapshots(read_table(spark, tables_dir, "snapshots"), "parquet")
    rows = join_small(
        read_table(spark, tables_dir, "readings"), manifest.select("snapshot_id"),
        "snapshot_id", "left_semi",
    )
    long = wide_to_long(rows, PARQUET_MEASURES, config, ids=("snapshot_id", TIME, REGION))
    publish(long.select("snapshot_id", *LONG_COLUMNS), table, ("snapshot_id",))
    return spark.table(table)


def current_long_table(
    spark: SparkSession, tables_dir: str, config: ExportConfig = DEFAULT
) -> DataFrame:
    """Publish the long table rebuilt from the newest revision of every
    reading across all complete parquet downloads."""
    current = latest_readings(
        read_table(spark, tables_dir, "readings"), read_table(spark, tables_dir, "snapshots")
    )
    long = parquet_rows_to_long(current, config)
    return publish_long(long, config).select(REGION, TIME, "filiere", "consommation")


def merge_snapshot_into_store(
    spark: SparkSession, tables_dir: str, snapshot_id: int | None = None,
    config: ExportConfig = DEFAULT,
) -> DataFrame:
    """Upsert one parquet download's long rows into the stored long table by
    (region, instant, sector) and publish the merged table atomically."""
    sid = snapshot_or_newest(spark, tables_dir, snapshot_id, "parquet")
    new_rows = parquet_rows_to_long(readings_of(spark, tables_dir, sid), config)
    store = read_table(spark, tables_dir, "mix_store").select(*LONG_COLUMNS)
    return publish_long(upsert_long(store, new_rows), config, {"snapshot_id": str(sid)})


def long_or_refused(parsed: DataFrame, config: ExportConfig = DEFAULT) -> DataFrame:
    """Long rows and overlong lines of parsed downloads in one table.

    A long row has no ``reason``; an overlong line has one, and its text in
    ``line``. So both can be stored by one pass that parses each line once.
    """
    sectors = [m for m in config.measures if m in set(config.sectors)]

    def row(instant, region, sector, value, reason, line):
        return F.struct(
            F.col("snapshot_id").alias("snapshot_id"), F.col("line_no").alias("line_no"),
            instant.cast("timestamp").alias(TIME), region.cast("string").alias(REGION),
            sector.cast("string").alias(SECTOR), value.cast("double").alias(VALUE),
            reason.cast("string").alias("reason"), line.cast("string").alias("line"),
        )

    none = F.lit(None)
    bands = F.array(*[
        row(F.col(TIME), F.col(REGION), F.lit(s), F.col(s), none, none) for s in sectors
    ])
    refused = F.array(row(none, none, none, none, F.lit("too_many_fields"), F.col("line")))
    rows = parsed.select(F.inline(F.when(F.col("too_many"), refused).otherwise(bands)))
    return rows.where(F.col("reason").isNotNull() | in_year(F.col(TIME), config.year, config.zone))


class CsvOutputs(NamedTuple):
    """What a set of whole CSV downloads turns into."""

    parsed: DataFrame
    long: DataFrame
    quarantine: DataFrame
    faults: DataFrame


def without_header(lines: DataFrame, config: ExportConfig = DEFAULT) -> DataFrame:
    """Downloads among ``lines`` without line 0, as header faults that miss every name."""
    first = lines.groupBy("snapshot_id").agg(F.min("line_no").alias("first"))
    none = F.array().cast("array<string>")
    required = F.array_sort(F.array(*map(F.lit, config.required)))
    return first.where("first > 0").select(
        "snapshot_id", required.alias("missing"), none.alias("clashes"), none.alias("extras"),
        F.lit(False).alias("ok"),
    )


def csv_exports_to_long(lines: DataFrame, config: ExportConfig = DEFAULT) -> CsvOutputs:
    """Long rows, quarantined lines and header faults of many whole downloads.

    Each line is read through its own download's header; downloads whose
    header fails the check or is missing give no rows and are listed as faults; overlong
    lines are quarantined; other bad values become null. The long rows keep
    ``snapshot_id`` and ``line_no``.
    """
    kept = [m for m in config.measures if m in set(config.sectors)]
    parsed = parse_many_exports(lines, config, measures=kept)
    wide = lenient_rows(parsed, config)
    long = generated_long(wide, kept, config, ids=("snapshot_id", "line_no", TIME, REGION))
    faults = header_check(lines, config).where(~F.col("ok")).union(without_header(lines, config))
    return CsvOutputs(parsed, long, quarantine(parsed), faults)


def backfill_csv_history(
    spark: SparkSession, tables_dir: str, config: ExportConfig = DEFAULT,
    table: str = "energy.production_mix_csv_history",
    quarantine_table: str = "energy.csv_history_quarantine",
) -> DataFrame:
    """Long rows of every complete CSV download, tagged with its id and kept
    per download (partitioned by it); overlong lines go to a quarantine table
    and a download whose header cannot be loaded contributes nothing."""
    manifest = complete_snapshots(read_table(spark, tables_dir, "snapshots"), "csv")
    lines = join_small(
        read_table(spark, tables_dir, "export_lines"), manifest.select("snapshot_id"),
        "snapshot_id", "left_semi",
    )
    out = csv_exports_to_long(lines, config)
    publish(out.quarantine, quarantine_table)
    publish(out.long.select("snapshot_id", *LONG_COLUMNS), table, ("snapshot_id",))
    return spark.table(table)


def quarantine_bad_lines(
    spark: SparkSession, tables_dir: str, config: ExportConfig = DEFAULT,
    table: str = QUARANTINE_TABLE,
) -> DataFrame:
    """Every data line of a loadable CSV download that strict loading would
    reject, with the first reason: too_many_fields, bad_time, bad_measure."""
    parsed = parse_many_exports(read_table(spark, tables_dir, "export_lines"), config, measures=())
    bad = quarantine(parsed, ("too_many_fields", "bad_time", "bad_measure"))
    publish(bad, table)
    return spark.table(table)


def exports_to_wide(
    spark: SparkSession, tables_dir: str, config: ExportConfig = DEFAULT
) -> DataFrame:
    """Wide rows of every loadable CSV download, leniently parsed, each line
    matched to its own download's header."""
    parsed = parse_many_exports(read_table(spark, tables_dir, "export_lines"), config)
    return lenient_rows(parsed.where(~F.col("too_many")), config)


# Reference SQL (DuckDB) for the parquet export jobs, over the tables
# registered as views under their names; tests compare each job with it.

_YEAR_2024_BERLIN = """
  date_heure >= TIMESTAMPTZ '2023-12-31 23:00:00+00'
  AND date_heure < TIMESTAMPTZ '2024-12-31 23:00:00+00'
"""

NEWEST_PARQUET_EXPORT_LONG_SQL = f"""
WITH s AS (
  SELECT snapshot_id FROM (
    SELECT DISTINCT snapshot_id, published_at FROM snapshots
    WHERE status = 'complete' AND file_format = 'parquet')
  ORDER BY published_at DESC, snapshot_id DESC LIMIT 1
), r AS (
  SELECT * FROM readings WHERE snapshot_id = (SELECT snapshot_id FROM s) AND {_YEAR_2024_BERLIN}
)
SELECT date_heure, region, 'eolien_mw' AS filiere, eolien_mw AS consommation FROM r
UNION ALL SELECT date_heure, region, 'solaire_mw', solaire_mw FROM r
UNION ALL SELECT date_heure, region, 'hydraulique_mw', hydraulique_mw FROM r
"""

ALL_READINGS_LONG_OF_YEAR_SQL = f"""
WITH r AS (SELECT * FROM readings WHERE {_YEAR_2024_BERLIN})
SELECT snapshot_id, row_no, date_heure, region, 'eolien_mw' AS filiere,
       eolien_mw AS consommation FROM r
UNION ALL SELECT snapshot_id, row_no, date_heure, region, 'solaire_mw', solaire_mw FROM r
UNION ALL SELECT snapshot_id, row_no, date_heure, region, 'hydraulique_mw', hydraulique_mw FROM r
"""

COMPLETE_PARQUET_HISTORY_LONG_SQL = f"""
WITH r AS (
  SELECT * FROM readings
  WHERE snapshot_id IN (SELECT snapshot_id FROM snapshots
                        WHERE status = 'complete' AND file_format = 'parquet')
    AND {_YEAR_2024_BERLIN}
)
SELECT snapshot_id, date_heure, region, 'eolien_mw' AS filiere, eolien_mw AS consommation
FROM r
UNION ALL SELECT snapshot_id, date_heure, region, 'solaire_mw', solaire_mw FROM r
UNION ALL SELECT snapshot_id, date_heure, region, 'hydraulique_mw', hydraulique_mw FROM r
"""

_CURRENT_ROWS = """
  SELECT * FROM (
    SELECT r.*, row_number() OVER (
        PARTITION BY r.region, r.date_heure
        ORDER BY s.published_at DESC, r.snapshot_id DESC, r.row_no DESC) AS rn
    FROM readings r
    JOIN (SELECT DISTINCT snapshot_id, published_at FROM snapshots
          WHERE status = 'complete') s USING (snapshot_id)
    WHERE r.region IS NOT NULL AND r.date_heure IS NOT NULL)
  WHERE rn = 1
"""

CURRENT_LONG_OF_YEAR_SQL = f"""
WITH r AS (SELECT * FROM ({_CURRENT_ROWS}) WHERE {_YEAR_2024_BERLIN})
SELECT region, date_heure, 'eolien_mw' AS filiere, eolien_mw AS consommation FROM r
UNION ALL SELECT region, date_heure, 'solaire_mw', solaire_mw FROM r
UNION ALL SELECT region, date_heure, 'hydraulique_mw', hydraulique_mw FROM r
"""

STORE_UPSERTED_WITH_NEWEST_PARQUET_SQL = f"""
WITH n AS ({NEWEST_PARQUET_EXPORT_LONG_SQL})
SELECT * FROM n
UNION ALL
SELECT m.date_heure, m.region, m.filiere, m.consommation FROM mix_store m
WHERE NOT EXISTS (
  SELECT 1 FROM n WHERE n.region = m.region AND n.date_heure = m.date_heure
                    AND n.filiere = m.filiere)
"""
