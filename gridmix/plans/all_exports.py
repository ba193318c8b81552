"""Jobs over every complete download, CSV and Parquet together.

A reading comes back in many downloads with revised values. These jobs put the
readings of all complete downloads side by side and pick or keep revisions in
the order in which the downloads were published.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmix.config import REGION, REQUIRED_NAMES, TIME, ExportConfig
from gridmix.operators.filters import filter_year
from gridmix.operators.reshape import to_long
from gridmix.operators.revisions import complete_snapshots, newest_per_key, revision_order
from gridmix.plans.export_jobs import publish_long, without_header
from gridmix.session import join_small, read_table
from gridmix.sinks.catalog import publish
from gridmix.sources.exports import header_check, lenient_rows, parse_many_exports, quarantine

DEFAULT = ExportConfig()
CONSUMPTION = "consommation_mw"
PRODUCING = (
    "thermique_mw", "nucléaire_mw", "eolien_mw", "solaire_mw", "hydraulique_mw", "bioénergies_mw",
)
PUMPING = "pompage_mw"
WITH_CONSUMPTION = replace(
    DEFAULT, measures=(*DEFAULT.measures, CONSUMPTION), required=(*REQUIRED_NAMES, CONSUMPTION)
)
QUARANTINE_TABLE = "energy.all_exports_quarantine"
FAULTS_TABLE = "energy.all_exports_header_faults"
HISTORY_TABLE = "energy.reading_revisions"


def of_complete(rows: DataFrame, snapshots: DataFrame, file_format: str) -> DataFrame:
    """``rows`` of complete downloads of one format."""
    manifest = complete_snapshots(snapshots, file_format).select("snapshot_id")
    return join_small(rows, manifest, "snapshot_id", "left_semi")


def dated(rows: DataFrame, snapshots: DataFrame, config: ExportConfig) -> DataFrame:
    """Rows of the year with a region, with ``published_at`` of their download."""
    rows = filter_year(rows.where(F.col(REGION).isNotNull()), TIME, config.year, config.zone)
    manifest = complete_snapshots(snapshots).select("snapshot_id", "published_at")
    return join_small(rows, manifest, "snapshot_id")


def all_revisions(
    readings: DataFrame, csv_rows: DataFrame, snapshots: DataFrame, config: ExportConfig = DEFAULT
) -> DataFrame:
    """Every reading of the year in any complete download, kept sectors only."""
    columns = ["snapshot_id", "row_no", REGION, TIME, *config.sectors]
    stored = of_complete(readings, snapshots, "parquet").select(*columns)
    rows = stored.unionByName(csv_rows.withColumnRenamed("line_no", "row_no").select(*columns))
    return dated(rows, snapshots, config)


def current_table_all_exports(
    spark: SparkSession, readings: DataFrame, lines: DataFrame, snapshots: DataFrame,
    config: ExportConfig = DEFAULT,
) -> DataFrame:
    """Publish the year's long table from the newest revision of every reading.

    ``lines`` are the CSV downloads' lines, from ``read_export_files`` or the
    stored table. Overlong lines go to a quarantine table and downloads whose
    header cannot be loaded to a table of faults; neither stops the run.
    """
    lines = of_complete(lines, snapshots, "csv")
    parsed = parse_many_exports(lines, config, measures=config.sectors)
    publish(quarantine(parsed), QUARANTINE_TABLE)
    faults = header_check(lines, config).where(~F.col("ok")).unionByName(without_header(lines, config))
    publish(faults, FAULTS_TABLE)
    revisions = all_revisions(readings, lenient_rows(parsed, config), snapshots, config)
    current = newest_per_key(revisions, [REGION, TIME], revision_order())
    published = publish_long(to_long(current, [TIME, REGION], config.sectors, config.sectors), config)
    return published.select(REGION, TIME, "filiere", "consommation")


def revision_history(
    spark: SparkSession, tables_dir: str, config: ExportConfig = DEFAULT,
    table: str = HISTORY_TABLE,
) -> DataFrame:
    """Write every revision of each reading with the period it was valid.

    A download that repeats the values before it brings no revision. At any
    moment the rows with ``valid_from`` at or before it and ``valid_to`` after
    it, or null, are the current table as it stood then. All revisions of a
    reading are moved together once, and both windows use that.
    """
    snapshots = read_table(spark, tables_dir, "snapshots")
    lines = of_complete(read_table(spark, tables_dir, "export_lines"), snapshots, "csv")
    csv_rows = lenient_rows(parse_many_exports(lines, config, measures=config.sectors), config)
    revisions = all_revisions(read_table(spark, tables_dir, "readings"), csv_rows, snapshots, config)
    together = revisions.repartition(REGION, TIME)
    offered = newest_per_key(together, [REGION, TIME, "snapshot_id"], [F.col("row_no").desc()])

    in_order = Window.partitionBy(REGION, TIME).orderBy("published_at", "snapshot_id")
    values = F.struct(*config.sectors)
    changed = offered.withColumn("before", F.lag(values).over(in_order)).where(~F.col("before").eqNullSafe(values))
    history = changed.select(
        REGION,
        TIME,
        F.row_number().over(in_order).cast("bigint").alias("revision"),
        "snapshot_id",
        F.col("published_at").alias("valid_from"),
        F.lead("published_at").over(in_order).alias("valid_to"),
        *config.sectors,
    )
    publish(history, table, (REGION, TIME))
    return spark.table(table)


def consumption_and_production(
    spark: SparkSession, tables_dir: str, config: ExportConfig = WITH_CONSUMPTION
) -> DataFrame:
    """Consumption, production and pumping per region and instant of the year.

    From the newest CSV line of each; only downloads that report consumption
    take part. Production sums the producing sectors' values, null if there
    are none; pumping is a draw and stands apart.
    """
    snapshots = read_table(spark, tables_dir, "snapshots")
    lines = of_complete(read_table(spark, tables_dir, "export_lines"), snapshots, "csv")
    rows = lenient_rows(parse_many_exports(lines, config), config).withColumnRenamed("line_no", "row_no")
    newest = newest_per_key(dated(rows, snapshots, config), [REGION, TIME], revision_order())
    total = sum((F.coalesce(F.col(m), F.lit(0.0)) for m in PRODUCING), F.lit(0.0))
    return newest.select(
        REGION,
        TIME,
        F.col(CONSUMPTION).alias("consumption_mw"),
        F.when(F.coalesce(*PRODUCING).isNotNull(), total).alias("production_mw"),
        F.col(PUMPING).alias("pumping_mw"),
    )
