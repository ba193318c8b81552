"""Download manifest and revision handling.

Every download is one snapshot. Snapshots overlap in time, so one reading
(region, instant) appears in several of them with revised values; these
operators pick the newest revision and compare or merge revisions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmix.config import PARQUET_MEASURES, REGION, SECTOR, TIME
from gridmix.session import join_small

MANIFEST_COLUMNS = ("snapshot_id", "published_at", "file_format", "status")


def complete_snapshots(snapshots: DataFrame, file_format: str | None = None) -> DataFrame:
    """Complete downloads, one record each even when a retry wrote it twice."""
    df = snapshots.where(F.col("status") == "complete")
    if file_format is not None:
        df = df.where(F.col("file_format") == file_format)
    return df.select(*MANIFEST_COLUMNS).dropDuplicates(["snapshot_id"])


def newest_snapshot(snapshots: DataFrame, file_format: str | None = None) -> DataFrame:
    """The newest complete download: latest ``published_at``, ties to the
    larger ``snapshot_id``. One row, or none when nothing is complete.

    A top-1 over the manifest (Spark keeps one candidate per partition and
    merges them), independent of record arrival order.
    """
    return (
        complete_snapshots(snapshots, file_format)
        .orderBy(F.col("published_at").desc(), F.col("snapshot_id").desc())
        .limit(1)
        .select("snapshot_id", "published_at", "file_format")
    )


def newest_snapshot_id(snapshots: DataFrame, file_format: str | None = None) -> int | None:
    """Id of the newest complete download (one row brought to the driver)."""
    row = newest_snapshot(snapshots, file_format).first()
    return None if row is None else int(row["snapshot_id"])


def revision_order(snapshot_published_at: str = "published_at") -> list[Column]:
    """Newest-first ordering of revisions: snapshot time, snapshot id, row."""
    return [
        F.col(snapshot_published_at).desc(),
        F.col("snapshot_id").desc(),
        F.col("row_no").desc(),
    ]


def newest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key group under ``order``.

    Planned as row_number() = 1, which Spark turns into a partial per-key
    top-1 before the shuffle (WindowGroupLimit), so each task ships at most
    one candidate per key it holds.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def latest_readings(
    readings: DataFrame,
    snapshots: DataFrame,
    measures: Sequence[str] = PARQUET_MEASURES,
) -> DataFrame:
    """Current wide table: the newest revision of each (region, instant).

    Revisions come from complete snapshots only, ordered by snapshot
    ``published_at`` then ``snapshot_id``; within one snapshot the largest
    ``row_no`` wins. All values come from the winning row, nulls included.
    The manifest side (one row per download) is broadcast after a size check.
    """
    cols = [REGION, TIME, "snapshot_id", "row_no", *measures]
    rows = readings.where(F.col(REGION).isNotNull() & F.col(TIME).isNotNull()).select(*cols)
    manifest = complete_snapshots(snapshots).select("snapshot_id", "published_at")
    tagged = join_small(rows, manifest, "snapshot_id")
    return newest_per_key(tagged, [REGION, TIME], revision_order()).select(*cols)


def last_row_per_key(readings: DataFrame, snapshot_id: int, measures: Sequence[str]) -> DataFrame:
    """One snapshot's rows with non-null keys, the largest row_no per key."""
    rows = readings.where(
        (F.col("snapshot_id") == F.lit(snapshot_id))
        & F.col(REGION).isNotNull()
        & F.col(TIME).isNotNull()
    ).select(REGION, TIME, "row_no", *measures)
    return newest_per_key(rows, [REGION, TIME], [F.col("row_no").desc()]).drop("row_no")


def snapshot_diff(
    readings: DataFrame,
    old_id: int,
    new_id: int,
    measures: Sequence[str] = PARQUET_MEASURES,
) -> DataFrame:
    """Readings added, removed or changed between two downloads.

    Keys compare as stored; a measure changes when it differs null-safely
    (null equals null, null differs from a number). Unchanged keys are left
    out.
    """
    a = last_row_per_key(readings, old_id, measures)
    b = last_row_per_key(readings, new_id, measures)
    a = a.select(REGION, TIME, F.struct(*measures).alias("a"), F.lit(True).alias("in_a"))
    b = b.select(REGION, TIME, F.struct(*measures).alias("b"), F.lit(True).alias("in_b"))
    both = a.join(b, [REGION, TIME], "full_outer")
    same = F.lit(True)
    for m in measures:
        same = same & F.col(f"a.{m}").eqNullSafe(F.col(f"b.{m}"))
    change = (
        F.when(F.col("in_a").isNull(), F.lit("added"))
        .when(F.col("in_b").isNull(), F.lit("removed"))
        .when(~same, F.lit("changed"))
    )
    return both.select(REGION, TIME, change.alias("change")).where(F.col("change").isNotNull())


def upsert_long(store: DataFrame, new_rows: DataFrame) -> DataFrame:
    """New long rows plus every stored row whose (region, instant, sector)
    matches none of them. Equality is exact, so stored rows with a null
    region or instant are always kept; repeated rows stay as they are."""
    keys = [REGION, TIME, SECTOR]
    new_keys = new_rows.select(*keys).where(
        F.col(REGION).isNotNull() & F.col(TIME).isNotNull()
    ).distinct()
    kept = store.join(new_keys, keys, "left_anti")
    return kept.select(*store.columns).unionByName(new_rows.select(*store.columns))
