"""One name for each region code, whatever spellings the exports hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmix.config import REGION
from gridmix.operators.audits import fold_name
from gridmix.session import join_small, work_dir

CODE = "code_zone"


def code_names(spellings: DataFrame) -> DataFrame:
    """The most frequent spelling of each code; ties go to the first by code points.

    ``spellings`` has one row per code and region value with its number of ``rows``.
    """
    known = spellings.where(F.col(CODE).isNotNull() & F.col(REGION).isNotNull())
    best = F.min(F.struct((-F.col("rows")).alias("order"), F.col(REGION).alias("name")))
    return known.groupBy(CODE).agg(best["name"].alias("name"))


def repair_region_names(readings: DataFrame) -> DataFrame:
    """Readings with one region name per code, and ``repaired``: whether a row changed.

    A row with a code takes the code's name, also where it had none. A row without
    a code but with a region takes code and name of the smallest code whose name is
    the same after folding (Unicode form, case and surrounding spaces). Rows that
    match nothing stay as they are. Repairing the result again changes nothing.

    The readings are counted once per code and spelling; that small table is kept,
    and all names are worked out and folded from it. The readings are not shuffled
    while the names are few enough to be broadcast.
    """
    work_dir(readings.sparkSession)  # names the folder that checkpoints go to
    spellings = readings.groupBy(CODE, REGION).agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    names = code_names(spellings)
    first = F.min(F.struct(F.col(CODE).alias("found_code"), F.col("name").alias("found_name")))
    by_key = names.groupBy(fold_name("name").alias("key")).agg(first.alias("found"))
    without_code = spellings.where(F.col(CODE).isNull() & F.col(REGION).isNotNull())
    found = without_code.select(F.col(REGION).alias("uncoded"), fold_name(REGION).alias("key")).join(by_key, "key")

    rows = readings.withColumn("uncoded", F.when(F.col(CODE).isNull(), F.col(REGION)))
    rows = join_small(rows, names, CODE, how="left")
    rows = join_small(rows, found.select("uncoded", "found.*"), "uncoded", how="left")
    code = F.coalesce(CODE, "found_code")
    region = F.coalesce("name", "found_name", REGION)
    changed = ~(code.eqNullSafe(F.col(CODE)) & region.eqNullSafe(F.col(REGION)))
    new = {CODE: code.alias(CODE), REGION: region.alias(REGION)}
    return rows.select(*(new.get(c, F.col(c)) for c in readings.columns), changed.alias("repaired"))
