"""The export-to-long transform and the stacked mix on a wide table derived
from the shared ``events`` table by fixed integer rules, against totals
worked out for those rules.

Regions, anchors and measures below are invented for the test: region by
event_id % 5, a quarter-hour step by event_id div 20 from one of four UTC
anchors (both year boundaries and both clock changes), measures from the
event value.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridmix.config import CSV_MEASURES
from gridmix.operators.filters import filter_equal
from gridmix.operators.series import stack_bands
from gridmix.plans.export_jobs import wide_to_long

REGIONS = ["Auvergne-Rhône-Alpes", "Bretagne", "Île-de-France", "Occitanie",
           "Provence-Alpes-Côte d'Azur"]
ANCHORS = [dt.datetime(2023, 12, 31, 22), dt.datetime(2024, 3, 31, 0),
           dt.datetime(2024, 10, 27, 0), dt.datetime(2024, 12, 31, 22)]

# scale: (wide rows, long rows, null values, value sum, stacked rows, sum of stack_upper)
EXPECTED = {
    "sf0.001": (1000, 2250, 21, 2112199, 450, 683595),
    "sf0.01": (10000, 22500, 203, 21531470, 4500, 6666041),
}


def derived_wide(spark, folder):
    events = spark.read.parquet(f"{folder}/events.parquet")
    r = F.col("event_id") % 5
    block = (F.col("event_id") / 5).cast("long") % 4
    step = (F.col("event_id") / 20).cast("long")
    c = F.round(F.col("value") * 100).cast("long")
    region = F.element_at(F.array(*[F.lit(x) for x in REGIONS]), (r + 1).cast("int"))
    anchor = F.element_at(F.array(*[F.lit(a) for a in ANCHORS]), (block + 1).cast("int"))
    measures = {
        "thermique_mw": c % 900,
        "nucléaire_mw": F.when(r != 1, c % 9000),
        "eolien_mw": F.when(F.col("event_id") % 37 != 0, c % 1500),
        "solaire_mw": c % 400 - 5,
        "hydraulique_mw": (c * 7) % 4000,
        "pompage_mw": -(c % 300),
        "bioénergies_mw": F.col("user_id") % 120,
    }
    return events.select(
        region.alias("region"),
        (anchor + F.make_dt_interval(mins=(step * 15).cast("int"))).alias("date_heure"),
        *[measures[m].cast("double").alias(m) for m in CSV_MEASURES],
    )


@pytest.mark.parametrize("scale", sorted(EXPECTED))
def test_totals_of_the_derived_table(spark, scale):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    wide_rows, long_rows, nulls, total, stacked_rows, upper_sum = EXPECTED[scale]
    wide = derived_wide(spark, folder)
    assert wide.count() == wide_rows
    long = wide_to_long(wide, CSV_MEASURES)
    got = long.agg(
        F.count(F.lit(1)), F.count_if(F.col("consommation").isNull()), F.sum("consommation")
    ).first()
    assert tuple(got) == (long_rows, nulls, total)
    bands = stack_bands(filter_equal(long, "region", REGIONS[0]))
    got = bands.agg(F.count(F.lit(1)), F.sum("stack_upper")).first()
    assert tuple(got) == (stacked_rows, upper_sum)
