"""Properties of the reshaping and stacking operators on generated rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gridmix.config import PARQUET_MEASURES, SECTORS
from gridmix.operators.reshape import to_long
from gridmix.operators.series import stack_bands
from gridmix.plans.export_jobs import parquet_rows_to_long

BASE = dt.datetime(2023, 12, 31, 22, 0)
values = st.one_of(st.none(), st.integers(-500, 5000).map(lambda v: v / 4))
readings = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", "a", None]),
        st.one_of(st.none(), st.integers(0, 8).map(lambda k: BASE + dt.timedelta(minutes=15 * k))),
        *[values for _ in PARQUET_MEASURES],
    ),
    max_size=30,
)
SCHEMA = "region string, date_heure timestamp, " + ", ".join(
    f"{m} double" for m in PARQUET_MEASURES
)
SLOW = settings(max_examples=15, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(readings)
def test_three_rows_per_reading_of_the_year(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    in_year = [r for r in rows if r[1] is not None and r[1] >= dt.datetime(2023, 12, 31, 23)]
    assert parquet_rows_to_long(df).count() == 3 * len(in_year)


@SLOW
@given(readings)
def test_early_and_late_sector_filters_agree(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    ids = ["region", "date_heure"]
    early = to_long(df, ids, PARQUET_MEASURES, SECTORS)
    late = to_long(df, ids, PARQUET_MEASURES, None).where(
        "filiere in ('eolien_mw', 'solaire_mw', 'hydraulique_mw')")
    assert Counter(map(tuple, early.collect())) == Counter(map(tuple, late.collect()))


@SLOW
@given(readings, st.integers(1, 5))
def test_top_band_is_the_total_whatever_the_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    long = to_long(df, ["region", "date_heure"], PARQUET_MEASURES, SECTORS)
    bands = stack_bands(long).collect()
    totals = defaultdict(float)
    for r in long.collect():
        totals[(r.region, r.date_heure)] += r.consommation or 0.0
    # Hydro is the last band of every instant, so its upper edge is the total.
    tops = {(b.region, b.date_heure): b.stack_upper for b in bands if b.filiere == "hydraulique_mw"}
    assert tops == dict(totals)
