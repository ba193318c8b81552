"""Operators on small frames built in the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridmix.functions.headers import normalize_label
from gridmix.functions.times import parse_instant, render_local_iso
from gridmix.operators.filters import filter_equal, filter_facet, filter_in, filter_year
from gridmix.operators.reshape import to_long
from gridmix.operators.series import collect_series, first_seen, stack_bands

HEADER_VECTORS = [
    (" Région ", "région"),
    ("Date - Heure", "date_heure"),
    ("Date-Heure", "date-heure"),
    ("Taux (%)", "taux"),
    ("Taux(%)", "taux%"),
    ("Solde éch. (MW)", "solde_éch._mw"),
    ("A  B", "a__b"),
    ("( A )", "_a_"),
]


def test_header_vectors(spark):
    df = spark.createDataFrame([(a,) for a, _ in HEADER_VECTORS], "label string")
    got = [r.name for r in df.select(normalize_label(F.col("label")).alias("name")).collect()]
    assert got == [b for _, b in HEADER_VECTORS]


TIME_CASES = [
    ("2024-01-01T00:00:00+01:00", dt.datetime(2023, 12, 31, 23)),
    ("2024-06-01 12:00:00", dt.datetime(2024, 6, 1, 10)),
    ("2024-10-27T02:00:00", dt.datetime(2024, 10, 27, 0)),
    ("2024-03-31T02:15:00", dt.datetime(2024, 3, 31, 1, 15)),
    ("2024-06-01T12:00:00Z", dt.datetime(2024, 6, 1, 12)),
    ("2024-06-01T12:00:00-03:30", dt.datetime(2024, 6, 1, 15, 30)),
    ("01/06/2024 12:00", None),
    (" 2024-06-01T12:00:00", None),
    ("2024-02-30T12:00:00", None),
    ("2024-06-01T12:00", None),
]


def test_parse_instant(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIME_CASES], "text string")
    got = [r.i for r in df.select(parse_instant(F.col("text")).alias("i")).collect()]
    assert got == [want for _, want in TIME_CASES]


def test_render_local_time_round_trips(spark):
    instants = [dt.datetime(2024, 10, 27, 0), dt.datetime(2024, 10, 27, 1),
                dt.datetime(2024, 3, 31, 0, 45), dt.datetime(2024, 3, 31, 1),
                dt.datetime(2023, 12, 31, 23)]
    df = spark.createDataFrame([(t,) for t in instants], "t timestamp")
    out = df.select("t", render_local_iso(F.col("t")).alias("text"))
    out = out.select("t", "text", parse_instant(F.col("text")).alias("back")).collect()
    assert [r.text for r in out] == [
        "2024-10-27T02:00:00+02:00", "2024-10-27T02:00:00+01:00",
        "2024-03-31T01:45:00+01:00", "2024-03-31T03:00:00+02:00",
        "2024-01-01T00:00:00+01:00",
    ]
    assert all(r.back == r.t for r in out)


def test_render_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 7, 1, 10),)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        text = df.select(render_local_iso(F.col("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert text == "2024-07-01T12:00:00+02:00"


@pytest.fixture
def regions(spark):
    return spark.createDataFrame(
        [("Bretagne",), ("bretagne",), ("Bretagne ",), (None,), ("Île-de-France",)],
        "region string",
    )


def test_facet_and_equality_filters(regions):
    assert filter_facet(regions, "region", []).count() == 5
    assert filter_facet(regions, "region", ["Bretagne", "Bretagne"]).count() == 1
    assert filter_facet(regions, "region", [None]).count() == 0
    assert filter_equal(regions, "region", "Bretagne").count() == 1
    assert filter_equal(regions, "region", None).count() == 0
    assert filter_equal(regions, "region", "Nowhere").count() == 0
    assert filter_in(regions, "region", []).count() == 0


def test_year_filter_cuts_in_the_zone(spark):
    times = [dt.datetime(2023, 12, 31, 22, 59), dt.datetime(2023, 12, 31, 23),
             dt.datetime(2024, 12, 31, 22, 59), dt.datetime(2024, 12, 31, 23), None]
    df = spark.createDataFrame([(t,) for t in times], "date_heure timestamp")
    kept = [r.date_heure for r in filter_year(df).collect()]
    assert kept == times[1:3]


def test_unpivot_keeps_nulls_and_early_sector_filter_agrees(spark):
    df = spark.createDataFrame(
        [(1, None, 2.0, -1.0), (2, 3.0, None, None)], "id int, a double, b double, c double"
    )
    all_long = to_long(df, ["id"], ["a", "b", "c"], keep=None, name_col="k", value_col="v")
    assert all_long.count() == 6
    early = to_long(df, ["id"], ["a", "b", "c"], keep=["c", "a"], name_col="k", value_col="v")
    late = all_long.where(F.col("k").isin("a", "c"))
    assert sorted(early.collect()) == sorted(late.collect())
    assert to_long(df, ["id"], ["a", "b", "c"], keep=[], name_col="k", value_col="v").count() == 0
    with pytest.raises(ValueError):
        to_long(df, ["id"], ["a", "missing"])


def long_frame(spark, rows):
    return spark.createDataFrame(
        rows, "date_heure timestamp, region string, filiere string, consommation double"
    )


def test_stack_sums_repeats_and_orders_sectors(spark):
    t = dt.datetime(2024, 1, 1)
    df = long_frame(spark, [
        (t, "R", "hydraulique_mw", 10.0), (t, "R", "solaire_mw", None),
        (t, "R", "eolien_mw", 1.0), (t, "R", "eolien_mw", 2.0), (t, "R", "autre", 5.0),
        (None, "R", "eolien_mw", 7.0), (t, "R", "solaire_mw", None),
    ])
    got = {(r.date_heure, r.filiere): (r.consommation, r.stack_lower, r.stack_upper)
           for r in stack_bands(df).collect()}
    assert got == {
        (t, "eolien_mw"): (3.0, 0.0, 3.0),
        (t, "solaire_mw"): (None, 3.0, 3.0),
        (t, "hydraulique_mw"): (10.0, 3.0, 13.0),
        (t, "autre"): (5.0, 13.0, 18.0),
        (None, "eolien_mw"): (7.0, 0.0, 7.0),
    }


def test_series_order_keeps_repeats_and_nulls(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    df = long_frame(spark, [
        (t2, "R", "eolien_mw", 1.0), (t1, "R", "eolien_mw", 5.0), (None, "R", "eolien_mw", 3.0),
        (t1, "R", "eolien_mw", None), (t1, "R", "eolien_mw", 2.0), (t1, "R", "eolien_mw", 2.0),
    ])
    points = collect_series(df).first().points
    assert [(p.date_heure, p.consommation) for p in points] == [
        (None, 3.0), (t1, None), (t1, 2.0), (t1, 2.0), (t1, 5.0), (t2, 1.0)]


def test_first_seen_positions(spark):
    df = spark.createDataFrame(
        [(5, "B"), (1, "A"), (7, None), (3, "B"), (9, "A")], "row_no long, region string"
    )
    got = [tuple(r) for r in first_seen(df).orderBy("position").collect()]
    assert got == [("A", 1, 1), ("B", 3, 2), (None, 7, 3)]


def test_guarded_join_gives_the_same_rows_either_way(spark):
    from gridmix.session import join_small

    big = spark.range(1000).select((F.col("id") % 7).alias("k"), "id")
    small = spark.createDataFrame([(k, f"v{k}") for k in range(5)], "k long, v string")
    broadcast = join_small(big, small, "k")
    shuffled = join_small(big, small, "k", limit=0)
    assert "BroadcastExchange" in broadcast._jdf.queryExecution().executedPlan().toString()
    assert sorted(broadcast.collect()) == sorted(shuffled.collect())
    assert broadcast.count() == len([i for i in range(1000) if i % 7 < 5])


def test_chunked_series_concatenate_to_the_whole_series(spark, small):
    long = spark.read.parquet(f"{small}/mix_store.parquet").where("region is not null")
    whole = {(r.region, r.filiere): [tuple(p) for p in r.points]
             for r in collect_series(long, keys=("region", "filiere")).collect()}
    chunks = collect_series(long, keys=("region", "filiere"), chunk_seconds=7 * 86_400)
    joined = {}
    for r in sorted(chunks.collect(),
                    key=lambda r: (r.region, r.filiere, r.chunk_start is not None,
                                   r.chunk_start or dt.datetime.min)):
        joined.setdefault((r.region, r.filiere), []).extend(tuple(p) for p in r.points)
    assert joined == whole
    assert chunks.count() > len(whole)
