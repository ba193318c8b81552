"""Building requests and the run from request to published table.

Export lines and region names in this module are made up for the tests.
"""

from __future__ import annotations

from urllib.parse import parse_qsl, quote

import duckdb
import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from gridmix.plans import daily_run
from gridmix.plans.export_jobs import csv_lines_to_long
from lines import GOLDEN, export_lines

FEED = "https://feed.example/exports/csv"


def answered(lines):
    def fetch(spark, urls):
        every = F.explode(F.array(*map(F.lit, urls))).alias("url")
        return export_lines(spark, {1: lines}).select(every, "line_no", "line")
    return fetch


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_one_request_per_year_and_region(spark, request, folder):
    tables = request.getfixturevalue(folder)
    pairs = duckdb.sql(
        f"SELECT DISTINCT data_year, time_zone, region FROM '{tables}/snapshots.parquet', "
        f"(SELECT DISTINCT region FROM '{tables}/mix_store.parquet' WHERE region IS NOT NULL)"
    ).fetchall()

    def query(year, zone, region):
        name = region.replace("\\", "\\\\").replace('"', '\\"')
        values = [("lang", "fr"), ("refine", f'date_heure:"{year}"'), ("refine", f'libelle_region:"{name}"'),
                  ("facet", 'facet(name="libelle_region", disjunctive=true)'), ("timezone", zone),
                  ("use_labels", "true"), ("delimiter", ";")]
        return "&".join(f"{k}={quote(v, safe='-._~()')}" for k, v in values)

    rows = daily_run.export_requests(spark, tables).collect()
    assert sorted(map(tuple, rows)) == sorted((*p, query(*p)) for p in pairs)
    whole = daily_run.export_requests(spark, tables, by_region=False).collect()
    assert all(r.region is None and "libelle_region:" not in r.query for r in whole)


def test_odd_region_names_survive_encoding(spark):
    name = 'a"b\\c +*~(é)&='
    row = spark.range(1).select(daily_run.request_query(F.lit(2024), F.lit("UTC"), F.lit(name)).alias("q")).first()
    assert ("refine", 'libelle_region:"a\\"b\\\\c +*~(é)&="') in parse_qsl(row.q)


def test_run_publishes_the_answer_and_repeats_it(spark):
    wanted = spark_rows(csv_lines_to_long(spark, export_lines(spark, {1: GOLDEN}))[0])
    for _ in range(2):
        assert spark_rows(daily_run.fetch_and_publish(spark, FEED, fetch=answered(GOLDEN))) == wanted


def test_selected_regions_come_once(spark):
    found = daily_run.fetch_and_publish(spark, FEED, ["Bretagne", "Nowhere", "Bretagne"], fetch=answered(GOLDEN))
    assert {(r.region, r.consommation) for r in found.collect()} == {("Bretagne", 900.0), ("Bretagne", 0.0), ("Bretagne", 60.0)}
    assert found.count() == 3
