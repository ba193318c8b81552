"""The CSV export-to-long transform on small exports built in the tests.

Every export line in this module is made up for the tests, including the
deliberately broken ones.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridmix.operators.series import stack_bands
from gridmix.operators.filters import filter_equal
from gridmix.plans.export_jobs import csv_exports_to_long, csv_lines_to_long
from gridmix.sources.exports import ExportFormatError, parse_single_export
from lines import GOLDEN, export_lines

ARA = "Auvergne-Rhône-Alpes"


def long_of(spark, lines, strict=True):
    long, bad = csv_lines_to_long(spark, export_lines(spark, {1: lines}), strict=strict)
    return long, bad


def test_golden_export_gives_three_rows_per_reading_of_the_year(spark):
    long, _ = long_of(spark, GOLDEN)
    rows = long.collect()
    assert len(rows) == 18
    assert sum(r.consommation is None for r in rows) == 4
    assert sum(r.consommation or 0 for r in rows) == 12473
    assert {r.filiere for r in rows} == {"eolien_mw", "solaire_mw", "hydraulique_mw"}
    # The first row is 2023 in UTC but 2024 in Berlin; the last is the reverse.
    instants = {r.date_heure for r in rows}
    assert dt.datetime(2023, 12, 31, 23, 0) in instants
    assert dt.datetime(2024, 12, 31, 23, 0) not in instants


def test_golden_stack_bands_of_one_region(spark):
    long, _ = long_of(spark, GOLDEN)
    bands = stack_bands(filter_equal(long, "region", ARA)).collect()
    got = {(r.date_heure, r.filiere): (r.stack_lower, r.stack_upper) for r in bands}
    t1, t2 = dt.datetime(2024, 3, 31, 0, 45), dt.datetime(2024, 3, 31, 1, 0)
    t3, t4 = dt.datetime(2024, 10, 27, 0, 0), dt.datetime(2024, 10, 27, 1, 0)
    assert got == {
        (t1, "eolien_mw"): (0, 200), (t1, "solaire_mw"): (200, 200),
        (t1, "hydraulique_mw"): (200, 3200),
        (t2, "eolien_mw"): (0, 0), (t2, "solaire_mw"): (0, 5), (t2, "hydraulique_mw"): (5, 3105),
        (t3, "eolien_mw"): (0, 150), (t3, "solaire_mw"): (150, 148),
        (t3, "hydraulique_mw"): (148, 2648),
        (t4, "eolien_mw"): (0, 160), (t4, "solaire_mw"): (160, 160),
        (t4, "hydraulique_mw"): (160, 2560),
    }


def test_byte_order_mark_and_crlf_change_nothing(spark):
    dirty = ["\ufeff" + GOLDEN[0] + "\r"] + [line + "\r" for line in GOLDEN[1:]]
    a = long_of(spark, GOLDEN)[0].collect()
    b = long_of(spark, dirty)[0].collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_null_tokens_become_null_never_nan(spark):
    head = GOLDEN[0]
    body = [
        f"1;X;2024-06-01T12:00:00+02:00;1;2;{tok};{tok};{tok};4;5;6;7"
        for tok in ("NA", "N/A", "NaN", "null", "nan", "NULL", "#N/A", "None", "")
    ]
    rows = long_of(spark, [head, *body])[0].collect()
    assert len(rows) == 27
    assert all(r.consommation is None for r in rows)


def test_empty_measure_column_reads_as_null_doubles(spark):
    head = GOLDEN[0]
    body = ["1;X;2024-06-01T12:00:00+02:00;;;;;;;;;", "1;Y;2024-06-01T12:15:00+02:00;;;;;;;;;"]
    long = long_of(spark, [head, *body])[0]
    assert dict(long.dtypes)["consommation"] == "double"
    assert long.where(F.col("consommation").isNotNull()).count() == 0


def test_bad_measure_text_fails_strict_and_is_null_when_lenient(spark):
    lines = [GOLDEN[0], "1;X;2024-06-01T12:00:00+02:00;1;2;n.d.;3;4;5;6;7;8"]
    with pytest.raises(Exception, match="non-numeric measure"):
        long_of(spark, lines)[0].collect()
    rows = long_of(spark, lines, strict=False)[0].collect()
    assert {r.filiere: r.consommation for r in rows} == {
        "eolien_mw": None, "solaire_mw": 3.0, "hydraulique_mw": 4.0,
    }


def test_bad_measure_in_a_discarded_sector_is_not_an_error(spark):
    lines = [GOLDEN[0], "1;X;2024-06-01T12:00:00+02:00;n.d.;2;1;3;4;5;6;7;8"]
    assert long_of(spark, lines)[0].count() == 3


def test_time_texts(spark):
    lines = [
        GOLDEN[0],
        "1;A;;1;2;3;4;5;6;7;8;9",  # empty time: null, then outside the year
        "1;B;2024-06-01 12:00:00;1;2;3;4;5;6;7;8;9",  # no offset: Berlin local time
        "1;C;2024-10-27T02:30:00;1;2;3;4;5;6;7;8;9",  # repeated hour: earlier instant
        "1;D;2024-03-31T02:30:00;1;2;3;4;5;6;7;8;9",  # skipped hour: winter offset
        "1;E;2024-06-01T10:00:00Z;1;2;3;4;5;6;7;8;9",
    ]
    rows = long_of(spark, lines)[0].where("filiere = 'eolien_mw'").collect()
    got = {r.region: r.date_heure for r in rows}
    assert got == {
        "B": dt.datetime(2024, 6, 1, 10, 0),
        "C": dt.datetime(2024, 10, 27, 0, 30),
        "D": dt.datetime(2024, 3, 31, 1, 30),
        "E": dt.datetime(2024, 6, 1, 10, 0),
    }


def test_unparseable_time_fails_strict_and_is_dropped_when_lenient(spark):
    lines = [GOLDEN[0], "1;A;01/06/2024 12:00;1;2;3;4;5;6;7;8;9", GOLDEN[2]]
    with pytest.raises(Exception, match="unparseable time"):
        long_of(spark, lines)[0].collect()
    assert long_of(spark, lines, strict=False)[0].count() == 3


def test_missing_pompage_column_fails(spark):
    head = GOLDEN[0].replace(";Pompage (MW)", "")
    with pytest.raises(ExportFormatError, match="pompage_mw"):
        long_of(spark, [head, "2;X;2024-06-01T12:00:00+02:00;1;2;3;4;5;6;7;8"])


def test_two_labels_with_one_name_fail(spark):
    head = GOLDEN[0] + ";EOLIEN (MW)"
    with pytest.raises(ExportFormatError, match="eolien_mw"):
        long_of(spark, [head, GOLDEN[1] + ";1"])


def test_short_rows_pad_and_long_rows_fail_or_are_quarantined(spark):
    short = "2;Bretagne;2024-06-01T12:00:00+02:00;80;;900"
    long_line = GOLDEN[2] + ";extra"
    rows = long_of(spark, [GOLDEN[0], short])[0].collect()
    assert {r.filiere: r.consommation for r in rows} == {
        "eolien_mw": 900.0, "solaire_mw": None, "hydraulique_mw": None,
    }
    with pytest.raises(Exception, match="too many fields"):
        long_of(spark, [GOLDEN[0], long_line])[0].collect()
    out, bad = long_of(spark, [GOLDEN[0], long_line, GOLDEN[3]], strict=False)
    assert out.count() == 3
    assert [tuple(r) for r in bad.collect()] == [(1, 1, "too_many_fields", long_line)]


def test_quoted_field_with_separator_and_doubled_quotes(spark):
    lines = [GOLDEN[0], '2;"x ""q"";y";2024-06-01T12:00:00+02:00;1;2;3;4;5;6;7;8;9']
    rows = long_of(spark, lines)[0].collect()
    assert {r.region for r in rows} == {'x "q";y'}
    assert {r.consommation for r in rows} == {3.0, 4.0, 5.0}


def test_repeated_lines_stay(spark):
    assert long_of(spark, GOLDEN + [GOLDEN[2]])[0].count() == 21


def test_header_only_and_empty_export(spark):
    long, _ = long_of(spark, [GOLDEN[0]])
    assert long.count() == 0
    assert long.columns == ["date_heure", "region", "filiere", "consommation"]
    empty = csv_lines_to_long(spark, export_lines(spark, {1: []}).where("false"))[0]
    assert empty.count() == 0
    assert empty.columns == ["date_heure", "region", "filiere", "consommation"]


def test_column_order_follows_each_header(spark):
    cols = GOLDEN[0].split(";")
    order = list(reversed(range(len(cols))))
    swapped = [";".join(line.split(";")[i] for i in order) for line in GOLDEN]
    a = long_of(spark, GOLDEN)[0].collect()
    b = long_of(spark, swapped)[0].collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_parse_reads_each_line_once(spark):
    parsed = parse_single_export(export_lines(spark, {1: GOLDEN}))
    plan = parsed.where("too_many")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("split(") == 1


def test_long_quoted_comment_is_read_whole(spark):
    head = GOLDEN[0] + ";Commentaire"
    comment = '"' + ('note; ""x"" ' * 8000) + '"'
    line = "1;X;2024-06-01T12:00:00+02:00;1;2;3;4;5;6;7;8;9;" + comment
    parsed = parse_single_export(export_lines(spark, {1: [head, line]}))
    row = parsed.first()
    assert row.n_fields == 13 and not row.too_many
    assert row.eolien_mw == 3.0
    rows = long_of(spark, [head, line])[0].collect()
    assert len(rows) == 3


def test_a_download_without_header_line_is_reported(spark):
    lines = spark.createDataFrame(
        [(7, i, x) for i, x in enumerate(GOLDEN)] + [(8, 1, GOLDEN[1])], "snapshot_id bigint, line_no bigint, line string")
    out = csv_exports_to_long(lines)
    assert {r.snapshot_id for r in out.long.select("snapshot_id").distinct().collect()} <= {7}
    assert [r.snapshot_id for r in out.faults.collect()] == [8]
