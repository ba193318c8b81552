"""Region names repaired from their codes, on small rows that show each rule."""

from __future__ import annotations

from gridmix.operators.region_names import repair_region_names

ROWS = [
    (1, 7, "Nord"), (2, 7, "Nord"), (3, 7, "NORD "), (4, 7, None),  # most rows say Nord
    (5, 8, "Sud"), (6, 8, "Est"),  # a tie goes to the first by code points
    (7, 9, None),  # a code without a name
    (8, None, " nord"), (9, None, "Ouest"), (10, None, None),
    (11, 5, "nord"),  # a smaller code with the same folded name
    (12, None, "Ést"), (13, 4, "Ést"),
]
WANTED = {
    1: (7, "Nord", False), 2: (7, "Nord", False), 3: (7, "Nord", True), 4: (7, "Nord", True),
    5: (8, "Est", True), 6: (8, "Est", False), 7: (9, None, False),
    8: (5, "nord", True), 9: (None, "Ouest", False), 10: (None, None, False), 11: (5, "nord", False),
    12: (4, "Ést", True), 13: (4, "Ést", False),
}


def found(df):
    return {r.row_no: (r.code_zone, r.region, r.repaired) for r in df.collect()}


def test_each_rule_and_a_second_repair(spark):
    rows = spark.createDataFrame(ROWS, "row_no bigint, code_zone bigint, region string")
    once = repair_region_names(rows)
    assert once.count() == len(ROWS) and found(once) == WANTED
    again = repair_region_names(once.drop("repaired"))
    assert found(again) == {k: (code, name, False) for k, (code, name, _) in WANTED.items()}


def test_no_readings(spark):
    empty = spark.createDataFrame([], "row_no bigint, code_zone bigint, region string")
    assert repair_region_names(empty).collect() == []
