"""Hard negatives against all scores in plain Python."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridmix.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<double>, label int, score string, vector string"


def brute_force(rows: list[tuple], step: int) -> list[tuple]:
    known = {}
    for vec_id, vector, label in rows:
        if vector is not None and label is not None and all(x is not None and np.isfinite(x) for x in vector):
            row = (label, [int(np.floor(256 * x)) for x in vector])
            known[vec_id] = min(known.get(vec_id, row), row)
    found = []
    for anchor, (label, vector) in known.items():
        if anchor % step:
            continue
        scores = {i: sum(a * b for a, b in zip(vector, v)) for i, (_, v) in known.items() if len(v) == len(vector)}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in order if known[i][0] == label and i != anchor][:5]:
            inside = [i for i in order if known[i][0] != label and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]][:10]
            found += [(anchor, p, k + 1, i, scores[p], scores[i]) for k, i in enumerate(inside)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((400, 6)).round(1)
    vectors[100:230] = vectors[7]  # a third of all rows are equal
    vectors[300:320] = 0
    found = [(i, v.tolist(), int(rng.integers(3))) for i, v in enumerate(vectors)]
    found += [(400, None, 1), (401, [1.0] * 6, None), (402, [float("nan")] * 6, 1), (403, [None] * 6, 1), (404, [float("inf")] * 6, 1)]
    return [*found, (20, found[20][1], 0), (20, found[20][1], 0), (410, [1.0, 2.0], 1), (411, [1.0, 2.1], 1), (412, [1.0, 1.0], 2)]


@pytest.mark.parametrize("block", [None, 50])
def test_equal_to_brute_force(spark, rows, monkeypatch, block):
    if block:
        monkeypatch.setattr(hard_negatives, "ROW_BLOCK", block)
        monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 20)
    df = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA)
    found = hard_negatives.hard_negatives(df, F.col("vec_id") % 10 == 0).collect()
    assert found and sorted(map(tuple, found)) == brute_force(rows, 10)


def test_scores_too_large_for_floating_point():
    large = np.array([[2**30 + 1, 2**30 + 3]])
    assert hard_negatives.products(large, large).item() == (2**30 + 1) ** 2 + (2**30 + 3) ** 2


def test_no_vectors(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
