"""The curve through the grid of levels, and where copies of a text lie on it."""

from __future__ import annotations

from itertools import groupby, product

from pyspark.sql import functions as F

from gridmix.llm import sharding


def test_the_curve_steps_from_cell_to_neighbouring_cell(spark):
    cells = spark.createDataFrame(list(product(range(4), repeat=3)), "a int, b int, c int")
    curve = sharding.hilbert_index([F.col("a"), F.col("b"), F.col("c")], bits=2)
    rows = cells.select(curve.alias("place"), "a", "b", "c").sort("place").collect()
    assert [r.place for r in rows] == list(range(64))
    assert all(sum(abs(x - y) for x, y in zip(p[1:], q[1:])) == 1 for p, q in zip(rows, rows[1:]))


def test_copies_of_a_text_lie_together_whatever_their_source(spark):
    texts = ["one text", "two text", "", None, "six text", "ten text"]
    rows = [(i, texts[i % 6], ["en", "de", None, "fr"][i % 4], ["web", None, "book"][i % 7 % 3]) for i in range(96)]
    rows += [(100 + i, "very common", "en" if i % 2 else "fr", f"s{i % 9}") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    found = sharding.shard_documents(docs, 4).sort("shard", "slot").collect()
    body = {i: text or "" for i, text, _, _ in rows}
    assert sorted(r.doc_id for r in found) == sorted(body)
    runs = [text for text, _ in groupby(body[r.doc_id] for r in found)]
    assert len(runs) == len(set(body.values()))
