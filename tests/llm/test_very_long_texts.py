"""Every operator on texts of millions of characters that patterns and splitters stumble over."""

from __future__ import annotations

import pytest

from gridmix.llm import (
    attribution, language, lexicon, near_copies, packing, pseudonyms, quality, repeats, sharding,
)

# Made-up texts: an endless address, white space, digits in groups, one word, one letter, ordinary words.
LONG = [
    "x@b" + ".c" * 1_500_000, " " * 2_000_000 + "word" + "\n" * 2_000_000 + "a\t" + " " * 1_200_000, "12 345 " * 60_000,
    "a1" * 1_000_000, "é" * 1_500_000, " ".join(f"w{i}" for i in range(400_000)),
]


@pytest.fixture(scope="module")
def long_docs(spark):
    rows = [(i, text, "en", "made up", len(text)) for i, text in enumerate(LONG)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").repartition(6).persist()


def test_line_tokens_of_long_texts(long_docs):
    found = attribution.section_tokens(long_docs).groupBy("doc_id").sum("n_chars", "n_tokens").collect()
    assert {r[0]: r[1] for r in found} == {i: len(t) for i, t in enumerate(LONG)}
    assert all(r[2] > 0 for r in found)


def test_pseudonyms_of_long_texts(long_docs):
    found = {r.doc_id: r.text for r in pseudonyms.pseudonymise(long_docs, "key").collect()}
    assert found[0].endswith(".example") and [found[i] for i in range(1, 6)] == LONG[1:]


@pytest.mark.parametrize("operator", [
    packing.pack_documents, near_copies.near_copy_groups, quality.keep_good, repeats.remove_repeats,
    lexicon.encode_decode, sharding.shard_documents, lambda docs: language.predict(docs, language.train(docs)),
])
def test_other_operators_on_long_texts(long_docs, operator):
    assert operator(long_docs).count() > 0
