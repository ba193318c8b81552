"""The manifest of a table against a tree built in plain Python."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from gridmix.llm import manifest

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, leaf string, tree string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def levels_of(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def beside(levels: list[list[str]], i: int) -> list[tuple[list[str], list[str]]]:
    found = []
    for nodes in levels[:-1]:
        first = i - i % 8
        found.append((nodes[first:i], nodes[i + 1:first + 8]))
        i //= 8
    return found


def test_versions_equal_a_plain_tree(spark):
    # One large language, one that just goes beyond a block, small ones and none.
    counts = {None: 3, "": 1, "de": 513, "en": 4700, "é": 8}
    rows = [(i * 7 % 4703, None if i % 5 == 0 else "s", lang, i, "Text Ä" if i % 3 else None) for lang, n in counts.items() for i in range(n)]
    rows += [rows[0], rows[0], (5, "other", "en", 1, "same id")]
    df = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA)
    changed = F.when(F.col("doc_id") % 2 == 0, F.upper("text")).otherwise(F.col("text"))
    found = sorted((r.leaf, r.subroot, r.root, r.proof, r.copied, r.verified) for r in manifest.manifest(df, changed).collect())

    by_lang = {lang: sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0], leaf_of(r))) for lang in counts}
    trees = {lang: levels_of([leaf_of(r) for r in mine]) for lang, mine in by_lang.items()}
    top = levels_of([trees[lang][-1][0] for lang in counts])
    wanted = []
    for place, (lang, mine) in enumerate(by_lang.items()):
        for i, row in enumerate(mine):
            path = beside(trees[lang], i) + beside(top, place)
            now = row if row[0] % 2 or row[4] is None else (*row[:4], row[4].upper())
            node, copied = leaf_of(now), []
            for left, right in path:
                node = digest(*left, node, *right)
                copied.append(node)
            proof = "".join("".join(left + right) for left, right in path)
            wanted.append((leaf_of(row), trees[lang][-1][0], top[-1][0], proof, copied, now == row))
            assert (node == top[-1][0]) == (now == row)
    assert found == sorted(wanted)


def test_one_document_and_none(spark):
    row = (1, None, None, None, "x" * 3_000_000)
    one = spark.createDataFrame([(*row, "", "")], SCHEMA)
    found = manifest.manifest(one).first()
    assert (found.leaf, found.subroot, found.root, found.folded_root, found.proof) == (*[leaf_of(row)] * 4, "")
    assert manifest.manifest(one.limit(0)).count() == 0
