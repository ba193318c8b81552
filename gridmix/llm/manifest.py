"""A Merkle manifest of a table of documents, with a version for each change.

Every document is a leaf, every eight neighbours in a language have a parent,
and the languages' roots form one more tree of that kind, so a single digest
stands for the whole table. The tree is persistent: a changed document does not
rebuild it but creates a version of its own, which copies the leaf's ancestors
and shares all other nodes.

Aligned blocks of 512 leaves are whole subtrees. Each is built in one task, and
the blocks' roots are the leaves of the next, much smaller round. What lies
above a block is handed down to it as siblings, with which every version in the
block continues up to the root.
"""

from __future__ import annotations

import hashlib
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmix.llm.sharding import ROW_BITS
from gridmix.llm.tables import written
from gridmix.session import join_small

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FAN_OUT, BLOCK_LEVELS = 8, 3
BLOCK = FAN_OUT**BLOCK_LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Siblings of a node on one level: the digests left and right of it, each put together.
LEVELS = "array<struct<left: string, right: string>>"
NODES = "tree bigint, position bigint, digest string"
PATHS = f"tree bigint, position bigint, above {LEVELS}"


def leaf_digest(text: Column) -> Column:
    """Digest of a document whose text is ``text``.

    A null field is written as ``-``, others as their size in bytes, a colon and
    the value, so that no two documents are written alike.
    """
    def field(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*(field(text if name == "text" else F.col(name)) for name in FIELDS)), 256)


def digest_of(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def subtree(leaves: list[str], whole: bool) -> list[list[str]]:
    """The nodes of a block level by level, up to its root.

    A block that is a ``whole`` tree ends where one node remains; another has
    all its levels, since its neighbours have them.
    """
    levels = [leaves]
    while len(levels) <= BLOCK_LEVELS and not (whole and len(levels[-1]) == 1):
        below = levels[-1]
        levels.append([digest_of("".join(below[i:i + FAN_OUT])) for i in range(0, len(below), FAN_OUT)])
    return levels


def siblings(levels: list[list[str]], position: int) -> list[dict[str, str]]:
    """The siblings of a leaf and of its ancestors within the block."""
    found = []
    for nodes in levels[:-1]:
        first = position - position % FAN_OUT
        found.append({"left": "".join(nodes[first:position]), "right": "".join(nodes[position + 1:first + FAN_OUT])})
        position //= FAN_OUT
    return found


def copied_ancestors(digest: str, beside: list[dict[str, str]]) -> list[str]:
    """A version's own nodes: the changed leaf's ancestors, the root last."""
    copies = []
    for level in beside:
        digest = digest_of(level["left"] + digest + level["right"])
        copies.append(digest)
    return copies


def in_order(docs: DataFrame) -> DataFrame:
    """``docs`` with ``tree``, the number of its language, and ``position`` in it.

    Rows are sorted by ranges over the whole cluster; only the counts of each
    range and language are summed up in one place.
    """
    order = [F.col("lang").asc_nulls_first(), F.col("doc_id"), F.col("leaf"), F.col("found_leaf")]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = docs.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    key = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("-"))
    rows = written(ranged.select("doc_id", "leaf", "found_leaf", key.alias("_lang"), F.monotonically_increasing_id().alias("_id")), "leaves")
    rows = rows.withColumn("_part", F.shiftright("_id", ROW_BITS))
    counts = rows.groupBy("_lang", "_part").agg(F.count("*").alias("_n"), F.min("_id").alias("_first"))
    so_far = Window.partitionBy("_lang").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        "_lang", "_part", "_first", F.coalesce(F.sum("_n").over(so_far), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy("_lang")).alias("size"),
        # "-" comes before "=": no language first, then bytewise.
        (F.dense_rank().over(Window.orderBy("_lang")) - 1).cast("bigint").alias("tree"),
    )
    placed = join_small(rows, starts, ["_lang", "_part"])  # a row for each range and language
    return placed.select("doc_id", "leaf", "found_leaf", "tree", "size", (F.col("_id") - F.col("_first") + F.col("_before")).alias("position"))


def block_roots(nodes: DataFrame) -> DataFrame:
    """The root of each block of ``nodes`` (tree, size, position, digest)."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("position")
        root = subtree(list(rows["digest"]), rows["size"].iloc[0] <= BLOCK)[-1][0]
        return pd.DataFrame({"tree": [rows["tree"].iloc[0]], "position": [rows["position"].iloc[0] // BLOCK], "digest": [root]})

    return nodes.groupBy("tree", F.expr(f"position DIV {BLOCK}").alias("block")).applyInPandas(build, NODES)


def with_size(nodes: DataFrame) -> DataFrame:
    sizes = nodes.groupBy("tree").agg(F.count("*").alias("size"))
    return join_small(nodes, sizes, "tree")


def below_blocks(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """What lies above each of ``nodes``, given what lies above their blocks."""

    def hand_down(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("position")
        levels = subtree(list(rows["digest"]), rows["size"].iloc[0] <= BLOCK)
        upper = list(rows["above"].iloc[0])
        found = [siblings(levels, i) + upper for i in range(len(rows))]
        return pd.DataFrame({"tree": rows["tree"], "position": rows["position"], "above": found})

    joined = with_block(nodes).join(above.withColumnRenamed("position", "block"), ["tree", "block"])
    return joined.groupBy("tree", "block").applyInPandas(hand_down, PATHS)


def with_block(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.expr(f"position DIV {BLOCK}"))


def rounds_up(nodes: DataFrame) -> list[DataFrame]:
    """``nodes``, then the roots of their blocks, and so on up to the trees' roots."""
    rounds = [nodes]
    while True:
        rounds.append(with_size(written(block_roots(rounds[-1]), "block_roots")))
        if rounds[-1].where("size > 1").isEmpty():
            return rounds


def handed_down(rounds: list[DataFrame], top: DataFrame) -> DataFrame:
    """What lies above each block of the lowest round, given it for the roots."""
    above = top
    for nodes in reversed(rounds[1:-1]):
        above = written(below_blocks(nodes, above), "paths")
    return above


def manifest(docs: DataFrame, found_text: Column | None = None) -> DataFrame:
    """Digests of every document of ``docs``, and of its version of the manifest.

    ``docs`` has doc_id, source, lang, n_chars and text. ``found_text`` is the
    text as it is met now, for instance in a copy of the table; by default the
    documents' own. Returned are doc_id, ``leaf``, ``subroot`` (its language's
    root), ``root``, ``proof`` (all siblings up to the root, from the left and
    level by level, put together), ``copied`` (the nodes of its version, its
    ``folded_root`` last) and ``verified``: whether that still is the root.

    Languages come in bytewise order, none first, and documents in the order of
    doc_id. Every row is a leaf; rows that repeat a doc_id are ordered by their
    digests, and equal rows are leaves of their own. Null fields are told apart
    from empty ones. An empty table gives no rows; other columns are ignored.
    """
    own = F.col("text")
    digests = docs.select("doc_id", "lang", leaf_digest(own).alias("leaf"), leaf_digest(own if found_text is None else found_text).alias("found_leaf"))
    leaves = written(in_order(digests), "placed_leaves")
    nodes = leaves.select("tree", "size", "position", F.col("leaf").alias("digest"))

    rounds = rounds_up(nodes)
    subroots = rounds[-1].select("tree", "digest")
    # The languages' roots are the leaves of the last tree.
    languages = with_size(subroots.select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("position"), "digest"))
    upper = rounds_up(languages)
    root = upper[-1]
    ends = root.select("tree", "position", F.array().cast(LEVELS).alias("above"))
    over_languages = written(below_blocks(languages, handed_down(upper, ends)), "language_paths")
    top = over_languages.select(F.col("position").alias("tree"), F.lit(0).cast("bigint").alias("position"), "above")
    return versions(leaves, handed_down(rounds, top), subroots, root)


def versions(leaves: DataFrame, above: DataFrame, subroots: DataFrame, root: DataFrame) -> DataFrame:
    """A version of the tree for every leaf, built block by block."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("position")
        levels = subtree(list(rows["leaf"]), rows["size"].iloc[0] <= BLOCK)
        upper = list(rows["above"].iloc[0])
        proofs, copies = [], []
        for i, leaf in enumerate(rows["found_leaf"]):
            beside = siblings(levels, i) + upper
            proofs.append("".join(level["left"] + level["right"] for level in beside))
            copies.append(copied_ancestors(leaf, beside) or [leaf])
        return pd.DataFrame({"doc_id": rows["doc_id"], "leaf": rows["leaf"], "tree": rows["tree"], "proof": proofs, "copied": copies})

    joined = with_block(leaves).join(above.withColumnRenamed("position", "block"), ["tree", "block"])
    built = joined.groupBy("tree", "block").applyInPandas(build, "doc_id bigint, leaf string, tree bigint, proof string, copied array<string>")
    known = join_small(built, subroots.select("tree", F.col("digest").alias("subroot")), "tree")
    folded = F.element_at("copied", -1)
    known = known.crossJoin(F.broadcast(root.select(F.col("digest").alias("root"))))  # one row
    return known.select("doc_id", "leaf", "subroot", "root", "proof", "copied", folded.alias("folded_root"), (folded == F.col("root")).alias("verified"))
