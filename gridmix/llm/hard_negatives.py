"""Hard negatives of anchors, mined with a secondary-sort shuffle.

An anchor's positives are the rows of its own label that score highest with
it. A hard negative of a positive is a row of another label whose score lies in
a window below the positive's: close, but not so close that its label may be
wrong. Scores are exact integers.

Rows and anchors meet in blocks, and a block sends on only what can still be
among the first for some anchor. These pairs are shuffled by anchor and sorted
by descending score and id. One pass over the sorted pairs then opens a window
at each positive and gives out negatives as they come, so that an anchor's pairs
are never held together.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmix.llm.tables import written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

POSITIVES, NEGATIVES = 5, 10
# Percent of the positive's score that a negative's score must have.
WINDOW = (30, 90)
SCALE = 256
# Rows and anchors that meet in one task.
ROW_BLOCK, ANCHOR_BLOCK = 20_000, 20_000
# Anchors that are scored at once, to bound a task's memory.
SCORED_TOGETHER = 256
PAIRS = "anchor_id bigint, score bigint, is_negative boolean, vec_id bigint"
MINED = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, vector of integers): one row for each id that can be scored."""
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    there = vectors.where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    whole = F.transform(values, lambda x: F.floor(x * SCALE).cast("bigint"))
    first = F.min(F.struct(F.col("label").cast("bigint").alias("label"), whole.alias("vector"))).alias("row")
    return there.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(first).select("vec_id", "row.label", "row.vector")


def matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    flat = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks])
    return flat.reshape(rows, -1)


def products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products; in floating point only where that is exact too."""
    if not anchors.size:
        return np.zeros((len(anchors), len(rows)), np.int64)
    largest = float(np.abs(anchors).max()) * float(np.abs(rows).max()) * anchors.shape[1]
    if largest < 2**53:
        return (anchors.astype(np.float64) @ rows.astype(np.float64).T).astype(np.int64)
    return anchors @ rows.T


def first_few(scores: np.ndarray, places: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` of ``places`` with the highest scores, ties in the order given."""
    found = scores[places]
    if len(found) > k:
        places = places[found >= np.partition(found, len(found) - k)[len(found) - k]]
    return places[np.argsort(-scores[places], kind="stable")[:k]]


def scored_blocks(anchors: DataFrame, rows: DataFrame, choose, n_anchors: int, n_rows: int) -> DataFrame:
    """Pairs that ``choose(scores, same, other, anchor)`` takes from each block.

    ``same`` and ``other``: places of the other rows with the anchor's label and
    of those with another. Vectors of different lengths never meet.
    """
    across, down = 1 + n_anchors // ANCHOR_BLOCK, 1 + n_rows // ROW_BLOCK

    def dealt(df: DataFrame, own: int, other: int, names: tuple[str, str]) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int").alias(names[0])
        every = F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias(names[1])
        # Both sides come from one table: aliases keep their columns apart.
        return df.select(*(F.col(c).alias(c) for c in df.columns), F.size("vector").alias("width"), block, every)

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        parts: list[tuple[np.ndarray, ...]] = []
        if left.num_rows and right.num_rows:
            right = right.take(pc.sort_indices(right["vec_id"]))  # so that ties fall to the smaller id
            ids, labels = right["vec_id"].to_numpy(), right["label"].to_numpy()
            theirs = matrix(right["vector"], len(ids))
            for at in range(0, left.num_rows, SCORED_TOGETHER):
                some = left.slice(at, SCORED_TOGETHER)
                found = products(matrix(some["vector"], some.num_rows), theirs)
                for anchor, scores in zip(some.drop_columns(["vector"]).to_pylist(), found):
                    alike = labels == anchor["label"]
                    same = np.flatnonzero(alike & (ids != anchor["vec_id"]))
                    for is_negative, places in choose(scores, same, np.flatnonzero(~alike), anchor):
                        parts.append((np.full(len(places), anchor["vec_id"]), scores[places], np.full(len(places), is_negative), ids[places]))
        kinds = (pa.int64(), pa.int64(), pa.bool_(), pa.int64())
        columns = [np.concatenate(c) for c in zip(*parts)] or [[]] * 4
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["anchor_id", "score", "is_negative", "vec_id"])

    keys = ["width", "anchor_block", "row_block"]
    left = dealt(anchors, across, down, ("anchor_block", "row_block")).groupBy(*keys)
    right = dealt(rows, down, across, ("row_block", "anchor_block")).groupBy(*keys)
    return left.cogroup(right).applyInArrow(score, PAIRS)


def emitted(pairs: DataFrame, k: int, window: tuple[int, int]) -> DataFrame:
    """Negatives of each positive from ``pairs``, shuffled by anchor and sorted."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []
        for batch in batches:
            rows = []
            for a, score, is_negative, vec_id in zip(*(batch[i].to_pylist() for i in range(4))):
                if a != anchor:
                    anchor, windows = a, []
                if not is_negative:
                    windows.append([vec_id, score, 0])
                    continue
                for opened in windows:
                    positive_id, positive, given = opened
                    if given < k and window[0] * positive <= 100 * score <= window[1] * positive:
                        opened[2] = given + 1
                        rows.append((a, positive_id, given + 1, vec_id, positive, score))
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = list(zip(*rows)) or [[]] * 6
            names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    # With equal scores a positive comes first, so that its window is open.
    order = [F.col("anchor_id"), F.desc("score"), F.col("is_negative"), F.col("vec_id")]
    parts = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pairs.repartition(parts, "anchor_id").sortWithinPartitions(*order).mapInArrow(walk, MINED)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
    window: tuple[int, int] = WINDOW,
) -> DataFrame:
    """Hard negatives for every anchor and each of its positives.

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` is a condition on
    vec_id. Components are multiplied by 256 and rounded down, and a score is
    the inner product with the anchor. The ``positives`` highest rows of the
    anchor's label are its positives. For each of them the result lists the
    first ``negatives`` rows of other labels whose score has between
    ``window[0]`` and ``window[1]`` percent of the positive's, from ``rank`` 1
    on; equal scores go to the smaller vec_id.

    Rows with a null label or embedding, or with a component that is null or not
    finite, take no part. Of rows that repeat a vec_id, the one with the smallest
    label, then vector, counts. An anchor without a positive, or a positive
    without a negative, gives no row, and neither does an empty table. Other
    columns are ignored.
    """
    rows = written(usable(vectors), "scored_vectors")
    anchors = rows.where(is_anchor)
    n_anchors, n_rows = anchors.count(), rows.count()

    def nearest_same(scores, same, other, anchor):
        yield False, first_few(scores, same, positives)

    offered = scored_blocks(anchors, rows, nearest_same, n_anchors, n_rows)
    top = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id"))), 1, positives)
    chosen = written(offered.groupBy("anchor_id").agg(top.alias("top")), "positives")

    def in_windows(scores, same, other, anchor):
        theirs, wanted = 100 * scores[other], [np.zeros(0, np.int64)]
        for positive in set(anchor["positives"]):
            inside = (theirs >= window[0] * positive) & (theirs <= window[1] * positive)
            wanted.append(first_few(scores, other[inside], negatives))
        yield True, np.unique(np.concatenate(wanted))

    heights = F.transform("top", lambda x: -x["below"]).alias("positives")
    asking = anchors.join(chosen.select(F.col("anchor_id").alias("vec_id"), heights), "vec_id")
    found = scored_blocks(asking, rows, in_windows, n_anchors, n_rows)
    opening = chosen.select("anchor_id", F.explode("top").alias("one")).select(
        "anchor_id", (-F.col("one.below")).alias("score"), F.lit(False).alias("is_negative"), "one.vec_id"
    )
    return emitted(found.union(opening), negatives, window)
