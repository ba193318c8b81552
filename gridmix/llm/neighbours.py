"""Nearest vectors by stable projections and a stopping test.

Every vector is projected onto a few random directions. Divided by the true
distance, the projected distance of two vectors follows a chi-square law, so
it tells how likely an unseen vector is still among the nearest. Splits of a
kd-tree on a bounded sample cut the projected space into cells of similar
size, and each cell is cut further into leaves. In its own cell a query takes one
projected neighbour after the other, the nearest first, and measures true
distances; it stops when the test says that closer vectors are unlikely from the
next neighbour on. The same test then tells which other cells it must visit.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmix.llm.tables import read_table, written
from gridmix.session import join_small

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NEAREST = 5
DIRECTIONS = 16  # even, for the closed form of the chi-square law
# Chance with which a vector closer than the nearest so far lies within the searched distance.
CERTAINTY = 0.97
# Rows that the cells' splits are taken from; every row is indexed.
SAMPLE_ROWS = 20_000
CELL_ROWS, LEAF_ROWS = 25_000, 64
# Projected neighbours that are measured before the radius is looked at again.
MEASURED_TOGETHER = 128
# Queries that are searched with one copy of a cell; only cells with more are copied.
QUERY_BLOCK = 20_000
PLACED = "vec_id bigint, vector array<double>, cell int, point array<double>"
FOUND = "query_id bigint, vec_id bigint, score double"


def chi_square_limit(certainty: float = CERTAINTY) -> float:
    """Squared projected distance, in squared true distances, up to which a
    vector lies with this chance."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        x = (low + high) / 2
        terms = np.cumprod([1.0, *(x / 2 / i for i in range(1, DIRECTIONS // 2))])
        low, high = (x, high) if 1 - np.exp(-x / 2) * terms.sum() < certainty else (low, x)
    return high


def directions(size: int) -> np.ndarray:
    return np.random.default_rng(11).standard_normal((size, DIRECTIONS))


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def leaves(points: np.ndarray, size: int) -> list[np.ndarray]:
    """Rows of ``points`` by kd-tree leaf: halved at the median of the widest axis."""
    open_parts, done = [np.arange(len(points))], []
    while open_parts:
        rows = open_parts.pop()
        if len(rows) <= size:
            done.append(rows)
            continue
        part = points[rows]
        axis = int(np.argmax(np.ptp(part, axis=0)))
        order = np.argpartition(part[:, axis], len(rows) // 2)
        open_parts += [rows[order[len(rows) // 2:]], rows[order[:len(rows) // 2]]]
    return done


def boxes(points: np.ndarray, parts: list[np.ndarray]) -> np.ndarray:
    """Lowest and highest coordinates of each part."""
    return np.stack([[points[p].min(axis=0), points[p].max(axis=0)] for p in parts])


def box_distances(point: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Squared distance from ``point`` to each box."""
    out = np.maximum(np.maximum(limits[:, 0] - point, point - limits[:, 1]), 0)
    return (out * out).sum(axis=1)


def cosines(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return (vectors * query).sum(axis=1) / np.sqrt((query * query).sum() * (vectors * vectors).sum(axis=1))


def projected_neighbours(point: np.ndarray, points: np.ndarray, parts: list[np.ndarray], limits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``points`` and their squared distances from ``point``, the nearest first.

    Leaves wait in the order of their boxes. A row is given out as soon as no
    waiting leaf can hold a nearer one; each time twice as many leaves are opened.
    """
    away = box_distances(point, limits)
    waiting = np.argsort(away)
    rows, distances = np.zeros(0, np.int64), np.zeros(0)
    at, opened = 0, 4
    while at < len(waiting):
        new = np.concatenate([parts[leaf] for leaf in waiting[at:at + opened]])
        at, opened = at + opened, 2 * opened
        rows = np.concatenate([rows, new])
        distances = np.concatenate([distances, ((points[new] - point) ** 2).sum(axis=1)])
        order = np.argsort(distances)
        rows, distances = rows[order], distances[order]
        ready = np.searchsorted(distances, away[waiting[at]], "right") if at < len(waiting) else len(rows)
        yield rows[:ready], distances[:ready]
        rows, distances = rows[ready:], distances[ready:]


def search(cell: pd.DataFrame, queries: pd.DataFrame, k: int, limit: float) -> pd.DataFrame:
    """The nearest ``k`` vectors of a cell for each query, as far as the test asks.

    ``radius``: squared distance of the k-th nearest that the query knows.
    """
    rows: list[tuple] = []
    if len(cell) and len(queries):
        vectors, ids = np.stack(cell["vector"].to_numpy()).astype(np.float64), cell["vec_id"].to_numpy()
        aim = directions(vectors.shape[1])
        points = unit(vectors) @ aim
        parts = leaves(points, LEAF_ROWS)
        limits = boxes(points, parts)
        for query_id, vector, radius in zip(queries["query_id"], queries["vector"], queries["radius"]):
            vector = np.asarray(vector, np.float64)
            best_ids, best = np.zeros(0, np.int64), np.zeros(0)
            for near, away in projected_neighbours((unit(vector[None]) @ aim)[0], points, parts, limits):
                at = 0
                while at < len(near) and away[at] <= limit * radius:
                    end = min(at + MEASURED_TOGETHER, int(np.searchsorted(away, limit * radius, "right")))
                    part = near[at:end][ids[near[at:end]] != query_id]
                    at = end
                    best_ids = np.concatenate([best_ids, ids[part]])
                    best = np.concatenate([best, cosines(vector, vectors[part])])
                    order = np.lexsort((best_ids, -best))[:k]
                    best_ids, best = best_ids[order], best[order]
                    if len(best) == k:
                        radius = min(radius, max(2 - 2 * best[-1], 1e-12))
                if at < len(near):
                    break
            rows += zip([query_id] * len(best), best_ids.tolist(), best.tolist())
    return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of each id whose vector has a direction."""
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    there = F.col("embedding").isNotNull() & finite & F.exists(values, lambda x: x != 0)
    return vectors.where(there).groupBy("vec_id").agg(F.min(values).alias("vector"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEAREST) -> DataFrame:
    """The ``k`` nearest of ``vectors`` by cosine for each of ``queries``.

    Both have vec_id and embedding; a query's own row is no neighbour of it.
    Rows whose embedding is null, zero or not finite take no part. Equal
    cosines go to the smaller vec_id. Of rows that repeat a vec_id, the one with
    the smallest vector counts. With fewer than ``k`` candidates all are
    returned; an empty table gives no rows. Other columns are ignored.
    """
    spark = vectors.sparkSession
    limit = chi_square_limit()
    # Of equal vectors only the smallest ids can be among the nearest, one more than k
    # since one may be the query itself.
    same = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("vec_id")
    rows = usable(vectors).withColumn("_n", F.row_number().over(same)).where(F.col("_n") <= k + 1).drop("_n")
    rows = written(rows, "vectors")
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toPandas()
    if sample.empty:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    aim = directions(len(sample["vector"].iloc[0]))
    points = unit(np.stack(sample["vector"].to_numpy())) @ aim
    n_rows = rows.count()
    parts = leaves(points, max(1, len(points) * CELL_ROWS // max(n_rows, CELL_ROWS)))
    centres = np.stack([points[p].mean(axis=0) for p in parts])

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                own = unit(np.stack(batch["vector"].to_numpy())) @ aim
                away = (centres * centres).sum(axis=1) - 2 * own @ centres.T
                yield batch.assign(cell=np.argmin(away, axis=1).astype(np.int32), point=list(own))

    placed = written(rows.mapInPandas(cells, PLACED), "cells")
    corners = placed.groupBy("cell").agg(*(f(F.col("point")[i]).alias(f"{n}{i}") for n, f in (("low", F.min), ("high", F.max)) for i in range(DIRECTIONS)))
    found_corners = corners.orderBy("cell").toPandas()  # a row for each cell
    limits = np.stack([found_corners[[f"{n}{i}" for i in range(DIRECTIONS)]].to_numpy() for n in ("low", "high")], axis=1)
    numbers = found_corners["cell"].to_numpy()

    asked = written(usable(queries).mapInPandas(cells, PLACED).withColumnRenamed("vec_id", "query_id"), "queries")

    def searched(visits: DataFrame) -> DataFrame:
        # A row for each cell that is visited.
        blocks = visits.groupBy("cell").agg((1 + F.floor(F.count("*") / QUERY_BLOCK)).cast("int").alias("blocks"))
        copies = join_small(placed, blocks, "cell").select(
            "vec_id", "vector", "cell", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
        dealt = join_small(visits, blocks, "cell").withColumn("block", F.pmod(F.xxhash64("query_id"), F.col("blocks")).cast("int"))
        pairs = copies.groupBy("cell", "block").cogroup(dealt.groupBy("cell", "block"))
        return pairs.applyInPandas(lambda cell, some: search(cell, some, k, limit), FOUND)

    home = written(searched(asked.withColumn("radius", F.lit(4.0))), "home_neighbours")
    known = home.groupBy("query_id").agg(F.when(F.count("*") >= k, F.greatest(2 - 2 * F.min("score"), F.lit(1e-12))).otherwise(4.0).alias("radius"))

    def others(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row in batch.itertuples():
                near = numbers[box_distances(np.asarray(row.point), limits) <= limit * row.radius]
                rows += [(row.query_id, row.vector, int(c), row.radius) for c in near if c != row.cell]
            yield pd.DataFrame(rows, columns=["query_id", "vector", "cell", "radius"])

    further = asked.join(known, "query_id", "left").fillna({"radius": 4.0})
    visits = written(further.mapInPandas(others, "query_id bigint, vector array<double>, cell int, radius double"), "visits")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = home.union(searched(visits)).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def every_fiftieth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of each one whose id is divisible by 50."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
