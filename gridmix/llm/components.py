"""Connected components of a large graph, without gathering any of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmix.llm.tables import written


def components(edges: DataFrame) -> DataFrame:
    """The smallest id reachable from each id in ``edges`` (a, b).

    Returns (id, component) for ids with an edge. In turn, every id's larger
    neighbours and every id's smaller neighbours are linked to the smallest of
    its neighbourhood, until all links are stars. Paths shrink by half or more
    each time, and a hub's neighbours are spread over many tasks.
    """
    links = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = written(large.where("a <> b").distinct(), "links")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        stars = small.select("a", F.col("low").alias("b")).union(small.select(F.col("b").alias("a"), F.col("low").alias("b")))
        links = written(stars.where("a <> b").distinct(), "links")
        found = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("s")).first()
        if found == state:
            break
        state = found
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("id"), F.col("b").alias("component"))
    ).distinct()
