"""Connected components of a graph stored as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamsift.session import saved


# The edges of one node are spread over up to this many groups.
PARTS = 64


def _with_lowest(edges: DataFrame) -> DataFrame:
    """``edges`` with ``low``: the lowest of node a and its neighbours b.

    Only the lowest neighbour of each part of a node's edges is aggregated, and
    it goes back to the parts that exist, so a hub's edges never meet in one task.
    """
    placed = edges.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(PARTS)))
    parts = placed.groupBy("a", "part").agg(F.min("b").alias("low"))
    lowest = parts.groupBy("a").agg(F.min("low").alias("low"), F.collect_list("part").alias("parts"))
    return placed.join(lowest.select("a", F.least("a", "low").alias("low"), F.explode("parts").alias("part")), ["a", "part"])


def connected_components(edges: DataFrame, most: int | None = None) -> DataFrame:
    """Columns node and component, the lowest node that it is connected to, for each node in ``edges`` (a, b).

    Each round hangs every node's higher neighbours, then its lower ones, on
    its lowest neighbour, which halves long paths and keeps the number of
    edges from growing.  It ends when each component is a star.
    Edges with a null end are left out; an edge from a node to itself makes
    a component of one.  ``most``, if known, is the most edges there can be.
    """
    edges = edges.where("a is not null and b is not null").select("a", "b").distinct()
    alone = edges.where("a = b").select("a", "b")
    stars = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges", most)
    before, count = None, stars.count()
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hung = _with_lowest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = _with_lowest(hung)
        stars = low.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").unionByName(
            low.select("a", F.col("low").alias("b"))
        )
        stars = saved(stars.distinct(), "edges", 2 * count)
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before, count = now, now[0]
    nodes = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    every = nodes.unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("component")))
    return every.unionByName(alone.select(F.col("a").alias("node"), F.col("b").alias("component"))).groupBy("node").agg(
        F.min("component").alias("component")
    )
