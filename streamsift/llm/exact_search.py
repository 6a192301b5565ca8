"""Exact top-k search by inner product with two cover trees.

Queries and candidates are both put into trees whose nodes cover their
vectors within a radius.  A pair of nodes is searched only if its bound, from
the two centres' inner product and the covering radii, reaches the worst kth
score of the query node; so most pairs are dismissed without a comparison.

Each task builds trees over the candidates it reads and keeps the best of
each query over all of them.  Queries are sent to every task in blocks of
bounded size, so any number of queries works, one pass for each block.

Vectors are compared on their components times ``SCALE``, rounded down, and
scores are exact integers.  Null vectors and those with null or non-finite
components take no part.  Shorter vectors count as ending in zeros.  A row
with the query's own id is never its result.  Ties go to the smaller id; a
query with fewer than k candidates gets them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamsift.sources.tables import read_table

SCALE = 1024
TOP = 10
QUERY_BLOCK = 20_000
LEAF = 128
# Each level of a tree covers with radii smaller by this factor, in this many nodes at most.
SHRINK = 1.3
CHILDREN = 16
NONE = np.iinfo(np.int64).min


@dataclass
class Node:
    """A centre, the radius that covers all vectors below, and either their row numbers or child nodes."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """The tree over ``vectors``; every centre is one of them."""
    rows = np.arange(len(vectors)) if rows is None else rows
    centre = vectors[rows[0]]
    distance = np.linalg.norm(vectors[rows] - centre, axis=1)
    node = Node(centre, float(distance.max()), rows)
    if len(rows) <= LEAF or node.radius == 0:
        return node
    nearest, owner, count = distance, np.zeros(len(rows), int), 1
    while count < CHILDREN and nearest.max() > node.radius / SHRINK:
        far = vectors[rows[nearest.argmax()]]
        distance = np.linalg.norm(vectors[rows] - far, axis=1)
        owner = np.where(distance < nearest, count, owner)
        nearest = np.minimum(nearest, distance)
        count += 1
    node.children = [cover_tree(vectors, rows[owner == c]) for c in range(count)]
    return node


class QueryBlock:
    """Queries in a cover tree."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors, self.tree = ids, vectors, cover_tree(vectors)


class Search:
    """The best candidates so far of every query in a block."""

    def __init__(self, queries: QueryBlock, top: int):
        self.queries = queries
        self.scores = np.full((len(queries.ids), top), NONE)
        self.found = np.full((len(queries.ids), top), np.iinfo(np.int64).max)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Search ``vectors`` and keep what is better than before."""
        self._visit(self.queries.tree, cover_tree(vectors), ids, vectors)

    def _bound(self, query: Node, node: Node) -> float:
        """No inner product between vectors below the two nodes is higher."""
        q, c = np.linalg.norm(query.centre), np.linalg.norm(node.centre)
        exact = float(query.centre @ node.centre) + query.radius * c + node.radius * q + query.radius * node.radius
        return exact + 1e-9 * (q + query.radius) * (c + node.radius) + 1

    def _visit(self, query: Node, node: Node, ids: np.ndarray, vectors: np.ndarray) -> None:
        if self._bound(query, node) < self.scores[query.rows, -1].min():
            return
        if query.children and (not node.children or query.radius >= node.radius):
            for child in query.children:
                self._visit(child, node, ids, vectors)
        elif node.children:
            for child in sorted(node.children, key=lambda n: -self._bound(query, n)):
                self._visit(query, child, ids, vectors)
        else:
            self._compare(query.rows, ids[node.rows], vectors[node.rows])

    def _compare(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        for start in range(0, len(ids), 4096):
            own = ids[start : start + 4096]
            scores = np.rint(self.queries.vectors[rows] @ vectors[start : start + 4096].T).astype(np.int64)
            scores[self.queries.ids[rows][:, None] == own] = NONE
            better = (scores >= self.scores[rows, -1:]).any(axis=1)
            changed = rows[better]
            scores = np.hstack([self.scores[changed], scores[better]])
            found = np.hstack([self.found[changed], np.broadcast_to(own, (len(changed), len(own)))])
            best = np.lexsort((found, -np.maximum(scores, NONE + 1)), axis=-1)[:, : self.scores.shape[1]]
            self.scores[changed] = np.take_along_axis(scores, best, 1)
            self.found[changed] = np.take_along_axis(found, best, 1)

    def results(self) -> pd.DataFrame:
        query, place = np.nonzero(self.scores > NONE)
        return pd.DataFrame({"query_id": self.queries.ids[query], "vec_id": self.found[query, place], "score": self.scores[query, place]})


def scaled(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """vec_id and the usable vectors, each component times ``SCALE`` and rounded down."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    parts = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    return vectors.where(F.col("vec_id").isNotNull() & F.col(vector).isNotNull() & usable).select("vec_id", parts.alias("parts"))


def _matrix(parts: list[np.ndarray], width: int) -> np.ndarray:
    out = np.zeros((len(parts), width))
    for row, part in zip(out, parts, strict=True):
        row[: len(part)] = part[:width]
    return out


def _blocks(queries: DataFrame) -> Iterator[QueryBlock]:
    """The queries in blocks of about ``QUERY_BLOCK``, each small enough to send to every task."""
    blocks = 1 + queries.count() // QUERY_BLOCK
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        if rows:
            parts = [np.array(r["parts"]) for r in rows]
            yield QueryBlock(np.array([r["vec_id"] for r in rows]), _matrix(parts, max(map(len, parts))))


def nearest(queries: DataFrame, candidates: DataFrame, top: int = TOP) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``top`` candidates of every query.

    Both tables have vec_id and parts, as ``scaled`` makes them.
    """
    spark = candidates.sparkSession
    found = spark.createDataFrame([], "query_id bigint, vec_id bigint, score bigint")
    for block in _blocks(queries):
        shared = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            best = Search(shared.value, top)
            for batch in batches:
                if len(batch):
                    best.add(batch["vec_id"].to_numpy(), _matrix(batch["parts"].tolist(), shared.value.vectors.shape[1]))
            yield best.results()

        found = found.unionByName(candidates.mapInPandas(search, found.schema))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = scaled(read_table(spark, base, "embeddings"))
    return nearest(vectors.where("vec_id % 100 = 0"), vectors)
