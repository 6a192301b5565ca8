"""Hard negatives from an inverted multi-index.

An anchor's positives are its best matches with the same label.  Hard negatives
of a positive are rows with another label that score nearly as well with the
anchor: within ``WINDOW`` percent of the positive's score.

Vectors are cut into two halves, each with a codebook of its own, and a cell
holds the rows with the same nearest code in both.  The bound of a half is the
anchor's score with the code, plus its length times the radius that covers the
code's rows.  For each anchor a heap over the two sorted lists of bounds visits
cells in falling order of their sum, which no score in a cell exceeds.  The
visit ends when every result is certain: the next bound lies below the worst
result kept, or below the window where it isn't filled.

The codebooks are fitted to a sample of ``SAMPLE`` vectors and only decide how
much is visited.  Results are exact, as long as scores stay below 2**53.  Each
task indexes the rows that it reads, ``INDEXED`` at a time, and anchors are sent
to every task in blocks of bounded size, one pass for each block.

Vectors are compared on their components times ``SCALE``, rounded down.  Rows
without an id or a label, and null vectors or those with null or non-finite
components, take no part.  Shorter vectors count as ending in zeros.  Equal
scores rank by the smaller id.  Repeated rows each count as a match; of several
anchors with one id, the one with the smallest label and vector counts.  A row
with the anchor's id is never its match.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from streamsift.session import saved

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
WINDOW = 50, 95
CODES = 64
CELL_ROWS = 32
SAMPLE = 20_000
INDEXED = 50_000
ANCHOR_BLOCK = 20_000
FOUND = "anchor_id bigint, positive int, vec_id bigint, score bigint"
Halves = tuple[np.ndarray, np.ndarray]


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """vec_id, label and parts, the components as whole numbers, of the rows that take part."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    parts = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    known = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col(vector).isNotNull()
    return vectors.where(known & finite).select("vec_id", "label", parts.alias("parts"))


def matrix(parts: list[np.ndarray], width: int) -> np.ndarray:
    """Vectors as rows of ``width``, filled up with zeros; an anchor has no components beyond it."""
    out = np.zeros((len(parts), width))
    for row, part in zip(out, parts, strict=True):
        row[: len(part)] = part[:width]
    return out


def halves(vectors: np.ndarray) -> Halves:
    middle = vectors.shape[-1] // 2
    return vectors[..., :middle], vectors[..., middle:]


def nearest_code(vectors: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return ((codes**2).sum(axis=1) - 2 * vectors @ codes.T).argmin(axis=1)


def codebook(vectors: np.ndarray, codes: int = CODES, rounds: int = 10) -> np.ndarray:
    """The centres of k-means clusters, started from vectors far apart."""
    if not len(vectors):
        return np.zeros((1, vectors.shape[1]))
    centres = vectors[:1]
    distance = np.full(len(vectors), np.inf)
    while len(centres) < min(codes, len(vectors)):
        distance = np.minimum(distance, ((vectors - centres[-1]) ** 2).sum(axis=1))
        centres = np.vstack([centres, vectors[distance.argmax()]])
    for _ in range(rounds):
        own = nearest_code(vectors, centres)
        centres = np.array([vectors[own == c].mean(axis=0) if (own == c).any() else centres[c] for c in range(len(centres))])
    return centres


class MultiIndex:
    """Rows in cells by their nearest code in each half."""

    def __init__(self, vectors: np.ndarray, codebooks: Halves):
        used = int(np.sqrt(len(vectors) / CELL_ROWS)) + 1  # the first codes of a book lie far apart
        self.codebooks, self.radii, codes = [book[:used] for book in codebooks], [], []
        for half, book in zip(halves(vectors), self.codebooks, strict=True):
            own = nearest_code(half, book)
            radius = np.full(len(book), -np.inf)  # codes without rows are never visited
            np.maximum.at(radius, own, np.linalg.norm(half - book[own], axis=1))
            self.radii.append(radius)
            codes.append(own)
        cell = codes[0] * len(self.codebooks[1]) + codes[1]
        self.order = np.argsort(cell, kind="stable")
        cells = len(self.codebooks[0]) * len(self.codebooks[1])
        self.starts = np.searchsorted(cell[self.order], np.arange(cells + 1)).tolist()

    def visit(self, query: np.ndarray) -> Iterator[tuple[float, slice]]:
        """Cells as places in ``order``, each with its bound, from the highest bound down."""
        sides = []
        for half, book, radius in zip(halves(query), self.codebooks, self.radii, strict=True):
            length = np.linalg.norm(half)
            held = np.flatnonzero(np.isfinite(radius))
            bound = book[held] @ half + length * radius[held] * (1 + 1e-9) + 0.25
            ranked = np.argsort(-bound)
            sides.append((bound[ranked].tolist(), held[ranked].tolist()))
        (first, one), (second, two) = sides
        heap = [(-first[0] - second[0], 0, 0)] if one and two else []
        while heap:
            bound, i, j = heapq.heappop(heap)
            cell = one[i] * len(self.codebooks[1]) + two[j]
            if self.starts[cell] < self.starts[cell + 1]:
                yield -bound, slice(self.starts[cell], self.starts[cell + 1])
            if j + 1 < len(two):
                heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(one):
                heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))


@dataclass
class Best:
    """The best rows within a window of scores so far."""

    size: int
    low: float = -np.inf
    high: float = np.inf
    rows: list[tuple[int, int]] = field(default_factory=list)  # negative score, id

    def needed(self) -> float:
        """Lower scores change nothing any more."""
        return max(self.low, -self.rows[-1][0]) if len(self.rows) == self.size else self.low

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fit = (scores >= self.needed()) & (scores <= self.high)
        if fit.any():
            new = zip((-scores[fit]).astype(np.int64).tolist(), ids[fit].tolist(), strict=True)
            self.rows = heapq.nsmallest(self.size, [*self.rows, *new])


@dataclass
class Anchor:
    vec_id: int
    label: int
    vector: np.ndarray
    same_label: bool
    wanted: dict[int, Best]  # by the rank of the positive that they belong to


def search(anchor: Anchor, index: MultiIndex, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> int:
    """Add what the indexed rows have for an anchor; returns how many of them were compared.

    The rows are in the order of the index.
    """
    compared, needed = 0, min(best.needed() for best in anchor.wanted.values())
    for bound, rows in index.visit(anchor.vector):
        if bound < needed:
            break
        scores = vectors[rows] @ anchor.vector
        compared += len(scores)
        if scores.max() < needed - 0.5:
            continue
        fit = ((labels[rows] == anchor.label) == anchor.same_label) & (ids[rows] != anchor.vec_id)
        for best in anchor.wanted.values():
            best.add(np.rint(scores[fit]), ids[rows][fit])
        needed = min(best.needed() for best in anchor.wanted.values())
    return compared


def _search_all(anchors: DataFrame, rows: DataFrame, codebooks: Halves, same_label: bool, wanted: Callable[[Row], dict[int, Best]]) -> DataFrame:
    """What each task finds best for every anchor among rows with its label, or with others."""
    spark = rows.sparkSession
    width = sum(book.shape[1] for book in codebooks)
    found = spark.createDataFrame([], FOUND)
    blocks = 1 + anchors.count() // ANCHOR_BLOCK
    for block in range(blocks):
        own = anchors.where(F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast((own, codebooks))

        def found_in(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            own, books = shared.value
            places = matrix([a["parts"] for a in own], width)
            seeking = [Anchor(a["anchor_id"], a["label"], v, same_label, wanted(a)) for a, v in zip(own, places, strict=True)]
            for batch in _gathered(batches):
                vectors = matrix(batch["parts"].tolist(), width)
                index = MultiIndex(vectors, books)
                ids, labels = (batch[c].to_numpy()[index.order] for c in ("vec_id", "label"))
                vectors = vectors[index.order]
                for anchor in seeking:
                    search(anchor, index, ids, labels, vectors)
            kept = [(a.vec_id, p, i, -s) for a in seeking for p, best in a.wanted.items() for s, i in best.rows]
            yield pd.DataFrame(kept, columns=["anchor_id", "positive", "vec_id", "score"])

        found = found.unionByName(rows.mapInPandas(found_in, FOUND))
    return found


def _gathered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches joined until they have ``INDEXED`` rows."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= INDEXED:
            yield pd.concat(held)
            held = []
    if sum(map(len, held)):
        yield pd.concat(held)


def _ranked(found: DataFrame, keys: list[str], top: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _positives(anchor: Row) -> dict[int, Best]:
    return {0: Best(POSITIVES)}


def _negatives(anchor: Row) -> dict[int, Best]:
    """A window for each positive, in whole scores; it is empty below a score of zero."""
    low, high = WINDOW
    return {p["rank"]: Best(NEGATIVES, -(-low * p["score"] // 100), high * p["score"] // 100) for p in anchor["positives"]}


def mine(rows: DataFrame, anchors: DataFrame) -> DataFrame:
    """The hard negatives of every anchor and positive, ranked from 1.

    Both tables are as ``usable`` makes them.  Returns anchor_id, positive_id,
    rank, negative_id, positive_score and negative_score.
    """
    one = F.min(F.struct("label", "parts")).alias("a")
    anchors = saved(anchors.groupBy(F.col("vec_id").alias("anchor_id")).agg(one).select("anchor_id", "a.*"), "anchors")
    width = max(2, anchors.agg(F.max(F.size("parts"))).first()[0] or 0)
    sample = rows.select("parts").orderBy(F.xxhash64("vec_id", "parts")).limit(SAMPLE).collect()
    books = [codebook(half) for half in halves(matrix([r["parts"] for r in sample], width))]

    best = _ranked(_search_all(anchors, rows, books, True, _positives), ["anchor_id"], POSITIVES)
    positives = saved(best.select("anchor_id", "rank", "vec_id", "score"), "positives")
    windows = positives.groupBy("anchor_id").agg(F.collect_list(F.struct("rank", "score")).alias("positives"))
    found = _search_all(saved(anchors.join(windows, "anchor_id"), "windows"), rows, books, False, _negatives)
    negatives = _ranked(found, ["anchor_id", "positive"], NEGATIVES).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
    named = positives.select("anchor_id", F.col("rank").alias("positive"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return negatives.join(named, ["anchor_id", "positive"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
