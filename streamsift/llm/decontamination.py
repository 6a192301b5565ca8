"""Benchmark decontamination by greedy string tiling.

Training text that repeats a benchmark item spoils the benchmark, also when
its sentences come in another order.  For every document and item:

1. Runs of ``LEAST_RUN`` words that both share are the seeds, found by
   Karp-Rabin hashes of the item's runs.
2. Greedy string tiling joins seeds into the longest common passage, marks
   its words in both texts, and repeats with what is unmarked until no
   common run is left.  Marked passages never overlap.
3. The item is leaked when the marked words are at least ``COVERAGE`` of it.

Words are maximal runs of letters and digits, compared in lower case.  Null
and empty texts leak nothing.  Items with fewer than ``LEAST_RUN`` words are
too short to prove a leak and never match.  Repeated items each match.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamsift.session import saved
from streamsift.sources.tables import read_table

LEAST_RUN = 4
COVERAGE = 0.6
# Benchmarks larger than this are matched in several passes, each with a part of about this many characters.
PART_CHARS = 16_000_000
_WORD = re.compile(r"[^\W_]+")
_BASE = np.uint64(0x9E3779B97F4A7C15)
LEAKS = "array<struct<item_id: bigint, covered: int, words: int, passages: int>>"


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _rolling(ids: np.ndarray, run: int) -> np.ndarray:
    """Karp-Rabin hash of every run of ``run`` word ids, modulo 2**64."""
    size = len(ids) - run + 1
    if size <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(size, np.uint64)
    for k in range(run):
        total = total * _BASE + ids[k : k + size].astype(np.uint64)
    return total


def tiles(item: np.ndarray, doc: np.ndarray, seeds: np.ndarray, run: int = LEAST_RUN) -> list[tuple[int, int, int]]:
    """Greedy tiling from seeds (item start, doc start): (item start, doc start, words) of each marked passage."""
    seeds = seeds[np.lexsort((seeds[:, 0], seeds[:, 1] - seeds[:, 0]))]
    item_marked, doc_marked = np.zeros(len(item), bool), np.zeros(len(doc), bool)
    marked: list[tuple[int, int, int]] = []
    while len(seeds):
        diagonal = seeds[:, 1] - seeds[:, 0]
        breaks = np.flatnonzero((np.diff(diagonal) != 0) | (np.diff(seeds[:, 0]) != 1)) + 1
        starts = np.append(0, breaks)
        lengths = np.diff(np.append(starts, len(seeds))) + run - 1
        longest = lengths.max()
        for i, j in seeds[starts[lengths == longest]]:
            if not item_marked[i : i + longest].any() and not doc_marked[j : j + longest].any():
                item_marked[i : i + longest] = doc_marked[j : j + longest] = True
                marked.append((int(i), int(j), int(longest)))
        spans = np.arange(run)
        free = ~(item_marked[seeds[:, :1] + spans].any(axis=1) | doc_marked[seeds[:, 1:] + spans].any(axis=1))
        seeds = seeds[free]
    return marked


class BenchmarkIndex:
    """The items' word ids and the sorted hashes of all their runs."""

    def __init__(self, items: list[tuple[int | None, str | None]], run: int = LEAST_RUN, coverage: float = COVERAGE):
        self.run, self.coverage = run, coverage
        self.vocabulary: dict[str, int] = {}
        self.ids = [i for i, _ in items]
        self.items = [
            np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in _words(t)], np.int64) for _, t in items
        ]
        hashes = [_rolling(x, run) for x in self.items]
        flat = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        order = np.argsort(flat, kind="stable")
        self.hashes = flat[order]
        self.item = np.repeat(np.arange(len(items)), [len(h) for h in hashes])[order]
        self.start = (np.concatenate([np.arange(len(h)) for h in hashes]) if hashes else np.zeros(0, np.int64))[order]

    def leaks(self, text: str | None) -> list[dict]:
        """The items that ``text`` repeats."""
        known = self.vocabulary
        doc = np.fromiter((known.get(w, 0) for w in _words(text)), np.int64)
        if len(doc) < self.run or not len(self.hashes):
            return []
        gaps = np.cumsum(np.append(0, doc == 0))
        places = np.flatnonzero(gaps[self.run :] == gaps[: -self.run])  # runs of words that the benchmark knows
        hashes = _rolling(doc, self.run)[places]
        first = np.searchsorted(self.hashes, hashes)
        hits = np.searchsorted(self.hashes, hashes, "right") - first
        places, first, hits = places[hits > 0], first[hits > 0], hits[hits > 0]
        if not len(places):
            return []
        entries = np.repeat(first - np.append(0, np.cumsum(hits)[:-1]), hits) + np.arange(hits.sum())
        item, start, place = self.item[entries], self.start[entries], np.repeat(places, hits)
        found = []
        for k in np.unique(item):
            own, words = item == k, self.items[k]
            reach = np.zeros(len(words), bool)
            for offset in range(self.run):
                reach[start[own] + offset] = True
            if reach.sum() < self.coverage * len(words):  # tiles cannot cover more than the seeds do
                continue
            marked = tiles(words, doc, np.column_stack([start[own], place[own]]), self.run)
            covered = sum(n for _, _, n in marked)
            if covered >= self.coverage * len(words):
                found.append({"item_id": self.ids[k], "covered": covered, "words": len(words), "passages": len(marked)})
        return found


def _parts(benchmark: DataFrame) -> Iterator[list[tuple[int | None, str | None]]]:
    """The benchmark in parts whose size is bounded, each small enough to send to every task."""
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + size // PART_CHARS
    for part in range(parts):
        own = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part
        yield [(r["item_id"], r["text"]) for r in benchmark.where(own).select("item_id", "text").collect()]


def _leak_column(spark: SparkSession, items: list, run: int, coverage: float):
    shared = spark.sparkContext.broadcast(BenchmarkIndex(items, run, coverage))

    @F.pandas_udf(LEAKS)
    def leaks(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.leaks(t) for t in texts], dtype=object)

    return leaks(F.col("text"))


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, run: int = LEAST_RUN, coverage: float = COVERAGE
) -> DataFrame:
    """One row per document and benchmark item that it repeats.

    ``covered`` of the item's ``words`` were found, in ``passages`` separate passages.
    """
    found = None
    for items in _parts(benchmark):
        column = _leak_column(docs.sparkSession, items, run, coverage)
        part = docs.select("doc_id", column.alias("leaks")).select("doc_id", F.inline("leaks"))
        found = part if found is None else found.unionByName(part)
    return found.withColumn("coverage", F.col("covered") / F.col("words"))


def without_leaks(
    docs: DataFrame, benchmark: DataFrame, run: int = LEAST_RUN, coverage: float = COVERAGE
) -> DataFrame:
    """``docs`` without the documents that repeat a benchmark item."""
    columns, kept = docs.columns, docs
    for number, items in enumerate(_parts(benchmark)):
        kept = saved(kept, "decontaminated") if number else kept
        kept = kept.where(F.size(_leak_column(docs.sparkSession, items, run, coverage)) == 0)
    return kept.select(*[F.col(f"`{c}`") for c in columns])


def document_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Every document that repeats a benchmark item, with the item and how much of it was found."""
    return benchmark_leaks(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
