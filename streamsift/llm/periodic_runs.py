"""Runs of repeated words: stretches that say the same thing at least four times in a row.

A run with period q is a stretch whose words are equal q places apart, where q
is the smallest such distance, that no neighbouring word extends.  Every run of
at least ``LEAST`` words and ``TIMES`` periods is found, and the text can be
collapsed to the first period of each.

The runs come from a suffix automaton, to which one word after the other is
appended.  Its suffix links form a tree, kept as a link-cut forest in which
every path segment knows where its texts ended last.  Access from the newest
state to the root passes these segments and gives them the new end.  If the
longest text of a segment reaches back over the distance between the old and
the new end, the two occurrences meet: a square, and with the text before it a
run that lasts as long as later words renew it.

Most text repeats nothing in a row.  So the automaton only sees stretches whose
words all return within a distance short enough for a run, with room on both
sides; no run can lie outside of them.  A text is held by one task, with memory
in proportion to its longest such stretch.

Words are separated by blanks and the control characters tab to carriage
return.  Null and empty texts have no words and no runs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIMES = 4
LEAST = 6
GRAM = 4
REPEATS = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
Run = tuple[int, int, int]  # start, length, period


def _stretches(held: np.ndarray, least: int) -> np.ndarray:
    """First and last place of every stretch of true values that has at least ``least``."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], held, [False]])))
    found = edges.reshape(-1, 2) - [0, 1]
    return found[found[:, 1] - found[:, 0] >= least - 1]


def candidates(words: Sequence[bytes]) -> list[tuple[int, int]]:
    """Separate stretches (first, end) that hold all runs of ``words``.

    In a run of period q every word, and every few words in a row, are back
    after q places at most.  Equal hashes of different words only add stretches.
    """
    count = len(words)
    if count < LEAST:
        return []
    codes = np.fromiter(map(hash, words), np.int64, count)
    found = []
    for period in range(1, min(GRAM, count)):
        same = codes[period:] == codes[:-period]
        found.append(_stretches(same, max(LEAST, TIMES * period) - period) + [0, period + 1])
    if count >= TIMES * GRAM:
        grams = codes[GRAM - 1 :].copy()
        for k in range(GRAM - 1):
            grams = grams * 1_000_003 + codes[k : k - GRAM + 1]
        order = np.argsort(grams, kind="stable")
        again = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
        back = np.full(len(grams), count)
        back[order[again + 1]] = order[again + 1] - order[again]
        shorter = GRAM - 1  # of the periods up to twice this one
        while TIMES * shorter < count and len(again) >= (TIMES - 1) * shorter:
            stretch = _stretches(back <= 2 * shorter, (TIMES - 1) * (shorter + 1) - GRAM + 1)
            found.append(stretch + [-2 * shorter, GRAM])
            shorter *= 2
    merged: list[tuple[int, int]] = []
    for first, end in sorted((max(0, a), min(b, count)) for a, b in np.concatenate(found).tolist()):
        if merged and first <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((first, end))
    return merged


class LastEnds:
    """A suffix automaton whose states know where their texts ended last.

    States are numbered from 1, the root.  ``up``, ``left`` and ``right`` hold
    the suffix links as paths, each a splay tree ordered by depth, whose top
    has the path's last end; 0 is no state.
    """

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}, {}]
        self.link, self.length = [0, 0], [0, 0]
        self.up, self.left, self.right, self.last = [0, 0], [0, 0], [0, 0], [0, -1]
        self.whole = 1

    def _state(self, steps: dict[bytes, int], length: int, link: int) -> int:
        self.next.append(steps)
        self.length.append(length)
        self.link.append(link)
        for column in (self.up, self.left, self.right, self.last):
            column.append(0)
        return len(self.next) - 1

    def _splay(self, v: int) -> None:
        """Bring ``v`` to the top of its path's tree."""
        up, left, right = self.up, self.left, self.right
        p = up[v]
        if not p or (left[p] != v and right[p] != v):
            return
        while True:
            g = up[p]
            inner = g and (left[g] == p or right[g] == p)
            if inner and (left[g] == p) == (left[p] == v):
                self._rotate(p, g)
                self._rotate(v, p)
            else:
                self._rotate(v, p)
                if inner:
                    self._rotate(v, g)
            top = g if inner else p
            p = up[v]
            if not p or (left[p] != v and right[p] != v):
                self.last[v] = self.last[top]
                return

    def _rotate(self, v: int, p: int) -> None:
        up, left, right = self.up, self.left, self.right
        g = up[p]
        if left[p] == v:
            middle = left[p] = right[v]
            right[v] = p
        else:
            middle = right[p] = left[v]
            left[v] = p
        if middle:
            up[middle] = p
        if left[g] == p:
            left[g] = v
        elif right[g] == p:
            right[g] = v
        up[p], up[v] = v, g

    def append(self, word: bytes, end: int) -> Iterator[tuple[int, int]]:
        """Append a word at place ``end``; for each last end that it renews, that end and the longest text there."""
        steps, link, length = self.next, self.link, self.length
        state, new = self.whole, self._state({}, self.length[self.whole] + 1, 1)
        while state and word not in steps[state]:
            steps[state][word] = new
            state = link[state]
        if state:
            target = steps[state][word]
            if length[target] != length[state] + 1:
                # The shorter texts of the target part from it: a state just above it on its path.
                self._splay(target)
                copy = self._state(steps[target].copy(), length[state] + 1, link[target])
                above = self.left[target]
                self.left[copy], self.up[copy], self.left[target], link[target] = above, target, copy, copy
                if above:
                    self.up[above] = copy
                while state and steps[state].get(word) == target:
                    steps[state][word] = copy
                    state = link[state]
                target = copy
            link[new] = target
        self.whole, self.up[new] = new, link[new]
        below, v = new, link[new]
        while v:
            self._splay(v)
            yield self.last[v], length[v]
            deeper = self.right[v]
            if deeper:
                self.last[deeper] = self.last[v]
            self.right[v] = below
            below, v = v, self.up[v]
        self.last[below] = end


def find_runs(words: Sequence[bytes]) -> list[Run]:
    """All runs of ``words``, ordered by start, then period."""
    runs: dict[tuple[int, int], int] = {}
    for first, end in candidates(words):
        ends = LastEnds()
        for place in range(first, end):
            for last, length in ends.append(words[place], place):
                period = place - last
                if length >= (TIMES - 1) * period and length + period >= LEAST:
                    runs[place - length - period + 1, period] = length + period
    return sorted((start, length, period) for (start, period), length in runs.items())


def collapse(words: list[bytes], runs: list[Run]) -> bytes:
    """The words outside of ``runs`` and those of each run's first period, with single blanks."""
    if not runs:
        return b" ".join(words)
    drop = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        drop[start + period] += 1
        drop[start + length] -= 1
    return b" ".join(words[k] for k in np.flatnonzero(np.cumsum(drop)[:-1] == 0))


def _repeats(texts: pa.Array) -> pa.Array:
    found, short = [], []
    for text in texts:
        words = (text.as_py() or b"").split()
        runs = find_runs(words)
        found.append([{"start": s, "length": n, "period": q} for s, n, q in runs])
        short.append(collapse(words, runs))
    number = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
    return pa.StructArray.from_arrays([pa.array(found, pa.list_(number)), pa.array(short, pa.binary()).view(pa.string())], ["runs", "collapsed"])


def repeats(text: Column) -> Column:
    """A struct with the runs of a text, ordered by start and period, and the text without their repeats.

    Runs count words from 0: ``start``, ``length`` and ``period``.
    """
    return F.arrow_udf(_repeats, REPEATS)(text.cast("binary"))


def run_digest(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the run with most periods, and checksums of all runs and the collapsed text.

    Equal numbers of periods rank by the smallest start, then period.
    """
    ranked = F.transform("r.runs", lambda r: F.struct((r.length / r.period).alias("times"), (-r.start).alias("s"), (-r.period).alias("q"), r.length.alias("n")))
    lines = F.transform("r.runs", lambda r: F.concat(F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), r.period.cast("string")), F.lit("\n")))
    return docs.select("doc_id", repeats(F.col("text")).alias("r")).select("doc_id", "r", F.array_max(ranked).alias("best")).select(
        "doc_id",
        F.size("r.runs").cast("bigint").alias("n_runs"),
        (-F.col("best.s")).alias("start"),
        F.col("best.n").alias("length"),
        (-F.col("best.q")).alias("period"),
        F.expr("1000 * best.n div -best.q").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("r.collapsed", 256).alias("collapsed_sha256"),
    )
