"""Backfill in bounded slices across a restart, and the start-offset document.

The message log here is a small made-up one with gaps and a landed copy.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from streamsift.operators import offsets as off
from streamsift.plans import offsets as plans
from streamsift.sources.tables import MESSAGE_SCHEMA, OFFSET_SCHEMA

TS = dt.datetime(2026, 3, 2)
P0 = [10, 11, 12, 14, 15, 16, 19, 20, 21, 22, 25, 29]
P1 = [5, 6, 7, 8]


def log(spark):
    rows = [("t", 0, o, None, f"m{o}".encode(), TS) for o in P0] + [("t", 1, o, None, f"n{o}".encode(), TS) for o in P1]
    rows.append(("t", 0, 20, None, b"m20", TS))
    rows.append(("other", 0, 12, None, b"x", TS))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def saved(spark):
    return spark.createDataFrame(
        [("g", "t", 0, "15", TS), ("g", "t", 0, "abc", TS - dt.timedelta(days=1)), ("h", "t", 1, "6", TS)], OFFSET_SCHEMA
    )


def test_backfill_lands_each_message_once_across_a_restart(spark, out_dir):
    out = f"{out_dir}/backfill"
    plans.backfill(spark, log(spark), saved(spark), "g", "t", 4, out, max_slices=1)
    landed = plans.backfill(spark, log(spark), saved(spark), "g", "t", 4, out)

    want = sorted([(0, o) for o in P0 if o >= 15] + [(1, o) for o in P1])
    got = sorted((r.partition, r.offset) for r in landed.collect())
    assert got == want
    values = {(r.partition, r.offset): r.value for r in landed.collect()}
    assert values[(0, 20)] == "m20"

    commits = spark.read.parquet(f"{out}/commits").where(F.col("slice").isNotNull())
    final = off.current_positions(commits.drop("slice")).collect()
    assert {r.partition: int(r.saved_offset) for r in final} == {0: 30, 1: 9}
    assert commits.select("slice").distinct().count() > 1


def test_start_offsets_document(spark):
    starts = spark.createDataFrame([(0, 15), (1, 5), (12, 0)], "partition int, start bigint")
    text = off.starting_offsets_text(starts, "t")
    assert json.loads(text) == {"t": {"0": 15, "1": 5, "12": 0}}


def test_pending_counts_held_offsets_across_buckets(spark):
    starts = [("a", "t", 0, 15), ("b", "t", 0, 10), ("c", "t", 0, 30), ("d", "t", 0, 17), ("e", "t", 1, 5), ("f", "t", 1, 9), ("a2", "t", 0, 15)]
    ends = {0: 30, 1: 9}
    resume = spark.createDataFrame(
        [(*s, ends[s[2]]) for s in starts], "group_id string, topic string, partition int, resume_offset bigint, end_offset bigint"
    )
    held = {0: P0, 1: P1}
    want = {(g, p): (ends[p] - start, sum(o >= start for o in held[p])) for g, _, p, start in starts}
    for bits in (1, 2, 20):
        got = off.lag(resume, log(spark), bucket_bits=bits).collect()
        assert len(got) == len(starts)
        assert {(r.group_id, r.partition): (r.lag, r.pending) for r in got} == want
