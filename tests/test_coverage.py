"""Coverage of deliveries against plain Python and the gap audit; all offsets are made up for the tests."""

from __future__ import annotations

import random

from streamsift.operators import offsets as off
from streamsift.sources.tables import read_table
from streamsift.streaming.coverage import BITS, LandingCoverage
from tests.compare import assert_same, rows_of

LOG = "topic string, partition int, offset bigint"


def judged(deliveries):
    """(topic, partition, delivery, landed, late, missing) by plain rules."""
    held = {}
    for number, rows in enumerate(deliveries):
        for key in {r[:2] for r in rows}:
            new = {r[2] for r in rows if r[:2] == key}
            old = held.get(key, set())
            late = sum(o < max(old) for o in new) if old else 0
            held[key] = old | new
            yield (*key, number, len(new), late, max(held[key]) - min(held[key]) + 1 - len(held[key]))


def test_deliveries_are_judged_without_the_earlier_messages(spark, out_dir):
    draw = random.Random(12)
    ranges = [(0, 300), (200, 700), (100, 900), (BITS - 50, BITS + 400), (5 * BITS, 5 * BITS + 100)]
    deliveries = [[("t", draw.randrange(2), draw.randrange(*r)) for _ in range(250)] for r in ranges]
    deliveries[2] += deliveries[0] + [("u", 7, 0), ("u", 7, 0)]
    coverage = LandingCoverage(out_dir + "/coverage")
    coverage.prepare(spark)
    for number, rows in enumerate(deliveries):
        coverage.add(spark.createDataFrame(rows, LOG), number)
    want = set(judged(deliveries))
    assert {tuple(r) for r in coverage.report(spark).collect()} == want
    coverage.add(spark.createDataFrame(deliveries[-1], LOG), len(deliveries) - 1)  # a replay
    assert {tuple(r) for r in coverage.report(spark).collect()} == want
    everything = spark.createDataFrame([r for rows in deliveries for r in rows], LOG)
    assert_same(rows_of(coverage.positions(spark)), rows_of(everything.distinct()))


def test_gaps_read_from_bitmaps_equal_the_audit(spark, small, out_dir):
    log = read_table(spark, small, "topic_messages")
    coverage = LandingCoverage(out_dir + "/coverage")
    coverage.prepare(spark)
    coverage.add(log.where("offset % 3 = 0"), 0)
    coverage.add(log.where("offset % 3 > 0"), 1)
    assert_same(rows_of(coverage.gaps(spark)), rows_of(off.gaps(log)))
