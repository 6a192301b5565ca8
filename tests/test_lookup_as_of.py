"""Lookups as of a moment against plain Python; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from streamsift.operators.history import as_of
from streamsift.operators.lookup import counters_as_of

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("span", [1, 40, 10_000])
def test_rows_get_the_newest_facts_that_are_not_later(spark, span):
    draw = random.Random(span)
    facts = [("hot" if draw.random() < 0.5 else f"k{draw.randrange(9)}", t, f"a{t}" if draw.random() < 0.6 else None, f"b{t}" if draw.random() < 0.3 else None) for t in draw.sample(range(-300, 900), 700)]
    rows = [(draw.choice(["hot", "hot", "k1", "k2", "unknown", None]), draw.randrange(-400, 1000), i) for i in range(800)]
    found = as_of(spark.createDataFrame(rows, "key string, t bigint, id int"), spark.createDataFrame(facts, "key string, t bigint, a string, b string"), ["key"], "t", ["a", "b"], span)
    want = set()
    for key, t, i in rows:
        known = sorted(f[1:] for f in facts if f[0] == key and f[1] <= t)
        want.add((key, t, i, next((a for _, a, _ in reversed(known) if a), None), next((b for *_, b in reversed(known) if b), None)))
    assert {tuple(r) for r in found.collect()} == want and found.count() == len(rows)


def test_counters_at_the_time_of_a_message(spark):
    ms = int(START.timestamp() * 1000)
    cells = [
        ("product_counters", "p", "i", "accountNum", ms - 5, (7).to_bytes(4, "big")),
        ("product_counters", "p", "i", "accountNum", ms, (-2).to_bytes(4, "big", signed=True) + b"more"),
        ("product_counters", "p", "i", "accountNum", ms + 1, (9).to_bytes(4, "big")),
        ("product_counters", "p", "i", "amountNum", ms - 9_000_000, (5).to_bytes(4, "big")),
        ("product_counters", "p", "i", "amountNum", ms - 1, b"\x01"),
        ("product_counters", "p", "other", "amountNum", ms, (1).to_bytes(4, "big")),
        ("people", "q", "i", "amountNum", ms, (1).to_bytes(4, "big")),
    ]
    messages = [("order-deltas", 0, o, k, None, START + dt.timedelta(milliseconds=d)) for o, (k, d) in enumerate([(b"p", 0), (b"p", -6), (b"p", 86_400_000), (b"q", 0), (None, 0)])]
    found = counters_as_of(
        spark.createDataFrame(messages, "topic string, partition int, offset bigint, msg_key binary, payload binary, msg_ts timestamp"),
        spark.createDataFrame(cells, "table_name string, row_key string, family string, qualifier string, version bigint, value binary"),
        "product_counters", "i", {"account": "accountNum", "amount": "amountNum"},
    )
    assert {r.offset: tuple(r)[2:] for r in found.collect()} == {
        0: ("p", True, ms, -2, ms - 1, None),
        1: ("p", True, None, None, ms - 9_000_000, 5),
        2: ("p", True, ms + 1, 9, ms - 1, None),
        3: ("q", False, None, None, None, None),
        4: (None, False, None, None, None, None),
    }
