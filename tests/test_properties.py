"""Property tests: codecs, tokens, resume positions and upserts against plain-Python rules.

Each example is a list of generated values checked in one DataFrame, so a
few examples cover many values without a Spark job per value.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamsift.functions.cells import int32_from_bytes, int32_hex, int32_to_bytes
from streamsift.functions.text import space_tokens, utf16_units
from streamsift.operators import offsets as off
from streamsift.sources import stores
from streamsift.sources.tables import OFFSET_SCHEMA

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def jvm_split(line: str) -> list[str]:
    """Java's String.split(" "): trailing empty tokens dropped, but '' gives ['']."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@SETTINGS
@given(st.lists(st.integers(-(2**31), 2**31 - 1), min_size=1, max_size=50))
def test_int32_cells_round_trip(spark, numbers):
    df = spark.createDataFrame([(n,) for n in numbers], "n int")
    got = df.select(
        "n", int32_hex("n").alias("h"), int32_from_bytes(int32_to_bytes("n")).alias("back")
    ).collect()
    for row in got:
        assert row.back == row.n
        assert row.h == (row.n & 0xFFFFFFFF).to_bytes(4, "big").hex().upper()


@SETTINGS
@given(st.lists(st.text(alphabet=st.sampled_from(["a", "b", " ", "\t", "é", "\U0001F600"]), max_size=8), min_size=1))
def test_space_tokens_follow_the_jvm_rule(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r.i: r.t for r in df.select("i", space_tokens("line").alias("t")).collect()}
    assert got == {i: jvm_split(line) for i, line in enumerate(lines)}


@SETTINGS
@given(st.lists(st.text(max_size=12), min_size=1, max_size=30))
def test_utf16_units_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.n for r in df.select("i", utf16_units("t").alias("n")).collect()}
    assert got == {i: len(t.encode("utf-16-le")) // 2 for i, t in enumerate(texts)}


@SETTINGS
@given(
    st.lists(
        st.tuples(
            st.integers(0, 5),
            st.integers(0, 1000),
            st.integers(0, 1000),
            st.one_of(st.none(), st.just(""), st.just(" "), st.integers(-10, 2000).map(str)),
        ),
        min_size=1,
        max_size=20,
    )
)
def test_resume_offset_lies_within_bounds(spark, cases):
    bounds, commits = [], []
    for partition, lo, span, saved in cases:
        bounds.append(("t", partition, lo, lo + span))
        commits.append(("g", "t", partition, saved, dt.datetime(2026, 3, 2)))
    bound_df = spark.createDataFrame(
        list({(t, p): (t, p, lo, hi) for t, p, lo, hi in bounds}.values()),
        "topic string, partition int, earliest bigint, end_offset bigint",
    )
    commit_df = spark.createDataFrame(commits, OFFSET_SCHEMA)
    rows = off.resume_positions(commit_df, bound_df).collect()
    assert rows
    for r in rows:
        assert r.earliest <= r.resume_offset <= r.end_offset
        if r.reason == "saved":
            assert r.resume_offset == int(r.saved_offset)
        else:
            assert r.resume_offset == r.earliest


@SETTINGS
@given(
    st.lists(st.tuples(st.sampled_from("abcd"), st.one_of(st.none(), st.text(max_size=3))), max_size=6),
    st.lists(
        st.tuples(st.sampled_from("abcde"), st.one_of(st.none(), st.text(max_size=3)), st.integers(0, 20)),
        max_size=12,
    ),
)
def test_upsert_keeps_the_newest_update_and_is_idempotent(spark, base_rows, update_rows):
    base_rows = list({k: (k, v) for k, v in base_rows}.values())
    update_rows = list({(k, o): (k, v, o) for k, v, o in update_rows}.values())
    base = spark.createDataFrame(base_rows, "doc_id string, url string")
    updates = spark.createDataFrame(update_rows, "doc_id string, url string, offset int")
    once = stores.upsert(base, updates, "doc_id", ["offset"], ["doc_id", "url"])
    twice = stores.upsert(once, updates, "doc_id", ["offset"], ["doc_id", "url"])

    want = {k: v for k, v in base_rows}
    for k, v, _ in sorted(update_rows, key=lambda r: r[2]):
        want[k] = v
    got = {r.doc_id: r.url for r in once.collect()}
    assert got == want
    assert {r.doc_id: r.url for r in twice.collect()} == want
    assert once.groupBy("doc_id").count().where(F.col("count") > 1).count() == 0
