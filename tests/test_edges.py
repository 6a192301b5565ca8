"""Edge cases of validation, time handling, lengths, tokens, offsets, cells, counters and sinks.

Every input here is a small made-up row built by the test.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from streamsift.functions.cells import int32_from_bytes, int32_hex, int32_to_bytes
from streamsift.functions.text import space_tokens, utf16_units
from streamsift.functions.times import epoch_seconds, format_epoch_millis, parse_datetime
from streamsift.operators import articles as art
from streamsift.operators import offsets as off
from streamsift.operators import traffic as tr
from streamsift.sources import stores
from streamsift.sources.tables import CELL_SCHEMA, FLOW_SCHEMA, MESSAGE_SCHEMA, OFFSET_SCHEMA

TS = dt.datetime(2026, 3, 2)


def messages(spark, payloads, topic=art.ARTICLE_TOPIC, keys=None):
    keys = keys or [None] * len(payloads)
    rows = [
        (topic, 0, 100 + i, None if k is None else k.encode(), None if p is None else p.encode(), TS)
        for i, (p, k) in enumerate(zip(payloads, keys))
    ]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def article(**fields):
    base = {"id": "a1", "url": "u", "title": "t", "content": "x" * 30, "timestamp": "1531411200999",
            "source_name": "s", "types": "news"}
    base.update(fields)
    return json.dumps({k: v for k, v in base.items() if v is not ...}, ensure_ascii=False)


def reasons(spark, payloads):
    got = art.classify(messages(spark, payloads)).orderBy("offset").select("reason").collect()
    return [r.reason for r in got]


def test_malformed_payloads_are_rejected(spark):
    assert reasons(spark, ["{bad", "", "null", "[1, 2]", None]) == ["malformed_json"] * 5


@pytest.mark.parametrize("stamp", [..., "abc", "1.5", " 12 ", "9223372036854775807", None])
def test_bad_timestamps_are_rejected(spark, stamp):
    assert reasons(spark, [article(timestamp=stamp)]) == ["bad_timestamp"]


def test_missing_content_and_id(spark):
    assert reasons(spark, [article(content=None), article(id=None), article(content=None, id=None)]) == [
        "missing_content",
        "missing_id",
        "missing_content",
    ]


def test_number_timestamp_and_extra_key_are_accepted(spark):
    payload = json.dumps({"id": "a", "content": "c", "timestamp": 1531411200999, "extra": {"k": 1}})
    assert reasons(spark, [payload]) == [None]


def test_first_reason_wins(spark):
    assert reasons(spark, [article(timestamp="abc", content=None, id=None)]) == ["bad_timestamp"]


def test_content_length_counts_utf16_units(spark):
    emoji = "\U0001F600"
    df = spark.createDataFrame(
        [("x" * 20,), ("x" * 21,), (emoji * 10,), (emoji * 11,)], "content string"
    )
    got = [r.n for r in df.select(utf16_units("content").alias("n")).collect()]
    assert got == [20, 21, 20, 22]
    kept = df.where(art.content_longer_than(20)).count()
    assert kept == 2


def test_epoch_millis_rendering(spark):
    df = spark.createDataFrame([(1531411200999,), (-1,)], "ms bigint")
    utc = [r.t for r in df.select(format_epoch_millis("ms", "UTC").alias("t")).collect()]
    assert utc == ["2018-07-12 16:00:00", "1969-12-31 23:59:59"]
    shanghai = df.limit(1).select(format_epoch_millis("ms", "Asia/Shanghai").alias("t")).first().t
    assert shanghai == "2018-07-13 00:00:00"


def test_rendering_ignores_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1710037800500,)], "ms bigint")
        assert df.select(format_epoch_millis("ms", "UTC").alias("t")).first().t == "2024-03-10 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_parse_datetime(spark):
    df = spark.createDataFrame([("2018-07-13 00:00:00",), ("2018-02-30 00:00:00",)], "t string")
    utc = [r.s for r in df.select(epoch_seconds(parse_datetime("t", "UTC")).alias("s")).collect()]
    assert utc == [1531440000, None]
    cn = df.select(epoch_seconds(parse_datetime("t", "Asia/Shanghai")).alias("s")).first().s
    assert cn == 1531411200


@pytest.mark.parametrize(
    "line,tokens",
    [("a b ", ["a", "b"]), (" a  b", ["", "a", "", "b"]), ("", [""]), ("  ", []), ("a\tb", ["a\tb"])],
)
def test_space_tokens(spark, line, tokens):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(space_tokens("line").alias("t")).first().t == tokens


def offsets_case(spark, saved):
    bounds = spark.createDataFrame([("t", 0, 100, 200)], "topic string, partition int, earliest bigint, end_offset bigint")
    commits = spark.createDataFrame([("g", "t", 0, saved, TS)], OFFSET_SCHEMA)
    return off.resume_positions(commits, bounds).select("resume_offset", "reason").first()


@pytest.mark.parametrize(
    "saved,resume,reason",
    [
        (None, 100, "no_saved_offset"),
        ("", 100, "no_saved_offset"),
        ("  ", 100, "no_saved_offset"),
        ("99", 100, "below_earliest"),
        ("100", 100, "saved"),
        ("150", 150, "saved"),
        ("200", 200, "saved"),
        ("201", 100, "above_end"),
    ],
)
def test_resume_rule(spark, saved, resume, reason):
    row = offsets_case(spark, saved)
    assert (row.resume_offset, row.reason) == (resume, reason)


def test_unreadable_saved_offset_fails(spark):
    with pytest.raises(Exception, match="unreadable saved offset"):
        offsets_case(spark, "abc")


def test_group_with_no_commit_on_a_partition_starts_at_earliest(spark):
    bounds = spark.createDataFrame(
        [("t", 0, 100, 200), ("t", 1, 5, 9)], "topic string, partition int, earliest bigint, end_offset bigint"
    )
    commits = spark.createDataFrame([("g", "t", 0, "150", TS)], OFFSET_SCHEMA)
    got = {r.partition: (r.resume_offset, r.reason) for r in off.resume_positions(commits, bounds).collect()}
    assert got == {0: (150, "saved"), 1: (5, "no_saved_offset")}


def test_commit_is_keyed_by_each_rows_own_topic(spark):
    batch = spark.createDataFrame(
        [("a", 0, 9), ("a", 0, 3), ("b", 0, 49)], "topic string, partition int, offset bigint"
    )
    got = {(r.topic, r.partition): int(r.saved_offset) for r in off.next_offsets(batch, "g").collect()}
    assert got == {("a", 0): 10, ("b", 0): 50}


def test_open_time_range_excludes_both_bounds(spark):
    rows = [(f"d{i}", "flowlog-2026.03.02", "1.1.1.1", "2.2.2.2", 80, "tcp", t, t, 1, 1, ) for i, t in
            enumerate([10, 11, 19, 20])]
    flows = spark.createDataFrame(rows, FLOW_SCHEMA)
    assert sorted(r.starttime for r in tr.in_range(flows, 10, 20).collect()) == [11, 19]


def test_null_source_is_one_group_with_count_zero(spark):
    rows = [("d1", "i", None, "x", 1, "tcp", 5, 6, 10, 1), ("d2", "i", None, "x", 1, "tcp", 5, 6, 20, 2)]
    flows = spark.createDataFrame(rows, FLOW_SCHEMA)
    got = tr.per_source_totals(flows).collect()
    assert [(r.srcip, r.flows, r.downflow, r.upflow) for r in got] == [(None, 0, 30, 3)]


def test_upsert_replaces_the_whole_document(spark):
    base = spark.createDataFrame([("a", "x", "keep")], "doc_id string, url string, title string")
    updates = spark.createDataFrame([("a", None, None, 5)], "doc_id string, url string, title string, offset bigint")
    got = stores.upsert(base, updates, "doc_id", ["offset"], ["doc_id", "url", "title"]).collect()
    assert [(r.doc_id, r.url, r.title) for r in got] == [("a", None, None)]


def test_append_keeps_duplicates(spark, out_dir):
    row = spark.createDataFrame([("a", "x")], "doc_id string, url string")
    stores.append(row, f"{out_dir}/docs")
    stores.append(row, f"{out_dir}/docs")
    assert spark.read.parquet(f"{out_dir}/docs").count() == 2


@pytest.mark.parametrize("number,hexed", [(15, "0000000F"), (-1, "FFFFFFFF"), (-2147483648, "80000000")])
def test_int32_cells(spark, number, hexed):
    df = spark.createDataFrame([(number,)], "n int")
    row = df.select(int32_hex("n").alias("h"), int32_from_bytes(int32_to_bytes("n")).alias("back")).first()
    assert (row.h, row.back) == (hexed, number)


def counter_cells(spark, rows):
    return spark.createDataFrame(
        [("product_counters", k, "i", q, 1, int(v).to_bytes(4, "big", signed=True)) for k, q, v in rows], CELL_SCHEMA
    )


def test_scoring_plan_has_no_python_and_broadcasts_profiles(spark, small):
    from streamsift.operators import language as lang_ops
    from streamsift.sources.tables import read_table

    prof = lang_ops.trained_profiles(read_table(spark, small, "lang_samples"))
    docs = spark.createDataFrame([(1, "le chat est sur la table")], "id bigint, text string")
    plan = lang_ops.detect(docs, ["id"], "text", prof)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_time_range_is_pushed_to_the_scan(spark, small):
    from streamsift.sources.tables import read_table

    flows = read_table(spark, small, "traffic_flows")
    plan = tr.per_source_totals(tr.in_range(flows, 1, 2))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(starttime), GreaterThan(starttime,1), LessThan(starttime,2)]" in plan
    assert "ReadSchema: struct<srcip:string,starttime:bigint,downflow:bigint,upflow:bigint>" in plan


def test_utf16_length_of_supplementary_text(spark):
    df = spark.createDataFrame([("a\U00020000b",)], "t string")
    assert df.select(utf16_units("t").alias("n"), F.length("t").alias("cp")).first() == (4, 3)


def test_cell_table_keeps_its_families(spark, out_dir):
    from streamsift.operators import cells as cellops
    from streamsift.sources import cell_tables

    name = f"cells_{os.path.basename(out_dir).replace('-', '_')}"
    cell_tables.create_cell_table(spark, name, f"{out_dir}/cells", ["info"])
    cell_tables.create_cell_table(spark, name, f"{out_dir}/cells", ["info", "other"])
    assert cell_tables.table_families(spark, name) == ["info"]
    first = spark.createDataFrame([("5", "jack", "15", 1)], "k string, name string, age string, v bigint")
    cell_tables.put_cells(spark, name, cellops.from_rows(first, "k", ["name", "age"], "people", "info", "v"))
    second = spark.createDataFrame([("5", "16", 2)], "k string, age string, v bigint")
    cell_tables.put_cells(spark, name, cellops.from_rows(second, "k", ["age"], "people", "info", "v"))
    now = {r.qualifier: bytes(r.value).decode() for r in cellops.current(spark.table(name)).collect()}
    assert now == {"name": "jack", "age": "16"}
    wrong = spark.createDataFrame([("people", "5", "x", "q", 3, b"v")], CELL_SCHEMA)
    with pytest.raises(ValueError, match="not declared"):
        cell_tables.put_cells(spark, name, wrong)
    assert spark.table(name).count() == 3
