"""Stores, daily tables and ledgers against values written by hand; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import re

from pyspark.sql import functions as F
from streamsift.plans import articles, cells
from streamsift.sources.daily import DailyTable
from streamsift.sources.stores import KeyedStore
from tests.compare import assert_same, duckdb_rows, rows_of

ORDER = ["offset", "partition"]
CELLS = "table_name string, row_key string, family string, qualifier string, version bigint, value binary"


def docs(spark, rows):
    return spark.createDataFrame(rows, "id string, text string, offset bigint, partition int")


def plan_of(df):
    return df._jdf.queryExecution().toString()


def test_compacted_store_reads_the_same_and_keeps_later_deltas(spark, out_dir):
    store = KeyedStore(f"{out_dir}/store", "id", ["id", "text"])
    store.create(docs(spark, [("a", "old", 0, 0), ("b", "old", 0, 0)]), "offset bigint, partition int")
    store.write_batch(docs(spark, [("a", "first", 9, 0), ("c", None, 1, 0)]), 0, ORDER)
    store.write_batch(docs(spark, [("a", "second", 2, 0), ("a", "third", 2, 1)]), 1, ORDER)
    want = {("a", "third"), ("b", "old"), ("c", None)}
    assert {tuple(r) for r in store.read(spark, ORDER).collect()} == want
    store.compact(spark, ORDER)
    store.compact(spark, ORDER)
    compacted = store.read(spark, ORDER)
    assert {tuple(r) for r in compacted.collect()} == want
    assert re.search(r"PartitionFilters: \[[^]]*batch_id#\d+ > 1\)", plan_of(compacted))
    assert spark.read.parquet(store.bases_path).count() == 2
    store.write_batch(docs(spark, [("b", "new", 0, 0)]), 2, ORDER)
    assert {tuple(r) for r in store.read(spark, ORDER).collect()} == want - {("b", "old")} | {("b", "new")}


def test_one_day_is_loaded_and_rebuilt_alone(spark, out_dir):
    first, second = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    schema = "day date, doc_id string"
    table = DailyTable(f"{out_dir}/flows")
    table.create(spark.createDataFrame([(first, "a"), (first, "b"), (second, "c"), (None, "d")], schema))
    assert {r.doc_id for r in table.load(spark, first).collect()} == {"a", "b"}
    assert {r.doc_id for r in table.load(spark, None).collect()} == {"d"}
    assert re.search(r"PartitionFilters: \[[^]]*day#\d+ <=> 2026-03-01\)", plan_of(table.load(spark, first)))
    new = spark.createDataFrame([(first, "x"), (second, "y"), (None, "z")], schema)
    table.rebuild(new, first)
    assert {tuple(r) for r in table.read(spark).collect()} == {(first, "x"), (second, "c"), (None, "d")}
    table.rebuild(new, None)
    assert {tuple(r) for r in table.read(spark).collect()} == {(first, "x"), (second, "c"), (None, "z")}


def order(offset, product, account, amount):
    payload = json.dumps({"accountNum": account, "amountNum": amount}).encode()
    return (0, offset, product, payload)


def test_ledger_shows_each_step_and_a_later_run_goes_on(spark, out_dir):
    stored = spark.createDataFrame(
        [("product_counters", p, "i", q, 1, n.to_bytes(4, "big", signed=True)) for p, q, n in
         [("p", "accountNum", 10), ("p", "amountNum", -5), ("q", "accountNum", 1)]], CELLS)
    steps = [(i * 30_000, "pq"[i % 2], i, 2**31 - 1) for i in range(12)]
    rows = [order(*s) for s in steps] + [order(5, "unknown", 1, 1)]
    messages = spark.createDataFrame(rows, "partition int, offset bigint, msg_key string, payload binary").withColumn(
        "msg_key", F.encode("msg_key", "UTF-8"))
    counters, want = {"p": (10, -5), "q": (1, 0)}, set()
    for offset, product, account, amount in steps:
        before = counters[product]
        counters[product] = (before[0] + account, before[1] + amount)
        want.add((0, offset, product, *before, *counters[product]))
    whole = cells.write_ledger(stored, messages, f"{out_dir}/whole")
    assert {tuple(r) for r in whole.collect()} == want
    early = cells.write_ledger(stored, messages.where("offset < 100000"), f"{out_dir}/early")
    written = stored.unionByName(spark.read.parquet(f"{out_dir}/early/counter_cells"))
    late = cells.write_ledger(written, messages.where("offset >= 100000"), f"{out_dir}/late")
    assert {tuple(r) for r in early.unionByName(late).collect()} == want


def test_document_periods_match_their_sql(spark, small, odd):
    for base in (small, odd):
        # DuckDB cannot decode payloads with invalid UTF-8, which Spark keeps with replacement characters.
        readable = articles.article_store_history(spark, base).where("not coalesce(contains(content, '\ufffd'), false)")
        assert_same(rows_of(readable), duckdb_rows(base, articles.DOCUMENT_PERIODS_SQL))
