"""The change feed, days and totals that other jobs follow; rows written by hand are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from streamsift.operators import traffic as tr
from streamsift.plans import articles
from streamsift.sources.daily import DailyTable
from streamsift.sources.tables import read_table
from streamsift.streaming import jobs as streams

FLOWS = "doc_id string, index_name string, srcip string, dstip string, starttime bigint, downflow bigint, upflow bigint"


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_changes_applied_in_order_give_the_upserted_store(spark, request, tables):
    base = request.getfixturevalue(tables)
    fields = ["url", "title", "content", "timestamp", "source_name", "types"]
    store = {r.doc_id: {f: r[f] for f in fields} for r in read_table(spark, base, "article_index").collect()}
    rows = articles.article_changes(spark, base).collect()
    assert len({(r.partition, r.offset, r.field) for r in rows}) == len(rows) > 0
    for r in sorted(rows, key=lambda r: (r.offset, r.partition)):
        doc = store.setdefault(r.doc_id, dict.fromkeys(fields))
        assert doc[r.field] == r.old_value != r.new_value
        doc[r.field] = r.new_value
    assert store == {r.doc_id: {f: r[f] for f in fields} for r in articles.documents_upsert(spark, base).collect()}


def test_only_listed_days_are_read(spark, out_dir):
    table = DailyTable(f"{out_dir}/days")
    days = [dt.date(2026, 3, d) for d in range(1, 6)]
    table.create(spark.createDataFrame([(d, i) for i, d in enumerate(days)] + [(None, 9)], "day date, n int"))
    spark.createDataFrame([(days[1],), (days[3],), (days[3],), (None,)], "day date").write.parquet(f"{out_dir}/wanted")
    found = table.load_days(spark, spark.read.parquet(f"{out_dir}/wanted"))
    assert {tuple(r) for r in found.collect()} == {(days[1], 1), (days[3], 3)}
    assert "dynamicpruning" in found._jdf.queryExecution().executedPlan().toString()


def test_range_of_the_totals_function_reaches_the_scan(spark, out_dir):
    rows = [("1", "i", "a", "x", t, 1, 2) for t in (10, 11, 19, 20)] + [("2", "i", None, "x", 15, None, 4)]
    spark.createDataFrame(rows, FLOWS).write.parquet(f"{out_dir}/flows")
    tr.register_totals(spark.read.parquet(f"{out_dir}/flows"), "made_up_flows", "made_up_totals")
    found = spark.sql("SELECT * FROM made_up_totals(10, 20)")
    assert {tuple(r) for r in found.collect()} == {("a", 2, 2, 4), (None, 0, None, 4)}
    assert "GreaterThan(starttime,10)" in found._jdf.queryExecution().toString()


def test_spikes_name_new_and_known_destinations(spark):
    rows = [(str(h), "i", "a", "known", h * 3600, 0, 10) for h in range(30)]
    rows += [("n", "i", "a", "new", 29 * 3600 + 5, 0, 890), ("n", "h", "a", "gone", 5, 0, 1), ("z", "i", "a", "idle", 29 * 3600, 0, None)]
    found = {r.dstip: tuple(r)[3:] for r in tr.spike_destinations(spark.createDataFrame(rows, FLOWS)).collect()}
    hour = 29 * 3600
    assert found == {
        "known": (1, 10, 10 / 900, 0, False), "new": (1, 890, 890 / 900, hour + 5, True), "idle": (1, 0, 0.0, hour, True)
    }


def test_streamed_cells_keep_table_and_family(spark, small, out_dir):
    streams.run_to_cells(spark, streams.landed_table(small, "topic_messages"), out_dir)
    stored = spark.read.parquet(f"{out_dir}/articles").select("table_name", "family").distinct().collect()
    assert [tuple(r) for r in stored] == [("articles", "d")]
