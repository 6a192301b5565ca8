"""Puts stay the newest version, and tables keep what orders them.  Single cells are made up for the tests."""

from __future__ import annotations

import time

from streamsift.operators import articles as art
from streamsift.operators import cells as cellops
from streamsift.plans import cells
from streamsift.sources.tables import read_table

CELLS = "table_name string, row_key string, family string, qualifier string, version bigint, value binary"


def test_a_put_is_newer_than_a_cell_from_a_clock_ahead(spark):
    ahead = int(time.time() * 1000) + 10**9
    for stored, low in ((ahead, ahead + 1), (5, int(time.time() * 1000) - 1000)):
        own = spark.createDataFrame([("t", "r", "f", "q", stored, b"old")], CELLS)
        put = own.withColumn("version", cellops.version_after(cellops.newest_version(own))).first()
        assert put.version >= low and put.version > stored
    assert cellops.newest_version(own.where("false")) == 0


def test_written_cells_keep_their_order_columns(spark, out_dir):
    rows = [("t", "r", "f", "q", 7, b"first", 1), ("t", "r", "f", "q", 7, b"second", 2)]
    table = spark.createDataFrame(rows, f"{CELLS}, offset bigint")
    cellops.write(table, f"{out_dir}/cells", extra=["offset"])
    assert {(bytes(r.value), r.offset) for r in spark.read.parquet(f"{out_dir}/cells").collect()} == {(b"first", 1), (b"second", 2)}


def test_article_puts_over_the_opening_cells(spark, odd):
    topic = cells.topic(spark, odd, art.ARTICLE_TOPIC)
    best: dict[tuple, tuple] = {}
    stored = [(r, (r.version, False, -1, -1)) for r in cells.store_cells(read_table(spark, odd, "article_index")).collect()]
    puts = cells.article_put_cells(art.accepted(art.classify(topic))).collect()
    for r, rank in stored + [(r, (r.version, True, r.offset, r.partition)) for r in puts]:
        key = (r.row_key, r.qualifier)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, bytes(r.value).decode("utf-8", "replace"))
    got = {(r.row_key, r.qualifier): (r.version, r.from_batch, r.value) for r in cells.cells_put(spark, odd).collect()}
    assert puts and got == {k: (rank[0], rank[1], value) for k, (rank, value) in best.items()}
