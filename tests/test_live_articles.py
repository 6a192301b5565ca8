"""Live ingest: any cut into micro-batches, file order, restart or replay gives the store that the rules give."""

from __future__ import annotations

import json
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from streamsift.operators.articles import ARTICLE_TOPIC
from streamsift.streaming.intake import BatchTable
from streamsift.streaming.live_articles import current_store, run_live_ingest
from tests.test_streams import forget_last_batch

# Made-up sentences: one language to keep, one to leave out.
CHINESE = "今天天气很好我们一起去公园散步看到很多美丽的花朵和孩子们"
ENGLISH = "the weather is fine today and we walk in the park with the children"
STARTS = {0: 105, 1: 100, 2: 400}
STORE = "doc_id string, url string, title string, content string, timestamp string, source_name string, types string"


def made_up_messages():
    """Revisions of few ids over two partitions, most of them kept, with rejects and copies."""
    draw = random.Random(9)
    for partition in (0, 1):
        for offset in range(100, 160):
            article = {"id": f"a{draw.randrange(12)}", "title": draw.choice([None, f"t{offset}"]), "content": f"{CHINESE}{offset}", "timestamp": offset * 1000}
            kind = draw.randrange(8)
            if kind == 0:
                article["content"] = ENGLISH
            if kind == 1:
                article["timestamp"] = "abc"
            if kind == 2:
                article["content"] = "短文"
            payload = b"{broken" if kind == 3 else json.dumps(article).encode()
            yield {"topic": ARTICLE_TOPIC, "partition": partition, "offset": offset, "msg_key": None, "payload": payload, "msg_ts": None}


def expected(messages):
    """The store and the rejects by plain rules."""
    store = {"a0": ("a0", "old", 0), "kept": ("kept", "old", 0)}
    rejects = set()
    for m in sorted(messages, key=lambda m: (m["offset"], m["partition"])):
        if m["offset"] < STARTS[m["partition"]]:
            continue
        if m["payload"] == b"{broken":
            rejects.add((m["partition"], m["offset"], "malformed_json"))
            continue
        article = json.loads(m["payload"])
        if article["timestamp"] == "abc":
            rejects.add((m["partition"], m["offset"], "bad_timestamp"))
        elif article["content"].startswith(CHINESE):
            store[article["id"]] = (article["id"], article["title"], m["offset"])
    return {d: (t, f"1970-01-01 00:{o // 60:02}:{o % 60:02}" if o else "then") for d, t, o in store.values()}, rejects


@pytest.fixture()
def tables(spark):
    stored = [("a0", "u", "old", "c", "then", None, None), ("kept", "u", "old", "c", "then", None, None)]
    samples = [(i, lang, text) for i, (lang, text) in enumerate([("zh", CHINESE), ("en", ENGLISH)] * 3)]
    return {
        "starts": spark.createDataFrame(list(STARTS.items()), "partition int, start bigint"),
        "store": spark.createDataFrame(stored, STORE),
        "samples": spark.createDataFrame(samples, "sample_id bigint, lang string, text string"),
        "scoring_tasks": 2,
    }


def land(messages, folder, files, seed):
    """The messages in some files, in no order, a few of them twice; files arrive in the order of their names."""
    os.makedirs(folder)
    rows = [*messages, *messages[::9]]
    random.Random(seed).shuffle(rows)
    schema = pa.schema([("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()), ("msg_key", pa.binary()), ("payload", pa.binary()), ("msg_ts", pa.timestamp("us", "UTC"))])
    for f in range(files):
        path = f"{folder}/{f}.parquet"
        pq.write_table(pa.Table.from_pylist(rows[f::files], schema), path)
        os.utime(path, (1000 + f, 1000 + f))


def check(spark, out, messages):
    want, rejects = expected(messages)
    store = {r.doc_id: (r.title, r.timestamp) for r in current_store(spark, out).collect()}
    assert store == want
    found = BatchTable(f"{out}/rejects").read(spark).select("partition", "offset", "reason").distinct().collect()
    assert {tuple(r) for r in found} == rejects
    positions = {}
    for r in BatchTable(f"{out}/commits").read(spark).orderBy("committed_at").collect():
        positions[r.partition] = int(r.saved_offset)
    assert positions == {0: 160, 1: 160, 2: 400}


@pytest.mark.parametrize(("files", "per_batch"), [(1, 1), (3, 1), (10, 4)])
def test_any_cut_and_order_gives_the_same_store(spark, out_dir, tables, files, per_batch):
    messages = list(made_up_messages())
    land(messages, f"{out_dir}/log", files, seed=files)
    run_live_ingest(spark, f"{out_dir}/log", f"{out_dir}/job", files_per_batch=per_batch, **tables)
    assert BatchTable(f"{out_dir}/job/store").last(spark) == -(-files // per_batch) - 1
    check(spark, f"{out_dir}/job", messages)


def test_restart_and_replay_change_nothing(spark, out_dir, tables):
    messages = list(made_up_messages())
    newest_first = sorted(messages, key=lambda m: -m["offset"])
    land(newest_first[:60], f"{out_dir}/log/one", 1, seed=1)
    run_live_ingest(spark, f"{out_dir}/log/*", f"{out_dir}/job", **tables)
    land(newest_first[60:], f"{out_dir}/log/two", 1, seed=2)
    later = tables | {"starts": tables["starts"].selectExpr("partition", "9999L AS start")}  # the checkpoint counts now
    run_live_ingest(spark, f"{out_dir}/log/*", f"{out_dir}/job", **later)
    check(spark, f"{out_dir}/job", messages)
    forget_last_batch(f"{out_dir}/job/checkpoint")
    run_live_ingest(spark, f"{out_dir}/log/*", f"{out_dir}/job", **later)
    check(spark, f"{out_dir}/job", messages)
