"""Payload fields, exact numbers and file origins; all payloads are made up for the tests."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from streamsift.functions.text import as_written, numbers_as_written
from streamsift.operators import articles, files, json_entries, profiles

PAYLOADS = [
    '{"a": 1e3, "a": "1e3", "a": 2.0, "b": {"x": 1}, "c": [1.50, "2.0"]}',
    '{"a": "", "n": null, "t": false, "z": -0, "big": 1234567890123456789012345678901234567890}',
    '{"a": 1.10, "A ": "say \\"1.5\\": 2.0", "\\u0061": 7}',
    "{}", "[1.5]", '{"a": 1} x', "", None,
]


@pytest.fixture()
def messages(spark):
    rows = [("t", 0, i, b"k", None if p is None else p.encode(), None) for i, p in enumerate(PAYLOADS)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, msg_key binary, payload binary, msg_ts timestamp")


def test_entries_keep_numbers_as_written(messages):
    found = Counter(tuple(r)[1:] for r in json_entries.entries(messages).collect())
    assert found == Counter([
        (0, "a", "1e3"), (0, "a", "1e3"), (0, "a", "2.0"), (0, "b", '{"x":1}'), (0, "c", '[1.50,"2.0"]'),
        (1, "a", ""), (1, "n", None), (1, "t", "false"), (1, "z", "-0"), (1, "big", "1234567890123456789012345678901234567890"),
        (2, "a", "1.10"), (2, "A ", 'say "1.5": 2.0'), (2, "a", "7"),
    ])


def test_articles_and_profiles_keep_numbers_as_written(spark):
    payloads = [b'{"id": 1e3, "title": 1.10, "content": "c", "timestamp": 5}', b'{"id": "x", "content": "c", "timestamp": 1e3}', b'{"name": 2.50, "age": 1E1}']
    rows = [("t", 0, i, b"k", p, None) for i, p in enumerate(payloads)]
    log = spark.createDataFrame(rows, "topic string, partition int, offset bigint, msg_key binary, payload binary, msg_ts timestamp")
    judged = articles.classify(log).select("id", "title", "timestamp_ms", "reason").collect()
    assert [tuple(r) for r in judged[:2]] == [("1e3", "1.10", 5, None), ("x", None, None, "bad_timestamp")]
    assert {tuple(r) for r in profiles.puts(log.where("offset = 2")).collect()} == {("k", "name", "2.50"), ("k", "age", "1E1")}


def test_very_long_texts_pass_the_number_search(spark):
    long = '{"x": "' + "\\n" * 300_000 + '", "y": 2.50}'
    row = spark.createDataFrame([(long,)], "t string").select(as_written(F.from_json(numbers_as_written("t"), "y string")["y"]).alias("y")).first()
    assert row.y == "2.50"


def test_files_with_rejected_messages_are_named(spark, out_dir):
    good, bad = b'{"id": "a", "content": "c", "timestamp": 5}', b"{broken"
    landed = {"clean": [good, good], "mixed": [good, bad, bad, good], "bad": [bad]}
    for number, (name, payloads) in enumerate(landed.items()):
        rows = [("t", number, o, None, p, None) for o, p in enumerate(payloads)] + [("t", number, 0, None, payloads[0], None)]
        spark.createDataFrame(rows, "topic string, partition int, offset bigint, msg_key binary, payload binary, msg_ts timestamp").coalesce(1).write.parquet(f"{out_dir}/log/{name}")
    found = files.rejects_by_file(spark.read.option("recursiveFileLookup", "true").parquet(f"{out_dir}/log")).collect()
    assert {(r.file.split("/")[-2], *tuple(r)[1:]) for r in found} == {("mixed", 4, 2, 1, 1), ("bad", 1, 1, 2, 0)}
