"""Streaming jobs: stream equals batch, a restart reads only new files, a replay changes nothing.

The message log of the small table set is split into two files by
partition parity; the streams read them from a folder of their own.
"""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from streamsift.operators import words
from streamsift.sources import messages as msg
from streamsift.sources.tables import read_table
from streamsift.streaming import jobs
from tests.compare import assert_same, rows_of


def split_log(small: str, folder: str) -> tuple[str, str]:
    table = pq.read_table(f"{small}/topic_messages.parquet")
    even = pc.equal(pc.bit_wise_and(table["partition"], 1), 0)
    os.makedirs(folder, exist_ok=True)
    first, second = f"{folder}/a.parquet", f"{folder}/b.parquet"
    pq.write_table(table.filter(even), first)
    pq.write_table(table.filter(pc.invert(even)), f"{second}.tmp")
    return first, second


def add_second(second: str) -> None:
    os.replace(f"{second}.tmp", second)


def forget_last_batch(checkpoint: str) -> None:
    """Remove the newest commit marker, so the next run replays that batch."""
    commits = f"{checkpoint}/commits"
    newest = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    os.remove(f"{commits}/{newest}")
    checksum = f"{commits}/.{newest}.crc"
    if os.path.exists(checksum):
        os.remove(checksum)


@pytest.fixture()
def log(spark, small, out_dir):
    src = f"{out_dir}/src"
    _, second = split_log(small, src)
    return src, second


def batch_word_counts(spark, small):
    chat = msg.distinct_messages(msg.for_topics(read_table(spark, small, "topic_messages"), words.CHAT_TOPIC))
    return words.count_words(words.tokens(chat))


def test_word_count_stream_equals_batch_across_a_restart(spark, small, out_dir, log):
    src, second = log
    out = f"{out_dir}/words"
    jobs.run_word_count(spark, src, out, file_glob="*.parquet")
    add_second(second)
    got = jobs.run_word_count(spark, src, out, file_glob="*.parquet")
    assert_same(rows_of(got.select("word", "count")), rows_of(batch_word_counts(spark, small)))


def test_word_count_replay_changes_nothing(spark, small, out_dir, log):
    src, second = log
    add_second(second)
    out = f"{out_dir}/words"
    first = rows_of(jobs.run_word_count(spark, src, out, file_glob="*.parquet").select("word", "count"))
    forget_last_batch(f"{out}/checkpoint")
    again = rows_of(jobs.run_word_count(spark, src, out, file_glob="*.parquet").select("word", "count"))
    assert_same(again, first)


def test_landed_read_holds_each_message_once(spark, small, out_dir, log):
    src, second = log
    add_second(second)
    topics = ["order-deltas", "chat-lines"]
    got = jobs.run_message_read(spark, src, f"{out_dir}/read", topics, file_glob="*.parquet")
    want = msg.distinct_messages(msg.for_topics(read_table(spark, small, "topic_messages"), topics))
    assert got.count() == want.count()
    assert got.groupBy("topic", "partition", "offset").count().where(F.col("count") > 1).count() == 0


def test_article_ingest_stream_equals_batch(spark, small):
    from streamsift.plans import articles

    assert_same(rows_of(jobs.stream_article_ingest(spark, small)), rows_of(articles.article_ingest(spark, small)))


def test_language_counts_stream_equals_batch(spark, small, out_dir, log):
    from streamsift.operators import articles as art
    from streamsift.operators import language as lang_ops

    src, second = log
    samples = read_table(spark, small, "lang_samples")
    out = f"{out_dir}/langs"
    jobs.run_language_counts(spark, src, out, samples, file_glob="*.parquet")
    add_second(second)
    got = jobs.run_language_counts(spark, src, out, samples, file_glob="*.parquet")

    accepted = art.accepted(art.classify(msg.distinct_messages(msg.for_topics(read_table(spark, small, "topic_messages"), art.ARTICLE_TOPIC))))
    detected = lang_ops.detect(accepted, ["partition", "offset"], "content", lang_ops.trained_profiles(samples))
    want = detected.groupBy("lang").agg(F.count("*").alias("articles"))
    assert_same(rows_of(got.select("lang", "articles")), rows_of(want))
