"""Rules checked against values written by hand; all payloads and commits are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from streamsift.functions.text import is_json_object, space_tokens
from streamsift.operators import offsets as off
from streamsift.plans import offsets as plans
from streamsift.streaming import jobs
from tests.compare import assert_same, duckdb_rows, rows_of

MESSAGES = "topic string, partition int, offset bigint, msg_key binary, payload binary, msg_ts timestamp"
COMMITS = "group_id string, topic string, partition int, saved_offset string, committed_at timestamp"
NOON = dt.datetime(2026, 3, 2, 12)


@pytest.mark.parametrize(
    ("text", "is_object"),
    [
        ('{"a":1}', True),
        (' {"a":{"b":[1,"}"]}} \n', True),
        ("{}", True),
        ('{"a":1} x', False),
        ('{"a":1} {"b":2}', False),
        ('{"a":1}]', False),
        ('{"a":1}, {"b":2}', False),
        ('{"a":1}}', False),
        ("{'a':1}", False),
        ('[{"a":1}]', False),
        ("null", False),
        ("", False),
        (None, False),
        ('{"a":', False),
    ],
)
def test_only_one_whole_json_object_counts(spark, text, is_object):
    rows = spark.createDataFrame([(text,)], "t string")
    assert rows.select(is_json_object("t")).first()[0] is is_object


@pytest.mark.parametrize(
    ("text", "tokens"),
    [("a  \n", ["a", "", "\n"]), ("a b  ", ["a", "b"]), ("   ", []), ("", [""]), (" a\t ", ["", "a\t"]), (None, None)],
)
def test_only_final_blanks_are_dropped_from_tokens(spark, text, tokens):
    rows = spark.createDataFrame([(text,)], "t string")
    assert rows.select(space_tokens("t")).first()[0] == tokens


def message_rows(count):
    return [("t", 0, 100 + i, None, str(i).encode(), NOON) for i in range(count)]


def test_saved_offset_beyond_any_number_type_is_above_the_end(spark):
    bounds = off.bounds(spark.createDataFrame(message_rows(3), MESSAGES))
    for digits in ("9" * 20, "9" * 60):
        commits = spark.createDataFrame([("g", "t", 0, digits, NOON), ("h", "t", 0, "-" + digits, NOON)], COMMITS)
        found = {r.group_id: (r.resume_offset, r.reason) for r in off.resume_positions(commits, bounds).collect()}
        assert found == {"g": (100, "above_end"), "h": (100, "below_earliest")}


def test_backfill_ends_although_a_commit_lies_ahead_of_the_clock(spark, out_dir):
    ahead = dt.datetime.now() + dt.timedelta(days=900)
    log = spark.createDataFrame(message_rows(7) * 2, MESSAGES)
    saved = spark.createDataFrame([("g", "t", 0, "102", ahead)], COMMITS)
    landed = plans.backfill(spark, log, saved, "g", "t", 2, out_dir, max_slices=8)
    assert sorted(r.offset for r in landed.collect()) == [102, 103, 104, 105, 106]


def test_commit_history_matches_its_sql(spark, small, odd):
    for base in (small, odd):
        assert_same(rows_of(plans.consumer_commit_history(spark, base)), duckdb_rows(base, plans.COMMIT_MOVES_SQL))


def test_group_without_commits_replays_everything(spark, out_dir):
    spark.createDataFrame(message_rows(4) * 2, MESSAGES).write.parquet(f"{out_dir}/topic_messages.parquet")
    spark.createDataFrame([], COMMITS).write.parquet(f"{out_dir}/consumer_offsets.parquet")
    assert sorted(r.offset for r in plans.offset_replay(spark, out_dir, "new", "t").collect()) == [100, 101, 102, 103]


@pytest.mark.parametrize(
    "job",
    [
        jobs.message_stream_read,
        jobs.stream_resume,
        jobs.stream_topic_tail,
        jobs.stream_word_count,
        jobs.stream_traffic_totals,
        jobs.stream_language_counts,
        jobs.stream_counters,
        jobs.stream_lookup,
        jobs.stream_to_cells,
        jobs.stream_article_ingest,
    ],
)
def test_streams_read_folders_of_part_files_like_single_files(spark, small, split_tables, job):
    got, want = job(spark, split_tables), job(spark, small)
    columns = [c for c in want.columns if c != "indexed_at"]
    assert_same(rows_of(got.select(columns)), rows_of(want.select(columns)))


@pytest.fixture(scope="module")
def split_tables(spark, small, tmp_path_factory):
    """The smallest tables with each one stored as a folder of three part files."""
    folder = tmp_path_factory.mktemp("tables")
    for name in ("topic_messages", "consumer_offsets", "traffic_flows", "cell_store", "article_index", "lang_samples"):
        spark.read.parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_capped_stream_gives_the_same_result_in_several_batches(spark, split_tables, small, out_dir):
    from streamsift.sources import messages as msg

    capped = msg.read_stream(spark, jobs.landed_table(split_tables, "topic_messages"), max_files_per_trigger=1)
    got = jobs.run_word_count(spark, capped, out_dir)
    assert_same(rows_of(got), rows_of(jobs.stream_word_count(spark, small)))
    assert spark.read.parquet(f"{out_dir}/landed").where("batch_id >= 0").select("batch_id").distinct().count() > 1
