"""Consumer position jobs: bounds, resume, lag, replay, slices, commits, audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamsift.operators import offsets as off
from streamsift.session import run_dir, saved
from streamsift.sources import messages as msg
from streamsift.sources.tables import read_table

SLICE_TOPIC, SLICE_SIZE = "article-records", 1000
REPLAY_GROUP, REPLAY_TOPIC = "counter-updater", "order-deltas"
BACKFILL_GROUP, BACKFILL_TOPIC, BACKFILL_SLICE = "word-counter", "chat-lines", 500
START_GROUP, START_TOPIC = "article-indexer", "article-records"
RESET_MOMENT = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc)


def log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "topic_messages")


def commits(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "consumer_offsets")


def resume(spark: SparkSession, base: str) -> DataFrame:
    return off.resume_positions(commits(spark, base), off.bounds(log(spark, base)))


def offset_bounds(spark: SparkSession, base: str) -> DataFrame:
    return off.bounds(log(spark, base))


def offset_resume(spark: SparkSession, base: str) -> DataFrame:
    return resume(spark, base)


def consumer_lag(spark: SparkSession, base: str) -> DataFrame:
    return off.lag(resume(spark, base), log(spark, base))


def consumer_group_overview(spark: SparkSession, base: str) -> DataFrame:
    """Per consumer group and topic: partitions, resumes versus resets, total lag and pending messages."""
    positions = resume(spark, base)
    return off.group_overview(positions, off.lag(positions, log(spark, base)))


def offset_gaps(spark: SparkSession, base: str) -> DataFrame:
    return off.gaps(log(spark, base))


def message_duplicates(spark: SparkSession, base: str) -> DataFrame:
    return off.duplicates(log(spark, base))


def consumer_commit_history(spark: SparkSession, base: str) -> DataFrame:
    """Forward moves and resets of every group's saved position, from its whole commit history."""
    return off.commit_moves(read_table(spark, base, "commit_history"))


def _text_rows(messages: DataFrame) -> DataFrame:
    return msg.decode(messages).select("partition", "offset", "msg_key", "value")


def offset_replay(spark: SparkSession, base: str, group: str = REPLAY_GROUP, topic: str = REPLAY_TOPIC) -> DataFrame:
    groups = spark.createDataFrame([(group, topic)], "group_id string, topic string")
    messages = msg.for_topics(log(spark, base), topic)
    positions = off.resume_positions(commits(spark, base), off.bounds(messages), groups)
    starts = off.group_starts(positions, group, topic)
    return _text_rows(msg.distinct_messages(off.from_starts(messages, starts)))


def offset_bounded_slice(spark: SparkSession, base: str, topic: str = SLICE_TOPIC, n: int = SLICE_SIZE) -> DataFrame:
    messages = msg.for_topics(log(spark, base), topic)
    starts = off.bounds(messages).select("partition", F.col("earliest").alias("start"))
    sliced = msg.distinct_messages(off.bounded_slice(messages, starts, n))
    return msg.decode(sliced).select("partition", "offset", "value")


def starting_offsets_json(spark: SparkSession, base: str, group: str = START_GROUP, topic: str = START_TOPIC) -> DataFrame:
    return off.starting_offsets_json(off.group_starts(resume(spark, base), group, topic), topic)


def commit_batch(batch: DataFrame, output_path: str, commits_path: str, group_id: str) -> None:
    """Write a processed batch, then append the group's next offsets.

    The commit is computed from the written output, so it can only exist
    once the output does; a failed write commits nothing.
    """
    batch.write.mode("overwrite").parquet(output_path)
    written = batch.sparkSession.read.parquet(output_path)
    when = off.commit_time(batch.sparkSession.read.parquet(commits_path))
    off.next_offsets(written, group_id, when).write.mode("append").parquet(commits_path)


def offset_commit(spark: SparkSession, base: str, group: str = REPLAY_GROUP, topic: str = REPLAY_TOPIC) -> DataFrame:
    """Process every message of the topic as one batch and commit after it."""
    out = run_dir(spark, "offset_commit")
    commits(spark, base).write.parquet(f"{out}/commits")
    batch = msg.decode(msg.distinct_messages(msg.for_topics(log(spark, base), topic)))
    commit_batch(batch, f"{out}/output", f"{out}/commits", group)
    return off.current_positions(spark.read.parquet(f"{out}/commits"))


def backfill(
    spark: SparkSession,
    messages: DataFrame,
    opening_commits: DataFrame,
    group: str,
    topic: str,
    slice_size: int,
    out: str,
    max_slices: int | None = None,
) -> DataFrame:
    """Land a topic for a group in bounded slices, committing after each.

    Slice ``i`` lands in ``landed/slice=i`` (overwritten if a previous
    attempt died after landing it) and then appends its commits to
    ``commits/``.  The loop resumes from the newest commit, so a restart
    with the same ``out`` continues where the last run stopped.  The driver
    only sees counts; each slice reads at most ``slice_size`` offsets per
    partition.
    """
    topic_msgs = msg.for_topics(messages, topic)
    bounds_path, commits_path = f"{out}/bounds", f"{out}/commits"
    off.bounds(msg.for_topics(messages, topic)).write.mode("ignore").parquet(bounds_path)
    part_bounds = spark.read.parquet(bounds_path)
    opening = opening_commits.where((F.col("group_id") == group) & (F.col("topic") == topic)).select(
        "group_id", "topic", "partition", "saved_offset", "committed_at", F.lit(None).cast("int").alias("slice")
    )
    opening.write.mode("ignore").parquet(commits_path)
    groups = spark.createDataFrame([(group, topic)], "group_id string, topic string")
    done = 0
    while max_slices is None or done < max_slices:
        history = spark.read.parquet(commits_path)
        slice_id = history.where(F.col("slice").isNotNull()).select("slice").distinct().count()
        starts = off.group_starts(off.resume_positions(history.drop("slice"), part_bounds, groups), group, topic)
        if starts.where(F.col("start") < F.col("end_offset")).count() == 0:
            break
        piece = msg.distinct_messages(off.bounded_slice(topic_msgs, starts, slice_size))
        msg.decode(piece).select("partition", "offset", "value").write.mode("overwrite").parquet(
            f"{out}/landed/slice={slice_id}"
        )
        nxt = starts.select(
            F.lit(group).alias("group_id"),
            F.lit(topic).alias("topic"),
            "partition",
            F.least(F.col("start") + F.lit(slice_size), F.col("end_offset")).cast("string").alias("saved_offset"),
            off.commit_time(history).alias("committed_at"),
            F.lit(slice_id).cast("int").alias("slice"),
        )
        nxt.write.mode("append").parquet(commits_path)
        done += 1
    landed = f"{out}/landed"
    schema = "partition int, offset bigint, value string, slice int"
    spark.createDataFrame([], schema).drop("slice").write.mode("ignore").parquet(f"{landed}/slice=-1")
    return spark.read.parquet(landed).select("partition", "offset", "value")


def offset_backfill(spark: SparkSession, base: str) -> DataFrame:
    out = run_dir(spark, "offset_backfill")
    return backfill(spark, log(spark, base), commits(spark, base), BACKFILL_GROUP, BACKFILL_TOPIC, BACKFILL_SLICE, out)


def reset_to_time(messages: DataFrame, commits_path: str, group: str, topic: str, moment: dt.datetime) -> DataFrame:
    """Commit the group's positions at ``moment`` to the table at ``commits_path``, so that it replays what came since.

    Returns partition, new_offset, previous_offset (the saved text) and
    to_replay, the number of messages at or after the new position.  Older
    messages that lie behind it are replayed too.
    """
    history = messages.sparkSession.read.parquet(commits_path)
    own = msg.for_topics(messages, topic)
    starts = saved(off.positions_at(own, moment), "reset_positions")
    before = off.current_positions(history.where((F.col("group_id") == group) & (F.col("topic") == topic)))
    replayed = off.from_starts(own, starts).groupBy("partition").agg(F.count_distinct("offset").alias("to_replay"))
    moves = starts.join(before.select("partition", "saved_offset"), "partition", "left").join(replayed, "partition", "left")
    result = saved(
        moves.select(
            "partition",
            F.col("start").alias("new_offset"),
            F.col("saved_offset").alias("previous_offset"),
            F.coalesce("to_replay", F.lit(0)).alias("to_replay"),
        ),
        "offset_resets",
    )
    starts.select(
        F.lit(group).alias("group_id"),
        F.lit(topic).alias("topic"),
        "partition",
        F.col("start").cast("string").alias("saved_offset"),
        off.commit_time(history).alias("committed_at"),
    ).write.mode("append").parquet(commits_path)
    return result


def offset_reset_to_time(spark: SparkSession, base: str) -> DataFrame:
    """Move the article indexer back to the start of a day."""
    path = f"{run_dir(spark, 'offset_reset_to_time')}/commits"
    commits(spark, base).write.parquet(path)
    return reset_to_time(log(spark, base), path, START_GROUP, START_TOPIC, RESET_MOMENT)


# Reference SQL (DuckDB, tables registered as views under their own names).

COMMIT_MOVES_SQL = """
WITH commits AS (
    SELECT DISTINCT group_id, topic, partition, saved_offset, committed_at,
           CASE WHEN regexp_full_match(saved_offset, '[+-]?[0-9]+') THEN TRY_CAST(saved_offset AS BIGINT) END AS position
    FROM commit_history
),
moves AS (
    SELECT *, lag(position) OVER (
        PARTITION BY group_id, topic, partition, position IS NULL ORDER BY committed_at, position) AS previous
    FROM commits
)
SELECT group_id, topic, partition, count(*) AS commits, count(*) FILTER (position IS NULL) AS unreadable,
       count(*) FILTER (position > previous) AS forwards, count(*) FILTER (position < previous) AS backwards,
       count(*) FILTER (position = previous) AS unchanged, max(committed_at) FILTER (position < previous) AS last_reset
FROM moves
GROUP BY group_id, topic, partition
"""

PARTITION_BOUNDS_SQL = """
SELECT topic, partition, min("offset") AS earliest, max("offset") + 1 AS end_offset,
       count(DISTINCT "offset") AS messages, count(*) AS rows
FROM topic_messages
GROUP BY topic, partition
"""

RESUME_POSITIONS_SQL = """
WITH bounds AS (
    SELECT topic, partition, min("offset") AS earliest, max("offset") + 1 AS end_offset
    FROM topic_messages GROUP BY topic, partition
),
newest AS (
    SELECT group_id, topic, partition, saved_offset
    FROM consumer_offsets
    QUALIFY row_number() OVER (
        PARTITION BY group_id, topic, partition
        ORDER BY committed_at DESC, TRY_CAST(saved_offset AS BIGINT) DESC NULLS LAST) = 1
),
grid AS (
    SELECT g.group_id, g.topic, b.partition, b.earliest, b.end_offset, n.saved_offset
    FROM (SELECT DISTINCT group_id, topic FROM consumer_offsets) g
    JOIN bounds b ON b.topic = g.topic
    LEFT JOIN newest n ON n.group_id = g.group_id AND n.topic = g.topic AND n.partition = b.partition
),
reasoned AS (
    SELECT *, CASE
        WHEN saved_offset IS NULL OR regexp_full_match(saved_offset, '\\s*') THEN 'no_saved_offset'
        WHEN NOT regexp_full_match(saved_offset, '[+-]?[0-9]+') THEN error('unreadable saved offset')
        WHEN CAST(saved_offset AS BIGINT) < earliest THEN 'below_earliest'
        WHEN CAST(saved_offset AS BIGINT) > end_offset THEN 'above_end'
        ELSE 'saved' END AS reason
    FROM grid
)
SELECT group_id, topic, partition, earliest, end_offset, saved_offset,
       CASE WHEN reason = 'saved' THEN CAST(saved_offset AS BIGINT) ELSE earliest END AS resume_offset,
       reason
FROM reasoned
"""

CONSUMER_LAG_SQL = (
    "WITH resume AS (" + RESUME_POSITIONS_SQL + """),
offsets AS (SELECT DISTINCT topic, partition, "offset" FROM topic_messages)
SELECT r.group_id, r.topic, r.partition, r.resume_offset, r.end_offset,
       r.end_offset - r.resume_offset AS lag,
       count(o."offset") AS pending
FROM resume r
LEFT JOIN offsets o ON o.topic = r.topic AND o.partition = r.partition AND o."offset" >= r.resume_offset
GROUP BY ALL
"""
)

GROUP_OVERVIEW_SQL = (
    "WITH lagged AS (" + CONSUMER_LAG_SQL + "), resumed AS (" + RESUME_POSITIONS_SQL + """)
SELECT l.group_id, l.topic, count(*) AS partitions,
       count(*) FILTER (WHERE r.reason = 'saved') AS resuming,
       count(*) FILTER (WHERE r.reason <> 'saved') AS resets,
       CAST(sum(l.lag) AS BIGINT) AS lag, CAST(sum(l.pending) AS BIGINT) AS pending
FROM lagged l
JOIN resumed r USING (group_id, topic, partition)
GROUP BY l.group_id, l.topic
"""
)

OFFSET_GAP_RUNS_SQL = """
WITH present AS (SELECT DISTINCT topic, partition, "offset" FROM topic_messages),
following AS (
    SELECT topic, partition, "offset",
           lead("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS next_offset
    FROM present
)
SELECT topic, partition, "offset" + 1 AS gap_from, next_offset - 1 AS gap_to,
       next_offset - "offset" - 1 AS missing
FROM following
WHERE next_offset > "offset" + 1
"""

REPEATED_POSITIONS_SQL = """
SELECT topic, partition, "offset", count(*) AS copies
FROM topic_messages
GROUP BY topic, partition, "offset"
HAVING count(*) > 1
"""

DAY_START_RESET_SQL = """
WITH messages AS (SELECT * FROM topic_messages WHERE topic = 'article-records'),
moved AS (
    SELECT partition,
           coalesce(min("offset") FILTER (msg_ts >= TIMESTAMP '2026-03-09 00:00:00'), max("offset") + 1) AS new_offset
    FROM messages GROUP BY partition
),
newest AS (
    SELECT partition, saved_offset FROM consumer_offsets
    WHERE group_id = 'article-indexer' AND topic = 'article-records'
    QUALIFY row_number() OVER (
        PARTITION BY partition ORDER BY committed_at DESC, TRY_CAST(saved_offset AS BIGINT) DESC NULLS LAST) = 1
)
SELECT p.partition, p.new_offset, n.saved_offset AS previous_offset,
       (SELECT count(DISTINCT "offset") FROM messages m WHERE m.partition = p.partition AND m."offset" >= p.new_offset)
           AS to_replay
FROM moved p LEFT JOIN newest n USING (partition)
"""
