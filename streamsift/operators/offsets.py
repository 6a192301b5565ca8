"""Consumer positions over a partitioned message log.

* ``bounds``: earliest offset and end offset (one past the last message) of
  every topic partition.
* ``current_positions``: the newest commit of every (group, topic, partition).
* ``resume_positions``: where a group continues: its saved offset when it
  lies within [earliest, end_offset], otherwise a reset to earliest (never a
  clamp), with the reason.  A non-numeric newest value fails the job.
* ``next_offsets``: the commit a group records after processing a batch,
  keyed by each message's own topic and partition.

Tables with one row per partition are broadcast: their size is bounded by the
partition count, not by the data.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamsift.operators.history import with_previous

OFFSET_TEXT = r"\A[+-]?[0-9]+\z"
BLANK_TEXT = r"\A\s*\z"


def _numeric(text: Column) -> Column:
    """The offset text as a number when it is ASCII digits with an optional sign.

    Numbers too long for any offset become the largest or smallest one that
    the type holds, which lies outside every partition all the same.
    """
    beyond = F.when(text.contains("-"), F.lit("-" + "9" * 30)).otherwise(F.lit("9" * 30)).cast("decimal(38,0)")
    return F.when(text.rlike(OFFSET_TEXT), F.coalesce(F.trim(text).try_cast("decimal(38,0)"), beyond))


def bounds(messages: DataFrame) -> DataFrame:
    """topic, partition, earliest, end_offset, messages (distinct offsets), rows."""
    return messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("earliest"),
        (F.max("offset") + 1).alias("end_offset"),
        F.count_distinct("offset").alias("messages"),
        F.count("*").alias("rows"),
    )


def current_positions(commits: DataFrame) -> DataFrame:
    """group_id, topic, partition, saved_offset of the newest commit.

    Among commits with equal time the larger numeric value wins; non-numeric
    and null values lose such ties.
    """
    order = F.struct(F.col("committed_at"), _numeric(F.col("saved_offset")))
    return commits.groupBy("group_id", "topic", "partition").agg(
        F.max_by(F.col("saved_offset"), order).alias("saved_offset")
    )


def resume_positions(
    commits: DataFrame, partition_bounds: DataFrame, groups: DataFrame | None = None
) -> DataFrame:
    """Resume offset per group and partition of each topic the group committed on.

    ``groups`` (group_id, topic) overrides which groups get rows, for a
    group that has never committed.  Columns: group_id, topic, partition,
    earliest, end_offset, saved_offset, resume_offset, reason.
    """
    if groups is None:
        groups = commits.select("group_id", "topic").distinct()
    grid = groups.join(F.broadcast(partition_bounds.select("topic", "partition", "earliest", "end_offset")), "topic")
    saved = current_positions(commits)
    rows = grid.join(saved, ["group_id", "topic", "partition"], "left")
    text = F.col("saved_offset")
    value = _numeric(text)
    reason = (
        F.when(text.isNull() | text.rlike(BLANK_TEXT), F.lit("no_saved_offset"))
        .when(value.isNull(), F.raise_error(F.concat(F.lit("unreadable saved offset: "), text)))
        .when(value < F.col("earliest"), F.lit("below_earliest"))
        .when(value > F.col("end_offset"), F.lit("above_end"))
        .otherwise(F.lit("saved"))
    )
    return rows.select(
        "group_id",
        "topic",
        "partition",
        "earliest",
        "end_offset",
        "saved_offset",
        F.when(reason == "saved", value.try_cast("bigint")).otherwise(F.col("earliest")).alias("resume_offset"),
        reason.alias("reason"),
    )


def group_starts(resume: DataFrame, group_id: str, topic: str) -> DataFrame:
    """partition, start (resume offset) and end_offset for one group and topic."""
    return resume.where((F.col("group_id") == group_id) & (F.col("topic") == topic)).select(
        "partition", F.col("resume_offset").alias("start"), "end_offset"
    )


def from_starts(messages: DataFrame, starts: DataFrame) -> DataFrame:
    """Messages at or after their partition's start offset.

    The lowest start of all also bounds the scan.
    """
    lowest = starts.agg(F.min("start")).first()[0]
    return messages.where(F.col("offset") >= F.lit(lowest)).join(F.broadcast(starts.select("partition", "start")), "partition").where(
        F.col("offset") >= F.col("start")
    ).drop("start")


def bounded_slice(messages: DataFrame, starts: DataFrame, n: int) -> DataFrame:
    """Messages with start <= offset < start + n in each partition.

    The lowest and highest of all these offsets also bound the scan.
    """
    low, high = starts.agg(F.min("start"), F.max("start") + n).first()
    return messages.where((F.col("offset") >= F.lit(low)) & (F.col("offset") < F.lit(high))).join(F.broadcast(starts.select("partition", "start")), "partition").where(
        (F.col("offset") >= F.col("start")) & (F.col("offset") < F.col("start") + F.lit(n))
    ).drop("start")


def lag(resume: DataFrame, messages: DataFrame, bucket_bits: int = 20) -> DataFrame:
    """Lag and pending messages per group and partition.

    lag = end_offset - resume_offset; pending counts the distinct offsets
    held at or after the resume offset, fewer than lag where offsets have gaps.

    Every position is counted once, whatever the number of groups: resume
    offsets are sorted in among the held offsets of their bucket of
    2**bucket_bits values, and the buckets after it are added up.
    """
    keys = ["topic", "partition"]
    held = messages.select(*keys, "offset").distinct().withColumn("held", F.lit(1))
    starts = resume.select(*keys, F.col("resume_offset").alias("offset")).distinct().withColumn("held", F.lit(0))
    marks = held.unionByName(starts).withColumn("bucket", F.shiftright("offset", bucket_bits))
    inside_w = Window.partitionBy(*keys, "bucket").orderBy(F.desc("offset")).rangeBetween(Window.unboundedPreceding, 0)
    # One row per non-empty bucket: a small table even for huge partitions.
    later_w = Window.partitionBy(*keys).orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    later = marks.groupBy(*keys, "bucket").agg(F.sum("held").alias("n")).select(
        *keys, "bucket", F.coalesce(F.sum("n").over(later_w), F.lit(0)).alias("later")
    )
    inside = marks.withColumn("inside", F.sum("held").over(inside_w)).where(F.col("held") == 0)
    pending = inside.join(later, [*keys, "bucket"]).select(
        *keys, F.col("offset").alias("resume_offset"), (F.col("inside") + F.col("later")).alias("pending")
    )
    return resume.join(pending, [*keys, "resume_offset"], "left").select(
        "group_id",
        "topic",
        "partition",
        "resume_offset",
        "end_offset",
        (F.col("end_offset") - F.col("resume_offset")).alias("lag"),
        F.coalesce(F.col("pending"), F.lit(0)).cast("bigint").alias("pending"),
    )


def group_overview(resume: DataFrame, lags: DataFrame) -> DataFrame:
    """Per group and topic: partitions, how many resume from a saved offset and how many reset, total lag and pending.

    ``resume`` is ``resume_positions`` output and ``lags`` the ``lag`` of it;
    both hold one row per group and partition, so this is a small aggregation.
    """
    keys = ["group_id", "topic", "partition"]
    rows = lags.join(resume.select(*keys, "reason"), keys)
    return rows.groupBy("group_id", "topic").agg(
        F.count("*").alias("partitions"),
        F.count_if(F.col("reason") == "saved").alias("resuming"),
        F.count_if(F.col("reason") != "saved").alias("resets"),
        F.sum("lag").alias("lag"),
        F.sum("pending").alias("pending"),
    )


def commit_time(history: DataFrame) -> Column:
    """A time after every commit in ``history``: now, or just after the newest commit if that lies ahead of the clock."""
    newest = history.agg(F.max("committed_at")).first()[0]
    now = F.current_timestamp()
    return now if newest is None else F.greatest(now, F.lit(newest) + F.expr("INTERVAL 0.000001 SECOND"))


def positions_at(messages: DataFrame, moment: dt.datetime) -> DataFrame:
    """partition and start: the first offset written at or after ``moment``, else the partition's end."""
    return messages.groupBy("partition").agg(
        F.coalesce(F.min(F.when(F.col("msg_ts") >= F.lit(moment), F.col("offset"))), F.max("offset") + 1).alias("start")
    )


def next_offsets(batch: DataFrame, group_id: str, committed_at: Column | None = None) -> DataFrame:
    """Commit rows for one processed batch: largest offset + 1 per topic partition."""
    when = committed_at if committed_at is not None else F.current_timestamp()
    return batch.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next")).select(
        F.lit(group_id).alias("group_id"),
        "topic",
        "partition",
        F.col("next").cast("string").alias("saved_offset"),
        when.alias("committed_at"),
    )


def commit_moves(history: DataFrame) -> DataFrame:
    """How often each group's saved position moved forwards, backwards (a reset) or not at all, per partition.

    Repeated rows are one commit.  Commits without a readable 64-bit position
    are counted and passed over.  At equal times the smaller position comes first.
    """
    keys = ["group_id", "topic", "partition"]
    text = F.col("saved_offset")
    position = F.when(text.rlike(OFFSET_TEXT), text.try_cast("bigint"))
    commits = history.select(*keys, "saved_offset", "committed_at").distinct().withColumn("position", position)
    totals = commits.groupBy(*keys).agg(
        F.count("*").alias("commits"), F.count_if(F.col("position").isNull()).alias("unreadable")
    )
    readable = commits.where("position is not null").select(*keys, "committed_at", "position")
    moves = with_previous(readable, keys, ["committed_at", "position"], "position", F.date_trunc("hour", "committed_at"))
    back = F.col("position") < F.col("previous")
    counted = moves.groupBy(*keys).agg(
        F.count_if(F.col("position") > F.col("previous")).alias("forwards"),
        F.count_if(back).alias("backwards"),
        F.count_if(F.col("position") == F.col("previous")).alias("unchanged"),
        F.max(F.when(back, F.col("committed_at"))).alias("last_reset"),
    )
    return totals.join(counted, keys, "left").select(
        *keys, "commits", "unreadable", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("forwards", "backwards", "unchanged")], "last_reset"
    )


def gaps(messages: DataFrame, bucket_bits: int = 20) -> DataFrame:
    """Every run of missing offsets inside each partition's range.

    Offsets are cut into buckets of 2**bucket_bits consecutive values.  Gaps
    inside a bucket come from comparing each offset with the next one held
    in the same bucket; gaps that cross buckets come from comparing each
    bucket's largest offset with the next bucket's smallest.  No task ever
    sorts more than one bucket, however large one topic partition grows.
    """
    positions = messages.select("topic", "partition", "offset").distinct().withColumn(
        "bucket", F.shiftright(F.col("offset"), bucket_bits)
    )
    inner_w = Window.partitionBy("topic", "partition", "bucket").orderBy("offset")
    inner = positions.select(
        "topic", "partition", F.col("offset").alias("last"), F.lead("offset").over(inner_w).alias("next")
    )
    edges = positions.groupBy("topic", "partition", "bucket").agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi")
    )
    # One row per non-empty bucket: a small table even for huge partitions.
    edge_w = Window.partitionBy("topic", "partition").orderBy("bucket")
    across = edges.select(
        "topic", "partition", F.col("hi").alias("last"), F.lead("lo").over(edge_w).alias("next")
    )
    return (
        inner.unionByName(across)
        .where(F.col("next") > F.col("last") + 1)
        .select(
            "topic",
            "partition",
            (F.col("last") + 1).alias("gap_from"),
            (F.col("next") - 1).alias("gap_to"),
            (F.col("next") - F.col("last") - 1).alias("missing"),
        )
    )


def duplicates(messages: DataFrame) -> DataFrame:
    """Positions held by more than one row, with the number of copies."""
    return (
        messages.groupBy("topic", "partition", "offset")
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )


def starting_offsets_json(starts: DataFrame, topic: str) -> DataFrame:
    """One row: topic and the per-partition start document a stream source takes.

    The document is ``{"topic": {"0": 123, ...}}`` and is built in Spark; a
    caller passing it to ``startingOffsets`` collects this single small row.
    """
    inner = starts.agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.col("partition").cast("string"), F.col("start")))
        ).alias("m")
    )
    return inner.select(
        F.lit(topic).alias("topic"),
        F.to_json(F.create_map(F.lit(topic), F.col("m"))).alias("starting_offsets"),
    )


def starting_offsets_text(starts: DataFrame, topic: str) -> str:
    """The start document as text, for ``kafka_stream(starting_offsets=...)``."""
    row = starting_offsets_json(starts, topic).first()
    json.loads(row["starting_offsets"])
    return row["starting_offsets"]
