"""Article ingest from a live topic, started at a consumer group's saved positions.

Messages may reach the stream in any order and more than once.  So every
revision carries its message position, and the store takes the newest position
of each id, whichever micro-batch brought it.  The result is the same for any
cut into micro-batches, any number of restarts and any replay.

The job's folder holds, each with a folder for every micro-batch:

* ``store``: the opening documents, and each batch's newest revision per id;
  ``current_store`` reads the documents from it;
* ``rejects``: messages that fail validation, with the reason;
* ``commits``: the group's positions, first those at which the stream started.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamsift.operators import articles as art
from streamsift.operators import language as lang_ops
from streamsift.operators import offsets as off
from streamsift.plans.articles import INDEXER_GROUP, MIN_CONTENT_UNITS, TARGET_LANGUAGE, docs_with_order
from streamsift.session import run_dir
from streamsift.sources import messages as msg
from streamsift.sources import stores
from streamsift.sources.tables import read_table
from streamsift.streaming.intake import BatchTable, run_to_end
from streamsift.streaming.jobs import landed_table, profiles_table

FILES_PER_BATCH = 64
POSITION = ["offset", "partition"]


def current_store(spark: SparkSession, out: str) -> DataFrame:
    """The documents as they stand: of each id the revision with the newest position, taken whole."""
    return stores.newest(BatchTable(f"{out}/store").read(spark), "doc_id", POSITION, stores.DOC_COLUMNS)


def _commits(positions: DataFrame, group_id: str, topic: str) -> DataFrame:
    """``positions`` (partition, next) as commits of the group."""
    return positions.select(
        F.lit(group_id).alias("group_id"),
        F.lit(topic).alias("topic"),
        "partition",
        F.col("next").cast("string").alias("saved_offset"),
        F.current_timestamp().alias("committed_at"),
    )


def run_live_ingest(
    spark: SparkSession,
    source: str | DataFrame,
    out: str,
    starts: DataFrame,
    store: DataFrame,
    samples: DataFrame,
    files_per_batch: int = FILES_PER_BATCH,
    target: str = TARGET_LANGUAGE,
    min_len: int = MIN_CONTENT_UNITS,
    group_id: str = INDEXER_GROUP,
    topic: str = art.ARTICLE_TOPIC,
    tz: str = "UTC",
    scoring_tasks: int | None = None,
) -> DataFrame:
    """Ingest ``topic`` and return the store after all input available now.

    ``starts`` (partition, start) counts when the job first runs in ``out``;
    later runs go on from the checkpoint.  Messages before a partition's start
    play no part, and a partition without a start is read from its earliest
    message.  A batch takes ``files_per_batch`` files of a folder at most; a
    stream given as ``source`` caps its own intake, as ``kafka_stream`` does.

    Each batch parses its messages once, into a table that the next batch
    overwrites.  The group's positions are written after the store, and only
    move forwards.
    """
    profiles = profiles_table(samples, f"{out}/profiles")
    lang_ops.require_language(profiles, target)
    table, rejects, commits = (BatchTable(f"{out}/{name}") for name in ("store", "rejects", "commits"))
    _commits(starts.select("partition", F.col("start").alias("next")), group_id, topic).write.mode("ignore").parquet(f"{commits.path}/batch_id=-1")
    opening = store.select(*stores.DOC_COLUMNS, F.lit(None).cast("bigint").alias("offset"), F.lit(None).cast("int").alias("partition"))
    opening.write.mode("ignore").parquet(f"{table.path}/batch_id=-1")
    rejects.prepare(spark, "partition int, offset bigint, reason string, payload string")

    # The start table has one row for each partition of the topic.
    fixed = spark.read.parquet(f"{commits.path}/batch_id=-1").select("partition", F.col("saved_offset").cast("bigint").alias("start"))
    stream = (
        msg.read_stream(spark, source, topic, files_per_batch)
        .join(F.broadcast(fixed), "partition", "left")
        .where(F.col("start").isNull() | (F.col("offset") >= F.col("start")))
        .drop("start")
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        art.classify(batch).write.mode("overwrite").parquet(f"{out}/parsed")
        parsed = spark.read.parquet(f"{out}/parsed")
        rejects.write(art.rejected(parsed).dropDuplicates(POSITION), batch_id)
        long_enough = art.accepted(parsed).where(art.content_longer_than(min_len)).dropDuplicates(POSITION)
        detected = lang_ops.with_language(long_enough, ["partition", "offset"], "content", profiles, partitions=scoring_tasks)
        kept = docs_with_order(detected.where(F.col("lang") == target), tz)
        table.write(stores.newest(kept, "doc_id", POSITION, [*stores.DOC_COLUMNS, *POSITION]), batch_id)
        # A crash before this line replays the batch, which writes the same folders again.
        before = commits.read(spark, keep_batch_id=True).where(F.col("batch_id") < batch_id)
        reached = parsed.groupBy("partition").agg((F.max("offset") + 1).alias("next"))
        known = before.groupBy("partition").agg(F.max(F.col("saved_offset").cast("bigint")).alias("known"))
        newest = reached.join(known, "partition", "left").select("partition", F.greatest("next", "known").alias("next"))
        commits.write(_commits(newest, group_id, topic), batch_id)

    run_to_end(stream.writeStream.foreachBatch(each), f"{out}/checkpoint")
    return current_store(spark, out)


def live_article_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The article indexer goes on from its saved positions to the end of the topic."""
    log = msg.for_topics(read_table(spark, base, "topic_messages"), art.ARTICLE_TOPIC)
    groups = spark.createDataFrame([(INDEXER_GROUP, art.ARTICLE_TOPIC)], "group_id string, topic string")
    resume = off.resume_positions(read_table(spark, base, "consumer_offsets"), off.bounds(log), groups)
    return run_live_ingest(
        spark,
        landed_table(base, "topic_messages"),
        run_dir(spark, "live_article_ingest"),
        off.group_starts(resume, INDEXER_GROUP, art.ARTICLE_TOPIC),
        read_table(spark, base, "article_index"),
        read_table(spark, base, "lang_samples"),
    )
