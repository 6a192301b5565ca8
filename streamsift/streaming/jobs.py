"""Structured Streaming jobs over the landed message log and the flow log.

Each job has two layers.  The ``run_*`` functions take an input folder (plus
an optional file-name glob) or any stream with the message columns, whose own
options cap its intake, any static tables they join with, and an output folder
that holds the stream checkpoint and every table the job writes; a
second call with the same output folder resumes from the checkpoint.  The
short functions named after the jobs take a session and a folder of landed
tables, stream the table found there, and return the job's final table.

Message jobs land each batch's distinct messages first (``Landing``), so
copies of a message count once whether they arrive together or apart, and
every sink is written per batch id, so a replayed batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamsift.operators import articles as art
from streamsift.operators import cells as cellops
from streamsift.operators import counters as ctr
from streamsift.operators import language as lang_ops
from streamsift.operators import lookup
from streamsift.operators import offsets as off
from streamsift.operators import traffic as tr
from streamsift.operators import words
from streamsift.plans.articles import INDEXER_GROUP, MIN_CONTENT_UNITS, TARGET_LANGUAGE, docs_with_order
from streamsift.plans.cells import ARTICLE_FAMILY, ARTICLE_TABLE
from streamsift.session import run_dir
from streamsift.sources import messages as msg
from streamsift.sources import stores
from streamsift.sources.tables import FLOW_SCHEMA, OFFSET_SCHEMA, read_table
from streamsift.streaming.intake import BatchCounts, BatchTable, Landing, run_to_end

TAIL_GROUP, TAIL_TOPIC = "article-audit", art.ARTICLE_TOPIC
SUBSCRIBED_TOPICS = (art.ARTICLE_TOPIC, ctr.ORDER_TOPIC)
RESUME_TRIGGER_SECONDS = 1


def landed_table(base: str, name: str) -> str:
    """A path that a file stream can read whether the table is one file or a folder of part files.

    The pattern matches the table alone; a plain path to a single file is refused by file streams.
    """
    return f"{base.rstrip('/')}/{name}.parque[t]"


def _complete(aggregate: DataFrame, out: str) -> DataFrame:
    """Run a streaming aggregation in complete mode; the whole table after its last batch.

    Spark keeps the running state in the checkpoint; each batch's table is a snapshot.
    """
    spark = aggregate.sparkSession
    snapshots = BatchTable(f"{out}/snapshots")
    snapshots.prepare(spark, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aggregate.schema))
    writer = aggregate.writeStream.outputMode("complete").foreachBatch(lambda batch, bid: snapshots.write(batch, bid))
    run_to_end(writer, f"{out}/checkpoint")
    return snapshots.newest(spark)


# Stream jobs ---------------------------------------------------------------


def run_message_read(
    spark: SparkSession, source: str | DataFrame, out: str, topics: Iterable[str], file_glob: str | None = None
) -> DataFrame:
    """Subscribe to ``topics`` from the earliest input; every message once, as read."""
    landing = Landing(f"{out}/landed")
    landing.prepare(spark)
    stream = msg.read_stream(spark, source, list(topics), file_glob=file_glob)
    writer = stream.writeStream.foreachBatch(lambda batch, bid: landing.land(batch, bid))
    run_to_end(writer, f"{out}/checkpoint")
    return landing.read(spark)


def run_batch_counts(spark: SparkSession, source: str | DataFrame, out: str, file_glob: str | None = None) -> DataFrame:
    """Copy the log per batch, recording each batch's input rows as it goes."""
    counts, copy = BatchCounts(f"{out}/counts"), BatchTable(f"{out}/copy")

    def each(batch: DataFrame, batch_id: int) -> None:
        counts.counting(batch, batch_id, lambda observed: copy.write(observed, batch_id))

    run_to_end(msg.read_stream(spark, source, file_glob=file_glob).writeStream.foreachBatch(each), f"{out}/checkpoint")
    return counts.read(spark)


def run_resume_copy(
    spark: SparkSession, source: str | DataFrame, out: str, file_glob: str | None = None, trigger_seconds: int = RESUME_TRIGGER_SECONDS
) -> DataFrame:
    """Copy every row of the log, repeats kept, decoded to text, on a fixed trigger.

    Each batch overwrites its own folder of the target, so a batch replayed
    after a failure leaves no extra rows, and a restart reads only files the
    checkpoint has not recorded.
    """
    target = BatchTable(f"{out}/target")
    target.prepare(spark, "topic string, partition int, offset bigint, msg_key string, value string, msg_ts timestamp")
    stream = msg.read_stream(spark, source, file_glob=file_glob)
    writer = stream.writeStream.foreachBatch(lambda batch, bid: target.write(msg.decode(batch), bid))
    run_to_end(writer, f"{out}/checkpoint", trigger_seconds)
    return target.read(spark)


def run_topic_tail(
    spark: SparkSession,
    source: str | DataFrame,
    out: str,
    starts: DataFrame,
    group_id: str,
    topic: str,
    file_glob: str | None = None,
) -> DataFrame:
    """Tail ``topic`` from per-partition start offsets, committing after each batch.

    ``starts`` (partition, start) is the group's resume position, fixed when
    the stream is first started; a partition without a start is read from
    its earliest message.  After landing a batch, the group's next offset
    per partition read (largest offset + 1) is written to ``commits``.
    """
    starts_path = f"{out}/starts"
    starts.select("partition", "start").write.mode("ignore").parquet(starts_path)
    fixed = spark.read.parquet(starts_path)
    landing = Landing(f"{out}/landed")
    landing.prepare(spark)
    counts, commits = BatchCounts(f"{out}/counts"), BatchTable(f"{out}/commits")
    commits.prepare(spark, OFFSET_SCHEMA)

    # The start table has one row per partition of the topic.
    stream = (
        msg.read_stream(spark, source, topic, file_glob=file_glob)
        .join(F.broadcast(fixed), "partition", "left")
        .where(F.col("start").isNull() | (F.col("offset") >= F.col("start")))
        .drop("start")
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        landed: list[DataFrame] = []
        counts.counting(batch, batch_id, lambda observed: landed.append(landing.land(observed, batch_id)))
        commits.write(off.next_offsets(landed[0], group_id), batch_id)

    run_to_end(stream.writeStream.foreachBatch(each), f"{out}/checkpoint")
    return msg.decode(landing.read(spark)).select("partition", "offset", "msg_key", "value")


def run_word_count(spark: SparkSession, source: str | DataFrame, out: str, file_glob: str | None = None) -> DataFrame:
    """Running token counts of the chat lines: a stream lands distinct messages, a second one counts them."""
    landing = Landing(f"{out}/landed", once=True)
    landing.prepare(spark)
    stream = msg.read_stream(spark, source, words.CHAT_TOPIC, file_glob=file_glob)
    run_to_end(stream.writeStream.foreachBatch(lambda batch, bid: landing.land(batch, bid)), f"{out}/checkpoint")
    return _complete(words.count_words(words.tokens(landing.read_stream(spark))), f"{out}/counts")


def run_traffic_totals(spark: SparkSession, source: str, out: str, file_glob: str | None = None) -> DataFrame:
    """Per-source flow totals as a stateful streaming aggregation.

    The aggregation state (one entry per source address) lives in the
    checkpoint; complete output mode hands every trigger the whole table,
    which is kept as that batch's snapshot.
    """
    reader = spark.readStream.schema(FLOW_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return _complete(tr.per_source_totals(reader.parquet(source)), out).select("srcip", "flows", "downflow", "upflow")


def profiles_table(samples: DataFrame, path: str) -> DataFrame:
    """Train the language profiles once, before the stream starts."""
    lang_ops.profiles_from_samples(samples, folds=None).write.mode("ignore").parquet(path)
    return samples.sparkSession.read.parquet(path)


def run_language_counts(
    spark: SparkSession, source: str | DataFrame, out: str, samples: DataFrame, file_glob: str | None = None
) -> DataFrame:
    """Running count of detected languages over accepted articles."""
    profiles = profiles_table(samples, f"{out}/profiles")
    landing = Landing(f"{out}/landed")
    landing.prepare(spark)
    languages = Landing(f"{out}/languages", "lang string")
    languages.prepare(spark)

    def each(batch: DataFrame, batch_id: int) -> None:
        accepted = art.accepted(art.classify(landing.land(batch, batch_id)))
        languages.write_once(lang_ops.detect(accepted, ["partition", "offset"], "content", profiles).select("lang"), batch_id)

    stream = msg.read_stream(spark, source, art.ARTICLE_TOPIC, file_glob=file_glob)
    run_to_end(stream.writeStream.foreachBatch(each), f"{out}/checkpoint")
    counts = languages.read_stream(spark).groupBy("lang").agg(F.count("*").alias("articles"))
    return _complete(counts, f"{out}/counts")


def _newest_totals(rows: DataFrame, prefix: str = "") -> DataFrame:
    """One row per product: the totals of its newest batch."""
    return rows.groupBy("product_id").agg(
        F.max_by(F.struct("account_num", "amount_num"), F.col("batch_id")).alias("c")
    ).select(
        "product_id",
        F.col("c.account_num").alias(f"{prefix}account_num" if prefix else "account_num"),
        F.col("c.amount_num").alias(f"{prefix}amount_num" if prefix else "amount_num"),
    )


def run_counters(
    spark: SparkSession,
    source: str | DataFrame,
    out: str,
    cells: DataFrame,
    file_glob: str | None = None,
    snapshot_every: int = 20,
) -> DataFrame:
    """Add order deltas to existing products' counters, 64-bit, once per message.

    State is a keyed table of totals: the opening counters as batch -1 and,
    per batch, the new totals of the products it touched.  Every
    ``snapshot_every`` batches the batch also writes a full snapshot of the
    totals, so a batch reads the newest snapshot before it and the few
    batch folders written since, never the whole history.  A batch reads
    those totals for its own products only, writes its totals and the same
    values as new 8-byte counter cells.  Every write overwrites a folder
    named after the batch, so a replayed batch leaves the same state.
    """
    state = BatchTable(f"{out}/totals")
    snapshots = f"{out}/snapshots"
    opening = ctr.opening(cells).select(
        "product_id", F.col("o_account").alias("account_num"), F.col("o_amount").alias("amount_num")
    )
    opening.write.mode("ignore").parquet(f"{state.path}/batch_id=-1")
    newest = cellops.newest_version(cells.where(F.col("table_name") == ctr.COUNTER_TABLE))
    cell_out = f"{out}/counter_cells"
    landing = Landing(f"{out}/landed")
    landing.prepare(spark)

    def totals_through(batch_id: int, own_snapshot_written: bool) -> DataFrame:
        """Rows (product_id, totals, batch_id) whose newest per product is the state after ``batch_id``.

        Uses the newest snapshot at or before ``batch_id``; the snapshot of
        ``batch_id`` itself only once it has been written.
        """
        folders = state.read(spark, keep_batch_id=True)
        if batch_id < 0:
            return folders.where(F.col("batch_id") == -1)
        snap = (batch_id // snapshot_every) * snapshot_every
        if snap == batch_id and not own_snapshot_written:
            snap -= snapshot_every
        if snap < 0:
            return folders.where(F.col("batch_id") <= batch_id)
        base = spark.read.parquet(f"{snapshots}/batch_id={snap}").withColumn("batch_id", F.lit(snap))
        later = folders.where((F.col("batch_id") > snap) & (F.col("batch_id") <= batch_id))
        return base.select(*later.columns).unionByName(later)

    def each(batch: DataFrame, batch_id: int) -> None:
        sums = ctr.delta_sums(ctr.deltas(landing.land(batch, batch_id)))
        earlier = totals_through(batch_id - 1, True).join(sums.select("product_id"), "product_id", "left_semi")
        updated = ctr.apply(_newest_totals(earlier, "o_").withColumnsRenamed(
            {"o_account_num": "o_account", "o_amount_num": "o_amount"}
        ), sums).drop("is_new")
        state.write(updated, batch_id)
        if batch_id % snapshot_every == 0:
            _newest_totals(totals_through(batch_id, False)).write.mode("overwrite").parquet(f"{snapshots}/batch_id={batch_id}")
        written = spark.read.parquet(f"{state.path}/batch_id={batch_id}")
        cellops.write(ctr.as_cells(written, cellops.version_after(newest + batch_id)), cell_out, batch_id)

    stream = msg.read_stream(spark, source, ctr.ORDER_TOPIC, file_glob=file_glob)
    run_to_end(stream.writeStream.foreachBatch(each), f"{out}/checkpoint")
    return _newest_totals(state.read(spark, keep_batch_id=True))


def run_lookup(spark: SparkSession, source: str | DataFrame, out: str, cells: DataFrame, file_glob: str | None = None) -> DataFrame:
    """Join each order delta with its product's counter row, hit or miss."""
    rows_path = f"{out}/counter_rows"
    cellops.current(cells.where(F.col("table_name") == ctr.COUNTER_TABLE)).write.mode("ignore").parquet(rows_path)
    table_cells = spark.read.parquet(rows_path)
    landing = Landing(f"{out}/landed")
    landing.prepare(spark)
    found = BatchTable(f"{out}/lookups")

    def each(batch: DataFrame, batch_id: int) -> None:
        new = landing.land(batch, batch_id)
        found.write(lookup.joined_counters(new, table_cells, ctr.COUNTER_TABLE, ctr.COUNTER_QUALIFIERS), batch_id)

    stream = msg.read_stream(spark, source, ctr.ORDER_TOPIC, file_glob=file_glob)
    run_to_end(stream.writeStream.foreachBatch(each), f"{out}/checkpoint")
    return found.read(spark)


CELL_SCHEMA = "table_name string, family string, row_key string, qualifier string, version bigint, value binary"


def run_to_cells(spark: SparkSession, source: str | DataFrame, out: str, file_glob: str | None = None, tz: str = "UTC") -> DataFrame:
    """Put accepted articles into the wide-column 'articles' table as they stream in.

    Each cell's version is its message offset and carries its partition;
    the current value of a cell is the one with the highest (offset,
    partition), so later revisions overwrite only the fields they carry.
    """
    table = f"{out}/{ARTICLE_TABLE}"
    landing = Landing(f"{out}/landed")
    landing.prepare(spark)
    puts_table = BatchTable(table)
    puts_table.prepare(spark, f"{CELL_SCHEMA}, partition int")

    def each(batch: DataFrame, batch_id: int) -> None:
        accepted = art.accepted(art.classify(landing.land(batch, batch_id)))
        rows = art.with_formatted_time(accepted, tz).select("id", *art.STORE_FIELDS, "offset", "partition")
        puts = cellops.from_rows(
            rows.withColumn("_version", F.col("offset")), "id", art.STORE_FIELDS, ARTICLE_TABLE, ARTICLE_FAMILY,
            "_version", extra=["partition"],
        )
        puts_table.write(puts.select("table_name", "family", "row_key", "qualifier", "version", "value", "partition"), batch_id)

    stream = msg.read_stream(spark, source, art.ARTICLE_TOPIC, file_glob=file_glob)
    run_to_end(stream.writeStream.foreachBatch(each), f"{out}/checkpoint")
    newest = puts_table.read(spark).groupBy("table_name", "family", "row_key", "qualifier").agg(
        F.max_by(F.col("value"), F.struct("version", "partition")).alias("value")
    )
    return newest.select("row_key", "qualifier", F.col("value").cast("string").alias("value"))


def run_article_ingest(
    spark: SparkSession,
    source: str | DataFrame,
    out: str,
    store: DataFrame,
    samples: DataFrame,
    file_glob: str | None = None,
    target: str = TARGET_LANGUAGE,
    min_len: int = MIN_CONTENT_UNITS,
    group_id: str = INDEXER_GROUP,
    tz: str = "UTC",
) -> DataFrame:
    """The article ingest rules applied micro-batch by micro-batch.

    Per batch: count the input while landing its distinct messages; write
    the rejects; keep accepted articles longer than ``min_len`` UTF-16 units
    in language ``target``; write their newest revision per id as the
    batch's delta of the keyed store; then write the group's next offset per
    partition.  A later batch's revision wins; within a batch the highest
    (offset, partition) wins.  Returns the store after the last batch.
    """
    profiles = profiles_table(samples, f"{out}/profiles")
    lang_ops.require_language(profiles, target)
    keyed = stores.KeyedStore(f"{out}/store")
    keyed.create(store.select(*stores.DOC_COLUMNS), "offset bigint, partition int")
    landing = Landing(f"{out}/landed")
    landing.prepare(spark)
    counts, rejects, commits = BatchCounts(f"{out}/counts"), BatchTable(f"{out}/rejects"), BatchTable(f"{out}/commits")
    commits.prepare(spark, OFFSET_SCHEMA)

    def each(batch: DataFrame, batch_id: int) -> None:
        landed: list[DataFrame] = []
        counts.counting(batch, batch_id, lambda observed: landed.append(landing.land(observed, batch_id)))
        new = landed[0]
        classified = art.classify(new)
        rejects.write(art.rejected(classified).select("partition", "offset", "reason"), batch_id)
        long_enough = art.accepted(classified).where(art.content_longer_than(min_len))
        detected = lang_ops.with_language(long_enough, ["partition", "offset"], "content", profiles)
        kept = detected.where(F.col("lang") == target).drop("lang")
        keyed.write_batch(docs_with_order(kept, tz), batch_id, ["offset", "partition"])
        # Commit only after the store holds the batch: a crash in between
        # replays the batch, which rewrites the same delta folder.
        commits.write(off.next_offsets(new, group_id), batch_id)

    stream = msg.read_stream(spark, source, art.ARTICLE_TOPIC, file_glob=file_glob)
    run_to_end(stream.writeStream.foreachBatch(each), f"{out}/checkpoint")
    return keyed.read(spark, ["offset", "partition"])


# Jobs over a folder of landed tables ----------------------------------------


def message_stream_read(spark: SparkSession, base: str) -> DataFrame:
    return run_message_read(spark, landed_table(base, "topic_messages"), run_dir(spark, "message_stream_read"), SUBSCRIBED_TOPICS)


def stream_batch_counts(spark: SparkSession, base: str) -> DataFrame:
    return run_batch_counts(spark, landed_table(base, "topic_messages"), run_dir(spark, "stream_batch_counts"))


def stream_resume(spark: SparkSession, base: str) -> DataFrame:
    return run_resume_copy(spark, landed_table(base, "topic_messages"), run_dir(spark, "stream_resume"))


def stream_topic_tail(spark: SparkSession, base: str, group_id: str = TAIL_GROUP, topic: str = TAIL_TOPIC) -> DataFrame:
    log = read_table(spark, base, "topic_messages")
    resume = off.resume_positions(read_table(spark, base, "consumer_offsets"), off.bounds(msg.for_topics(log, topic)))
    starts = off.group_starts(resume, group_id, topic)
    return run_topic_tail(spark, landed_table(base, "topic_messages"), run_dir(spark, "stream_topic_tail"), starts, group_id, topic)


def stream_word_count(spark: SparkSession, base: str) -> DataFrame:
    return run_word_count(spark, landed_table(base, "topic_messages"), run_dir(spark, "stream_word_count"))


def stream_traffic_totals(spark: SparkSession, base: str) -> DataFrame:
    return run_traffic_totals(spark, landed_table(base, "traffic_flows"), run_dir(spark, "stream_traffic_totals"))


def stream_language_counts(spark: SparkSession, base: str) -> DataFrame:
    samples = read_table(spark, base, "lang_samples")
    return run_language_counts(spark, landed_table(base, "topic_messages"), run_dir(spark, "stream_language_counts"), samples)


def stream_counters(spark: SparkSession, base: str) -> DataFrame:
    cells = read_table(spark, base, "cell_store")
    return run_counters(spark, landed_table(base, "topic_messages"), run_dir(spark, "stream_counters"), cells)


def stream_lookup(spark: SparkSession, base: str) -> DataFrame:
    cells = read_table(spark, base, "cell_store")
    return run_lookup(spark, landed_table(base, "topic_messages"), run_dir(spark, "stream_lookup"), cells)


def stream_to_cells(spark: SparkSession, base: str) -> DataFrame:
    return run_to_cells(spark, landed_table(base, "topic_messages"), run_dir(spark, "stream_to_cells"))


def stream_article_ingest(spark: SparkSession, base: str) -> DataFrame:
    store = read_table(spark, base, "article_index")
    samples = read_table(spark, base, "lang_samples")
    return run_article_ingest(spark, landed_table(base, "topic_messages"), run_dir(spark, "stream_article_ingest"), store, samples)
