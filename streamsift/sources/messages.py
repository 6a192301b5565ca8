"""The message log: topic, partition, offset, key bytes, payload bytes, time.

A landed log may hold the same message more than once: rows equal in
(topic, partition, offset) are copies of one message.  ``distinct_messages``
keeps one of each; it shuffles on the position only, so a hot message key
never concentrates work in one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamsift.functions.text import utf8_text
from streamsift.sources.tables import MESSAGE_SCHEMA

POSITION = ["topic", "partition", "offset"]


def for_topics(messages: DataFrame, topics: str | Iterable[str]) -> DataFrame:
    """Messages of one topic or a set of topics (pushed to the scan)."""
    if isinstance(topics, str):
        return messages.where(F.col("topic") == topics)
    return messages.where(F.col("topic").isin(list(topics)))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message position; landed copies collapse to one."""
    return messages.dropDuplicates(POSITION)


def decode(messages: DataFrame) -> DataFrame:
    """Key and payload bytes to UTF-8 text (invalid bytes as U+FFFD)."""
    return messages.select(
        "topic",
        "partition",
        "offset",
        utf8_text("msg_key").alias("msg_key"),
        utf8_text("payload").alias("value"),
        "msg_ts",
    )


def read_stream(
    spark: SparkSession,
    source: str | DataFrame,
    topics: str | Iterable[str] | None = None,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Read a landed message log folder, or take any stream with the same columns, such as ``kafka_stream``.

    New files landed in the folder are picked up by later micro-batches;
    the stream's checkpoint records which files were consumed.  ``file_glob``
    narrows the folder to matching file names.  A stream keeps its own caps on
    intake; the other arguments but ``topics`` are for folders.
    """
    if isinstance(source, DataFrame):
        return source if topics is None else for_topics(source, topics)
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source)
    if topics is not None:
        stream = for_topics(stream, topics)
    return stream


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Iterable[str],
    starting_offsets: str = "earliest",
    max_partition_fetch_bytes: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Read topics from a live broker with the same column names as the landed log.

    ``starting_offsets`` is 'earliest', 'latest' or a per-partition JSON
    document (see ``operators.offsets.starting_offsets_json``); it applies
    only to a query with no checkpoint yet.  Needs the Kafka connector on
    the class path.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    if max_partition_fetch_bytes:
        reader = reader.option("kafka.max.partition.fetch.bytes", str(max_partition_fetch_bytes))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(
        "topic",
        "partition",
        "offset",
        F.col("key").alias("msg_key"),
        F.col("value").alias("payload"),
        F.col("timestamp").alias("msg_ts"),
    )


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """A text stream from a socket server, one row per line in column ``value``.

    Socket sources keep no replayable position, so use them for trials only;
    ``text_lines`` reads landed text files with the same schema.
    """
    return spark.readStream.format("socket").option("host", host).option("port", str(port)).load()


def text_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed text files read as a stream, one row per line in column ``value``."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(path)
