"""Which files the rows of a table were read from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamsift.operators import articles as art


def with_file(rows: DataFrame, name: str = "file") -> DataFrame:
    """``rows`` of a table read from files, each with the path of its own file.

    Use it on the table as read, before any join or aggregation.
    """
    return rows.select("*", F.col("_metadata.file_path").alias(name))


def rejects_by_file(messages: DataFrame) -> DataFrame:
    """Files that hold rejected article messages, to repair and land again.

    Returns file, its number of messages, how many of them are rejected, and the
    smallest partition and offset among these.  Copies of a message in one file
    are one message.
    """
    held = with_file(messages)
    position = F.struct("topic", "partition", "offset")
    sizes = held.groupBy("file").agg(F.count_distinct(position).alias("messages"))
    # Payloads are parsed where they are read; only rejected positions are shuffled.
    judged = art.classify(held, "file").where("reason is not null").select("file", position.alias("at")).distinct()
    found = judged.groupBy("file").agg(F.count("*").alias("rejected"), F.min(F.struct("at.partition", "at.offset")).alias("first"))
    return found.join(sizes, "file").select("file", "messages", "rejected", F.col("first.partition").alias("partition"), F.col("first.offset").alias("first_rejected"))
