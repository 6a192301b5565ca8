"""Tokens of text lines and their counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamsift.functions.text import space_tokens, utf8_text

CHAT_TOPIC = "chat-lines"


def split_words(messages: DataFrame) -> DataFrame:
    """partition, offset, pos, token for every token of every payload line."""
    return messages.select("partition", "offset", F.posexplode(space_tokens(utf8_text("payload"))).alias("pos", "token"))


def tokens(messages: DataFrame) -> DataFrame:
    """Just the tokens, one row each."""
    return messages.select(F.explode(space_tokens(utf8_text("payload"))).alias("word"))


def count_words(words: DataFrame) -> DataFrame:
    """Occurrences per distinct token (partial counts combine map-side)."""
    return words.groupBy("word").agg(F.count("*").alias("count"))


def heavy_hitters(words: DataFrame, share: float = 0.005) -> DataFrame:
    """Tokens holding at least ``share`` of all tokens, with their counts.

    Counts are exact: a distributed count with map-side combining moves one
    row per distinct token per task, which is cheaper than merging sketches
    and carries no error.  The total is one scalar.
    """
    counts = count_words(words).cache()
    total = counts.agg(F.sum("count")).first()[0] or 0
    return counts.where(F.col("count") >= F.lit(share * total)).select(
        "word", F.col("count").alias("count_estimate")
    )
