"""Article messages: validation, rejects, time formatting and filters.

An article payload must be one JSON object.  The seven article fields are
matched by exact name; a non-string value counts as its JSON text and other
keys are ignored.  A message is accepted when its timestamp is integer epoch
milliseconds in range, and its content and id are present.  Every other
message goes to the rejects with the first failing reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamsift.functions.text import STRICT_JSON, as_written, is_json_object, numbers_as_written, utf16_units, utf8_text
from streamsift.functions.times import format_epoch_millis, is_epoch_millis_text

ARTICLE_TOPIC = "article-records"
ARTICLE_FIELDS = ["id", "url", "title", "content", "timestamp", "source_name", "types"]
STORE_FIELDS = ["url", "title", "content", "timestamp", "source_name", "types"]
REASONS = ["malformed_json", "bad_timestamp", "missing_content", "missing_id"]

_CORRUPT = "_corrupt_record"
_ARTICLE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ARTICLE_FIELDS]
    + [T.StructField(_CORRUPT, T.StringType())]
)


def classify(messages: DataFrame, *more: str) -> DataFrame:
    """Parse article payloads and attach the first failing reason (null if accepted).

    Output keeps the message position and time, the decoded payload text,
    the article fields, ``timestamp_ms`` and ``reason``, and the columns ``more``.
    """
    text = utf8_text("payload")
    parsed = messages.select(
        "topic",
        "partition",
        "offset",
        "msg_ts",
        text.alias("payload_text"),
        *more,
    ).select(
        "*",
        F.from_json(
            numbers_as_written("payload_text"), _ARTICLE_SCHEMA, STRICT_JSON | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT}
        ).alias("a"),
        is_json_object("payload_text").alias("is_object"),
    )
    a = F.col("a")
    fields = {c: as_written(a[c]) for c in ARTICLE_FIELDS}
    is_object = F.col("is_object") & a.isNotNull() & a[_CORRUPT].isNull()
    reason = (
        F.when(~is_object, F.lit("malformed_json"))
        .when(~is_epoch_millis_text(fields["timestamp"]), F.lit("bad_timestamp"))
        .when(a["content"].isNull(), F.lit("missing_content"))
        .when(a["id"].isNull(), F.lit("missing_id"))
    )
    return parsed.select(
        "topic",
        "partition",
        "offset",
        "msg_ts",
        "payload_text",
        *[value.alias(c) for c, value in fields.items()],
        F.when(reason.isNull(), fields["timestamp"].cast("bigint")).alias("timestamp_ms"),
        reason.alias("reason"),
        *more,
    )


def accepted(classified: DataFrame) -> DataFrame:
    """Accepted articles: position, the article fields and ``timestamp_ms``."""
    return classified.where(F.col("reason").isNull()).select(
        "topic",
        "partition",
        "offset",
        "msg_ts",
        "id",
        "url",
        "title",
        "content",
        "timestamp_ms",
        "source_name",
        "types",
    )


def rejected(classified: DataFrame) -> DataFrame:
    """Rejected messages with their reason and decoded payload text."""
    return classified.where(F.col("reason").isNotNull()).select(
        "partition", "offset", "reason", F.col("payload_text").alias("payload")
    )


def with_formatted_time(articles: DataFrame, tz: str = "UTC", name: str = "timestamp") -> DataFrame:
    """Add the publication time as 'yyyy-MM-dd HH:mm:ss' text in zone ``tz``."""
    return articles.withColumn(name, format_epoch_millis("timestamp_ms", tz))


def content_longer_than(min_len: int = 20) -> Column:
    """Predicate: content strictly longer than ``min_len`` UTF-16 units, untrimmed."""
    return utf16_units("content") > F.lit(min_len)


def as_documents(articles: DataFrame, tz: str = "UTC") -> DataFrame:
    """Accepted articles as store documents keyed by ``doc_id``."""
    return articles.select(
        F.col("id").alias("doc_id"),
        "url",
        "title",
        "content",
        format_epoch_millis("timestamp_ms", tz).alias("timestamp"),
        "source_name",
        "types",
    )
