"""Top-level entries of JSON object payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamsift.functions.text import as_written, is_json_object, numbers_as_written, utf8_text


def entries(messages: DataFrame) -> DataFrame:
    """partition, offset, entry_key, entry_value for each top-level entry.

    A string value is its content, JSON null is null, anything else its
    compact JSON text, numbers as they were written.  Repeated keys give one row each; payloads that are
    not an object give no rows.
    """
    text = utf8_text("payload")
    parsed = messages.select(
        "partition",
        "offset",
        is_json_object(text).alias("is_object"),
        F.from_json(numbers_as_written(text), "map<string,string>").alias("m"),
    ).where("is_object")
    found = parsed.select("partition", "offset", F.explode("m").alias("entry_key", "entry_value"))
    return found.withColumn("entry_value", as_written("entry_value"))
