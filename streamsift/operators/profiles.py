"""Partial profile updates applied to stored people cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamsift.functions.text import as_written, is_json_object, numbers_as_written, utf8_text
from streamsift.operators import cells as cellops

PROFILE_TOPIC = "profile-updates"
PEOPLE_TABLE = "people"
PEOPLE_FAMILY = "info"
PROFILE_FIELDS = ["name", "age", "city"]


def puts(messages: DataFrame) -> DataFrame:
    """One put per (row key, field) named with a non-null value.

    Among puts on the same cell the higher (offset, partition) wins, so the
    batch is reduced to one put per cell before it is written.
    """
    text = utf8_text("payload")
    parsed = messages.select(
        "partition",
        "offset",
        utf8_text("msg_key").alias("row_key"),
        is_json_object(text).alias("is_object"),
        F.from_json(numbers_as_written(text), ", ".join(f"{c} string" for c in PROFILE_FIELDS)).alias("p"),
    ).where(F.col("row_key").isNotNull() & F.col("is_object"))
    long_form = parsed.select(
        "row_key", "partition", "offset", *[as_written(f"p.{c}").alias(c) for c in PROFILE_FIELDS]
    ).unpivot(["row_key", "partition", "offset"], PROFILE_FIELDS, "qualifier", "value")
    return (
        long_form.where(F.col("value").isNotNull())
        .groupBy("row_key", "qualifier")
        .agg(F.max_by("value", F.struct("offset", "partition")).alias("value"))
    )


def apply(cells: DataFrame, put_rows: DataFrame) -> DataFrame:
    """row_key, qualifier, value of the people table after the puts."""
    stored = cellops.current(
        cells.where((F.col("table_name") == PEOPLE_TABLE) & (F.col("family") == PEOPLE_FAMILY))
    ).select("row_key", "qualifier", utf8_text("value").alias("value"), F.lit(0).alias("rank"))
    updates = put_rows.select("row_key", "qualifier", "value", F.lit(1).alias("rank"))
    return (
        stored.unionByName(updates)
        .groupBy("row_key", "qualifier")
        .agg(F.max_by("value", "rank").alias("value"))
    )


def as_cells(put_rows: DataFrame, version) -> DataFrame:
    return put_rows.select(
        F.lit(PEOPLE_TABLE).alias("table_name"),
        "row_key",
        F.lit(PEOPLE_FAMILY).alias("family"),
        "qualifier",
        version.alias("version"),
        F.encode("value", "UTF-8").alias("value"),
    )
