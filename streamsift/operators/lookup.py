"""Look up message keys as rows of a wide-column table.

Lookups are joins: semi for hits, anti for misses, left for the joined row.
The looked-up side is reduced to one row per row key before the join, and
adaptive execution broadcasts it when its measured size allows and splits
a hot key's shuffle partition otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamsift.functions.cells import int32_from_bytes
from streamsift.functions.text import utf8_text
from streamsift.operators import cells as cellops
from streamsift.operators.history import as_of

HOUR_MS = 3_600_000


def keyed(messages: DataFrame) -> DataFrame:
    return messages.select("partition", "offset", utf8_text("msg_key").alias("product_id"))


def row_keys(cells: DataFrame, table: str) -> DataFrame:
    return cells.where(F.col("table_name") == table).select(F.col("row_key").alias("product_id")).distinct()


def hits(messages: DataFrame, cells: DataFrame, table: str) -> DataFrame:
    return keyed(messages).join(row_keys(cells, table), "product_id", "left_semi").select(
        "partition", "offset", "product_id"
    )


def misses(messages: DataFrame, cells: DataFrame, table: str) -> DataFrame:
    """Messages whose key names no row; a null key is always a miss."""
    return keyed(messages).join(row_keys(cells, table), "product_id", "left_anti").select(
        "partition", "offset", "product_id"
    )


def joined_counters(messages: DataFrame, cells: DataFrame, table: str, columns: dict[str, str]) -> DataFrame:
    """Each message with found and the row's current integer cells (null on a miss)."""
    rows = cellops.int_columns(cells, table, columns).withColumnRenamed("row_key", "product_id").withColumn(
        "found", F.lit(True)
    )
    out = keyed(messages).join(rows, "product_id", "left")
    return out.select(
        "partition", "offset", "product_id", F.coalesce("found", F.lit(False)).alias("found"), *columns.keys()
    )


def counters_as_of(messages: DataFrame, cells: DataFrame, table: str, family: str, columns: dict[str, str]) -> DataFrame:
    """Each message with its row's integer cells as they stood at the message's time.

    ``columns`` names the qualifier of each counter.  A counter's valid cell
    has the highest version, in epoch milliseconds, that isn't after the
    message; later versions never matter.  Returns ``<counter>_version`` and
    ``<counter>_num``, null without a valid cell, and whether there is any.
    A valid cell of under 4 bytes has a version but no number.
    """
    cell = F.struct("version", int32_from_bytes("value").alias("num"))
    facts = cells.where((F.col("table_name") == table) & (F.col("family") == family)).select(
        F.col("row_key").alias("product_id"),
        F.col("version").alias("moment"),
        *[F.when(F.col("qualifier") == qualifier, cell).alias(name) for name, qualifier in columns.items()],
    )
    asked = messages.select("partition", "offset", utf8_text("msg_key").alias("product_id"), F.unix_millis("msg_ts").alias("moment"))
    found = as_of(asked, facts, ["product_id"], "moment", list(columns), HOUR_MS)
    return found.select(
        "partition",
        "offset",
        "product_id",
        F.coalesce(*columns).isNotNull().alias("found"),
        *[F.col(f"{name}.{part}").alias(f"{name}_{part}") for name in columns for part in ("version", "num")],
    )
