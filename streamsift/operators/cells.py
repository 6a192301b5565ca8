"""Wide-column data as long-form cells: table_name, row_key, family, qualifier, version, value.

A put adds cell versions; the current value of a coordinate is its highest
version.  Cells are kept long-form, so a put naming two qualifiers of a row
changes those two cells and no others, and a scan resolves versions with one
aggregation keyed by coordinate.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamsift.functions.cells import int32_from_bytes, int32_hex, text_to_bytes
from streamsift.functions.text import utf8_text

COORD = ["table_name", "row_key", "family", "qualifier"]


def latest(cells: DataFrame) -> DataFrame:
    """Newest version and value per coordinate, with the number of distinct versions.

    Identical repeated cells are one; ``max_by`` resolves them without a
    separate de-duplication shuffle.
    """
    return cells.groupBy(*COORD).agg(
        F.max("version").alias("version"),
        F.max_by("value", "version").alias("value"),
        F.count_distinct("version").alias("versions"),
    )


def current(cells: DataFrame) -> DataFrame:
    """Current cells: coordinate, version and value."""
    return cells.groupBy(*COORD).agg(
        F.max("version").alias("version"), F.max_by("value", "version").alias("value")
    )


def flatten(cells: DataFrame) -> DataFrame:
    """Current cells as text: value read as UTF-8 and as upper-case hex."""
    return current(cells).select(
        *COORD, utf8_text("value").alias("value_text"), F.upper(F.hex("value")).alias("value_hex")
    )


def scan_rows(cells: DataFrame) -> DataFrame:
    """One row per (table, row key) with its sorted current cells.

    A row holds one element per qualifier, so the collected array is as
    small as the row itself.
    """
    return (
        current(cells)
        .groupBy("table_name", "row_key")
        .agg(F.sort_array(F.collect_list(F.struct("family", "qualifier", "value"))).alias("cells"))
    )


def to_rows(cells: DataFrame, table: str, family: str, qualifiers: Iterable[str]) -> DataFrame:
    """Pivot current text cells of one table and family to one wide row per row key."""
    qs = list(qualifiers)
    chosen = cells.where((F.col("table_name") == table) & (F.col("family") == family))
    cur = current(chosen)
    return cur.groupBy("row_key").agg(
        *[F.max_by(utf8_text("value"), F.when(F.col("qualifier") == q, F.col("version"))).alias(q) for q in qs]
    )


def int_columns(cells: DataFrame, table: str, columns: dict[str, str]) -> DataFrame:
    """Current 32-bit integer cells of one table, one column per qualifier.

    ``columns`` maps output column name to qualifier.  A value is decoded
    from its first 4 bytes; null when absent or shorter.
    """
    chosen = cells.where(F.col("table_name") == table)
    return chosen.groupBy("row_key").agg(
        *[
            int32_from_bytes(F.max_by("value", F.when(F.col("qualifier") == q, F.col("version")))).alias(name)
            for name, q in columns.items()
        ]
    )


def typed_roundtrip(cells: DataFrame, table: str = "product_counters") -> DataFrame:
    decoded = int_columns(cells, table, {"account_num": "accountNum", "amount_num": "amountNum"})
    return decoded.select(
        F.col("row_key").alias("product_id"),
        "account_num",
        "amount_num",
        F.when(F.col("account_num").isNotNull(), int32_hex("account_num")).alias("account_hex"),
        F.when(F.col("amount_num").isNotNull(), int32_hex("amount_num")).alias("amount_hex"),
    )


def from_rows(
    rows: DataFrame,
    key: str,
    columns: Iterable[str],
    table: str,
    family: str,
    version: str,
    extra: Iterable[str] = (),
) -> DataFrame:
    """Rows to cells: one cell per non-null text column, value as UTF-8 bytes.

    ``version`` names a bigint column of ``rows``; ``extra`` columns are
    carried along (for ordering puts of one batch).
    """
    cols = list(columns)
    extras = list(extra)
    long_form = rows.select(
        F.col(key).alias("row_key"), F.col(version).alias("version"), *extras, *[F.col(c).cast("string") for c in cols]
    ).unpivot(["row_key", "version", *extras], cols, "qualifier", "text")
    return long_form.where(F.col("text").isNotNull()).select(
        F.lit(table).alias("table_name"),
        "row_key",
        F.lit(family).alias("family"),
        "qualifier",
        "version",
        text_to_bytes("text").alias("value"),
        *extras,
    )


def newest_version(cells: DataFrame) -> int:
    """The highest version in ``cells``, 0 when there is none."""
    return cells.agg(F.max("version")).first()[0] or 0


def version_after(newest: int) -> Column:
    """The version of a put made now: the clock's milliseconds, or just after ``newest`` if that lies ahead."""
    return F.greatest(F.unix_millis(F.current_timestamp()), F.lit(newest + 1).cast("bigint"))


def write(cells: DataFrame, path: str, batch_id: int | None = None, extra: Iterable[str] = ()) -> None:
    """Write cells to a cell table folder, with the ``extra`` columns that order puts of one version.

    With a ``batch_id`` the cells replace that batch's own sub-folder, so a
    replayed batch rewrites the same files instead of adding versions twice.
    """
    out = cells.select("table_name", "row_key", "family", "qualifier", "version", "value", *extra)
    if batch_id is None:
        out.write.mode("append").parquet(path)
    else:
        out.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
