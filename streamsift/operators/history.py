"""Comparing each row of a long history with the one before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(rows: DataFrame, keys: list[str], order: list[str], value: str, bucket: Column) -> DataFrame:
    """``rows`` with seq, each row's place in its key's history from 1, and previous, the value before it.

    ``bucket`` cuts a history into spans that follow each other as ``order``
    does.  Rows are compared inside their span, and spans through one row
    each, so no task sorts the whole history of a key.
    """
    cut = rows.withColumn("bucket", bucket)
    within = Window.partitionBy(*keys, "bucket").orderBy(*order)
    spans = cut.groupBy(*keys, "bucket").agg(
        F.count("*").alias("rows"), F.max_by(F.struct(value), F.struct(*order)).alias("last")
    )
    earlier = Window.partitionBy(*keys).orderBy("bucket")
    spans = spans.select(
        *keys,
        "bucket",
        F.coalesce(F.sum("rows").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.lag("last").over(earlier).alias("last"),
    )
    placed = cut.withColumn("place", F.row_number().over(within)).withColumn("inner", F.lag(value).over(within))
    return placed.join(spans, [*keys, "bucket"]).select(
        *rows.columns,
        (F.col("before") + F.col("place")).cast("int").alias("seq"),
        F.when(F.col("place") == 1, F.col("last")[value]).otherwise(F.col("inner")).alias("previous"),
    )


def with_running_sums(rows: DataFrame, keys: list[str], order: list[str], values: list[str], bucket: Column) -> DataFrame:
    """``rows`` with each of ``values`` added up from the key's first row to this one, as ``running_<value>``.

    ``bucket`` cuts a history into spans as in ``with_previous``: sums run
    inside a span and the spans before it are added as one row each, so a key
    with very many rows is spread over many tasks.
    """
    cut = rows.withColumn("bucket", bucket)
    earlier = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    spans = cut.groupBy(*keys, "bucket").agg(*[F.sum(v).alias(v) for v in values])
    before = spans.select(*keys, "bucket", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"before_{v}") for v in values])
    within = Window.partitionBy(*keys, "bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inner = cut.select("*", *[F.sum(v).over(within).alias(f"inner_{v}") for v in values])
    return inner.join(before, [*keys, "bucket"]).select(
        *rows.columns, *[(F.col(f"before_{v}") + F.col(f"inner_{v}")).alias(f"running_{v}") for v in values]
    )


def as_of(rows: DataFrame, facts: DataFrame, keys: list[str], time: str, values: list[str], span: int) -> DataFrame:
    """``rows`` with ``values`` as they stood: each from the newest of ``facts`` that has it and isn't later.

    Both tables have ``keys`` and ``time``, a whole number.  A row whose key is
    null, or has no fact yet, gets nulls.  Time is cut into spans of length
    ``span``.  Rows are looked up among the facts of their own span, and spans
    pass on one row each, so a key with very many rows or facts is spread over
    many tasks, and neither side is broadcast.
    """
    asked = rows.select(*keys, time, F.struct("*").alias("row"))
    marks = facts.select(*keys, time, *values).unionByName(asked, allowMissingColumns=True)
    cut = marks.withColumn("span", F.floor(F.col(time) / span))
    until = Window.partitionBy(*keys, "span").orderBy(time, F.col("row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    inside = cut.select("*", *[F.last(v, ignorenulls=True).over(until).alias(f"inside_{v}") for v in values]).where("row is not null")
    newest = [F.max_by(v, F.when(F.col(v).isNotNull(), F.col(time))).alias(v) for v in values]
    earlier = Window.partitionBy(*keys).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = cut.groupBy(*keys, "span").agg(*newest).select(
        *[F.col(k).alias(f"of_{k}") for k in [*keys, "span"]], *[F.last(v, ignorenulls=True).over(earlier).alias(f"before_{v}") for v in values]
    )
    same = [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in [*keys, "span"]]
    return inside.join(spans, same).select("row.*", *[F.coalesce(f"inside_{v}", f"before_{v}").alias(v) for v in values])
