"""Keyed and unkeyed document sinks on plain Parquet folders.

A keyed store is a base table plus one delta folder per written batch.
Readers resolve the newest document per key with one aggregation, so an
upsert never rewrites the base, and a replayed batch overwrites its own
delta folder instead of adding rows.  Newer means a later batch, then the
batch's own order columns.  ``compact`` folds the deltas into a new base; a small
table of bases tells readers which one counts and which deltas it holds.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOC_COLUMNS = ["doc_id", "url", "title", "content", "timestamp", "source_name", "types"]


def newest(rows: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per key: the row with the largest ``order`` struct, taken whole."""
    values = [c for c in columns if c != key]
    ordering = F.struct(*[F.col(c) for c in order])
    picked = rows.groupBy(key).agg(F.max_by(F.struct(*values), ordering).alias("_doc"))
    return picked.select(key, *[F.col(f"_doc.{c}").alias(c) for c in values])


def upsert(base: DataFrame, updates: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Base rows replaced whole by the newest update of their key.

    ``order`` columns rank updates; base rows rank below every update.
    A null in an update replaces the stored value.
    """
    ranked_base = base.select(*columns, F.lit(0).alias("_tier"), *[F.lit(None).cast(updates.schema[c].dataType).alias(c) for c in order])
    ranked_updates = updates.select(*columns, F.lit(1).alias("_tier"), *order)
    return newest(ranked_base.unionByName(ranked_updates), key, ["_tier", *order], columns)


class KeyedStore:
    """A document table at ``path``: ``base/`` plus ``deltas/batch_id=N/``."""

    def __init__(self, path: str, key: str = "doc_id", columns: Sequence[str] = DOC_COLUMNS):
        self.path = path.rstrip("/")
        self.key = key
        self.columns = list(columns)

    @property
    def base_path(self) -> str:
        return f"{self.path}/base"

    @property
    def deltas_path(self) -> str:
        return f"{self.path}/deltas"

    @property
    def bases_path(self) -> str:
        return f"{self.path}/bases"

    def _newest_base(self, spark: SparkSession) -> tuple[str, int]:
        """The folder of the base that counts and the last batch folded into it."""
        newest = F.max_by(F.struct("folder", "through"), "through").alias("b")
        return tuple(spark.read.parquet(self.bases_path).agg(newest).select("b.*").first())

    def create(self, base: DataFrame, order_schema: str) -> None:
        """Write the opening documents as the base and an empty delta.

        ``order_schema`` declares the order columns later batches carry
        (for example 'offset bigint, partition int'); the empty delta gives
        readers the delta schema before the first batch lands.  A store that
        exists keeps its documents.
        """
        base.select(*self.columns).write.mode("ignore").parquet(self.base_path)
        spark = base.sparkSession
        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in base.select(*self.columns).schema)
        empty = spark.createDataFrame([], f"{fields}, {order_schema}")
        empty.write.mode("ignore").parquet(f"{self.deltas_path}/batch_id=-1")
        first = spark.createDataFrame([("base", -1)], "folder string, through bigint")
        first.write.mode("ignore").parquet(self.bases_path)

    def write_batch(self, updates: DataFrame, batch_id: int, order: Sequence[str]) -> None:
        """Write one batch's newest document per key to its own delta folder.

        Overwriting the batch's folder makes a replay of the same batch
        leave the store as the first attempt left it.
        """
        reduced = newest(updates.select(*self.columns, *order), self.key, order, [*self.columns, *order])
        reduced.write.mode("overwrite").parquet(f"{self.deltas_path}/batch_id={batch_id}")

    def read(self, spark: SparkSession, order: Sequence[str]) -> DataFrame:
        """The current documents, newest per key; deltas that the base holds are not read."""
        folder, through = self._newest_base(spark)
        base = spark.read.parquet(f"{self.path}/{folder}")
        deltas = spark.read.parquet(self.deltas_path).where(F.col("batch_id") > through)
        return upsert(base, deltas, self.key, ["batch_id", *order], self.columns)

    def compact(self, spark: SparkSession, order: Sequence[str]) -> None:
        """Fold the deltas written so far into a new base.

        Readers switch to it once it is complete, so a failed run changes
        nothing.  A delta written meanwhile has a later batch id and stays a
        delta.  Without new deltas there is nothing to do.
        """
        current, folded = self._newest_base(spark)
        deltas = spark.read.parquet(self.deltas_path).where(F.col("batch_id") > folded)
        newest = deltas.agg(F.max("batch_id")).first()[0]
        if newest is None:
            return
        folder = f"base-{uuid.uuid4().hex}"
        base = spark.read.parquet(f"{self.path}/{current}")
        resolved = upsert(base, deltas.where(F.col("batch_id") <= newest), self.key, ["batch_id", *order], self.columns)
        resolved.write.parquet(f"{self.path}/{folder}")
        entry = spark.createDataFrame([(folder, newest)], "folder string, through bigint")
        entry.write.mode("append").parquet(self.bases_path)


def append(docs: DataFrame, path: str) -> None:
    """Append rows to an unkeyed table; the first write creates it."""
    docs.write.mode("append").parquet(path)
