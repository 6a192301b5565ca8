"""Uniform shuffle of a corpus into shards of exactly equal row counts.

1. The rows of each stored partition are counted, and a communication matrix
   says how many of them go to each shard.  It is drawn from the
   hypergeometric distribution, as dealing out a shuffled deck would give it,
   so shard sizes are exact and every arrangement is equally likely.
2. Each partition permutes its rows and deals them out by its matrix row.
3. After the exchange each shard is permuted again.  It is cut into slices by
   a random key, and the slices are ordered one by one, so a shard is never
   sorted in one task.

The result depends on the seed and on how the input is partitioned.  Null
columns, repeated rows and columns of any name pass through; an empty input
gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamsift.session import saved
from streamsift.sources.tables import read_table

SHARDS = 8
SEED = 11
# monotonically_increasing_id() keeps the partition above these bits and the row's place in it below.
PLACE_BITS = 33


def hypergeometric(draw: np.random.Generator, good: int, bad: int, taken: int) -> int:
    """How many of ``taken`` items are good, drawn without replacement; for counts of any size."""
    low, high = max(0, taken - bad), min(taken, good)
    total = max(1, good + bad)
    middle = min(high, max(low, (taken + 1) * (good + 1) // (total + 2)))
    reach = 40 + int(12 * (taken * (good / total) * (bad / total)) ** 0.5)  # beyond it the chance is below 1e-30
    counts = np.arange(max(low, middle - reach), min(high, middle + reach) + 1)
    before = counts[:-1].astype(float)
    ratios = np.log((good - before) * (taken - before)) - np.log((before + 1) * (bad - taken + before + 1))
    logs = np.append(0.0, np.cumsum(ratios))
    odds = np.cumsum(np.exp(logs - logs.max()))
    return int(counts[np.searchsorted(odds, draw.random() * odds[-1])])


def communication_matrix(rows: list[int], shards: int, seed: int = SEED) -> np.ndarray:
    """Rows that each partition sends to each shard; shard sizes differ by one at most."""
    draw = np.random.default_rng(seed)
    total = sum(rows)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = np.zeros((len(rows), shards), np.int64)
    for p, left in enumerate(rows):
        rest = sum(room)
        for s in range(shards):
            rest -= room[s]
            matrix[p, s] = hypergeometric(draw, room[s], rest, left)
            left -= matrix[p, s]
            room[s] -= matrix[p, s]
    return matrix


def shuffled(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """One row for each row of ``docs``: document (its columns, as a struct), shard and slot.

    Slots run from 0 without gaps in each shard, in the shuffled order.
    """
    spark = docs.sparkSession
    stored = saved(docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("place")), "unshuffled")
    partition = F.shiftright("place", PLACE_BITS)
    sizes = {r["p"]: r["count"] for r in stored.groupBy(partition.alias("p")).count().collect()}
    order = sorted(sizes)
    matrix = dict(zip(order, communication_matrix([sizes[p] for p in order], shards, seed), strict=True))
    shared = spark.sparkContext.broadcast(matrix)

    @F.pandas_udf("int")
    def shard(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        @lru_cache(4)
        def dealt(p: int) -> np.ndarray:
            return np.random.default_rng([seed, p]).permutation(np.repeat(np.arange(shards, dtype=np.int32), shared.value[p]))

        for batch in batches:
            places = batch.to_numpy()
            own, place = places >> PLACE_BITS, places & ((1 << PLACE_BITS) - 1)
            out = np.zeros(len(places), np.int32)
            for p in np.unique(own):
                out[own == p] = dealt(int(p))[place[own == p]]
            yield pd.Series(out)

    slices = max(1, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")) // shards)
    key = F.xxhash64(F.lit(seed), "place")
    placed = stored.select("document", "place", shard("place").alias("shard"), key.alias("key"), F.pmod(key, F.lit(slices)).alias("slice"))
    counts = placed.groupBy("shard", "slice").count()
    earlier = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = saved(counts.select("shard", "slice", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first")), "shard_slices")
    within = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("key", "place")) - 1
    ordered = placed.withColumn("within", within)
    return ordered.join(offsets, ["shard", "slice"]).select("document", "shard", (F.col("first") + F.col("within")).alias("slot"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Every document's shard and slot, with the size and checksum of the text that arrived there."""
    text = F.coalesce("document.text", F.lit(""))
    return shuffled(read_table(spark, base, "documents").select("doc_id", "text")).select(
        "document.doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
