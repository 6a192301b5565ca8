"""Similarity join of documents on the Jaccard similarity of their word n-grams.

1. Every text becomes its set of word 5-grams.  Texts with equal sets form
   one class, so copies are compared once, whatever their number.
2. MinHash signatures are cut into bands.  The number of bands and of rows in
   each follow from the recall wanted at the threshold.  Classes that share
   a band are candidates; connected candidates form a neighbourhood.
3. Inside each neighbourhood every pair of classes is verified on the full
   n-gram sets.  Large neighbourhoods are cut into blocks, and each pair of
   blocks is its own group, so no group grows with the data.  A group returns
   each class's number of links and one edge of a spanning forest, not the
   pairs.

Words are maximal runs of letters and digits in lower case.  A text with
fewer than five words has one n-gram, all its words.  Null texts and texts
without words have none: they link to nothing, not even to each other.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamsift.llm.components import connected_components
from streamsift.session import saved
from streamsift.sources.tables import read_table

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.99
MOST_HASHES = 256
# A block holds about this many classes or n-grams at most.
BLOCK_CLASSES = 1000
BLOCK_GRAMS = 1_000_000
FILTER_BITS = 1 << 25
_WORD = re.compile(r"[^\W_]+")


def bands_and_rows(threshold: float, recall: float, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """The most rows a band can have while a pair at ``threshold`` shares a band with probability ``recall``."""
    best = (1, 1)
    for rows in range(1, most_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows)) if threshold < 1 else 1
        if bands * rows > most_hashes:
            break
        best = (bands, rows)
    return best


def gram_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's word n-grams."""
    found = _WORD.findall((text or "").lower())
    ids = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    if not len(ids):
        return ids
    size = max(1, len(ids) - words + 1)
    total = np.full(size, len(ids) if len(ids) < words else words, np.uint64)
    for k in range(min(words, len(ids))):
        total = (total ^ ids[k : k + size]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return np.unique(total)


def band_hashes(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash for each band of the set's MinHash signature."""
    draw = np.random.default_rng(20)
    factors = draw.integers(0, 1 << 32, bands * rows, np.uint64).astype(np.uint32) | np.uint32(1)
    shifts = draw.integers(0, 1 << 32, bands * rows, np.uint64).astype(np.uint32)
    short = (grams >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(bands * rows, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(short), 1024):
        mixed = short[start : start + 1024, None] * factors + shifts
        np.minimum(lowest, mixed.min(axis=0), out=lowest)
    total = np.arange(bands, dtype=np.uint64)
    for column in lowest.reshape(bands, rows).T:
        total = (total ^ column) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(31)
    return total.view(np.int64)


def _signatures(docs: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """doc_id, text_key (a hash of the text), class (a hash of the n-gram set, null if empty), grams, bands."""

    @F.pandas_udf("class binary, grams int, bands array<bigint>")
    def signature(texts: pd.Series) -> pd.DataFrame:
        sets = [gram_set(t, words) for t in texts]
        return pd.DataFrame(
            {
                "class": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                "grams": [len(s) for s in sets],
                "bands": [band_hashes(s, bands, rows) if len(s) else None for s in sets],
            }
        )

    return docs.select("doc_id", F.unhex(F.md5("text")).alias("text_key"), signature("text").alias("s")).select("doc_id", "text_key", "s.*")


def _candidates(classes: DataFrame, most: int) -> DataFrame:
    """class and neighbourhood of every class that shares a band with another; the classes have ``most`` bands or fewer."""
    banded = classes.select("class", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low <> high")
    shared = saved(shared, "shared_bands", most)
    banded = _marked(banded, shared, "band").where("maybe")
    edges = banded.join(shared, "band").select(F.col("class").alias("a"), F.col("low").alias("b")).where("a <> b")
    return connected_components(edges, most).select(F.col("node").alias("class"), F.col("component").alias("neighbourhood"))


def verified_links(sets: list[np.ndarray], copies: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float):
    """For each set, how many documents of linked sets there are and the first set it is connected to.

    Pairs join a set of ``left`` and another of ``right``.
    """
    grams = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, gram, times = np.unique(grams, return_inverse=True, return_counts=True)
    often = times[gram] > 1
    gram, owner = gram[often], owner[often]
    order = np.argsort(gram, kind="stable")
    gram, owner = gram[order], owner[order]
    ranks = np.cumsum(np.append(0, np.diff(gram) != 0)) if len(gram) else gram
    common = np.zeros((len(sets), len(sets)), np.float32)
    step = max(1, 4_000_000 // len(sets))
    for start in range(0, int(ranks[-1]) + 1 if len(ranks) else 0, step):
        a, b = np.searchsorted(ranks, [start, start + step])
        held = np.zeros((len(sets), int(ranks[b - 1]) - start + 1), np.float32)
        held[owner[a:b], ranks[a:b] - start] = 1
        common += held @ held.T
    sizes = np.array([len(s) for s in sets], np.float64)
    linked = common >= threshold * (sizes[:, None] + sizes - common) - 1e-6
    linked &= (left[:, None] & right) | (right[:, None] & left)
    np.fill_diagonal(linked, False)
    links = linked @ copies
    root = np.arange(len(sets))
    while True:  # the lowest number in reach spreads until nothing changes
        low = np.minimum(root, np.where(linked, root, len(sets)).min(axis=1, initial=len(sets)))
        low = low[low]
        if (low == root).all():
            return links, root
        root = low


def _links(members: DataFrame, threshold: float) -> DataFrame:
    """class, links and a connected class, for members (class, neighbourhood, copies, set) that link to others."""
    sizes = members.groupBy("neighbourhood").agg(F.count("*").alias("n"), F.sum(F.length("set") / 8).alias("grams"))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_CLASSES, F.col("grams") / BLOCK_GRAMS)).cast("int").alias("blocks")
    placed = members.join(sizes.select("neighbourhood", blocks), "neighbourhood")
    placed = placed.withColumn("block", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))
    paired = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    paired = paired.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))

    def verify(group: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in group["set"]]
        low, high = (group["block"] == group["low"]).to_numpy(), (group["block"] == group["high"]).to_numpy()
        links, root = verified_links(sets, group["copies"].to_numpy(), low, high, threshold)
        out = pd.DataFrame({"class": group["class"], "links": links, "linked": group["class"].to_numpy()[root]})
        return out[links > 0]

    columns = ["class", "copies", "set", "block", "low", "high"]
    grouped = paired.select("neighbourhood", *columns).groupBy("neighbourhood", "low", "high")
    return grouped.applyInPandas(verify, "class binary, links bigint, linked binary")


def _marked(rows: DataFrame, wanted: DataFrame, *key: str) -> DataFrame:
    """``rows`` with ``maybe``: whether the row's key may be in ``wanted``, found without a shuffle.

    The wanted keys set bits at hashed places, ``FILTER_BITS`` in all, so what is
    sent to every task has a fixed size.  Some other rows are marked too.
    """
    place = F.pmod(F.xxhash64(*key), F.lit(FILTER_BITS)) + 1
    bits = wanted.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")
    )
    placed = rows.withColumn("place", place).withColumn("bucket", F.bitmap_bucket_number("place"))
    byte = F.conv(F.hex(F.expr("substring(bits, int(bitmap_bit_position(place) div 8) + 1, 1)")), 16, 10).cast("int")
    is_set = F.expr("coalesce(shiftright(byte, int(bitmap_bit_position(place) % 8)) & 1 = 1, false)")
    return placed.join(F.broadcast(bits), "bucket", "left").withColumn("byte", byte).select(*rows.columns, is_set.alias("maybe"))


def near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, words: int = WORDS, recall: float = RECALL
) -> DataFrame:
    """One row for every row of ``docs`` (doc_id, text): doc_id, class_id, links, text_key and first.

    ``links`` is the number of other rows at ``threshold`` or above, copies
    included.  ``class_id`` is the lowest doc_id that the row is connected to
    by links, its own when it has none.  Ids that are null or repeat are
    rows like any others.  ``text_key`` is a hash of the text, and ``first``
    marks the rows with the id and text that stand for their group: the
    lowest, with null ids last.
    """
    bands, rows = bands_and_rows(threshold, recall)
    signed = saved(_signatures(docs, words, bands, rows), "signatures")
    count = signed.count()
    classes = (
        signed.where("class is not null")
        .groupBy("class")
        .agg(F.count("*").alias("copies"), F.min("text_key").alias("text_key"), F.first("bands").alias("bands"))
    )
    near = saved(_candidates(classes, count * bands), "neighbourhoods", count)
    wanted = saved(near.join(classes.select("class", "copies", "text_key"), "class"), "candidates", count)

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([gram_set(t, words).tobytes() for t in texts], dtype=object)

    texts = _marked(docs.select(F.unhex(F.md5("text")).alias("text_key"), "text"), wanted, "text_key")
    texts = texts.where("maybe").join(wanted, "text_key")
    members = texts.dropDuplicates(["class"]).select("class", "neighbourhood", "copies", packed("text").alias("set"))
    links = saved(_links(saved(members, "members"), threshold), "links")
    groups = connected_components(links.select(F.col("class").alias("a"), F.col("linked").alias("b")), links.count())
    counts = links.groupBy("class").agg(F.sum("links").alias("links"))
    facts = (
        classes.select("class", "copies")
        .join(counts, "class", "left")
        .join(groups.withColumnRenamed("node", "class"), "class", "left")
        .select("class", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "class").alias("component"))
        .where("links > 0")
    )
    placed = signed.select("doc_id", "text_key", "class").join(saved(facts, "linked_classes", count), "class", "left")
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    lowest = saved(placed.where("component is not null").groupBy("component").agg(F.min(own).alias("lowest")), "class_ids", count)
    return placed.join(lowest, "component", "left").select(
        "doc_id",
        F.coalesce("lowest.doc_id", "doc_id").alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("links"),
        "text_key",
        F.coalesce(own == F.col("lowest"), F.lit(True)).alias("first"),
    )


def without_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the lowest doc_id.

    A row is known by its id and text together, so other texts under the same
    id stay.  Rows that repeat both count as one document.
    """
    count = docs.count()
    found = saved(near_duplicates(docs, threshold), "near_duplicates", count).where("links > 0")
    key = ["doc_id", "text_key"]
    spare = saved(found.where("not first").select(*key).distinct(), "spare_documents", count)
    again = saved(found.where("first").groupBy(*key).count().where("count > 1").select(*key), "repeated_documents", count)
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.unhex(F.md5("text")).alias("text_key"))
    rows = _marked(rows, spare.unionByName(again), *key)
    # Only rows that may have to go are shuffled; the others stay where they are.
    plain = rows.where("not maybe").select("row")
    rows = rows.where("maybe").select("row", F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key"))
    rows = rows.join(spare, same, "left_anti")
    if not again.isEmpty():
        copies = rows.join(again, same, "left_semi").dropDuplicates(["id", "key"])
        rows = rows.join(again, same, "left_anti").unionByName(copies)
    return plain.unionByName(rows.select("row")).select("row.*")


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the group of near duplicates it belongs to and its number of links."""
    return near_duplicates(read_table(spark, base, "documents")).select("doc_id", "class_id", "links")
