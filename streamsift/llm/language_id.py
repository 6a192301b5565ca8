"""Language identification by nearest centroid.

A text becomes one TF-IDF vector of hashed character trigrams, scaled to
length 1.  Each language has several centroids, found by clustering its
sample, so that different kinds of text in one language each have a near
one.  A text gets the language of the centroid with the highest cosine.

Rejection is by distance: a text is rejected when its best cosine is well
below what unseen texts of its length and of a known language reach, or when
it holds no letter.  How far below is learned by leaving out each language in
turn: the bound lies halfway between its texts, which only the other
languages' centroids then judge, and those of known languages.  A text of a
few trigrams says nothing by its distance and is kept.

Null, empty and letterless texts get language ``und``, score 0 and are
rejected.  An empty training table gives a model that answers ``und`` for
every text.  Equal cosines go to the language that sorts first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamsift.sources.tables import read_table

UNDETERMINED = "und"
BUCKET_BITS = 14
BUCKETS = 1 << BUCKET_BITS
# The fit uses about this many labelled texts, the same number for each language.
SAMPLE_ROWS = 3000
CENTROIDS = 4
# A centroid stands for at least this share of its language's sample, so a few texts in another language get none.
LEAST_SHARE = 0.1
# Texts with fewer trigrams are never rejected for their distance.
LEAST_GRAMS = 24
# The usual cosine is the one that all but this share of the texts in a known language reach.
KNOWN_TAIL = 0.01
# This share of a left-out language's texts is passed over: some hold passages in another language.
STRANGE_TAIL = 0.05
CHUNK = 1 << 20
# One trigram of a sampled text: buckets count down from the last, so texts sort by these bytes as by their whole vectors.
WEIGHT = np.dtype([("from_last", ">u2"), ("weight", "<f2")])


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigram_counts(text: str | None) -> np.ndarray:
    """Counts of hashed letter trigrams; runs of other characters count as one space between words."""
    counts = np.zeros(BUCKETS, np.float32)
    for start in range(0, len(text or ""), CHUNK):
        piece = f" {text[start : start + CHUNK].lower()} "
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), "<u4")
        codes = np.where(_letters()[codes], codes, np.uint32(0))
        codes = codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))]
        if len(codes) < 3:
            continue
        mixed = (codes[:-2] * np.uint32(961) + codes[1:-1] * np.uint32(31) + codes[2:]) * np.uint32(2654435761)
        counts += np.bincount(mixed >> np.uint32(32 - BUCKET_BITS), minlength=BUCKETS)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    """Trained weights: one centroid a row, its language, trigram weights, and the lowest accepted cosine by length."""

    languages: tuple[str, ...]
    centroids: np.ndarray
    idf: np.ndarray
    lengths: np.ndarray
    floors: np.ndarray

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        counts = np.stack([trigram_counts(t) for t in texts]) if texts else np.zeros((0, BUCKETS), np.float32)
        grams = counts.sum(axis=1)
        if not self.languages:
            return pd.DataFrame({"lang_pred": [UNDETERMINED] * len(texts), "score": 0.0, "rejected": True})
        cosines = _unit(np.log1p(counts) * self.idf) @ self.centroids.T
        best = cosines.argmax(axis=1)
        score = np.clip(cosines.max(axis=1), 0.0, 1.0).astype(float)
        floor = np.interp(np.log2(1 + grams), self.lengths, self.floors)
        silent = grams == 0
        return pd.DataFrame(
            {
                "lang_pred": np.where(silent, UNDETERMINED, np.array(self.languages, object)[best]),
                "score": np.where(silent, 0.0, score),
                "rejected": silent | ((grams >= LEAST_GRAMS) & (score < floor)),
            }
        )


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _clustered(rows: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means from well-separated starting rows; centres of a few stray rows are left out."""
    chosen = [0]
    nearest = rows @ rows[0]
    while len(chosen) < min(k, len(rows)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, rows @ rows[chosen[-1]])
    centres = rows[chosen]
    for _ in range(rounds):
        own = (rows @ centres.T).argmax(axis=1)
        sums = [rows.sum(axis=0, where=(own == c)[:, None]) if (own == c).any() else centres[c] for c in range(len(centres))]
        centres = _unit(np.stack(sums))
    held = np.bincount((rows @ centres.T).argmax(axis=1), minlength=len(centres))
    return centres[held >= LEAST_SHARE * len(rows)]


def _floors(rows: np.ndarray, langs: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text lengths and the cosine below which a text of each length is rejected; rows are sorted by language.

    Every other text is held out.  It is compared with the centroids of the rest, with and without those of its own language.
    """
    held_out = np.arange(len(rows)) % 2 == 1
    if not held_out.any():
        return np.zeros(1), np.zeros(1)
    known, strange = np.zeros(len(rows)), np.zeros(len(rows))
    seen = rows[::2]
    present, starts = np.unique(langs[::2], return_index=True)
    for lang, start, stop in zip(present, starts, [*starts[1:], len(seen)], strict=True):
        cosines = (rows @ _clustered(seen[start:stop], CENTROIDS).T).max(axis=1)
        known = np.maximum(known, cosines)
        strange = np.where(langs == lang, strange, np.maximum(strange, cosines))
    known, strange, langs, length = known[held_out], strange[held_out], langs[held_out], length[held_out]
    near = length.round()
    steps = np.array([b for b in np.unique(near) if (near == b).sum() >= 20] or [0.0])
    usual = np.array([np.quantile(known[near == b] if (near == b).any() else known, KNOWN_TAIL) for b in steps])
    # Without a second language nothing is known of strange texts, and their share is 0.
    share = strange / np.maximum(np.interp(length, steps, usual), 1e-12)
    long = 2**length > LEAST_GRAMS
    reached = max((np.quantile(share[long & (langs == lang)], 1 - STRANGE_TAIL) for lang in np.unique(langs[long])), default=0.0)
    return steps, usual * (1 + min(1.0, reached)) / 2


def _packed(counts: np.ndarray) -> bytes:
    """The weights of the trigrams that a text holds, a few bytes each."""
    held = np.flatnonzero(counts)
    entries = np.zeros(len(held), WEIGHT)
    entries["from_last"], entries["weight"] = BUCKETS - 1 - held, np.log1p(counts[held])
    return entries.tobytes()


def _fit(sample: pd.DataFrame) -> pd.DataFrame:
    """The model's parts as rows (part, lang, numbers).

    The sample's vectors are by far the largest thing here, so there is one
    array of them, changed in place, and its parts are read without a copy.
    """
    sample = sample.sort_values(["lang", "weights"], ignore_index=True)
    rows, texts_with = np.zeros((len(sample), BUCKETS), np.float32), np.zeros(BUCKETS, np.int64)
    for row, packed in zip(rows, sample["weights"], strict=True):
        entries = np.frombuffer(packed, WEIGHT)
        held = BUCKETS - 1 - entries["from_last"].astype(np.int64)
        row[held] = entries["weight"]
        texts_with[held] += 1
    idf = (np.log((1 + len(rows)) / (1 + texts_with)) + 1).astype(np.float32)
    for start in range(0, len(rows), 256):
        rows[start : start + 256] = _unit(rows[start : start + 256] * idf)
    parts = [("idf", None, idf.tobytes())]
    for lang, own in sample.groupby("lang").indices.items():
        parts += [("centroid", lang, c.tobytes()) for c in _clustered(rows[own[0] : own[-1] + 1], CENTROIDS).astype(np.float32)]
    steps, floors = _floors(rows, sample["lang"].to_numpy(), np.log2(1 + sample["grams"].to_numpy()))
    parts += [("lengths", None, steps.astype(np.float32).tobytes()), ("floors", None, floors.astype(np.float32).tobytes())]
    return pd.DataFrame(parts, columns=["part", "lang", "numbers"])


def _sampled_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        grams, weights = [], []
        for counts in map(trigram_counts, batch["text"]):
            grams.append(float(counts.sum()))
            weights.append(_packed(counts))
        yield pd.DataFrame({"lang": batch["lang"], "grams": grams, "weights": weights})


def train(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit the model on a bounded sample of ``labelled`` (text, lang).

    The sample takes about ``sample_rows`` distinct texts, shared equally among
    the languages and chosen by a hash of the text; rows without a language or a
    letter are left out.  The fit itself is one task over that bounded sample.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text")
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").agg(F.approx_count_distinct("text").alias("count")).collect()}
    if not sizes:
        return LanguageModel((), np.zeros((0, BUCKETS)), np.zeros(BUCKETS), np.zeros(1), np.zeros(1))
    share = F.lit(0.0)
    for lang, rows in sizes.items():
        share = F.when(F.col("lang") == lang, min(1.0, sample_rows / len(sizes) / rows)).otherwise(share)
    drawn = F.pmod(F.xxhash64(F.lit("language sample"), "text"), F.lit(1 << 30)) < share * (1 << 30)
    counted = usable.where(drawn).dropDuplicates().mapInPandas(_sampled_counts, "lang string, grams double, weights binary")
    parts = counted.groupBy().applyInPandas(_fit, "part string, lang string, numbers binary").collect()
    numbers = {r["part"]: np.frombuffer(r["numbers"], np.float32) for r in parts if r["part"] != "centroid"}
    centroids = sorted((r["lang"], bytes(r["numbers"])) for r in parts if r["part"] == "centroid")
    if not centroids:
        return LanguageModel((), np.zeros((0, BUCKETS)), np.zeros(BUCKETS), np.zeros(1), np.zeros(1))
    return LanguageModel(
        tuple(lang for lang, _ in centroids),
        np.stack([np.frombuffer(c, np.float32) for _, c in centroids]),
        numbers["idf"],
        numbers["lengths"],
        numbers["floors"],
    )


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with a column ``language``: a struct of lang_pred, score (the cosine) and rejected.

    Whole texts are read; other columns of any name pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def language(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [None if t is None else str(t) for t in batch]
            parts = [shared.value.predict(texts[i : i + 256]) for i in range(0, len(texts), 256)]
            yield pd.concat(parts or [shared.value.predict([])], ignore_index=True)

    return docs.withColumn("language", language(F.col(text)))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones.

    ``held_out`` marks the fifth the model has not seen; ``rejected`` those too far from every centroid.
    """
    docs = read_table(spark, base, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = train(docs.where(~held_out))
    found = identify(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", "language.*")
