"""Toxicity scores from gradient-boosted trees over dense features.

The features of a text are densities of words from a learned lexicon, how
close those words stand to a second-person pronoun, the shares of capitals
and of exclamation and question marks, and how often letters are hidden
behind look-alike signs.  No feature depends on the text's length alone.

The lexicon is learned from the labelled texts: words, and word beginnings,
that toxic texts hold far more often than others.  Beginnings catch
inflected and compound forms that were never labelled.  The lexicon comes
from one half of the labelled texts and the trees from the other, so that
the trees meet lexicon densities as unseen texts have them.  An isotonic
curve, fitted on texts that the trees didn't see, turns the trees' scores
into probabilities.

Null and empty texts have zero for every feature and are scored like any
other.  Where the labelled texts lack one of the two classes there is
nothing to learn, and every text gets the share of toxic labels (0 without
any label) as its score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamsift.session import saved
from streamsift.sources.tables import read_table

# The fit uses about this many labelled texts, chosen by a hash of the id.
SAMPLE_ROWS = 24_000
# Lexicon entries must be in this many toxic texts, and this many times likelier in toxic texts than in others.
LEAST_TEXTS = 4
LEAST_ODDS = 8.0
PREFIXES = (5, 6, 7)
TOXIC_FROM = 0.7
FEATURES = ("hits", "density", "strongest", "weight", "near_you", "capitals", "marks", "hidden", "hidden_hits")

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti tus usted ustedes vosotros".split()
)
# Signs that stand in for letters, and the letters they stand for.
LOOK_ALIKES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"})
_WORD = re.compile(r"[^\W\d_]+")
_HIDDEN = re.compile(r"(?<![^\W\d_])[^\W\d_]++[0134579@$!*]+[^\W\d_]+")
NEAR = 5


def _beginnings(word: str) -> list[str]:
    """The word's proper beginnings, as lexicon entries."""
    return [word[:n] + "*" for n in PREFIXES if len(word) > n]


@dataclass(frozen=True)
class Lexicon:
    """Entries with their weights: whole words, and beginnings marked by a final star."""

    weights: dict[str, float]
    stems: frozenset[str]

    @classmethod
    def of(cls, weights: dict[str, float]) -> Lexicon:
        return cls(weights, frozenset(t[: PREFIXES[0]] for t in weights if t.endswith("*")))

    def weight(self, word: str) -> float:
        if word[: PREFIXES[0]] in self.stems:
            return max(self.weights.get(t, 0.0) for t in [word, *_beginnings(word)])
        return self.weights.get(word, 0.0)


def text_features(text: str | None, lexicon: Lexicon) -> list[float]:
    """The feature values of one text, in the order of ``FEATURES``."""
    text = text or ""
    low = text.lower()
    words = _WORD.findall(low)
    total = max(1, len(words))
    whole, stems = lexicon.weights, lexicon.stems
    hits = [(i, v) for i, w in enumerate(words) if (w in whole or w[: PREFIXES[0]] in stems) and (v := lexicon.weight(w))]
    near = sum(any(w in SECOND_PERSON for w in words[max(0, i - NEAR) : i + NEAR + 1]) for i, _ in hits)
    letters = max(1, sum(map(len, words)))
    capitals = sum(map(len, re.findall(r"[A-ZÀ-ÖØ-Þ]+", text)))
    hidden = _HIDDEN.findall(low)
    weights = [v for _, v in hits]
    return [
        float(min(len(hits), 8)),
        len(hits) / total,
        max(weights, default=0.0),
        sum(weights) / total,
        near / max(1, len(hits)),
        capitals / letters,
        (text.count("!") + text.count("?")) / max(1, len(text)),
        len(hidden) / total,
        sum(lexicon.weight(w.translate(LOOK_ALIKES).replace("*", "")) > 0 for w in hidden) / total,
    ]


def _feature_column(spark: SparkSession, lexicon: Lexicon, text: str) -> Column:
    shared = spark.sparkContext.broadcast(lexicon)

    @F.pandas_udf("array<double>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([text_features(t, shared.value) for t in batch], dtype=object)

    return features(F.col(text))


def _terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many texts, and toxic texts, of a batch each word and word beginning stands."""
    for batch in batches:
        texts: Counter[str] = Counter()
        toxic: Counter[str] = Counter()
        for text, label in zip(batch["text"], batch["toxic"], strict=True):
            words = set(_WORD.findall((text or "").lower()))
            terms = words.union(*map(_beginnings, words))
            texts.update(terms)
            if label:
                toxic.update(terms)
        yield pd.DataFrame({"term": list(texts), "bad": [toxic[t] for t in texts], "all": list(texts.values())})


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """Terms of toxic texts and the logarithm of how much likelier they are there, from rows of text and toxic."""
    texts = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, other = texts.get(1, 0), texts.get(0, 0)
    counted = (
        labelled.select("text", "toxic")
        .mapInPandas(_terms, "term string, bad bigint, all bigint")
        .groupBy("term")
        .agg(F.sum("bad").alias("bad"), F.sum("all").alias("all"))
    )
    odds = ((F.col("bad") + 0.25) / (toxic + 0.5)) / ((F.col("all") - F.col("bad") + 0.25) / (other + 0.5))
    chosen = counted.where((F.col("bad") >= LEAST_TEXTS) & (odds >= LEAST_ODDS)).select("term", F.log(odds).alias("weight"))
    return Lexicon.of({r["term"]: r["weight"] for r in chosen.collect()})


@dataclass(frozen=True)
class ToxicityModel:
    """Trained parts; ``trees`` is null when there was nothing to learn and ``share`` is every text's score."""

    lexicon: Lexicon
    trees: GBTClassificationModel | None
    raw: tuple[float, ...]
    calibrated: tuple[float, ...]
    share: float


def train(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit lexicon, trees and calibration on a bounded sample of ``labelled`` (doc_id, text, toxic)."""
    usable = labelled.where(F.col("toxic").isin(0, 1)).select("doc_id", "text", F.col("toxic").cast("int"))
    draw = F.pmod(F.xxhash64(F.lit("toxicity sample"), "doc_id"), F.lit(1_000_000))
    rows = usable.count()
    sample = saved(usable.where(draw < 1e6 * sample_rows / max(rows, sample_rows)).withColumn("fold", draw % 6), "toxicity_sample")
    share = sample.agg(F.avg("toxic")).first()[0] or 0.0
    flat = ToxicityModel(Lexicon.of({}), None, (), (), float(share))
    if share in (0.0, 1.0):
        return flat
    lexicon = learn_lexicon(sample.where("fold < 3"))
    values = _feature_column(labelled.sparkSession, lexicon, "text")
    rows = saved(sample.where("fold >= 3").select("fold", F.col("toxic").cast("double").alias("label"), values.alias("values")), "toxicity_features")
    vectors = rows.withColumn("features", array_to_vector("values")).cache()
    fit, rest = vectors.where("fold < 5"), vectors.where("fold = 5")
    if fit.select("label").distinct().count() < 2 or rest.select("label").distinct().count() < 2:
        fit = rest = vectors
    if fit.select("label").distinct().count() < 2:
        return flat
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=7).fit(fit)
    judged = trees.transform(rest).select("label", vector_to_array("probability")[1].alias("raw"))
    curve = IsotonicRegression(featuresCol="raw").fit(judged)
    vectors.unpersist()
    return ToxicityModel(lexicon, trees, tuple(curve.boundaries), tuple(curve.predictions), float(share))


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with a column ``toxicity`` from 0 to 1, in place of any it has; all other columns pass through."""
    if model.trees is None:
        return docs.withColumn("toxicity", F.lit(model.share))
    names = [f"`{c}`" for c in docs.columns if c != "toxicity"]
    values = _feature_column(docs.sparkSession, model.lexicon, text)
    judged = model.trees.transform(docs.select(F.struct(*names).alias("row"), array_to_vector(values).alias("features")))
    curve = (model.raw, model.calibrated)

    @F.pandas_udf("double")
    def calibrated(raw: pd.Series) -> pd.Series:
        return pd.Series(np.clip(np.interp(raw, *curve), 0.0, 1.0))

    return judged.select("row.*", calibrated(vector_to_array("probability")[1]).alias("toxicity"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labelled ones.

    ``held_out`` marks the third the model has not seen; ``predicted`` is 1 from a score of 0.7.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = read_table(spark, base, "documents").select("doc_id", "text", held_out.alias("held_out"))
    labels = read_table(spark, base, "labels").select("doc_id", "toxic")
    model = train(docs.where("not held_out").join(labels.where(~held_out), "doc_id"))
    scored = score(docs, model)
    return scored.select(
        "doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted")
    )
