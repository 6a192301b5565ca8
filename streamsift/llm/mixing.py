"""Mixing sources to target weights by iterative proportional fitting.

Tokens are summed for each cell of source, language and topic.  Raking
scales the cells until the token shares of every source, language and topic
meet their targets at once, while no cell gives more tokens than it has.  A
document is then drawn with its cell's scale as probability, so the sample's
expected token shares are the targets.  Where the data hold too little of a
value to meet its target, all of it is taken and the others share the rest.

Sources are whatever the data hold.  Each has a target of its own: its share
of the corpus, but never more than a fifth; what larger sources lose, the
others get in proportion to their size.

Language and topic targets name values; all values without a target, null
among them, share the rest.  Where the targets leave no rest, these values
keep their share of the corpus and the targets divide what remains.  A
target for a value that the data lack is left out and the others are scaled
up.  An empty table gives an empty sample.

The cells' token sums, a few numbers for each source, are held by the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamsift.sources.tables import read_table

REST = "(rest)"
SEED = 5
# The sample's expected share of all tokens.
KEPT = 0.5
# Tables of fewer cells are sent to every executor.
BROADCAST_CELLS = 1_000_000
# Token shares for a balanced corpus: no source gives more than a fifth, and languages are evened out.
SOURCE_SHARE = 0.2
LANGUAGE_SHARES = {"en": 0.5, "de": 0.2, "fr": 0.18, "es": 0.12}
TOPIC_SHARES = {"legal": 0.05, "tables": 0.05, "slogans": 0.05}


def text_topic(text: Column) -> Column:
    """A coarse topic read off the marks in the whole text, for corpora without a topic column."""
    return (
        F.when(text.contains("License") | text.contains("Licensed under"), "legal")
        .when(text.contains(" | "), "tables")
        .when(text.contains("!! "), "slogans")
        .otherwise("prose")
    )


def word_count(text: Column) -> Column:
    """The number of blanks between words and one more; 0 for null and empty texts."""
    blanks = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))
    return F.when(F.octet_length(text) > 0, blanks + 1).otherwise(0)


def rake(cells: np.ndarray, targets: list[np.ndarray], kept: float, rounds: int = 500, close: float = 1e-9) -> np.ndarray:
    """The share to take of each cell of the token table.

    What is taken is the share ``kept`` of all tokens, and its marginal shares are ``targets`` as far as the cells reach.
    """
    supply = cells / cells.sum() / kept
    fitted = supply.copy()
    for _ in range(rounds):
        before = fitted
        for axis, target in enumerate(targets):
            others = tuple(a for a in range(cells.ndim) if a != axis)
            now = fitted.sum(axis=others)
            scale = np.divide(target, now, out=np.zeros_like(now), where=now > 0)
            fitted = np.minimum(fitted * np.expand_dims(scale, others), supply)
        if np.abs(fitted - before).max() < close:
            break
    return np.divide(fitted, supply, out=np.zeros_like(fitted), where=cells > 0)


def _filled(wanted: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Shares in proportion to ``wanted`` that add up to 1, none above its limit; limits that add up to less are scaled up."""
    limits = limits / min(1.0, limits.sum())
    full = np.zeros(len(wanted), bool)
    while True:
        open_to = np.where(full, 0.0, wanted)
        if open_to.sum() == 0:
            return np.where(full, limits, 0.0) / limits[full].sum()
        shares = np.where(full, limits, open_to / open_to.sum() * (1 - limits[full].sum()))
        over = ~full & (shares > limits * (1 + 1e-12))
        if not over.any():
            return shares
        full |= over


def _targets(present: list[str | None], held: np.ndarray, shares: dict[str, float] | float) -> np.ndarray:
    """The target of each value in ``present``, which has the share ``held`` of the corpus."""
    if not isinstance(shares, dict):
        return _filled(held, np.full(len(held), shares))
    wanted = np.array([shares.get(v, 0.0) for v in present])
    others = np.array([v not in shares for v in present])
    if wanted.sum() == 0:
        return held
    rest = 1 - sum(shares.values())
    rest = rest / (rest + wanted.sum()) if rest > 1e-9 else held[others].sum()
    return np.where(others, rest, (1 - rest) * wanted / wanted.sum()) if others.any() else wanted / wanted.sum()


def _bucket(column: str, shares: dict[str, float] | float) -> Column:
    value = F.col(f"`{column}`")
    return F.when(value.isin(list(shares)), value).otherwise(REST) if isinstance(shares, dict) else value


def mix(
    docs: DataFrame, shares: dict[str, dict[str, float] | float], tokens: str, kept: float = KEPT, seed: int = SEED
) -> DataFrame:
    """The documents drawn, with their ``probability``.

    ``shares`` maps a column to the target token shares of its values, or to
    the largest share that any of its values may have.  ``tokens`` names the
    column of token counts.  The draw is a hash of doc_id, so repeated rows
    share their fate.
    """
    names = [f"cell{i}" for i in range(len(shares))]
    buckets = [_bucket(c, s).alias(n) for n, (c, s) in zip(names, shares.items(), strict=True)]
    sums = docs.groupBy(*buckets).agg(F.sum(tokens).alias("tokens")).where("tokens > 0").toPandas()
    if sums.empty:
        return docs.withColumn("probability", F.lit(1.0)).where("false")
    places, values = zip(*(pd.factorize(sums[n], sort=True, use_na_sentinel=False) for n in names), strict=True)
    cells = np.zeros([len(v) for v in values])
    cells[places] = sums["tokens"]
    targets = []
    for axis, (present, share) in enumerate(zip(values, shares.values(), strict=True)):
        held = cells.sum(axis=tuple(a for a in range(cells.ndim) if a != axis)) / cells.sum()
        targets.append(_filled(_targets(list(present), held, share), held / kept))
    sums["probability"] = rake(cells, targets, kept)[places]
    schema = ", ".join(f"{n} string" for n in names) + ", probability double"
    rows = sums[[*names, "probability"]].astype(object).where(sums[[*names, "probability"]].notna(), None)
    chances = docs.sparkSession.createDataFrame(rows.values.tolist(), schema)
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 40)) / float(1 << 40)
    drawn = docs.drop("probability").select(F.struct("*").alias("row"), draw.alias("draw"), *buckets).alias("d")
    same = [F.col(f"d.{n}").eqNullSafe(F.col(f"c.{n}")) for n in names]
    chances = (F.broadcast(chances) if len(sums) < BROADCAST_CELLS else chances).alias("c")
    return drawn.join(chances, same).where("draw < probability").select("row.*", "probability")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The sample of ``docs`` (doc_id, text, source, lang) in the standard mixture, with topic, n_tokens and probability.

    Tokens are counted as words.  Null and empty texts have none and are not drawn.
    """
    described = docs.withColumn("topic", text_topic(F.col("text"))).withColumn("n_tokens", word_count(F.col("text")))
    shares = {"source": SOURCE_SHARE, "lang": LANGUAGE_SHARES, "topic": TOPIC_SHARES}
    return mix(described.where("n_tokens > 0"), shares, "n_tokens")


def document_mixture(spark: SparkSession, base: str) -> DataFrame:
    """The documents drawn for the standard mixture: doc_id, source, lang, topic, n_tokens and probability."""
    return mixed_documents(read_table(spark, base, "documents")).select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability"
    )
