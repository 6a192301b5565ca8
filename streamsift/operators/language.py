"""Language identification with character n-gram profiles.

Cavnar and Trenkle's n-gram categorisation, with Dunning-style smoothed
log weights, as Spark jobs:

1. ``ngrams``: the whole text is lower-cased; every maximal run of letters
   is a word, padded with one space on each side; every 1-, 2- and 3-gram of
   a padded word except the lone space is a gram.
2. ``train_profiles``: per language and gram length, each gram's share of
   all grams; its weight is ``round(1e6 * ln(1 + share / 5e-5))``.  Integer
   weights make sums independent of row order; an unseen gram weighs 0.
3. ``detect`` and ``with_language``: sum the weights of a text's grams per
   language; the highest total wins (ties to the smaller code), and the text
   is undecided (null) when the lead over the runner-up is under
   ``1e6 * ln(1e5)``.

Profiles are bounded by the labelled corpus, not by the data scored, so the
scoring join broadcasts them after checking their row count.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamsift.session import saved

GRAM_LENGTHS = (1, 2, 3)
SMOOTHING = 5e-5
WEIGHT_SCALE = 1e6
# Smallest winning lead: a factor of 1e5 in likelihood, scaled like weights.
DEFAULT_MARGIN = round(WEIGHT_SCALE * math.log(1e5))
# Profiles above this many rows are joined by shuffle instead of broadcast.
BROADCAST_PROFILE_ROWS = 2_000_000


def normalise_label(col: Column | str) -> Column:
    """'zh-TW' -> 'zh', 'EN' -> 'en'; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring_index(F.lower(c), "-", 1)


def letter_words(text: Column | str) -> Column:
    """The maximal runs of letters of the lower-cased text, as an array (empty without letters)."""
    t = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(F.regexp_replace(F.lower(t), r"\P{L}+", " "), " "), lambda w: w != F.lit(""))


def gram_rows(df: DataFrame, keys: list[str], text: str) -> DataFrame:
    """One row per gram occurrence: ``keys``, n, gram.

    Texts are split into words first and grams are cut from each padded
    word, so the work is linear in the text's length however long it is.
    Built from ``explode`` and ``substr`` so the whole step stays in
    generated code.
    """
    words = df.select(*keys, F.explode(letter_words(text)).alias("_w"))
    padded = words.select(*keys, F.concat(F.lit(" "), F.col("_w"), F.lit(" ")).alias("_p"))
    starts = padded.select(*keys, "_p", F.explode(F.sequence(F.lit(1), F.length("_p"))).alias("_i"))
    candidates = starts.select(
        *keys,
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(n).alias("n"), F.substr(F.col("_p"), F.col("_i"), F.lit(n)).alias("gram"))
                    for n in GRAM_LENGTHS
                ]
            )
        ),
    )
    return candidates.where((F.length("gram") == F.col("n")) & (F.col("gram") != F.lit(" ")))


def ngrams(samples: DataFrame, key: str = "sample_id", text: str = "text") -> DataFrame:
    """Gram counts per sample: key, n, gram, count."""
    return gram_rows(samples, [key], text).groupBy(key, "n", "gram").agg(F.count("*").alias("count"))


def training_split(samples: DataFrame, folds: int = 5) -> tuple[DataFrame, DataFrame]:
    """Labelled rows split by id: training (id % folds <> 0) and held out."""
    labelled = samples.withColumn("lang", normalise_label("lang")).where(F.col("lang").isNotNull())
    fold = F.col("sample_id") % folds
    return labelled.where(fold != 0), labelled.where(fold == 0)


def train_profiles(training: DataFrame) -> DataFrame:
    """Profiles lang, n, gram, count, share, weight from labelled text (lang, text)."""
    counts = gram_rows(training, ["lang"], "text").groupBy("lang", "n", "gram").agg(F.count("*").alias("count"))
    # One total per (language, length): a few dozen rows, joined by broadcast.
    totals = counts.groupBy("lang", "n").agg(F.sum("count").alias("total"))
    share = F.col("count") / F.col("total")
    weight = F.round(F.lit(WEIGHT_SCALE) * F.log1p(share / F.lit(SMOOTHING))).cast("bigint")
    return (
        counts.join(F.broadcast(totals), ["lang", "n"])
        .select("lang", "n", "gram", "count", share.alias("share"), weight.alias("weight"))
    )


def profiles_from_samples(samples: DataFrame, folds: int | None = 5) -> DataFrame:
    """Profiles from the training folds, or from every labelled sample when ``folds`` is None."""
    if folds is None:
        return train_profiles(samples.withColumn("lang", normalise_label("lang")).where(F.col("lang").isNotNull()))
    training, _ = training_split(samples, folds)
    return train_profiles(training)


def trained_profiles(samples: DataFrame, folds: int | None = 5) -> DataFrame:
    """Profiles trained once and checkpointed to the session's checkpoint folder.

    The language check, the size check and the scoring join then read one
    stored copy instead of re-training from the samples each time.
    """
    return saved(profiles_from_samples(samples, folds), "language_profiles")


def require_language(profiles: DataFrame, lang: str) -> None:
    """Fail when the target language has no training rows."""
    if profiles.where(F.col("lang") == lang).limit(1).count() == 0:
        raise ValueError(f"no training rows for language {lang!r}")


def _profile_side(profiles: DataFrame) -> DataFrame:
    side = profiles.select("n", "gram", "lang", "weight")
    rows = side.count()
    return F.broadcast(side) if rows <= BROADCAST_PROFILE_ROWS else side


def _partitions(spark) -> int:
    """Tasks for scoring: the shuffle setting, and at least four per core.

    Text lengths vary by orders of magnitude, so more tasks than cores lets
    the scheduler even out the load that a few long texts put on one task.
    """
    cores = spark.sparkContext.defaultParallelism
    setting = spark.conf.get("spark.sql.shuffle.partitions", None)
    configured = int(setting) if setting and setting.isdigit() else cores
    return max(configured, 4 * cores)


def _decided(texts: DataFrame, keys: list[str], profiles: DataFrame, margin: int, name: str) -> DataFrame:
    """keys and the winning language of every row of ``texts`` (keys, _t) that has a gram."""
    scores = (
        gram_rows(texts, keys, "_t")
        .join(_profile_side(profiles), ["n", "gram"])
        .groupBy(*keys, "lang")
        .agg(F.sum("weight").alias("score"))
    )
    # At most one entry per trained language per row, so the list is small.
    ranked = scores.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("neg"), F.col("lang")))).alias("r")
    )
    best = -F.col("r")[0]["neg"]
    second = F.when(F.size("r") > 1, -F.col("r")[1]["neg"]).otherwise(F.lit(0))
    return ranked.select(*keys, F.when(best - second >= margin, F.col("r")[0]["lang"]).alias(name))


def _spread_texts(docs: DataFrame, keys: list[str], text: str, partitions: int) -> DataFrame:
    return docs.select(*keys, F.col(text).alias("_t")).repartition(partitions, *keys)


def with_language(
    docs: DataFrame,
    keys: list[str],
    text: str,
    profiles: DataFrame,
    margin: int = DEFAULT_MARGIN,
    name: str = "lang",
    partitions: int | None = None,
) -> DataFrame:
    """``docs`` with a column ``name``: the detected language, null when undecided.

    ``keys`` must identify a row.  Texts without letters, or whose best
    language does not lead by ``margin``, get null.

    Keys and texts are spread over a fixed number of tasks by key: gram
    extraction is the costly step, and input files may be few and large.
    The rows, pruned to the columns later steps read, are spread by key the
    same way, so scoring, the pick per key and the join back need no further
    shuffle, and grams are never shuffled.  A long text yields as many grams
    as it has letters, so no task holds more than its own texts' grams.
    ``partitions`` sets the task count (default: the shuffle setting, and at
    least four per core); small micro-batches on a large cluster may want
    fewer.
    """
    partitions = partitions or _partitions(docs.sparkSession)
    decided = _decided(_spread_texts(docs, keys, text, partitions), keys, profiles, margin, name)
    return docs.repartition(partitions, *keys).join(decided, keys, "left")


def detect(
    docs: DataFrame,
    keys: list[str],
    text: str,
    profiles: DataFrame,
    margin: int = DEFAULT_MARGIN,
    partitions: int | None = None,
) -> DataFrame:
    """Language of every row of ``docs``: keys plus ``lang`` (null when undecided).

    Only the keys and the text are shuffled; ``partitions`` as in ``with_language``.
    """
    texts = _spread_texts(docs, keys, text, partitions or _partitions(docs.sparkSession))
    return texts.select(*keys).join(_decided(texts, keys, profiles, margin, "lang"), keys, "left")


def evaluate(samples: DataFrame, folds: int = 5, margin: int = DEFAULT_MARGIN) -> DataFrame:
    """Held-out accuracy per true label: lang, samples, correct, accuracy."""
    training, held_out = training_split(samples, folds)
    profiles = saved(train_profiles(training), "language_profiles")
    predicted = detect(held_out, ["sample_id"], "text", profiles, margin).withColumnRenamed("lang", "predicted")
    scored = held_out.select("sample_id", "lang").join(predicted, "sample_id")
    return scored.groupBy("lang").agg(
        F.count("*").alias("samples"),
        F.count_if(F.col("predicted") == F.col("lang")).alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("samples"))
