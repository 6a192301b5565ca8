"""Language model jobs over the labelled samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamsift.operators import language as lang_ops
from streamsift.sources.tables import read_table


def language_ngrams(spark: SparkSession, base: str) -> DataFrame:
    return lang_ops.ngrams(read_table(spark, base, "lang_samples"))


def language_profiles(spark: SparkSession, base: str) -> DataFrame:
    return lang_ops.profiles_from_samples(read_table(spark, base, "lang_samples"))


def language_model_eval(spark: SparkSession, base: str) -> DataFrame:
    return lang_ops.evaluate(read_table(spark, base, "lang_samples"))
