"""Corpus preparation from raw documents to token files.

``STAGES`` lists the steps in order.  Each takes (spark, docs, base), where
``docs`` has the columns of the documents table and ``base`` is the folder of
the landed tables, and returns the documents that go on.  The last one writes
the token files and returns what they hold for each document.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamsift.llm import decontamination, language_id, mixing, ngram_join, token_files
from streamsift.session import saved
from streamsift.sources.tables import read_table


# Documents can be long, so tasks hand fewer of them to Python at a time than Spark's 10,000.
BATCH_ROWS = 1000


def in_small_batches(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
        return stage(spark, docs, base)

    return run_stage


@in_small_batches
def known_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents in one of the labelled languages; text without letters or unlike any of them goes."""
    found = language_id.identify(docs.select(F.struct("*").alias("row"), "text"), language_id.train(docs))
    return found.where("not language.rejected").select("row.*")


@in_small_batches
def distinct_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return ngram_join.without_near_duplicates(docs)


@in_small_batches
def free_of_benchmarks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    return decontamination.without_leaks(docs, read_table(spark, base, "benchmark"))


@in_small_batches
def standard_mixture(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """A sample with the standard token shares of sources, languages and topics."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text", "source", "lang")
    return mixing.mixed_documents(rows).select("row.*")


@in_small_batches
def token_output(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents as token files; returns each one's place, length and checksum there."""
    return token_files.token_digest(docs)


STAGES = [
    ("language identification", known_language),
    ("near duplicates", distinct_texts),
    ("benchmark decontamination", free_of_benchmarks),
    ("mixing", standard_mixture),
    ("token files", token_output),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents table, each written before the next one reads it."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base), name.replace(" ", "_"))
    return docs
