"""Texts that once took very long or were lost; all rows are made up for the tests."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from streamsift.llm import ngram_join, pii, toxicity

LONG = 100_000


@pytest.mark.parametrize("text", ["a" * LONG, "a1" * LONG, "a@b" + ".c" * LONG, "1" * LONG, "." * LONG, "+49 1" * LONG])
def test_texts_without_breaks_take_little_time(spark, text):
    begun = time.monotonic()
    toxicity.text_features(text, toxicity.Lexicon.of({"bad": 1.0}))
    row = spark.createDataFrame([(text,)], "text string")
    row.select(F.regexp_count("text", F.lit(pii.ENTITY))).collect()
    assert time.monotonic() - begun < 20


def test_other_texts_under_the_id_of_a_duplicate_stay(spark):
    a, b = " ".join(f"one{i}" for i in range(40)), " ".join(f"two{i}" for i in range(40))
    near = a.replace("one39", "changed")
    cases = [
        ([(1, a), (5, a), (5, b), (None, a)], [(1, a), (5, b)]),
        ([(2, a), (2, near), (None, b), (None, b), (3, None), (3, None)], None),
    ]
    for rows, want in cases:
        kept = sorted(map(tuple, ngram_join.without_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()), key=str)
        if want is None:
            assert len(kept) == 4 and (None, b) in kept and kept.count((3, None)) == 2
        else:
            assert kept == sorted(want, key=str)


def test_texts_without_duplicates_are_not_shuffled(spark):
    words = [F.md5(F.concat_ws("-", F.when(F.col("id") == 399, 398).otherwise(F.col("id")), F.lit(k))) for k in range(8)]
    docs = spark.range(0, 400, 1, 4).select(F.col("id").alias("doc_id"), F.concat_ws(" ", *words).alias("text"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = ngram_join.without_near_duplicates(docs).select("doc_id", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sorted(i for i, _ in found) == list(range(399))
    assert len({(i // 100, part) for i, part in found if i < 398}) == 4  # as in the input
