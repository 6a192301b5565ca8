"""Packing: every id once, little padding, and the tokenizer's own ids; all rows are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamsift.llm import packing
from streamsift.llm.token_files import vocabulary_file

TEXTS = [
    "Plain words, and MORE of them. It's 2024 & counting!!", "Été über straße, naïve; İstanbul. ΣΣ x",
    "a<|endoftext|>b <|endoftext|>, (x) 'tis they'll... \x1c odd blank　wide", "汉字 かな é \U0001f600\U0001f600", None, "", " \n ", "x", "word " * 30_000, "copy", "copy",
]


def padding(fill: int) -> int:
    return 0 if fill & (fill - 1) == 0 else packing.SEQUENCE - fill


@pytest.mark.parametrize("longest", [1, 30, 1100, 9000])
def test_first_fit_decreasing_places_every_id_once(longest):
    draw = random.Random(longest)
    lengths = [draw.randint(max(1, longest // 2), longest) for _ in range(700)]
    sequences = packing.packed(lengths)
    seen = [np.zeros(n, int) for n in lengths]
    for document, start, length in (piece for s in sequences for piece in s):
        seen[document][start : start + length] += 1
    assert all((s == 1).all() for s in seen)
    fills = [sum(p[2] for p in s) for s in sequences]
    assert max(fills) <= packing.SEQUENCE and sum(map(padding, fills)) <= sum(lengths) / 60


def test_the_tree_finds_the_first_sequence_with_room():
    draw = random.Random(5)
    tree, free = packing.FreePlaces(300, 100), [100] * 300
    for length in (draw.randint(1, 100) for _ in range(300)):
        want = next(i for i, f in enumerate(free) if f >= length)
        free[want] -= length
        assert tree.first_fit(length) == want


def test_pieces_hold_the_ids_of_whole_texts(spark):
    rows = [(2**60 + i if i else None, t, "clash") for i, t in enumerate(TEXTS)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, ids string")
    vocabulary = vocabulary_file(name="word_bpe_49k.json")
    pieces = packing.pack_documents(table, vocabulary).orderBy("doc_id", "start").collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for doc_id, text, _ in rows:
        own = [p for p in pieces if p.doc_id == doc_id]
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END]
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == want
        assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist() and {p.doc_tokens for p in own} == {len(want)}
    placed = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == placed.get(p.sequence_id, 0)
        placed[p.sequence_id] = p.offset + p.length
    assert max(placed.values()) <= packing.SEQUENCE
    assert packing.pack_documents(table.where("false"), vocabulary).count() == 0


def test_small_groups_use_their_own_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_TOKENS", 1 << 12)
    table = spark.range(2000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.col("id").cast("string")).alias("text"))
    fills = packing.pack_documents(table, vocabulary_file(name="word_bpe_49k.json")).groupBy("sequence_id").agg(F.sum("length").alias("n"), F.count("*").alias("rows")).collect()
    assert sum(f["rows"] for f in fills) >= 2000 and len({f.sequence_id >> 32 for f in fills}) > 1
    assert max(f.n for f in fills) <= packing.SEQUENCE
