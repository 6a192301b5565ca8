"""Packing documents into training sequences by first-fit decreasing.

Every text is encoded, ends with ``END`` and is cut into whole sequences and
a rest.  The documents are dealt into groups by a hash, each group of about
``GROUP_TOKENS`` ids, and every group packs its rests on its own, the longest
first, each into the first sequence with room for it.  A tournament tree over
the free places finds that sequence without looking at the others.

Hardly any sequence has more than a 64th of its places free then.  Those that do
are filled up with parts of the emptiest ones, and what remains goes to
sequences as long as a power of two, which need no padding.  So a sequence is
padded by a 64th at most, and few documents are cut but those longer than one.

Null texts count as empty: they are the end id alone.  Rows that share a
doc_id, or have none, are packed as documents of their own.  A document is held
by one task, so a group is as large as its longest document at least.
"""

from __future__ import annotations

import string
from array import array
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from streamsift.llm.token_files import vocabulary_file
from streamsift.session import saved
from streamsift.sources.tables import read_table

SEQUENCE = 2048
END = 1
GROUP_TOKENS = 1 << 22
# Letters before this one are the same after normalisation, but for their case.
LATIN_END = "\u0250"
# Words whose ids a task remembers; beyond it the task starts afresh.
REMEMBERED = 1_500_000
PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
Piece = tuple[int, int, int]  # document, first id there, number of ids


class WordIds(dict):
    """The packed ids of words, found when a word is first asked for.

    For tokenizers that cut at white space and drop it, so that the ids of a
    text are those of its words.  Latin words need only be in lower case, and
    a mark after them is a token of its own.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.kind = "H" if max(self.tokenizer.get_vocab().values()) < 1 << 16 else "I"
        self.as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        words = ["One", "word's,", "\u00c9t\u00e9", "words."]
        if self.pack(self.tokenizer.encode(" ".join(words), add_special_tokens=False).ids) != b"".join(self[w.encode()] for w in words):
            raise ValueError("this tokenizer does not encode the words of a text one by one")

    def pack(self, ids: Iterable[int]) -> bytes:
        return array(self.kind, ids).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        lower = text.lower()
        core = text.rstrip(string.punctuation)
        if lower.isalpha() and max(lower) < LATIN_END:
            letters = lower if lower.isascii() else self.as_bytes.pre_tokenize_str(lower)[0][0]
            ids = self.pack(t.id for t in self.tokenizer.model.tokenize(letters))
        elif core.isalpha() and core != text:
            ids = self[core.encode()] + self[text[len(core) :].encode()]
        else:
            ids = self.pack(self.tokenizer.encode(text, add_special_tokens=False).ids)
        self[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> pa.Array:
        """The packed ids of each text; every word is looked up once for all of them."""
        words = pc.ascii_split_whitespace(texts.fill_null(""))
        places = words.values.dictionary_encode()
        distinct = places.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        ids = pa.array(map(self.__getitem__, distinct), pa.binary(), size=len(distinct)).take(places.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int32)[words.offsets.to_numpy()]
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends), ids.buffers()[2]])


@lru_cache(1)
def _word_ids(vocabulary: str) -> WordIds:
    """One for all tasks of a worker process, so that later tasks find most words known."""
    return WordIds(vocabulary)


class FreePlaces:
    """A tournament tree over the free places of sequences, all empty at first."""

    def __init__(self, sequences: int, size: int):
        self.leaves = 1 << max(sequences - 1, 0).bit_length()
        self.most = [size] * (2 * self.leaves)

    def first_fit(self, length: int) -> int:
        """Take ``length`` places in the first sequence that has them; returns its number."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            if most[node] < length:
                node += 1
        sequence = node - self.leaves
        most[node] -= length
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
        return sequence


def _take(pieces: list[Piece], length: int) -> list[Piece]:
    """Remove ``length`` ids from the end of ``pieces``; the last piece taken may be cut."""
    taken = []
    while length:
        document, start, held = pieces.pop()
        own = min(held, length)
        if own < held:
            pieces.append((document, start, held - own))
        taken.append((document, start + held - own, own))
        length -= own
    return taken


def packed(lengths: list[int], size: int = SEQUENCE) -> list[list[Piece]]:
    """Sequences of at most ``size`` ids that hold documents of these ``lengths``, each id once.

    Every sequence is full, short of it by at most a 64th, or as long as a power of two.
    """
    full = [[(d, start, size)] for d, n in enumerate(lengths) for start in range(0, n - size + 1, size)]
    rests = sorted(((n % size, d) for d, n in enumerate(lengths) if n % size), reverse=True)
    tree = FreePlaces(len(rests), size)
    sequences: list[list[Piece]] = []
    for rest, d in rests:
        place = tree.first_fit(rest)
        if place == len(sequences):
            sequences.append([])
        sequences[place].append((d, lengths[d] - rest, rest))
    used = [sum(n for _, _, n in s) for s in sequences]
    enough = size - size // 64
    full += [s for s, n in zip(sequences, used, strict=True) if n >= enough]
    partial = deque(sorted((n, k) for k, n in enumerate(used) if n < enough))
    spare: list[Piece] = []
    held = 0
    while partial:
        most, k = partial.pop()
        while partial and held < size - most:
            least, emptiest = partial.popleft()
            spare += sequences[emptiest]
            held += least
        if held < size - most:
            spare += sequences[k]
            held += most
        else:
            full.append(sequences[k] + _take(spare, size - most))
            held -= size - most
    while held:
        power = 1 << (held.bit_length() - 1)
        full.append(_take(spare, power))
        held -= power
    return full


def pack_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The pieces of all documents (doc_id, text), each with its ids, its sequence and its place there.

    ``start`` counts the ids of the document before the piece, ``offset`` those
    of the sequence, and ``doc_tokens`` all of the document.  ``ids`` are the
    piece's own, as little-endian unsigned 32-bit integers.  ``vocabulary`` is the content of a tokenizers JSON file.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(shared.value)
        for batch in batches:
            if len(words) > REMEMBERED:
                words.clear()
            yield pa.RecordBatch.from_arrays([batch["doc_id"], words.encode(batch["text"])], ["doc_id", "ids"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    stored = saved(rows.mapInArrow(encoded, "doc_id bigint, ids binary"), "document_ids")
    width = array(WordIds(vocabulary).kind).itemsize
    tokens = stored.agg(F.sum(F.octet_length("ids"))).first()[0] or 0
    groups = 1 + tokens // width // GROUP_TOKENS

    def pack(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        ids = [np.append(np.frombuffer(i.as_buffer(), f"<u{width}"), END).astype("<u4") for i in rows["ids"]]
        doc_ids = rows["doc_id"].to_pylist()
        first = key[0].as_py() << 32  # sequences of all groups have different numbers
        pieces = []
        for sequence, held in enumerate(packed([len(i) for i in ids]), first):
            offset = 0
            for d, start, length in held:
                own = ids[d][start : start + length].tobytes()
                pieces.append((doc_ids[d], start, length, own, len(ids[d]), sequence, offset))
                offset += length
        return pa.Table.from_arrays([pa.array(c) for c in zip(*pieces, strict=True)], [c.split()[0] for c in PIECES.split(", ")])

    dealt = stored.withColumn("group", F.pmod(F.xxhash64("doc_id", "ids"), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(pack, PIECES)


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences; each piece's place, length and checksum."""
    pieces = pack_documents(read_table(spark, base, "documents"), vocabulary_file(name="word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
