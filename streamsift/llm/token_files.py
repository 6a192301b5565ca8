"""Token-id files: whole texts as canonical length-limited Huffman codes.

Every text is encoded with a byte-level BPE tokenizer and ends with the id 0.
The ids are counted over all documents, and the counts fix one code whose
words have at most 16 bits (more only for vocabularies beyond 2**16).  A code
is canonical, so its lengths alone restore it.

A file set has two tables.  ``code`` holds each id's code length.  ``blocks``
holds the documents in ascending doc_id order, in blocks that are decoded on
their own: the bits of a block's ids, and the bit offset of every 256th id.
Decoding looks whole codes up in a table and runs from all those checkpoints
at once.

Null texts count as empty: they are the end id alone.  Documents with a null
id come first; documents that share an id follow each other.  A document is
never cut, so a block is as large as its longest document at least.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from streamsift.session import run_dir
from streamsift.sources.tables import read_table

END = 0
CODE_BITS = 16
CHECKPOINT = 256
BLOCK_IDS = 1 << 18
BLOCKS = "part int, block int, first bigint, doc_ids array<bigint>, lengths array<bigint>, checkpoints array<bigint>, bits binary"
# Bytes of text whose words are encoded once; a longer text has a share of its own.
SHARE_BYTES = 1 << 25
# Words encoded in one text; the tokenizer takes longer for each word of a long text.
TOGETHER = 50
# Texts encoded in one call, since the tokenizer's own results take far more memory than the ids.
AT_ONCE = 500
_SINGLE_BLANK = re.compile(r"(?<=\S) (?=\S)")
# Pieces of words between which the byte-level split pattern always cuts: Latin
# letters and digits, the marks that end a word or line, and whatever else is left.
_PIECE = re.compile(r"[ \n][A-Za-z0-9À-ÖØ-öø-ÿ]++(?=[!-/:-@\[-`{-~ \n]|\Z)|[!-/:-@\[-`{-~]++(?=[ \n]|\Z)| ?[^ ]+")
_WORD = re.compile(" [^ ]+")


class TextEncoder:
    """Encodes whole texts, and each different word of them once.

    The tokenizer's split pattern always cuts between a character and a
    single blank after it, so the ids of a text are those of its words, each
    with the blank before it, joined.  Many words differ only in the marks after
    them, so they are cut further where the pattern always does.  Different
    pieces are encoded together and told apart by the number of bytes that
    each id stands for.  Texts that hold one of the tokenizer's added tokens,
    such as an end mark, are encoded whole, since these are matched before the
    text is split.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added) or "(?!)")
        splitter = self.tokenizer.pre_tokenizer
        self.piece = _PIECE if isinstance(splitter, ByteLevel) and splitter.use_regex else _WORD
        ids = self.tokenizer.get_vocab()
        self.kind = np.dtype("<u2" if max(ids.values()) < 1 << 16 else "<u4")
        self.width = np.zeros(max(ids.values()) + 1, np.int64)
        self.width[list(ids.values())] = [len(t) for t in ids]

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and the number of ids up to the end of each."""
        ids, sizes = [np.zeros(0, self.kind)], []
        for start in range(0, len(texts), AT_ONCE):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts[start : start + AT_ONCE], add_special_tokens=False)]
            ids.append(np.fromiter(chain.from_iterable(found), self.kind))
            sizes += map(len, found)
        return np.concatenate(ids), np.cumsum(sizes, dtype=np.int64)

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words with a blank before each; none begins or ends with white space."""
        pieces = self.piece.findall("".join([" " + w for w in words]))
        new = set(pieces)
        alone = [p for p in new if p[0] not in " \n"]
        together = list(new.difference(alone))
        ids, _ = self._ids(["".join(together[k : k + TOGETHER]) for k in range(0, len(together), TOGETHER)])
        ends = np.cumsum([len(p.encode()) for p in together], dtype=np.int64)
        ends = np.searchsorted(np.cumsum(self.width[ids]), ends) + 1
        others, other_ends = self._ids(alone)
        coded = self._packed([ids, others], [ends, len(ids) + other_ends])
        place = dict(zip(chain(together, alone), range(len(new)), strict=True))
        _, ends, packed = coded.take(pa.array(np.fromiter(map(place.__getitem__, pieces), np.int64, len(pieces)))).buffers()
        first = np.flatnonzero(np.array([p[0] == " " for p in pieces], bool))
        ends = np.frombuffer(ends, np.int64)[np.append(first, len(pieces))[1:]] // self.kind.itemsize
        return np.frombuffer(packed or b"", self.kind)[: ends[-1] if len(ends) else 0], ends

    def _packed(self, ids: list[np.ndarray], ends: list[np.ndarray]) -> pa.Array:
        """One binary value for each run of ids."""
        bounds = np.concatenate([[0], *ends]).astype(np.int64) * self.kind.itemsize
        return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(np.concatenate(ids))])

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The packed ids of each text, without the end id; null texts have none."""
        texts = pc.fill_null(texts, "")
        split = pc.split_pattern(texts, " ")
        bounds = np.append(0, np.cumsum(pc.list_value_length(split).to_numpy(), dtype=np.int64))
        firsts, lasts = bounds[:-1], bounds[1:] - 1
        coded = split.flatten().dictionary_encode()
        places, words = coded.indices.to_numpy(), coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        # White space beside a blank: a cut there could change the ids.
        firm = np.array([w != "" and w.strip() == w for w in words], bool)
        cut = firm[places]
        starts, stops = [words[p] for p in places[firsts]], [words[p] for p in places[lasts]]
        cut[firsts] = [not w[-1:].isspace() for w in starts]
        cut[lasts] = [w != "" and not w[0].isspace() for w in stops]
        regular = np.logical_and.reduceat(cut, firsts) & (lasts > firsts)
        # A text's first word has no blank before it, and its last may end with white space.
        inner, inner_ends = self._words([w for w, f in zip(words, firm.tolist(), strict=True) if f])
        outer, outer_ends = self._ids(starts + [" " + w for w in stops])
        places = (np.cumsum(firm) - 1)[places]
        places[firsts] = len(inner_ends) + np.arange(len(starts))
        places[lasts] = len(inner_ends) + len(starts) + np.arange(len(stops))
        coded = self._packed([inner, outer], [inner_ends, len(inner) + outer_ends])
        _, ends, packed = coded.take(pa.array(np.maximum(places, 0))).buffers()
        packed, cuts = memoryview(packed), np.frombuffer(ends, np.int64)[bounds].tolist()
        out = [bytes(packed[start:end]) for start, end in pairwise(cuts)]
        whole = texts.to_pylist()
        odd = np.flatnonzero(~regular).tolist()
        for i, ids in zip(odd, self._spaced([whole[i] for i in odd]), strict=True):
            out[i] = ids
        for i, text in enumerate(whole):
            if self.added.search(text):
                out[i] = self._ids([text])[0].tobytes()
        return out

    def _spaced(self, texts: list[str]) -> list[bytes]:
        """The packed ids of texts that have white space beside a blank."""
        cut = [[first, *(" " + w for w in others)] for first, *others in map(_SINGLE_BLANK.split, texts)]
        words = list(set(chain.from_iterable(cut)))
        ids, ends = self._ids(words)
        known = {w: ids[a:b].tobytes() for w, (a, b) in zip(words, pairwise([0, *ends.tolist()]), strict=True)}
        return [b"".join(map(known.__getitem__, own)) for own in cut]


@lru_cache(1)
def _encoder(vocabulary: str) -> TextEncoder:
    """One encoder for all tasks of a worker process, so that each reads the vocabulary once."""
    return TextEncoder(vocabulary)


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Optimal code lengths of at most ``limit`` bits for symbols with these counts (package-merge)."""
    order = np.argsort(counts, kind="stable")
    weights = counts[order].astype(float)
    lengths = np.zeros(len(counts), np.int64)
    if len(counts) < 2:
        return lengths + 1
    levels, items = [], weights
    for _ in range(limit):
        merged = np.concatenate([weights, items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)]) if levels else weights
        rank = np.argsort(merged, kind="stable")
        levels.append(rank < len(weights))
        items = merged[rank]
    taken = 2 * len(weights) - 2
    for own in reversed(levels):
        singles = int(own[:taken].sum())
        lengths[order[:singles]] += 1
        taken = 2 * (taken - singles)
    return lengths


class Code:
    """The canonical code of some ids, from their code lengths."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.ids, self.lengths = ids[order], lengths[order]
        self.bits = int(lengths.max())
        steps = np.int64(1) << (self.bits - self.lengths)
        starts = np.cumsum(steps) - steps
        size = int(ids.max()) + 1
        self.word, self.length = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        self.word[self.ids] = (starts >> (self.bits - self.lengths)).astype(np.uint64)
        self.length[self.ids] = self.lengths
        self.symbol = np.repeat(self.ids, steps).astype(np.uint32)
        self.symbol = np.pad(self.symbol, (0, (1 << self.bits) - len(self.symbol)))

    def pack(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The ids' code words as one run of bits, and the offset of every 256th."""
        lengths = self.length[ids]
        ends = np.cumsum(lengths)
        offsets = ends - lengths
        shifted = self.word[ids] << (64 - lengths - (offsets & 31)).astype(np.uint64)
        cell = offsets >> 5
        firsts = np.flatnonzero(np.append(True, np.diff(cell) != 0))
        cells = np.zeros(int(ends[-1] >> 5) + 3, np.uint64)
        total = np.add.reduceat(shifted, firsts)  # code words share no bit, so the sum joins them
        cells[cell[firsts]] += total >> np.uint64(32)
        cells[cell[firsts] + 1] += total & np.uint64(0xFFFFFFFF)
        return cells.astype(">u4").tobytes(), offsets[::CHECKPOINT]

    def unpack(self, bits: bytes, checkpoints: np.ndarray, total: int) -> np.ndarray:
        """The first ``total`` ids, decoded from all checkpoints side by side."""
        cells = np.frombuffer(bits, ">u4").astype(np.uint64)
        windows = (cells[:-1] << np.uint64(32)) | cells[1:]
        places = np.array(checkpoints, np.int64)
        ids = np.zeros((CHECKPOINT, len(places)), np.uint32)
        for step in range(CHECKPOINT):
            cell = np.minimum(places >> 5, len(windows) - 1)
            window = windows[cell] << (places & 31).astype(np.uint64)
            ids[step] = self.symbol[window >> np.uint64(64 - self.bits)]
            places += self.length[ids[step]]
        return ids.T.reshape(-1)[:total]


def _tokenised(docs: DataFrame, vocabulary: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _encoder(shared.value)
        end = np.array([END], encoder.kind).tobytes()
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().astype(np.int64)
            starts = np.unique(np.cumsum(sizes) // SHARE_BYTES, return_index=True)[1].tolist()
            for start, stop in pairwise([*starts, len(sizes)]):
                part = batch.slice(start, stop - start)
                packed = pa.array([i + end for i in encoder.encode(part["text"])], pa.binary())
                yield pa.RecordBatch.from_arrays([part["doc_id"], packed], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(ids, "doc_id bigint, ids binary")


def write_token_files(docs: DataFrame, path: str, vocabulary: str) -> None:
    """Write the texts of ``docs`` (doc_id, text) as a file set at ``path``.

    ``vocabulary`` is the content of a tokenizers JSON file.
    """
    spark = docs.sparkSession
    kind = TextEncoder(vocabulary).kind
    _tokenised(docs, vocabulary).write.option("compression", "zstd").parquet(f"{path}/ids")
    stored = spark.read.schema("doc_id bigint, ids binary").parquet(f"{path}/ids")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch["ids"]), kind))
            total = np.pad(total, (0, max(0, len(found) - len(total)))) + np.pad(found, (0, max(0, len(total) - len(found))))
        yield pd.DataFrame({"id": np.flatnonzero(total), "count": total[total > 0]})

    counts = stored.select("ids").mapInPandas(count, "id int, count bigint").groupBy("id").agg(F.sum("count").alias("count"))
    rows = sorted(counts.collect())
    ids, numbers = np.array([r["id"] for r in rows], np.int64), np.array([r["count"] for r in rows], np.int64)
    lengths = code_lengths(numbers, max(CODE_BITS, len(ids).bit_length()))
    lengths_of = spark.createDataFrame(list(zip(ids.tolist(), lengths.tolist(), strict=True)), "id int, length int")
    lengths_of.coalesce(1).write.parquet(f"{path}/code")
    code = spark.sparkContext.broadcast((ids, lengths))

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, block, first = TaskContext.get().partitionId(), 0, 0
        own = Code(*code.value)
        for batch in batches:
            sizes = np.array([len(b) for b in batch["ids"]], np.int64) // np.dtype(kind).itemsize
            group = (np.cumsum(sizes) - sizes) // BLOCK_IDS
            for g in np.unique(group):
                held = group == g
                numbers = np.frombuffer(b"".join(batch["ids"][held]), kind)
                bits, offsets = own.pack(numbers)
                doc_ids = [None if pd.isna(d) else int(d) for d in batch["doc_id"][held]]
                yield pd.DataFrame([[part, block, first, doc_ids, sizes[held], offsets, bits]], columns=[c.split()[0] for c in BLOCKS.split(", ")])
                block, first = block + 1, first + len(numbers)

    # The ids' hash lets very many rows of one doc_id spread over several tasks.
    ordered = stored.withColumn("hash", F.xxhash64("ids")).repartitionByRange("doc_id", "hash").sortWithinPartitions("doc_id", "hash")
    ordered.select("doc_id", "ids").mapInPandas(blocks, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and ids (little-endian unsigned 32-bit) of every document in a file set.

    ``start`` is the number of ids of all documents before it.
    """
    rows = sorted(spark.read.schema("id int, length int").parquet(f"{path}/code").collect())
    code = spark.sparkContext.broadcast(tuple(np.array(c, np.int64) for c in zip(*rows, strict=True)) if rows else None)
    stored = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    totals = stored.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, n: a + n)).alias("n"))
    sizes, before, starts = sorted(totals.collect()), 0, []
    for part, n in sizes:
        starts.append((part, before))
        before += n

    def decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = Code(*code.value) if code.value else None
        for batch in batches:
            for row in batch.itertuples():
                lengths = np.asarray(row.lengths, np.int64)
                ends = np.cumsum(lengths)
                ids = own.unpack(row.bits, row.checkpoints, int(ends[-1])).astype("<u4")
                texts = [ids[e - n : e].tobytes() for e, n in zip(ends, lengths, strict=True)]
                doc_ids = pd.array([None if pd.isna(d) else int(d) for d in row.doc_ids], "Int64")
                yield pd.DataFrame({"doc_id": doc_ids, "part": row.part, "within": row.first + ends - lengths, "n_tokens": lengths, "ids": texts})

    found = stored.mapInPandas(decoded, "doc_id bigint, part int, within bigint, n_tokens bigint, ids binary")
    offsets = spark.createDataFrame(starts, "part int, before bigint")  # one row for each partition of the file set
    return found.join(F.broadcast(offsets), "part").select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids")


def vocabulary_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The content of a tokenizer file; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_digest(docs: DataFrame) -> DataFrame:
    """Write the texts of ``docs`` as a token file set, read it back, and describe each document's ids."""
    spark = docs.sparkSession
    path = run_dir(spark, "token_files")
    write_token_files(docs, path, vocabulary_file())
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place, length and checksum in the token files, as read back from them."""
    return token_digest(read_table(spark, base, "documents"))
