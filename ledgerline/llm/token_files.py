"""Token-id files with a shared compression dictionary.

Every document's ids are compressed by themselves, so that one short document can be read
without its neighbours. A dictionary trained on a sample of id arrays gives short
documents the compression that long ones find on their own.

A token folder holds two Parquet tables:

``dictionary``  dict_hash, data, id_bytes: the dictionary, and the bytes of each stored id
``blocks``      part, block: the block's place in the order of the whole folder
                first_id, last_id: its first and last doc_id
                dict_hash: the dictionary its documents were compressed with
                doc_ids, counts, offsets: each document's id, number of token ids, and the
                place in data where its bytes begin; one more offset marks the end
                data: the compressed documents, one after the other
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

DICTIONARY_BYTES = 64 << 10
#: The dictionary is trained on this many documents of at most SAMPLE_TEXT_BYTES each.
SAMPLE_DOCUMENTS = 1000
SAMPLE_TEXT_BYTES = 16 << 10
BLOCK_BYTES = 4 << 20
LEVEL = 3
#: Bytes of text that are held while the tokenizer is asked about the new words in them.
ASK_BYTES = 8 << 20
ROW_WORDS = 200

_BLOCKS = ("part int, block int, first_id long, last_id long, dict_hash string, doc_ids array<long>, "
           "counts array<long>, offsets array<long>, data binary")
_SPACE_RUN = r"[\s\x0b\x1c-\x1f\x{85}\pZ]{2}|\x00"
_BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")
_MARKS = "!#$%&*,.:;?"
_BEFORE_MARKS = frozenset(re.findall("[0-9A-Za-zÀ-ÖØ-öø-ɏ]", "".join(map(chr, range(0x250)))))


class WordEncoder:
    """Encodes whole texts, asking the tokenizer about each word once.

    A byte-level tokenizer that splits words at their leading space encodes the pieces of
    a text apart, so a text may be cut before any space that follows a word. Pieces are
    kept under their text without that space; those that had none begin with a NUL. Of
    more than ``keep`` pieces, those that have not been met again are forgotten first."""

    def __init__(self, data: str, id_bytes: int, keep: int = 250_000):
        self.tokenizer, self.kind, self.keep = Tokenizer.from_str(data), np.dtype(f"<u{id_bytes}"), keep
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.begins_with_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.begins_with_space[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Each text's ids as little-endian bytes. New words of many texts are asked for at once."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        group = np.cumsum(pc.binary_length(texts).to_numpy()) // ASK_BYTES
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
        for start, end in zip(edges, edges[1:], strict=False):
            yield from self._encoded(texts.slice(start, end - start))

    def _encoded(self, texts: pa.Array) -> list[bytes]:
        spaced_out = pc.match_substring_regex(texts, _SPACE_RUN)
        lines = pc.replace_substring(texts.filter(pc.invert(spaced_out)), "\n", " \x00\n \x00")
        plain = iter(self._joined(pc.split_pattern(pc.binary_replace_slice(lines, 0, 0, "\x00"), " ")))
        cut = [["\x00" + piece for piece in _BEFORE_SPACE.split(t)] for t in texts.filter(spaced_out).to_pylist()]
        other = iter(self._joined(pa.array(cut, pa.list_(pa.large_string()))))
        return [next(other if odd else plain) for odd in spaced_out.to_pylist()]

    def _joined(self, texts: pa.ListArray) -> list[bytes]:
        """The ids of texts that are given as lists of pieces."""
        if not len(texts):
            return []
        pieces = texts.values.dictionary_encode()
        ids = pa.array(self._ids(pieces.dictionary.to_pylist()), pa.large_binary()).take(pieces.indices)
        edges = np.frombuffer(ids.buffers()[1], np.int64)[texts.offsets.to_numpy()].tolist()
        data = memoryview(ids.buffers()[2] or b"")
        return [bytes(data[start:end]) for start, end in zip(edges, edges[1:], strict=False)]

    def _ids(self, pieces: list[str]) -> list[bytes]:
        # marks behind a letter or digit are encoded by themselves
        stems = [stem if (stem := p.rstrip(_MARKS))[-1:] in _BEFORE_MARKS else p for p in pieces]
        marks = ["\x00" + p[len(stem):] if len(stem) < len(p) else None for p, stem in zip(pieces, stems, strict=True)]
        self._learn({*stems, *marks} - {None})
        known = self.known
        return [known[stem] if mark is None else known[stem] + known[mark] for stem, mark in zip(stems, marks, strict=True)]

    def _learn(self, parts: set[str]) -> None:
        if len(self.known) > self.keep:
            self.known, self.earlier = {}, self.known
        parts -= self.known.keys()
        again = parts & self.earlier.keys()
        self.known.update((p, self.earlier[p]) for p in again)
        parts -= again
        words = [p for p in parts if p and p[0] != "\x00" and not p[-1].isspace()]
        alone = [p for p in parts if not p or p[0] == "\x00" or p[-1].isspace()]
        # One call for a row of words costs less than one for each: every word begins with its space.
        rows = [words[i:i + ROW_WORDS] for i in range(0, len(words), ROW_WORDS)]
        for row, ids in zip(rows, self._ask([" " + " ".join(row) for row in rows]), strict=True):
            starts = np.flatnonzero(self.begins_with_space[ids])
            if len(starts) != len(row):
                alone += row
                continue
            data, edges = ids.tobytes(), [*(starts * self.kind.itemsize).tolist(), ids.nbytes]
            self.known.update((word, data[start:end]) for word, start, end in zip(row, edges, edges[1:], strict=False))
        found = self._ask([p[1:] if p[:1] == "\x00" else " " + p for p in alone])
        self.known.update((p, ids.tobytes()) for p, ids in zip(alone, found, strict=True))

    def _ask(self, texts: list[str]) -> Iterator[np.ndarray]:
        return (np.array(e.ids, self.kind) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))


_ENCODERS: dict[str, WordEncoder] = {}


def _encoder(data: str, id_bytes: int) -> WordEncoder:
    """This worker's encoder: it serves all tasks that use the same tokenizer."""
    key = hashlib.sha256(data.encode()).hexdigest()
    if key not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        _ENCODERS[key] = WordEncoder(data, id_bytes)
    return _ENCODERS[key]


def _train_dictionary(docs: DataFrame, tokenizer, id_bytes: int) -> bytes:
    def run(batches):
        for batch in batches:
            ids = _encoder(tokenizer.value, id_bytes).encode(batch.column(0))
            yield pa.RecordBatch.from_arrays([pa.array([*ids], pa.binary())], names=["ids"])

    short = docs.where(F.octet_length("text").between(1, SAMPLE_TEXT_BYTES))
    sample = short.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS).select("text")
    samples = [bytes(r["ids"]) for r in sample.mapInArrow(run, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples: documents are compressed without one
        return b""


def _compressed(tokenizer, end_id: int, id_bytes: int, dictionary: bytes, dict_hash: str):
    end = np.array([end_id], f"<u{id_bytes}").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        encoder, part, block = _encoder(tokenizer.value, id_bytes), TaskContext.get().partitionId(), 0
        docs, counts, offsets, data = [], [], [0], []

        def row():
            values = [part, block, docs[0], docs[-1], dict_hash, docs, counts, offsets, b"".join(data)]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, kinds, strict=True)], names=names)
        many = pa.list_(pa.int64())
        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.string(), many, many, many, pa.binary()]
        names = [x.split()[0] for x in _BLOCKS.split(", ")]
        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1)), strict=True):
                ids += end
                docs.append(doc)
                counts.append(len(ids) // id_bytes)
                data.append(pack.compress(ids))
                offsets.append(offsets[-1] + len(data[-1]))
                if offsets[-1] >= BLOCK_BYTES:
                    yield row()
                    block += 1
                    docs, counts, offsets, data = [], [], [0], []
        if docs:
            yield row()
    return run


def write_token_files(docs: DataFrame, tokenizer_json: str, folder: str, end_id: int = 0) -> None:
    """Encode every whole text, add ``end_id``, and write the token folder in doc_id order.

    ``tokenizer_json`` is the text of a byte-level tokenizer's file. Null and empty texts
    hold the end id alone. Rows that repeat a doc_id are written one after the other, those
    without one come first. Only doc_id and text are read; an empty table gives no blocks."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ids = max(Tokenizer.from_str(tokenizer_json).get_vocab_size() - 1, end_id)
    id_bytes = 2 if ids < 1 << 16 else 4
    sent = spark.sparkContext.broadcast(tokenizer_json)
    dictionary = _train_dictionary(docs, sent, id_bytes)
    dict_hash = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(dict_hash, bytearray(dictionary), id_bytes)], "dict_hash string, data binary, id_bytes int").coalesce(
        1).write.parquet(f"{folder}/dictionary")
    (docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_compressed(sent, end_id, id_bytes, dictionary, dict_hash), _BLOCKS)
     .write.option("compression", "none").parquet(f"{folder}/blocks"))


def _documents(batch: pa.RecordBatch, dictionaries: dict[str, tuple[bytes, int]]) -> Iterator[tuple[int, int, np.ndarray]]:
    """(row in the batch, place in its block, ids) of every document."""
    for at, row in enumerate(batch.to_pylist()):
        dictionary, id_bytes = dictionaries[row["dict_hash"]]
        unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        for i, (begin, end) in enumerate(zip(row["offsets"], row["offsets"][1:], strict=False)):
            yield at, i, np.frombuffer(unpack.decompress(row["data"][begin:end]), f"<u{id_bytes}")


def _dictionaries(spark: SparkSession, folder: str) -> dict[str, tuple[bytes, int]]:
    return {r["dict_hash"]: (bytes(r["data"]), r["id_bytes"]) for r in spark.read.parquet(f"{folder}/dictionary").collect()}


def read_token_ids(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """doc_id and ids of all documents, or of a few: then only blocks that can hold them are read."""
    dictionaries, wanted = _dictionaries(spark, folder), None if doc_ids is None else {*doc_ids}
    blocks = spark.read.schema(_BLOCKS).parquet(f"{folder}/blocks")
    if wanted:
        blocks = blocks.where(F.exists(F.array(*map(F.lit, sorted(wanted))), lambda i: F.col("first_id").isNull() | i.between(
            F.col("first_id"), F.col("last_id")))).where(F.col("last_id") >= min(wanted))

    def run(batches):
        for batch in batches:
            names = batch.column("doc_ids").to_pylist()
            for at, i, ids in _documents(batch, dictionaries):
                if wanted is None or names[at][i] in wanted:
                    yield pa.RecordBatch.from_arrays([pa.array([names[at][i]], pa.int64()), pa.array([ids.astype(np.int64)],
                                                                                                    pa.list_(pa.int64()))], names=["doc_id", "ids"])
    return blocks.mapInArrow(run, "doc_id long, ids array<long>")


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32 (of the ids as
    little-endian unsigned 32-bit integers), from reading every document back."""
    dictionaries = _dictionaries(spark, folder)
    blocks = spark.read.schema(_BLOCKS).parquet(f"{folder}/blocks")
    sizes = blocks.select("part", "block", F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    # Sums per part come first, so what is added up over the whole folder is one row per file.
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect()
    before, total = [], 0
    for row in parts:
        before.append((row["part"], total))
        total += row["n"]
    inside = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sizes.withColumn("inside", F.coalesce(F.sum("n").over(inside), F.lit(0)))
              .join(spark.createDataFrame(before, "part int, before long"), "part")
              .select("part", "block", (F.col("before") + F.col("inside")).alias("block_start")))

    def run(batches):
        for batch in batches:
            head = {k: batch.column(k).to_pylist() for k in ("part", "block", "doc_ids")}
            rows, start = [], {}
            for at, i, ids in _documents(batch, dictionaries):
                rows.append((head["part"][at], head["block"][at], head["doc_ids"][at][i], start.get(at, 0), len(ids),
                             zlib.crc32(ids.astype("<u4").tobytes())))
                start[at] = start.get(at, 0) + len(ids)
            kinds = [pa.int32(), pa.int32(), *[pa.int64()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)],
                                             names=["part", "block", "doc_id", "inside", "n_tokens", "ids_crc32"])
    return (blocks.mapInArrow(run, "part int, block int, doc_id long, inside long, n_tokens long, ids_crc32 long")
            .join(starts, ["part", "block"])
            .select("doc_id", (F.col("block_start") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"))
