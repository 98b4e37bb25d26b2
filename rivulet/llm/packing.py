"""Packing: token sequences of one length for training, with hardly any padding.

Every task keeps a fixed number of sequences open. A document goes into the one
that it fills best; when it fits into none, the fullest is closed and a new one
is opened. What is still open at the end of the tasks is merged: these documents
are cut to fill whole sequences. Memory depends on neither the number of
documents nor their order.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import land, read_corpus
from rivulet.llm.words import split_words, take_lists, word_tokenizer
from rivulet.session import ship_package

LENGTH = 2048
OPEN_SEQUENCES = 64
END_OF_TEXT = 1
#: Tokens of open sequences that one task merges.
MERGE_TOKENS = 1 << 22
_WRITE_BYTES = 1 << 25

#: A piece of a document: its id, tokens before it, ids as bytes, tokens of the document.
Piece = tuple[object, int, bytes, int]


class _Pieces:
    """Finished sequences on their way out, as Arrow batches of one row for each piece."""

    def __init__(self, kind: pa.DataType, first: int) -> None:
        self.kind, self.next, self.rows, self.size = kind, first, [], 0

    def add(self, sequence: list[Piece], still_open: bool = False) -> None:
        offset = 0
        for doc, start, ids, total in sequence:
            self.rows.append((doc, start, ids, total, self.next, offset, still_open))
            offset += len(ids) // 4
        self.size += offset * 4
        self.next += 1

    def batches(self, least: int = 0) -> Iterator[pa.RecordBatch]:
        if self.rows and self.size >= least:
            kinds = [self.kind, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
            columns = [pa.array(c, k) for c, k in zip(zip(*self.rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset", "still_open"])
            self.rows, self.size = [], 0


def _encode(texts: pa.Array, path: str, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts with ``end`` after each, and the offsets of each text's ids."""
    first, words = split_words(texts)
    ids, word_at = word_tokenizer(path).encode(words.dictionary.to_pylist())
    ids, word_at = take_lists(ids, word_at, words.indices.to_numpy())
    ends = word_at[first]
    return np.insert(ids, ends[1:], end), ends + np.arange(len(ends))


def _place(batches: Iterator[pa.RecordBatch], path: str, length: int, most_open: int, end: int) -> Iterator[pa.RecordBatch]:
    room: list[tuple[int, int]] = []  # free tokens and number of each open sequence, fullest first
    held: dict[int, list[Piece]] = {}
    out, opened = None, 0
    for batch in batches:
        out = out or _Pieces(batch.schema.field(0).type, TaskContext.get().partitionId() << 32)
        ids, at = _encode(batch.column(1).fill_null(""), path, end)
        data = memoryview(ids.astype("<u4").tobytes())
        for doc, first, last in zip(batch.column(0).to_pylist(), at[:-1].tolist(), at[1:].tolist(), strict=True):
            total = last - first
            rest = total % length
            for start in range(0, total - rest, length):
                out.add([(doc, start, bytes(data[4 * (first + start) : 4 * (first + start + length)]), total)])
                yield from out.batches(_WRITE_BYTES)
            if not rest:
                continue
            best = bisect_left(room, (rest, -1))
            if best < len(room):
                free, number = room.pop(best)
            else:
                if len(room) == most_open:
                    out.add(held.pop(room.pop(0)[1]))
                free, number = length, opened
                held[number], opened = [], opened + 1
            held[number].append((doc, total - rest, bytes(data[4 * (last - rest) : 4 * last]), total))
            if free > rest:
                insort(room, (free - rest, number))
            else:
                out.add(held.pop(number))
        yield from out.batches(_WRITE_BYTES)
    if out:
        for sequence in held.values():
            out.add(sequence, still_open=True)
        yield from out.batches()


def _cut(pieces: list[Piece], sizes: list[int]) -> Iterator[list[Piece]]:
    """``pieces`` dealt out to sequences of the given sizes, cut where one is full."""
    todo = pieces[::-1]
    for size in sizes:
        sequence, free = [], 4 * size
        while free:
            doc, start, ids, total = todo.pop()
            sequence.append((doc, start, ids[:free], total))
            if len(ids) > free:
                todo.append((doc, start + free // 4, ids[free:], total))
            free -= min(free, len(ids))
        yield sequence


def _merge(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    pieces: list[Piece] = []
    for batch in batches:
        kind = batch.schema.field(0).type
        pieces += zip(*(c.to_pylist() for c in batch.columns[:4]), strict=True)
    if pieces:
        total = sum(len(p[2]) for p in pieces) // 4
        rest = total % length
        out = _Pieces(kind, 1 << 62 | TaskContext.get().partitionId() << 32)
        for sequence in _cut(pieces, [length] * (total // length) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]):
            out.add(sequence)
            yield from out.batches(_WRITE_BYTES)
        yield from out.batches()


def pack(docs: DataFrame, tokenizer: str, length: int = LENGTH, open_sequences: int = OPEN_SEQUENCES,
         end: int = END_OF_TEXT) -> DataFrame:
    """Pieces of documents, each with its place in a sequence of at most ``length`` tokens.

    ``docs`` has doc_id and text; ``tokenizer`` is the path of a tokenizer file
    that every machine has. One row for each piece: ``doc_id``, ``start`` (tokens
    of the document before it), ``ids`` (binary, unsigned 32-bit little-endian),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (tokens before it in the
    sequence). Every document ends with the token ``end``, which is all that a
    null or empty text has; every row counts as a document of its own, whatever
    its id. Sequences shorter than ``length`` get padding from the reader, but
    for those of the last few tokens, whose length is a power of two.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint, still_open boolean"
    placed = land(docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        lambda batches: _place(batches, tokenizer, length, open_sequences, end), schema), "packed")
    still_open = placed.where("still_open")
    tokens = still_open.agg(F.sum("doc_tokens")).first()[0] or 0
    merged = (still_open.repartition(max(1, -(-tokens // MERGE_TOKENS)), "sequence_id").sortWithinPartitions("sequence_id", "offset")
              .mapInArrow(lambda batches: _merge(batches, length), schema))
    return placed.where("not still_open").union(merged).drop("still_open")


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack(read_corpus(spark, data_dir, "documents"), path)
    return packed.select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("length"), F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
