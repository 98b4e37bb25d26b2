"""Removing long byte strings that occur more than once in a corpus.

A byte is repeated if it lies in a string of ``LENGTH`` bytes that also starts
at another place, in the same text or in another one. As in difference-cover
suffix sorting, a sample of the suffixes is named first, and the others are
compared with the help of those names:

1. Sample. Of the names of ``NAMED`` bytes within a string of ``LENGTH`` bytes,
   the smallest is the string's sample. Equal strings have equal samples.
2. Bring equal samples together. A text with a sample that no other place has
   keeps the bytes around it.
3. Neighbouring strings mostly have the same sample, so they travel as one run of
   text to the other runs with that sample. Strings with a sample that very many
   texts have travel one by one, under their own names.
4. Compare the strings that came together. Each run answers with its first and
   last repeated string, which cover all bytes between them.

Texts that are equal as a whole are repeated from end to end, and one of them
stands for all in these steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import land, read_corpus, shared_rows, with_possible
from rivulet.session import ship_package

LENGTH, NAMED = 200, 80
#: Texts that may have a sample in common before its strings travel one by one.
MOST_TEXTS = 1 << 13
_SLICE = 1 << 20
_FACTORS = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


@lru_cache(maxsize=4)
def _powers(factor: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor and of its inverse, modulo 2**64."""
    each = [np.full(_SLICE + LENGTH, f, np.uint64) for f in (factor, pow(factor, -1, 1 << 64))]
    for powers in each:
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
    return each[0], each[1]


def names(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit name for the ``length`` bytes from each position on."""
    if len(data) < length:
        return np.empty(0, np.uint64)
    out = np.zeros(len(data) - length + 1, np.uint64)
    for factor in _FACTORS:
        up, down = _powers(factor)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * up[: len(data)], out=sums[1:])
        value = (sums[length:] - sums[:-length]) * down[: len(out)]
        out = (out ^ value ^ value >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return out ^ out >> np.uint64(32)


def _slide(values: np.ndarray, width: int, pick: np.ufunc, fill: int) -> np.ndarray:
    """The smallest or largest of each ``width`` neighbours."""
    blocks = np.full(-(-len(values) // width) * width, fill, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    before = pick.accumulate(blocks, axis=1).ravel()
    after = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(after[: len(values) - width + 1], before[width - 1 : len(values)])


def _slices(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """The text in slices that share enough bytes for every string to lie in one."""
    for start in range(0, max(1, len(text) - LENGTH + 1), _SLICE):
        yield start, np.frombuffer(text, np.uint8, min(_SLICE + LENGTH - 1, len(text) - start), start)


def samples(text: bytes) -> np.ndarray:
    """Names of the sampled positions; twice if the text has a name twice."""
    places, found = [], []
    width = LENGTH - NAMED + 1
    for start, data in _slices(text):
        if len(data) >= LENGTH:
            own = names(data, NAMED)
            least = _slide(own, width, np.minimum, 2**64 - 1)
            padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
            at = np.flatnonzero(_slide(padded, width, np.maximum, 0) == own)
            places.append(at + start)
            found.append(own[at])
    if not found:
        return np.empty(0, np.uint64)
    _, first = np.unique(np.concatenate(places), return_index=True)
    values, counts = np.unique(np.concatenate(found)[first], return_counts=True)
    return np.append(values, values[counts > 1])


def named_starts(text: bytes, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all strings whose sample is repeated, and their samples."""
    starts, found = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for start, data in _slices(text):
        if len(data) >= LENGTH:
            least = _slide(names(data, NAMED), LENGTH - NAMED + 1, np.minimum, 2**64 - 1)[:_SLICE]
            first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
            at = np.flatnonzero(np.repeat(np.isin(least[first], repeated), np.diff(np.append(first, len(least)))))
            starts.append(at + start)
            found.append(least[at])
    return np.concatenate(starts), np.concatenate(found)


def string_names(data: bytes) -> np.ndarray:
    """The names of all strings of ``LENGTH`` bytes in ``data``."""
    return np.concatenate([names(part, LENGTH)[:_SLICE] for _, part in _slices(data)])


def runs(starts: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of neighbouring strings with one sample begin and end in ``starts``.
    None has more than ``LENGTH`` strings, so any two of them touch."""
    new = np.append(True, (np.diff(starts) != 1) | (found[1:] != found[:-1]))[: len(starts)]
    place = np.arange(len(starts)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    first = np.flatnonzero(place % LENGTH == 0)
    return first, np.append(first[1:], len(starts))[: len(first)]


def _repeated_strings(rows: pa.Table) -> pa.RecordBatch:
    """For each row (name, of, start, data) with repeated strings, the bytes from the first to the last."""
    data = rows.column("data").combine_chunks()
    sizes = np.maximum(pc.fill_null(pc.binary_length(data), LENGTH).to_numpy() - LENGTH + 1, 1)
    single = data.is_null().to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(row)) - (ends - sizes)[row]
    found = np.repeat(rows.column("name").to_numpy().astype(np.uint64), sizes)
    if not single.all():
        lengths = np.where(single, 0, sizes + LENGTH - 1)
        found[~single[row]] = string_names(b"".join(data.drop_null().to_pylist()))[((np.cumsum(lengths) - lengths)[row] + place)[~single[row]]]
    _, name, counts = np.unique(found, return_inverse=True, return_counts=True)
    again = np.flatnonzero(counts[name] > 1)
    which, first = np.unique(row[again], return_index=True)
    last = np.append(first[1:], len(again))[: len(first)] - 1
    start = rows.column("start").to_numpy()[which]
    return pa.RecordBatch.from_arrays([
        pa.array(rows.column("of").to_numpy()[which]), pa.array((start + place[again[first]]).astype(np.int32)),
        pa.array((start + place[again[last]] + LENGTH).astype(np.int32))], ["of", "start", "end"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare rows sorted by name. Rows with the last name wait for the next batch;
    of strings that travel alone, one is enough to recognize the others."""
    held = None
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([*(held.to_batches() if held else []), batch])
        name = rows.column("name").to_numpy()
        alone = not rows.column("data")[-1].is_valid
        ready = len(rows) if alone else int(np.searchsorted(name, name[-1]))
        held = rows.slice(len(rows) - 1 if alone else ready)
        if ready:
            yield _repeated_strings(rows.slice(0, ready))
    if held:
        yield _repeated_strings(held)


def spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """The maximal runs of bytes that the ranges cover."""
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return list(zip(starts[np.append(0, gaps + 1)].tolist(), ends[np.append(gaps, len(ends) - 1)].tolist(), strict=True))


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What remains of every text, one row per row of ``docs``.

    Columns: the id, ``n_bytes``, ``spans`` (start and end byte of each removed
    run), ``text_sha256``, and ``kept``, the remaining bytes; ``kept`` is null
    where nothing was removed. All places of a repeated string are removed, the
    first too. A null text is an empty one. Rows are told apart even if their
    ids are equal or null, so repeated rows remove each other.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"))
    texts = texts.withColumn("of", F.xxhash64("text"))
    long_texts = texts.where(F.octet_length("text") >= LENGTH).select("of", "text")

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of, found, whole = [], [], []
            for text_of, text in zip(*(batch.column(i).to_pylist() for i in range(2)), strict=True):
                values = samples(text)
                distinct = len(np.unique(values))
                # What a text has twice counts as another text's, too.
                for other, part in enumerate((values[:distinct], values[distinct:])):
                    if len(part):
                        of.append(text_of ^ other)
                        found.append(part.astype(np.int64))
                        whole.append(not other)
            ends = np.append(0, np.cumsum([len(f) for f in found])).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.array(of, pa.int64()), pa.array(whole, pa.bool_()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*found, np.empty(0, np.int64)])))], ["of", "whole", "names"])

    sampled = land(long_texts.mapInArrow(sample, "of bigint, whole boolean, names array<bigint>"), "sampled-strings")
    copied = land(sampled.where("whole").groupBy("of").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1").select("of"), "copied-texts")
    shared = land(sampled.select(F.explode("names").alias("name"), "of").repartition("name").sortWithinPartitions("name", "of")
                  .mapInArrow(shared_rows, "name bigint, of bigint"), "shared-samples")
    often = shared.groupBy("name").agg(F.count(F.lit(1)).alias("texts")).where(F.col("texts") > MOST_TEXTS)
    near = land(shared.join(often, "name", "left").groupBy("of").agg(
        F.collect_list("name").alias("near"), F.collect_list(F.when(F.col("texts").isNotNull(), F.col("name"))).alias("often")), "texts-to-compare")

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for of, text, near, often in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                starts, found = named_starts(text, np.array(near, np.int64).astype(np.uint64))
                if often:
                    alone = np.isin(found, np.array(often, np.int64).astype(np.uint64))
                    own = string_names(text)[starts[alone]].astype(np.int64)
                    out += [(n, of, s, None) for n, s in zip(own.tolist(), starts[alone].tolist(), strict=True)]
                    starts, found = starts[~alone], found[~alone]
                first, end = runs(starts, found)
                out += [(n, of, a, text[a : b + LENGTH]) for n, a, b in zip(
                    found[first].astype(np.int64).tolist(), starts[first].tolist(), starts[end - 1].tolist(), strict=True)]
            columns = zip(*out, strict=True) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.binary()), strict=True)],
                                             ["name", "of", "start", "data"])

    chosen = (with_possible(long_texts, "of", near.select("of")).where("__possible").join(near, "of")
              .dropDuplicates(["of"]).select("of", "text", "near", "often"))
    sent = chosen.mapInArrow(send, "name bigint, of bigint, start int, data binary").repartition("name").sortWithinPartitions("name")
    marks = land(sent.mapInArrow(_compare, "of bigint, start int, end int").join(copied, "of", "left_anti")
                 .groupBy("of").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")), "repeated-strings")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, kept = [], []
            for size, copy, data, starts, ends in zip(*(batch.column(i).to_pylist() for i in range(1, 6)), strict=True):
                gone = [(0, size)] if copy else spans(np.array(starts), np.array(ends)) if starts else []
                edges = [0, *(x for s in gone for x in s), size]
                found.append([{"start": a, "end": b} for a, b in gone])
                kept.append(b"" if copy else b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)) if gone else None)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                batch.column(6), pa.array(kept, pa.binary())], ["id", "n_bytes", "spans", "text_sha256", "kept"])

    # Only texts that lose a part of their bytes travel; of the others, the size and the digest do.
    rows = with_possible(texts, "of", marks.select("of")).select(
        "id", "of", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("text_sha256"), F.when(F.col("__possible"), F.col("text")).alias("data"))
    return (rows.join(copied.withColumn("copy", F.lit(True)), "of", "left").join(marks, "of", "left")
            .select("id", "n_bytes", "copy", "data", "starts", "ends", "text_sha256")
            .mapInArrow(cut, f"id {kind}, n_bytes bigint, spans array<struct<start: int, end: int>>, text_sha256 string, kept binary")
            .withColumnRenamed("id", id_col))


def strip_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated strings of 200 bytes does to each document."""
    size = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return remove_repeated_bytes(read_corpus(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", size.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.coalesce(F.sha2("kept", 256), "text_sha256").alias("kept_sha256"))
