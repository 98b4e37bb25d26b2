"""Cross-tokenizer alignment: which tokens of two tokenizers cover the same bytes.

Wherever tokens of both end at the same byte, a group of linked tokens closes.
Long documents are cut into plain byte ranges. Each range is a fragment: an open
start, closed words in the middle, and an open end. Joining neighbours closes
what stood open between them, and as joining is associative, the fragments of a
document are composed as a tree by Spark's tasks. Only whole words go to the
tokenizers, each distinct one once for a batch of documents.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.common import land, read_corpus
from rivulet.llm.words import follows_letter, split_words, string_parts, take_lists, word_starts
from rivulet.session import ship_package

#: Bytes of a fragment; longer documents have several.
FRAGMENT = 1 << 18
#: Neighbouring fragments that one step joins.
FAN_IN = 64
#: Bytes of whole documents whose distinct words are encoded together.
BLOCK = 1 << 23
#: Words encoded at once, and words of documents looked at together.
_ENCODE_WORDS, _DOCUMENT_WORDS = 1 << 15, 1 << 18
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


# --- tokenizers ----------------------------------------------------------------

@dataclass
class Tokens:
    """A tokenizer that starts anew at every word: the bytes of each id, and how to encode a text."""

    pieces: list[bytes]
    run: Callable[[str], list[int]]

    def __post_init__(self) -> None:
        self.lengths = np.array([len(p) for p in self.pieces])
        self.at = np.append(0, np.cumsum(self.lengths))
        self.bytes = np.frombuffer(b"".join(self.pieces), np.uint8)

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words, the byte where each ends, and the words whose tokens
        have other bytes than they have (these get no tokens)."""
        at, data = string_parts(words)
        # A word that ends in white space must be the last one of a text.
        last = np.flatnonzero(~follows_letter(data, at[1:])) + 1
        cuts = np.unique(np.concatenate([last, np.arange(0, len(words), _ENCODE_WORDS), [len(words)]]))
        ids, ends, bad = [np.empty(0, np.int64)], [np.empty(0, np.int64)], np.zeros(len(words), bool)
        todo = list(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True))[::-1]
        while todo:
            first, after = todo.pop()
            raw = data[at[first] : at[after]]
            found = np.array(self.run(raw.tobytes().decode()), np.int64)
            if np.array_equal(take_lists(self.bytes, self.at, found)[0], raw):
                ids.append(found)
                ends.append(at[first] + np.cumsum(self.lengths[found]))
            elif after == first + 1:
                bad[first] = True
            else:
                middle = (first + after) // 2
                todo += [(middle, after), (first, middle)]
        return np.concatenate(ids), np.concatenate(ends), bad


@functools.cache
def byte_tokens(path: str) -> Tokens:
    """Byte-level tokens from a file of ranks."""
    import tiktoken

    with open(path, "rb") as f:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, f)}
    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece
    return Tokens(pieces, tiktoken.Encoding("bytes", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary)


@functools.cache
def sentence_pieces(path: str) -> Tokens:
    """Pieces with byte fallback, whose model puts a space before each text."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
              for i in range(model.vocab_size())]
    return Tokens(pieces, lambda text: model.encode(text[1:]))


# --- alignment of distinct words -------------------------------------------------

def _numbers(last: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``0,`` to ``size - 1,`` and then the same with ``last`` for the comma, as lists of bytes."""
    shown = [b"%d%s" % (i, end) for end in (b",", last) for i in range(size)]
    return np.frombuffer(b"".join(shown), np.uint8), np.append(0, np.cumsum([len(s) for s in shown]))


@functools.cache
def _written(size_a: int, size_b: int) -> tuple[np.ndarray, np.ndarray]:
    (a, at_a), (b, at_b) = _numbers(b"|", size_a), _numbers(b";", size_b)
    return np.concatenate([a, b]), np.append(at_a[:-1], at_b + len(a))


class Words:
    """The groups and links within each of a list of distinct words."""

    def __init__(self, words: pa.Array, a: Tokens, b: Tokens) -> None:
        at, _ = string_parts(words)
        ids_a, ends_a, bad_a = a.encode(words)
        ids_b, ends_b, bad_b = b.encode(words)
        self.bad = bad_a | bad_b
        ends = np.intersect1d(ends_a, ends_b, assume_unique=True)
        # Tokens of a word that only one side could encode reach no common end.
        kept_a, kept_b = (~self.bad[np.searchsorted(at, e) - 1] for e in (ends_a, ends_b))
        ids_a, ends_a, ids_b, ends_b = ids_a[kept_a], ends_a[kept_a], ids_b[kept_b], ends_b[kept_b]
        group_a, group_b = np.searchsorted(ends, ends_a), np.searchsorted(ends, ends_b)
        in_a, in_b = (np.bincount(g, minlength=len(ends)) for g in (group_a, group_b))
        word = np.searchsorted(at, ends) - 1
        per_word = lambda values: np.bincount(word, values, len(words)).astype(np.int64)
        self.counts = np.stack([per_word(in_a), per_word(in_b), per_word(np.ones(len(ends))), per_word(in_a * in_b)])
        self.text = self._text(ids_a, ids_b, group_a, group_b, in_a, in_b, len(a.pieces), len(b.pieces), word, len(words))

        # Each distinct pair of a group once, with how often it is linked.
        (group_a, ids_a, times_a), (group_b, ids_b, times_b) = self._distinct(group_a, ids_a), self._distinct(group_b, ids_b)
        first_b = np.searchsorted(group_b, np.arange(len(ends) + 1))
        other, ends_of = take_lists(np.arange(len(ids_b)), first_b, group_a)
        own = np.repeat(np.arange(len(ids_a)), np.diff(ends_of))
        self.pairs, self.slots = np.unique(ids_a[own] << 32 | ids_b[other], return_inverse=True)
        self.times = times_a[own] * times_b[other]
        self.pairs_at = np.searchsorted(word[group_a[own]], np.arange(len(words) + 1))

    @staticmethod
    def _distinct(groups: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, times = np.unique(groups << 32 | ids, return_counts=True)
        return keys >> 32, keys & 0xFFFFFFFF, times

    @staticmethod
    def _text(ids_a, ids_b, group_a, group_b, in_a, in_b, size_a, size_b, word, words) -> list[bytes]:
        """Each word's groups as ``a1,a2|b1;``, put together by column."""
        to_a = np.arange(len(ids_a)) + (np.cumsum(in_b) - in_b)[group_a]
        to_b = np.arange(len(ids_b)) + np.cumsum(in_a)[group_b]
        ends_group = lambda groups: np.append(groups[1:] != groups[:-1], True)[: len(groups)]
        entries = np.empty(len(ids_a) + len(ids_b), np.int64)
        entries[to_a] = ids_a + size_a * ends_group(group_a)
        entries[to_b] = 2 * size_a + ids_b + size_b * ends_group(group_b)
        in_word = np.append(0, np.cumsum(np.bincount(word, in_a + in_b, words).astype(np.int64)))
        shown, shown_at = _written(size_a, size_b)
        cuts = np.append(0, np.cumsum(np.diff(shown_at)[entries]))[in_word]
        out = []
        for first in range(0, words, _ENCODE_WORDS):
            after = min(words, first + _ENCODE_WORDS)
            data = take_lists(shown, shown_at, entries[in_word[first] : in_word[after]])[0].tobytes()
            at = (cuts[first : after + 1] - cuts[first]).tolist()
            out += [data[x:y] for x, y in zip(at[:-1], at[1:], strict=True)]
        return out


# --- documents -------------------------------------------------------------------

_ROWS = ("block bigint, row bigint, doc_id {kind}, part bigint, good boolean, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
         "groups binary, slots binary, times binary, pairs binary, docs binary")


def _packed(values: np.ndarray) -> bytes:
    return values.astype(np.min_scalar_type(int(values.max(initial=0)))).tobytes()


def _unpacked(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // size}" if size else "u1").astype(np.int64)


def _align_texts(texts: pa.Array, a: Tokens, b: Tokens, digest: bool) -> tuple[list[tuple], tuple[bytes, bytes]]:
    """For each text: whether it has tokens, its counts, its groups (or their
    digest) and its linked pairs as slots of the block's; and the block's pairs
    with the number of texts that hold each."""
    first, used = split_words(texts)
    words, index = Words(used.dictionary, a, b), used.indices.to_numpy()
    docs, rows, low = np.zeros(len(words.pairs), np.int64), [], 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(first, first[low] + _DOCUMENT_WORDS, "right")) - 1)
        here = index[first[low] : first[high]]
        text_of = np.repeat(np.arange(high - low), np.diff(first[low : high + 1]))
        good = np.bincount(text_of, words.bad[here], high - low) == 0
        counts = np.stack([np.bincount(text_of, c[here], high - low) for c in words.counts]).astype(np.int64) * good
        seen, often = np.unique(text_of[good[text_of]] << 32 | here[good[text_of]], return_counts=True)
        entries, ends = take_lists(np.arange(len(words.slots)), words.pairs_at, seen & 0xFFFFFFFF)
        owner = np.repeat(np.arange(len(seen)), np.diff(ends))
        keys = (seen >> 32)[owner] << 32 | words.slots[entries]
        order = np.argsort(keys)
        keys, times = keys[order], (words.times[entries] * often[owner])[order]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        keys, times = keys[starts], np.add.reduceat(times, starts) if len(starts) else times
        slots = keys & 0xFFFFFFFF
        docs += np.bincount(slots, minlength=len(docs))
        own = np.searchsorted(keys >> 32, np.arange(high - low + 1))
        for i, (n, ok) in enumerate(zip(counts.T.tolist(), good.tolist(), strict=True)):
            groups = b"".join(map(words.text.__getitem__, index[first[low + i] : first[low + i + 1]].tolist())) if ok else b""
            if digest:
                groups = hashlib.sha256(groups[:-1]).hexdigest().encode() if groups else b""
            mine = slice(own[i], own[i + 1])
            rows.append((ok, *n, groups, np.diff(slots[mine], prepend=0).astype("<u4").tobytes(), _packed(times[mine])))
        low = high
    return rows, (words.pairs.tobytes(), _packed(docs))


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of at most about ``BLOCK`` bytes of text."""
    at, _ = string_parts(batch.column(3))
    first = 0
    while first < batch.num_rows:
        after = max(first + 1, int(np.searchsorted(at, at[first] + BLOCK, "right")) - 1)
        yield batch.slice(first, after - first)
        first = after


def _align(batches: Iterator[pa.RecordBatch], tokens: tuple[str, str], whole: bool) -> Iterator[pa.RecordBatch]:
    """Rows of texts, and one row for each block with its pairs. A block is some
    whole documents, or one part of a long one."""
    a, b = byte_tokens(tokens[0]), sentence_pieces(tokens[1])
    block = (TaskContext.get().partitionId() << 32) + (0 if whole else 1 << 62)
    for batch in batches:
        for one in _blocks(batch) if whole else (batch.slice(i, 1) for i in range(batch.num_rows)):
            row, doc_id, part, text = one.columns
            rows, about = _align_texts(text, a, b, whole)
            kinds = [pa.bool_(), *[pa.int64()] * 4, *[pa.binary()] * 3]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            n, names = len(rows), ["block", "row", "doc_id", "part", "good", *COUNTS, "groups", "slots", "times", "pairs", "docs"]
            yield pa.RecordBatch.from_arrays([pa.array([block] * n), row, doc_id, part, *columns, pa.nulls(n, pa.binary()), pa.nulls(n, pa.binary())], names)
            yield pa.RecordBatch.from_arrays([pa.array([block]), row.slice(0, 1), pa.nulls(1, doc_id.type), pa.nulls(1, pa.int64()),
                                              *[pa.nulls(1, k) for k in kinds], *[pa.array([x], pa.binary()) for x in about]], names)
            block += 1


def _fragments(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Byte ranges of texts: what stands before the first word start, whole words, and the last, open word."""
    for batch in batches:
        for i in range(batch.num_rows):
            at, data = string_parts(batch.column(2).slice(i, 1))
            data, cuts = data[at[0] : at[1]], [0]
            while cuts[-1] < len(data):
                after = min(len(data), cuts[-1] + size)
                while after < len(data) and data[after] & 0xC0 == 0x80:
                    after += 1
                cuts.append(after)
            for node, (low, high) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                starts = word_starts(data[low:high])
                ends = [low, low + int(starts[0]), low + int(starts[-1]), high] if len(starts) else [low, high, high, high]
                texts = [data[x:y].tobytes().decode() for x, y in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns[:2], pa.array([node], pa.int64()), pa.array([len(starts) > 0]), *[pa.array([t]) for t in texts]],
                                                 ["row", "doc_id", "node", "cut", "prefix", "closed", "suffix"])


def _fragment(prefix: Column, cut: Column, suffix: Column, last: Column, seams: Column) -> Column:
    return F.struct(prefix.alias("prefix"), cut.alias("cut"), suffix.alias("suffix"), last.alias("last"), seams.alias("seams"))


def join_fragments(left: Column, right: Column) -> Column:
    """One fragment of two neighbours. ``seams`` has the text that stood open between two closed parts."""
    middle = F.concat(left["suffix"], right["prefix"])
    seam = F.array(F.struct((left["last"] * 2 + 1).alias("part"), middle.alias("text")))
    start = F.concat(left["prefix"], right["prefix"])
    return (F.when(left["cut"] & right["cut"], _fragment(left["prefix"], F.lit(True), right["suffix"], right["last"], F.concat(left["seams"], seam, right["seams"])))
            .when(left["cut"], _fragment(left["prefix"], F.lit(True), middle, left["last"], left["seams"]))
            .otherwise(_fragment(start, right["cut"], right["suffix"], right["last"], right["seams"])))


def closed_parts(long: DataFrame, size: int = FRAGMENT) -> DataFrame:
    """Texts (row, doc_id, text) as parts of whole words: ``row, doc_id, part, text``, in the order of ``part``."""
    kind = long.schema["doc_id"].dataType.simpleString()
    cut = land(long.mapInArrow(lambda batches: _fragments(batches, size), f"row bigint, doc_id {kind}, node bigint, cut boolean, prefix string, closed string, suffix string"), "fragments")
    none = F.array().cast("array<struct<part: bigint, text: string>>")
    tree = cut.select("row", "doc_id", "node", _fragment(F.col("prefix"), F.col("cut"), F.col("suffix"), F.col("node"), none).alias("f"))
    top = cut.agg(F.max("node")).first()[0] or 0
    while top:
        near = F.transform(F.sort_array(F.collect_list(F.struct("node", "f"))), lambda x: x["f"])
        tree = (tree.groupBy("row", F.floor(F.col("node") / FAN_IN).alias("node")).agg(F.first("doc_id").alias("doc_id"), near.alias("near"))
                .select("row", "doc_id", "node", F.reduce(F.slice("near", 2, FAN_IN), F.get("near", F.lit(0)), join_fragments).alias("f")))
        top //= FAN_IN
    ends = F.array(F.struct(F.lit(-1).cast("bigint").alias("part"), F.col("f.prefix").alias("text")),
                   F.struct((F.col("f.last") * 2 + 1).alias("part"), F.col("f.suffix").alias("text")))
    seams = tree.select("row", "doc_id", F.inline(F.concat(ends, F.col("f.seams"))))
    return cut.select("row", "doc_id", F.col("node") * 2, F.col("closed")).union(seams).toDF("row", "doc_id", "part", "text").where("text <> ''")


def _pair_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, row, pairs, docs in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            pairs = np.frombuffer(pairs, np.int64)
            columns = [np.full(len(pairs), block), np.arange(len(pairs)), pairs, _unpacked(docs, len(pairs))]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array([row] * len(pairs), pa.int64())], ["block", "slot", "pair", "docs", "row"])


def _score(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """Each text's counts, with the links of the most frequent partners and the summed document counts."""
    order = np.argsort(answers.column("slot").to_numpy())
    count, best = (answers.column(c).to_numpy(zero_copy_only=False)[order] for c in ("docs", "best"))
    sums = []
    for slots, times in zip(texts.column("slots").to_pylist(), texts.column("times").to_pylist(), strict=True):
        slots = np.cumsum(np.frombuffer(slots, "<u4").astype(np.int64))
        times = _unpacked(times, len(slots))
        sums.append((int(times[best[slots]].sum()), int((times * count[slots]).sum())) if len(count) else (0, 0))
    added = [pa.array([s[i] for s in sums], pa.int64()) for i in (0, 1)]
    return texts.select(["row", "doc_id", "part", *COUNTS]).append_column("n_best", added[0]).append_column("count_sum", added[1]).append_column("groups", texts.column("groups"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each row's groups, whose parts come in order."""
    now, digest, held = None, None, b""

    def done() -> pa.RecordBatch:
        digest.update(held[:-1])
        return pa.RecordBatch.from_arrays([pa.array([now], pa.int64()), pa.array([digest.hexdigest()])], ["row", "groups_sha256"])

    for batch in batches:
        for row, groups in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if row != now:
                if digest:
                    yield done()
                now, digest, held = row, hashlib.sha256(), b""
            digest.update(held)
            held = groups
    if digest:
        yield done()


def align(docs: DataFrame, tokens_a: str, tokens_b: str, fragment: int = FRAGMENT) -> DataFrame:
    """Counts of tokens, groups and links of every document (doc_id, text).

    ``tokens_a`` is a file of byte-level ranks, ``tokens_b`` a piece model; every
    machine has both. A document is its text after a space. One row for each:
    ``doc_id, n_a, n_b, n_groups, n_links``; ``n_best``, the links whose pair of
    ids no other pair with the same first id exceeds in the number of documents
    that hold it; ``count_sum``, these numbers summed over all links; and
    ``groups_sha256``, the digest of the groups written as ``a1,a2|b1;a3|b2``.
    Texts that are null or empty, or that a tokenizer does not give back byte for
    byte, have no tokens: zeros and an empty digest. Every row is a document of
    its own, whatever its id.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    text = F.col("text").cast("string")
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.when(F.length(text) > 0, F.concat(F.lit(" "), text)).otherwise("").alias("text"))
    is_long = F.octet_length("text") > fragment
    parts = closed_parts(texts.where(is_long), fragment).repartition("row", "part")
    schema, tokens = _ROWS.format(kind=kind), (tokens_a, tokens_b)
    whole = texts.where(~is_long).select(F.lit(None).cast("bigint").alias("row"), "doc_id", F.lit(None).cast("bigint").alias("part"), "text")
    aligned = land(whole.mapInArrow(lambda b: _align(b, tokens, True), schema).union(parts.mapInArrow(lambda b: _align(b, tokens, False), schema)), "aligned")
    found = aligned.where("good is not null")
    # A long document without tokens in one part has none at all.
    bad = found.where("not good and row is not null").select("row").distinct()
    def usable(rows: DataFrame) -> DataFrame:
        # Only long documents have a row number; the others stay where they are.
        return rows.where("row is null").union(rows.where("row is not null").join(bad, "row", "left_anti").select(rows.columns))

    found, blocks = usable(found), usable(aligned.where("pairs is not null"))

    pairs = blocks.select("block", "row", "pairs", "docs").mapInArrow(_pair_rows, "block bigint, slot bigint, pair bigint, docs bigint, row bigint")
    once = pairs.where("row is not null").select("row", "pair").distinct().select("pair", F.lit(1).cast("bigint").alias("docs"))
    counts = pairs.where("row is null").select("pair", "docs").union(once).groupBy("pair").agg(F.sum("docs").alias("docs"))
    partners = Window.partitionBy(F.shiftright("pair", 32))
    counts = counts.select("pair", "docs", (F.col("docs") == F.max("docs").over(partners)).alias("best"))
    answers = pairs.select("block", "slot", "pair").join(counts, "pair").select("block", "slot", "docs", "best")
    scored = (found.groupBy("block").cogroup(answers.groupBy("block"))
              .applyInArrow(_score, f"row bigint, doc_id {kind}, part bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups binary"))
    scored = land(scored, "alignment")

    numbers = [*COUNTS, "n_best", "count_sum"]
    digests = (scored.where("row is not null").select("row", "part", "groups").repartition("row").sortWithinPartitions("row", "part")
               .select("row", "groups").mapInArrow(_digests, "row bigint, groups_sha256 string"))
    long = (scored.where("row is not null").groupBy("row").agg(F.first("doc_id").alias("doc_id"), *[F.sum(c).alias(c) for c in numbers])
            .join(digests, "row").select("doc_id", *numbers, "groups_sha256"))
    empty = aligned.where("good is not null").join(bad, "row").select("row", "doc_id").distinct().select("doc_id", *[F.lit(0).cast("bigint").alias(c) for c in numbers], F.lit("").alias("groups_sha256"))
    return scored.where("row is null").select("doc_id", *numbers, F.col("groups").cast("string").alias("groups_sha256")).union(long).union(empty)


def align_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of a byte-level and a piece tokenizer over all documents."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align(read_corpus(spark, data_dir, "documents").select("doc_id", "text"),
                 os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"))
