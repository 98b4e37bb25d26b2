"""Scoring texts by prediction by partial matching (PPM).

A trie of byte contexts, learned from the corpus, predicts every byte of a text
from the bytes before it. The longest known context is asked first; a byte that
never followed it costs an escape, and the next shorter context is asked
without the bytes that the longer one has ruled out (symbol exclusion). Each
text ends with a byte that no UTF-8 text contains, so the probabilities of all
texts add up to one.

The trie is learned once and does not change while texts are scored. What is
ruled out at a context then depends on the next longer one only, which lets
numpy score all bytes of many texts together.

The trie has every sequence of the corpus and grows with it, so it is kept in
parts. All longer contexts that end with the same three bytes are in one part;
sequences of up to three bytes are few and known to every task. Bytes are
scored where their part is, except those after the most frequent contexts.

A plain word model (counts plus one) is scored beside it for comparison.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rivulet.llm.common import land, read_corpus, text_bucket
from rivulet.session import ship_package

#: Bytes of the longest context.
ORDER = 6
#: Sequences of so many bytes and fewer are known to every task.
SHORT = 3
#: So many of the most frequent sequences are scored in each task, without their part.
OFTEN = 1 << 20
#: Parts of the trie for each shuffle partition.
PARTS = 8
#: Words with a larger share of all training words than this are looked up in
#: each task; there are at most 2**17 of them. All others are joined.
WORD_SHARE = 2.0**-17
#: Weight of an escape for each kind of byte that followed a context.
ESCAPE = 1.0
_END = b"\xff"
_AT_ONCE = 1 << 20
_MODEL = "word binary, gram bigint, n bigint, part int, parts int, grams binary, counts binary, often binary, scores binary"

#: Counts on their way to their part: ``n`` words, joined by spaces, or ``n`` byte sequences.
_COUNTED = "part int, n bigint, words binary, grams binary, counts binary"


def contexts(data: np.ndarray) -> np.ndarray:
    """For each byte from the ``ORDER``-th on, itself and the ``ORDER`` bytes
    before it as one number, the newest byte on top."""
    padded = np.append(data, np.zeros(8, np.uint8))
    words = np.ndarray(len(data) - ORDER, "<u8", padded, strides=(1,))
    return words & np.uint64((1 << 8 * (ORDER + 1)) - 1)


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Texts with their start and end marks, and where each one's marks begin."""
    data = np.frombuffer(b"".join(_END * ORDER + t + _END for t in texts), np.uint8)
    sizes = np.array([len(t) + ORDER + 1 for t in texts], np.int64)
    return data, np.cumsum(sizes) - sizes


def _groups(texts: list[bytes]) -> Iterator[list[bytes]]:
    """The texts in groups of about a megabyte."""
    group, held = [], 0
    for text in texts:
        group.append(text)
        held += len(text)
        if held >= _AT_ONCE:
            yield group
            group, held = [], 0
    if group:
        yield group


def _merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


class _Table:
    """A hash table from 64-bit numbers to their positions, read by numpy."""

    def __init__(self, keys: np.ndarray):
        self.bits = max(4, int(2 * len(keys)).bit_length())
        self.keys = np.full(1 << self.bits, np.iinfo(np.uint64).max, np.uint64)
        self.at = np.full(1 << self.bits, -1, np.int32)
        left, slot = np.arange(len(keys)), self._slot(keys)
        while len(left):
            free = self.at[slot] < 0
            slots, first = np.unique(slot[free], return_index=True)
            won = left[free][first]
            self.keys[slots], self.at[slots] = keys[won], won
            lost = self.at[slot] != left
            left, slot = left[lost], (slot[lost] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key, or -1."""
        slot = self._slot(keys)
        found = self.at[slot]
        wrong = np.flatnonzero((self.keys[slot] != keys) & (found >= 0))
        slot = slot[wrong]
        while len(wrong):
            slot = (slot + 1) & ((1 << self.bits) - 1)
            found[wrong] = self.at[slot]
            more = (self.keys[slot] != keys[wrong]) & (self.at[slot] >= 0)
            wrong, slot = wrong[more], slot[more]
        return found


def _packed(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, the highest byte of each first."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return pa.compress(planes, "zstd", asbytes=True)


def _unpacked(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * n, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view("<u8").ravel()


def _ranges(places: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of equal values."""
    starts = np.flatnonzero(np.diff(places, prepend=-1))
    return [*zip(starts.tolist(), np.append(starts[1:], len(places)).tolist(), strict=True)]


def _part(codes: np.ndarray, parts: int) -> np.ndarray:
    """The part of each byte: by the ``SHORT`` bytes before it."""
    ends = codes >> np.uint64(8 * (ORDER - SHORT)) & np.uint64((1 << 8 * SHORT) - 1)
    return ((ends * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(parts)).astype(np.int32)


def levels(keys: np.ndarray, counts: np.ndarray, lengths: range, longest: int = ORDER + 1) -> list[tuple[np.ndarray, np.ndarray]]:
    """Counts of the sequences of each of ``lengths`` bytes, from those of the ``longest``."""
    return [_merge([(keys >> np.uint64(8 * (longest - n)), counts)]) for n in lengths]


class Trie:
    """Byte contexts with counts, prepared for scoring.

    ``levels`` go on from those of ``shorter``. Level k has the sequences of
    k + 1 bytes (a context of k bytes and the byte that followed, on top) and
    their counts.
    """

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]], shorter: Trie | None = None):
        old = shorter.__dict__ if shorter else {}
        self.grams, self.contexts = [*old.get("grams", [])], [*old.get("contexts", [])]
        # log10 of: probability without exclusions, count
        self.first, self.count = [*old.get("first", [])], [*old.get("count", [])]
        # Per context, see below.
        self.escape, self.rest, self.again = [*old.get("escape", [])], [*old.get("rest", [])], [*old.get("again", [])]
        self.last = old.get("last")  # of the longest level: counts, and per context their sum and escape weight
        for k, (keys, counts) in enumerate(levels, len(self.grams)):
            context, of = np.unique(keys & np.uint64((1 << 8 * k) - 1), return_inverse=True)
            seen, kinds = np.bincount(of, counts), np.bincount(of) * ESCAPE
            self.grams.append(_Table(keys))
            self.contexts.append(_Table(context))
            self.count.append(np.log10(counts))
            self.first.append(np.log10(counts / (seen + kinds)[of]))
            self.escape.append(np.log10(kinds / (seen + kinds)))
            # After an escape from here, the shorter context lacks the bytes seen here.
            if self.last:
                before, before_seen, before_kinds = self.last
                parent = self.contexts[k - 1].find(context >> np.uint64(8))
                left = before_seen[parent] - np.bincount(of, before[self.grams[k - 1].find(keys >> np.uint64(8))])
                again = np.maximum(before_kinds[parent] - kinds, ESCAPE)
            else:
                left, again = np.zeros(len(context)), 256 - np.bincount(of).astype(float)
            self.rest.append(np.log10(np.maximum(left + again, 1e-9)))
            self.again.append(np.where(left > 0, np.log10(again / np.maximum(left + again, 1e-9)), 0.0))
            self.last = counts, seen, kinds

    def log10(self, codes: np.ndarray) -> np.ndarray:
        """log10 of the probability of each byte after its context."""
        out = np.zeros(len(codes))
        if not self.grams:
            return out - np.log10(256)
        at, escaped, longest = np.arange(len(codes)), np.full(len(codes), -1, np.int32), len(self.grams) - 1
        for k in range(longest, -1, -1):
            keys = codes >> np.uint64(8 * (ORDER - k))
            gram = self.grams[k].find(keys)
            hit = gram >= 0
            if k == longest:
                out[hit] = self.first[k][gram[hit]]
            else:
                here, from_ = gram[hit], escaped[hit]
                out[at[hit]] += np.where(from_ < 0, self.first[k][here], self.count[k][here] - self.rest[k + 1][from_])
            miss = ~hit
            codes, at, escaped = codes[miss], at[miss], escaped[miss]
            context = self.contexts[k].find(keys[miss] & np.uint64((1 << 8 * k) - 1))
            known = context >= 0
            cost = self.escape[k][context]
            if k < longest:
                cost = np.where(escaped < 0, cost, self.again[k + 1][escaped])
            out[at] += np.where(known, cost, 0.0)
            escaped = np.where(known, context, escaped)
            if not len(at):
                return out
        out[at] -= self.rest[0][escaped]
        return out


def _text_codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The code of every byte of the texts and of their ends, and the text it is in."""
    data, starts = _joined(texts)
    codes, keep = contexts(data), np.ones(len(data) - ORDER, bool)
    keep[(starts[1:, None] - np.arange(1, ORDER + 1)).ravel()] = False
    return codes[keep], np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])


def count_corpus(docs: DataFrame, text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Word counts (``word``, ``n``) and the trie.

    The trie's table has the counts of sequences of ``SHORT`` bytes (``gram``,
    ``n``) and a row for each part: ``n`` sequences of ``ORDER`` + 1 bytes,
    their counts, and the most frequent ones with their scores.
    ASCII letters count in lower case. Each text adds one end: the null word,
    and the mark after its last byte. A null text is an empty one.
    """
    spark = docs.sparkSession
    ship_package(spark)
    parts = PARTS * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[bytes | None] = Counter()
        grams: list[tuple[np.ndarray, np.ndarray]] = []

        def out() -> Iterator[pa.RecordBatch]:
            if words:
                names, counts = [w or b"" for w in words], np.fromiter(words.values(), np.int64, len(words))
                places = np.array([xxhash.xxh32_intdigest(w) % parts for w in names])
                order = np.argsort(places, kind="stable")
                ranges = _ranges(places[order])
                yield from _table({"part": places[order][[a for a, _ in ranges]], "n": [b - a for a, b in ranges],
                                   "words": [b" ".join([names[i] for i in order[a:b]]) for a, b in ranges],
                                   "counts": [_packed(counts[order[a:b]]) for a, b in ranges]}, counted_kinds).to_batches()
            if grams:
                keys, counts = _merge(grams)
                places = _part(keys, parts)
                order = np.argsort(places, kind="stable")
                keys, counts, ranges = keys[order], counts[order], _ranges(places[order])
                yield from _table({"part": places[order][[a for a, _ in ranges]], "n": [b - a for a, b in ranges],
                                   "grams": [_packed(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in ranges],
                                   "counts": [_packed(counts[a:b]) for a, b in ranges]}, counted_kinds).to_batches()
            words.clear()
            grams.clear()

        for batch in batches:
            texts = [(t or "").encode().lower() for t in batch.column(0).to_pylist()]
            for group in _groups(texts):
                for text in group:
                    words.update(text.split())
                words[None] += len(group)
                codes, _ = _text_codes(group)
                for i in range(0, len(codes), _AT_ONCE):
                    grams.append(np.unique(codes[i : i + _AT_ONCE], return_counts=True))
                if len(words) + sum(len(k) for k, _ in grams) > 2 * _AT_ONCE:
                    yield from out()
        yield from out()

    def merge(rows: pa.Table) -> pa.Table:
        words, held, size, merged = [], [], 0, 0
        for n, names, grams, counts in zip(*(rows[c] for c in ("n", "words", "grams", "counts")), strict=True):
            counts = _unpacked(counts.as_py(), n.as_py()).astype(np.int64)
            if names.is_valid:
                words.append(pa.table({"word": pa.array(names.as_py().split(b" "), pa.binary()), "n": counts}))
                continue
            held.append((np.cumsum(_unpacked(grams.as_py(), n.as_py()), dtype=np.uint64), counts))
            size += len(counts)
            if size > 2 * max(merged, _AT_ONCE):
                held = [_merge(held)]
                size = merged = len(held[0][0])
        out = []
        if words:
            total = pa.concat_tables(words).group_by("word").aggregate([("n", "sum")])
            # The end of a text was sent as a word without letters.
            name = pyarrow.compute.if_else(pyarrow.compute.equal(total["word"], b""), pa.scalar(None, pa.binary()), total["word"])
            out.append({"word": name, "n": total["n_sum"]})
        if held:
            keys, counts = _merge(held)
            (short, n), = levels(keys, counts, range(SHORT, SHORT + 1))
            out.append({"gram": short.astype(np.int64), "n": n})
            _, of = np.unique(keys & np.uint64((1 << 8 * ORDER) - 1), return_inverse=True)
            scores = np.log10(counts / (np.bincount(of, counts) + np.bincount(of) * ESCAPE)[of])
            often = np.argsort(-counts, kind="stable")[: max(1, OFTEN // parts)]
            out.append({"n": [len(keys)], "part": rows["part"][:1], "parts": [parts], "grams": [_packed(np.diff(keys, prepend=np.uint64(0)))],
                        "counts": [_packed(counts)], "often": [keys[often].tobytes()], "scores": [scores[often].tobytes()]})
        return pa.concat_tables([_table(columns, kinds) for columns in out])

    kinds, counted_kinds = (to_arrow_schema(StructType.fromDDL(s)) for s in (_MODEL, _COUNTED))
    rows = docs.select(F.col(text_col).cast("string")).mapInArrow(count, _COUNTED)
    model = land(rows.groupBy("part").applyInArrow(merge, _MODEL), "corpus-counts")
    return model.where("gram is null and part is null").select("word", "n"), model.where("gram is not null or part is not null").drop("word")


def _table(columns: dict, kinds: pa.Schema) -> pa.Table:
    """A table with these columns, and nulls in all others of ``kinds``."""
    size = len(next(iter(columns.values())))
    made = []
    for kind in kinds:
        values = columns.get(kind.name)
        if values is None:
            values = pa.nulls(size, kind.type)
        made.append(values.cast(kind.type) if isinstance(values, pa.Array | pa.ChunkedArray) else pa.array(values, kind.type))
    return pa.table(made, schema=kinds)


def short_trie(model: DataFrame) -> Trie:
    """The levels of the trie that every task knows."""
    found = model.where("part is null").groupBy("gram").agg(F.sum("n").alias("n")).orderBy("gram").toArrow()
    keys, counts = found["gram"].to_numpy().astype(np.uint64), found["n"].to_numpy()
    return Trie(levels(keys, counts, range(1, SHORT + 1), SHORT) if len(keys) else [])


def part_trie(n: int, grams: bytes, counts: bytes, shorter: Trie) -> Trie:
    """One part of the trie, on top of the levels that every task knows."""
    return Trie(levels(np.cumsum(_unpacked(grams, n), dtype=np.uint64), _unpacked(counts, n).astype(np.int64), range(SHORT + 1, ORDER + 2)), shorter)


def score_texts(docs: DataFrame, words: DataFrame, model: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` and ``score``.

    ``words`` and ``model`` are from ``count_corpus``. ``score`` is the trie's
    log10 probability of the text, ``base_score`` that of the word model. A
    null text is an empty one and has its end only. Rows with equal or null ids
    are scored one by one.
    """
    spark = docs.sparkSession
    ship_package(spark)
    n, v = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    often = {r.word and bytes(r.word): r.n for r in words.where((F.col("n") > n * WORD_SHARE) | F.col("word").isNull()).collect()}
    found = model.where("part is not null").select("parts", "often", "scores").toArrow()
    parts = found["parts"][0].as_py() if len(found) else 1
    known_grams = np.frombuffer(b"".join(found["often"].to_pylist()), np.uint64)
    known_scores = np.frombuffer(b"".join(found["scores"].to_pylist()), np.float64)
    near = spark.sparkContext.broadcast((known_grams, known_scores, {w: (float(np.log10(c + 1)), 1) for w, c in often.items()}))
    shorter = spark.sparkContext.broadcast(short_trie(model))
    kind = docs.schema[id_col].dataType.simpleString()
    text_schema = f"row bigint, id {kind}, n_tokens bigint, known bigint, base double, score double, rare array<bigint>"
    sent_schema = f"part int, {text_schema}, n bigint, codes binary, rows binary"
    text_kinds, sent_kinds = (to_arrow_schema(StructType.fromDDL(s)) for s in (text_schema, sent_schema))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, scores, often = near.value
        table = _Table(grams)
        row = TaskContext.get().partitionId() << 33
        end = often.get(None, (0.0, 0))
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def send() -> Iterator[pa.RecordBatch]:
            codes, rows = (np.concatenate(x) for x in zip(*held, strict=True))
            held.clear()
            if not len(codes):
                return
            places = _part(codes, parts)
            order = np.lexsort((codes, places))
            codes, rows, places = codes[order], rows[order], places[order]
            ranges, first = _ranges(places), int(rows.min())
            yield from _table({
                "part": places[[a for a, _ in ranges]], "row": np.full(len(ranges), first), "n": [b - a for a, b in ranges],
                "codes": [_packed(np.diff(codes[a:b], prepend=np.uint64(0))) for a, b in ranges],
                "rows": [_packed(rows[a:b] - first) for a, b in ranges]}, sent_kinds).to_batches()

        for batch in batches:
            texts = [(t or "").encode().lower() for t in batch.column(1).to_pylist()]
            sizes, known, base, rare, sums = [], [], [], [], []
            for text in texts:
                tokens = text.split()
                found = [often.get(t, t) for t in tokens]
                missing = np.array([xxhash.xxh64_intdigest(t, 42) for t in found if type(t) is bytes], np.uint64).astype(np.int64)
                sizes.append(len(tokens) + 1)
                known.append(len(tokens) - len(missing) + end[1])
                base.append(sum(f[0] for f in found if type(f) is tuple) + end[0])
                rare.append(missing)
            at = row
            for group in _groups(texts):
                codes, of = _text_codes(group)
                place = table.find(codes)
                hit = place >= 0
                sums.append(np.bincount(of[hit], scores[place[hit]], len(group)))
                held.append((codes[~hit], of[~hit] + at))
                at += len(group)
                if sum(len(c) for c, _ in held) > _AT_ONCE:
                    yield from send()
            yield from _table({
                "part": np.arange(row, row + len(texts)) % parts, "row": np.arange(row, row + len(texts)), "id": batch.column(0), "n_tokens": sizes, "known": known,
                "base": base, "score": np.concatenate([*sums, np.empty(0)]), "rare": rare}, sent_kinds).to_batches()
            row += len(texts)
        if held:
            yield from send()

    def score(trie: pa.Table, sent: pa.Table) -> pa.Table:
        asked = sent.filter(sent["codes"].is_valid())
        out = [sent.filter(sent["codes"].is_null()).select(text_kinds.names).cast(text_kinds)]
        if len(asked):
            own = shorter.value
            if len(trie):
                own = part_trie(*(trie[c][0].as_py() for c in ("n", "grams", "counts")), own)
            # What was sent is scored in groups of about two million bytes.
            groups = np.cumsum(asked["n"].to_numpy()) // (2 * _AT_ONCE)
            for start, end in _ranges(groups):
                codes, rows = [], []
                for n, c, r, first in zip(*(asked[name][start:end].to_pylist() for name in ("n", "codes", "rows", "row")), strict=True):
                    codes.append(np.cumsum(_unpacked(c, n), dtype=np.uint64))
                    rows.append(_unpacked(r, n).astype(np.int64) + first)
                codes, of = np.unique(np.concatenate(codes), return_inverse=True)
                scores = np.concatenate([own.log10(codes[i : i + _AT_ONCE]) for i in range(0, len(codes), _AT_ONCE)])
                rows, at = np.unique(np.concatenate(rows), return_inverse=True)
                out.append(_table({"row": rows, "score": np.bincount(at, scores[of])}, text_kinds))
        return pa.concat_tables(out)

    sent = docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(read, sent_schema)
    trie = model.where("part is not null").select("part", "n", "grams", "counts")
    rows = land(trie.groupBy("part").cogroup(sent.groupBy("part")).applyInArrow(score, text_schema), "scored-texts")
    texts = rows.where("n_tokens is not null")
    # The hash of a word is the same here as in the tasks above.
    seldom = words.where(F.col("n") <= n * WORD_SHARE).groupBy(F.xxhash64("word").alias("hash")).agg(F.sum("n").alias("n"))
    # There are far more seldom words than the size of their compressed table suggests, so they are never broadcast.
    more = (texts.select("row", F.explode("rare").alias("hash")).join(seldom.hint("merge"), "hash")
            .select("row", F.lit(1).alias("more"), F.log10(F.col("n") + 1).alias("gain"), F.lit(0.0).alias("bytes"))
            .union(rows.where("n_tokens is null").select("row", F.lit(0), F.lit(0.0), "score"))
            .groupBy(F.col("row").alias("__row")).agg(F.sum("more").alias("more"), F.sum("gain").alias("gain"), F.sum("bytes").alias("bytes")))
    return (texts.drop("rare").join(more, F.col("row") == F.col("__row"), "left")
            .select(F.col("id").alias(id_col), "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
                    F.lit(n).cast("long").alias("train_tokens"),
                    (F.col("base") + F.coalesce("gain", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(n + v + 1))).alias("base_score"),
                    (F.col("score") + F.coalesce("bytes", F.lit(0.0))).alias("score")))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents, learned from six sevenths of them.

    ``held_out`` marks the seventh that was not learned from.
    """
    docs = read_corpus(spark, data_dir, "documents")
    words, model = count_corpus(docs.where(text_bucket("doc_id", 7) != 2))
    return score_texts(docs, words, model).select(
        "doc_id", (text_bucket("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
