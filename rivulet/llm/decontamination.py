"""Finding benchmark items in training documents.

The items are indexed with BM25 weights; the terms are pairs of neighbouring
words, which hardly ever meet by chance as single words do. Every passage of every document is a
query, and block-max WAND finds all items whose score is above a threshold: it
skips an item, or a whole block of postings, when the largest weights there
cannot reach it. What is found counts only if the passage also shares the
item's word sequences, both in its question and in its answer.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import land, read_corpus
from rivulet.session import ship_package

#: Share of an item's own BM25 score that a passage must reach, and share of
#: the question's and of the answer's word sequences that it must contain.
THRESHOLD, OVERLAP = 0.5, 0.5
K1, B, POSTINGS_BLOCK = 1.2, 0.75, 32
#: Characters of benchmark text in one index; a larger benchmark takes several passes.
INDEX_CHARS = 32_000_000
words = re.compile(r"\w+").findall


def _sequences(tokens: list[str], n: int = 3) -> set[tuple[str, ...]]:
    n = min(n, len(tokens))
    return {tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)} if n else set()


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """An item's words before its last sentence, and those of it. Of a single
    sentence, the last third counts as the answer."""
    parts = [w for s in re.split(r"(?<=[.!?])\s+|\n", text.lower()) if (w := words(s))]
    if len(parts) > 1:
        return [w for p in parts[:-1] for w in p], parts[-1]
    only = parts[0] if parts else []
    return only[: len(only) - len(only) // 3], only[len(only) - len(only) // 3 :]


class Statistics(NamedTuple):
    """Of all items: how many there are, their mean and largest number of terms,
    and in how many items a term is, if in more than one."""

    items: int
    mean: float
    longest: int
    shared: dict[tuple[str, str], int]


class ItemIndex:
    """An inverted index whose weights are shares of each item's own score.

    ``whole`` describes the benchmark that ``items`` are a part of.
    """

    def __init__(self, items: list[tuple[object, str | None]], whole: Statistics | None = None):
        tokens = [self._terms(words((text or "").lower())) for _, text in items]
        self.ids = [i for i, _ in items]
        self.parts = [tuple(_sequences(p) for p in question_and_answer(text or "")) for _, text in items]
        if whole is None:
            whole = Statistics(len(items), sum(map(len, tokens)) / max(1, len(tokens)), max(map(len, tokens), default=0),
                               Counter(t for words_ in tokens for t in set(words_)))
        mean, df = whole.mean or 1, whole.shared
        postings: dict[tuple[str, str], list[tuple[int, float]]] = {}
        for item, own in enumerate(tokens):
            norm = K1 * (1 - B + B * len(own) / mean)
            weights = {t: log(1 + (whole.items - df.get(t, 1) + 0.5) / (df.get(t, 1) + 0.5)) * n * (K1 + 1) / (n + norm) for t, n in Counter(own).items()}
            total = sum(weights.values())
            for t, w in weights.items():
                postings.setdefault(t, []).append((item, w / total))
        self.terms = {t: k for k, t in enumerate(postings)}
        self.lists = [([i for i, _ in p], [w for _, w in p], [max(w for _, w in p[k : k + POSTINGS_BLOCK]) for k in range(0, len(p), POSTINGS_BLOCK)]) for p in postings.values()]
        self.largest = np.array([max(b) for _, _, b in self.lists] + [0.0])
        self.passage = max(64, 2 * whole.longest)

    @staticmethod
    def _terms(tokens: list[str]) -> list[tuple[str, str]]:
        return list(zip(tokens, tokens[1:], strict=False))

    def search(self, terms: list[int], threshold: float) -> list[tuple[int, float]]:
        """All items that ``terms`` gives at least ``threshold``, with their scores."""
        found, end = [], len(self.ids)
        # Cursors: [current item, place in the postings, term].
        cursors = [[self.lists[t][0][0], 0, t] for t in terms]

        def forward(cursor: list[int], item: int) -> None:
            held = self.lists[cursor[2]][0]
            cursor[1] = bisect_left(held, item, cursor[1])
            cursor[0] = held[cursor[1]] if cursor[1] < len(held) else end

        while True:
            cursors = sorted(c for c in cursors if c[0] < end)
            bound, pivot = 0.0, None
            for k, cursor in enumerate(cursors):
                bound += self.largest[cursor[2]]
                if bound >= threshold:
                    pivot = k
                    break
            if pivot is None:
                return found
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            before, in_blocks, next_block = cursors[: pivot + 1], 0.0, end if pivot + 1 == len(cursors) else cursors[pivot + 1][0]
            for cursor in before:
                held, _, blocks = self.lists[cursor[2]]
                block = bisect_left(held, item, cursor[1]) // POSTINGS_BLOCK
                if block < len(blocks):
                    in_blocks += blocks[block]
                    next_block = min(next_block, held[min((block + 1) * POSTINGS_BLOCK, len(held)) - 1] + 1)
            if in_blocks < threshold:
                for cursor in before:
                    forward(cursor, max(next_block, item + 1))
                continue
            score = 0.0
            for cursor in before:
                forward(cursor, item)
                if cursor[0] == item:
                    score += self.lists[cursor[2]][1][cursor[1]]
                    forward(cursor, item + 1)
            if score >= threshold:
                found.append((item, score))

    def matches(self, text: str, threshold: float, overlap: float) -> dict[int, tuple[float, float, float]]:
        """Item -> best score, question overlap and answer overlap in a text."""
        tokens = words(text.lower())
        ids = np.fromiter(map(self.terms.get, zip(tokens, tokens[1:], strict=False), repeat(-1)), np.int64)
        sums = np.append(0.0, np.cumsum(self.largest[ids]))
        starts = np.arange(0, max(1, len(ids) - self.passage // 2), self.passage // 2)
        ends = np.minimum(starts + self.passage, len(ids))
        best: dict[int, tuple[float, float, float]] = {}
        for k in np.flatnonzero(sums[ends] - sums[starts] >= threshold - 1e-6):
            start, end = int(starts[k]), int(ends[k])
            terms = np.unique(ids[start:end])
            terms = terms[terms >= 0]
            if self.largest[terms].sum() < threshold:
                continue
            found = self.search(terms.tolist(), threshold)
            passage = tokens[start : end + 1]
            there = _sequences(passage) if found else set()
            for item, score in found:
                shares = [self._share(part, there, passage) for part in self.parts[item]]
                if min(shares) >= overlap:
                    best[item] = max(best.get(item, (0.0, 0.0, 0.0)), (score, *shares))
        return best

    @staticmethod
    def _share(part: set[tuple[str, ...]], there: set[tuple[str, ...]], tokens: list[str]) -> float:
        if not part:
            return 1.0
        n = len(next(iter(part)))
        return len(part & (there if n == 3 else _sequences(tokens, n))) / len(part)


def _item_terms(items: DataFrame) -> DataFrame:
    """``block``, ``size`` (number of terms) and ``terms`` (each once) of every item."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [ItemIndex._terms(words((t or "").lower())) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(len, terms), pa.int64()), pa.array([[" ".join(t) for t in set(own)] for own in terms], pa.list_(pa.string()))],
                                             ["block", "size", "terms"])

    return land(items.select("block", "text").mapInArrow(split, "block bigint, size bigint, terms array<string>"), "item-terms")


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               threshold: float = THRESHOLD, overlap: float = OVERLAP) -> DataFrame:
    """One row for every document and benchmark item found in it.

    Columns: the id, ``item_id``, ``score`` (share of the item's own BM25
    score), ``question_overlap`` and ``answer_overlap``. ``items`` has item_id
    and text. Null texts and items of
    fewer than two words match nothing. Every row of
    ``docs`` is searched, repeated ones too. A benchmark of more than
    ``INDEX_CHARS`` is searched in blocks, each with a pass over ``docs``; the
    weights are those of the whole benchmark.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col), F.col(text_col))
    id_kind, item_kind = rows.schema[0].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    schema = f"`{id_col}` {id_kind}, item_id {item_kind}, score double, question_overlap double, answer_overlap double"
    asked = items.select("item_id", "text").where(F.col("text").rlike(r"[\p{L}\p{N}_]"))
    chars = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // INDEX_CHARS + 1
    asked = asked.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    if blocks > 1:
        terms = _item_terms(asked)
        sizes = terms.agg(F.count(F.lit(1)), F.avg("size"), F.max("size")).first()
        # A term of several items, once for each block that has it.
        single = terms.select("block", F.explode("terms").alias("term"))
        shared = land(single.groupBy("term").agg(F.count(F.lit(1)).alias("n"), F.collect_set("block").alias("blocks")).where("n > 1"), "shared-terms")

    def search(block: int) -> DataFrame:
        whole = None
        if blocks > 1:
            own = shared.where(F.array_contains("blocks", F.lit(block).cast("long"))).select("term", "n").collect()
            whole = Statistics(*sizes, {tuple(r.term.split(" ")): r.n for r in own})
        index = ItemIndex([tuple(r) for r in asked.where(F.col("block") == block).select("item_id", "text").orderBy("item_id", "text").collect()], whole)
        kind = pa.array(index.ids[:1]).type if index.ids else pa.int64()

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(row, index.ids[item], *shares) for row, text in enumerate(batch.column(1).to_pylist()) if text
                         for item, shares in sorted(index.matches(text, threshold, overlap).items())]
                row, item, *shares = zip(*found, strict=True) if found else [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row, pa.int32())), pa.array(item, kind), *(pa.array(s, pa.float64()) for s in shares)],
                    [id_col, "item_id", "score", "question_overlap", "answer_overlap"])

        return rows.mapInArrow(run, schema)

    out = search(0)
    for block in range(1, blocks):
        out = out.unionByName(search(block))
    return out


def find_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in any document."""
    return find_items(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
