"""Removing repeated passages by sliding sentence spans.

From every sentence on, the run of the next few sentences is hashed. Runs found
in more than one place are repeats: the first place keeps its sentences, all
others lose every sentence that such a run covers.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.common import land, read_corpus
from rivulet.session import ship_package

#: A run has three whole sentences and at least so many words, or ``LONG`` words.
SENTENCES, WORDS, LONG = 3, 12, 22
#: Of so many neighbouring words of a sentence, one at least ends a piece. A
#: passage then has its first common cut within ``WINDOW`` words, its last one as
#: near to its end, and a run of less than ``LONG + WINDOW`` between them: one of
#: 50 words always holds a whole run, wherever it begins.
WINDOW = 10
#: Runs that a task holds before it sends them on.
CHUNK = 1 << 19
_SENTENCE = re.compile(r"[^.!?\n。！？]*[.!?\n。！？]+\s*|[^.!?\n。！？]+")
_WORD = re.compile(r"\S+\s*")
_CLOSED = re.compile(r"[.!?\n。！？]\s*\Z")


def sentences(text: str) -> list[str]:
    """The text cut after sentence ends and line ends, and in each ``WINDOW``
    words of a sentence after that with the smallest hash. Joined, the pieces
    are the text."""
    out = []
    for sentence in _SENTENCE.findall(text):
        at = 0
        if len(sentence) >= 2 * WINDOW - 1:
            words = list(_WORD.finditer(sentence))
            # Of equal words, the last one counts.
            order = [(zlib.crc32(m[0].rstrip().lower().encode()) << 32) - i for i, m in enumerate(words)]
            for i in sorted({-min(order[k : k + WINDOW]) & 0xFFFFFFFF for k in range(len(words) - WINDOW + 1)}):
                if (end := words[i].end()) < len(sentence):
                    out.append(sentence[at:end])
                    at = end
        out.append(sentence[at:])
    return out


def spans(pieces: list[str]) -> Iterator[tuple[int, int, bytes]]:
    """(first piece, piece after the last, hash) of every run.

    Case and white space do not count; pieces without a word are skipped over
    but belong to the run around them. A run begins at every piece; others end
    with a sentence whose end would be left over.
    """
    words = [p.lower().split() for p in pieces]
    real = [i for i, w in enumerate(words) if w]
    sizes = [len(words[i]) for i in real]
    joined = [" ".join(words[i]) for i in real]
    closed = [_CLOSED.search(pieces[i]) is not None for i in real]
    if real:
        closed[-1] = True
    run = lambda k, last: (real[k], real[last - 1] + 1, xxhash.xxh3_128_digest(" ".join(joined[k:last])))
    last, held, ends = 0, 0, 0
    begun: dict[int, int] = {}  # end of a run -> its latest start
    for k in range(len(real)):
        needed = SENTENCES + (k > 0 and not closed[k - 1])
        while last < len(real) and held < LONG and (ends < needed or held < WORDS):
            held += sizes[last]
            ends += closed[last]
            last += 1
        if held < LONG and (ends < needed or held < WORDS):
            break
        begun[last] = k
        yield run(k, last)
        held -= sizes[k]
        ends -= closed[k]
    start, held = 0, 0
    for last in range(1, len(real) + 1):
        held += sizes[last - 1]
        while held - sizes[start] >= LONG:
            held -= sizes[start]
            start += 1
        if closed[last - 1] and held >= LONG and begun.get(last, -1) < start:
            yield run(start, last)


def _check(digest: bytes) -> int:
    """The part of a run's hash that tells it from others with the same first half."""
    return int.from_bytes(digest[8:12], "little", signed=True)


def _places(ids: list[pa.Array], rows: list[pa.Array], owners: list[int], starts: list[int], hashes: list[bytes]) -> pa.RecordBatch:
    """The runs of some documents, each with its first place among them.

    All other places of a run are repeats whatever other documents hold. They
    are marked as such and get hashes of their own, so that however often a
    passage occurs, few rows of it meet in one task.
    """
    id_, row = pa.concat_arrays(ids), pa.concat_arrays(rows)
    # Documents in the order of their ids, then those without an id by row.
    by_id = pc.rank(id_, sort_keys="ascending", null_placement="at_end", tiebreaker="dense").to_numpy().astype(np.int64)
    by_row = pc.rank(row, sort_keys="ascending", null_placement="at_start", tiebreaker="dense").to_numpy().astype(np.int64)
    doc, start = np.array(owners), np.array(starts, np.int32)
    digest = np.frombuffer(b"".join(hashes), "<i8").reshape(-1, 2)
    code, check = digest[:, 0], digest[:, 1].astype(np.int32)
    place = (by_id << 32 | by_row)[doc]
    order = np.lexsort((start, place, check, code))
    doc, start, code, check, place = (x[order] for x in (doc, start, code, check, place))
    new = np.append(True, (code[1:] != code[:-1]) | (check[1:] != check[:-1]))
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    repeated = (place != place[first]) | (start != start[first])
    code = np.where(repeated, code + np.arange(len(code)) * 0x9E3779B97F4A7C1, code)
    out = pa.RecordBatch.from_arrays([id_.take(pa.array(doc)), row.take(pa.array(doc)), pa.array(start), pa.array(code), pa.array(check), pa.array(repeated)],
                                     ["id", "row", "start", "hash", "check", "repeated"])
    return out.filter(pa.array(new | repeated))


def remove_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without repeated runs of sentences, and ``n_removed`` characters.

    The first place is the one with the smallest id, then the earliest in the
    text; rows without an id come last, each as a document of its own. Rows with
    equal ids are versions of one document: the same run at the same place in them
    is no repeat. Null texts stay null. An existing column ``n_removed`` is replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("n_removed")
    names = docs.columns
    # Rows without an id get a number, written down so that it is the same whenever it is read.
    no_id = F.col(id_col).isNull()
    numbered = land(docs.where(no_id).withColumn("__row", F.monotonically_increasing_id()), "rows-without-id")
    docs = docs.where(~no_id).withColumn("__row", F.lit(None).cast("bigint")).union(numbered)
    kind = docs.schema[id_col].dataType.simpleString()

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows, owners, starts, hashes, held = [], [], [], [], [], 0
        for batch in batches:
            ids.append(batch.column(0))
            rows.append(batch.column(1))
            for doc, text in enumerate(batch.column(2).to_pylist(), held):
                for start, _, digest in spans(sentences(text or "")):
                    owners.append(doc)
                    starts.append(start)
                    hashes.append(digest)
            held += batch.num_rows
            if len(starts) >= CHUNK:
                yield _places(ids, rows, owners, starts, hashes)
                ids, rows, owners, starts, hashes, held = [], [], [], [], [], 0
        if starts:
            yield _places(ids, rows, owners, starts, hashes)

    @F.pandas_udf("struct<text: string, n_removed: bigint>")
    def cut(texts, marks):
        import pandas as pd

        out = []
        for text, marked in zip(texts, marks, strict=True):
            if marked is None or text is None:
                out.append((text, 0))
                continue
            pieces, at = sentences(text), {(m["start"], m["check"]) for m in marked}
            gone = {i for start, end, digest in spans(pieces) if (start, _check(digest)) in at for i in range(start, end)}
            kept = "".join(p for i, p in enumerate(pieces) if i not in gone)
            out.append((kept, len(text) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_removed"])

    found = docs.select(F.col(id_col), "__row", F.col(text_col)).mapInArrow(
        runs, f"id {kind}, row bigint, start int, hash bigint, check int, repeated boolean")
    # The row number is null, and so the smallest, where there is an id.
    place = F.rank().over(Window.partitionBy("hash", "check").orderBy("row", "id", "start"))
    marks = (found.withColumn("place", place).where("repeated or place > 1")
             .groupBy(F.col("id").alias("__id"), F.col("row").alias("__own")).agg(F.collect_list(F.struct("start", "check")).alias("__marks")))
    joined = docs.join(marks, docs[id_col].eqNullSafe(marks["__id"]) & docs["__row"].eqNullSafe(marks["__own"]), "left")
    done = joined.withColumn("__cut", cut(F.col(text_col), F.col("__marks")))
    return done.select(*[F.col("__cut.text").alias(c) if c == text_col else F.col(f"`{c}`") for c in names], "__cut.n_removed")


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, each repeated passage kept in its first place only."""
    return remove_repeated_spans(read_corpus(spark, data_dir, "documents"))
