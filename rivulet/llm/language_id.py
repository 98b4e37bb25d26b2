"""Language identification with hyperdimensional profiles.

Every letter gets a random vector of +1 and -1. A letter trigram is the product
(binding) of its letters' vectors, each rotated by its place; a text is the sum
(bundling) of its trigrams' vectors. A language's prototype is the sum over its
training texts, and a text gets the language whose prototype has the largest
cosine with it.

Letter vectors are computed from the code point, so no table of them is stored
or sent, and any script works. Case, digits, punctuation and line breaks do
not count: runs of them become one word boundary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import read_corpus, text_bucket
from rivulet.session import ship_package

UNKNOWN = "und"
_KEYS_AT_ONCE = 8192


@dataclass(frozen=True)
class Profiles:
    """One unit vector per language; its size is languages x dimensions."""

    languages: list[str]
    vectors: np.ndarray


@lru_cache(maxsize=1)
def _letter_table() -> np.ndarray:
    """Code point -> itself if it is a letter, else 0."""
    return np.array([c if chr(c).isalpha() else 0 for c in range(0x110000)], np.uint32)


def trigram_keys(text: str | None) -> np.ndarray:
    """The letter trigrams of a text, three code points packed in each number."""
    if not text:
        return np.empty(0, np.int64)
    codes = _letter_table()[np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)]
    keep = codes != 0
    if not keep.any():
        return np.empty(0, np.int64)
    keep[1:] |= codes[:-1] != 0
    c = np.concatenate([[0], codes[keep], [0]]).astype(np.int64)
    return c[:-2] << 42 | c[1:-1] << 21 | c[2:]


def _letter_vectors(codes: np.ndarray, dim: int) -> np.ndarray:
    """A random +1/-1 vector for each code point, from a mixed 64-bit counter."""
    x = codes.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
    x = x + np.arange(1, dim // 64 + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ x >> np.uint64(shift)) * np.uint64(factor)
    bits = np.unpackbits((x ^ x >> np.uint64(31)).view(np.uint8), axis=1)
    return bits.astype(np.int8) * 2 - 1


def trigram_vectors(keys: np.ndarray, dim: int) -> np.ndarray:
    """Bind the rotated letter vectors of each trigram."""
    bound = np.ones((len(keys), dim), np.int8)
    for place, shift in enumerate((42, 21, 0)):
        codes, at = np.unique(keys >> shift & 0x1FFFFF, return_inverse=True)
        bound *= np.roll(_letter_vectors(codes, dim), 2 - place, axis=1)[at]
    return bound


def bundle(keys: np.ndarray, dim: int) -> np.ndarray:
    """Sum of the vectors of all trigrams of a text or of many texts."""
    distinct, counts = np.unique(keys, return_counts=True)
    total = np.zeros(dim, np.float64)
    for i in range(0, len(distinct), _KEYS_AT_ONCE):
        part = slice(i, i + _KEYS_AT_ONCE)
        total += counts[part].astype(np.float32) @ trigram_vectors(distinct[part], dim).astype(np.float32)
    return total


def bundle_each(texts: list[np.ndarray], dim: int) -> np.ndarray:
    """One vector per text. Texts share the trigram vectors of their group."""
    out = np.zeros((len(texts), dim), np.float32)
    group: list[tuple[int, np.ndarray, np.ndarray]] = []
    held = 0

    def flush() -> None:
        if group:
            distinct, at = np.unique(np.concatenate([k for _, k, _ in group]), return_inverse=True)
            vectors = trigram_vectors(distinct, dim).astype(np.float32)
            start = 0
            for row, keys, counts in group:
                out[row] = counts.astype(np.float32) @ vectors[at[start : start + len(keys)]]
                start += len(keys)

    for row, keys in enumerate(texts):
        distinct, counts = np.unique(keys, return_counts=True)
        if len(distinct) > _KEYS_AT_ONCE:
            out[row] = bundle(keys, dim)
            continue
        group.append((row, distinct, counts))
        held += len(distinct)
        if held > 8 * _KEYS_AT_ONCE:
            flush()
            group, held = [], 0
    flush()
    return out


def train_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                   dim: int = 1024) -> Profiles:
    """Prototypes of every non-null language in ``lang_col``, from all rows.

    Each task adds up its texts per language; Spark adds the tasks' sums per
    language and dimension. Only the prototypes reach the driver. Null texts
    and texts without letters add nothing; an empty table gives no language.
    """
    ship_package(docs.sparkSession)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_lang: dict[str, np.ndarray] = {}
        for batch in batches:
            keys: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                keys.setdefault(lang, []).append(trigram_keys(text))
            for lang, parts in keys.items():
                by_lang[lang] = by_lang.get(lang, 0) + bundle(np.concatenate(parts), dim)
        for lang, total in by_lang.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * dim), pa.array(range(dim), pa.int32()), pa.array(total)],
                ["lang", "place", "total"])

    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    rows = (known.mapInArrow(sums, "lang string, place int, total double")
            .groupBy("lang", "place").agg(F.sum("total").alias("total"))
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "total"))).alias("v"))
            .select("lang", F.col("v.total").alias("v")).orderBy("lang").collect())
    rows = [r for r in rows if any(r.v)]
    vectors = np.array([r.v for r in rows], np.float64).reshape(len(rows), dim)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return Profiles([r.lang for r in rows], vectors.astype(np.float32))


def identify(docs: DataFrame, profiles: Profiles, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` (cosine, 0 to 1) for every row.

    Rows are kept as they are, repeated ones too. A null text, a text without
    letters, or an empty set of profiles gives ``und`` and score 0. Among equal
    cosines the first language in alphabetical order wins.
    """
    ship_package(docs.sparkSession)
    dim = profiles.vectors.shape[1]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [trigram_keys(t) for t in batch.column(1).to_pylist()]
            langs, scores = [UNKNOWN] * len(keys), np.zeros(len(keys))
            if profiles.languages and keys:
                vectors = bundle_each(keys, dim)
                norms = np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
                cosines = vectors @ profiles.vectors.T / norms[:, None]
                best = cosines.argmax(axis=1)
                for i, k in enumerate(keys):
                    if len(k):
                        langs[i], scores[i] = profiles.languages[best[i]], min(max(float(cosines[i, best[i]]), 0.0), 1.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores)],
                                             [id_col, "lang_pred", "score"])

    rows = docs.select(F.col(id_col), F.col(text_col))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(predict, f"`{id_col}` {kind}, lang_pred string, score double")


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them.

    ``held_out`` marks the quarter that was not learned from.
    """
    docs = read_corpus(spark, data_dir, "documents")
    profiles = train_profiles(docs.where(text_bucket("doc_id", 4) != 2))
    return identify(docs, profiles).select(
        "doc_id", (text_bucket("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
