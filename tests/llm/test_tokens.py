"""Alignment, packing and clustering against plain versions on rows made up for the tests."""

import collections
import hashlib
import os
import random

import numpy as np
import pytest

from rivulet.llm import alignment, centroids, packing
from rivulet.llm.words import bytes_by_letter, word_tokenizer

FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
LONG = " ".join(f"wörd{i % 97} isn't  {i}!" for i in range(900))
TEXTS = ["One plain text.", "One plain text.", None, "", " ", "  two  spaces \n\n", "naïve café – 東京 都 🙂 end", "a ▁ piece mark", "x" * 3000,
         "<|endoftext|> </s> don't", "tab\tand hard space　wide", LONG, LONG + " ▁", "\n", "Ünï\x00code"]
DOCS = [(i if i != 3 else None, t, "extra") for i, t in enumerate(TEXTS)] + [(0, "A repeated id", "extra")]
SCHEMA = "doc_id bigint, text string, block string"


def plain_alignment(docs):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    letters = bytes_by_letter()
    raw_a = lambda i: bytes(letters[c] for c in a.id_to_token(i))
    raw_b = lambda i: bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    held, found = collections.Counter(), []
    for doc_id, text, _ in docs:
        ids_a = a.encode(f" {text}", add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        if b"".join(map(raw_a, ids_a)) != b"".join(map(raw_b, ids_b)) or b"".join(map(raw_a, ids_a)) != (f" {text}".encode() if text else b""):
            ids_a, ids_b = [], []
        groups, left_a, left_b = [], ids_a[::-1], ids_b[::-1]
        while left_a:
            own_a, own_b = [left_a.pop()], [left_b.pop()]
            while (n := sum(len(raw_a(i)) for i in own_a)) != (m := sum(len(raw_b(i)) for i in own_b)):
                own_a, own_b = (own_a + [left_a.pop()], own_b) if n < m else (own_a, own_b + [left_b.pop()])
            groups.append((own_a, own_b))
        links = collections.Counter((x, y) for g in groups for x in g[0] for y in g[1])
        held.update(links.keys())
        said = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        found.append((doc_id, len(ids_a), len(ids_b), len(groups), links, hashlib.sha256(said.encode()).hexdigest() if said else ""))
    most = collections.defaultdict(int)
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    return collections.Counter(
        (*f[:4], f[4].total(), sum(n for p, n in f[4].items() if held[p] == most[p[0]]), sum(n * held[p] for p, n in f[4].items()), f[5]) for f in found)


@needs_tokenizers
@pytest.mark.parametrize("fragment", [1 << 18, 700, 5])
def test_alignment_equals_plain_version(spark, fragment):
    docs = DOCS if fragment > 5 else [d for d in DOCS if d[1] is None or len(d[1]) < 100]
    got = alignment.align(spark.createDataFrame(docs, SCHEMA), f"{FOLDER}/byte_bpe_50k.tiktoken", f"{FOLDER}/piece_bpe_32k.model", fragment)
    assert collections.Counter(map(tuple, got.collect())) == plain_alignment(docs)


@needs_tokenizers
def test_alignment_of_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert alignment.align(none, f"{FOLDER}/byte_bpe_50k.tiktoken", f"{FOLDER}/piece_bpe_32k.model").count() == 0


@needs_tokenizers
def test_words_encode_as_the_tokenizer_does():
    path = f"{FOLDER}/word_bpe_49k.json"
    fast, rng = word_tokenizer(path), random.Random(1)
    words = [t for t in TEXTS if t] + ["".join(rng.choices("abcdeilnorst'ÉéüßÄ.,!-#0149 İΣ́", k=rng.randint(1, 14))) for _ in range(5000)]
    ids, at = fast.encode(words)
    assert [ids[x:y].tolist() for x, y in zip(at[:-1], at[1:], strict=True)] == [e.ids for e in fast.whole.encode_batch(words, add_special_tokens=False)]


@needs_tokenizers
@pytest.mark.parametrize(("length", "windows"), [(2048, 64), (64, 2)])
def test_packed_pieces_give_every_document_back(spark, length, windows):
    path = f"{FOLDER}/word_bpe_49k.json"
    rows = packing.pack(spark.createDataFrame(DOCS, SCHEMA).repartition(3), path, length, windows).collect()
    want = collections.Counter((d[0], np.array([*e.ids, 1], "<u4").tobytes()) for d, e in zip(
        DOCS, word_tokenizer(path).whole.encode_batch([d[1] or "" for d in DOCS], add_special_tokens=False), strict=True))
    # Pieces of a document follow each other; documents with one id differ in their number of tokens here.
    docs = collections.defaultdict(bytes)
    for r in sorted(rows, key=lambda r: (r.doc_id is None, r.doc_id, r.doc_tokens, r.start)):
        assert len(docs[r.doc_id, r.doc_tokens]) == 4 * r.start
        docs[r.doc_id, r.doc_tokens] += r.ids
    assert collections.Counter((k[0], v) for k, v in docs.items()) == want
    ends = collections.Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += len(r.ids) // 4
    assert max(ends.values()) <= length
    assert packing.pack(spark.createDataFrame([], SCHEMA), path).count() == 0



def plain_clusters(rows, k, rounds):
    kept = [(i, [int(np.floor(1024 * float(c))) for c in v]) for i, v in rows if v and len(v) == 4 and all(c is not None and np.isfinite(c) for c in v)]
    kept.sort(key=lambda r: (hashlib.sha256(f"3:{'null' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    near = [v for _, v in kept[:k]]
    far = lambda v, c: sum((x - y) ** 2 for x, y in zip(v, c, strict=True))
    for n in range(rounds + 1):
        best = [min(range(len(near)), key=lambda j: (far(v, near[j]), j)) for _, v in kept]
        if n < rounds:
            own = [[v for (_, v), b in zip(kept, best, strict=True) if b == j] for j in range(len(near))]
            near = [[sum(c) // len(o) for c in zip(*o, strict=True)] if o else near[j] for j, o in enumerate(own)]
    return collections.Counter((i, b, far(v, near[b])) for (i, v), b in zip(kept, best, strict=True)), near


def test_clusters_equal_plain_version(spark):
    rng = random.Random(2)
    rows = [(i, [rng.choice([-1.5, -0.25, 0.0, 0.5, 2.0]) + rng.choice([0, 0.001]) for _ in range(4)]) for i in range(120)]
    rows += rows[:9] + [(None, [1.0, 1.0, 1.0, 1.0]), (500, None), (501, [1.0]), (502, [1.0, None, 1.0, 1.0]), (503, [float("nan")] * 4), (504, [float("inf")] * 4)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    rows = [(r.vec_id, r.embedding) for r in vectors.collect()]
    for leading in (1, 3):
        got, near = centroids.cluster(vectors, centroids=5, rounds=4, dimensions=4, leading=leading)
        assert (collections.Counter(map(tuple, got.collect())), near.tolist()) == plain_clusters(rows, 5, 4)


def test_fewer_vectors_than_centroids(spark):
    two = spark.createDataFrame([(1, [0.0, 1.0]), (2, [5.0, 5.0])], "vec_id bigint, embedding array<double>")
    assert {r.distance for r in centroids.cluster(two, dimensions=2, leading=1)[0].collect()} == {0}
    assert centroids.cluster(two.limit(0), dimensions=2, leading=1)[0].count() == 0
