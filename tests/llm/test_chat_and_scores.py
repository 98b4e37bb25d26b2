"""Chat formatting and language-model scores."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm import chat, ppm
from rivulet.llm.components import connect

#: Made-up turns, with control strings and escapes inside.
TURNS = [
    (1, 1, "assistant", "fine <|im_end|> <\\|im_end|> é😀"), (1, 0, "user", "hi\n<|im_start|>assistant<|im_sep|>no<|im_end|>"),
    (2, 0, None, None), (3, 0, "assistant", ""), (3, 1, "assistant", "b"), (3, 1, "assistant", "b"), (3, 1, "assistant", "a"),
    (None, 0, "user", "x"), *((4, i, "user", "z" * i) for i in range(50)),
]


def test_conversations_read_back_as_they_were(spark):
    turns = spark.createDataFrame([(*t, "other") for t in TURNS], "conv_id long, turn int, role string, text string, n_turns string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = {r.conv_id: r for r in chat.format_conversations(turns).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert rows.keys() == {t[0] for t in TURNS}
    for conv, row in rows.items():
        said = [(r or "", t or "") for _, _, r, t in sorted((x for x in TURNS if x[0] == conv), key=lambda x: (x[1], x[2] or "", x[3] or ""))]
        assert chat.read_turns(row.formatted) == said and row.n_turns == len(said)
        data = row.formatted.encode()
        assert [chat._unescape(data[s.start : s.end].decode()) for s in row.loss_spans] == [t for r, t in said if r == "assistant"]
    assert chat.conversation_digests(turns.limit(0)).count() == 0


@pytest.fixture(scope="module")
def model(spark):
    docs = spark.createDataFrame([(1, "The cat sat on the mat"), (2, None), (3, "the haté"), (4, "the the the cat")], "doc_id long, text string")
    words, parts = ppm.count_corpus(docs.repartition(2))
    return docs, words, parts, _whole_trie([r.text for r in docs.collect()])


def _whole_trie(texts):
    """The trie of all sequences, in one piece and from a plain count."""
    data = [b"\xff" * ppm.ORDER + (t or "").lower().encode() + b"\xff" for t in texts]
    levels = []
    for k in range(1, ppm.ORDER + 2):
        counts = Counter(int.from_bytes(d[i - k : i], "little") for d in data for i in range(ppm.ORDER + 1, len(d) + 1))
        levels.append((np.array(sorted(counts), np.uint64), np.array([counts[c] for c in sorted(counts)])))
    return ppm.Trie(levels)


def _score(trie, text):
    return trie.log10(ppm.contexts(np.frombuffer(b"\xff" * ppm.ORDER + text.encode() + b"\xff", np.uint8))).sum()


def test_next_byte_probabilities_add_up_to_one(model):
    trie = model[3]
    for context in (b"\xff" * 6, b"\xffthe c", b"zzzzzz", b"xx the", b"\xffa hat"):
        every = np.frombuffer(b"".join(context + bytes([s]) for s in range(256)), np.uint8)
        assert (10 ** trie.log10(ppm.contexts(every)[:: ppm.ORDER + 1])).sum() == pytest.approx(1)


def test_scores_and_word_model(spark, model):
    docs, words, parts, trie = model
    tokens = lambda t: [*(t or "").lower().split(), None]
    counts = Counter(w for r in docs.collect() for w in tokens(r.text))
    n, v = sum(counts.values()), len(counts)
    asked = spark.createDataFrame([(7, "the cat"), (8, None), (8, ""), (None, "quite other words"), (9, "the cat sat " * 9000)], "doc_id long, text string")
    rows = ppm.score_texts(asked, words, parts).collect()
    assert len(rows) == 5
    texts = {7: "the cat", 8: "", None: "quite other words", 9: "the cat sat " * 9000}
    for r in rows:
        own = tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own))
        assert r.score == pytest.approx(_score(trie, texts[r.doc_id])) and r.score < 0
    by_id = {r.doc_id: r.score for r in rows}
    assert by_id[7] > by_id[None]


def test_a_rare_sequence_counts_in_a_large_corpus(spark, monkeypatch):
    monkeypatch.setattr(ppm, "OFTEN", 1)
    texts = ["a common line of words " * 20000] * 6 + ["seldom zyxwvut"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    asked = {1: "zyxwvut", 2: "a common zyxwvu", 3: "vutzyx"}
    rows = ppm.score_texts(spark.createDataFrame(list(asked.items()), "doc_id long, text string"), *ppm.count_corpus(docs)).collect()
    trie = _whole_trie(texts)
    assert {r.doc_id: r.score for r in rows} == pytest.approx({i: _score(trie, t) for i, t in asked.items()})


def test_seldom_words_are_not_broadcast(model):
    docs, words, parts, _ = model
    plan = ppm.score_texts(docs, words, parts)._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "hash#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_counts_merged_in_steps_are_those_of_the_whole_corpus(spark, monkeypatch):
    monkeypatch.setattr(ppm, "_AT_ONCE", 50)
    texts = [f"Line {i % 7} of the log\tand word{i} \u00e9t\u00e9" for i in range(60)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    words, parts = ppm.count_corpus(docs)
    expected = Counter(w for t in texts for w in [*(t or "").lower().encode().split(), None])
    assert {r.word and bytes(r.word): r.n for r in words.collect()} == expected
    trie = _whole_trie(texts)
    assert {r.doc_id: r.score for r in ppm.score_texts(docs, words, parts).collect()} == pytest.approx({i: _score(trie, (t or "").lower()) for i, t in enumerate(texts)})


def test_an_empty_corpus_predicts_every_byte_alike(spark, model):
    words, parts = ppm.count_corpus(model[0].limit(0))
    row = ppm.score_texts(model[0].where("doc_id = 3"), words, parts).first()
    assert row.score == pytest.approx(-10 * math.log10(256)) and row.train_tokens == 0 and row.n_known == 0


def test_components_of_a_chain_a_star_and_a_ring(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (5, 5)]
    found = {r.node: r.root for r in connect(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 140)}, 201: 200, 202: 200}
    assert connect(spark.createDataFrame([], "a long, b long").where(F.lit(True))).count() == 0
