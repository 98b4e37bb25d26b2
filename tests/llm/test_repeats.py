"""Near copies, repeated bytes and passages, and benchmark items, against plain versions."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from rivulet.llm import decontamination, near_copies, repeated_bytes, sentence_spans

SCHEMA = "doc_id long, text string, id string, node string"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA).repartition(3)


def _words(rng, n):
    return [rng.choice("abcdefghijklmnop") + str(rng.randrange(200)) for _ in range(n)]


def _edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


def _family_texts():
    """Made-up texts: families of near copies with more and more edits, and odd ones."""
    rng = random.Random(4)
    texts = [None, "", "  ", "one", "ONE", "two words", "two words", "a b c", "a  b\nc"]
    for size in (12, 40, 150, 700, 1500):
        base = _words(rng, size)
        texts += [" ".join(_edited(rng, base, edits)) for edits in (0, 0, 1, 2, 3, 4, size // 60, size // 40, size // 25, size // 12)]
    return texts


def test_near_copies_equal_a_comparison_of_all_pairs(spark):
    texts = _family_texts()
    for width, percent in ((3, 90), (5, 80)):
        sets = []
        for text in texts:
            w = (text or "").lower().split()
            sets.append({tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
        root = list(range(len(texts)))
        for _ in texts:
            for i, a in enumerate(sets):
                for j, b in enumerate(sets):
                    if a and 100 * len(a & b) >= percent * len(a | b):
                        root[j] = min(root[j], root[i])
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.link_near_copies(_docs(spark, texts), width, percent).collect()}
        assert found == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_linked_sets_share_a_key_and_sets_with_common_passages_do_not():
    rng = np.random.default_rng(4)
    for percent in (67, 80, 90):
        for size in (3, 10, 19, 45, 64, 181, 600, 2000):
            tokens = rng.integers(0, 1 << 63, 2 * size, dtype=np.uint64)
            apart = size * (100 - percent) // 100
            for more in {0, apart // 2, apart}:  # tokens of the second set only; the others are missing in it
                a, b = np.unique(tokens[:size]), np.unique(tokens[apart - more : size + more * percent // 100])
                assert 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b))
                keys = [near_copies._combinations(s, percent) for s in (a, b)]
                assert np.array_equal(a, b) or np.intersect1d(*keys).size
    # A third of each set is the same, as with texts that quote the same passages.
    common = rng.integers(0, 1 << 63, 200, dtype=np.uint64)
    sets = [np.unique(np.append(common, rng.integers(0, 1 << 63, 400, dtype=np.uint64))) for _ in range(100)]
    keys, met = np.unique(np.concatenate([near_copies._combinations(s, 90) for s in sets]), return_counts=True)
    assert met[met > 1].sum() < 0.01 * met.sum()


def test_one_common_token_is_not_a_key():
    # Made-up sets of 300 tokens, 60 of which are in all of them, as with texts that quote one passage.
    rng = np.random.default_rng(5)
    common = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    sets = [np.unique(np.append(common, rng.integers(0, 1 << 63, 240, dtype=np.uint64))) for _ in range(100)]
    _, met = np.unique(np.concatenate([near_copies._combinations(s, 80) for s in sets]), return_counts=True)
    assert (met * (met - 1) // 2).sum() < 1000  # of 4,950 pairs of sets


def test_sets_with_a_part_without_tokens_have_keys():
    rng = np.random.default_rng(6)
    for size in [20] * 1500 + [40] * 1500:
        assert near_copies._combinations(np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64)), 67).size


def test_tokens_in_the_same_cells_are_counted_together(spark):
    # Tokens 0 to 49 are in cells 7 (three nodes) and 8; token 50 is in cell 7 alone.
    rows = [(key, 1, cell) for key in range(50) for cell in (7, 7, 8, 7)] + [(50, 1, 7), (50, 1, 7)]
    found = near_copies._tokens_by_cells(spark.createDataFrame(rows, "key long, class short, cell long")).collect()
    assert sorted((r.tokens, r.cell, r.nodes) for r in found) == [(1, 7, 2), (50, 7, 2), (50, 8, 1)]
    assert len({r.key for r in found}) == 2


def test_near_copies_of_no_rows_and_of_null_ids(spark):
    assert near_copies.link_near_copies(_docs(spark, ["a"]).limit(0)).count() == 0
    rows = spark.createDataFrame([(None, "same text"), (4, "same text"), (None, "other")], "doc_id long, text string")
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in near_copies.link_near_copies(rows).collect()) == [(-1, -1), (-1, 4), (4, 4)]


def test_repeated_bytes_equal_a_plain_search(spark):
    rng = random.Random(5)
    text = lambda n: "".join(rng.choice("abcde fgé") for _ in range(n))
    shared, near = text(230), text(199)
    texts = [None, "", "short", text(500) + shared + text(80), shared, text(90) + shared[10:] + text(300), near + "x" + text(50), text(60) + near + "y",
             "ab" * 400, text(300), "q" * 200, "q" * 201, text(5000) + shared]
    texts += [texts[9], texts[9]]
    data = [(t or "").encode() for t in texts]
    size = repeated_bytes.LENGTH
    count = Counter(d[i : i + size] for d in data for i in range(len(d) - size + 1))
    rows = {r.doc_id: r for r in repeated_bytes.remove_repeated_bytes(_docs(spark, texts)).collect()}
    for i, d in enumerate(data):
        gone = set()
        for at in range(len(d) - size + 1):
            if count[d[at : at + size]] > 1:
                gone.update(range(at, at + size))
        r = rows[i]
        kept = d if r.kept is None else bytes(r.kept)
        assert kept == bytes(b for k, b in enumerate(d) if k not in gone), i
        assert r.n_bytes == len(d) and sum(s.end - s.start for s in r.spans) == len(gone)
        assert r.text_sha256 == hashlib.sha256(d).hexdigest()
    assert repeated_bytes.remove_repeated_bytes(_docs(spark, texts).limit(0)).count() == 0


def test_slices_of_a_long_text_find_what_one_slice_finds(monkeypatch):
    rng = random.Random(6)
    part = bytes(rng.randrange(97, 105) for _ in range(700))
    text = bytes(rng.randrange(97, 105) for _ in range(3000)) + part + b"-" * 900 + part
    whole = set(repeated_bytes.samples(text).tolist())
    starts = repeated_bytes.named_starts(text, repeated_bytes.samples(text))[0]
    monkeypatch.setattr(repeated_bytes, "_SLICE", 512)
    assert whole <= set(repeated_bytes.samples(text).tolist())
    assert set(repeated_bytes.named_starts(text, repeated_bytes.samples(text))[0].tolist()) >= set(starts.tolist())


def test_neighbouring_strings_travel_as_one_run_of_text():
    rng = random.Random(15)
    text = bytes(rng.randrange(97, 105) for _ in range(4000)) + b"-" * 900
    starts, found = repeated_bytes.named_starts(text, repeated_bytes.samples(text))
    first, end = repeated_bytes.runs(starts, found)
    assert starts.tolist() == list(range(len(text) - repeated_bytes.LENGTH + 1))
    assert [s for a, b in zip(first, end, strict=True) for s in starts[a:b].tolist()] == starts.tolist()
    assert len(first) < len(starts) / 40 and max(end - first) <= repeated_bytes.LENGTH


def test_strings_of_a_frequent_sample_are_compared_one_by_one(spark, monkeypatch):
    rng = random.Random(16)
    text = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    phrase, ends = text(190), [text(150) for _ in range(6)]
    texts = [text(120) + phrase + ends[i % 6] + text(120) for i in range(9)]
    found = lambda: sorted((r.doc_id, r.spans) for r in repeated_bytes.remove_repeated_bytes(_docs(spark, texts)).collect())
    together = found()
    monkeypatch.setattr(repeated_bytes, "MOST_TEXTS", 2)
    assert found() == together
    # The phrase is too short to be repeated by itself; with the same end it is not.
    assert [i for i, spans in together if spans] == [0, 1, 2, 6, 7, 8]


def test_a_repeated_passage_stays_in_its_first_place_only(spark):
    rng = random.Random(7)
    sentence = lambda: " ".join(_words(rng, 9)).capitalize() + ". "
    passage, long_one = "".join(sentence() for _ in range(6)), " ".join(_words(rng, 55)) + ".\n"
    texts = [sentence() + passage + sentence(), sentence() * 1 + passage, None, "", sentence() + "\n" + long_one + sentence(), long_one, "Yes. No. Yes. No.", "Yes. No. Yes. No."]
    rows = {r.doc_id: r for r in sentence_spans.remove_repeated_spans(_docs(spark, texts)).collect()}
    assert [rows[i].n_removed for i in range(8)] == [0, len(passage), 0, 0, 0, len(long_one), 0, 0]
    assert rows[1].text == texts[1].replace(passage, "") and rows[0].text == texts[0] and rows[2].text is None
    assert all("".join(sentence_spans.sentences(t or "")) == (t or "") for t in texts)
    twice = spark.createDataFrame([(1, passage), (1, passage), (None, passage)], "doc_id long, text string")
    assert sorted(r.n_removed for r in sentence_spans.remove_repeated_spans(twice).collect()) == [0, 0, len(passage)]


def test_repeated_passages_equal_a_plain_search(spark):
    rng = random.Random(21)
    sentence = lambda: " ".join(_words(rng, rng.randrange(1, 40))).capitalize() + rng.choice([". ", "! ", "\n", " "])
    shared = ["".join(sentence() for _ in range(rng.randrange(1, 9))) for _ in range(12)]
    texts = [None, "", *("".join(rng.choice([sentence, lambda: rng.choice(shared)])() for _ in range(rng.randrange(1, 14))) for _ in range(150))]
    runs = [(digest, doc, start, end) for doc, t in enumerate(texts) for start, end, digest in sentence_spans.spans(sentence_spans.sentences(t or ""))]
    first, gone = {}, {doc: set() for doc in range(len(texts))}
    for digest, doc, start, end in sorted(runs):
        if first.setdefault(digest, (doc, start)) != (doc, start):
            gone[doc].update(range(start, end))
    want = {doc: None if t is None else "".join(p for i, p in enumerate(sentence_spans.sentences(t)) if i not in gone[doc]) for doc, t in enumerate(texts)}
    out = sentence_spans.remove_repeated_spans(_docs(spark, texts)).collect()
    assert {r.doc_id: r.text for r in out} == want and sum(r.n_removed > 0 for r in out) > 50
    assert all(r.n_removed == len(texts[r.doc_id] or "") - len(r.text or "") for r in out)


def test_a_passage_in_many_documents_sends_few_rows():
    digests = [hashlib.md5(str(i % 3).encode()).digest() for i in range(3000)]
    ids, rows = pa.array([7, 3, None] * 1000), pa.array([None, None, 1] * 1000, pa.int64())
    out = sentence_spans._places([ids], [rows], list(range(3000)), [5] * 1500 + [4] * 1500, digests).to_pylist()
    # Equal ids at one place are one place; each run's first place is sent on to be compared with others.
    assert sorted((r["id"] or 0, r["start"]) for r in out if not r["repeated"]) == [(0, 4), (3, 4), (7, 4)]
    assert all(r["start"] == 5 for r in out if r["repeated"]) and len({r["hash"] for r in out}) == len(out)


def test_a_passage_of_fifty_words_holds_a_run_wherever_it_begins():
    rng = random.Random(11)
    for _ in range(400):
        ends = rng.choice([0, 5, 12, 25])
        passage = " ".join(w + "." * (ends > 0 and rng.randrange(ends) == 0) for w in _words(rng, 50))
        found = []
        for _ in range(2):
            text = " ".join([*_words(rng, rng.randrange(40)), passage, *_words(rng, rng.randrange(40))])
            found.append({digest for *_, digest in sentence_spans.spans(sentence_spans.sentences(text))})
        assert found[0] & found[1], passage


def test_benchmark_items_are_found_whole_and_nearly_whole(spark):
    rng = random.Random(8)
    items = [" ".join(_words(rng, 20)) + ". " + " ".join(_words(rng, 8)) + "." for _ in range(60)] + [None, "", "word"]
    filler = lambda n: " ".join(_words(rng, n))
    edited = items[7].split()
    edited[4] = "changed"
    texts = [filler(300) + " " + items[3] + " " + filler(200), filler(50) + "\n" + " ".join(edited).upper(), filler(900), None, "", items[5][:60], items[2] + items[9]]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_items(_docs(spark, texts), bench)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 3), (1, 7), (6, 2), (6, 9)}
    assert decontamination.find_items(_docs(spark, texts), bench.where(F.lit(False))).count() == 0


def test_scores_do_not_depend_on_the_number_of_blocks(spark, monkeypatch):
    rng = random.Random(12)
    start = " ".join(_words(rng, 12))
    items = [f"{start} {' '.join(_words(rng, rng.randrange(5, 60)))}. {' '.join(_words(rng, 6))}." for _ in range(40)]
    docs = _docs(spark, [" ".join(_words(rng, 100)) + " " + i for i in items[:9]])
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = lambda: {(r.doc_id, r.item_id): (r.score, r.question_overlap, r.answer_overlap) for r in decontamination.find_items(docs, bench, threshold=0.1, overlap=0.0).collect()}
    whole = found()
    monkeypatch.setattr(decontamination, "INDEX_CHARS", sum(map(len, items)) // 3)
    blocks = found()
    assert whole.keys() == blocks.keys() and len(whole) >= 9
    assert all(abs(a - b) < 1e-9 for k in whole for a, b in zip(whole[k], blocks[k], strict=True))


def test_skipping_search_finds_what_a_full_search_finds():
    rng = random.Random(9)
    items = [(i, " ".join(rng.choice("abcdef") for _ in range(rng.randrange(2, 30)))) for i in range(200)]
    index = decontamination.ItemIndex(items)
    for _ in range(50):
        terms = rng.sample(range(len(index.lists)), rng.randrange(1, len(index.lists)))
        scores = Counter()
        for t in terms:
            for item, weight in zip(*index.lists[t][:2], strict=True):
                scores[item] += weight
        found = dict(index.search(terms, 0.4))
        assert found.keys() >= {i for i, s in scores.items() if s > 0.4 + 1e-9} and all(s >= 0.4 - 1e-9 for s in found.values())


def test_rows_without_an_id_are_documents_of_their_own(spark):
    rng = random.Random(11)
    shared = ". ".join(" ".join(_words(rng, 12)) for _ in range(6)) + ". "
    ends = [" ".join(_words(rng, 20)) + "." for _ in range(3)]
    rows = [(None, shared + ends[0]), (None, shared + ends[1]), (None, shared + ends[1]), (8, shared + ends[2]), (None, None)]
    out = sentence_spans.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    # The row with an id comes first; of those without one, none keeps the passage.
    with_passage = [r for r in out if r.text and shared[:-2] in r.text]
    assert [(r.doc_id, r.n_removed) for r in with_passage] == [(8, 0)]
    assert sum(r.n_removed > 0 for r in out) == 3 and len(out) == 5
