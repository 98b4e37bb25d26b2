"""Language, quality rules, pseudonyms and mixing on small made-up corpora."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rivulet.llm import language_id, mixing, pseudonyms, quality

DOCS = "doc_id long, text string, lang string, source string, score string"
ENGLISH = "the cat sat on the mat and the dog slept by the warm fire "
GERMAN = "der hund schläft auf dem sofa und die katze sitzt vor der tür "


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, None, "a", "x") for i, t in enumerate(texts)], DOCS)


def test_languages_are_told_apart_and_odd_texts_are_unknown(spark):
    train = spark.createDataFrame(
        [(i, ENGLISH * 3, "en", "a", "x") for i in range(3)] + [(9, GERMAN * 3, "de", "a", "x"), (10, None, "de", "a", "x"), (11, "x", None, "a", "x")], DOCS)
    profiles = language_id.train_profiles(train)
    assert profiles.languages == ["de", "en"]
    texts = ["The dog sat by the fire.", "Die Katze schläft vor der Tür", None, "", "12 !? 34", ENGLISH * 2000]
    found = {r.doc_id: r for r in language_id.identify(_docs(spark, texts), profiles).collect()}
    assert [found[i].lang_pred for i in range(6)] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in found.values()) and found[2].score == 0
    none = language_id.train_profiles(train.limit(0))
    assert [r.lang_pred for r in language_id.identify(_docs(spark, ["some text"]), none).collect()] == ["und"]


def _plain_counts(text):
    words = re.findall(quality.WORD, text or "")
    lines = [x for x in (text or "").split("\n") if re.search(quality.WORD, x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    again = {w for w, n in Counter(windows).items() if n > 1}
    covered = {i + k for i, w in enumerate(windows) if w in again for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_quality_counts_equal_a_plain_count(spark):
    texts = [None, "", " \n\t ", "one", "a b c", "a b c a b c", "x y é😀 z", "a\nb\na\n\n \nb\r\nb", "| # * $ % & < >", "w " * 5000, ENGLISH * 9]
    docs = _docs(spark, texts)
    trusted = spark.createDataFrame([(10,), (10,)], "doc_id long").distinct()
    rows = {r.doc_id: r for r in quality.rate_quality(docs, trusted).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _plain_counts(text), text
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    assert quality.rate_quality(docs.limit(0), trusted).count() == 0


def test_texts_unlike_the_trusted_ones_are_rejected(spark):
    words = [f"w{i}" for i in range(400)]
    good = [" ".join(words[i : i + 80]) + "." for i in range(0, 300, 10)]
    bad = [" ".join(f"{w}%%%" for w in words[i : i + 80]) for i in range(0, 300, 50)]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 30, 2)] + [(1, 1, 1), (None, 1, 0), (31, 0, 0)], "doc_id long, quality int, toxic int")
    rated = quality.rate_quality(_docs(spark, good + bad), quality.trusted_ids(labels)).collect()
    assert [r.kept for r in sorted(rated, key=lambda r: r.doc_id)] == [True] * 30 + [False] * 6


#: Made-up personal data.
PERSONAL = [
    "write to anna.b7@mail.example.com or +1 (017) 555-7713, card 4845168114407329.",
    "born 1984-02-29, host 97.51.17.173, number 078-05-1120, token = \"04dbebab91ab8568\"",
    "again anna.b7@mail.example.com and 4845168114407329",
]


def test_pseudonyms_keep_format_and_links_and_can_be_reversed(spark):
    plain = [None, "", "no data here", "2024-02-30 300.1.1.1 4845168114407328 v1.2.3", "12:30 on 3/4"]
    docs = _docs(spark, PERSONAL + plain)
    hidden = pseudonyms.pseudonymize(docs, "key")
    out = [r.text for r in hidden.orderBy("doc_id").collect()]
    assert out[3:] == plain
    for before, after in zip(PERSONAL, out, strict=False):
        assert re.sub(r"[a-z]", "a", re.sub(r"\d+", "9", before)) == re.sub(r"[a-z]", "a", re.sub(r"\d+", "9", after)) or "token" in before
        assert before != after
    cards = [re.findall(r"\d{16}", out[i])[0] for i in (0, 2)]
    assert cards[0] == cards[1] != "4845168114407329"
    assert spark.range(1).select(F.call_function("luhn_check", F.lit(cards[0]))).first()[0]
    assert re.findall(r"\S+@\S+", out[0]) == re.findall(r"\S+@\S+", out[2])
    assert spark.sql(f"select try_cast('{re.findall(r'born ([0-9-]+)', out[1])[0]}' as date) is not null").first()[0]
    assert [r.text for r in pseudonyms.pseudonymize(hidden, "key", reverse=True).orderBy("doc_id").collect()] == PERSONAL + plain
    assert [r.text for r in pseudonyms.pseudonymize(docs, "other").orderBy("doc_id").collect()] != out


def test_neighbouring_values_are_each_replaced(spark):
    # Made-up personal data; each part in brackets is one value, the rest must stay.
    marked = [
        "[+1 (017) 555-7713] [97.51.17.173]", "[078-05-1120]. 3 [1984-02-29]", "[4845168114407329] 12/27", "[4845 1681 1440 7329] 12/27",
        "[4845-1681-1440-7329] 123", "[2020-01-01] 10:30:00", "[2020-01-01]T10:30", "[+49 30 1234567] [2020-01-01] [078-05-1120]",
        "[+33 1 42 68 53 00] 3 [(017) 555-7713] [(018) 555-7714] 10:30", "[6212 3456 7890 1234 569]", "[3782 822463 10005] [4845168114407329]",
    ]
    texts = [re.sub(r"[\[\]]", "", m) for m in marked]
    hidden = pseudonyms.pseudonymize(_docs(spark, texts), "key")
    for m, after in zip(marked, [r.text for r in hidden.orderBy("doc_id").collect()], strict=True):
        shape = "".join(f"({re.sub(r'[0-9]+', '[0-9]+', re.escape(p))})" if i % 2 else re.escape(p) for i, p in enumerate(re.split(r"[\[\]]", m)))
        found = re.fullmatch(shape, after)
        assert found and not set(found.groups()) & set(re.findall(r"\[(.*?)\]", m)), (m, after)
    assert [r.text for r in pseudonyms.pseudonymize(hidden, "key", reverse=True).orderBy("doc_id").collect()] == texts


def test_numeric_dates_and_national_telephone_numbers_are_replaced(spark):
    # Made-up personal data.
    values = ["12/05/1984", "12.05.1984", "31.12.1999", "12/31/1999", "02/29/2000", "5/12/1984", "5/31/1984", "3-4-2001", "212-555-0147", "212 555 0147", "212.555.0147"]
    plain = ["31/02/1984", "13/13/2000", "112-555-0147", "12/05/1784", "1.2.2000.4"]
    texts = [*(f"on {v}, {v} 10:30" for v in values), *plain]
    hidden = pseudonyms.pseudonymize(_docs(spark, texts), "key")
    out = [r.text for r in hidden.orderBy("doc_id").collect()]
    assert out[len(values):] == plain
    for v, after in zip(values, out, strict=False):
        new = re.fullmatch(r"on (.*), \1 10:30", after)[1]
        assert new != v and len(re.split(r"\d+", new)) == 4 and re.findall(r"\D", new) == re.findall(r"\D", v)
    assert [r.text for r in pseudonyms.pseudonymize(hidden, "key", reverse=True).orderBy("doc_id").collect()] == texts


def test_number_permutation_is_one_to_one(spark):
    found = spark.range(17 * 23).select(pseudonyms.permute_number(F.col("id"), (17, 23), "k").alias("p"))
    assert sorted(r.p for r in found.collect()) == list(range(17 * 23))


def test_mix_meets_its_weights_and_is_repeatable(spark):
    docs = spark.range(12000).select(F.col("id").alias("doc_id"), F.expr("case when id % 10 < 8 then 'big' when id % 10 = 8 then 'small' end").alias("source"), F.lit(7).alias("rate"))
    weights = spark.createDataFrame([("big", 1.0), ("small", 2.0), (None, 1.0), ("absent", 5.0)], "source string, weight double")
    mixed = mixing.replicate(docs, mixing.repetition_rates(docs, weights), seed=3)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["big"] == pytest.approx(3000, rel=0.1) and counts["small"] == pytest.approx(6000, rel=0.1)
    assert counts[None] == pytest.approx(3000, rel=0.1)
    again = mixing.replicate(docs.repartition(3), mixing.repetition_rates(docs, weights), seed=3)
    assert mixed.exceptAll(again).isEmpty() and again.exceptAll(mixed).isEmpty()
    assert mixed.columns == ["doc_id", "source", "rate", "copy_no"]
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_large_rates_follow_the_poisson_distribution(spark):
    docs = spark.range(2000).select("id", F.lit("s").alias("source"))
    copies = mixing.replicate(docs, spark.createDataFrame([("s", 50.0)], "source string, rate double")).groupBy("id").count().select(F.mean("count"), F.variance("count")).first()
    assert copies[0] == pytest.approx(50, rel=0.02) and copies[1] == pytest.approx(50, rel=0.15)


def test_one_number_has_one_pseudonym_in_every_form(spark):
    # Card and telephone numbers made up for the test.
    forms = [["4845168114407329", "4845 1681 1440 7329", "4845-1681-1440-7329"],
             ["+1 (017) 555-7713", "+1 017 555 7713", "+1 017-555-7713", "(017) 555-7713"],
             ["212-555-0147", "+1 212-555-0147", "+1 (212) 555-0147", "212.555.0147"],
             ["+49 30 1234 5678", "+493012345678", "+49 (30) 1234-5678"]]
    texts = [f"It is {form} here." for same in forms for form in same]
    hidden = pseudonyms.pseudonymize(_docs(spark, texts), "key")
    out = iter([r.text for r in hidden.orderBy("doc_id").collect()])
    for same in forms:
        found = [next(out) for _ in same]
        digits = {re.sub(r"\D", "", f)[-10:] for f in found}
        assert len(digits) == 1 and digits != {re.sub(r"\D", "", same[0])[-10:]}
        assert [re.sub(r"\d", "0", f) for f in found] == [re.sub(r"\d", "0", f"It is {form} here.") for form in same]
    assert [r.text for r in pseudonyms.pseudonymize(hidden, "key", reverse=True).orderBy("doc_id").collect()] == texts
