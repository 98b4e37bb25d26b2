"""Quality rules: length and repetition counts, and a likelihood-ratio filter.

The filter compares two multinomials over hashed n-grams (single tokens and
pairs): one of documents that people have marked as good, one of the whole raw
corpus. A document's score is the mean over its n-grams of the log ratio of the
two probabilities; below a fixed threshold it is rejected. The decision depends
on the document and the two tables only, so it is the same in every run.

All expressions are native: texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import let, read_corpus

#: Words are runs of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
#: n-gram features: runs of letters and digits, and runs of other visible characters.
TOKEN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"
BUCKETS = 1 << 14
#: Marked documents learned from at most: those with the smallest hashes of their ids.
TRUSTED_DOCUMENTS = 20_000
PRIOR = 1024
THRESHOLD = -0.25


def _bucket(*words: Column) -> Column:
    return F.pmod(F.xxhash64(*words), F.lit(BUCKETS)).cast("int")


def ngram_buckets(text: Column) -> Column:
    """Bucket numbers of all tokens and neighbouring token pairs of a text."""
    return let(F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0)), lambda tokens: F.concat(
        F.transform(tokens, lambda t: _bucket(t)),
        F.transform(tokens, lambda t, i: _bucket(F.get(tokens, i - 1), F.lit(" "), t))))


def trusted_ids(labels: DataFrame, most: int = TRUSTED_DOCUMENTS) -> DataFrame:
    """Ids of up to ``most`` documents marked good and not toxic, in hash order."""
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null")
    return good.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def log_ratios(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row with ``ratios``: for each bucket, the log of its probability in
    trusted documents over that in all documents. The first is smoothed by
    ``PRIOR`` n-grams that are spread as in all documents.

    Every n-gram of every document is counted. ``trusted`` holds ``doc_id`` of
    at most ``TRUSTED_DOCUMENTS`` documents, which bounds what is broadcast.
    """
    marks = F.broadcast(trusted.select("doc_id", F.lit(1).alias("__good")))
    grams = (docs.select("doc_id", "text").join(marks, "doc_id", "left")
             .select(F.coalesce("__good", F.lit(0)).alias("good"), F.explode(ngram_buckets(F.col("text"))).alias("bucket")))
    counts = grams.groupBy("bucket").agg(F.count(F.lit(1)).alias("raw"), F.sum("good").alias("good"))
    spark = docs.sparkSession
    every = (spark.range(BUCKETS).select(F.col("id").cast("int").alias("bucket")).join(counts, "bucket", "left")
             .na.fill(0, ["raw", "good"]))
    one = every.agg(F.array_sort(F.collect_list(F.struct("bucket", "good", "raw"))).alias("b"),
                    F.sum("good").alias("all_good"), F.sum("raw").alias("all_raw"))
    share = lambda b: (b["raw"] + 1) / (F.col("all_raw") + BUCKETS)
    return one.select(F.transform("b", lambda b: F.log(
        (b["good"] / share(b) + PRIOR) / (F.col("all_good") + PRIOR))).alias("ratios"))


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more.

    Windows are compared by 64-bit hashes. Only a text in which some hash
    repeats has its windows sorted, which brings equal ones together.
    """
    def in_repeats(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = lambda s: F.transform(
            F.filter(F.transform(s, lambda x, k: F.struct(
                x["i"].alias("i"),
                (F.get(s, k - 1)["h"].eqNullSafe(x["h"]) | F.get(s, k + 1)["h"].eqNullSafe(x["h"])).alias("again"))),
                lambda x: x["again"]), lambda x: x["i"])
        covered = lambda at: F.size(F.array_distinct(F.concat(
            at, F.transform(at, lambda i: i + 1), F.transform(at, lambda i: i + 2))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            let(let(placed, starts), covered))

    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                          lambda w, i: F.xxhash64(w, F.lit(" "), F.get(words, i + 1), F.lit(" "), F.get(words, i + 2)))
    return let(windows, in_repeats)


def text_counts(text: Column) -> Column:
    """A struct of the counts that the base rules use; all 0 for a null text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    dup_lines = let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    symbols = F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))
    return let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        symbols.cast("long").alias("n_symbols"),
        dup_lines.cast("long").alias("n_dup_lines"),
        _repeated_words(words).cast("long").alias("n_repeat_words")))


def rate_quality(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with its counts, ``base_failed``, ``llr`` and ``kept``.

    ``base_failed``: under 50 words, or more than half of the words lie in
    repeated three-word windows. ``llr`` is the length-normalised log ratio; 0
    for a text without tokens. ``kept``: passed the base rules and ``llr`` is
    at least ``threshold``. Rows stay as they are, repeated ones and null ids
    included; columns of the same names are replaced.
    """
    ratios = log_ratios(docs, trusted)
    score = let(F.struct(ngram_buckets(F.coalesce("text", F.lit(""))).alias("b"), F.col("__ratios").alias("r")), lambda x: F.aggregate(
        x["b"], F.lit(0.0), lambda total, b: total + F.get(x["r"], b)) / F.greatest(F.size(x["b"]), F.lit(1)))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def verdict(x: Column) -> Column:
        counts = x["counts"]
        failed = (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])
        return F.struct(*[counts[n].alias(n) for n in names], failed.alias("base_failed"), (~failed & (x["llr"] >= threshold)).alias("kept"), x["llr"].alias("llr"))

    # One value holds all results, so a filter on one of them computes them once.
    rated = let(F.struct(text_counts(F.col("text")).alias("counts"), score.alias("llr")), verdict)
    return (docs.withColumn("__ratios", ratios.scalar()).withColumn("__rated", rated)
            .withColumns({n: F.col(f"__rated.{n}") for n in (*names, "base_failed", "kept", "llr")}).drop("__rated", "__ratios"))


def rate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    trusted = trusted_ids(read_corpus(spark, data_dir, "labels"))
    return rate_quality(read_corpus(spark, data_dir, "documents"), trusted).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "llr")
