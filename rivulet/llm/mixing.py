"""Mixing sources to target weights by Poisson replication.

A source that should make up more of the mix than it does is repeated, one that
should make up less is thinned: each document appears a Poisson-distributed
number of times whose mean is its source's repetition rate. The number comes
from inverting the distribution at a hash of the document, so a rerun or a
retried task repeats it exactly. The copies are then shuffled globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import land, let, read_corpus

#: A rate above this is drawn as a sum of draws with smaller means, which has
#: the same distribution and keeps exp(-mean) and the table of it in range.
_MEAN_AT_ONCE = 16.0


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) from the hash of ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def tempered_weights(docs: DataFrame, source_col: str = "source", exponent: float = 0.5) -> DataFrame:
    """Target weights proportional to a power of each source's size."""
    return (docs.groupBy(F.col(source_col).alias("source")).count()
            .select("source", F.pow("count", F.lit(exponent)).alias("weight")))


def repetition_rates(docs: DataFrame, weights: DataFrame, source_col: str = "source",
                     size_factor: float = 1.0) -> DataFrame:
    """``source`` and ``rate``: the mean number of copies of each document.

    The mix has about ``size_factor`` times the rows of ``docs``. Sources that
    ``weights`` (source, weight) does not name, or names with a null or
    negative weight, get rate 0. A null source is a source like any other.
    """
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.count(F.lit(1)).alias("rows"))
    given = weights.groupBy(F.col("source").alias("named")).agg(F.sum(F.greatest("weight", F.lit(0.0))).alias("weight"))
    both = land(sizes.join(given, F.col("source").eqNullSafe(F.col("named")), "left")
                .select("source", "rows", F.coalesce("weight", F.lit(0.0)).alias("weight")), "source-sizes")
    total = both.agg(F.sum("weight").alias("weight"), F.sum("rows").alias("rows")).first()
    scale = size_factor * total.rows / total.weight if total.weight else 0.0
    return both.select("source", (F.col("weight") * scale / F.col("rows")).alias("rate"))


def _draw(key: Column, parts: Column, cdf: Column) -> Column:
    """Poisson draws for ``parts`` equal shares of the mean, added up."""
    one = lambda part: F.size(F.filter(cdf, lambda c: c <= _uniform(key, part)))
    return F.aggregate(F.sequence(F.lit(1), parts), F.lit(0), lambda total, part: total + one(part))


def replicate(docs: DataFrame, rates: DataFrame, source_col: str = "source", seed: int = 0) -> DataFrame:
    """The mixed corpus: the columns of ``docs`` and ``copy_no``, from 1 on.

    All columns together identify a document, so rows that are equal in every
    column get the same number of copies. Null ids and texts are values like
    any other. An existing column ``copy_no`` is replaced.

    Rates are joined by size: Spark broadcasts the landed table of rates while
    it is small, and otherwise joins by shuffling, splitting a hot source.
    """
    docs = docs.drop("copy_no")
    part_mean = lambda: F.col("rate") / F.col("__parts")
    # Cumulative probabilities of 0, 1, 2, ... for one share of the mean, up to where they reach 1.
    steps = F.sequence(F.lit(1), (part_mean() + 12 * F.sqrt(part_mean()) + 24).cast("int"))
    start = F.struct(F.exp(-part_mean()).alias("p"), F.array(F.exp(-part_mean())).alias("cdf"))
    cdf = F.aggregate(steps, start, lambda a, k: let(a["p"] * part_mean() / k, lambda p: F.struct(
        p.alias("p"), F.concat(a["cdf"], F.array(F.element_at(a["cdf"], -1) + p)).alias("cdf"))), lambda a: a["cdf"])
    table = land(rates.where("rate > 0")
                 .withColumn("__parts", F.greatest(F.lit(1), F.ceil(F.col("rate") / _MEAN_AT_ONCE)).cast("int"))
                 .select(F.col("source").alias("__source"), "__parts", cdf.alias("__cdf")), "source-rates")
    key = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in docs.columns])
    keyed = docs.withColumn("__key", key)
    copies = (keyed.join(table, keyed[source_col].eqNullSafe(table["__source"]))
              .withColumn("__copies", _draw(F.col("__key"), F.col("__parts"), F.col("__cdf")))
              .where("__copies > 0")
              .withColumn("copy_no", F.explode(F.sequence(F.lit(1), F.col("__copies")))))
    place = F.xxhash64(F.lit("place"), "__key", "copy_no")
    return (copies.withColumn("__place", place).repartition(F.col("__place")).sortWithinPartitions("__place")
            .select(*[F.col(f"`{c}`") for c in docs.columns], "copy_no"))


def mix_sources(docs: DataFrame, exponent: float = 0.5, seed: int = 0) -> DataFrame:
    """Mix ``docs`` so that each source weighs a power of its size."""
    return replicate(docs, repetition_rates(docs, tempered_weights(docs, exponent=exponent)), seed=seed)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, mixed to the square roots of their sources' sizes."""
    return mix_sources(read_corpus(spark, data_dir, "documents"))
