"""Stretches of a key's consecutive rows in which a value keeps rising."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rising_runs(rows: DataFrame, keys: list[str], order: list[str], value: str, bucket: Column, carried: DataFrame | None = None,
                keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """One row per run: ``keys``, ``start`` and ``end`` (structs of the ``order``
    columns of its first and last row), ``n``, ``low`` and ``high`` (its first and
    last value), and ``newest``, which is true for the last run of a key. A value
    that is equal or lower starts the next run.

    Keys and values must be non-null and ``bucket`` monotone in ``order``. Runs are
    found inside each bucket, then joined where a bucket's first run goes on from
    the last one before it, so a busy key's rows need not meet in one task. All
    other runs are whole already and stay where they are.
    ``carried`` holds runs of earlier rows, one per key, that may go on here.
    ``keep`` may cache the runs of the buckets, which are read more than once.
    """
    local = rows.select(*keys, F.struct(*order).alias("at"), F.col(value).alias("v"), bucket.alias("_b"))
    by_row = Window.partitionBy(*keys, "_b").orderBy("at")
    local = local.select("*", F.when(F.col("v") > F.lag("v").over(by_row), 0).otherwise(1).alias("_new"),
                         F.lag("v").over(by_row).isNull().alias("_first"), F.lead("v").over(by_row).isNull().alias("_last"))
    parts = keep(local.withColumn("_run", F.sum("_new").over(by_row)).groupBy(*keys, "_b", "_run")
                 .agg(F.min("at").alias("start"), F.max("at").alias("end"), F.count(F.lit(1)).alias("n"),
                      F.min("v").alias("low"), F.max("v").alias("high"),
                      F.max("_first").alias("_first"), F.max("_last").alias("_last")).drop("_run"))

    # Only the first and the last run of a bucket may be parts of longer ones.
    edges = parts.where("_first or _last")
    if carried is not None:
        edges = edges.unionByName(carried.select("*", F.lit(-(1 << 63)).alias("_b"), F.lit(True).alias("_first"), F.lit(True).alias("_last")))
    by_key = Window.partitionBy(*keys).orderBy("_b", "start")
    goes_on = F.col("_first") & F.coalesce(F.col("low") > F.lag("high").over(by_key), F.lit(False))
    edges = edges.withColumn("_goes_on", goes_on)
    opened = F.max(F.when(~F.col("_goes_on"), F.col("start"))).over(by_key.rowsBetween(Window.unboundedPreceding, -1))
    joined = (edges.withColumn("start", F.when(F.col("_goes_on"), opened).otherwise(F.col("start"))).groupBy(*keys, "start")
              .agg(F.max("end").alias("end"), F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))
              .withColumn("newest", F.col("start") == F.max("start").over(Window.partitionBy(*keys))))
    return parts.where("not (_first or _last)").withColumn("newest", F.lit(False)).select(joined.columns).union(joined)
