"""Time windows: tumbling, hopping/sliding and gap-based sessions.

Tumbling and hopping windows use Spark's ``window`` expression (epoch-aligned,
half-open), grouped together with the key so that a hot key's rows spread over
many (key, window) groups with partial aggregation before the shuffle.

Sessions are built bucket-parallel: :func:`sessions` cuts each key's rows into
time buckets, sessionises every (key, bucket) on its own, and then stitches
the partial sessions that touch across bucket edges. A single very active key
therefore never lands in one task, unlike ``session_window``, which needs all
rows of a key together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.scan import time_bucket


def window_bounds(ts: str, size: str, slide: str | None = None) -> Column:
    """Spark's epoch-aligned half-open window struct (``start``, ``end``)."""
    return F.window(ts, size, slide) if slide else F.window(ts, size)


def tumble_start(ts: str | Column, seconds: int) -> Column:
    """Start of the epoch-aligned ``seconds``-long window holding ``ts``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    us = F.unix_micros(c)
    width = seconds * 1_000_000
    return F.timestamp_micros(us - F.pmod(us, F.lit(width)))


def sessions(df: DataFrame, keys: list[str], ts: str, gap_seconds: int,
             sums: dict[str, Column], bucket_seconds: int = 60) -> DataFrame:
    """One row per (keys, session): ``session_start`` = first ``ts``,
    ``session_end`` = last ``ts`` + gap, and each ``sums[name]`` summed over the
    session's rows. Rows at most ``gap_seconds`` apart share a session.

    Keys must be non-null; ``ts`` must be non-null.
    """
    gap = gap_seconds * 1_000_000
    names = list(sums)
    rows = df.select(*keys, F.unix_micros(F.col(ts)).alias("_us"),
                     time_bucket(F.col(ts), bucket_seconds).alias("_b"),
                     *[sums[n].alias(n) for n in names])

    # 1. sessions inside each (key, bucket)
    w = Window.partitionBy(*keys, "_b").orderBy("_us")
    starts = F.when(F.lag("_us").over(w).isNull()
                    | (F.col("_us") - F.lag("_us").over(w) > gap), 1).otherwise(0)
    local = rows.withColumn("_new", starts).withColumn(
        "_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    partial = (local.groupBy(*keys, "_b", "_sid")
               .agg(F.min("_us").alias("_p_start"), F.max("_us").alias("_p_end"),
                    *[F.sum(n).alias(n) for n in names]))

    # 2. per bucket: does its first partial session continue the previous
    #    bucket's last one, and which session is open at the bucket's end?
    per_bucket = (partial.groupBy(*keys, "_b")
                  .agg(F.min("_p_start").alias("_first"), F.max("_p_end").alias("_last"),
                       F.max("_p_start").alias("_last_start"), F.count(F.lit(1)).alias("_n")))
    wb = Window.partitionBy(*keys).orderBy("_b")
    prev_last = F.lag("_last").over(wb)
    per_bucket = per_bucket.withColumn(
        "_joins", F.coalesce(F.col("_first") - prev_last <= gap, F.lit(False)))
    # Start of the session open at the end of this bucket, when known locally.
    per_bucket = per_bucket.withColumn(
        "_break", F.when((F.col("_n") > 1) | ~F.col("_joins"), F.col("_last_start")))
    per_bucket = per_bucket.withColumn(
        "_carry", F.max("_break").over(wb.rowsBetween(Window.unboundedPreceding, -1)))

    # 3. each partial session's final session start; then merge
    j = partial.join(per_bucket.select(*keys, "_b", "_first", "_joins", "_carry"),
                     on=[*keys, "_b"], how="inner")
    j = j.withColumn("_start", F.when((F.col("_p_start") == F.col("_first")) & F.col("_joins"),
                                      F.col("_carry")).otherwise(F.col("_p_start")))
    merged = (j.groupBy(*keys, "_start")
              .agg(F.max("_p_end").alias("_end"), *[F.sum(n).alias(n) for n in names]))
    return merged.select(
        *keys,
        F.timestamp_micros(F.col("_start")).alias("session_start"),
        F.timestamp_micros(F.col("_end") + F.lit(gap)).alias("session_end"),
        *names,
    )


def merge_sessions(parts: DataFrame, keys: list[str], gap_seconds: int, sums: list[str]) -> DataFrame:
    """Merge sessions computed over separate parts of the input (for example
    one per micro-batch) into the sessions of the whole input.

    Each part's sessions are intervals ``[session_start, session_end - gap]``
    of connected rows. Sorted by start, an interval opens a new session only
    when it starts more than ``gap`` after the furthest end seen before it;
    otherwise some row of the earlier intervals lies within ``gap`` of it.
    The input is sessions, not rows, so it is small next to the rows.
    """
    gap = gap_seconds * 1_000_000
    p = parts.select(*keys, F.unix_micros("session_start").alias("_s"),
                     (F.unix_micros("session_end") - F.lit(gap)).alias("_l"), *sums)
    w = Window.partitionBy(*keys).orderBy("_s", "_l")
    reach = F.max("_l").over(w.rowsBetween(Window.unboundedPreceding, -1))
    p = p.withColumn("_new", F.when(reach.isNull() | (F.col("_s") - reach > gap), 1).otherwise(0))
    p = p.withColumn("_g", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    merged = p.groupBy(*keys, "_g").agg(F.min("_s").alias("_s"), F.max("_l").alias("_l"),
                                        *[F.sum(n).alias(n) for n in sums])
    return merged.select(*keys, F.timestamp_micros("_s").alias("session_start"),
                         F.timestamp_micros(F.col("_l") + F.lit(gap)).alias("session_end"),
                         *[F.col(n).cast("bigint").alias(n) for n in sums])
