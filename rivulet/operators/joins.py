"""Joins with a time bound.

:func:`band_join` matches rows with equal keys whose timestamps differ by
less than a bound. Both sides get a time-bucket column of the bound's width;
the right side is copied into the neighbouring buckets, so every matching
pair meets in exactly one (key, bucket) group. A hot key is thereby cut
into as many groups as it has time buckets, instead of one sort-merge task
comparing all of its rows with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def band_join(left: DataFrame, right: DataFrame, key: str, ts: str, bound_seconds: float,
              left_alias: str = "l", right_alias: str = "r") -> DataFrame:
    """Inner join on ``key`` equality and ``|left.ts - right.ts| < bound``.

    The result keeps both sides' columns under the given aliases.
    """
    width = int(bound_seconds * 1_000_000)
    lb = left.withColumn("_band", F.floor(F.unix_micros(ts) / F.lit(width)).cast("bigint"))
    rb = (right.withColumn("_b0", F.floor(F.unix_micros(ts) / F.lit(width)).cast("bigint"))
          .withColumn("_band", F.explode(F.array(F.col("_b0") - 1, F.col("_b0"), F.col("_b0") + 1)))
          .drop("_b0"))
    lb, rb = lb.alias(left_alias), rb.alias(right_alias)
    cond = ((F.col(f"{left_alias}.{key}") == F.col(f"{right_alias}.{key}"))
            & (F.col(f"{left_alias}._band") == F.col(f"{right_alias}._band"))
            & (F.abs(F.unix_micros(F.col(f"{left_alias}.{ts}")) - F.unix_micros(F.col(f"{right_alias}.{ts}")))
               < F.lit(width)))
    return lb.join(rb, cond, "inner")
