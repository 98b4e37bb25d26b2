"""Replaying a watermark over a stored stream, to find the rows it drops.

A streaming window aggregate with a bounded-disorder watermark drops a row
when the watermark has already passed the end of the row's window. In the
replay, the watermark before a row is the largest event time among all earlier
rows (in arrival order) minus the allowed delay. "Earlier rows" spans every
key, so this is a global prefix maximum; it is computed bucket-parallel over
arrival-time buckets (see :mod:`rivulet.operators.scan`) instead of in one
unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.scan import Running, running_aggregates


def flag_late(df: DataFrame, event_us: Column, order: list[str | Column], bucket: Column,
              window_seconds: int, delay_seconds: int, seen_max_us: int | None = None) -> DataFrame:
    """Append ``window_end_us`` (end of the row's epoch-aligned tumbling
    window, in epoch microseconds), ``watermark_us`` (the watermark before the
    row, null for the first row) and ``late``.

    ``seen_max_us`` is the largest event time of rows that came before ``df``
    (earlier micro-batches of a stream), or None at the start."""
    size = window_seconds * 1_000_000
    out = df.withColumn("_ev", event_us)
    out = running_aggregates(out, [], order, bucket, [Running("_maxev", "max", "_ev")], previous=True)
    before = F.col("_maxev_prev")
    if seen_max_us is not None:
        before = F.greatest(before, F.lit(int(seen_max_us)))
    wm = before - F.lit(delay_seconds * 1_000_000)
    end = F.col("_ev") - F.pmod(F.col("_ev"), F.lit(size)) + F.lit(size)
    return (out.withColumn("window_end_us", end)
            .withColumn("watermark_us", wm)
            .withColumn("late", F.coalesce(F.col("window_end_us") <= F.col("watermark_us"), F.lit(False)))
            .drop("_ev", "_maxev", "_maxev_prev"))
