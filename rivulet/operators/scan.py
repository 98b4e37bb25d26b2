"""Running (prefix) aggregates per key that stay parallel under skewed keys.

A plain ``Window.partitionBy(key).orderBy(t)`` puts every row of a key into a
single task, so one hot key (a sensor or user holding a third of all rows)
serialises the job. Here each key's rows are cut into *buckets* by a column
that is monotone in the row order (a slice of arrival time, or a range of a
sequence number):

1. the running aggregate is computed inside each (key, bucket) - one window
   partition per bucket, so a hot key spreads over many tasks;
2. per-(key, bucket) totals are aggregated separately (partial aggregation
   before the shuffle) and turned into an exclusive prefix over earlier
   buckets of the same key - a small table, one row per bucket;
3. the prefix is joined back on (key, bucket) and merged with the
   in-bucket value. The row side is already hash-partitioned on exactly those
   columns by step 1, so only the small side moves (or it is broadcast when
   adaptive execution measures it small enough).

Supported aggregates are those with an associative merge: ``max``, ``min``,
``sum``, ``count`` (non-null values) and ``rows`` (row number).
Keys must be non-null; callers drop null keys first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_bucket"


@dataclass(frozen=True)
class Running:
    """One running aggregate: output column ``out`` = ``fn`` over ``col``."""

    out: str
    fn: str
    col: str | None = None

    def __post_init__(self) -> None:
        if self.fn not in ("max", "min", "sum", "count", "rows"):
            raise ValueError(f"unsupported running aggregate {self.fn!r}")
        if self.fn != "rows" and self.col is None:
            raise ValueError(f"{self.fn} needs a column")


def time_bucket(ts: str | Column, seconds: float) -> Column:
    """Bucket number of a timestamp: whole ``seconds``-long slices of epoch time."""
    c = F.col(ts) if isinstance(ts, str) else ts
    width = int(seconds * 1_000_000)
    return F.floor(F.unix_micros(c) / F.lit(width)).cast("bigint")


def range_bucket(value: str | Column, width: int) -> Column:
    """Bucket number of an integer: ranges of ``width`` consecutive values."""
    c = F.col(value) if isinstance(value, str) else value
    return F.floor(c / F.lit(width)).cast("bigint")


def _window_agg(spec: Running, w) -> Column:
    if spec.fn == "rows":
        return F.count(F.lit(1)).over(w)
    fn = {"max": F.max, "min": F.min, "sum": F.sum, "count": F.count}[spec.fn]
    return fn(F.col(spec.col)).over(w)


def _total(spec: Running) -> Column:
    if spec.fn == "rows":
        return F.count(F.lit(1))
    fn = {"max": F.max, "min": F.min, "sum": F.sum, "count": F.count}[spec.fn]
    return fn(F.col(spec.col))


def _prefix(spec: Running, total: str, w) -> Column:
    fn = {"max": F.max, "min": F.min, "sum": F.sum, "count": F.sum, "rows": F.sum}[spec.fn]
    return fn(F.col(total)).over(w)


def _merge(spec: Running, before: Column, inside: Column) -> Column:
    if spec.fn == "max":
        return F.greatest(before, inside)
    if spec.fn == "min":
        return F.least(before, inside)
    if spec.fn == "sum":
        return (F.when(before.isNull(), inside)
                .when(inside.isNull(), before)
                .otherwise(before + inside))
    return F.coalesce(before, F.lit(0)) + inside


def running_aggregates(df: DataFrame, keys: list[str], order: list[str | Column],
                       bucket: Column, specs: list[Running],
                       previous: bool = False, carried: DataFrame | None = None) -> DataFrame:
    """Append each ``spec.out`` = the aggregate over the key's rows up to and
    including this one in ``order``. With ``previous``, also append
    ``<out>_prev`` = the same aggregate up to the row before (for ``rows`` and
    ``count`` 0, otherwise null, on a key's first row).

    ``order`` must be unique within a key and ``bucket`` monotone in it.
    ``carried`` (keys and one column for each ``out``) holds what earlier rows
    came to; see :func:`carry_totals`.
    """
    b = df.withColumn(_B, bucket)
    part = [*keys, _B]
    upto = (Window.partitionBy(*part).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = (Window.partitionBy(*part).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    for s in specs:
        b = b.withColumn(f"_in_{s.out}", _window_agg(s, upto))
        if previous:
            b = b.withColumn(f"_inprev_{s.out}", _window_agg(s, before))

    totals = (df.withColumn(_B, bucket).groupBy(*part)
              .agg(*[_total(s).alias(f"_tot_{s.out}") for s in specs]))
    if carried is not None:
        earlier = [F.lit(-(1 << 63)).alias(_B), *[F.col(s.out).alias(f"_tot_{s.out}") for s in specs]]
        totals = totals.unionByName(carried.select(*keys, *earlier))
    over_buckets = (Window.partitionBy(*keys) if keys else Window).orderBy(_B) \
        .rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(*part, *[_prefix(s, f"_tot_{s.out}", over_buckets).alias(f"_pre_{s.out}")
                                    for s in specs])
    joined = b.join(prefix, on=part, how="left")
    for s in specs:
        pre = F.col(f"_pre_{s.out}")
        joined = joined.withColumn(s.out, _merge(s, pre, F.col(f"_in_{s.out}")))
        if previous:
            joined = joined.withColumn(f"{s.out}_prev", _merge(s, pre, F.col(f"_inprev_{s.out}")))
    drop = [_B] + [f"_{p}_{s.out}" for s in specs for p in ("in", "inprev", "pre")]
    return joined.drop(*drop)


def carry_totals(df: DataFrame, keys: list[str], specs: list[Running], carried: DataFrame) -> DataFrame:
    """What ``carried`` and the rows of ``df`` come to per key: ``carried`` for the next rows."""
    now = df.groupBy(*keys).agg(*[_total(s).alias(s.out) for s in specs])
    merge = {"max": F.max, "min": F.min}
    return (now.unionByName(carried.select(*keys, *[s.out for s in specs])).groupBy(*keys)
            .agg(*[merge.get(s.fn, F.sum)(s.out).alias(s.out) for s in specs]))


def row_numbers(df: DataFrame, keys: list[str], order: list[str | Column], bucket: Column,
                out: str = "rn", carried: DataFrame | None = None) -> DataFrame:
    """Append the 1-based position of each row within its key in ``order``,
    computed bucket-parallel like :func:`running_aggregates`."""
    return running_aggregates(df, keys, order, bucket, [Running(out, "rows")], carried=carried)


def bucket_seconds_for(df: DataFrame, keys: list[str], ts: str, target_rows: int = 1_000_000,
                       probe_seconds: int = 60, min_seconds: float = 0.001, max_seconds: float = 3600) -> float:
    """A time-bucket width that keeps the densest key's buckets near
    ``target_rows`` rows.

    One aggregate (partially combined on every task, a few columns read)
    finds the most rows any key has in one ``probe_seconds`` slice; the width
    is scaled so that slice would hold ``target_rows``. Small inputs get wide
    buckets (few, cheap prefix rows), large inputs narrow ones (bounded sort
    per task). Results never depend on the width, only parallelism does.
    """
    densest = (df.groupBy(*keys, time_bucket(ts, probe_seconds).alias("_p"))
               .agg(F.count(F.lit(1)).alias("_n"))
               .agg(F.max("_n")).first()[0])
    if not densest:
        return max_seconds
    width = probe_seconds * target_rows / densest
    return float(max(min_seconds, min(max_seconds, width)))


def range_width_for(df: DataFrame, keys: list[str], value: str, target_rows: int = 1_000_000,
                    probe_width: int = 1 << 16, max_width: int = 1 << 40) -> int:
    """The same for range buckets of an integer order column (a sequence)."""
    densest = (df.groupBy(*keys, range_bucket(value, probe_width).alias("_p"))
               .agg(F.count(F.lit(1)).alias("_n"))
               .agg(F.max("_n")).first()[0])
    return max_width if not densest else max(1, min(max_width, int(probe_width * target_rows / densest)))
