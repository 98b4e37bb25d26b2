"""Event-time windows on streams whose late-row dropping does not depend on
how the stream is cut into micro-batches.

Spark's own watermark advances only between micro-batches, so whether a
late row is dropped depends on the batch boundaries. Here every micro-batch is
replayed exactly: the largest event time seen in all earlier batches is
carried in a one-row table per batch, the batch's rows are flagged with the
bucket-parallel watermark replay (:func:`rivulet.operators.watermark.flag_late`)
seeded with that value, and the batch writes

* ``windows/``: the windows that the watermark has passed by now, each exactly
  once, as no row can change them any more,
* ``open/``: the sums so far of the other windows, where the next batch goes on;
  those of earlier batches are deleted,
* ``late/``: the dropped rows (a side table, nothing is lost silently),
* ``_seen/``: the new largest event time.

Every output is written per batch id and replaced when a batch is replayed,
so restarts leave no duplicates. :func:`closed_windows` has what a running job
has reported; :func:`window_totals` adds the windows still open, which the end of
the input closes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.watermark import flag_late
from rivulet.streaming.runner import for_each_batch
from rivulet.streaming.sinks import batch_folder, remove_folder, write_batch


def _seen_before(spark: SparkSession, root: str, batch_id: int) -> int | None:
    if batch_id == 0:
        return None
    row = spark.read.schema("seen_us BIGINT").parquet(batch_folder(f"{root}/_seen", batch_id - 1)).first()
    return None if row is None else row["seen_us"]


def exact_event_windows(stream: DataFrame, root: str, checkpoint: str, *, event_us: Column,
                        order: list[str], bucket: Column, keys: list[str], value: Column,
                        window_seconds: int, delay_seconds: int, late_columns: list[str],
                        keep: Column | None = None, counted: Column | None = None,
                        side: Callable[[DataFrame, int], None] | None = None):
    """A writer that maintains exact event-time window sums under ``root``.

    Rows for which ``keep`` holds take part in the replay (all of them
    advance the watermark); ``value`` is summed per (keys, window) over kept,
    on-time rows for which ``counted`` holds; ``late_columns`` of late counted
    rows go to the side table. ``side(batch, batch_id)`` may write other parts
    of the batch (a quarantine). ``bucket`` must be monotone in ``order``.
    """
    counted = F.lit(True) if counted is None else counted
    written: set[int] = set()  # by this run, which deletes nothing else

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = _seen_before(spark, root, batch_id)
        if batch_id - 2 in written:  # the batch before this one is done, so no replay asks for it
            remove_folder(spark, batch_folder(f"{root}/open", batch_id - 2))
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if side is not None:
                side(batch, batch_id)
            rows = batch if keep is None else batch.where(keep)
            rows = rows.withColumn("_counted", counted).withColumn("_value", value).withColumn("_b", bucket)
            flagged = flag_late(rows, event_us, order, F.col("_b"), window_seconds, delay_seconds,
                                seen_max_us=seen)
            flagged.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                new_seen = flagged.agg(F.max(event_us).alias("m")).first()["m"]
                new_seen = max((s for s in (seen, new_seen) if s is not None), default=None)
                kept = flagged.where(~F.col("late") & F.col("_counted"))
                totals = kept.groupBy(*keys, "window_end_us").agg(F.sum("_value").cast("bigint").alias("total"))
                if batch_id:
                    before = spark.read.schema(totals.schema).parquet(batch_folder(f"{root}/open", batch_id - 1))
                    totals = totals.unionByName(before).groupBy(*keys, "window_end_us").agg(F.sum("total").alias("total"))
                totals = totals.persist(StorageLevel.MEMORY_AND_DISK)
                closed = F.lit(False) if new_seen is None else F.col("window_end_us") <= F.lit(new_seen - delay_seconds * 1_000_000)
                write_batch(totals.where(closed), f"{root}/windows", batch_id)
                write_batch(totals.where(~closed), f"{root}/open", batch_id)
                totals.unpersist()
                late = flagged.where(F.col("late") & F.col("_counted")).select(*late_columns, "window_end_us")
                write_batch(late, f"{root}/late", batch_id)
            finally:
                flagged.unpersist()
            write_batch(spark.createDataFrame([(new_seen,)], "seen_us BIGINT"), f"{root}/_seen", batch_id)
            written.add(batch_id)
        finally:
            batch.unpersist()

    return for_each_batch(stream, step, checkpoint)


def _windows(totals: DataFrame, keys: list[str], window_seconds: int) -> DataFrame:
    start = F.timestamp_micros(F.col("window_end_us") - window_seconds * 1_000_000)
    return totals.select(*keys, start.alias("window_start"), F.timestamp_micros("window_end_us").alias("window_end"), "total")


def closed_windows(spark: SparkSession, root: str, key_schema: str, window_seconds: int) -> DataFrame:
    """The windows reported so far, each once: ``keys..., window_start, window_end, total``."""
    schema = f"{key_schema}, window_end_us BIGINT, total BIGINT, batch_id BIGINT"
    return _windows(spark.read.schema(schema).parquet(f"{root}/windows"), [c.split()[0] for c in key_schema.split(",")], window_seconds)


def window_totals(spark: SparkSession, root: str, key_schema: str, window_seconds: int) -> DataFrame:
    """All windows once the input has ended: the closed ones and those still open."""
    closed = closed_windows(spark, root, key_schema, window_seconds)
    last = spark.read.schema("seen_us BIGINT, batch_id BIGINT").parquet(f"{root}/_seen").agg(F.max("batch_id")).first()[0]
    still_open = spark.read.schema(f"{key_schema}, window_end_us BIGINT, total BIGINT").parquet(batch_folder(f"{root}/open", last))
    return closed.union(_windows(still_open, [c.split()[0] for c in key_schema.split(",")], window_seconds))


def late_rows(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The side table of dropped rows (``schema`` plus ``window_end_us``)."""
    cols = [c.split()[0] for c in schema.split(",")]
    return spark.read.schema(f"{schema}, window_end_us BIGINT, batch_id BIGINT").parquet(f"{root}/late") \
        .select(*cols, "window_end_us")
