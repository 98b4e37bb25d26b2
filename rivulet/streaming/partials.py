"""Additive results on streams: partial sums per micro-batch, merged on read.

When a result is a sum over groups (counts per window, views per pane and
item), every micro-batch can write its own partial sums - one aggregation,
combined on every task before the shuffle - and the final result is the sum
of the partials. Nothing is dropped as late, the result does not depend on
how the stream is cut into batches, and a replayed batch replaces its own
partials.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.streaming.runner import for_each_batch
from rivulet.streaming.sinks import write_batch


def partial_sums_job(stream: DataFrame, root: str, checkpoint: str, groups: list[Column],
                     sums: dict[str, Column], prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A writer of per-batch partial sums of ``sums`` per ``groups``."""

    def step(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch) if prepare else batch
        part = rows.groupBy(*groups).agg(*[F.sum(c).cast("bigint").alias(n) for n, c in sums.items()])
        write_batch(part, f"{root}/partials", batch_id)

    return for_each_batch(stream, step, checkpoint)


def merged_sums(spark: SparkSession, root: str, group_schema: str, sum_names: list[str]) -> DataFrame:
    """The partials added up per group."""
    groups = [c.split()[0] for c in group_schema.split(",")]
    schema = ", ".join([group_schema, *[f"{n} BIGINT" for n in sum_names], "batch_id BIGINT"])
    parts = spark.read.schema(schema).parquet(f"{root}/partials")
    return parts.groupBy(*groups).agg(*[F.sum(n).alias(n) for n in sum_names])
