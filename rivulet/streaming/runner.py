"""Starting streaming queries and running them over what is available.

Production jobs run with a processing-time trigger and never stop. For
back-fills and tests, :func:`run_available` processes everything the source
holds (``availableNow``), waits until it is done, and re-raises a failure.
Restarting with the same checkpoint location resumes after the last
committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rivulet.sources.clicks import REPEATED_KEYS


def stream_session(spark: SparkSession, partitions: int | None = None) -> SparkSession:
    """A child session for starting streaming queries.

    Streaming plans do not use adaptive execution: every shuffle of a
    micro-batch (also inside ``foreachBatch``) has exactly
    ``spark.sql.shuffle.partitions`` tasks, and a stateful query (aggregation,
    stream-stream join, per-key state) fixes that many state partitions when
    it first starts, each with its own state files and commits. The child
    session shares the application but sets the number to ``partitions``
    (default: the cluster's task slots), leaving the caller's session as it
    is. The number of state partitions is recorded in the checkpoint, so
    restarts keep it.
    """
    child = spark.newSession()
    n = partitions or spark.sparkContext.defaultParallelism
    child.conf.set("spark.sql.shuffle.partitions", str(n))
    child.conf.set(REPEATED_KEYS, "true")
    return child


def run_available(writer: DataStreamWriter, timeout_seconds: float | None = None) -> StreamingQuery:
    """Start ``writer`` with an ``availableNow`` trigger and wait for it, without a
    time limit unless one is given."""
    q = writer.trigger(availableNow=True).start()
    if timeout_seconds is None:
        q.awaitTermination()
    elif not q.awaitTermination(timeout_seconds):
        q.stop()
        raise TimeoutError(f"streaming query {q.name or q.id} did not finish in {timeout_seconds}s")
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q


def for_each_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                   name: str | None = None, output_mode: str = "append") -> DataStreamWriter:
    """A writer that hands every micro-batch to ``fn(batch, batch_id)``."""
    w = (stream.writeStream.outputMode(output_mode)
         .option("checkpointLocation", checkpoint)
         .foreachBatch(fn))
    return w.queryName(name) if name else w
