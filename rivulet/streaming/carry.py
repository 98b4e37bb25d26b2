"""Per-key results that carry a small state from one micro-batch to the next.

Spark rejects ``OVER`` and row-count windows on streams. Here each micro-batch
is an ordinary table: it starts from the state of its keys that earlier batches
left (a few values or rows per key), uses the same native, bucket-parallel
operators as the batch jobs, and writes its results and the new state.

State lies in key buckets. A batch reads and writes only the buckets that its
keys fall into, whatever the number of other keys, and notes which batch wrote
each bucket last. What it replaced is deleted once the next batch starts, as no
replay can ask for it then. A replayed batch starts from the same state and
replaces its own output, so results do not depend on batch boundaries or
restarts as long as rows come in their order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import fresh_dir
from rivulet.streaming.runner import for_each_batch, run_available, stream_session
from rivulet.streaming.sinks import batch_folder, remove_folder, write_batch
from rivulet.tables import stream_table

#: ``step(batch, state, keep)`` returns (results, new state); ``keep`` caches a
#: table that both of them use until the batch is done. ``state`` has the keys of
#: the batch, and others; all of them belong in the new state.
Step = Callable[[DataFrame, DataFrame, Callable[[DataFrame], DataFrame]], tuple[DataFrame, DataFrame]]

#: Key buckets of a job's state. More of them make batches with few keys cheaper
#: and batches with many keys write more files. A job keeps the number it began with.
STATE_BUCKETS = 64
#: Rows of a batch for each shuffle partition, about.
TASK_ROWS = 1 << 18


def key_bucket(keys: list[str], buckets: int = STATE_BUCKETS) -> Column:
    """The state bucket of a row's key."""
    return F.pmod(F.xxhash64(*[F.col(k).cast("string") for k in keys]), F.lit(buckets)).cast("int")


def _versions(spark: SparkSession, root: str, batch_id: int, buckets: int) -> dict[int, int]:
    """Which batch wrote each state bucket last, after batch ``batch_id``."""
    if batch_id < 0:
        return {}
    rows = spark.read.schema("bucket INT, version BIGINT, buckets INT").parquet(batch_folder(f"{root}/_versions", batch_id)).collect()
    if any(r.buckets != buckets for r in rows):
        raise ValueError(f"the state in {root} has {rows[0].buckets} buckets, not {buckets}")
    return {r.bucket: r.version for r in rows}


def _read_buckets(spark: SparkSession, folder: str, schema: str, versions: dict[int, int]) -> DataFrame:
    if not versions:
        return spark.createDataFrame([], schema)
    by_version: dict[int, list[int]] = {}
    for bucket, version in versions.items():
        by_version.setdefault(version, []).append(bucket)
    wanted = F.lit(False)
    for version, own in by_version.items():
        wanted = wanted | (F.col("_version") == version) & F.col("_bucket").isin(own)
    # The names of the two partition columns are out of the way of the state's own.
    return (spark.read.schema(f"{schema}, _version BIGINT, _bucket INT").option("basePath", folder)
            .parquet(*[f"{folder}/_version={v}" for v in sorted(by_version)]).where(wanted).drop("_version", "_bucket"))


def _write_buckets(df: DataFrame, folder: str, version: int, bucket: Column) -> None:
    (df.withColumn("_bucket", bucket).repartition("_bucket").write.mode("overwrite").partitionBy("_bucket")
     .parquet(f"{folder}/_version={int(version)}"))


def carried_job(stream: DataFrame, root: str, checkpoint: str, state_schema: str, step: Step, keys: Iterable[str] | None = None,
                buckets: int = STATE_BUCKETS, sweep: bool = False, results_replace: bool = False,
                side: Callable[[DataFrame, int], None] | None = None):
    """A writer that runs ``step`` on every micro-batch, with results in
    ``root/out`` and the state in ``root/state``.

    ``keys`` (by default the first column of the state) are columns of the stream
    and of the state. With ``sweep``, every batch goes through all of the state,
    for steps that drop keys as time passes. With ``results_replace``, results
    have a column ``bucket``, and a batch's results replace all earlier ones of
    the buckets it touches (:func:`current_results`). ``side(batch, batch_id)`` may
    write other parts of the batch (a quarantine).
    """
    keys = list(keys or [state_schema.split()[0]])
    written: set[int] = set()  # by this run, which deletes nothing else
    replaced: list[tuple[int, int]] = []

    def run(batch: DataFrame, batch_id: int) -> None:
        spark, kept = batch.sparkSession, []
        slots = int(spark.conf.get("spark.sql.shuffle.partitions"))

        def keep(df: DataFrame) -> DataFrame:
            kept.append(df.persist(StorageLevel.MEMORY_AND_DISK))
            return df

        # This batch starts, so the one before it is done for good.
        for version, bucket in replaced:
            for table in ("state", "out")[: 1 + results_replace]:
                remove_folder(spark, f"{root}/{table}/_version={version}/_bucket={bucket}")
        replaced.clear()
        if batch_id - 2 in written:
            remove_folder(spark, batch_folder(f"{root}/_versions", batch_id - 2))

        before = _versions(spark, root, batch_id - 1, buckets)
        try:
            batch = keep(batch)
            # Batches are not planned adaptively, so a large one needs more tasks from the start.
            spark.conf.set("spark.sql.shuffle.partitions", max(slots, -(-batch.count() // TASK_ROWS)))
            if side is not None:
                side(batch, batch_id)
            touched = range(buckets) if sweep else [r[0] for r in batch.select(key_bucket(keys, buckets)).distinct().collect()]
            state = _read_buckets(spark, f"{root}/state", state_schema, {b: before[b] for b in touched if b in before})
            results, after = step(batch, state, keep)
            if results_replace:
                _write_buckets(results, f"{root}/out", batch_id, F.col("bucket"))
            else:
                write_batch(results, f"{root}/out", batch_id)
            _write_buckets(after, f"{root}/state", batch_id, key_bucket(keys, buckets))
            now = [(b, v, buckets) for b, v in {**before, **dict.fromkeys(touched, batch_id)}.items()]
            write_batch(spark.createDataFrame(now, "bucket INT, version BIGINT, buckets INT").coalesce(1), f"{root}/_versions", batch_id)
            written.add(batch_id)
            replaced.extend((before[b], b) for b in touched if before.get(b) in written)
        finally:
            for df in kept:
                df.unpersist()
            spark.conf.set("spark.sql.shuffle.partitions", slots)

    return for_each_batch(stream, run, checkpoint)


def results_of(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The results of all batches."""
    return spark.read.schema(f"{schema}, batch_id BIGINT").parquet(f"{root}/out").drop("batch_id")


def _last_versions(spark: SparkSession, root: str) -> dict[int, int]:
    notes = spark.read.schema("bucket INT, version BIGINT, batch_id BIGINT").parquet(f"{root}/_versions")
    rows = notes.groupBy("bucket").agg(F.max("version").alias("version")).collect()  # one for each bucket
    return {r.bucket: r.version for r in rows}


def last_state(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The state of all keys after the last batch."""
    return _read_buckets(spark, f"{root}/state", schema, _last_versions(spark, root))


def current_results(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The newest results of every bucket, for jobs whose results replace earlier ones."""
    return _read_buckets(spark, f"{root}/out", schema, _last_versions(spark, root))


def drain(spark: SparkSession, data_dir: str, table: str, state_schema: str, step: Step,
          prepare: Callable[[DataFrame], DataFrame] | None = None, **options) -> str:
    """Run a stored table through :func:`carried_job`, after ``prepare``; return the job's folder."""
    root = fresh_dir(spark, f"carried-{table.replace('_', '-')}")
    stream = stream_table(stream_session(spark), data_dir, table)
    run_available(carried_job(prepare(stream) if prepare else stream, root, f"{root}/_checkpoint", state_schema, step, **options))
    return root
