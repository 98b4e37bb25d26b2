"""Idempotent micro-batch writers.

``foreachBatch`` gives at-least-once delivery: after a failure the last batch
is replayed with the same id. Each writer here makes a replay harmless by
replacing exactly what that batch id wrote before.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={int(batch_id)}"


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet",
                options: dict[str, str] | None = None) -> None:
    """Write one micro-batch into its own folder, replacing a partial earlier
    attempt of the same batch."""
    (df.write.mode("overwrite").format(fmt).options(**(options or {}))
     .save(batch_folder(root, batch_id)))


def write_split(batch: DataFrame, batch_id: int, flag: str, good_cols: list[str], good_root: str,
                bad_cols: list[str], bad_root: str, good_fmt: str = "parquet",
                good_options: dict[str, str] | None = None) -> None:
    """Write the rows where ``flag`` holds to ``good_root`` and the others (the
    quarantine) to ``bad_root``, both idempotently per batch id. The batch is
    persisted so the source is read once for both outputs."""
    batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_batch(batch.where(F.col(flag)).select(*good_cols), good_root, batch_id, good_fmt, good_options)
        write_batch(batch.where(~F.col(flag)).select(*bad_cols), bad_root, batch_id)
    finally:
        batch.unpersist()


def remove_folder(spark, path: str) -> None:
    """Delete a folder that the calling job wrote itself, on any file system."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
