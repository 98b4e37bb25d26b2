"""Word-count jobs: one filtered read feeding two sinks."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.files import read_csv_folder, write_csv_folder

WORD_SCHEMA = "cnt INT, word STRING"


def union_two_sinks(spark: SparkSession, first_dir: str, second_dir: str, sink1_dir: str, sink2_dir: str,
                    prefix: str = "F") -> DataFrame:
    """Write the words of ``first_dir`` that start with ``prefix`` (a
    case-sensitive ``LIKE 'F%'``) to sink 1, and those plus every row of
    ``second_dir`` to sink 2; return both sinks read back with a ``sink`` column.

    The filtered first folder is read once and kept for both writes. The two
    writes are separate commits: a failure between them leaves sink 1 written
    and sink 2 not.
    """
    pattern = prefix.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_") + "%"
    first = read_csv_folder(spark, first_dir, WORD_SCHEMA).where(F.col("word").like(pattern))
    first.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_csv_folder(first, sink1_dir)
        write_csv_folder(first.unionAll(read_csv_folder(spark, second_dir, WORD_SCHEMA)), sink2_dir)
    finally:
        first.unpersist()
    one = read_csv_folder(spark, sink1_dir, WORD_SCHEMA).select(F.lit(1).alias("sink"), "cnt", "word")
    two = read_csv_folder(spark, sink2_dir, WORD_SCHEMA).select(F.lit(2).alias("sink"), "cnt", "word")
    return one.unionAll(two)
