"""Small helpers of the corpus jobs: landed tables and native expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import fresh_dir

#: Bits of the bitmap of listed keys: for each key, and at most (32 MB).
KEY_BITS, MOST_KEY_BITS = 32, 1 << 28


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of the corpus folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def land(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    Later steps then start from files that every executor sees: a lost
    executor costs its running tasks only, and the planner knows the size.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_possible(rows: DataFrame, key: str, listed: DataFrame) -> DataFrame:
    """``rows`` with ``__possible``: false only where ``key`` is not among the values of
    the one column of ``listed``, a landed table.

    Each listed value sets one bit of a bitmap that every task gets. Most rows without
    a match are told apart by it where they are read, and need not be shuffled for a join.
    """
    size = min(MOST_KEY_BITS, KEY_BITS * max(1, listed.count()))
    place = lambda column: F.pmod(F.xxhash64(f"`{column}`"), F.lit(size)) + 1
    bits = (listed.select(place(listed.columns[0]).alias("place")).groupBy(F.bitmap_bucket_number("place").alias("__bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("__bits")))
    bit = F.bitmap_bit_position(place(key))
    byte = F.conv(F.hex(F.substr("__bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.join(F.broadcast(bits), F.bitmap_bucket_number(place(key)) == F.col("__bucket"), "left")
    return found.withColumn("__possible", F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))).drop("__bucket", "__bits")


def shared_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows that begin with a key and a node and are sorted by them, those whose
    key has more than one node, each once. Only the last row waits for the next batch."""
    held, met = None, False
    for batch in batches:
        rows = pa.Table.from_batches([held, batch] if held else [batch]).combine_chunks()
        key, node = rows.column(0).to_numpy(), rows.column(1).to_numpy()
        own = np.append(True, (key[1:] != key[:-1]) | (node[1:] != node[:-1]))
        rows, key = rows.filter(pa.array(own)), key[own]
        if not len(key):
            continue
        same = key[1:] == key[:-1]
        before = np.append(met, same)
        yield from rows.slice(0, len(key) - 1).filter(pa.array(before[:-1] | same)).to_batches()
        held, met = rows.slice(len(key) - 1).combine_chunks().to_batches()[0], bool(before[-1])
    if met:
        yield held


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def text_bucket(id_col: str, parts: int) -> Column:
    """``crc32`` of the id as text, modulo ``parts``: a stable split of the rows."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % parts
