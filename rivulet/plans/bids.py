"""Bid jobs over ``bids``: top-priced bids per window of bid time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.topn import top_n
from rivulet.operators.windows import tumble_start
from rivulet.tables import read_table


def window_top_rows(spark: SparkSession, data_dir: str, n: int = 2, window_minutes: int = 10) -> DataFrame:
    """The ``n`` highest-priced bids of every ``window_minutes`` window of bid
    time, ranked by price, then earlier bid time, then bid id. Exact copies of
    a bid are separate bids."""
    return _ranked(read_table(spark, data_dir, "bids"), n, window_minutes)


WINDOW_TOP_ROWS_SQL = """
WITH w AS (
  SELECT *, to_timestamp((epoch_us(bidtime) // 600000000) * 600) AS window_start FROM bids
  WHERE price IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, CAST(rank AS INTEGER) AS rank,
  bid_id, bidtime, price, item, supplier FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY price DESC, bidtime, bid_id) AS rank FROM w
) WHERE rank <= 2"""


def top_rows_job(bids: DataFrame, root: str, checkpoint: str, n: int = 2, window_minutes: int = 10):
    """Streaming writer of the per-window top ``n`` bids. The top ``n`` of a
    union equal the top ``n`` of the union of partial top ``n``s, so every
    micro-batch writes only its own top ``n`` per window (planned as a window
    group limit); :func:`merged_top_rows` ranks the partials when read. The
    result does not depend on the batch split, and nothing is dropped as late."""
    from rivulet.streaming.runner import for_each_batch
    from rivulet.streaming.sinks import write_batch

    def step(batch: DataFrame, batch_id: int) -> None:
        part = _ranked(batch, n, window_minutes).drop("rank", "window_end")
        write_batch(part, f"{root}/partials", batch_id)

    return for_each_batch(bids, step, checkpoint)


def _ranked(bids: DataFrame, n: int, window_minutes: int) -> DataFrame:
    size = window_minutes * 60
    bids = bids.where(F.col("price").isNotNull()).withColumn("window_start", tumble_start("bidtime", size))
    ranked = top_n(bids, ["window_start"],
                   [F.col("price").desc(), F.col("bidtime").asc(), F.col("bid_id").asc()], n)
    return ranked.select("window_start",
                         (F.col("window_start") + F.expr(f"INTERVAL {size} SECONDS")).alias("window_end"),
                         F.col("rank").cast("int"), "bid_id", "bidtime", "price", "item", "supplier")


def merged_top_rows(spark: SparkSession, root: str, n: int = 2, window_minutes: int = 10) -> DataFrame:
    parts = spark.read.schema("window_start TIMESTAMP, bid_id BIGINT, bidtime TIMESTAMP, price DECIMAL(10,2), "
                              "item STRING, supplier STRING, batch_id BIGINT").parquet(f"{root}/partials")
    return _ranked(parts.drop("window_start", "batch_id"), n, window_minutes)


def window_top_rows_stream(spark: SparkSession, data_dir: str, n: int = 2, window_minutes: int = 10) -> DataFrame:
    """Drain the bids as a stream through :func:`top_rows_job`; return the merged ranking."""
    from rivulet.session import fresh_dir
    from rivulet.streaming.runner import run_available, stream_session
    from rivulet.tables import stream_table

    base = fresh_dir(spark, "bid-top")
    bids = stream_table(stream_session(spark), data_dir, "bids")
    run_available(top_rows_job(bids, f"{base}/state", f"{base}/_checkpoint", n, window_minutes))
    return merged_top_rows(spark, f"{base}/state", n, window_minutes)
