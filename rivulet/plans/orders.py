"""Order and product jobs over ``order_feed`` (text lines) and ``product_feed``.

Orders are the lines that parse (:mod:`rivulet.sources.orders`); the rest go to
a quarantine. Products are announcements that may repeat; product 100 is
announced every 10 minutes and appears on about 8% of orders, so joins on the
product id are skew-prone: the plain join leaves the hot key to adaptive skew
splitting, and the time-bounded join adds a time-bucket key that cuts the hot
key into many independent groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.joins import band_join
from rivulet.operators.scan import Running, range_bucket, range_width_for, running_aggregates
from rivulet.operators.topn import top_n
from rivulet.operators.watermark import flag_late
from rivulet.sources.orders import orders_of, parse_order_lines
from rivulet.tables import read_table

# Rows a per-user (or global) sequence-range bucket should hold at most;
# range widths are derived from the data (see ``range_width_for``).
BUCKET_TARGET_ROWS = 1_000_000
# Sequence-range width of the global watermark scan inside one micro-batch.
SEQ_BUCKET_ROWS = 1 << 18


def _seq_width(spark: SparkSession, data_dir: str) -> int:
    """Sequence-range width from the densest range of the raw feed (one
    column read, no parsing); it bounds every user's density."""
    raw = read_table(spark, data_dir, "order_feed").select("seq")
    return range_width_for(raw, [], "seq", BUCKET_TARGET_ROWS)


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_order_lines(read_table(spark, data_dir, "order_feed"))


def line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed orders: ``seq, arr, user, product_id, amount, order_ts``."""
    return orders_of(parsed_lines(spark, data_dir))


def _join_columns(joined: DataFrame) -> DataFrame:
    return joined.select(F.col("o.seq").alias("order_seq"), F.col("o.user"), F.col("o.product_id"),
                         F.col("o.amount"), F.col("o.order_ts"), F.col("p.seq").alias("product_seq"),
                         F.col("p.name"))


def product_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order paired with every announcement of its product."""
    orders = line_parse(spark, data_dir).alias("o")
    products = read_table(spark, data_dir, "product_feed").alias("p")
    return _join_columns(orders.join(products, F.col("o.product_id") == F.col("p.product_id"), "inner"))


def product_join_ttl(spark: SparkSession, data_dir: str, ttl_seconds: int = 5) -> DataFrame:
    """Orders paired with announcements of their product that arrived less
    than ``ttl_seconds`` apart; 0 means no limit (the plain join)."""
    if ttl_seconds <= 0:
        return product_join(spark, data_dir)
    orders = line_parse(spark, data_dir)
    products = read_table(spark, data_dir, "product_feed")
    joined = band_join(orders, products, "product_id", "arr", ttl_seconds, "o", "p")
    return _join_columns(joined)


def running_amount_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with its user's running maximum and 64-bit running total."""
    orders = line_parse(spark, data_dir).where(F.col("user").isNotNull())
    width = _seq_width(spark, data_dir)
    r = running_aggregates(orders, ["user"], ["seq"], range_bucket("seq", width),
                           [Running("max_amount", "max", "amount"), Running("total_amount", "sum", "amount")])
    return r.select("seq", "user", "amount", "max_amount", F.col("total_amount").cast("bigint"))


def window_top_products(spark: SparkSession, data_dir: str, n: int = 2, window_seconds: int = 10,
                        delay_seconds: int = 1) -> DataFrame:
    """Per event-time window of orders, the ``n`` products with the largest
    total amount, after dropping orders that arrive behind the watermark."""
    orders = line_parse(spark, data_dir)
    width = _seq_width(spark, data_dir)
    flagged = flag_late(orders, F.unix_micros("order_ts"), ["seq"], range_bucket("seq", width),
                        window_seconds, delay_seconds)
    totals = (flagged.where(~F.col("late"))
              .groupBy("window_end_us", "product_id")
              .agg(F.sum("amount").cast("bigint").alias("total")))
    ranked = top_n(totals, ["window_end_us"], [F.col("total").desc(), F.col("product_id").asc()], n)
    size = window_seconds * 1_000_000
    return ranked.select(F.timestamp_micros(F.col("window_end_us") - size).alias("window_start"),
                         F.timestamp_micros("window_end_us").alias("window_end"),
                         F.col("rank").cast("int"), "product_id", "total")


# ---------------------------------------------------------------------------
# The same results stated in DuckDB SQL over the same tables, used by the tests.

PARSED_ORDERS_SQL = r"""
parts AS (
  SELECT seq, arr, line, string_split(line, ',') AS p FROM order_feed
),
typed AS (
  SELECT seq, arr, line, p[1] AS "user",
    CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN try_cast(p[2] AS BIGINT) END AS product_id,
    CASE WHEN regexp_full_match(p[3], '[+-]?[0-9]+') THEN try_cast(p[3] AS INTEGER) END AS amount,
    CASE WHEN regexp_full_match(p[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(p[4] || ' +0000', '%Y-%m-%d %H:%M:%S %z') END AS order_ts,
    len(p) AS n
  FROM parts
),
orders AS (
  SELECT seq, arr, "user", product_id, amount, order_ts FROM typed
  WHERE n >= 4 AND product_id IS NOT NULL AND amount IS NOT NULL AND order_ts IS NOT NULL
)"""

LINE_PARSE_SQL = "WITH " + PARSED_ORDERS_SQL + """
SELECT * FROM orders"""

PRODUCT_JOIN_SQL = "WITH " + PARSED_ORDERS_SQL + """
SELECT o.seq AS order_seq, o."user", o.product_id, o.amount, o.order_ts, p.seq AS product_seq, p.name
FROM orders o JOIN product_feed p ON o.product_id = p.product_id"""

PRODUCT_JOIN_TTL_SQL = "WITH " + PARSED_ORDERS_SQL + """
SELECT o.seq AS order_seq, o."user", o.product_id, o.amount, o.order_ts, p.seq AS product_seq, p.name
FROM orders o JOIN product_feed p ON o.product_id = p.product_id
  AND abs(epoch_us(o.arr) - epoch_us(p.arr)) < 5000000"""

RUNNING_AMOUNT_PER_USER_SQL = "WITH " + PARSED_ORDERS_SQL + """
SELECT seq, "user", amount,
  max(amount) OVER w AS max_amount, CAST(sum(amount) OVER w AS BIGINT) AS total_amount
FROM orders
WINDOW w AS (PARTITION BY "user" ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

WINDOW_TOP_PRODUCTS_SQL = "WITH " + PARSED_ORDERS_SQL + """,
m AS (
  SELECT *, epoch_us(order_ts) AS ev,
    max(epoch_us(order_ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000000 AS wm
  FROM orders
),
kept AS (
  SELECT *, (ev // 10000000) * 10000000 + 10000000 AS wend FROM m
),
totals AS (
  SELECT wend, product_id, CAST(sum(amount) AS BIGINT) AS total FROM kept
  WHERE NOT coalesce(wend <= wm, false) GROUP BY ALL
)
SELECT to_timestamp(wend // 1000000 - 10) AS window_start, to_timestamp(wend // 1000000) AS window_end,
  CAST(rank AS INTEGER) AS rank, product_id, total FROM (
  SELECT *, row_number() OVER (PARTITION BY wend ORDER BY total DESC, product_id) AS rank FROM totals
) WHERE rank <= 2"""


def line_parse_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the order feed as a text stream: typed orders to one table, the
    lines that do not parse (``seq, line``) to a quarantine table, both
    idempotent per micro-batch and resumable from the checkpoint. Returns the
    orders table read back."""
    from rivulet.session import fresh_dir
    from rivulet.streaming.runner import for_each_batch, run_available, stream_session
    from rivulet.streaming.sinks import write_split
    from rivulet.tables import stream_table

    base = fresh_dir(spark, "order-lines")
    parsed = parse_order_lines(stream_table(stream_session(spark), data_dir, "order_feed"))
    cols = ["seq", "arr", "user", "product_id", "amount", "order_ts"]
    run_available(for_each_batch(
        parsed, lambda b, i: write_split(b, i, "is_order", cols, f"{base}/orders", ["seq", "line"],
                                         f"{base}/quarantine"), f"{base}/_checkpoint"))
    return (spark.read.schema("seq BIGINT, arr TIMESTAMP, user STRING, product_id BIGINT, amount INT, "
                              "order_ts TIMESTAMP, batch_id BIGINT")
            .parquet(f"{base}/orders").drop("batch_id"))


def window_totals_job(order_lines: DataFrame, root: str, checkpoint: str, window_seconds: int = 10,
                      delay_seconds: int = 1):
    """Streaming writer of per-product order totals per event-time window
    with exact late dropping; bad lines go to ``root/quarantine``."""
    from rivulet.streaming.eventtime import exact_event_windows
    from rivulet.streaming.sinks import write_batch

    parsed = parse_order_lines(order_lines).withWatermark("order_ts", f"{delay_seconds} seconds")

    def quarantine(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where(~F.col("is_order")).select("seq", "line"), f"{root}/quarantine", batch_id)

    return exact_event_windows(
        parsed, root, checkpoint, event_us=F.unix_micros("order_ts"), order=["seq"],
        bucket=range_bucket("seq", SEQ_BUCKET_ROWS), keys=["product_id"], value=F.col("amount"),
        window_seconds=window_seconds, delay_seconds=delay_seconds,
        late_columns=["seq", "product_id", "amount"], keep=F.col("is_order"), side=quarantine)


def window_top_products_stream(spark: SparkSession, data_dir: str, n: int = 2,
                               window_seconds: int = 10) -> DataFrame:
    """Drain the order feed through :func:`window_totals_job`; rank the
    products of every window by their total."""
    from rivulet.session import fresh_dir
    from rivulet.streaming.eventtime import window_totals
    from rivulet.streaming.runner import run_available, stream_session
    from rivulet.tables import stream_table

    base = fresh_dir(spark, "order-window-top")
    run_available(window_totals_job(stream_table(stream_session(spark), data_dir, "order_feed"), f"{base}/state",
                                    f"{base}/_checkpoint", window_seconds))
    totals = window_totals(spark, f"{base}/state", "product_id BIGINT", window_seconds)
    ranked = top_n(totals, ["window_start"], [F.col("total").desc(), F.col("product_id").asc()], n)
    return ranked.select("window_start", "window_end", F.col("rank").cast("int"), "product_id", "total")


# --- a ledger without repeats --------------------------------------------------

ORDER_VALUES = ["user", "product_id", "amount", "order_ts"]


def ledger_job(order_lines: DataFrame, root: str, checkpoint: str):
    """Streaming writer of each micro-batch's distinct orders, with their first
    delivery and how often they were sent; bad lines go to ``root/quarantine``.

    Lines of one order may come any time apart. So no batch looks at earlier ones:
    :func:`ledger_of` puts the batches together.
    """
    from rivulet.streaming.runner import for_each_batch
    from rivulet.streaming.sinks import write_batch

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(batch.where(~F.col("is_order")).select("seq", "line"), f"{root}/quarantine", batch_id)
            sent = batch.where("is_order").groupBy(*ORDER_VALUES).agg(F.min(F.struct("arr", "seq")).alias("first"), F.count(F.lit(1)).alias("deliveries"))
            write_batch(sent, f"{root}/orders", batch_id)
        finally:
            batch.unpersist()

    return for_each_batch(parse_order_lines(order_lines), step, checkpoint)


def ledger_of(spark: SparkSession, root: str) -> DataFrame:
    """Every order once: ``seq`` and ``arr`` of its first delivery, its values, and ``deliveries``."""
    sent = spark.read.schema("user STRING, product_id BIGINT, amount INT, order_ts TIMESTAMP, first STRUCT<arr: TIMESTAMP, seq: BIGINT>, "
                             "deliveries BIGINT, batch_id BIGINT").parquet(f"{root}/orders")
    once = sent.groupBy(*ORDER_VALUES).agg(F.min("first").alias("first"), F.sum("deliveries").alias("deliveries"))
    return once.select("first.seq", "first.arr", *ORDER_VALUES, "deliveries")


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger of all orders, from the order feed as a stream."""
    from rivulet.session import fresh_dir
    from rivulet.streaming.runner import run_available, stream_session
    from rivulet.tables import stream_table

    base = fresh_dir(spark, "order-ledger")
    run_available(ledger_job(stream_table(stream_session(spark), data_dir, "order_feed"), base, f"{base}/_checkpoint"))
    return ledger_of(spark, base)


LEDGER_SQL = "WITH " + PARSED_ORDERS_SQL + """
SELECT arg_min(seq, (arr, seq)) AS seq, min(arr) AS arr, "user", product_id, amount, order_ts, count(*) AS deliveries
FROM orders GROUP BY "user", product_id, amount, order_ts"""
