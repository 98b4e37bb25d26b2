"""Stream forms of the click filter and the order/product joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.sources.clicks import CLICK_FIELDS, decode_click_messages
from rivulet.sources.orders import parse_order_lines


def _join_columns() -> list:
    return [F.col("o.seq").alias("order_seq"), F.col("o.user"), F.col("o.product_id"), F.col("o.amount"),
            F.col("o.order_ts"), F.col("p.seq").alias("product_seq"), F.col("p.name")]


def clicks_of_user_stream(messages: DataFrame, who: str) -> DataFrame:
    """Append-only stream of the decoded clicks whose user equals ``who``."""
    decoded = decode_click_messages(messages)
    return decoded.where(F.col("is_click") & (F.col("user") == F.lit(who))).select(*CLICK_FIELDS)


#: A product counts as hot from this part of one task's fair share of the orders.
HOT_PART = 0.25


def hot_products(orders: DataFrame, tasks: int) -> DataFrame:
    """``product_id`` and ``copies``: over how many tasks the orders of each frequent
    product should spread, in proportion to their share.

    A sketch of the most frequent items finds the products, so this reads one column
    once. There are at most a few for each task, whatever the number of products.
    """
    most = int(tasks / HOT_PART)
    found = orders.where("product_id is not null").agg(
        F.expr(f"approx_top_k(product_id, {most}, {16 * most})").alias("top"), F.count(F.lit(1)).alias("total"))
    copies = F.least(F.ceil(F.col("count") * tasks / F.col("total") / HOT_PART), F.lit(tasks)).cast("int")
    return found.select("total", F.inline("top")).select(F.col("item").alias("product_id"), copies.alias("copies")).where("copies > 1")


def product_join_stream(orders: DataFrame, products: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Stream-stream inner join of parsed orders and product announcements on
    the product id; either side may arrive first. Both sides stay in state
    without limit, as the join has no time bound.

    Adaptive execution does not split a hot key on streams. So the announcements
    of ``hot`` products (:func:`hot_products`) are copied and their orders spread over
    the copies. A job must keep the ``hot`` table that it began with.
    """
    one = F.lit(1)
    if hot is not None:
        orders, products = orders.join(hot, "product_id", "left"), products.join(hot, "product_id", "left")
        one = F.coalesce("copies", one)
    spread = orders.withColumn("copy", F.pmod("seq", one).cast("int")).alias("o")
    copied = products.withColumn("copy", F.explode(F.sequence(F.lit(0), one - 1))).alias("p")
    return spread.join(copied, (F.col("o.product_id") == F.col("p.product_id")) & (F.col("o.copy") == F.col("p.copy"))).select(*_join_columns())


def product_join_ttl_stream(orders: DataFrame, products: DataFrame, ttl_seconds: int = 5) -> DataFrame:
    """The join restricted to rows arriving less than ``ttl_seconds`` apart.

    Both arrival columns carry a watermark of ``ttl_seconds`` and the join
    condition bounds their distance, so Spark drops a row from join state once
    no later row of the other side can match it. As in the batch band join,
    a time-band key (products copied to the neighbouring bands) is part of the
    equi-join key, so a hot product's state spreads over many keys.
    """
    delay = f"{ttl_seconds} seconds"
    width = ttl_seconds * 1_000_000
    orders = (orders.withWatermark("arr", delay)
              .withColumn("_band", F.floor(F.unix_micros("arr") / F.lit(width)).cast("bigint")).alias("o"))
    prods = (products.withWatermark("arr", delay)
             .withColumn("_b0", F.floor(F.unix_micros("arr") / F.lit(width)).cast("bigint"))
             .withColumn("_band", F.explode(F.array(F.col("_b0") - 1, F.col("_b0"), F.col("_b0") + 1)))
             .alias("p"))
    bound = F.expr(f"INTERVAL {ttl_seconds} SECONDS")
    cond = ((F.col("o.product_id") == F.col("p.product_id")) & (F.col("o._band") == F.col("p._band"))
            & (F.col("p.arr") > F.col("o.arr") - bound) & (F.col("p.arr") < F.col("o.arr") + bound))
    return orders.join(prods, cond).select(*_join_columns())


def _drain_to_folder(df: DataFrame, out: str, checkpoint: str):
    from rivulet.streaming.runner import for_each_batch, run_available
    from rivulet.streaming.sinks import write_batch

    run_available(for_each_batch(df, lambda b, i: write_batch(b, out, i), checkpoint))


ORDER_SCHEMA = "seq BIGINT, arr TIMESTAMP, user STRING, product_id BIGINT, amount INT, order_ts TIMESTAMP"
JOIN_SCHEMA = ("order_seq BIGINT, user STRING, product_id BIGINT, amount INT, order_ts TIMESTAMP, "
               "product_seq BIGINT, name STRING")


def clicks_of_user_drain(spark, data_dir: str, who: str = "zeta_crawler") -> DataFrame:
    """Run :func:`clicks_of_user_stream` over the stored topic in append mode
    into a sink folder until drained; return the sink read back."""
    from rivulet.session import fresh_dir
    from rivulet.streaming.runner import stream_session
    from rivulet.tables import stream_table

    base = fresh_dir(spark, "clicks-of-user")
    _drain_to_folder(clicks_of_user_stream(stream_table(stream_session(spark), data_dir, "click_msgs"), who),
                     f"{base}/out", f"{base}/_checkpoint")
    return spark.read.schema("user STRING, url STRING, cTime STRING, batch_id BIGINT") \
        .parquet(f"{base}/out").drop("batch_id")


def product_join_drain(spark, data_dir: str, ttl_seconds: int = 0) -> DataFrame:
    """Join the stored order and product feeds as two streams (time-bounded
    when ``ttl_seconds`` > 0); return the joined rows.

    A first stream parses every line once, into a table of orders and a
    quarantine of bad lines; the join reads the orders from there, and the plain
    join also which products are hot.
    """
    from rivulet.session import fresh_dir
    from rivulet.streaming.runner import for_each_batch, run_available, stream_session
    from rivulet.streaming.sinks import write_split
    from rivulet.tables import stream_table

    base = fresh_dir(spark, "order-product-join")
    child = stream_session(spark)
    columns = [c.split()[0] for c in ORDER_SCHEMA.split(", ")]
    run_available(for_each_batch(
        parse_order_lines(stream_table(child, data_dir, "order_feed")),
        lambda b, i: write_split(b, i, "is_order", columns, f"{base}/orders", ["seq", "line"], f"{base}/quarantine"),
        f"{base}/_checkpoint_lines"))
    orders = child.readStream.schema(f"{ORDER_SCHEMA}, batch_id BIGINT").parquet(f"{base}/orders").drop("batch_id")
    products = stream_table(child, data_dir, "product_feed")
    if ttl_seconds > 0:
        joined = product_join_ttl_stream(orders, products, ttl_seconds)
    else:
        so_far = child.read.schema(orders.schema).parquet(f"{base}/orders")
        hot_products(so_far, spark.sparkContext.defaultParallelism).write.parquet(f"{base}/hot")
        joined = product_join_stream(orders, products, child.read.schema("product_id BIGINT, copies INT").parquet(f"{base}/hot"))
    _drain_to_folder(joined, f"{base}/out", f"{base}/_checkpoint")
    return spark.read.schema(JOIN_SCHEMA + ", batch_id BIGINT").parquet(f"{base}/out").drop("batch_id")


def product_join_ttl_drain(spark, data_dir: str, ttl_seconds: int = 5) -> DataFrame:
    """:func:`product_join_drain` with the 5-second arrival bound."""
    return product_join_drain(spark, data_dir, ttl_seconds)
