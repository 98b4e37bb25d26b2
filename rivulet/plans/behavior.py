"""User-behavior jobs over ``behavior_log`` (page views, carts, favourites, buys).

``ts`` is the event time. User 1 and item 7 are hot keys, so sessions are
built bucket-parallel and sliding-window counts are pre-aggregated per slide
pane before they are spread over the windows that contain the pane.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators.scan import bucket_seconds_for
from rivulet.operators.topn import top_n
from rivulet.operators.windows import sessions, tumble_start
from rivulet.tables import read_table


def behavior_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "behavior_log")


def with_event_time(log: DataFrame, delay: str = "5 seconds") -> DataFrame:
    """The log, a table or a stream, with ``ts`` declared the event time under a
    bounded-disorder watermark."""
    return log.withWatermark("ts", delay)


def event_time_scan(spark: SparkSession, data_dir: str, delay: str = "5 seconds") -> DataFrame:
    """Every row unchanged, with an event time (a watermark alone drops nothing)."""
    return with_event_time(behavior_log(spark, data_dir), delay)


def arrival_time_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with ``ts`` as epoch milliseconds and a processing-time
    column ``user_action_time`` (the wall clock when the row is processed)."""
    b = behavior_log(spark, data_dir)
    return b.select("user_id", "item_id", "category_id", "behavior",
                    F.unix_millis("ts").alias("ts"), F.current_timestamp().alias("user_action_time"))


def event_tumble_counts(spark: SparkSession, data_dir: str, window_seconds: int = 60) -> DataFrame:
    """Actions per behavior type per event-time window."""
    b = behavior_log(spark, data_dir).where(F.col("behavior").isNotNull())
    return (b.groupBy(tumble_start("ts", window_seconds).alias("window_start"), "behavior")
            .agg(F.count(F.lit(1)).alias("cnt")))


def _pane_views(views: DataFrame, slide: int) -> DataFrame:
    return (views.where(F.col("behavior") == "pv")
            .groupBy(tumble_start("ts", slide).alias("pane"), "item_id")
            .agg(F.count(F.lit(1)).alias("views")))


def _rank_windows(panes: DataFrame, n: int, size_minutes: int, slide_minutes: int) -> DataFrame:
    """Spread pane counts over the windows containing each pane, then rank."""
    if size_minutes % slide_minutes:
        raise ValueError("window size must be a multiple of the slide")
    panes_per_window = size_minutes // slide_minutes
    slide = slide_minutes * 60
    spread = panes.select(
        "item_id", "views",
        F.explode(F.sequence(F.lit(0), F.lit(panes_per_window - 1))).alias("_k"), "pane")
    spread = spread.withColumn("window_start", F.timestamp_micros(
        F.unix_micros("pane") - F.col("_k").cast("bigint") * F.lit(slide * 1_000_000)))
    windows = spread.groupBy("window_start", "item_id").agg(F.sum("views").alias("views"))
    ranked = top_n(windows, ["window_start"], [F.col("views").desc(), F.col("item_id").asc()], n)
    return ranked.select("window_start",
                         (F.col("window_start") + F.expr(f"INTERVAL {size_minutes} MINUTES")).alias("window_end"),
                         F.col("rank").cast("int"), "item_id", F.col("views").cast("bigint"))


def hot_items_sliding_topn(spark: SparkSession, data_dir: str, n: int = 3, size_minutes: int = 60,
                           slide_minutes: int = 5) -> DataFrame:
    """Every ``slide_minutes``, the ``n`` items with the most page views in the
    past ``size_minutes`` of event time.

    Views are first counted per (slide pane, item) - one aggregate per pane
    instead of one copy of every row per window - and each pane count is then
    added to the ``size / slide`` windows that contain the pane.
    """
    panes = _pane_views(behavior_log(spark, data_dir), slide_minutes * 60)
    return _rank_windows(panes, n, size_minutes, slide_minutes)


def hot_items_pane_job(stream: DataFrame, root: str, checkpoint: str, slide_minutes: int = 5):
    """Stream form: each micro-batch writes its page views per (pane, item)."""
    from rivulet.streaming.partials import partial_sums_job

    views = stream.where(F.col("behavior") == "pv")
    return partial_sums_job(views, root, checkpoint,
                            [tumble_start("ts", slide_minutes * 60).alias("pane"), F.col("item_id")],
                            {"views": F.lit(1)})


def hot_items_from_panes(spark: SparkSession, root: str, n: int = 3, size_minutes: int = 60,
                         slide_minutes: int = 5) -> DataFrame:
    from rivulet.streaming.partials import merged_sums

    panes = merged_sums(spark, root, "pane TIMESTAMP, item_id BIGINT", ["views"])
    return _rank_windows(panes, n, size_minutes, slide_minutes)


def event_tumble_counts_job(stream: DataFrame, root: str, checkpoint: str, window_seconds: int = 60):
    """Stream form of :func:`event_tumble_counts`: partial counts per batch."""
    from rivulet.streaming.partials import partial_sums_job

    rows = stream.where(F.col("behavior").isNotNull())
    return partial_sums_job(rows, root, checkpoint,
                            [tumble_start("ts", window_seconds).alias("window_start"), F.col("behavior")],
                            {"cnt": F.lit(1)})


def user_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 10) -> DataFrame:
    """Event-time sessions per user with their action and buy counts."""
    b = behavior_log(spark, data_dir)
    out = sessions(b, ["user_id"], "ts", gap_minutes * 60,
                   {"actions": F.lit(1).cast("bigint"),
                    "buys": F.when(F.col("behavior") == "buy", 1).otherwise(0).cast("bigint")},
                   bucket_seconds=bucket_seconds_for(b.select("user_id", "ts"), ["user_id"], "ts"))
    return out.select("user_id", "session_start", "session_end", "actions", "buys")


# ---------------------------------------------------------------------------
# The same results stated in DuckDB SQL over the same tables, used by the tests.

EVENT_TIME_SCAN_SQL = "SELECT user_id, item_id, category_id, behavior, ts FROM behavior_log"

EVENT_TUMBLE_COUNTS_SQL = """
SELECT to_timestamp((epoch_us(ts) // 60000000) * 60) AS window_start, behavior, count(*) AS cnt
FROM behavior_log WHERE behavior IS NOT NULL GROUP BY ALL"""

HOT_ITEMS_SLIDING_TOPN_SQL = """
WITH w AS (
  SELECT (epoch_us(ts) // 300000000 - i) * 300 AS ws, item_id
  FROM behavior_log, range(12) t(i) WHERE behavior = 'pv'
), c AS (
  SELECT ws, item_id, count(*) AS views FROM w GROUP BY ALL
)
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 3600) AS window_end,
  CAST(rank AS INTEGER) AS rank, item_id, views FROM (
  SELECT *, row_number() OVER (PARTITION BY ws ORDER BY views DESC, item_id) AS rank FROM c
) WHERE rank <= 3"""

USER_SESSIONS_SQL = """
WITH f AS (
  SELECT user_id, ts, behavior,
    CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= INTERVAL 10 MINUTE
         THEN 0 ELSE 1 END AS new_session
  FROM behavior_log
), n AS (
  SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY ts
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM f
)
SELECT user_id, min(ts) AS session_start, max(ts) + INTERVAL 10 MINUTE AS session_end,
  count(*) AS actions, count(*) FILTER (WHERE behavior = 'buy') AS buys
FROM n GROUP BY user_id, sid"""


def user_sessions_job(stream: DataFrame, root: str, checkpoint: str, gap_minutes: int = 10):
    """Stream form of :func:`user_sessions`: each micro-batch writes the
    sessions of its own rows; :func:`user_sessions_from_parts` merges them."""
    from rivulet.streaming.runner import for_each_batch
    from rivulet.streaming.sinks import write_batch

    def step(batch: DataFrame, batch_id: int) -> None:
        part = sessions(batch, ["user_id"], "ts", gap_minutes * 60,
                        {"actions": F.lit(1).cast("bigint"),
                         "buys": F.when(F.col("behavior") == "buy", 1).otherwise(0).cast("bigint")},
                        bucket_seconds=3600)
        write_batch(part, f"{root}/parts", batch_id)

    return for_each_batch(stream, step, checkpoint)


def user_sessions_from_parts(spark: SparkSession, root: str, gap_minutes: int = 10) -> DataFrame:
    from rivulet.operators.windows import merge_sessions

    parts = spark.read.schema("user_id BIGINT, session_start TIMESTAMP, session_end TIMESTAMP, actions BIGINT, "
                              "buys BIGINT, batch_id BIGINT").parquet(f"{root}/parts")
    return merge_sessions(parts, ["user_id"], gap_minutes * 60, ["actions", "buys"])


def _drain(spark: SparkSession, data_dir: str, name: str, job) -> str:
    from rivulet.session import fresh_dir
    from rivulet.streaming.runner import run_available, stream_session
    from rivulet.tables import stream_table

    base = fresh_dir(spark, name)
    run_available(job(stream_table(stream_session(spark), data_dir, "behavior_log"), f"{base}/state",
                      f"{base}/_checkpoint"))
    return f"{base}/state"


def user_sessions_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the behavior log through :func:`user_sessions_job`; return the merged sessions."""
    return user_sessions_from_parts(spark, _drain(spark, data_dir, "behavior-sessions", user_sessions_job))


def hot_items_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the behavior log through :func:`hot_items_pane_job`; rank the windows."""
    return hot_items_from_panes(spark, _drain(spark, data_dir, "behavior-hot-items", hot_items_pane_job))


# --- carts that were left -------------------------------------------------------

CART_SCHEMA = "user_id BIGINT, item_id BIGINT, ts TIMESTAMP, cart BOOLEAN, buy BOOLEAN"


def _cart_events(rows: DataFrame) -> DataFrame:
    """At most one row for each user, item and time."""
    return rows.groupBy("user_id", "item_id", "ts").agg(F.max("cart").alias("cart"), F.max("buy").alias("buy"))


def carts_job(log: DataFrame, root: str, checkpoint: str):
    """Streaming writer of what each micro-batch says about carts, and of its newest time.

    A late row can close a cart, or show that one was open, at any time. So what is
    open is only told apart when :func:`abandoned_carts_of` reads the batches.
    """
    from rivulet.streaming.runner import for_each_batch
    from rivulet.streaming.sinks import write_batch

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            told = batch.where(F.col("behavior").isin("cart", "buy")).select(
                "user_id", "item_id", "ts", (F.col("behavior") == "cart").alias("cart"), (F.col("behavior") == "buy").alias("buy"))
            write_batch(_cart_events(told), f"{root}/events", batch_id)
            write_batch(batch.agg(F.max("ts").alias("ts")), f"{root}/newest", batch_id)
        finally:
            batch.unpersist()

    return for_each_batch(log, step, checkpoint)


def abandoned_carts_of(spark: SparkSession, root: str, wait_minutes: int = 30) -> DataFrame:
    """Items put in the cart and neither bought nor put there again within the wait:
    ``user_id, item_id, cart_time``. Carts whose wait is not over yet are left out."""
    events = _cart_events(spark.read.schema(f"{CART_SCHEMA}, batch_id BIGINT").parquet(f"{root}/events"))
    newest = spark.read.schema("ts TIMESTAMP, batch_id BIGINT").parquet(f"{root}/newest").agg(F.max("ts")).first()[0]
    until = F.col("ts") + F.expr(f"INTERVAL {int(wait_minutes)} MINUTES")
    following = F.lead("ts").over(Window.partitionBy("user_id", "item_id").orderBy("ts"))
    return (events.withColumn("next", following)
            .where(F.col("cart") & ~F.col("buy") & (F.col("next").isNull() | (F.col("next") > until)) & (until < F.lit(newest)))
            .select("user_id", "item_id", F.col("ts").alias("cart_time")))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carts left for half an hour, from the behavior log as a stream."""
    from rivulet.session import fresh_dir
    from rivulet.streaming.runner import run_available, stream_session
    from rivulet.tables import stream_table

    base = fresh_dir(spark, "abandoned-carts")
    run_available(carts_job(stream_table(stream_session(spark), data_dir, "behavior_log"), base, f"{base}/_checkpoint"))
    return abandoned_carts_of(spark, base)


ABANDONED_CARTS_SQL = """
WITH e AS (SELECT DISTINCT user_id, item_id, ts, behavior FROM behavior_log WHERE behavior IN ('cart', 'buy')),
late AS (
  SELECT DISTINCT c.user_id, c.item_id, c.ts FROM e c JOIN e b USING (user_id, item_id)
  WHERE c.behavior = 'cart' AND b.ts <= c.ts + INTERVAL 30 MINUTE AND (b.ts > c.ts OR b.ts = c.ts AND b.behavior = 'buy')
)
SELECT user_id, item_id, ts AS cart_time FROM e ANTI JOIN late USING (user_id, item_id, ts)
WHERE behavior = 'cart' AND ts + INTERVAL 30 MINUTE < (SELECT max(ts) FROM behavior_log)"""
