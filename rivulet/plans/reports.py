"""Reports over the shop's feeds: what is bought together, how visitors become
buyers and move between pages, hourly sales, and gap-free sensor series.

No report drops anything as late. Hot users, products and sensors are cut by
time before rows meet, or reduced to partial results before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rivulet.functions.timefmt import parse_strict_time
from rivulet.operators.scan import Running, bucket_seconds_for, running_aggregates, time_bucket
from rivulet.operators.topn import top_n
from rivulet.operators.windows import tumble_start
from rivulet.plans.clicks import DECODED_CLICKS_SQL, STRICT_ETIME_SQL
from rivulet.plans.orders import PARSED_ORDERS_SQL
from rivulet.session import fresh_dir
from rivulet.sources.clicks import clicks_of, decode_click_messages
from rivulet.sources.orders import parse_order_lines
from rivulet.tables import read_table

MINUTE = 60_000_000


def also_bought(spark: SparkSession, data_dir: str, n: int = 3, minutes: int = 10) -> DataFrame:
    """For every item, the ``n`` items that the most users bought at most
    ``minutes`` before or after it.

    A user's purchases are cut into slices of that length. Within a slice all
    items go together; between neighbouring slices the last purchase of one item
    and the first of the other decide. So one row per user, slice and item is
    enough, however often the user bought it.
    """
    width = minutes * MINUTE
    us = F.unix_micros("ts")
    bought = (read_table(spark, data_dir, "behavior_log").where("behavior = 'buy'")
              .groupBy("user_id", "item_id", F.floor(us / F.lit(width)).alias("slice"))
              .agg(F.min(us).alias("first"), F.max(us).alias("last")))
    earlier = bought.select("user_id", "item_id", "last", F.col("slice").alias("own"),
                            F.explode(F.array("slice", F.col("slice") + 1)).alias("slice"))
    later = bought.select("user_id", "slice", F.col("item_id").alias("other"), "first")
    together = (earlier.join(later, ["user_id", "slice"])
                .where(F.when(F.col("own") == F.col("slice"), F.col("item_id") < F.col("other"))
                       .otherwise((F.col("item_id") != F.col("other")) & (F.col("first") - F.col("last") <= width)))
                .select("user_id", F.least("item_id", "other").alias("a"), F.greatest("item_id", "other").alias("b")).distinct())
    users = together.groupBy("a", "b").agg(F.count(F.lit(1)).alias("users"))
    both = users.select("users", F.inline(F.array(F.struct(F.col("a").alias("item_id"), F.col("b").alias("other_item_id")),
                                                  F.struct(F.col("b").alias("item_id"), F.col("a").alias("other_item_id")))))
    return top_n(both, ["item_id"], [F.col("users").desc(), F.col("other_item_id").asc()], n).select(
        "item_id", F.col("rank").cast("int"), "other_item_id", "users")


ALSO_BOUGHT_SQL = """
WITH buys AS (SELECT DISTINCT user_id, item_id, ts FROM behavior_log WHERE behavior = 'buy'),
pairs AS (
  SELECT a.item_id, b.item_id AS other_item_id, count(DISTINCT a.user_id) AS users
  FROM buys a JOIN buys b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    AND abs(epoch_us(a.ts) - epoch_us(b.ts)) <= 600000000
  GROUP BY ALL
)
SELECT item_id, CAST(rank AS INTEGER) AS rank, other_item_id, users FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY users DESC, other_item_id) AS rank FROM pairs
) WHERE rank <= 3"""


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, the users who viewed, then put something in the cart, then bought."""
    log = read_table(spark, data_dir, "behavior_log")

    def when(kind: str):
        return F.when(F.col("behavior") == kind, F.col("ts"))

    # One row per category and user; only a buyer needs to know the carts between.
    users = (log.where(F.col("behavior").isin("pv", "cart", "buy")).groupBy("category_id", "user_id")
             .agg(F.min(when("pv")).alias("viewed"), F.max(when("cart")).alias("carted"), F.max(when("buy")).alias("bought"))
             .where("viewed is not null"))
    totals = users.groupBy("category_id").agg(F.count(F.lit(1)).alias("viewers"), F.count_if(F.col("carted") >= F.col("viewed")).alias("carters"))
    maybe = users.where("bought >= viewed and carted >= viewed")
    buyers = (log.where("behavior = 'cart'").select("category_id", "user_id", "ts").join(maybe, ["category_id", "user_id"])
              .where("ts between viewed and bought").select("category_id", "user_id").distinct()
              .groupBy("category_id").agg(F.count(F.lit(1)).alias("buyers")))
    return totals.join(buyers, "category_id", "left").select(
        "category_id", "viewers", "carters", F.coalesce("buyers", F.lit(0).cast("bigint")).alias("buyers"))


CONVERSION_FUNNEL_SQL = """
WITH v AS (SELECT category_id, user_id, min(ts) AS t FROM behavior_log WHERE behavior = 'pv' GROUP BY ALL),
c AS (SELECT b.category_id, b.user_id, min(b.ts) AS t FROM behavior_log b JOIN v USING (category_id, user_id)
      WHERE b.behavior = 'cart' AND b.ts >= v.t GROUP BY ALL),
y AS (SELECT DISTINCT b.category_id, b.user_id FROM behavior_log b JOIN c USING (category_id, user_id)
      WHERE b.behavior = 'buy' AND b.ts >= c.t)
SELECT v.category_id, count(*) AS viewers, count(c.user_id) AS carters, count(y.user_id) AS buyers
FROM v LEFT JOIN c USING (category_id, user_id) LEFT JOIN y USING (category_id, user_id) GROUP BY v.category_id"""


def cumulative_visitors(spark: SparkSession, data_dir: str, minutes: int = 10) -> DataFrame:
    """At every mark of the day, ``minutes`` apart, its page views and distinct visitors so far.

    A visitor counts at the first mark after their first action of the day, so
    exact numbers are running sums over a day's marks.
    """
    day, step = 1440 * MINUTE, minutes * MINUTE
    log = read_table(spark, data_dir, "behavior_log").select("user_id", "behavior", F.unix_micros("ts").alias("us"))
    log = log.select("user_id", "behavior", (F.col("us") - F.pmod("us", F.lit(day))).alias("day"),
                     (F.col("us") - F.pmod("us", F.lit(step)) + step).alias("mark"))
    views = log.groupBy("day", "mark").agg(F.count_if(F.col("behavior") == "pv").alias("views")).withColumn("new", F.lit(0))
    arrivals = (log.groupBy("day", "user_id").agg(F.min("mark").alias("mark")).groupBy("day", "mark")
                .agg(F.count(F.lit(1)).alias("new")).withColumn("views", F.lit(0)))
    marks = views.unionByName(arrivals).groupBy("day", "mark").agg(F.sum("new").alias("new"), F.sum("views").alias("views"))
    by_mark = Window.partitionBy("day").orderBy("mark")
    so_far = marks.select("day", "mark", F.lead("mark").over(by_mark).alias("next"),
                          F.sum("new").over(by_mark).alias("visitors"), F.sum("views").over(by_mark).alias("page_views"))
    # Quiet marks repeat the numbers of the mark before.
    until = F.coalesce(F.col("next") - step, "mark")
    return so_far.select("day", F.explode(F.sequence("mark", until, F.lit(step))).alias("mark"), "visitors", "page_views").select(
        F.timestamp_micros("day").alias("day_start"), F.timestamp_micros("mark").alias("window_end"), "visitors", "page_views")


CUMULATIVE_VISITORS_SQL = """
WITH l AS (SELECT *, epoch_us(ts) // 86400000000 AS d, epoch_us(ts) // 600000000 + 1 AS m FROM behavior_log),
days AS (SELECT d, min(m) AS a, max(m) AS z FROM l GROUP BY d),
marks AS (SELECT d, unnest(range(a, z + 1)) AS mark FROM days)
SELECT to_timestamp(marks.d * 86400) AS day_start, to_timestamp(mark * 600) AS window_end,
  count(DISTINCT user_id) AS visitors, count(*) FILTER (WHERE behavior = 'pv') AS page_views
FROM marks JOIN l ON l.d = marks.d AND l.m <= mark GROUP BY marks.d, mark"""


def page_flow(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """How often each page follows another within a visit, from '(start)' to '(end)'.

    A user's latest click before each click is a running maximum, so a busy
    user's clicks need not meet in one task. Every click counts as the end of its
    visit until a next click takes that back.
    """
    clicks = clicks_of(decode_click_messages(read_table(spark, data_dir, "click_msgs")), "msg_offset")
    path = fresh_dir(spark, "timed-clicks")
    (clicks.select("user", "msg_offset", parse_strict_time("cTime").alias("at"), F.substring_index("url", "?", 1).alias("page"))
     .where("user is not null and page is not null and at is not null").write.parquet(path))
    timed = spark.read.schema("user STRING, msg_offset BIGINT, at TIMESTAMP, page STRING").parquet(path)
    timed = timed.withColumn("click", F.struct("at", "msg_offset", "page"))
    linked = running_aggregates(timed, ["user"], ["at", "msg_offset", "page"], time_bucket("at", bucket_seconds_for(timed, ["user"], "at")),
                                [Running("latest", "max", "click")], previous=True)
    before = F.col("latest_prev")
    goes_on = F.coalesce(F.unix_micros("at") - F.unix_micros(before["at"]) <= gap_minutes * MINUTE, F.lit(False))

    def step(source, target, steps):
        return F.struct(source.alias("from_page"), target.alias("to_page"), F.lit(steps).cast("bigint").alias("steps"))

    end = step(F.col("page"), F.lit("(end)"), 1)
    steps = F.when(goes_on, F.array(step(before["page"], F.col("page"), 1), end, step(before["page"], F.lit("(end)"), -1))).otherwise(
        F.array(step(F.lit("(start)"), F.col("page"), 1), end))
    return linked.select(F.inline(steps)).groupBy("from_page", "to_page").agg(F.sum("steps").alias("steps")).where("steps > 0")


PAGE_FLOW_SQL = "WITH " + DECODED_CLICKS_SQL + f""",
t AS (SELECT "user", msg_offset, string_split(url, '?')[1] AS page, {STRICT_ETIME_SQL} AS seen FROM clicks
      WHERE "user" IS NOT NULL AND url IS NOT NULL),
n AS (SELECT *, lag(page) OVER w AS before, seen - lag(seen) OVER w <= INTERVAL 30 MINUTE AS on_from,
        lead(seen) OVER w - seen <= INTERVAL 30 MINUTE AS goes_on
      FROM t WHERE seen IS NOT NULL WINDOW w AS (PARTITION BY "user" ORDER BY seen, msg_offset, page))
SELECT from_page, to_page, count(*) AS steps FROM (
  SELECT CASE WHEN on_from THEN before ELSE '(start)' END AS from_page, page AS to_page FROM n
  UNION ALL SELECT page, '(end)' FROM n WHERE NOT coalesce(goes_on, false)
) GROUP BY ALL"""


def hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, amount and buyers per hour, product and the name it carried when the order arrived.

    The lines are parsed once, into a table that keeps the bad ones apart. The
    name in force is a running maximum over a product's announcements, so a
    popular product's orders spread over many tasks.
    """
    path = fresh_dir(spark, "parsed-orders")
    lines = parse_order_lines(read_table(spark, data_dir, "order_feed"))
    fields = "seq BIGINT, arr TIMESTAMP, line STRING, user STRING, product_id BIGINT, amount INT, order_ts TIMESTAMP, is_order BOOLEAN"
    lines.select([f.split()[0] for f in fields.split(", ")]).write.partitionBy("is_order").parquet(path)
    orders = spark.read.schema(fields).parquet(path).where("is_order").select(
        "seq", "arr", "user", "product_id", "amount", "order_ts", F.lit(1).alias("kind"))
    names = read_table(spark, data_dir, "product_feed").where("name is not null").select(
        "seq", "arr", "product_id", F.lit(0).alias("kind"), F.struct("arr", "seq", "name").alias("announced"))
    feed = orders.unionByName(names, allowMissingColumns=True)
    named = running_aggregates(feed, ["product_id"], ["arr", "kind", "seq"], time_bucket("arr", bucket_seconds_for(feed, ["product_id"], "arr")),
                               [Running("in_force", "max", "announced")])
    return (named.where("kind = 1")
            .groupBy(tumble_start("order_ts", 3600).alias("hour_start"), "product_id", F.coalesce("in_force.name", F.lit("")).alias("name"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("total"), F.countDistinct("user").alias("buyers")))


HOURLY_SALES_SQL = "WITH " + PARSED_ORDERS_SQL + """,
o AS (SELECT *, row_number() OVER () AS id FROM orders),
named AS (
  SELECT o.id, max({'arr': p.arr, 'seq': p.seq, 'name': p.name}).name AS name
  FROM o JOIN product_feed p ON p.product_id = o.product_id AND p.arr <= o.arr AND p.name IS NOT NULL GROUP BY o.id
)
SELECT to_timestamp(epoch_us(order_ts) // 3600000000 * 3600) AS hour_start, product_id, coalesce(name, '') AS name,
  count(*) AS orders, CAST(sum(amount) AS BIGINT) AS total, count(DISTINCT "user") AS buyers
FROM o LEFT JOIN named USING (id) GROUP BY ALL"""


def minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One mean temperature per sensor and minute, without gaps: a quiet minute
    repeats the mean of the one before."""
    minutes = (read_table(spark, data_dir, "sensor_readings").where("sensor_id is not null and temp is not null")
               .groupBy("sensor_id", F.floor(F.col("tp") / 60).alias("minute"))
               .agg(F.count(F.lit(1)).alias("readings"), F.avg("temp").alias("avg_temp")))
    following = F.lead("minute").over(Window.partitionBy("sensor_id").orderBy("minute"))
    filled = minutes.withColumn("until", F.coalesce(following - 1, "minute")).select(
        "sensor_id", "readings", "avg_temp", F.posexplode(F.sequence("minute", "until")).alias("quiet", "minute"))
    return filled.select("sensor_id", F.timestamp_seconds(F.col("minute") * 60).alias("minute_start"),
                         F.when(F.col("quiet") == 0, F.col("readings")).otherwise(F.lit(0)).alias("readings"), "avg_temp")


MINUTE_SERIES_SQL = """
WITH m AS (SELECT sensor_id, CAST(floor(tp / 60) AS BIGINT) AS minute, count(*) AS readings, avg(temp) AS avg_temp
           FROM sensor_readings WHERE sensor_id IS NOT NULL AND temp IS NOT NULL GROUP BY ALL),
s AS (SELECT sensor_id, unnest(range(min(minute), max(minute) + 1)) AS minute FROM m GROUP BY sensor_id)
SELECT sensor_id, to_timestamp(minute * 60) AS minute_start, coalesce(readings, 0) AS readings,
  last_value(avg_temp IGNORE NULLS) OVER (PARTITION BY sensor_id ORDER BY minute) AS avg_temp
FROM s LEFT JOIN m USING (sensor_id, minute)"""


#: The page of a product, with its number.
PRODUCT_PAGE = r"(?s)^\./prod\?id=([0-9]+)(&.*)?\z"


def views_and_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and hour, the clicks on its page, its orders and the units ordered.

    Messages and lines are parsed once, into tables that keep the bad ones apart.
    """
    base = fresh_dir(spark, "views-and-orders")
    hour = lambda at: tumble_start(at, 3600).alias("hour_start")
    clicks = decode_click_messages(read_table(spark, data_dir, "click_msgs"))
    product = F.regexp_extract("url", PRODUCT_PAGE, 1).try_cast("bigint").alias("product_id")
    (clicks.select("msg_offset", F.when(~F.col("is_click"), F.col("payload")).alias("payload"), product, hour(parse_strict_time("cTime")), "is_click")
     .write.partitionBy("is_click").parquet(f"{base}/clicks"))
    lines = parse_order_lines(read_table(spark, data_dir, "order_feed"))
    (lines.select("seq", F.when(~F.col("is_order"), F.col("line")).alias("line"), "product_id", "amount", hour("order_ts"), "is_order")
     .write.partitionBy("is_order").parquet(f"{base}/orders"))

    views = spark.read.schema("product_id BIGINT, hour_start TIMESTAMP, is_click BOOLEAN").parquet(f"{base}/clicks").where("is_click")
    orders = spark.read.schema("product_id BIGINT, amount INT, hour_start TIMESTAMP, is_order BOOLEAN").parquet(f"{base}/orders").where("is_order")
    both = (views.select("product_id", "hour_start", F.lit(1).alias("views"), F.lit(0).alias("orders"), F.lit(0).alias("units"))
            .union(orders.select("product_id", "hour_start", F.lit(0), F.lit(1), "amount")))
    return (both.where("product_id is not null and hour_start is not null").groupBy("product_id", "hour_start")
            .agg(*[F.sum(c).alias(c) for c in ("views", "orders", "units")]))


VIEWS_AND_ORDERS_SQL = "WITH " + DECODED_CLICKS_SQL + ", " + PARSED_ORDERS_SQL + f""",
v AS (SELECT try_cast(regexp_extract(url, '^\\./prod\\?id=([0-9]+)(&(.|\\n)*)?$', 1) AS BIGINT) AS product_id, {STRICT_ETIME_SQL} AS seen FROM clicks),
u AS (SELECT product_id, seen, 1 AS views, 0 AS orders, 0 AS units FROM v WHERE product_id IS NOT NULL AND seen IS NOT NULL
      UNION ALL SELECT product_id, order_ts, 0, 1, amount FROM orders)
SELECT product_id, to_timestamp(epoch_us(seen) // 3600000000 * 3600) AS hour_start, CAST(sum(views) AS BIGINT) AS views,
  CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(units) AS BIGINT) AS units
FROM u GROUP BY ALL"""
