"""Click jobs over the click message topic (``click_msgs``).

Every job starts from :func:`rivulet.sources.clicks.decode_click_messages`;
the batch forms here read the stored topic as a table, the streaming forms in
:mod:`rivulet.plans.click_delivery` read it as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.timefmt import parse_strict_time, parse_time_or_epoch
from rivulet.operators.changelog import retract_changelog
from rivulet.operators.scan import Running, bucket_seconds_for, carry_totals, running_aggregates, time_bucket
from rivulet.operators.topn import top_n
from rivulet.operators.watermark import flag_late
from rivulet.operators.windows import sessions, tumble_start
from rivulet.sources.clicks import clicks_of, decode_click_messages, quarantine_of
from rivulet.tables import read_table

# Rows a per-user (or global) bucket of a scan should hold at most; widths
# are derived from the data (see ``bucket_seconds_for``).
BUCKET_TARGET_ROWS = 1_000_000
# Bucket width of the global watermark scan inside one streaming micro-batch.
WATERMARK_BUCKET_SECONDS = 5


def _arrival_width(spark: SparkSession, data_dir: str) -> float:
    """Bucket width from the densest arrival-time slice of the raw topic
    (one column read, no decoding); it bounds every user's density."""
    raw = read_table(spark, data_dir, "click_msgs").select("msg_time")
    return bucket_seconds_for(raw, [], "msg_time", BUCKET_TARGET_ROWS)


def decoded_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All messages with ``is_click`` and the decoded fields."""
    return decode_click_messages(read_table(spark, data_dir, "click_msgs"))


def payload_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded clicks: ``msg_offset, msg_time, user, url, cTime``."""
    return clicks_of(decoded_clicks(spark, data_dir), "msg_offset", "msg_time")


def count_urls_per_user(clicks: DataFrame) -> DataFrame:
    """Fluent form: non-null URLs per user (users with a null name left out)."""
    return (clicks.where(F.col("user").isNotNull())
            .groupBy("user").agg(F.count("url").alias("cnt")))


COUNT_PER_USER_SPARK_SQL = (
    "SELECT `user`, count(url) AS cnt FROM {clicks} WHERE `user` IS NOT NULL GROUP BY `user`"
)


def count_per_user(spark: SparkSession, data_dir: str, view: str = "clicks") -> DataFrame:
    """Clicks per user through SQL over a registered temporary view."""
    clicks_of(decoded_clicks(spark, data_dir), "msg_offset").createOrReplaceTempView(view)
    return spark.sql(COUNT_PER_USER_SPARK_SQL.format(clicks=view))


def count_per_user_unregistered(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same query as SQL over a DataFrame that was never registered."""
    clicks = clicks_of(decoded_clicks(spark, data_dir), "msg_offset")
    return spark.sql(COUNT_PER_USER_SPARK_SQL.format(clicks="{clicks}"), clicks=clicks)


def clicks_of_user(spark: SparkSession, data_dir: str, who: str = "zeta_crawler") -> DataFrame:
    """The clicks whose user equals ``who`` exactly."""
    clicks = clicks_of(decoded_clicks(spark, data_dir))
    return clicks.where(F.col("user") == F.lit(who))


def with_event_time(clicks: DataFrame, delay: str = "2 seconds") -> DataFrame:
    """Append ``eTime`` from ``cTime`` (unparseable text gives the epoch) and
    declare it the event-time column with a bounded-disorder watermark."""
    return clicks.withColumn("eTime", parse_time_or_epoch("cTime")).withWatermark("eTime", delay)


def event_time_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    clicks = clicks_of(decoded_clicks(spark, data_dir), "msg_offset")
    return with_event_time(clicks).select("msg_offset", "user", "url", "cTime", "eTime")


def event_tumble_per_user(spark: SparkSession, data_dir: str, window_seconds: int = 60,
                          delay_seconds: int = 2) -> DataFrame:
    """Clicks per user per event-time window, without the clicks that arrive
    after the watermark passed their window (replayed in arrival order)."""
    clicks = clicks_of(decoded_clicks(spark, data_dir), "msg_offset", "msg_time")
    clicks = clicks.withColumn("eTime", parse_time_or_epoch("cTime"))
    width = _arrival_width(spark, data_dir)
    flagged = flag_late(clicks, F.unix_micros("eTime"), ["msg_time", "msg_offset"],
                        time_bucket("msg_time", width), window_seconds, delay_seconds)
    kept = flagged.where(~F.col("late") & F.col("user").isNotNull())
    start = tumble_start("eTime", window_seconds)
    return (kept.groupBy("user", start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("cnt"))
            .select("user", "window_start",
                    (F.col("window_start") + F.expr(f"INTERVAL {window_seconds} SECONDS")).alias("window_end"),
                    "cnt"))


def sessions_per_user(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Event-time sessions per user, ending after more than ``gap_minutes`` idle."""
    clicks = clicks_of(decoded_clicks(spark, data_dir))
    timed = (clicks.withColumn("eTime", parse_strict_time("cTime"))
             .where(F.col("user").isNotNull() & F.col("eTime").isNotNull()))
    out = sessions(timed, ["user"], "eTime", gap_minutes * 60, {"clicks": F.lit(1).cast("bigint")},
                   bucket_seconds=_arrival_width(spark, data_dir))
    return out.select("user", "session_start", "session_end", "clicks")


def _timed_urls(decoded: DataFrame) -> DataFrame:
    clicks = clicks_of(decoded)
    return (clicks.withColumn("eTime", parse_strict_time("cTime"))
            .where(F.col("url").isNotNull() & F.col("eTime").isNotNull()))


def _rank_urls(counts: DataFrame, n: int) -> DataFrame:
    ranked = top_n(counts, ["window_start"], [F.col("cnt").desc(), F.col("url").asc()], n)
    return ranked.select("window_start", F.col("rank").cast("int"), "url", "cnt")


def url_topn_per_window(spark: SparkSession, data_dir: str, n: int = 3,
                        window_seconds: int = 60) -> DataFrame:
    """The ``n`` most clicked URLs of every event-time window."""
    timed = _timed_urls(decoded_clicks(spark, data_dir))
    counts = (timed.groupBy(tumble_start("eTime", window_seconds).alias("window_start"), "url")
              .agg(F.count(F.lit(1)).alias("cnt")))
    return _rank_urls(counts, n)


def url_counts_job(messages: DataFrame, root: str, checkpoint: str, window_seconds: int = 60):
    """Stream form: each micro-batch writes its clicks per (window, url);
    nothing is dropped as late."""
    from rivulet.streaming.partials import partial_sums_job

    timed = _timed_urls(decode_click_messages(messages))
    return partial_sums_job(timed, root, checkpoint,
                            [tumble_start("eTime", window_seconds).alias("window_start"), F.col("url")],
                            {"cnt": F.lit(1)})


def url_topn_from_counts(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    from rivulet.streaming.partials import merged_sums

    return _rank_urls(merged_sums(spark, root, "window_start TIMESTAMP, url STRING", ["cnt"]), n)


def counts_retract_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changelog of per-user URL counts in arrival order: each change
    withdraws the old count, then adds the new one."""
    clicks = clicks_of(decoded_clicks(spark, data_dir), "msg_offset", "msg_time")
    clicks = clicks.where(F.col("user").isNotNull())
    running = running_aggregates(
        clicks, ["user"], ["msg_time", "msg_offset"],
        time_bucket("msg_time", _arrival_width(spark, data_dir)),
        [Running("cnt", "count", "url"), Running("_rn", "rows")], previous=True)
    out = retract_changelog(running, "_rn", "cnt", "cnt_prev")
    return out.select("msg_offset", "is_add", "user", "cnt")


# ---------------------------------------------------------------------------
# The same results stated in DuckDB SQL over the same tables, used by the tests.

DECODED_CLICKS_SQL = r"""
decoded AS (
  SELECT msg_offset, msg_partition, msg_time, payload,
    coalesce(json_valid(payload) AND regexp_matches(payload, '^[ \t\r\n]*\{')
      AND coalesce(CASE WHEN json_valid(payload) THEN json_type(payload, '$.user') END, 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(CASE WHEN json_valid(payload) THEN json_type(payload, '$.url') END, 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(CASE WHEN json_valid(payload) THEN json_type(payload, '$.cTime') END, 'NULL') IN ('VARCHAR', 'NULL'),
      false) AS is_click
  FROM click_msgs
),
clicks AS (
  SELECT msg_offset, msg_time,
    json_extract_string(payload, '$.user') AS "user",
    json_extract_string(payload, '$.url') AS url,
    json_extract_string(payload, '$.cTime') AS cTime
  FROM decoded WHERE is_click
)"""

STRICT_ETIME_SQL = (
    "CASE WHEN regexp_full_match(cTime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(cTime || ' +0000', '%Y-%m-%d %H:%M:%S %z') END"
)

PAYLOAD_DECODE_SQL = "WITH " + DECODED_CLICKS_SQL + """
SELECT msg_offset, msg_time, "user", url, cTime FROM clicks"""

COUNT_PER_USER_SQL = "WITH " + DECODED_CLICKS_SQL + """
SELECT "user", count(url) AS cnt FROM clicks WHERE "user" IS NOT NULL GROUP BY "user" """

CLICKS_OF_USER_SQL = "WITH " + DECODED_CLICKS_SQL + """
SELECT "user", url, cTime FROM clicks WHERE "user" = 'zeta_crawler'"""

EVENT_TIME_ATTRIBUTE_SQL = "WITH " + DECODED_CLICKS_SQL + f"""
SELECT msg_offset, "user", url, cTime,
  coalesce({STRICT_ETIME_SQL}, to_timestamp(0)) AS eTime
FROM clicks"""

EVENT_TUMBLE_PER_USER_SQL = "WITH " + DECODED_CLICKS_SQL + f""",
timed AS (
  SELECT msg_offset, msg_time, "user",
    epoch_us(coalesce({STRICT_ETIME_SQL}, to_timestamp(0))) AS ev
  FROM clicks
),
marked AS (
  SELECT *, max(ev) OVER (ORDER BY msg_time, msg_offset
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000000 AS wm
  FROM timed
)
SELECT "user", to_timestamp((ev // 60000000) * 60) AS window_start,
  to_timestamp((ev // 60000000) * 60 + 60) AS window_end, count(*) AS cnt
FROM marked
WHERE "user" IS NOT NULL AND NOT coalesce((ev // 60000000) * 60000000 + 60000000 <= wm, false)
GROUP BY ALL"""

SESSIONS_PER_USER_SQL = "WITH " + DECODED_CLICKS_SQL + f""",
timed AS (
  SELECT "user", {STRICT_ETIME_SQL} AS eTime FROM clicks WHERE "user" IS NOT NULL
),
flagged AS (
  SELECT *, CASE WHEN eTime - lag(eTime) OVER (PARTITION BY "user" ORDER BY eTime) <= INTERVAL 30 MINUTE
            THEN 0 ELSE 1 END AS new_session
  FROM timed WHERE eTime IS NOT NULL
),
numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY "user" ORDER BY eTime
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM flagged
)
SELECT "user", min(eTime) AS session_start, max(eTime) + INTERVAL 30 MINUTE AS session_end,
  count(*) AS clicks
FROM numbered GROUP BY "user", sid"""

URL_TOPN_PER_WINDOW_SQL = "WITH " + DECODED_CLICKS_SQL + f""",
timed AS (
  SELECT url, {STRICT_ETIME_SQL} AS eTime FROM clicks WHERE url IS NOT NULL
),
counts AS (
  SELECT to_timestamp((epoch_us(eTime) // 60000000) * 60) AS window_start, url, count(*) AS cnt
  FROM timed WHERE eTime IS NOT NULL GROUP BY ALL
)
SELECT window_start, CAST(rank AS INTEGER) AS rank, url, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, url) AS rank FROM counts
) WHERE rank <= 3"""

COUNTS_RETRACT_CHANGELOG_SQL = "WITH " + DECODED_CLICKS_SQL + """,
r AS (
  SELECT msg_offset, "user",
    count(url) OVER w AS c,
    row_number() OVER w AS rn
  FROM clicks WHERE "user" IS NOT NULL
  WINDOW w AS (PARTITION BY "user" ORDER BY msg_time, msg_offset
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
p AS (
  SELECT *, lag(c) OVER (PARTITION BY "user" ORDER BY rn) AS pc FROM r
)
SELECT msg_offset, true AS is_add, "user", c AS cnt FROM p WHERE rn = 1 OR c <> pc
UNION ALL
SELECT msg_offset, false AS is_add, "user", pc AS cnt FROM p WHERE rn > 1 AND c <> pc"""


def csv_files_to_json(spark: SparkSession, csv_dir: str, json_dir: str) -> DataFrame:
    """Read every headerless CSV click file of ``csv_dir`` with the declared
    schema and append the rows as JSON lines to ``json_dir``; return the JSON
    folder read back. Fields are never null in these files, so an empty field
    reads as ''. A malformed line fails the job."""
    from rivulet.sources.clicks import CLICK_SCHEMA
    from rivulet.sources.files import read_csv_folder, read_json_folder, write_json_folder

    rows = read_csv_folder(spark, csv_dir, CLICK_SCHEMA, empty_as_null=False)
    write_json_folder(rows, json_dir)
    return read_json_folder(spark, json_dir, CLICK_SCHEMA)


def event_tumble_job(messages: DataFrame, root: str, checkpoint: str, window_seconds: int = 60,
                     delay_seconds: int = 2):
    """Streaming writer of clicks per user per event-time window with exact
    late dropping; undecodable messages go to ``root/quarantine``."""
    from rivulet.streaming.eventtime import exact_event_windows
    from rivulet.streaming.sinks import write_batch

    decoded = with_event_time(decode_click_messages(messages), f"{delay_seconds} seconds")

    def quarantine(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where(~F.col("is_click")).select("msg_offset", "payload"), f"{root}/quarantine", batch_id)

    return exact_event_windows(
        decoded, root, checkpoint, event_us=F.unix_micros("eTime"),
        order=["msg_time", "msg_offset"], bucket=time_bucket("msg_time", WATERMARK_BUCKET_SECONDS),
        keys=["user"], value=F.lit(1), window_seconds=window_seconds, delay_seconds=delay_seconds,
        late_columns=["msg_offset", "user"], keep=F.col("is_click"), counted=F.col("user").isNotNull(),
        side=quarantine)


def event_tumble_per_user_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the stored topic through :func:`event_tumble_job`; return the counts."""
    from rivulet.session import fresh_dir
    from rivulet.streaming.eventtime import window_totals
    from rivulet.streaming.runner import run_available, stream_session
    from rivulet.tables import stream_table

    base = fresh_dir(spark, "click-event-tumble")
    run_available(event_tumble_job(stream_table(stream_session(spark), data_dir, "click_msgs"), f"{base}/state",
                                   f"{base}/_checkpoint"))
    return window_totals(spark, f"{base}/state", "user STRING", 60).select(
        "user", "window_start", "window_end", F.col("total").alias("cnt"))


COUNTS = [Running("cnt", "count", "url"), Running("_rn", "rows")]


def counts_changelog_step(batch: DataFrame, state: DataFrame, keep) -> tuple[DataFrame, DataFrame]:
    """Changes of the per-user counts in one micro-batch of decoded messages;
    carries each user's count."""
    clicks = keep(clicks_of(batch, "msg_offset", "msg_time").where(F.col("user").isNotNull()))
    bucket = time_bucket("msg_time", bucket_seconds_for(clicks, ["user"], "msg_time", BUCKET_TARGET_ROWS))
    running = running_aggregates(clicks, ["user"], ["msg_time", "msg_offset"], bucket, COUNTS, previous=True, carried=state)
    changes = retract_changelog(running, "_rn", "cnt", "cnt_prev").select("msg_offset", "is_add", "user", "cnt")
    return changes, carry_totals(clicks, ["user"], COUNTS, state)


COUNTS_STATE = "user STRING, cnt BIGINT, _rn BIGINT"


def counts_retract_changelog_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`counts_retract_changelog` over the stored topic as a stream."""
    from rivulet.streaming.carry import drain, results_of

    root = drain(spark, data_dir, "click_msgs", COUNTS_STATE, counts_changelog_step, decode_click_messages)
    return results_of(spark, root, "msg_offset BIGINT, is_add BOOLEAN, user STRING, cnt BIGINT")


IDLE_STATE = "user STRING, last TIMESTAMP, cnt BIGINT, base BIGINT"


def idle_counts_step(ttl_seconds: int = 5):
    """Running click counts that start again once a user was idle for
    ``ttl_seconds`` or longer (0: never); drops users who are.

    A count is the running total less the total before its first click, so a busy
    user's clicks never meet in one task.
    """
    seen = [Running("last", "max", "msg_time"), Running("cnt", "count", "url")]
    begun = Running("base", "max", "begun")

    def step(batch: DataFrame, state: DataFrame, keep) -> tuple[DataFrame, DataFrame]:
        order = ["msg_time", "msg_offset"]
        clicks = keep(clicks_of(batch, *order).where(F.col("user").isNotNull()))
        bucket = time_bucket("msg_time", bucket_seconds_for(clicks, ["user"], "msg_time", BUCKET_TARGET_ROWS))
        idle = F.col("last_prev").isNull()
        if ttl_seconds:
            limit = F.expr(f"INTERVAL {int(ttl_seconds)} SECONDS")
            idle = idle | (F.col("msg_time") >= F.col("last_prev") + limit)
        totals = keep(running_aggregates(clicks, ["user"], order, bucket, seen, previous=True, carried=state)
                      .withColumn("begun", F.when(idle, F.col("cnt_prev"))))
        counts = running_aggregates(totals, ["user"], order, bucket, [begun], carried=state)
        after = carry_totals(totals, ["user"], [*seen, begun], state)
        newest = batch.agg(F.max("msg_time")).first()[0]
        if ttl_seconds and newest is not None:
            after = after.where(F.col("last") + limit > F.lit(newest))
        return counts.select("msg_offset", "user", (F.col("cnt") - F.col("base")).alias("cnt")), after

    return step


def idle_counts_job(messages: DataFrame, root: str, checkpoint: str, ttl_seconds: int = 5):
    """Streaming writer of :func:`idle_counts_step`; undecodable messages go to ``root/quarantine``."""
    from rivulet.streaming.carry import carried_job
    from rivulet.streaming.sinks import write_batch

    return carried_job(decode_click_messages(messages), root, checkpoint, IDLE_STATE, idle_counts_step(ttl_seconds), sweep=ttl_seconds > 0,
                       side=lambda batch, i: write_batch(quarantine_of(batch), f"{root}/quarantine", i))


def count_idle_expiry(spark: SparkSession, data_dir: str, ttl_seconds: int = 5) -> DataFrame:
    """For every click of the topic as a stream, its user's clicks since they were last idle."""
    from rivulet.session import fresh_dir
    from rivulet.streaming.carry import results_of
    from rivulet.streaming.runner import run_available, stream_session
    from rivulet.tables import stream_table

    base = fresh_dir(spark, "click-idle-counts")
    run_available(idle_counts_job(stream_table(stream_session(spark), data_dir, "click_msgs"), base, f"{base}/_checkpoint", ttl_seconds))
    return results_of(spark, base, "msg_offset BIGINT, user STRING, cnt BIGINT")


COUNT_IDLE_EXPIRY_SQL = "WITH " + DECODED_CLICKS_SQL + """,
f AS (
  SELECT *, coalesce(msg_time - lag(msg_time) OVER w < INTERVAL 5 SECOND, false) AS goes_on FROM clicks WHERE "user" IS NOT NULL
  WINDOW w AS (PARTITION BY "user" ORDER BY msg_time, msg_offset)
), n AS (
  SELECT *, count(*) FILTER (WHERE NOT goes_on) OVER (PARTITION BY "user" ORDER BY msg_time, msg_offset ROWS UNBOUNDED PRECEDING) AS part FROM f
)
SELECT msg_offset, "user", count(url) OVER (PARTITION BY "user", part ORDER BY msg_time, msg_offset ROWS UNBOUNDED PRECEDING) AS cnt FROM n"""


def sessions_job(messages: DataFrame, root: str, checkpoint: str, gap_minutes: int = 30):
    """Stream form of :func:`sessions_per_user`: each micro-batch writes the
    sessions of its own clicks; :func:`sessions_from_parts` merges them.
    Nothing is dropped as late."""
    from rivulet.streaming.runner import for_each_batch
    from rivulet.streaming.sinks import write_batch

    def step(batch: DataFrame, batch_id: int) -> None:
        timed = (clicks_of(batch).withColumn("eTime", parse_strict_time("cTime"))
                 .where(F.col("user").isNotNull() & F.col("eTime").isNotNull()))
        part = sessions(timed, ["user"], "eTime", gap_minutes * 60, {"clicks": F.lit(1).cast("bigint")},
                        bucket_seconds=3600)
        write_batch(part, f"{root}/parts", batch_id)

    return for_each_batch(decode_click_messages(messages), step, checkpoint)


def sessions_from_parts(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    from rivulet.operators.windows import merge_sessions

    parts = spark.read.schema("user STRING, session_start TIMESTAMP, session_end TIMESTAMP, clicks BIGINT, "
                              "batch_id BIGINT").parquet(f"{root}/parts")
    return merge_sessions(parts, ["user"], gap_minutes * 60, ["clicks"])


def sessions_per_user_drain(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Drain the stored topic through :func:`sessions_job`; return the merged sessions."""
    from rivulet.session import fresh_dir
    from rivulet.streaming.runner import run_available, stream_session
    from rivulet.tables import stream_table

    base = fresh_dir(spark, "click-sessions")
    run_available(sessions_job(stream_table(stream_session(spark), data_dir, "click_msgs"), f"{base}/state",
                               f"{base}/_checkpoint", gap_minutes))
    return sessions_from_parts(spark, f"{base}/state", gap_minutes)
