"""Sensor jobs over ``sensor_readings``.

Arrival-time windows stand in for processing-time windows: ``arr`` is when a
reading was delivered and ``(arr, seq)`` is the delivery order. Event time is
``tp`` (epoch seconds). Readings with a null ``sensor_id`` are left out of every
per-sensor result; ids compare exactly, so ``'s-1 '`` is its own sensor.

Per-sensor running and row-count results use bucket-parallel row numbers and
prefix aggregates (:mod:`rivulet.operators.scan`): sensor ``s-1`` alone holds a
tenth of all rows and must not be processed in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators.changelog import retract_changelog
from rivulet.operators.runs import rising_runs
from rivulet.operators.scan import (
    Running,
    bucket_seconds_for,
    carry_totals,
    row_numbers,
    running_aggregates,
    time_bucket,
)
from rivulet.operators.topn import top_n
from rivulet.operators.watermark import flag_late
from rivulet.operators.windows import sessions, tumble_start
from rivulet.streaming.carry import drain, last_state, results_of
from rivulet.tables import read_table

ARRIVAL_ORDER = ["arr", "seq"]
# Rows a per-sensor (or global) arrival-time bucket should hold at most; the
# bucket width is derived from the data (see ``bucket_seconds_for``).
BUCKET_TARGET_ROWS = 1_000_000
# Readings that one task gives to overlapping windows, about.
COUNTED_ROWS = 1 << 18
# Bucket width of the global watermark scan in the streaming job, where each
# micro-batch is small.
WATERMARK_BUCKET_SECONDS = 5


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def keyed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings(spark, data_dir).where(F.col("sensor_id").isNotNull())


def _width(spark: SparkSession, data_dir: str, per_sensor: bool = True) -> float:
    # Sized from the densest arrival-time slice of a single sensor (two
    # columns read) for per-sensor scans, or of all rows for the global scan.
    keys = ["sensor_id"] if per_sensor else []
    return bucket_seconds_for(readings(spark, data_dir).select("sensor_id", "arr"), keys, "arr",
                              BUCKET_TARGET_ROWS)


def _bucket(spark: SparkSession, data_dir: str, per_sensor: bool = True):
    return time_bucket("arr", _width(spark, data_dir, per_sensor))


# --- running (OVER) aggregates in arrival order -------------------------------

def running_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with its sensor's running maximum temperature."""
    k = keyed_readings(spark, data_dir)
    r = running_aggregates(k, ["sensor_id"], ARRIVAL_ORDER, _bucket(spark, data_dir),
                           [Running("max_temp", "max", "temp")])
    return r.select("seq", "sensor_id", "temp", "max_temp")


def running_max_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with its sensor's running maximum and 64-bit running sum."""
    k = keyed_readings(spark, data_dir)
    r = running_aggregates(k, ["sensor_id"], ARRIVAL_ORDER, _bucket(spark, data_dir),
                           [Running("max_temp", "max", "temp"), Running("sum_temp", "sum", "temp")])
    return r.select("seq", "sensor_id", "temp", "max_temp", F.col("sum_temp").cast("bigint"))


def _numbered(spark: SparkSession, data_dir: str) -> DataFrame:
    k = keyed_readings(spark, data_dir)
    return row_numbers(k, ["sensor_id"], ARRIVAL_ORDER, _bucket(spark, data_dir))


def rows_preceding_max(spark: SparkSession, data_dir: str, preceding: int = 2) -> DataFrame:
    """Each reading with the maximum temperature over it and the ``preceding``
    readings right before it from the same sensor.

    Every reading is sent to the frames of itself and the next ``preceding``
    rows (by row number) and each frame is one group - a bounded fan-out that
    spreads a hot sensor over many groups.
    """
    return _preceding_frames(_numbered(spark, data_dir).withColumn("fresh", F.lit(True)), preceding)


def _preceding_frames(numbered: DataFrame, preceding: int = 2) -> DataFrame:
    fanned = numbered.select(
        "sensor_id", "seq", "temp", "fresh",
        F.explode(F.sequence(F.lit(0), F.lit(preceding))).alias("_off"), "rn")
    frames = (fanned.groupBy("sensor_id", (F.col("rn") + F.col("_off")).alias("_target"))
              .agg(F.max("temp").alias("max3"),
                   F.max(F.when(F.col("_off") == 0, F.col("seq"))).alias("seq"),
                   F.max(F.when(F.col("_off") == 0, F.col("temp"))).alias("temp"),
                   F.max(F.when(F.col("_off") == 0, F.col("fresh"))).alias("_own")))
    return frames.where(F.col("_own")).select("seq", "sensor_id", "temp", "max3")


def max_retract_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changelog of each sensor's running maximum: a raise withdraws the old
    maximum and adds the new one."""
    k = keyed_readings(spark, data_dir)
    r = running_aggregates(k, ["sensor_id"], ARRIVAL_ORDER, _bucket(spark, data_dir),
                           [Running("max_temp", "max", "temp"), Running("_rn", "rows")], previous=True)
    out = retract_changelog(r, "_rn", "max_temp", "max_temp_prev")
    return out.select("seq", "is_add", "sensor_id", "max_temp")


# --- row-count windows -------------------------------------------------------

def count_tumble(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """One result per ``size`` consecutive readings of a sensor; a partial
    tail emits nothing."""
    return _full_groups(_numbered(spark, data_dir), size)


def _full_groups(numbered: DataFrame, size: int = 5) -> DataFrame:
    groups = (numbered.groupBy("sensor_id", ((F.col("rn") - 1) / size).cast("bigint").alias("_g"))
              .agg(F.count(F.lit(1)).alias("cnt"), F.sum("temp").alias("sum_temp")))
    return groups.where(F.col("cnt") == size).select(
        "sensor_id", (F.col("_g") + 1).alias("window_no"), "cnt", F.col("sum_temp").cast("bigint"))


def count_slide(spark: SparkSession, data_dir: str, size: int = 8, every: int = 2) -> DataFrame:
    """The last ``size`` readings of a sensor, reported at rows size,
    size + every, ...; each reading joins the ceil(size / every) frames that
    contain it."""
    return _full_slides(_numbered(spark, data_dir), size, every)


def _full_slides(numbered: DataFrame, size: int = 8, every: int = 2) -> DataFrame:
    # frame ends r with r % every == size % every, rn <= r < rn + size
    first = F.col("rn") + F.pmod(F.lit(size) - F.col("rn"), F.lit(every))
    fanned = numbered.select(
        "sensor_id", "temp",
        F.explode(F.sequence(first, F.col("rn") + F.lit(size - 1), F.lit(every))).alias("end_row"))
    frames = (fanned.where(F.col("end_row") >= size)
              .groupBy("sensor_id", "end_row")
              .agg(F.count(F.lit(1)).alias("cnt"), F.sum("temp").alias("sum_temp")))
    return frames.where(F.col("cnt") == size).select(
        "sensor_id", F.col("end_row").cast("bigint"), "cnt", F.col("sum_temp").cast("bigint"))


# --- event-time windows with a watermark ---------------------------------------

def _flagged(spark: SparkSession, data_dir: str, window_seconds: int, delay_seconds: int) -> DataFrame:
    r = readings(spark, data_dir)
    bucket = _bucket(spark, data_dir, per_sensor=False)
    return flag_late(r, F.col("tp") * F.lit(1_000_000), ARRIVAL_ORDER, bucket,
                     window_seconds, delay_seconds)


def event_tumble_count(spark: SparkSession, data_dir: str, window_seconds: int = 5,
                       delay_seconds: int = 2) -> DataFrame:
    """Readings per sensor per event-time window, dropping readings that
    arrive after the watermark passed their window."""
    kept = _flagged(spark, data_dir, window_seconds, delay_seconds).where(
        ~F.col("late") & F.col("sensor_id").isNotNull())
    return (kept.groupBy("sensor_id", (F.col("window_end_us") - window_seconds * 1_000_000).alias("_s"))
            .agg(F.count(F.lit(1)).alias("cnt"))
            .select("sensor_id", F.timestamp_micros("_s").alias("window_start"),
                    F.timestamp_micros(F.col("_s") + window_seconds * 1_000_000).alias("window_end"),
                    "cnt"))


def late_rows(spark: SparkSession, data_dir: str, window_seconds: int = 5,
              delay_seconds: int = 2) -> DataFrame:
    """The readings the event-time window count drops as late."""
    late = _flagged(spark, data_dir, window_seconds, delay_seconds).where(
        F.col("late") & F.col("sensor_id").isNotNull())
    return late.select("seq", "sensor_id", "tp", F.timestamp_micros("window_end_us").alias("window_end"))


def window_top_hottest(spark: SparkSession, data_dir: str, n: int = 2,
                       window_seconds: int = 60) -> DataFrame:
    """Per event-time window, the ``n`` sensors with the highest maximum."""
    r = keyed_readings(spark, data_dir).where(F.col("temp").isNotNull())
    per_sensor = (r.groupBy(tumble_start(F.timestamp_seconds("tp"), window_seconds).alias("window_start"),
                            "sensor_id")
                  .agg(F.max("temp").alias("max_temp")))
    ranked = top_n(per_sensor, ["window_start"], [F.col("max_temp").desc(), F.col("sensor_id").asc()], n)
    return ranked.select("window_start", F.col("rank").cast("int"), "sensor_id", "max_temp")


# --- arrival-time windows ------------------------------------------------------
# Each works on a batch or a streaming DataFrame of readings; the ``*_stream``
# wrapper below adds the watermark a stream needs to close its windows.

def tumble_avg_of(readings: DataFrame, size: str = "5 seconds") -> DataFrame:
    """Integer mean temperature per sensor per arrival-time window,
    truncated toward zero; null when every temperature is null."""
    g = (readings.where(F.col("sensor_id").isNotNull())
         .groupBy("sensor_id", F.window("arr", size).alias("w"))
         .agg(F.sum("temp").alias("_s"), F.count("temp").alias("_n")))
    avg = F.when(F.col("_n") > 0, F.expr("_s div _n")).cast("int")
    return g.select("sensor_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), avg.alias("avg_temp"))


def tumble_max_of(readings: DataFrame, size: str = "5 seconds") -> DataFrame:
    g = (readings.where(F.col("sensor_id").isNotNull())
         .groupBy("sensor_id", F.window("arr", size).alias("w"))
         .agg(F.max("temp").alias("max_temp")))
    return g.select("sensor_id", F.col("w.start").alias("window_start"), "max_temp")


def slide_count_of(readings: DataFrame, size: str = "8 seconds", slide: str = "2 seconds") -> DataFrame:
    g = (readings.where(F.col("sensor_id").isNotNull())
         .groupBy("sensor_id", F.window("arr", size, slide).alias("w"))
         .agg(F.count(F.lit(1)).alias("cnt")))
    return g.select("sensor_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "cnt")


def hop_count_of(readings: DataFrame, slide: str = "2 seconds", size: str = "4 seconds") -> DataFrame:
    """Hopping windows given as (slide, size), as the SQL ``HOP`` function
    takes them; Spark's ``window`` takes (size, slide)."""
    g = (readings.where(F.col("sensor_id").isNotNull())
         .groupBy("sensor_id", F.window("arr", size, slide).alias("w"))
         .agg(F.count(F.lit(1)).alias("cnt")))
    return g.select("sensor_id", F.col("w.start").alias("window_start"), "cnt")


def session_count_of_stream(readings: DataFrame, gap: str = "5 seconds") -> DataFrame:
    """Arrival-time sessions on a stream with Spark's session windows (the
    batch form :func:`arrival_session_count` is bucket-parallel instead)."""
    g = (readings.where(F.col("sensor_id").isNotNull())
         .groupBy("sensor_id", F.session_window("arr", gap).alias("w"))
         .agg(F.count(F.lit(1)).alias("cnt")))
    return g.select("sensor_id", F.col("w.start").alias("session_start"),
                    F.col("w.end").alias("session_end"), "cnt")


ARRIVAL_WINDOWS = {
    "tumble_avg": tumble_avg_of,
    "tumble_max": tumble_max_of,
    "slide_count": slide_count_of,
    "hop_count": hop_count_of,
    "session_count": session_count_of_stream,
}


def arrival_windows_stream(stream: DataFrame, kind: str, delay: str = "0 seconds") -> DataFrame:
    """A streaming arrival-time window aggregate, emitted in append mode once
    the watermark (largest arrival time minus ``delay``) passes a window's
    end. Arrival time never runs backwards, so no reading is late."""
    return ARRIVAL_WINDOWS[kind](stream.withWatermark("arr", delay))


def arrival_tumble_avg(spark: SparkSession, data_dir: str, size: str = "5 seconds") -> DataFrame:
    return tumble_avg_of(readings(spark, data_dir), size)


def arrival_tumble_max(spark: SparkSession, data_dir: str, size: str = "5 seconds") -> DataFrame:
    return tumble_max_of(readings(spark, data_dir), size)


def overlapping_counts(rows: DataFrame, size: str, slide: str, bucket_seconds: float) -> DataFrame:
    """Readings per sensor and overlapping arrival-time window, counted by many small tasks.

    A reading goes to the slices of time in which its windows start, mostly one,
    and is given to its windows only there. The number of tasks grows with the rows.
    """
    micros = lambda length: F.unix_micros(F.timestamp_seconds(F.lit(0)) + F.expr(f"interval {length}"))
    slice_of = lambda at: time_bucket(at, max(bucket_seconds, 60.0))
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // COUNTED_ROWS))
    first = slice_of(F.col("arr") - F.expr(f"interval {size}"))
    sent = (rows.where("sensor_id is not null and arr is not null")
            .select("sensor_id", F.unix_micros("arr").alias("_at"), F.explode(F.sequence(first, slice_of("arr"))).alias("_slice"))
            .repartition(tasks, "sensor_id", "_slice"))
    starts = F.sequence(F.col("_at") - F.pmod("_at", micros(slide)), F.col("_at") - micros(size) + 1, -micros(slide))
    counts = (sent.select("sensor_id", "_slice", F.explode(starts).alias("_start"))
              .where(slice_of(F.timestamp_micros("_start")) == F.col("_slice"))
              .groupBy("sensor_id", "_slice", "_start").agg(F.count(F.lit(1)).alias("cnt")))
    return counts.select("sensor_id", F.timestamp_micros("_start").alias("window_start"),
                         F.timestamp_micros(F.col("_start") + micros(size)).alias("window_end"), "cnt")


def arrival_slide_count(spark: SparkSession, data_dir: str, size: str = "8 seconds",
                        slide: str = "2 seconds") -> DataFrame:
    return overlapping_counts(readings(spark, data_dir), size, slide, _width(spark, data_dir))


def arrival_hop_count(spark: SparkSession, data_dir: str, slide: str = "2 seconds",
                      size: str = "4 seconds") -> DataFrame:
    return overlapping_counts(readings(spark, data_dir), size, slide, _width(spark, data_dir)).drop("window_end")


def arrival_session_count(spark: SparkSession, data_dir: str, gap_seconds: int = 5) -> DataFrame:
    """Arrival-time sessions per sensor, built bucket-parallel so the hot
    sensor spreads over many tasks."""
    k = keyed_readings(spark, data_dir)
    out = sessions(k, ["sensor_id"], "arr", gap_seconds, {"cnt": F.lit(1).cast("bigint")},
                   bucket_seconds=_width(spark, data_dir))
    return out.select("sensor_id", "session_start", "session_end", "cnt")


# ---------------------------------------------------------------------------
# The same results stated in DuckDB SQL over the same tables, used by the tests.

_KEYED = "(SELECT * FROM sensor_readings WHERE sensor_id IS NOT NULL)"
_W = "PARTITION BY sensor_id ORDER BY arr, seq"

RUNNING_MAX_SQL = f"""
SELECT seq, sensor_id, temp,
  max(temp) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_temp
FROM {_KEYED}"""

RUNNING_MAX_SUM_SQL = f"""
SELECT seq, sensor_id, temp,
  max(temp) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_temp,
  CAST(sum(temp) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS sum_temp
FROM {_KEYED}"""

ROWS_PRECEDING_MAX_SQL = f"""
SELECT seq, sensor_id, temp,
  max(temp) OVER ({_W} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS max3
FROM {_KEYED}"""

MAX_RETRACT_CHANGELOG_SQL = f"""
WITH r AS (
  SELECT seq, sensor_id,
    max(temp) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m,
    row_number() OVER ({_W}) AS rn
  FROM {_KEYED}
), p AS (
  SELECT *, lag(m) OVER (PARTITION BY sensor_id ORDER BY rn) AS pm FROM r
)
SELECT seq, true AS is_add, sensor_id, m AS max_temp FROM p
  WHERE rn = 1 OR m IS DISTINCT FROM pm
UNION ALL
SELECT seq, false AS is_add, sensor_id, pm AS max_temp FROM p
  WHERE rn > 1 AND m IS DISTINCT FROM pm"""

COUNT_TUMBLE_SQL = f"""
WITH r AS (SELECT sensor_id, temp, row_number() OVER ({_W}) AS rn FROM {_KEYED})
SELECT sensor_id, (rn - 1) // 5 + 1 AS window_no, count(*) AS cnt, CAST(sum(temp) AS BIGINT) AS sum_temp
FROM r GROUP BY sensor_id, (rn - 1) // 5 HAVING count(*) = 5"""

COUNT_SLIDE_SQL = f"""
WITH r AS (SELECT sensor_id, temp, row_number() OVER ({_W}) AS rn FROM {_KEYED})
SELECT sensor_id, rn AS end_row, 8 AS cnt,
  CAST(sum(temp) OVER (PARTITION BY sensor_id ORDER BY rn ROWS BETWEEN 7 PRECEDING AND CURRENT ROW)
       AS BIGINT) AS sum_temp
FROM r QUALIFY rn >= 8 AND rn % 2 = 0"""

_FLAGGED = """
WITH m AS (
  SELECT *, max(tp) OVER (ORDER BY arr, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm,
    (tp // 5) * 5 + 5 AS wend
  FROM sensor_readings
), f AS (SELECT *, coalesce(wend <= wm, false) AS late FROM m)"""

EVENT_TUMBLE_COUNT_SQL = _FLAGGED + """
SELECT sensor_id, to_timestamp(wend - 5) AS window_start, to_timestamp(wend) AS window_end, count(*) AS cnt
FROM f WHERE NOT late AND sensor_id IS NOT NULL GROUP BY sensor_id, wend"""

LATE_ROWS_SQL = _FLAGGED + """
SELECT seq, sensor_id, tp, to_timestamp(wend) AS window_end FROM f WHERE late AND sensor_id IS NOT NULL"""

WINDOW_TOP_HOTTEST_SQL = f"""
WITH g AS (
  SELECT to_timestamp((tp // 60) * 60) AS window_start, sensor_id, max(temp) AS max_temp
  FROM {_KEYED} WHERE temp IS NOT NULL GROUP BY ALL
)
SELECT window_start, CAST(rank AS INTEGER) AS rank, sensor_id, max_temp FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY max_temp DESC, sensor_id) AS rank FROM g
) WHERE rank <= 2"""

ARRIVAL_TUMBLE_AVG_SQL = f"""
SELECT sensor_id, to_timestamp((epoch_us(arr) // 5000000) * 5) AS window_start,
  to_timestamp((epoch_us(arr) // 5000000) * 5 + 5) AS window_end,
  CAST(trunc(sum(temp) / count(temp)) AS INTEGER) AS avg_temp
FROM {_KEYED} GROUP BY sensor_id, epoch_us(arr) // 5000000"""

ARRIVAL_TUMBLE_MAX_SQL = f"""
SELECT sensor_id, to_timestamp((epoch_us(arr) // 5000000) * 5) AS window_start, max(temp) AS max_temp
FROM {_KEYED} GROUP BY sensor_id, epoch_us(arr) // 5000000"""

ARRIVAL_SLIDE_COUNT_SQL = f"""
SELECT sensor_id, to_timestamp((epoch_us(arr) // 2000000 - i) * 2) AS window_start,
  to_timestamp((epoch_us(arr) // 2000000 - i) * 2 + 8) AS window_end, count(*) AS cnt
FROM {_KEYED}, range(4) t(i) GROUP BY ALL"""

ARRIVAL_HOP_COUNT_SQL = f"""
SELECT sensor_id, to_timestamp((epoch_us(arr) // 2000000 - i) * 2) AS window_start, count(*) AS cnt
FROM {_KEYED}, range(2) t(i) GROUP BY ALL"""

ARRIVAL_SESSION_COUNT_SQL = f"""
WITH f AS (
  SELECT sensor_id, arr,
    CASE WHEN arr - lag(arr) OVER (PARTITION BY sensor_id ORDER BY arr) <= INTERVAL 5 SECOND
         THEN 0 ELSE 1 END AS new_session
  FROM {_KEYED}
), n AS (
  SELECT *, sum(new_session) OVER (PARTITION BY sensor_id ORDER BY arr
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM f
)
SELECT sensor_id, min(arr) AS session_start, max(arr) + INTERVAL 5 SECOND AS session_end, count(*) AS cnt
FROM n GROUP BY sensor_id, sid"""


# --- the event-time count as a stream ------------------------------------------

def event_count_job(stream: DataFrame, root: str, checkpoint: str, window_seconds: int = 5,
                    delay_seconds: int = 2):
    """Streaming writer of the exact event-time count and its late-row side
    table (see :mod:`rivulet.streaming.eventtime`)."""
    from rivulet.streaming.eventtime import exact_event_windows

    timed = (stream.withColumn("event_time", F.timestamp_seconds("tp"))
             .withWatermark("event_time", f"{delay_seconds} seconds"))
    return exact_event_windows(
        timed, root, checkpoint, event_us=F.col("tp") * F.lit(1_000_000), order=ARRIVAL_ORDER,
        bucket=time_bucket("arr", WATERMARK_BUCKET_SECONDS), keys=["sensor_id"], value=F.lit(1),
        window_seconds=window_seconds, delay_seconds=delay_seconds,
        late_columns=["seq", "sensor_id", "tp"], counted=F.col("sensor_id").isNotNull())


def _drain_event_count(spark: SparkSession, data_dir: str) -> str:
    from rivulet.session import fresh_dir
    from rivulet.streaming.runner import run_available, stream_session
    from rivulet.tables import stream_table

    base = fresh_dir(spark, "sensor-event-count")
    run_available(event_count_job(stream_table(stream_session(spark), data_dir, "sensor_readings"), f"{base}/state",
                                  f"{base}/_checkpoint"))
    return f"{base}/state"


def event_tumble_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the readings as a stream through :func:`event_count_job`; return
    the window counts."""
    from rivulet.streaming.eventtime import window_totals

    root = _drain_event_count(spark, data_dir)
    return window_totals(spark, root, "sensor_id STRING", 5).select(
        "sensor_id", "window_start", "window_end", F.col("total").alias("cnt"))


def late_rows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the readings as a stream through :func:`event_count_job`; return
    its side table of late readings."""
    from rivulet.streaming import eventtime

    root = _drain_event_count(spark, data_dir)
    return eventtime.late_rows(spark, root, "seq BIGINT, sensor_id STRING, tp BIGINT").select(
        "seq", "sensor_id", "tp", F.timestamp_micros("window_end_us").alias("window_end"))


# --- per-sensor sequences as streams --------------------------------------------
# Each micro-batch goes on from a few values or rows per sensor that the batch
# before it left (see :mod:`rivulet.streaming.carry`).

RUNNING = [Running("max_temp", "max", "temp"), Running("sum_temp", "sum", "temp")]
RUNNING_STATE = "sensor_id STRING, max_temp INT, sum_temp BIGINT"
RECENT_STATE = "sensor_id STRING, seq BIGINT, temp INT, rn BIGINT"
RUN_STATE = ("sensor_id STRING, start STRUCT<arr: TIMESTAMP, seq: BIGINT>, end STRUCT<arr: TIMESTAMP, seq: BIGINT>, "
             "n BIGINT, low INT, high INT")


def _batch_bucket(rows: DataFrame):
    return time_bucket("arr", bucket_seconds_for(rows, ["sensor_id"], "arr", BUCKET_TARGET_ROWS))


def running_step(batch: DataFrame, state: DataFrame, keep) -> tuple[DataFrame, DataFrame]:
    """Running maximum and sum; carries both for each sensor."""
    rows = batch.where("sensor_id is not null")
    r = running_aggregates(rows, ["sensor_id"], ARRIVAL_ORDER, _batch_bucket(rows), RUNNING, carried=state)
    return r.select("seq", "sensor_id", "temp", "max_temp", "sum_temp"), carry_totals(rows, ["sensor_id"], RUNNING, state)


def recent_rows_step(frames, recent: int):
    """Results of ``frames`` over numbered readings; carries each sensor's last ``recent`` readings.

    That is one less than a frame holds, so no frame is complete twice.
    """
    def step(batch: DataFrame, state: DataFrame, keep) -> tuple[DataFrame, DataFrame]:
        rows = batch.where("sensor_id is not null")
        before = state.groupBy("sensor_id").agg(F.max("rn").alias("rn"))
        numbered = row_numbers(rows, ["sensor_id"], ARRIVAL_ORDER, _batch_bucket(rows), carried=before)
        numbered = keep(numbered.select("sensor_id", "seq", "temp", "rn", F.lit(True).alias("fresh"))
                        .unionByName(state.withColumn("fresh", F.lit(False))))
        return frames(numbered), top_n(numbered, ["sensor_id"], [F.col("rn").desc()], recent).select("sensor_id", "seq", "temp", "rn")

    return step


def heating_step(batch: DataFrame, state: DataFrame, keep) -> tuple[DataFrame, DataFrame]:
    """Runs of rising temperature that are over; carries each sensor's open run."""
    rows = batch.where("sensor_id is not null and temp is not null")
    runs = rising_runs(rows, ["sensor_id"], ARRIVAL_ORDER, "temp", _batch_bucket(rows), carried=state, keep=keep)
    return runs.where("not newest").drop("newest"), runs.where("newest").drop("newest")


def running_max_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`running_max` over the readings as a stream."""
    return running_max_sum_stream(spark, data_dir).drop("sum_temp")


def running_max_sum_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`running_max_sum` over the readings as a stream."""
    root = drain(spark, data_dir, "sensor_readings", RUNNING_STATE, running_step)
    return results_of(spark, root, "seq BIGINT, sensor_id STRING, temp INT, max_temp INT, sum_temp BIGINT")


def rows_preceding_max_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`rows_preceding_max` over the readings as a stream."""
    root = drain(spark, data_dir, "sensor_readings", RECENT_STATE, recent_rows_step(_preceding_frames, 2))
    return results_of(spark, root, "seq BIGINT, sensor_id STRING, temp INT, max3 INT")


def count_tumble_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`count_tumble` over the readings as a stream."""
    root = drain(spark, data_dir, "sensor_readings", RECENT_STATE, recent_rows_step(_full_groups, 4))
    return results_of(spark, root, "sensor_id STRING, window_no BIGINT, cnt BIGINT, sum_temp BIGINT")


def count_slide_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`count_slide` over the readings as a stream."""
    root = drain(spark, data_dir, "sensor_readings", RECENT_STATE, recent_rows_step(_full_slides, 7))
    return results_of(spark, root, "sensor_id STRING, end_row BIGINT, cnt BIGINT, sum_temp BIGINT")


def heating_alerts_of(spark: SparkSession, root: str, min_readings: int = 4) -> DataFrame:
    """Every run of at least ``min_readings`` readings, those still open too."""
    runs = results_of(spark, root, RUN_STATE).unionByName(last_state(spark, root, RUN_STATE))
    return runs.where(F.col("n") >= min_readings).select(
        "sensor_id", F.col("start.seq").alias("start_seq"), F.col("end.seq").alias("end_seq"), F.col("n").alias("readings"),
        F.col("low").alias("start_temp"), F.col("high").alias("end_temp"))


def heating_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of four readings or more in which a sensor keeps getting hotter."""
    return heating_alerts_of(spark, drain(spark, data_dir, "sensor_readings", RUN_STATE, heating_step))


HEATING_ALERTS_SQL = f"""
WITH r AS (SELECT *, lag(temp) OVER ({_W}) AS before FROM {_KEYED} WHERE temp IS NOT NULL),
g AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR temp <= before) OVER ({_W} ROWS UNBOUNDED PRECEDING) AS run FROM r)
SELECT sensor_id, arg_min(seq, temp) AS start_seq, arg_max(seq, temp) AS end_seq, count(*) AS readings,
  min(temp) AS start_temp, max(temp) AS end_temp
FROM g GROUP BY sensor_id, run HAVING count(*) >= 4"""


# --- readings far off the ones before them ----------------------------------------

HISTORY, MAX_DIFF = 9, 10
#: Readings of a sensor that are looked at together; the last few are also given to the next ones.
HISTORY_ROWS = 1 << 14


def _far_off(numbered: DataFrame, history: int, max_diff: int) -> DataFrame:
    part = ((F.col("rn") - 1) / HISTORY_ROWS).cast("bigint")
    near_end = F.col("rn") > (part + 1) * HISTORY_ROWS - history
    cut = numbered.withColumn("own", part).withColumn("part", F.explode(F.when(near_end, F.array(part, part + 1)).otherwise(F.array(part))))
    before = F.collect_list("temp").over(Window.partitionBy("sensor_id", "part").orderBy("rn").rowsBetween(-history, -1))
    seen = cut.withColumn("before", before).where(F.col("fresh") & (F.col("own") == F.col("part")) & (F.size("before") == history))
    expected = F.get(F.sort_array("before"), F.lit(history // 2))
    return (seen.select("seq", "sensor_id", "temp", expected.alias("expected"))
            .where(F.abs(F.col("temp").cast("bigint") - F.col("expected")) > max_diff))


def outlier_step(history: int = HISTORY, max_diff: int = MAX_DIFF):
    """Readings more than ``max_diff`` off the median of the ``history`` (odd)
    readings before them; carries each sensor's last ``history`` readings."""
    step = recent_rows_step(lambda numbered: _far_off(numbered, history, max_diff), history)
    return lambda batch, state, keep: step(batch.where("temp is not null"), state, keep)


def outlier_readings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that are far off what their sensor measured just before."""
    root = drain(spark, data_dir, "sensor_readings", RECENT_STATE, outlier_step())
    return results_of(spark, root, OUTLIERS)


OUTLIERS = "seq BIGINT, sensor_id STRING, temp INT, expected INT"

OUTLIER_READINGS_SQL = f"""
WITH r AS (
  SELECT *, list(temp) OVER ({_W} ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING) AS before FROM {_KEYED} WHERE temp IS NOT NULL
), e AS (SELECT seq, sensor_id, temp, list_sort(before)[5] AS expected FROM r WHERE len(before) = 9)
SELECT * FROM e WHERE abs(temp - expected) > 10"""
