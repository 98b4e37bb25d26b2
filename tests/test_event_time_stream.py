"""Exact event-time windows on streams: the same windows and late rows for
any split of the stream into micro-batches, and after a restart."""

import os
import tempfile
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rivulet.operators.topn import top_n
from rivulet.plans import clicks, orders, sensors
from rivulet.streaming import eventtime
from rivulet.streaming.runner import run_available
from rivulet.tables import SCHEMAS
from tests.helpers import bag


def _ordered(path, order):
    t = pq.read_table(path)
    return t.take(pc.sort_indices(t, sort_keys=[(c, "ascending") for c in order]))


def _write(table, folder, cuts, first):
    for i, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:])):
        p = os.path.join(folder, f"part-{first + i:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), p)
        stamp = time.time() - 1000 + first + i
        os.utime(p, (stamp, stamp))


def _run_in_two_sessions(spark, table_name, data_path, order, cuts, job):
    """Feed the first half of the files, stop, feed the rest and restart."""
    t = _ordered(data_path, order)
    base = tempfile.mkdtemp(prefix="rivulet-evt-")
    src = os.path.join(base, "src")
    os.makedirs(src)
    bounds = [t.num_rows * c // cuts[-1] for c in cuts]
    half = len(bounds) // 2
    _write(t, src, bounds[:half + 1], 0)
    for session in range(2):
        stream = spark.readStream.schema(SCHEMAS[table_name]).option("maxFilesPerTrigger", 1).parquet(src)
        run_available(job(stream, f"{base}/state", f"{base}/ckpt"))
        if session == 0:
            _write(t, src, bounds[half:], half)
    return f"{base}/state"


@pytest.mark.parametrize("cuts", [[0, 1, 2, 3, 4], [0, 1, 7, 8, 20]])
def test_sensor_event_count_any_split(spark, small, cuts):
    root = _run_in_two_sessions(spark, "sensor_readings", f"{small}/sensor_readings.parquet", ["arr", "seq"],
                                cuts, sensors.event_count_job)
    counts = eventtime.window_totals(spark, root, "sensor_id STRING", 5).select(
        "sensor_id", "window_start", "window_end", F.col("total").alias("cnt"))
    assert bag(counts.collect()) == bag(sensors.event_tumble_count(spark, small).collect())
    # A running job has reported each closed window once.
    closed = bag(eventtime.closed_windows(spark, root, "sensor_id STRING", 5).collect())
    assert max(closed.values()) == 1 and closed < bag(counts.collect())
    late = eventtime.late_rows(spark, root, "seq BIGINT, sensor_id STRING, tp BIGINT").select(
        "seq", "sensor_id", "tp", F.timestamp_micros("window_end_us").alias("window_end"))
    assert bag(late.collect()) == bag(sensors.late_rows(spark, small).collect())


def test_click_event_tumble_any_split(spark, small):
    root = _run_in_two_sessions(spark, "click_msgs", f"{small}/click_msgs.parquet", ["msg_time", "msg_offset"],
                                [0, 2, 3, 5, 6], clicks.event_tumble_job)
    counts = eventtime.window_totals(spark, root, "user STRING", 60).select(
        "user", "window_start", "window_end", F.col("total").alias("cnt"))
    assert bag(counts.collect()) == bag(clicks.event_tumble_per_user(spark, small).collect())


def test_order_window_top_any_split(spark, small):
    root = _run_in_two_sessions(spark, "order_feed", f"{small}/order_feed.parquet", ["seq"],
                                [0, 1, 2, 3, 4], orders.window_totals_job)
    totals = eventtime.window_totals(spark, root, "product_id BIGINT", 10)
    ranked = top_n(totals, ["window_start"], [F.col("total").desc(), F.col("product_id").asc()], 2)
    got = ranked.select("window_start", "window_end", F.col("rank").cast("int"), "product_id", "total")
    assert bag(got.collect()) == bag(orders.window_top_products(spark, small).collect())


def test_a_window_is_reported_by_the_batch_that_closes_it(spark):
    base = tempfile.mkdtemp(prefix="rivulet-evt-")
    os.makedirs(f"{base}/src")
    # One reading for each micro-batch: (event time, windows of 5 s that are closed after it, with 2 s of delay).
    steps = [(3, []), (6, []), (4, []), (8, [(5, 2)]), (16, [(5, 2), (10, 2)])]
    for i, (tp, _) in enumerate(steps):
        row = spark.createDataFrame([(i, "s", tp, 1, None)], SCHEMAS["sensor_readings"]).withColumn("arr", F.timestamp_seconds(F.lit(100 + i)))
        row.coalesce(1).write.parquet(f"{base}/one-{i}")
        part = next(f for f in os.listdir(f"{base}/one-{i}") if f.endswith(".parquet"))
        os.link(f"{base}/one-{i}/{part}", f"{base}/src/{i}.parquet")
        os.utime(f"{base}/src/{i}.parquet", (time.time() - 100 + i,) * 2)
    stream = spark.readStream.schema(SCHEMAS["sensor_readings"]).option("maxFilesPerTrigger", 1).parquet(f"{base}/src")
    run_available(sensors.event_count_job(stream, f"{base}/state", f"{base}/ckpt"))
    reported = spark.read.parquet(f"{base}/state/windows").collect()
    for i, (_, closed) in enumerate(steps):
        assert sorted((r.window_end_us // 1_000_000, r.total) for r in reported if r.batch_id <= i) == closed
    assert sorted(os.listdir(f"{base}/state/open")) == ["batch_id=3", "batch_id=4"]
    assert eventtime.window_totals(spark, f"{base}/state", "sensor_id STRING", 5).count() == 3
