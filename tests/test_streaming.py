"""Stateful stream operators equal their batch forms for any batch split and
after a restart from the checkpoint."""

import collections
import datetime
import os
import tempfile
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from rivulet.functions.accumulators import Accumulator
from rivulet.plans import clicks, scores, sensors
from rivulet.sources.clicks import decode_click_messages
from rivulet.streaming import carry
from rivulet.streaming.carry import STATE_BUCKETS, carried_job, last_state, results_of
from rivulet.streaming.runner import run_available
from rivulet.tables import SCHEMAS
from tests.helpers import same


def _write_chunks(table, folder, n, first=0):
    rows = table.num_rows
    bounds = [rows * i // n for i in range(n + 1)]
    paths = []
    for i in range(n):
        p = os.path.join(folder, f"part-{first + i:03d}.parquet")
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), p)
        t = time.time() - 1000 + first + i
        os.utime(p, (t, t))
        paths.append(p)
    return paths


def _source(spark, name, folder):
    return spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 1).parquet(folder)


def _in_batches(spark, data_dir, name, order, state_schema, step, prepare=lambda df: df, **options):
    """Run a table in five micro-batches, with a restart before the last two."""
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    table = table.take(pc.sort_indices(table, sort_keys=[(c, "ascending") for c in order]))
    base = tempfile.mkdtemp(prefix="rivulet-stream-")
    src = os.path.join(base, "src")
    os.makedirs(src)
    cut = table.num_rows * 2 // 3
    for rows, files, first in ((table.slice(0, cut), 3, 0), (table.slice(cut), 2, 3)):
        _write_chunks(rows, src, files, first)
        run_available(carried_job(prepare(_source(spark, name, src)), base, f"{base}/checkpoint", state_schema, step, **options))
    assert len([f for f in os.listdir(f"{base}/out") if f.startswith(("batch_id=", "_version="))]) == 5
    return base


def test_large_batches_get_more_tasks(spark, small, monkeypatch):
    rows = spark.read.parquet(f"{small}/sensor_readings.parquet").count()
    monkeypatch.setattr(carry, "TASK_ROWS", rows // 20)
    tasks = []

    def step(batch, state, keep):
        tasks.append(int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        return sensors.running_step(batch, state, keep)

    root = carry.drain(spark, small, "sensor_readings", sensors.RUNNING_STATE, step)
    assert len(tasks) == 1 and tasks[0] >= 20
    assert results_of(spark, root, "seq BIGINT, sensor_id STRING").count() == sensors.keyed_readings(spark, small).count()


SENSOR_STEPS = {
    "running": (sensors.RUNNING_STATE, sensors.running_step, sensors.RUNNING_MAX_SUM_SQL,
                "seq BIGINT, sensor_id STRING, temp INT, max_temp INT, sum_temp BIGINT"),
    "preceding": (sensors.RECENT_STATE, sensors.recent_rows_step(sensors._preceding_frames, 2), sensors.ROWS_PRECEDING_MAX_SQL,
                  "seq BIGINT, sensor_id STRING, temp INT, max3 INT"),
    "tumble": (sensors.RECENT_STATE, sensors.recent_rows_step(sensors._full_groups, 4), sensors.COUNT_TUMBLE_SQL,
               "sensor_id STRING, window_no BIGINT, cnt BIGINT, sum_temp BIGINT"),
    "slide": (sensors.RECENT_STATE, sensors.recent_rows_step(sensors._full_slides, 7), sensors.COUNT_SLIDE_SQL,
              "sensor_id STRING, end_row BIGINT, cnt BIGINT, sum_temp BIGINT"),
}


@pytest.mark.parametrize("kind", SENSOR_STEPS)
def test_sensor_sequences_carry_on_across_batches_and_restarts(spark, duck, small, kind):
    state, step, sql, schema = SENSOR_STEPS[kind]
    root = _in_batches(spark, small, "sensor_readings", ("arr", "seq"), state, step)
    same(results_of(spark, root, schema), duck(small), sql)


def test_open_runs_carry_on_across_batches_and_restarts(spark, duck, small):
    root = _in_batches(spark, small, "sensor_readings", ("arr", "seq"), sensors.RUN_STATE, sensors.heating_step)
    same(sensors.heating_alerts_of(spark, root), duck(small), sensors.HEATING_ALERTS_SQL)


def test_running_sums_stay_exact_integers(spark):
    state = spark.createDataFrame([("a", 1, 2**53)], sensors.RUNNING_STATE)
    now = datetime.datetime(2025, 1, 1)
    batch = spark.createDataFrame([(1, "a", 0, 1, now), (2, "a", 0, None, now)], SCHEMAS["sensor_readings"])
    results, after = sensors.running_step(batch, state, lambda df: df)
    assert [r.sum_temp for r in results.orderBy("seq").collect()] == [2**53 + 1] * 2
    assert after.first().sum_temp == 2**53 + 1


def test_top_two_changes_carry_on_and_leave_the_final_top_two(spark, duck, small):
    root = _in_batches(spark, small, "score_feed", ("arr", "seq"), scores.TOP2_STATE, scores.top2_changelog_step)
    got = results_of(spark, root, "arr TIMESTAMP, seq BIGINT, is_add BOOLEAN, subject STRING, score DOUBLE, rank INT")
    same(got, duck(small), scores.TOP2_RETRACT_CHANGELOG_SQL)
    live = collections.Counter()
    for r in got.collect():
        live[r.subject, r.rank, r.score] += 1 if r.is_add else -1
    best = collections.defaultdict(list)
    for r in spark.read.parquet(f"{small}/score_feed.parquet").where("score is not null").collect():
        best[r.subject] = sorted([*best[r.subject], r.score], reverse=True)[:2]
    assert {k: n for k, n in live.items() if n} == {(s, i + 1, v): 1 for s, top in best.items() for i, v in enumerate(top)}


def test_click_count_changes_carry_on_across_batches_and_restarts(spark, duck, small):
    root = _in_batches(spark, small, "click_msgs", ("msg_time", "msg_offset"), clicks.COUNTS_STATE, clicks.counts_changelog_step,
                       decode_click_messages)
    same(results_of(spark, root, "msg_offset BIGINT, is_add BOOLEAN, user STRING, cnt BIGINT"), duck(small),
         clicks.COUNTS_RETRACT_CHANGELOG_SQL)


def test_idle_counts_carry_on_across_batches_and_restarts(spark, duck, small):
    root = _in_batches(spark, small, "click_msgs", ("msg_time", "msg_offset"), clicks.IDLE_STATE, clicks.idle_counts_step(5),
                       decode_click_messages, sweep=True)
    same(results_of(spark, root, "msg_offset BIGINT, user STRING, cnt BIGINT"), duck(small), clicks.COUNT_IDLE_EXPIRY_SQL)
    # Of all users, only those who clicked in the last five seconds are left.
    newest = spark.read.parquet(f"{small}/click_msgs.parquet").agg({"msg_time": "max"}).first()[0]
    left = last_state(spark, root, clicks.IDLE_STATE).collect()
    assert all(r["last"] > newest - datetime.timedelta(seconds=5) for r in left)


def test_outliers_carry_on_across_batches_and_restarts(spark, duck, small, monkeypatch):
    monkeypatch.setattr(sensors, "HISTORY_ROWS", 20)
    root = _in_batches(spark, small, "sensor_readings", ("arr", "seq"), sensors.RECENT_STATE, sensors.outlier_step())
    same(results_of(spark, root, sensors.OUTLIERS), duck(small), sensors.OUTLIER_READINGS_SQL)


LOWEST = Accumulator("low DOUBLE", lambda: None, lambda s, v: min(float(v.min()), float("inf") if s is None else s),
                           lambda a, b: b if a is None else min(a, b), lambda s: (s,))


def test_standings_follow_corrections_across_batches_and_restarts(spark, duck, small):
    own = [*scores.STANDINGS, LOWEST]
    root = _in_batches(spark, small, "score_feed", ("arr", "seq"), scores.CURRENT_SCORES, scores.standings_step(own),
                       keys=scores.CURRENT_KEYS, results_replace=True)
    got = scores.standings_of(spark, root, own)
    same(got.drop("low"), duck(small), scores.LIVE_STANDINGS_SQL)
    same(got.select("subject", "low"), duck(small), """SELECT subject, min(score) FROM (
        SELECT subject, arg_max(score, (arr, seq)) AS score FROM score_feed WHERE score IS NOT NULL GROUP BY subject, student_id) GROUP BY subject""")


def test_a_batch_with_one_key_writes_one_bucket_and_old_state_goes(spark):
    base = tempfile.mkdtemp(prefix="rivulet-stream-")
    os.makedirs(f"{base}/src")
    at = datetime.datetime(2025, 1, 1)
    # Four files are four micro-batches: many sensors, then one of them three times.
    for i, ids in enumerate([[f"s{k}" for k in range(1200)], ["s7"], ["s7"], ["s7"]]):
        rows = [(1000 * i + k, s, 0, i, at + datetime.timedelta(minutes=i, seconds=k)) for k, s in enumerate(ids)]
        path = f"{base}/src/part-{i}.parquet"
        spark.createDataFrame(rows, SCHEMAS["sensor_readings"]).toPandas().astype({"temp": "int32"}).to_parquet(path, coerce_timestamps="us")
        os.utime(path, (time.time() - 100 + i,) * 2)
    run_available(carried_job(_source(spark, "sensor_readings", f"{base}/src"), base, f"{base}/checkpoint", sensors.RUNNING_STATE, sensors.running_step))
    held = {v: len([b for b in os.listdir(f"{base}/state/_version={v}") if b.startswith("_bucket=")]) for v in range(4)}
    # The bucket of s7 from batches 0 and 1 is gone; that of batch 2 stays until a next batch starts.
    assert held == {0: STATE_BUCKETS - 1, 1: 0, 2: 1, 3: 1}
    state = {r.sensor_id: (r.max_temp, r.sum_temp) for r in last_state(spark, base, sensors.RUNNING_STATE).collect()}
    assert len(state) == 1200 and state["s7"] == (3, 6) and state["s8"] == (0, 0)
