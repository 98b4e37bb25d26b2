"""Physical plans of the native jobs: no Python evaluation, and no exchange
to a single partition except over already-aggregated per-bucket tables."""

import contextlib
import io
import re

import pytest

from rivulet.plans import behavior, bids, clicks, employees, orders, profiles, scores, sensors

NATIVE = [
    clicks.payload_decode, clicks.count_per_user, clicks.clicks_of_user, clicks.event_time_attribute,
    clicks.event_tumble_per_user, clicks.sessions_per_user, clicks.url_topn_per_window,
    clicks.counts_retract_changelog,
    sensors.running_max, sensors.running_max_sum, sensors.rows_preceding_max, sensors.max_retract_changelog,
    sensors.count_tumble, sensors.count_slide, sensors.event_tumble_count, sensors.late_rows,
    sensors.window_top_hottest, sensors.arrival_tumble_avg, sensors.arrival_tumble_max,
    sensors.arrival_slide_count, sensors.arrival_hop_count, sensors.arrival_session_count,
    orders.line_parse, orders.product_join, orders.product_join_ttl, orders.running_amount_per_user,
    orders.window_top_products, bids.window_top_rows,
    behavior.event_tumble_counts, behavior.hot_items_sliding_topn, behavior.user_sessions,
    scores.top2_per_subject, scores.avg_per_subject, scores.sheet_pairs, scores.sheet_pairs_left,
    scores.top2_retract_changelog, profiles.intro_substring_range, profiles.concat_profile_columns,
    employees.metastore_functions,
]
PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "AggregateInPandas", "FlatMapCoGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("job", NATIVE, ids=[f"{j.__module__.rsplit('.', 1)[-1]}.{j.__name__}" for j in NATIVE])
def test_native_plan(spark, small, job):
    plan = _plan(job(spark, small))
    assert not [n for n in PYTHON_NODES if n in plan], plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1]
            assert "HashAggregate" in child, f"single-partition exchange over raw rows:\n{plan}"


def test_scans_prune_columns_and_push_filters(spark, small):
    plan = _plan(sensors.running_max(spark, small))
    scan = next(l for l in plan.splitlines() if "FileScan parquet" in l)
    assert "ReadSchema: struct<seq:bigint,sensor_id:string,temp:int,arr:timestamp>" in scan
    assert "IsNotNull(sensor_id)" in scan


def test_expiring_join_splits_keys_by_time_band(spark, small):
    plan = _plan(orders.product_join_ttl(spark, small))
    join = next(line for line in plan.splitlines() if "Join" in line and "product_id" in line)
    assert "_band" in join, plan


def test_top_n_is_a_window_group_limit(spark, small):
    plan = _plan(bids.window_top_rows(spark, small))
    assert "WindowGroupLimit" in plan, plan


def test_overlapping_windows_are_counted_by_more_tasks_for_more_rows(spark, small, monkeypatch):
    monkeypatch.setattr(sensors, "COUNTED_ROWS", sensors.readings(spark, small).count() // 20)
    for job in (sensors.arrival_slide_count, sensors.arrival_hop_count):
        exchanges = [line for line in _plan(job(spark, small)).splitlines() if "hashpartitioning(" in line]
        assert exchanges and all(int(re.search(r", (\d+)\)", line)[1]) >= 20 for line in exchanges)
