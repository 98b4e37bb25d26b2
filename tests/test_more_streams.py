"""Stream forms of the click-count changelog and the bid top rows."""

import os
import tempfile
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq

from rivulet.plans import bids, clicks, orders
from rivulet.sources.clicks import decode_click_messages
from rivulet.streaming.carry import carried_job
from rivulet.streaming.runner import run_available
from rivulet.tables import SCHEMAS
from tests.helpers import bag, same


def _files(path, folder, cuts, order):
    t = pq.read_table(path)
    if order:
        t = t.take(pc.sort_indices(t, sort_keys=[(c, "ascending") for c in order]))
    os.makedirs(folder)
    b = [t.num_rows * c // cuts[-1] for c in cuts]
    for i, (lo, hi) in enumerate(zip(b[:-1], b[1:])):
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(lo, hi - lo), p)
        os.utime(p, (time.time() - 100 + i,) * 2)


def test_click_changelog_stream(spark, small):
    base = tempfile.mkdtemp(prefix="rivulet-more-")
    _files(f"{small}/click_msgs.parquet", f"{base}/src", [0, 1, 4, 5, 9], ["msg_time", "msg_offset"])
    stream = spark.readStream.schema(SCHEMAS["click_msgs"]).option("maxFilesPerTrigger", 1).parquet(f"{base}/src")
    out = f"{base}/out"
    run_available(carried_job(decode_click_messages(stream), base, f"{base}/ck", clicks.COUNTS_STATE, clicks.counts_changelog_step))
    got = spark.read.parquet(out).drop("batch_id")
    assert bag(got.collect()) == bag(clicks.counts_retract_changelog(spark, small).collect())


def test_bid_top_rows_stream(spark, small):
    base = tempfile.mkdtemp(prefix="rivulet-more-")
    # unsorted files: bids arrive out of time order, and no bid is late
    _files(f"{small}/bids.parquet", f"{base}/src", [0, 3, 4, 9, 10], None)
    stream = spark.readStream.schema(SCHEMAS["bids"]).option("maxFilesPerTrigger", 1).parquet(f"{base}/src")
    run_available(bids.top_rows_job(stream, f"{base}/state", f"{base}/ck"))
    got = bids.merged_top_rows(spark, f"{base}/state")
    assert bag(got.collect()) == bag(bids.window_top_rows(spark, small).collect())


def _drain(spark, base, table, cuts, order, job):
    _files(table, f"{base}/src", cuts, order)
    stream = spark.readStream.schema(SCHEMAS[os.path.basename(table).split(".")[0]]) \
        .option("maxFilesPerTrigger", 1).parquet(f"{base}/src")
    run_available(job(stream, f"{base}/state", f"{base}/ck"))
    return f"{base}/state"


def test_partial_sum_streams(spark, small):
    from rivulet.plans import behavior
    from rivulet.streaming.partials import merged_sums

    root = _drain(spark, tempfile.mkdtemp(prefix="rivulet-more-"), f"{small}/behavior_log.parquet",
                  [0, 2, 3, 7, 8], None, behavior.hot_items_pane_job)
    assert bag(behavior.hot_items_from_panes(spark, root).collect()) == \
        bag(behavior.hot_items_sliding_topn(spark, small).collect())

    root = _drain(spark, tempfile.mkdtemp(prefix="rivulet-more-"), f"{small}/behavior_log.parquet",
                  [0, 1, 5, 6], None, behavior.event_tumble_counts_job)
    got = merged_sums(spark, root, "window_start TIMESTAMP, behavior STRING", ["cnt"])
    assert bag(got.collect()) == bag(behavior.event_tumble_counts(spark, small).collect())

    root = _drain(spark, tempfile.mkdtemp(prefix="rivulet-more-"), f"{small}/click_msgs.parquet",
                  [0, 3, 4, 9], None, clicks.url_counts_job)
    assert bag(clicks.url_topn_from_counts(spark, root).collect()) == \
        bag(clicks.url_topn_per_window(spark, small).collect())


def test_session_streams(spark, small):
    from rivulet.plans import behavior

    root = _drain(spark, tempfile.mkdtemp(prefix="rivulet-more-"), f"{small}/click_msgs.parquet",
                  [0, 3, 4, 8, 9], None, clicks.sessions_job)
    assert bag(clicks.sessions_from_parts(spark, root).collect()) == \
        bag(clicks.sessions_per_user(spark, small).collect())
    root = _drain(spark, tempfile.mkdtemp(prefix="rivulet-more-"), f"{small}/behavior_log.parquet",
                  [0, 1, 2, 6, 7], None, behavior.user_sessions_job)
    assert bag(behavior.user_sessions_from_parts(spark, root).collect()) == \
        bag(behavior.user_sessions(spark, small).collect())


def test_click_changelog_stream_restart(spark, small):
    t = pq.read_table(f"{small}/click_msgs.parquet")
    t = t.take(pc.sort_indices(t, sort_keys=[("msg_time", "ascending"), ("msg_offset", "ascending")]))
    base = tempfile.mkdtemp(prefix="rivulet-more-")
    src = f"{base}/src"
    os.makedirs(src)
    cuts = [0, t.num_rows // 4, t.num_rows // 2, t.num_rows]
    out = f"{base}/out"

    def run():
        stream = spark.readStream.schema(SCHEMAS["click_msgs"]).option("maxFilesPerTrigger", 1).parquet(src)
        run_available(carried_job(decode_click_messages(stream), base, f"{base}/ck", clicks.COUNTS_STATE, clicks.counts_changelog_step))

    for i, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:])):
        p = os.path.join(src, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(lo, hi - lo), p)
        os.utime(p, (time.time() - 100 + i,) * 2)
        if i == 1:
            run()
    run()
    got = spark.read.parquet(out).drop("batch_id")
    assert bag(got.collect()) == bag(clicks.counts_retract_changelog(spark, small).collect())


def test_ledger_keeps_each_order_once_for_any_split(spark, duck, small):
    root = _drain(spark, tempfile.mkdtemp(prefix="rivulet-more-"), f"{small}/order_feed.parquet", [0, 1, 5, 6, 9], ["seq"], orders.ledger_job)
    same(orders.ledger_of(spark, root), duck(small), orders.LEDGER_SQL)


def test_abandoned_carts_for_any_split_and_order(spark, duck, small):
    from rivulet.plans import behavior

    for cuts, order in (([0, 1, 5, 6, 9], None), ([0, 2, 3], ["item_id"])):
        root = _drain(spark, tempfile.mkdtemp(prefix="rivulet-more-"), f"{small}/behavior_log.parquet", cuts, order, behavior.carts_job)
        same(behavior.abandoned_carts_of(spark, root), duck(small), behavior.ABANDONED_CARTS_SQL)
