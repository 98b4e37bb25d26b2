"""Event time with a watermark on streams, and the arrival time of each row."""

import datetime

from pyspark.sql import functions as F

from rivulet.plans import behavior, clicks
from rivulet.sources.clicks import decode_click_messages
from rivulet.tables import read_table, stream_table


def _watermarks(stream):
    """The watermark lines of a stream's plan; tables have none."""
    plan = stream._jdf.queryExecution().analyzed().toString()
    return [line.strip(" :+-") for line in plan.splitlines() if "EventTimeWatermark" in line]


def test_streams_carry_their_watermark(spark, small):
    [log] = _watermarks(behavior.with_event_time(stream_table(spark, small, "behavior_log")))
    assert " ts#" in log and "5 seconds" in log
    [click] = _watermarks(clicks.with_event_time(decode_click_messages(stream_table(spark, small, "click_msgs"))))
    assert " eTime#" in click and "2 seconds" in click


def test_arrival_time_is_the_time_of_the_run(spark, small):
    scan = behavior.arrival_time_scan(spark, small)
    before = datetime.datetime.now(datetime.timezone.utc)
    times = scan.agg(F.min(F.unix_micros("user_action_time")), F.max(F.unix_micros("user_action_time")), F.count("user_action_time"), F.count("*")).first()
    after = datetime.datetime.now(datetime.timezone.utc)
    assert before.timestamp() - 0.001 <= times[0] / 1e6 <= times[1] / 1e6 <= after.timestamp() and times[2] == times[3]
    log = read_table(spark, small, "behavior_log").withColumn("ts", F.unix_millis("ts"))
    plain = scan.drop("user_action_time")
    assert plain.exceptAll(log).count() == 0 and plain.count() == log.count()
