"""Inputs that look nearly right are refused, and tables may be folders of files."""

import tempfile

import pytest
from pyspark.sql import functions as F

from rivulet.functions.pairs import parsed_pairs, register_score_pairs, sheet_is_bad
from rivulet.plans import behavior, bids, clicks, employees, orders
from rivulet.sources.clicks import decode_click_messages
from rivulet.sources.lines import ORDER_LINE, parse_delimited_lines
from rivulet.streaming import joins
from tests.helpers import bag


def test_text_after_the_json_object_is_refused(spark):
    # Made-up payloads; the last ones close the object and go on.
    good = ['{"user":"a"}', ' {"user":"a","url":"x]y"} \n', '{"user":"a","more":[1,2]}']
    bad = ['{"user":"a"},0] garbage', '{"user":"a"} x', '{"user":"a"},0]', '{"user":"a"}}', '{"user":"a"},"b":1}', '{"user":"a"}]']
    msgs = spark.createDataFrame([(i, p) for i, p in enumerate(good + bad)], "i int, payload string")
    rows = decode_click_messages(msgs).orderBy("i").collect()
    assert [r.is_click for r in rows] == [True] * len(good) + [False] * len(bad)


def test_numbers_with_a_line_break_are_refused(spark):
    lines = spark.createDataFrame([(f"u,7,100{end},2025-06-02 06:00:00",) for end in ("", "\n", "\r")], "line string")
    assert [r.is_parsed for r in parse_delimited_lines(lines, ORDER_LINE).collect()] == [True, False, False]
    sheets = spark.createDataFrame([("Math:74",), ("Math:74\n",)], "scores string")
    assert [r[0] for r in sheets.select(sheet_is_bad(parsed_pairs("scores"))).collect()] == [False, True]
    register_score_pairs(spark)
    assert spark.sql("SELECT p.* FROM {s} s, LATERAL score_pairs(s.scores) p", s=sheets).count() == 1


@pytest.mark.parametrize("line", ["x3,Bo,20", "3,Bo,20,more"])
def test_a_malformed_csv_line_fails_even_if_it_would_be_filtered_out(spark, line):
    base = tempfile.mkdtemp(prefix="rivulet-strict-")
    spark.createDataFrame([("1,Ann,10",), (line,)], "value string").coalesce(1).write.text(f"{base}/in")
    with pytest.raises(Exception, match="MALFORMED|FAILFAST|FAILED_READ_FILE"):
        employees.dept_filter_csv(spark, f"{base}/in", f"{base}/out").collect()


def test_streams_read_tables_that_are_folders_of_part_files(spark, small):
    base = tempfile.mkdtemp(prefix="rivulet-folders-")
    for name in ("bids", "behavior_log", "click_msgs", "order_feed", "product_feed"):
        spark.read.parquet(f"{small}/{name}.parquet").repartitionByRange(3, F.monotonically_increasing_id()).write.parquet(f"{base}/{name}.parquet")
    for stream, batch in ((bids.window_top_rows_stream, bids.window_top_rows), (behavior.user_sessions_drain, behavior.user_sessions),
                          (clicks.sessions_per_user_drain, clicks.sessions_per_user)):
        assert bag(stream(spark, base).collect()) == bag(batch(spark, small).collect())
    for stream in (joins.product_join_drain, joins.clicks_of_user_drain, orders.line_parse_stream):
        assert bag(stream(spark, base).collect()) == bag(stream(spark, small).collect())
