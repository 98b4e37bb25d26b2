"""Every job with a DuckDB statement of its result equals it, on the small
tables and on the tables with nulls, repeated rows and repeated keys."""

import pytest

from rivulet.plans import  clicks, orders, scores, sensors
from tests.helpers import same


STREAM_JOBS = [
    (sensors.running_max_stream, sensors.RUNNING_MAX_SQL),
    (sensors.running_max_sum_stream, sensors.RUNNING_MAX_SUM_SQL),
    (sensors.rows_preceding_max_stream, sensors.ROWS_PRECEDING_MAX_SQL),
    (sensors.count_tumble_stream, sensors.COUNT_TUMBLE_SQL),
    (sensors.count_slide_stream, sensors.COUNT_SLIDE_SQL),
    (sensors.heating_alerts_stream, sensors.HEATING_ALERTS_SQL),
    (scores.top2_retract_changelog, scores.TOP2_RETRACT_CHANGELOG_SQL),
    (clicks.counts_retract_changelog_drain, clicks.COUNTS_RETRACT_CHANGELOG_SQL),
    (sensors.event_tumble_count_stream, sensors.EVENT_TUMBLE_COUNT_SQL),
    (sensors.late_rows_stream, sensors.LATE_ROWS_SQL),
    (clicks.event_tumble_per_user_stream, clicks.EVENT_TUMBLE_PER_USER_SQL),
    (orders.window_top_products_stream, orders.WINDOW_TOP_PRODUCTS_SQL),
]


@pytest.mark.parametrize("job,sql", STREAM_JOBS, ids=[j.__name__ for j, _ in STREAM_JOBS])
def test_stream_job_equals_sql_on_odd_tables(spark, duck, odd, job, sql):
    same(job(spark, odd), duck(odd), sql)


def test_stream_drains_equal_sql(spark, duck, small):
    from rivulet.streaming import joins

    con = duck(small)
    same(joins.clicks_of_user_drain(spark, small), con, clicks.CLICKS_OF_USER_SQL)
    same(joins.product_join_drain(spark, small), con, orders.PRODUCT_JOIN_SQL)
    same(joins.product_join_ttl_drain(spark, small), con, orders.PRODUCT_JOIN_TTL_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_a_users_own_splitter_in_lateral_joins(spark, duck, data_root, folder):
    def split(text):
        for piece in (text or "").split(","):
            if piece:
                subject, score = piece.split(":", 1)
                yield subject, int(score)

    here = f"{data_root}/{folder}"
    same(scores.sheet_rows(spark, here, split, "subject STRING, score INT"), duck(here), scores.SHEET_PAIRS_SQL)
    same(scores.sheet_rows(spark, here, split, "subject STRING, score INT", left=True), duck(here), scores.SHEET_PAIRS_LEFT_SQL)
