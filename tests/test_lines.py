"""Delimited text lines: exact round trips of whole tables, and the rules."""

from pyspark.sql import functions as F

from rivulet.sources.lines import PRODUCT_LINE, SENSOR_LINE, parse_delimited_lines
from rivulet.tables import read_table
from tests.helpers import bag


def test_sensor_lines_round_trip(spark, odd):
    r = read_table(spark, odd, "sensor_readings").where(
        F.col("sensor_id").isNotNull() & F.col("temp").isNotNull() & ~F.col("sensor_id").contains(","))
    lines = r.select("seq", F.concat_ws(",", "sensor_id", F.col("tp").cast("string"),
                                        F.col("temp").cast("string")).alias("line"))
    parsed = parse_delimited_lines(lines, SENSOR_LINE)
    assert parsed.where(~F.col("is_parsed")).count() == 0
    assert bag(parsed.select("seq", "sensor_id", "tp", "temp").collect()) == \
        bag(r.select("seq", "sensor_id", "tp", "temp").collect())


def test_product_line_rules(spark):
    # Made-up product lines: valid ones, an extra field, and defects.
    rows = [(1, "100,鲜奶A"), (2, "200,"), (3, "300,name,extra"), (4, " 100,x"), (5, "100"), (6, "x,y"), (7, None)]
    df = spark.createDataFrame(rows, "seq long, line string")
    parsed = {r.seq: r for r in parse_delimited_lines(df, PRODUCT_LINE).collect()}
    assert [s for s, r in sorted(parsed.items()) if r.is_parsed] == [1, 2, 3]
    assert (parsed[1].product_id, parsed[1].name) == (100, "鲜奶A")
    assert parsed[2].name == "" and parsed[3].name == "name"
    assert parsed[4].product_id is None and parsed[4].name is None
