"""Generated, inline and file sources and sinks."""

import os
import tempfile

from pyspark.sql import functions as F

from rivulet.sources.files import (read_csv_folder, read_json_folder, stream_csv_folder, write_csv_folder,
                                   write_json_folder)
from rivulet.sources.generated import values_table
from rivulet.streaming.runner import run_available
from tests.helpers import bag


def test_values_are_cast_to_declared_types(spark):
    df = values_table(spark, [(1, "a", "90"), (2, "b", "86.5")], "id DECIMAL(10,2), name STRING, score DOUBLE")
    assert [(str(r.id), r.score) for r in df.collect()] == [("1.00", 90.0), ("2.00", 86.5)]


def test_csv_and_json_folders_round_trip(spark):
    # Made-up rows with commas, quotes, line breaks, edge spaces and CJK text.
    rows = [("Mary", './home?a=1,b="2"', "2022-02-02 12:00:00"), (" Bob ", "line\nbreak", "x"),
            ("东柳", "", "")]
    df = spark.createDataFrame(rows, "user string, url string, cTime string").repartition(3)
    base = tempfile.mkdtemp(prefix="rivulet-files-")
    write_csv_folder(df, os.path.join(base, "csv"))
    back = read_csv_folder(spark, os.path.join(base, "csv"), "user STRING, url STRING, cTime STRING",
                           empty_as_null=False)
    assert bag(back.collect()) == bag(rows)
    write_json_folder(df.withColumn("url", F.when(F.col("url") == "", None).otherwise(F.col("url"))),
                      os.path.join(base, "json"))
    assert len([f for f in os.listdir(os.path.join(base, "json")) if f.startswith("part-")]) > 1
    text = "".join(open(os.path.join(base, "json", f)).read() for f in os.listdir(os.path.join(base, "json"))
                   if f.startswith("part-"))
    assert '"url":null' in text
    js = read_json_folder(spark, os.path.join(base, "json"), "user STRING, url STRING, cTime STRING")
    assert js.count() == 3


def test_csv_folder_stream(spark):
    base = tempfile.mkdtemp(prefix="rivulet-files-")
    src = os.path.join(base, "in")
    os.makedirs(src)
    with open(os.path.join(src, "a.csv"), "w") as f:
        f.write('100,"Lee, Ann",10\n101,Bo,20\n')
    stream = stream_csv_folder(spark, src, "emp_id BIGINT, name STRING, dept_id INT")
    out = os.path.join(base, "out")
    run_available(stream.writeStream.option("checkpointLocation", os.path.join(base, "ck"))
                  .foreachBatch(lambda b, i: b.write.mode("append").parquet(out)))
    assert bag(spark.read.parquet(out).collect()) == bag([(100, "Lee, Ann", 10), (101, "Bo", 20)])


def test_stream_session_leaves_caller_settings(spark):
    from rivulet.streaming.runner import stream_session

    before = spark.conf.get("spark.sql.shuffle.partitions")
    child = stream_session(spark, partitions=3)
    assert child.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert child.sparkContext is spark.sparkContext


def test_stream_into_declared_table(spark):
    from rivulet.sources.files import stream_into_table

    base = tempfile.mkdtemp(prefix="rivulet-files-")
    src = os.path.join(base, "in")
    os.makedirs(src)
    with open(os.path.join(src, "a.csv"), "w") as f:
        f.write('100,"Lee, Ann",10\n101,,20\n')
    name = "emp_stream_" + os.path.basename(base).replace("-", "_")
    spark.sql(f"CREATE TABLE {name} (emp_id BIGINT, name STRING, dept_id INT) USING parquet "
              f"LOCATION '{base}/table'")
    stream = stream_csv_folder(spark, src, "emp_id BIGINT, name STRING, dept_id INT")
    q = stream_into_table(stream, name, os.path.join(base, "ck"))
    q.processAllAvailable()
    q.stop()
    assert bag(spark.table(name).collect()) == bag([(100, "Lee, Ann", 10), (101, None, 20)])
    spark.sql(f"DROP TABLE {name}")
