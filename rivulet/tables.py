"""Declared schemas of the input tables and typed readers for them.

Every reader passes its schema explicitly; nothing is inferred from the data.
Timestamps are UTC instants (``TIMESTAMP``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "sensor_readings": "seq BIGINT, sensor_id STRING, tp BIGINT, temp INT, arr TIMESTAMP",
    "click_msgs": "msg_offset BIGINT, msg_partition INT, msg_time TIMESTAMP, payload STRING",
    "order_feed": "seq BIGINT, arr TIMESTAMP, line STRING",
    "product_feed": "seq BIGINT, arr TIMESTAMP, product_id BIGINT, name STRING",
    "bids": "bid_id BIGINT, bidtime TIMESTAMP, price DECIMAL(10,2), item STRING, supplier STRING",
    "exam_scores": "student_id BIGINT, name STRING, subject STRING, score DOUBLE",
    "score_feed": "seq BIGINT, arr TIMESTAMP, student_id BIGINT, name STRING, subject STRING, score DOUBLE",
    "score_sheets": "id DECIMAL(10,2), name STRING, scores STRING",
    "employees": "emp_id BIGINT, name STRING, dept_id INT",
    "member_profiles": "id DECIMAL(10,2), name STRING, age INT, introduction STRING",
    "behavior_log": "user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING, ts TIMESTAMP",
    "word_counts": "cnt INT, word STRING, folder STRING",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch scan of one Parquet table under ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table read as an unbounded file stream (new files become new rows)."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # As a pattern, the path matches a single file and a folder of part files alike.
    return reader.parquet(table_path(data_dir, name)[:-1] + "[t]")
