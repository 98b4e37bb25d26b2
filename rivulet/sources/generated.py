"""Inline tables: literal rows cast to declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def values_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """An inline table whose literals are cast to ``schema`` (so that 1 and
    2 become DECIMAL(10,2) 1.00 and 2.00, and "90" becomes DOUBLE 90.0)."""
    st = StructType.fromDDL(schema)
    raw = spark.createDataFrame(rows, [f.name for f in st.fields])
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in st.fields])
