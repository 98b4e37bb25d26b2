"""Member-profile jobs over ``member_profiles``: substrings and concatenation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.functions.text import concat_columns, register_sql_functions, substring_range
from rivulet.tables import read_table


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "member_profiles")


def intro_substring_range(spark: SparkSession, data_dir: str, begin: int = 5, end: int = 13,
                          end_inclusive: bool = False) -> DataFrame:
    """``part`` = code points ``begin`` to ``end`` of the introduction
    (end excluded unless ``end_inclusive``), clamped to the text."""
    p = profiles(spark, data_dir)
    return p.select("id", substring_range("introduction", begin, end, end_inclusive).alias("part"))


def intro_substring_inclusive(spark: SparkSession, data_dir: str, begin: int = 5, end: int = 13) -> DataFrame:
    return intro_substring_range(spark, data_dir, begin, end, end_inclusive=True)


def intro_substring_sql(spark: SparkSession, data_dir: str, begin: int = 5, end: int = 13,
                        end_inclusive: bool = False) -> DataFrame:
    """The same slice, calling the function by its registered SQL name."""
    register_sql_functions(spark)
    fn = "substring_inclusive" if end_inclusive else "substring_range"
    return spark.sql(f"SELECT id, {fn}(introduction, {int(begin)}, {int(end)}) AS part FROM {{p}}",
                     p=profiles(spark, data_dir))


def concat_profile_columns(spark: SparkSession, data_dir: str,
                           cols: tuple[str, ...] = ("id", "name", "age")) -> DataFrame:
    """``line`` = the text forms of ``cols`` (``('*',)`` for all columns)
    joined by commas, skipping nulls."""
    p = profiles(spark, data_dir)
    return p.select("id", concat_columns(p, *cols).alias("line"))


INTRO_SUBSTRING_RANGE_SQL = "SELECT id, substring(introduction, 6, 8) AS part FROM member_profiles"
INTRO_SUBSTRING_INCLUSIVE_SQL = "SELECT id, substring(introduction, 6, 9) AS part FROM member_profiles"
CONCAT_PROFILE_COLUMNS_SQL = """
SELECT id, concat_ws(',', CAST(id AS VARCHAR), name, CAST(age AS VARCHAR)) AS line FROM member_profiles"""
