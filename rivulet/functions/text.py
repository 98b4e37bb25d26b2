"""String functions over whole columns: code-point substrings and concatenation.

All are native expressions (no Python per row), usable inline and, once
:func:`register_sql_functions` has run, by name from SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def substring_range(text: Column | str, begin: int, end: int,
                    end_inclusive: bool = False) -> Column:
    """Zero-based slice ``[begin, end)`` of a string, or ``[begin, end]`` when
    ``end_inclusive``. Positions count Unicode code points (Spark strings are
    code-point indexed), the slice is clamped to the text, and null stays null.
    """
    if begin < 0 or end < begin:
        raise ValueError(f"need 0 <= begin <= end, got begin={begin}, end={end}")
    length = end - begin + (1 if end_inclusive else 0)
    return F.substring(_col(text), begin + 1, length)


def substring_inclusive(text: Column | str, begin: int, end: int) -> Column:
    """:func:`substring_range` with the end position included."""
    return substring_range(text, begin, end, end_inclusive=True)


def _text_form(c: Column, dtype: str) -> Column:
    # Decimals keep their scale (1.00) and integers print as plain digits when
    # cast to STRING; strings stay as they are.
    return c if dtype == "string" else c.cast("string")


def concat_columns(df: DataFrame, *cols: str, sep: str = ",") -> Column:
    """The text forms of ``cols`` (or all columns, for ``'*'`` or none given)
    joined by ``sep``. A null value is skipped together with its separator, so
    the result is never null and is '' only when every value is null."""
    names = list(df.columns) if not cols or cols == ("*",) else list(cols)
    types = dict(df.dtypes)
    return F.concat_ws(sep, *[_text_form(F.col(n), types[n]) for n in names])


# SQL bodies of the functions above, registered as session SQL functions so
# that SQL text can call them by name. They stay native expressions.
_SQL_FUNCTIONS = {
    "substring_range": (
        "CREATE OR REPLACE TEMPORARY FUNCTION substring_range"
        "(s STRING, b INT, e INT) RETURNS STRING "
        "RETURN substring(s, b + 1, greatest(e - b, 0))"
    ),
    "substring_inclusive": (
        "CREATE OR REPLACE TEMPORARY FUNCTION substring_inclusive"
        "(s STRING, b INT, e INT) RETURNS STRING "
        "RETURN substring(s, b + 1, greatest(e - b + 1, 0))"
    ),
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Make the substring functions callable by name from SQL in this session."""
    for stmt in _SQL_FUNCTIONS.values():
        spark.sql(stmt)
    return list(_SQL_FUNCTIONS)
