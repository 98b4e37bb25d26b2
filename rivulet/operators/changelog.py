"""Retracting changelogs from running values.

A retract stream reports every change of a keyed result as a pair: the old
value withdrawn (``is_add = false``), then the new value added. Given, for each
input row, the key's running value after the row and the value before it, the
whole changelog is one ``inline`` over a per-row array of 0, 1 or 2 changes -
a single pass with no extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def retract_changelog(df: DataFrame, position: str, value: str, previous: str,
                      out: str | None = None) -> DataFrame:
    """Replace ``value``/``previous`` by the change rows ``is_add, <out>``.

    ``position`` is the row's 1-based position within its key: the first row
    adds its value; a later row whose value differs from the previous one
    (null-aware) withdraws the previous and adds the new value; other rows emit
    nothing.
    """
    out = out or value
    cur, prev = F.col(value), F.col(previous)
    add = F.struct(F.lit(True).alias("is_add"), cur.alias(out))
    withdraw = F.struct(F.lit(False).alias("is_add"), prev.alias(out))
    # No change gives a null array, which ``inline`` turns into no rows.
    changes = (F.when(F.col(position) == 1, F.array(add))
               .when(~cur.eqNullSafe(prev), F.array(withdraw, add)))
    keep = [c for c in df.columns if c not in (value, previous, position)]
    return df.select(*keep, F.inline(changes))
