"""Top-N rows per group.

``row_number() <= n`` over a window is planned by Spark as a *window group
limit*: each task keeps only its best ``n`` rows per group before the shuffle
and again after it, so a group with billions of rows moves only ``n`` rows per
task - the same two-phase (partial, then final) accumulator a top-N aggregate
needs, without collecting any group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group: list[str], order: list[Column], n: int,
          rank: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group by ``order`` (ties broken by the
    order list itself; include a unique column for determinism)."""
    w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    return (df.withColumn(rank, F.row_number().over(w))
            .where(F.col(rank) <= n))
