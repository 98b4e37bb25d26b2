"""User-defined aggregates as accumulators: create, accumulate, merge, emit.

Two kinds are provided:

* :class:`MeanAccumulator` - a scalar aggregate whose state is ``(sum, count)``.
  Its DataFrame form is two native aggregates, so Spark combines partial
  states on every task before the shuffle. Its SQL name is a pandas grouped
  aggregate (one value per group), for SQL text that calls the aggregate by
  name.
* :class:`TableAggregate` - an aggregate that emits several rows per group
  (for example the top N values). Partial states are built per input
  partition with ``mapInPandas`` and merged per group with ``applyInPandas``,
  so a group only ever receives one small state per partition - never its
  raw rows. The state must stay bounded (the top N, not all values).
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from rivulet.session import ship_package


def _known(values: pd.Series) -> np.ndarray:
    """The values that are not null, as an array: with many small groups, the calls
    cost more than the values, and those of a Series cost far more than an array's."""
    v = values.to_numpy()
    return v[~pd.isna(v)]


class MeanAccumulator:
    """Mean of the non-null values; null for a group with none."""

    def create(self) -> tuple[float, int]:
        return (0.0, 0)

    def accumulate(self, state: tuple[float, int], values: pd.Series) -> tuple[float, int]:
        v = _known(values)
        return (state[0] + float(v.sum()), state[1] + len(v))

    def merge(self, a: tuple[float, int], b: tuple[float, int]) -> tuple[float, int]:
        return (a[0] + b[0], a[1] + b[1])

    def emit(self, state: tuple[float, int]) -> float | None:
        return state[0] / state[1] if state[1] else None

    def aggregate(self, df: DataFrame, key: str, value: str, out: str = "mean") -> DataFrame:
        """Native two-phase form: partial ``(sum, count)`` per task, merged
        after the shuffle, emitted as ``sum / count``."""
        state = df.groupBy(key).agg(F.sum(F.col(value).cast("double")).alias("_sum"),
                                    F.count(value).alias("_count"))
        return state.select(key, F.when(F.col("_count") > 0, F.col("_sum") / F.col("_count")).alias(out))

    def register(self, spark: SparkSession, name: str) -> str:
        """Register the accumulator as an aggregate callable by name from SQL."""
        acc = self
        ship_package(spark)

        @F.pandas_udf(DoubleType())
        def mean_udf(values: pd.Series) -> float | None:
            return acc.emit(acc.accumulate(acc.create(), values))

        spark.udf.register(name, mean_udf)
        return name


MEAN = MeanAccumulator()


@dataclass(frozen=True)
class TableAggregate:
    """A many-rows-in, several-rows-out aggregate over one value column.

    ``accumulate(state, values)`` folds a pandas Series of one group's values
    into the state; ``merge`` combines two states; ``emit(state)`` returns the
    output rows as a list of tuples matching ``emit_schema``. States must be
    JSON-serialisable and bounded in size.
    """

    create: Callable[[], Any]
    accumulate: Callable[[Any, pd.Series], Any]
    merge: Callable[[Any, Any], Any]
    emit: Callable[[Any], list[tuple]]
    emit_schema: str

    def aggregate(self, df: DataFrame, key: str, value: str, *args: Any) -> DataFrame:
        key_type = dict(df.dtypes)[key]
        acc = self
        ship_package(df.sparkSession)

        def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            states: dict[Any, Any] = {}
            for pdf in batches:
                for k, values in pdf.groupby(key, dropna=False, sort=False)[value]:
                    k = None if pd.isna(k) else k
                    states[k] = acc.accumulate(states.get(k, acc.create()), values, *args)
            yield pd.DataFrame({key: list(states), "_state": [json.dumps(s) for s in states.values()]})

        def final(pdf: pd.DataFrame) -> pd.DataFrame:
            state = acc.create()
            for s in pdf["_state"]:
                state = acc.merge(state, json.loads(s), *args)
            rows = acc.emit(state)
            k = pdf[key].iloc[0]
            return pd.DataFrame([(k, *r) for r in rows],
                                columns=[key] + [f.split()[0] for f in acc.emit_schema.split(",")])

        partials = df.select(key, value).mapInPandas(partial, f"{key} {key_type}, _state string")
        return partials.groupBy(key).applyInPandas(final, f"{key} {key_type}, {self.emit_schema}")


def _top_accumulate(state: list[float], values: pd.Series, n: int) -> list[float]:
    best = np.sort(_known(values))[::-1][:n].tolist()
    return sorted(state + best, reverse=True)[:n]


def _top_merge(a: list[float], b: list[float], n: int) -> list[float]:
    return sorted(a + b, reverse=True)[:n]


def _top_emit(state: list[float]) -> list[tuple]:
    return [(float(v), i + 1) for i, v in enumerate(state)]


# The n largest values of a group, repeats counted, ranked 1..n. Every value
# ranks, zero and negative ones included.
TOP_N_SCORES = TableAggregate(
    create=list,
    accumulate=_top_accumulate,
    merge=_top_merge,
    emit=_top_emit,
    emit_schema="score double, rank int",
)


# --- aggregates kept by streams ------------------------------------------------

@dataclass(frozen=True)
class Accumulator:
    """An aggregate of a user's own, for results that are kept up to date.

    ``accumulate(state, values)`` folds a pandas Series of values into a state,
    ``merge`` combines two states and ``emit(state)`` gives one value for each of
    ``columns``. States must be JSON-serialisable and bounded in size. The values
    come in no fixed order.
    """

    columns: str
    create: Callable[[], Any]
    accumulate: Callable[[Any, pd.Series], Any]
    merge: Callable[[Any, Any], Any]
    emit: Callable[[Any], tuple]


#: Groups whose states a task holds before it sends them on.
_HELD_GROUPS = 100_000


def partial_states(df: DataFrame, keys: list[str], value: str, aggregates: list[Accumulator]) -> DataFrame:
    """``keys`` and ``states``: what the rows of each task come to per group.

    A group may have several rows; :func:`merged_states` combines them. No group's
    rows have to meet.
    """
    ship_package(df.sparkSession)
    types = dict(df.dtypes)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple, list] = {}

        def sent() -> pd.DataFrame:
            return pd.DataFrame([(*k, json.dumps(s)) for k, s in held.items()], columns=[*keys, "states"])

        for pdf in batches:
            for key, values in pdf.groupby(keys, dropna=False, sort=False)[value]:
                states = held.get(key) or [a.create() for a in aggregates]
                held[key] = [a.accumulate(s, values) for a, s in zip(aggregates, states, strict=True)]
            if len(held) > _HELD_GROUPS:
                yield sent()
                held.clear()
        if held:
            yield sent()

    return df.select(*keys, value).mapInPandas(partial, ", ".join([*[f"`{k}` {types[k]}" for k in keys], "states string"]))


def merged_states(states: DataFrame, keys: list[str], aggregates: list[Accumulator]) -> DataFrame:
    """One row per group: ``keys`` and the columns of every aggregate."""
    ship_package(states.sparkSession)
    types = dict(states.dtypes)
    names = [c.split()[0] for a in aggregates for c in a.columns.split(",")]

    def final(pdf: pd.DataFrame) -> pd.DataFrame:
        merged = [a.create() for a in aggregates]
        for states in pdf["states"]:
            merged = [a.merge(m, s) for a, m, s in zip(aggregates, merged, json.loads(states), strict=True)]
        values = [v for a, m in zip(aggregates, merged, strict=True) for v in a.emit(m)]
        return pd.DataFrame([(*[pdf[k].iat[0] for k in keys], *values)], columns=[*keys, *names])

    schema = ", ".join([*[f"`{k}` {types[k]}" for k in keys], *[a.columns for a in aggregates]])
    return states.groupBy(*keys).applyInPandas(final, schema)


COUNT = Accumulator("students BIGINT", int, lambda s, v: s + int(v.count()), lambda a, b: a + b, lambda s: (s,))
AVERAGE = Accumulator("avg_score DOUBLE", MEAN.create, MEAN.accumulate, MEAN.merge, lambda s: (MEAN.emit(s),))
TOP_TWO = Accumulator("best_score DOUBLE, second_score DOUBLE", list, lambda s, v: _top_accumulate(s, v, 2),
                      lambda a, b: _top_merge(a, b, 2), lambda s: tuple((s + [None, None])[:2]))
