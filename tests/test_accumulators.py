import math
import sys

import pandas as pd
import pytest

from rivulet.functions.accumulators import AVERAGE, COUNT, TOP_TWO, merged_states, partial_states


@pytest.mark.parametrize("aggregate", [COUNT, AVERAGE, TOP_TWO], ids=lambda a: a.columns)
def test_a_small_group_takes_few_calls(aggregate):
    # With very many small groups, calls are nearly all of the work.
    values, calls = pd.Series([3.0, None, 3.0, 1.0]), []
    aggregate.accumulate(aggregate.create(), values)
    sys.setprofile(lambda _frame, event, _arg: calls.append(event) if event == "call" else None)
    try:
        aggregate.accumulate(aggregate.create(), values)
    finally:
        sys.setprofile(None)
    assert len(calls) < 60


def test_states_of_odd_groups(spark):
    rows = [("a", 2.0), ("a", 2.0), ("a", None), ("a", -1.0), (None, 5.0), (None, 0.0), ("none", None), ("none", math.nan), ("one", -3.0), ("A", 1.0), ("a ", 4.0)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(3)
    kinds = [COUNT, AVERAGE, TOP_TWO]
    got = {r[0]: tuple(r)[1:] for r in merged_states(partial_states(df, ["k"], "v", kinds), ["k"], kinds).collect()}
    assert got == {"a": (3, 1.0, 2.0, 2.0), None: (2, 2.5, 5.0, 0.0), "none": (0, None, None, None),
                   "one": (1, -3.0, -3.0, None), "A": (1, 1.0, 1.0, None), "a ": (1, 4.0, 4.0, None)}
