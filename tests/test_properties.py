"""Property and brute-force checks of the rounding, throttling and row numbering."""

import datetime as dt
import json

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from waitlens.functions.rounding import round_half_even

UTC = dt.timezone.utc

doubles = st.one_of(
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False),
    st.integers(min_value=-20000, max_value=20000).map(lambda k: k / 20),
    st.integers(min_value=-20000, max_value=20000).map(lambda k: k / 200))


@settings(max_examples=5, deadline=None)
@given(st.lists(doubles, min_size=1, max_size=200))
def test_round_half_even_equals_python(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = df.select(round_half_even("x", 1).alias("a"), round_half_even("x", 2).alias("b")).collect()
    for v, r in zip(values, got):
        assert r.a == round(float(v), 1)
        assert r.b == round(float(v), 2)


def brute_throttle(times, gap):
    kept, last = [], None
    for t in sorted(set(times)):
        if last is None or (t - last).total_seconds() >= gap:
            kept.append(t)
            last = t
    return kept
