from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from botsieve.functions.expressions import create_local_df
from botsieve.functions.quantiles import exact_quantiles

PROBABILITIES = [0, 0.25, 0.5, 0.99, 1]


def compute_quantiles(spark, series, probabilities=PROBABILITIES):
    rows = [
        (series_id, value)
        for series_id, values in enumerate(series)
        for value in values
    ]
    return exact_quantiles(
        create_local_df(spark, rows, "series int, value double"), probabilities
    )


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.floats(-1e300, 1e300), min_size=1, max_size=30),
        min_size=1,
        max_size=3,
    )
)
def test_matches_numpy_quantiles(spark, series):
    actual = compute_quantiles(spark, series)
    for series_id, values in enumerate(series):
        assert actual[series_id] == pytest.approx(
            np.quantile(values, PROBABILITIES).tolist(), rel=1e-9
        )


def test_distinguishes_adjacent_doubles(spark):
    adjacent_doubles = [1 + step * 2**-52 for step in range(1001)]
    values = [
        *adjacent_doubles,
        *(1 + 10.0**-power for power in range(4, 12)),
        *[0.0] * 8,
    ]
    assert compute_quantiles(spark, [values], [0.5]) == {0: [adjacent_doubles[500]]}


def test_is_exact_on_many_distinct_values(spark):
    values = np.random.default_rng(0).normal(1e6, 1, 50_001)
    assert compute_quantiles(spark, [values, -values], [0.25, 0.5]) == {
        0: np.quantile(values, [0.25, 0.5]).tolist(),
        1: np.quantile(-values, [0.25, 0.5]).tolist(),
    }


def test_ignores_nulls_and_nans_but_keeps_infinities(spark):
    series = [
        [None, math.nan],
        [None, 1, math.nan, 2],
        [-math.inf, 5e-324, math.inf],
        [1, math.inf, math.inf],
    ]
    assert compute_quantiles(spark, series, [0.5]) == {
        1: [1.5],
        2: [5e-324],
        3: [math.inf],
    }
