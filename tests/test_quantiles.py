"""Tests comparing histogram-based quantiles with a sort-based reference implementation."""

import math
from fractions import Fraction
from itertools import zip_longest
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.operators.cutpoints import QUINTILES
from patronage.operators.group_quantiles import quantiles_by_group
from patronage.operators.quantiles import exact_quantiles
from tests.support import collect_by_key, create_df, reference_quantile

LEVELS = (*QUINTILES, Fraction(95, 100), Fraction(1))

_random = Random(1)
SERIES = {
    "nothing": [None, math.nan],
    "all_equal": [7.0] * 50,
    "mostly_one_value": [9.99] * 400 + [_random.uniform(9, 11) for _ in range(100)],
    "long_tail": [round(_random.lognormvariate(3, 3), 2) for _ in range(3000)],
    "around_zero": [_random.gauss(0, 1e-9) for _ in range(500)],
    "close_together": [1e6 + step * 1e-7 for step in range(2999)] + [1e6 + 1],
    "beyond_the_bands": [
        sign * 10.0 ** _random.randrange(12, 38) for sign in (-1, 1) for _ in range(100)
    ],
    "infinite": [
        -math.inf,
        -math.inf,
        -1e13,
        0.0,
        1e13,
        2e13,
        math.inf,
        math.nan,
        None,
    ],
    **{
        f"first_{count}": [float(value) for value in range(count)]
        for count in (1, 2, 4, 5, 6, 15, 100, 101)
    },
}


def reference_quantiles(values):
    valid_count = sum(value is not None and not math.isnan(value) for value in values)
    return valid_count, tuple(reference_quantile(values, level) for level in LEVELS)


def compute_histogram_quantiles(spark, series):
    df = create_df(
        spark,
        ", ".join(f"{name} double" for name in series),
        zip_longest(*series.values()),
    )
    return exact_quantiles(df, list(series), LEVELS)


def test_quantiles_match_reference_on_edge_case_distributions(spark):
    assert compute_histogram_quantiles(spark, SERIES) == {
        name: reference_quantiles(values) for name, values in SERIES.items()
    }


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.none() | st.floats(), min_size=1, max_size=40),
        min_size=6,
        max_size=6,
    )
)
def test_quantiles_match_reference_on_arbitrary_values(spark, columns):
    series = {f"column_{i}": values for i, values in enumerate(columns)}
    assert compute_histogram_quantiles(spark, series) == {
        name: reference_quantiles(values) for name, values in series.items()
    }


def test_quantiles_are_computed_per_group(spark, either_size):
    groups = {**SERIES, None: [3.0, 1.0, 2.0], "": [4.0]}
    rows = [
        (name, value, float(position))
        for name, values in groups.items()
        for position, value in enumerate(values)
    ]
    df = create_df(spark, "name string, amount double, position double", rows)
    actual = collect_by_key(
        quantiles_by_group(df, ["name"], ["amount", "position"], LEVELS), "name"
    )
    for name, values in groups.items():
        for column, column_values in (
            ("amount", values),
            ("position", range(len(values))),
        ):
            assert (
                actual[name][column]["value_count"],
                tuple(actual[name][column]["values"]),
            ) == reference_quantiles(column_values)
