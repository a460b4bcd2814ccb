"""Tests for exact totals and means, and half-away-from-zero rounding."""

import math
from decimal import ROUND_HALF_UP, Decimal
from random import Random

from pyspark.sql.functions import array, col

from patronage.functions.money import (
    exact_mean,
    exact_total,
    integer_mean,
    money_text,
    round_to_cents,
)
from tests.support import collect_by_key, create_df


def two_places(value: Decimal) -> float:
    return float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))


def apply_column_function(spark, func, values):
    df = create_df(spark, "value double", [(value,) for value in values])
    return [result for (result,) in df.select(func(col("value"))).collect()]


def test_rounds_half_away_from_zero(spark):
    values = [0.125, -0.125, 0.375, 2.004, 1e30, None]
    assert apply_column_function(spark, round_to_cents, values) == [
        0.13,
        -0.13,
        0.38,
        2.0,
        1e30,
        None,
    ]


def test_rounding_does_not_return_negative_zero(spark):
    (rounded,) = apply_column_function(spark, round_to_cents, [-0.001])
    assert math.copysign(1, rounded) == 1


def test_money_text_uses_two_decimals_without_scientific_notation(spark):
    expected_by_value = {
        123456789.5: "123456789.50",
        -5.0: "-5.00",
        0.0: "0.00",
        1e38: f"{10**38}.00",
        None: None,
    }
    assert apply_column_function(spark, money_text, expected_by_value) == list(
        expected_by_value.values()
    )


def test_totals_and_means_match_decimal_arithmetic(spark):
    rng = Random(1)
    groups = [
        [rng.randrange(-(10**9), 10**9) for _ in range(rng.randint(1, 8))]
        for _ in range(300)
    ]
    rows = [
        (group_id, cents / 100, abs(cents))
        for group_id, group in enumerate(groups)
        for cents in group
    ]
    df = create_df(
        spark,
        "number int, value double, whole bigint",
        [*rows, (0, None, None), (-1, None, None)],
    )
    value_col = col("value")
    aggregates = array(
        exact_total(value_col), exact_mean(value_col), integer_mean("whole")
    ).alias("figures")
    actual = collect_by_key(df.groupBy("number").agg(aggregates), "number")

    assert actual[-1]["figures"] == [None, None, None]
    for group_id, group in enumerate(groups):
        total = Decimal(sum(group)) / 100
        integer_total = Decimal(sum(map(abs, group)))
        assert actual[group_id]["figures"] == list(
            map(two_places, (total, total / len(group), integer_total / len(group)))
        )


def test_aggregates_handle_amounts_that_overflow_cents(spark):
    value_col = col("value")
    actual = (
        create_df(spark, "value double", [(3e30,), (1e30,)])
        .agg(exact_total(value_col), exact_mean(value_col))
        .first()
    )
    assert tuple(actual) == (3e30 + 1e30, (3e30 + 1e30) / 2)
