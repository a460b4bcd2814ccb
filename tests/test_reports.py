"""Test reports on small datasets with hand-computed expected results."""

from datetime import date

import pytest

from patronage import InvalidParameters
from patronage.analytics import cadence, history, revenue, sensitivity, targets
from patronage.models.segment_mix import count_transitions, forecast_segment_mix
from patronage.operators.lookback import compute_lookback_metrics
from tests.support import (
    SALE_SCHEMA,
    TRANSACTION_SCHEMA,
    YEAR_WINDOW,
    at,
    collect_by_key,
    collect_column_by_key,
    create_df,
)

MONTHS = JANUARY, FEBRUARY, MARCH, APRIL, MAY = [
    date(2024, month, 1) for month in range(1, 6)
]


@pytest.fixture(scope="module")
def paths(spark):
    rows = [
        ("back", ["New", "Loyal", None, "Loyal", "Loyal"]),
        ("gone", [None, "New", "New", None, None]),
    ]
    return create_df(spark, "track_id string, labels array<string>", rows)


def test_absence_ends_spell_even_if_label_is_unchanged(paths):
    assert sorted(map(tuple, history.spells(paths, MONTHS).collect())) == [
        ("back", JANUARY, FEBRUARY, "New", None, 1),
        ("back", FEBRUARY, MARCH, "Loyal", "New", 1),
        ("back", APRIL, None, "Loyal", "Loyal", 2),
        ("gone", FEBRUARY, APRIL, "New", None, 2),
    ]


def test_transitions_are_counted_from_each_customers_first_snapshot(paths):
    transitions = collect_column_by_key(
        count_transitions(paths), "moves", "origin", "destination"
    )
    assert sum(transitions.values()) == 9 and ("Absent", "New") not in transitions
    next_month = collect_column_by_key(
        forecast_segment_mix(paths).filter("months_ahead = 1"),
        "expected_customers",
        "state_label",
    )
    assert {state: size for state, size in next_month.items() if size} == {
        "Loyal": 1.0,
        "Absent": 1.0,
    }


def test_snapshots_require_at_least_one_end_date(spark):
    with pytest.raises(InvalidParameters, match="at least one end date"):
        history.snapshots(create_df(spark, TRANSACTION_SCHEMA, []), [])


def test_score_targets_skip_duplicate_cutpoints(spark):
    cutpoints = {
        "recency": (10, 30, 30, 30),
        "frequency": (1, 2, 4, 8),
        "monetary_value": (10, 20.1, 50, 100),
    }
    rows = [("middle", 25, 3, 20.1), ("ends", 31, 9, None), (None, 1, 0, 1.0)]
    metrics_df = create_df(
        spark,
        "track_id string, recency int, frequency bigint, monetary_value double",
        rows,
    )
    assert {
        row.track_id: row[4:]
        for row in targets.compute_score_targets(metrics_df, cutpoints).collect()
    } == {
        "middle": ("432", "Potential Loyalist", 5, "Inactive", 2, 0.01),
        "ends": ("155", "Hibernating", None, None, None, None),
    }


def test_longer_grace_period_includes_late_arriving_data(spark):
    rows = [
        ("prompt", "2024-12-01", 5.0, "2024-12-31"),
        ("late", "2024-12-01", 5.0, "2025-01-07"),
    ]
    transactions_df = create_df(
        spark, f"{TRANSACTION_SCHEMA}, loaded_at timestamp", rows
    )
    impact_df = sensitivity.measure_late_data_impact(
        transactions_df, YEAR_WINDOW, [6, 7]
    )
    assert sorted(map(tuple, impact_df.collect())) == [
        (6, 2, 1, 1, 0, 0.5),
        (7, 2, 0, 0, 0, 1.0),
    ]


def test_lookback_window_spans_exactly_365_days(spark, either_size):
    timestamps = [
        "2023-01-01 10:30:00",
        "2024-01-01 10:30:00",
        "2024-01-01 10:30:00.000001",
    ]
    sales_df = create_df(
        spark,
        SALE_SCHEMA,
        [
            (1, timestamps[0], "1"),
            (1, timestamps[1], "2"),
            (1, timestamps[1], None),
            (1, timestamps[2], "4"),
        ],
    )
    actual = {
        ts: tuple(row.values())[2:]
        for ts, row in collect_by_key(
            compute_lookback_metrics(sales_df), "tranx_date"
        ).items()
    }
    assert actual == {
        at(timestamps[0]): (None, 0, 0),
        at(timestamps[1]): (365, 1, 1),
        at(timestamps[2]): (0, 2, 2),
    }


def test_repurchase_cycles_deduplicate_purchase_days_and_ignore_nulls(
    spark, either_size
):
    # Synthetic data: duplicates, a second sale on the same day, nulls and near-identical product names.
    rows = [
        *[(1, "tea", "2024-01-01 08:00:00")] * 30,
        (1, "tea", "2024-01-01 23:59:59"),
        (1, "tea", "2024-01-02 00:00:00"),
        (1, "tea", "2024-01-12"),
        *[(2, "tea", "2024-03-05"), (2, "tea", "2024-03-01"), (3, "tea", "2024-01-05")]
        * 2,
        (3, "tea", None),
        (None, "tea", "2024-01-01"),
        (None, "tea", "2024-01-09"),
        (1, None, "2024-01-01"),
        (1, "undated", None),
        (1, "Tea", "2024-01-03"),
        (1, "tea ", "2024-01-04"),
        (1, "", "1969-12-31 23:59:59"),
        (1, "", "1970-01-02"),
    ]
    sales_df = create_df(
        spark, "track_id bigint, product string, tranx_date timestamp", rows
    )
    assert sorted(
        map(tuple, cadence.compute_repurchase_cycles(sales_df).collect())
    ) == [
        ("", 1, 1, 1, 2.0, 2, 2),
        ("Tea", 1, 0, 0, None, None, None),
        ("tea", 3, 2, 3, 5.0, 4, 10),
        ("tea ", 1, 0, 0, None, None, None),
    ]
    assert not cadence.compute_repurchase_cycles(
        sales_df.filter("track_id IS NULL")
    ).collect()


def test_abc_classes_change_exactly_at_cumulative_share_thresholds(spark):
    rows = [
        ("a", 80.0),
        ("b", 15.0),
        ("10", 2.5),
        ("9", 2.5),
        ("refunds", -1.0),
        (None, 1000.0),
    ]
    ranked_df = revenue.compute_revenue_concentration(
        create_df(spark, "track_id string, monetary_value double", rows)
    )
    actual = sorted(
        map(tuple, ranked_df.select("value_rank", "track_id", "value_class").collect())
    )
    assert actual == [(1, "a", "A"), (2, "b", "B"), (3, "10", "C"), (4, "9", "C")]
