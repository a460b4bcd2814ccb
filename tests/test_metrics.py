"""Tests for recency, frequency, monetary value and latency, using data small enough to verify by hand."""

from dataclasses import replace
from datetime import date

import pytest

from patronage import DateWindow, LastDays
from patronage.functions.scores import METRICS
from patronage.operators.metrics import compute_metrics
from patronage.operators.panel import MetricsPanel
from patronage.queries.sql_parts import metric_table_sql
from patronage.sources.retail import ALL_PURCHASE_COLUMNS, read_transactions
from tests.support import (
    TRANSACTION_SCHEMA,
    YEAR_WINDOW,
    assert_same_rows,
    at,
    collect_by_key,
    collect_column_by_key,
    create_df,
    run_duckdb_query,
)

ROWS = [
    ("once", "2024-06-01 12:00:00", 10.0),
    ("returning", "2023-11-01 08:00:00", 99.0),
    ("returning", "2023-12-31 23:59:00", 99.0),
    ("returning", "2024-01-01 00:00:00", 5.0),
    ("same day", "2024-03-03 09:00:00", 0.1),
    ("same day", "2024-03-03 09:00:00", 0.1),
    ("same day", "2024-03-03 18:00:00", -1.0),
    ("last day", "2024-12-30 09:00:00", 1.0),
    ("last day", "2024-12-31 00:00:00", 2.0),
    ("last day", "2024-12-31 10:00:00", 4.0),
    ("no amounts", "2024-05-05 00:00:00", None),
    ("undated", None, 7.0),
    ("lapsed", "2023-05-05 00:00:00", 7.0),
    (None, "2024-02-01 00:00:00", 1.0),
    (None, "2024-02-11 00:00:00", 2.0),
]


@pytest.fixture(scope="module")
def transactions(spark):
    return create_df(spark, TRANSACTION_SCHEMA, ROWS)


@pytest.fixture(scope="module")
def metrics(transactions):
    return collect_by_key(compute_metrics(transactions, YEAR_WINDOW), "track_id")


@pytest.mark.parametrize(
    ("track_id", "expected"),
    [
        ("once", (213, 1, 10.0, None)),
        ("returning", (365, 1, 5.0, 1)),
        ("same day", (303, 3, -0.8, 0)),
        ("last day", (0, 2, 3.0, 1)),
        ("no amounts", (240, 1, None, None)),
        (None, (324, 0, 3.0, 10)),
    ],
)
def test_computes_rfm_metrics_and_latency(metrics, track_id, expected):
    assert (
        tuple(metrics[track_id][name] for name in (*METRICS, "total_latency"))
        == expected
    )


def test_excludes_customers_without_transactions_in_window(metrics):
    assert not {"undated", "lapsed"} & set(metrics)
    assert metrics["returning"]["min_tranx_date"] == at("2024-01-01")


def test_whole_last_day_includes_all_transactions_on_end_date(transactions):
    metrics_df = compute_metrics(
        transactions, replace(YEAR_WINDOW, whole_last_day=True)
    )
    assert (
        collect_column_by_key(metrics_df, "monetary_value", "track_id")["last day"]
        == 7.0
    )


def test_last_days_window_ends_on_latest_transaction_date(transactions):
    assert LastDays(30).resolve(transactions) == DateWindow(
        date(2024, 12, 1), date(2024, 12, 31)
    )


def test_window_is_empty_when_all_dates_are_null(transactions):
    window = LastDays(30).resolve(transactions.filter("tranx_date IS NULL"))
    assert window == DateWindow(None, None)
    assert compute_metrics(transactions, window).isEmpty()


def test_latency_is_partitioned_by_product_but_not_country(spark):
    dimension_by_date = {
        "2023-12-22": "B",
        "2024-01-01": "A",
        "2024-01-04": "B",
        "2024-01-09": "A",
    }
    rows = [("one", day, 1.0, value, value) for day, value in dimension_by_date.items()]
    transactions_df = create_df(
        spark, f"{TRANSACTION_SCHEMA}, product string, country string", rows
    )
    assert collect_column_by_key(
        compute_metrics(transactions_df, YEAR_WINDOW, ["product"]),
        "total_latency",
        "product",
    ) == {"A": 8, "B": 13}
    assert collect_column_by_key(
        compute_metrics(transactions_df, YEAR_WINDOW, ["country"]),
        "total_latency",
        "country",
    ) == {"A": 15, "B": 3}


def test_timestamp_ties_assign_latency_to_first_country_in_sort_order(spark):
    rows = [
        ("one", "2023-12-31", 1.0, "ZA"),
        *(("one", "2024-01-03", 1.0, country) for country in ("a", "", None, "B")),
    ]
    metrics_df = compute_metrics(
        create_df(spark, f"{TRANSACTION_SCHEMA}, country string", rows),
        YEAR_WINDOW,
        ["country"],
    )
    assert collect_column_by_key(metrics_df, "total_latency", "country") == {
        None: 3,
        "": 0,
        "B": 0,
        "a": 0,
    }


@pytest.mark.parametrize(
    "dimensions",
    [["country"], ["customer_type"], ["organization", "product", "country"]],
)
def test_metrics_by_dimension_match_duckdb(spark, odd_dir, dimensions):
    metrics_df = compute_metrics(
        read_transactions(spark, odd_dir, ALL_PURCHASE_COLUMNS), YEAR_WINDOW, dimensions
    )
    assert_same_rows(
        metrics_df, run_duckdb_query(odd_dir, metric_table_sql(dimensions=dimensions))
    )


def test_panel_matches_per_window_metrics(spark, odd_dir):
    transactions_df = read_transactions(spark, odd_dir)
    windows = [
        YEAR_WINDOW,
        YEAR_WINDOW.year_earlier(),
        DateWindow(date(2024, 6, 30), date(2024, 6, 30), whole_last_day=True),
    ]
    panel = MetricsPanel(transactions_df, windows, latency=True)
    for window in windows:
        expected_df = compute_metrics(transactions_df, window)
        assert_same_rows(panel.rows([window]).select(*expected_df.columns), expected_df)
