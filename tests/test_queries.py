"""Compare each built-in query with its reference SQL on sample, edge-case and empty datasets."""

import importlib
from collections import Counter
from functools import partial

import pytest

from patronage.cli.report import QUERIES
from patronage.concurrency import map_concurrently
from tests.support import (
    assert_same_rows,
    data_dir,
    get_physical_plan,
    collect_rows,
    run_duckdb_query,
    validate_and_drop_uids,
)

SQL = {
    name: getattr(
        importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
    )
    for name, query in QUERIES.items()
}
# Queries whose plan changes when a lookup table is too large to broadcast or a key is skewed.
SIZE_DEPENDENT_QUERIES = (
    "purchase_gaps",
    "product_purchase_gaps",
    "segments_strict_options",
    "segments_per_organization",
    "scores_within_product",
    "custom_label_schemes",
    "merged_account_segments",
    "order_market_segments",
    "order_line_brand_segments",
    "purchase_store_load",
    "amendment_restatement",
    "point_in_time_metrics",
    "product_repurchase_cycle",
    "revenue_concentration",
    "segment_category_affinity",
)


def check(spark, name, folder):
    result_df = QUERIES[name](spark, folder)
    assert_same_rows(
        validate_and_drop_uids(collect_rows(result_df)),
        run_duckdb_query(folder, SQL[name]),
    )
    plan = get_physical_plan(result_df)
    assert (
        "CartesianProduct" not in plan
        and "NestedLoopJoin" not in plan
        and "BatchEvalPython" not in plan
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if SQL[name]])
def test_query_matches_reference_sql(spark, odd_dir, empty_dir, name):
    """Run on all three datasets concurrently to also verify that runs share no views, settings or directories."""
    map_concurrently(
        spark, partial(check, spark, name), [data_dir("sf0.001"), odd_dir, empty_dir]
    )


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_table_plan_matches_reference_sql(spark, odd_dir, as_if_large, name):
    check(spark, name, odd_dir)


@pytest.mark.parametrize("name", [name for name in QUERIES if not SQL[name]])
def test_query_without_reference_sql_handles_empty_input(spark, empty_dir, name):
    expected = (
        run_duckdb_query(empty_dir, SQL["metric_cutpoints"])
        if name == "approx_cutpoints"
        else []
    )
    assert_same_rows(QUERIES[name](spark, empty_dir), expected)


@pytest.mark.parametrize(
    ("name", "high", "mid", "low"),
    [
        ("order_market_segments", 504, 507, 468),
        ("order_line_brand_segments", 5104, 6173, 7133),
    ],
)
def test_order_warehouse_segment_sizes_match_known_counts(spark, name, high, mid, low):
    segment_sizes = Counter()
    for row in collect_rows(QUERIES[name](spark, data_dir("sf0.01"))):
        segment_sizes[row["segments"]] += row.get("total_customers", 1)
    assert segment_sizes == {
        "High Value Segment": high,
        "Mid Value Segment": mid,
        "Low Value Segment": low,
    }
