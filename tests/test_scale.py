"""Test query plan scalability: scan pruning, shuffle counts, broadcast size checks and skew handling."""

import re
from collections import defaultdict
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit, spark_partition_id

from patronage.analytics.cadence import compute_repurchase_cycles
from patronage.operators import joins
from patronage.operators.gaps import purchase_days, with_gaps
from patronage.operators.hot_keys import HotKeys
from patronage.operators.joins import fits_broadcast, join_on, skew_join
from patronage.operators.latest import latest_per_key
from patronage.operators.lookback import compute_lookback_metrics
from patronage.operators.metrics import compute_metrics
from patronage.operators.ranking import top_n_per_group, with_running_totals
from patronage.queries.reports import segment_spells
from patronage.queries.steps import rfm_scores
from patronage.sources.retail import read_transactions
from tests.support import (
    YEAR_WINDOW,
    assert_same_rows,
    collect_by_key,
    create_df,
    get_physical_plan,
)

ROWS, TASKS = 120_000, 32
YEAR_START_EPOCH_SECONDS = 1_704_067_200


@pytest.fixture
def many_tasks(spark, as_if_large):
    spark.conf.set("spark.sql.shuffle.partitions", TASKS)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def generate_customer_skewed_sales(
    spark, hot_key_expr="0L", offset_seconds_expr="id * 250"
):
    """Generate sales where one customer accounts for a third of the rows."""
    return spark.range(ROWS, numPartitions=TASKS).selectExpr(
        f"if(id % 3 = 0, {hot_key_expr}, 1 + id % 5003) AS track_id",
        f"timestamp_seconds({YEAR_START_EPOCH_SECONDS} + {offset_seconds_expr}) AS tranx_date",
        "1.00 AS amount",
    )


def generate_product_skewed_sales(spark):
    """Generate sales across many customers where one product accounts for half of the rows."""
    return spark.range(ROWS, numPartitions=TASKS).selectExpr(
        "id % 5003 AS track_id",
        "if(id % 2 = 0, 'hot', string(id % 101)) AS product",
        f"timestamp_seconds({YEAR_START_EPOCH_SECONDS} + id * 250) AS tranx_date",
    )


def get_max_partition_share(df, column):
    """Return the fraction of rows in the largest partition of the stage that computes ``column``."""
    partition_sizes = (
        df.groupBy(spark_partition_id()).agg(F.count("*"), F.count(column)).collect()
    )
    return max(size for _, size, _ in partition_sizes) / sum(
        size for _, size, _ in partition_sizes
    )


def test_metrics_use_one_pruned_scan_and_one_shuffle(spark, odd_dir):
    plan = get_physical_plan(
        compute_metrics(read_transactions(spark, odd_dir), YEAR_WINDOW)
    )
    assert plan.count("Exchange") == 1 and "partial_sum" in plan
    assert "Sort" not in plan and "Window" not in plan
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "customer_id:bigint,tranx_date:timestamp,gross_amount:decimal(12,2)"
    ]
    assert "LessThanOrEqual(tranx_date" in plan


def test_start_date_filter_is_pushed_down_when_latency_is_disabled(spark, odd_dir):
    plan = get_physical_plan(
        compute_metrics(read_transactions(spark, odd_dir), YEAR_WINDOW, latency=False)
    )
    assert "GreaterThanOrEqual(tranx_date" in plan


def test_scoring_needs_no_shuffle_join_or_second_scan(spark, odd_dir):
    plan = get_physical_plan(rfm_scores(spark, odd_dir))
    assert not re.search("Exchange|Join|gross_amount", plan)


def test_spells_need_no_shuffle_after_snapshots(spark, odd_dir):
    assert "Exchange" not in get_physical_plan(segment_spells(spark, odd_dir))


def test_repurchase_cycles_shuffle_and_sort_sales_once(spark):
    plan = get_physical_plan(
        compute_repurchase_cycles(generate_product_skewed_sales(spark))
    )
    assert (
        len(re.findall(r"Exchange .*track_id", plan))
        == len(re.findall(r"Sort .*track_id", plan))
        == 1
    )
    assert "rangepartitioning(product" in plan and "Broadcast" not in plan


def test_latest_per_key_deduplicates_before_shuffle(spark):
    plan = get_physical_plan(
        latest_per_key(generate_customer_skewed_sales(spark), "track_id", "tranx_date")
    )
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


def test_salt_bucket_count_scales_with_key_frequency(spark):
    keys_df = spark.range(1_000_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 7 = 0 THEN 7 ELSE id END AS key"
    )
    hot_keys = HotKeys.find(keys_df, ["key"])
    probe_df = create_df(spark, "key bigint", [(None,), (7,), (8,)])
    assert dict(probe_df.select("key", hot_keys.lanes()).collect()) == {
        None: 16,
        7: 4,
        8: 1,
    }
    assert not HotKeys.find(spark.range(1_000_000), ["id"])


@pytest.mark.parametrize(
    ("hot", "seconds"), [("0L", "id * 250"), ("NULL", "id % 60"), ("0L", "0")]
)
def test_gaps_avoid_partition_skew_for_hot_customer(spark, many_tasks, hot, seconds):
    assert (
        get_max_partition_share(
            with_gaps(generate_customer_skewed_sales(spark, hot, seconds)), "lag_diff"
        )
        < 0.1
    )


def test_purchase_days_avoid_partition_skew_for_hot_product(spark, many_tasks):
    days_df = purchase_days(
        generate_product_skewed_sales(spark),
        ["track_id", "product"],
        cluster_by="product",
    )
    assert get_max_partition_share(days_df, "gap") < 0.1


def test_hot_customer_product_key_is_deduplicated_by_day_before_sort(spark, many_tasks):
    sales_df = generate_customer_skewed_sales(spark).withColumn("product", lit("hot"))
    keys = ["track_id", "product"]
    days_df = purchase_days(sales_df, keys, cluster_by="product")
    assert re.search(
        r"rangepartitioning.*Exchange hashpartitioning[^\n]*day.*HashAggregate",
        get_physical_plan(days_df),
        re.DOTALL,
    )
    assert_same_rows(days_df, purchase_days(sales_df, keys))


def test_lookback_metrics_avoid_partition_skew_for_hot_customer(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 10**7)
    assert (
        get_max_partition_share(
            compute_lookback_metrics(generate_customer_skewed_sales(spark)),
            "prior_recency",
        )
        < 0.1
    )


def test_skew_join_distributes_hot_key_across_partitions(spark, many_tasks):
    lookup_df = spark.range(5004).selectExpr("id AS track_id", "string(id) AS name")
    assert (
        get_max_partition_share(
            generate_customer_skewed_sales(spark).join(lookup_df, "track_id", "left"),
            "name",
        )
        > 0.33
    )
    assert (
        get_max_partition_share(
            skew_join(generate_customer_skewed_sales(spark), lookup_df, ["track_id"]),
            "name",
        )
        < 0.1
    )


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how, null_safe):
    skewed_df = create_df(
        spark,
        "key int, line int",
        [([None, 1, 2, line][line % 4], line) for line in range(200)],
    )
    lookup_df = create_df(
        spark,
        "key bigint, name string",
        [(None, "null"), (1, "a"), (1, "b"), (7, "c"), (2**32 + 2, "d")],
    )
    salted_df = skew_join(skewed_df, lookup_df, ["key"], how, null_safe=null_safe)
    assert "_salt" in get_physical_plan(
        salted_df
    ) and "Broadcast" not in get_physical_plan(salted_df)
    assert_same_rows(
        salted_df, join_on(skewed_df, lookup_df, ["key"], how, null_safe=null_safe)
    )


def test_broadcast_check_uses_uncompressed_size(spark):
    assert fits_broadcast(
        spark.range(1000).selectExpr("id", "repeat('x', 1000) AS text")
    )
    assert not fits_broadcast(
        spark.range(1000).selectExpr("id", "repeat('x', 100000) AS text")
    )
    assert not fits_broadcast(spark.range(10_000_000))


@pytest.fixture(scope="module")
def ranked_rows():
    """Return (group, line, value) rows and a mapping of each group to its rows sorted by descending value."""
    rng = Random(1)
    rows = [
        (rng.choice(["hot", "hot", "", None]), line, rng.randrange(-9, 50))
        for line in range(3000)
    ]
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (-row[2], row[1])):
        groups[row[0]].append(row)
    return rows, groups


def test_running_totals_accumulate_across_partitions(spark, either_size, ranked_rows):
    rows, groups = ranked_rows
    df = create_df(spark, "name string, line int, value int", rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    totals_df = with_running_totals(
        df, [desc("value"), asc("line")], {"value": col("value")}, ["name"]
    )
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    actual = collect_by_key(totals_df, "line")
    for group in groups.values():
        expected_totals = list(accumulate(value for _, _, value in group))
        assert [
            actual[line]["running_value"] for _, line, _ in group
        ] == expected_totals
        assert {actual[line]["total_value"] for _, line, _ in group} == {
            expected_totals[-1]
        }


@pytest.mark.parametrize("count", [3, 1200])
def test_top_n_per_group(spark, ranked_rows, count):
    rows, groups = ranked_rows
    df = create_df(spark, "name string, line int, value int", rows)
    top_df = top_n_per_group(df, ["name"], [desc("value"), asc("line")], count)
    expected = {
        (*row, rank)
        for group in groups.values()
        for rank, row in enumerate(group[:count], start=1)
    }
    assert set(map(tuple, top_df.collect())) == expected
