"""Test that approximate and sampled query results stay within tolerance of the exact results."""

import csv
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, count_if, explode

from patronage.analytics import audience
from patronage.analytics.reach import active_customers
from patronage.functions.scores import METRICS, SCORES, SUB_SEGMENT_BY_CODE
from patronage.operators.cutpoints import QUINTILES
from patronage.operators.group_quantiles import quantiles_by_group
from patronage.operators.quantiles import approximate_quantiles
from patronage.queries import reports, reports_sql, variants
from patronage.queries.sql_parts import metric_table_sql
from tests.support import (
    YEAR_WINDOW,
    assert_same_rows,
    collect_by_key,
    create_df,
    collect_rows,
    run_duckdb_query,
)


def get_rank_bounds(count, probability, rank_error):
    target_rank = math.ceil(probability * count)
    tolerance = math.ceil(rank_error * count)
    return max(1, target_rank - tolerance), min(count, target_rank + tolerance)


def assert_near_quintiles(estimates, values, rank_error):
    sorted_values = sorted(value for value in values if value is not None)
    assert list(estimates) == sorted(estimates)
    for probability, value in zip(QUINTILES, estimates, strict=True):
        min_rank, max_rank = get_rank_bounds(
            len(sorted_values), probability, rank_error
        )
        assert value in sorted_values[min_rank - 1 : max_rank]


@pytest.mark.parametrize("rank_error", [0.001, 0.05])
def test_sketches_merged_across_partitions_stay_within_rank_error(spark, rank_error):
    rng = Random(1)
    values = [round(rng.lognormvariate(3, 2), 2) for _ in range(60_000)] + [None]
    df = create_df(
        spark, "name string, value double", [(None, value) for value in values]
    ).repartition(40)
    global_result = approximate_quantiles(df, ["value"], QUINTILES, rank_error)["value"]
    (group_row,) = quantiles_by_group(
        df, ["name"], ["value"], QUINTILES, rank_error
    ).collect()
    for count, estimates in (global_result, group_row.value):
        assert count == 60_000
        assert_near_quintiles(estimates, values, rank_error)


def test_approx_cutpoints(spark, odd_dir):
    customers = run_duckdb_query(odd_dir, metric_table_sql())
    actual = collect_by_key(variants.approx_cutpoints(spark, odd_dir), "metric")
    for metric in METRICS:
        _, count, *cutpoints = actual[metric].values()
        assert count == sum(row[metric] is not None for row in customers)
        assert_near_quintiles(
            cutpoints, (row[metric] for row in customers), variants.RANK_ERROR
        )


def test_approx_scores_differ_only_near_cutpoints(spark, odd_dir):
    scored_df = variants.approx_rfm_scores(spark, odd_dir)
    exact_columns = ("track_id", "product", *METRICS)
    exact_sql = f"SELECT {', '.join(exact_columns)} FROM {metric_table_sql(dimensions=['product'])}"
    assert_same_rows(
        scored_df.select(*exact_columns), run_duckdb_query(odd_dir, exact_sql)
    )

    scored_rows = collect_rows(scored_df)
    for metric, score in zip(METRICS, SCORES, strict=True):
        sorted_values = sorted(
            row[metric] for row in scored_rows if row[metric] is not None
        )
        rank_bounds = [
            get_rank_bounds(len(sorted_values), probability, variants.RANK_ERROR)
            for probability in QUINTILES
        ]
        min_cutpoints, max_cutpoints = (
            [sorted_values[rank - 1] for rank in ranks]
            for ranks in zip(*rank_bounds, strict=True)
        )
        for row in scored_rows:
            value = math.inf if row[metric] is None else row[metric]
            quintile = 6 - row[score] if metric == "recency" else row[score]
            assert (
                bisect_left(max_cutpoints, value)
                < quintile
                <= bisect_left(min_cutpoints, value) + 1
            )
    assert all(
        row["sub_segments"]
        == SUB_SEGMENT_BY_CODE["".join(str(row[name]) for name in SCORES)]
        for row in scored_rows
    )


def test_approx_active_customers_on_edge_case_data(spark, odd_dir):
    actual = collect_by_key(
        reports.approx_active_customers(spark, odd_dir), "organization", "end_day"
    )
    expected = run_duckdb_query(odd_dir, reports_sql.EXACT_ACTIVE_CUSTOMERS)
    assert len(actual) == len(expected)
    for row in expected:
        approx_row = actual[row["organization"], row["end_day"]]
        assert approx_row["day_rows"] == row["day_rows"]
        for name in ("customers_30", "customers_90", "customers_365"):
            assert approx_row[name] == pytest.approx(row[name], rel=0.05)


def test_approx_active_customers_at_high_cardinality(spark):
    day_offsets = sorted(customer_id % 100 for customer_id in range(300_000))
    duplicated_df = spark.range(600_000).selectExpr(
        "id div 2 AS track_id",
        "'north' AS organization",
        "timestamp(date_add(DATE '2024-01-01', int(id div 2 % 100))) AS tranx_date",
    )
    for row in collect_rows(
        active_customers(duplicated_df, date(2024, 1, 1), date(2024, 5, 31), [1, 7, 45])
    ):
        end_offset = (row["end_day"] - date(2024, 1, 1)).days
        for window_days in (1, 7, 45):
            exact_count = bisect_right(day_offsets, end_offset) - bisect_right(
                day_offsets, end_offset - window_days
            )
            assert row[f"customers_{window_days}"] == pytest.approx(
                exact_count, rel=0.05
            )


def test_winback_audience_holds_out_ten_percent_per_sub_segment(spark, odd_dir):
    audience_df = reports.winback_audience_export(spark, odd_dir)
    assert_same_rows(
        audience_df.drop("holdout"),
        run_duckdb_query(odd_dir, reports_sql.WINBACK_CANDIDATES),
    )
    for _, segment_size, holdout_count in (
        audience_df.groupBy("sub_segments")
        .agg(F.count("*"), count_if("holdout"))
        .collect()
    ):
        assert holdout_count == segment_size // 10


@pytest.fixture(scope="module")
def candidates(spark):
    """Return win-back candidates with synthetic email addresses."""
    return spark.range(4009).selectExpr(
        "id AS customer_id",
        "concat('member', id, '@example.invalid') AS email",
        "if(id < 4000, 'At Risk', 'Hibernating') AS sub_segments",
        "double(id) AS monetary_value",
    )


def test_holdout_has_exact_size_and_is_uniform_and_deterministic(candidates):
    def get_holdout_ids(df, campaign):
        return {
            row["customer_id"]
            for row in collect_rows(audience.with_holdout(df, campaign))
            if row["holdout"]
        }

    holdout_ids = get_holdout_ids(candidates, "spring")
    bucket_counts = Counter(customer_id // 1000 for customer_id in holdout_ids)
    assert len(holdout_ids) == 400 and all(
        65 < count < 135 for count in bucket_counts.values()
    )
    assert get_holdout_ids(candidates.repartition(3), "spring") == holdout_ids
    assert len(get_holdout_ids(candidates, "autumn") & holdout_ids) < 80


def test_uplift_recovers_known_treatment_effect(spark, candidates):
    audience_df = candidates.withColumn("holdout", col("customer_id") < 400)
    buyers_df = audience_df.filter("customer_id % if(holdout, 10, 4) = 0").selectExpr(
        "customer_id AS track_id", "1.00 AS amount"
    )
    sales_df = buyers_df.withColumn(
        "tranx_date", explode(array_repeat(YEAR_WINDOW.closes_at + timedelta(90), 2))
    )
    actual = collect_by_key(
        audience.uplift(audience_df, sales_df, YEAR_WINDOW), "sub_segments"
    )
    expected = (
        3600,
        0.25,
        400,
        0.1,
        0.15,
        math.sqrt(0.25 * 0.75 / 3600 + 0.1 * 0.9 / 400),
    )
    assert tuple(actual["At Risk"].values())[1:] == pytest.approx(expected)
    assert tuple(actual["Hibernating"].values())[1:] == (9, 1 / 3, 0, None, None, None)


def test_uplift_groups_match_exported_audience(spark, odd_dir):
    buyers_sql = "SELECT customer_id FROM purchases WHERE tranx_date > DATE '2024-12-31' AND tranx_date <= DATE '2025-03-31'"
    buyer_ids = {row["customer_id"] for row in run_duckdb_query(odd_dir, buyers_sql)}
    outcomes_by_group = defaultdict(list)
    for row in collect_rows(reports.winback_audience_export(spark, odd_dir)):
        outcomes_by_group[
            row["sub_segments"], "control" if row["holdout"] else "mailed"
        ].append(row["customer_id"] in buyer_ids)
    actual = collect_by_key(reports.winback_uplift(spark, odd_dir), "sub_segments")
    assert set(actual) == {sub_segment for sub_segment, _ in outcomes_by_group}
    for (sub_segment, group), outcomes in outcomes_by_group.items():
        assert (actual[sub_segment][group], actual[sub_segment][f"{group}_rate"]) == (
            len(outcomes),
            sum(outcomes) / len(outcomes),
        )


def test_export_writes_control_group_separately_without_emails(candidates, tmp_path):
    def read_csv_rows(directory):
        return [
            row
            for file in directory.glob("*.csv")
            for row in csv.DictReader(file.read_text().splitlines())
        ]

    audience_df = audience.with_holdout(candidates, "spring")
    audience.export_campaign(audience_df, tmp_path, "spring")
    mailed_by_partition = {
        directory.name: read_csv_rows(directory)
        for directory in (tmp_path / "spring" / "mail").glob("sub_segments=*")
    }
    control_rows = read_csv_rows(tmp_path / "spring" / "control")
    assert {
        name.partition("=")[2]: len(rows) for name, rows in mailed_by_partition.items()
    } == {"At Risk": 3600, "Hibernating": 9}
    assert len(control_rows) == 400 and "email" not in control_rows[0]
    assert (
        len(
            {
                row["customer_id"]
                for rows in (control_rows, *mailed_by_partition.values())
                for row in rows
            }
        )
        == 4009
    )
    with pytest.raises(FileExistsError):
        audience.export_campaign(audience_df, tmp_path, "spring")
