"""Test k-means clustering against brute-force distance calculations."""

import numpy as np
import pandas as pd
import pytest

from patronage.errors import ConvergenceError
from patronage.functions.scores import METRICS, SCORES
from patronage.models import kmeans
from patronage.models.clusters import COORDINATES, ClusterModel, compare_cluster_counts
from patronage.queries import learning
from patronage.queries.sql_parts import SCORED_YEAR
from tests.support import (
    collect_column_by_key,
    create_df,
    collect_rows,
    run_duckdb_query,
)

METRIC_SCHEMA = "track_id string, recency int, frequency bigint, monetary_value double"
CENTRE_COLUMNS = ["centre_recency", "centre_frequency", "centre_monetary"]


@pytest.fixture(scope="module")
def customers(odd_dir):
    rows = run_duckdb_query(
        odd_dir, f"SELECT * FROM {SCORED_YEAR} WHERE track_id IS NOT NULL"
    )
    return pd.DataFrame(rows).set_index("track_id").sort_index()


@pytest.fixture(scope="module")
def points(customers):
    log_metrics = np.log1p(
        customers[list(METRICS)].astype(float).fillna(0).clip(lower=0).to_numpy()
    )
    return (log_metrics - log_metrics.mean(axis=0)) / log_metrics.std(axis=0)


def squared_distances(points, centroids):
    return ((points[:, None] - np.asarray(centroids)) ** 2).sum(axis=2)


def spread(points, labels):
    """Return the within-cluster sum of squares for the given labels."""
    return (
        (
            points
            - pd.DataFrame(points)
            .groupby(np.asarray(labels))
            .transform("mean")
            .to_numpy()
        )
        ** 2
    ).sum()


def test_five_clusters_have_no_higher_inertia_than_rule_based_groups(
    spark, odd_dir, customers, points
):
    actual = (
        learning.rfm_clusters(spark, odd_dir)
        .toPandas()
        .set_index("track_id")
        .sort_index()
    )
    assert list(actual.index) == list(customers.index)
    assert actual[list(COORDINATES)].to_numpy() == pytest.approx(points, abs=1e-9)

    centroids = actual.groupby("cluster_id").mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids["z_monetary"].is_monotonic_increasing
    )
    assert (
        squared_distances(points, centroids).argmin(axis=1) + 1 == actual["cluster_id"]
    ).mean() >= 0.98
    assert spread(points, actual["cluster_id"]) <= min(
        spread(points, customers[name]) for name in (*SCORES, "segments")
    )


def test_cluster_count_selection_profiles_each_k_and_maximizes_variance_ratio(
    spark, odd_dir, points
):
    actual = learning.cluster_count_selection(spark, odd_dir).toPandas()
    expected_ratios = {}
    for k, clusters in actual.sort_values("cluster_id").groupby("k"):
        sq_distances = squared_distances(points, clusters[CENTRE_COLUMNS])
        labels = sq_distances.argmin(axis=1)
        min_sq_distances = sq_distances.min(axis=1)
        assert clusters["centre_monetary"].is_monotonic_increasing
        assert list(clusters["customers"]) == list(np.bincount(labels))
        assert list(clusters["within_ss"]) == pytest.approx(
            np.bincount(labels, min_sq_distances)
        )
        assert clusters[CENTRE_COLUMNS].values == pytest.approx(
            pd.DataFrame(points).groupby(labels).mean().values, abs=0.01
        )
        quantile_bins = (
            feature.argsort().argsort() * k // len(points) for feature in points.T
        )
        assert min_sq_distances.sum() <= min(
            spread(points, bins) for bins in quantile_bins
        )
        expected_ratios[k] = (
            ((points**2).sum() - min_sq_distances.sum())
            / (k - 1)
            / (min_sq_distances.sum() / (len(points) - k))
        )
    assert dict(
        zip(actual["k"], actual["variance_ratio"], strict=True)
    ) == pytest.approx(expected_ratios)
    assert list(expected_ratios) == [2, 3, 4, 5, 6, 7, 8] and set(
        actual["k"][actual["chosen"]]
    ) == {max(expected_ratios, key=expected_ratios.get)}


def test_clusters_do_not_depend_on_partitioning(spark, customers, tmp_path):
    metrics_df = spark.createDataFrame(
        customers.reset_index()[["track_id", *METRICS]].dropna(), METRIC_SCHEMA
    )
    ClusterModel.fit(metrics_df.repartition(5)).save(spark, tmp_path)
    loaded_model = ClusterModel.load(spark, tmp_path)
    refitted_model = ClusterModel.fit(metrics_df.coalesce(1))
    assert collect_column_by_key(
        loaded_model.assign(metrics_df), "cluster_id", "track_id"
    ) == collect_column_by_key(
        refitted_model.assign(metrics_df), "cluster_id", "track_id"
    )


@pytest.mark.parametrize(
    "values", [[5.0], [1.0, 2.0, 3.0], [0.0, 0.01, 0.02, 0.03, 1e9]]
)
def test_up_to_k_distinct_points_get_separate_clusters(spark, values):
    metrics_df = create_df(
        spark,
        METRIC_SCHEMA,
        [(f"{value}-{i}", 3, 1, value) for value in values for i in range(3)],
    )
    actual = collect_column_by_key(
        ClusterModel.fit(metrics_df).assign(metrics_df), "cluster_id", "track_id"
    )
    assert actual == {
        f"{value}-{i}": cluster_id
        for cluster_id, value in enumerate(values, 1)
        for i in range(3)
    }
    assert {
        row["k"] for row in collect_rows(compare_cluster_counts(metrics_df))
    } == set(range(2, len(values)))


def test_kmeans_raises_if_not_converged(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_PASSES", 1)
    with pytest.raises(ConvergenceError):
        kmeans.fit(
            spark.range(2000).selectExpr("sin(id) * 3 AS x", "cos(id * 7) * 3 AS y"),
            ["x", "y"],
            [5],
        )
