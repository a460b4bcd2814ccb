"""Customer clustering on recency, frequency and monetary value (RFM), as an alternative to rule-based scoring."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
    when,
)

from patronage.functions.scores import METRICS
from patronage.models import kmeans
from patronage.operators.ids import filter_identified
from patronage.operators.metrics import compute_metrics
from patronage.operators.windows import DateWindow
from patronage.sources.readers import create_literal_df
from patronage.sources.scratch import materialize
from patronage.sources.versions import VersionedFolder

COORDINATES = ("z_recency", "z_frequency", "z_monetary")

_COMPARISON_SCHEMA = """
    k int, cluster_id int, centre_recency double, centre_frequency double, centre_monetary double,
    customers bigint, within_ss double, variance_ratio double, chosen boolean
"""


def compute_clustering_metrics(
    transactions: DataFrame, window: DateWindow
) -> DataFrame:
    """Compute RFM metrics per identified customer, materialized because fitting makes several passes."""
    return materialize(
        compute_metrics(filter_identified(transactions), window, latency=False).select(
            "track_id", *METRICS
        )
    )


def on_log_scale(name: str) -> Column:
    """Apply ``log1p`` to a metric to reduce skew, treating null and negative values as 0."""
    return log1p(greatest(col(name).cast("double"), lit(0.0)))


@dataclass(frozen=True)
class LogScaler:
    """Standardizes each log-transformed metric using its mean and population standard deviation."""

    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def fit(cls, metrics: DataFrame) -> LogScaler:
        values = [on_log_scale(name) for name in METRICS]
        means = array(*(coalesce(avg(value), lit(0.0)) for value in values))
        stddevs = array(
            *(
                when(F.min(value) < F.max(value), stddev_pop(value)).otherwise(0)
                for value in values
            )
        )
        return cls(*metrics.agg(means, stddevs).first())

    def apply(self, metrics: DataFrame) -> DataFrame:
        """Return each ``track_id`` with its three z-scores. A zero-variance metric maps to 0."""
        z_scores = (
            ((on_log_scale(metric) - mean) / stddev if stddev else lit(0.0)).alias(name)
            for name, metric, mean, stddev in zip(
                COORDINATES, METRICS, self.means, self.deviations, strict=True
            )
        )
        return metrics.select("track_id", *z_scores)


@dataclass(frozen=True)
class ClusterModel:
    """A fitted scaler and cluster centres, numbered by ascending monetary value, that can also assign new customers."""

    scaling: LogScaler
    centres: Sequence[Sequence[float]]

    @classmethod
    def fit(cls, metrics: DataFrame, k: int = 5) -> ClusterModel:
        """Fit ``k`` clusters on materialized metrics, capping ``k`` at the number of distinct points."""
        scaler = LogScaler.fit(metrics)
        points = scaler.apply(metrics)
        k = kmeans.count_distinct_points(points, COORDINATES, enough=k)
        clusters = kmeans.fit(points, COORDINATES, [k])[k] if k else []
        return cls(scaler, [list(cluster.centre) for cluster in clusters])

    def assign(self, metrics: DataFrame) -> DataFrame:
        """Return each customer's z-scores and ``cluster_id``."""
        assigned = kmeans.assign(
            self.scaling.apply(metrics), COORDINATES, {len(self.centres): self.centres}
        )
        return assigned.select("track_id", *COORDINATES, "cluster_id")

    def save(self, spark: SparkSession, path: str) -> None:
        VersionedFolder(spark, path).save_note(asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClusterModel:
        params = VersionedFolder(spark, path).published().note
        return cls(LogScaler(**params["scaling"]), params["centres"])


def compare_cluster_counts(
    metrics: DataFrame, k_values: Sequence[int] = range(2, 9)
) -> DataFrame:
    """Fit and summarize clusters on materialized metrics for each k below the number of distinct points.

    ``chosen`` marks the k with the highest Calinski-Harabasz ``variance_ratio``. Ties go to the smaller k.
    """
    scaler = LogScaler.fit(metrics)
    points = scaler.apply(metrics)
    num_distinct = kmeans.count_distinct_points(
        points, COORDINATES, enough=max(k_values) + 1
    )
    fitted = kmeans.fit(
        points, COORDINATES, [k for k in sorted(k_values) if k < num_distinct]
    )

    # A standardized feature has a variance of 1, unless it is constant.
    variance = sum(1 for stddev in scaler.deviations if stddev)
    scores = {
        k: _calinski_harabasz_score(clusters, variance)
        for k, clusters in fitted.items()
    }
    best_k = max(scores, key=scores.get, default=None)
    rows = [
        (
            k,
            cluster_id,
            *cluster.centre,
            cluster.size,
            cluster.within_ss,
            scores[k],
            k == best_k,
        )
        for k, clusters in fitted.items()
        for cluster_id, cluster in enumerate(clusters, start=1)
    ]
    return create_literal_df(metrics.sparkSession, rows, _COMPARISON_SCHEMA)


def _calinski_harabasz_score(
    clusters: Sequence[kmeans.Cluster], variance: float
) -> float:
    k = len(clusters)
    num_customers = sum(cluster.size for cluster in clusters)
    within_ss = sum(cluster.within_ss for cluster in clusters)
    return ((num_customers * variance - within_ss) / (k - 1)) / (
        within_ss / (num_customers - k)
    )
