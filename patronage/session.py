"""Spark session setup."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

TIME_ZONE_KEY = "spark.sql.session.timeZone"


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Resource sizing is left to ``spark-submit`` and the cluster's defaults."""
    builder = (
        SparkSession.builder.appName("patronage")
        .config(TIME_ZONE_KEY, "UTC")
        # Recording the Python call site of every column expression triples the time to build a plan.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(conf or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Set the session time zone to UTC, which this library assumes for all calendar dates."""
    spark.conf.set(TIME_ZONE_KEY, "UTC")


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config. The override is visible to other threads, so it must not affect results."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value != value:
            spark.conf.set(key, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, which is the useful upper limit for spreading a hot key."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
