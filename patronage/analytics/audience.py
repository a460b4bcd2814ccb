"""Build a win-back email audience with a random control group, and measure campaign uplift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    desc_nulls_last,
    lit,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from patronage.functions.text import lower_ascii, trim_ascii
from patronage.operators.followup import with_follow_up
from patronage.operators.latest import first_per_key
from patronage.operators.ranking import with_running_totals
from patronage.operators.windows import DateWindow
from patronage.sources.csv_tables import read_csv, write_csv
from patronage.sources.folders import Folder

CHURN_RISK_SUB_SEGMENTS = ("At Risk", "Cant Lose Them", "Hibernating")
EMAIL_PATTERN = r"\A[^@]++@[^@]++\z"


def build_email_audience(
    customers: DataFrame,
    members: DataFrame,
    sub_segments: Sequence[str] = CHURN_RISK_SUB_SEGMENTS,
) -> DataFrame:
    """Return the opted-in members in ``sub_segments``, deduplicated by email address.

    When members share an address, keep the one with the highest monetary value, breaking ties by smallest id.
    """
    opted_in = members.filter("opt_in").select(
        "customer_id",
        col("customer_id").cast("string").alias("track_id"),
        lower_ascii(trim_ascii(col("email"))).alias("email"),
    )
    candidates = (
        customers.filter(col("sub_segments").isin(*sub_segments))
        .join(opted_in.filter(col("email").rlike(EMAIL_PATTERN)), "track_id")
        .select("customer_id", "email", "sub_segments", "monetary_value")
    )
    return first_per_key(
        candidates, "email", [desc_nulls_last("monetary_value"), asc("customer_id")]
    )


def with_holdout(audience: DataFrame, campaign: str, one_in: int = 10) -> DataFrame:
    """Flag exactly one in ``one_in`` customers per sub-segment, rounded down, as ``holdout``.

    Sampling uses a hash of the campaign and customer id, so it is deterministic and independent of customer value.
    """
    sample_order = [xxhash64(lit(campaign), "customer_id"), col("customer_id")]
    ranked = with_running_totals(
        audience, sample_order, {"rows": lit(1)}, ["sub_segments"]
    )
    return ranked.select(
        *audience.columns,
        (col("running_rows") * one_in <= col("total_rows")).alias("holdout"),
    )


def export_campaign(audience: DataFrame, path: str, campaign: str) -> None:
    """Write ``<campaign>/mail``, partitioned by sub-segment, and ``<campaign>/control``, without email addresses.

    Both are published together. Re-exporting a campaign is rejected, so that nobody is emailed twice.
    """
    with Folder(audience.sparkSession, path).publishing(campaign) as staging:
        is_holdout = col("holdout")
        write_csv(
            audience.filter(~is_holdout).drop("holdout"),
            (staging / "mail").path,
            partition_by="sub_segments",
        )
        write_csv(
            audience.filter(is_holdout).drop("holdout", "email"),
            (staging / "control").path,
        )


def read_campaign_export(spark: SparkSession, path: str, campaign: str) -> DataFrame:
    """Read each exported ``customer_id`` with its ``sub_segments`` and ``holdout`` as of export time."""
    schemas = {
        "mail": "customer_id bigint, email string, monetary_value double, sub_segments string",
        "control": "customer_id bigint, sub_segments string, monetary_value double",
    }
    mail, control = (
        read_csv(spark, (Folder(spark, path) / campaign / group).path, schema).select(
            "customer_id", "sub_segments", lit(group == "control").alias("holdout")
        )
        for group, schema in schemas.items()
    )
    return mail.union(control)


def uplift(
    audience: DataFrame, sales: DataFrame, window: DateWindow, days: int = 90
) -> DataFrame:
    """Compute mailed and control conversion rates per sub-segment over the ``days`` after the window.

    ``uplift`` is the difference between the rates; a value below twice its ``standard_error`` may be due to chance.
    Both columns are null when there is no control group.
    """
    join_keys = {
        "track_id": col("customer_id").cast("string"),
        "end_date": window.end_date,
    }
    agg_exprs = []
    for name, in_group in {
        "mailed": ~col("holdout"),
        "control": col("holdout"),
    }.items():
        returned = when(in_group, col("returned").cast("int"))
        agg_exprs += [count(returned).alias(name), avg(returned).alias(f"{name}_rate")]
    rates = (
        with_follow_up(audience.withColumns(join_keys), sales, [window], days)
        .groupBy("sub_segments")
        .agg(*agg_exprs)
    )

    mailed_rate = col("mailed_rate")
    control_rate = col("control_rate")
    variances = (
        try_divide(mailed_rate * (1 - mailed_rate), "mailed"),
        try_divide(control_rate * (1 - control_rate), "control"),
    )
    return rates.withColumns(
        {"uplift": mailed_rate - control_rate, "standard_error": sqrt(sum(variances))}
    )
