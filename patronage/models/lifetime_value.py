"""Discounted customer lifetime value: expected purchase days times expected spend per purchase day."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    coalesce,
    count,
    datediff,
    exp,
    expr,
    floor,
    get,
    greatest,
    lit,
    log,
    try_divide,
    var_pop,
    var_samp,
    when,
)

from patronage.functions.constants import constant_array
from patronage.functions.money import exact_mean, exact_total, round_to_cents
from patronage.functions.scores import UNSCORED
from patronage.models.repeat_buying import (
    RepeatBuyingModel,
    aggregate_daily_spend,
    compute_purchase_histories,
)
from patronage.operators.ids import with_string_id
from patronage.operators.windows import DateWindow
from patronage.sources.scratch import materialize

SHARED_ACCOUNTS = "Shared Accounts"
# A higher average of rows per calendar day indicates a shared account (e.g. for walk-ins), not an individual.
SHARED_ACCOUNT_ROWS_PER_DAY = 2.0

_DAYS_PER_QUARTER = 365.25 / 4
# The model is backtested on the window's last days, with customers bucketed by inactivity in periods of this length.
_HOLDOUT_DAYS = 91
_INACTIVITY_PERIODS = 5
# Pseudo-count added to each bucket's actual and predicted purchase days, to limit the correction for small buckets.
_PRIOR_DAYS = 10.0


@dataclass(frozen=True)
class ForecastConfig:
    """Forecast horizon and valuation settings.

    Attributes:
        quarters: the length of the horizon.
        discount_rate: the annual rate. A quarter's spend is discounted from the middle of the quarter.
        margin: the share of revenue that counts as value.
    """

    quarters: int = 12
    discount_rate: float = 0.10
    margin: float = 1.0

    def horizon_weights(
        self, seasonality: Sequence[float] = (1.0,) * 4
    ) -> dict[float, float]:
        """Return weights that convert cumulative purchases at each quarter end into a discounted total.

        ``seasonality`` holds the seasonal factors of the next four quarters, relative to an average quarter.
        """
        discounts = [
            seasonality[n % 4] * (1 + self.discount_rate) ** -((n + 0.5) / 4)
            for n in range(self.quarters)
        ]
        pairs = zip(discounts, [*discounts[1:], 0.0], strict=True)
        return {
            quarter * _DAYS_PER_QUARTER: current - next_
            for quarter, (current, next_) in enumerate(pairs, start=1)
        }


def lifetime_values(
    sales: DataFrame, window: DateWindow, config: ForecastConfig = ForecastConfig()
) -> DataFrame:
    """Forecast the value after the window of each customer who purchased within it.

    The repeat-buying model provides ``p_alive`` and ``discounted_days``, the discounted purchase days if active.
    ``spend_per_day`` is the customer's mean, shrunk towards the global mean when they have few purchase days.
    ``lifetime_value`` is the product of the three. ``value_at_risk`` is the additional value if a currently active
    customer did not churn within the horizon; it is zero for a customer who has certainly churned.

    A ``shared_account`` is excluded from the fit and has no value at risk. Do not use the results for budgeting
    unless ``converged`` is true.
    """
    amount = F.col("amount").cast("double")
    daily_spend = materialize(aggregate_daily_spend(sales, window))
    histories = materialize(
        compute_purchase_histories(
            daily_spend,
            window,
            _is_shared_account(window).alias("shared_account"),
            F.sum(amount).alias("spent"),
            count(log(amount)).alias("log_count"),
            avg(log(amount)).alias("log_mean"),
            var_samp(log(amount)).alias("log_variance"),
        )
    )
    individuals = histories.filter("NOT shared_account")
    model = RepeatBuyingModel.fit(individuals)
    weights = config.horizon_weights(_compute_seasonal_factors(daily_spend, window))
    estimates = with_string_id(histories).select(
        "track_id",
        (
            model.p_alive() * _compute_inactivity_correction(model, daily_spend, window)
        ).alias("p_alive"),
        model.days_if_active(weights).alias("discounted_days"),
        model.days_if_staying(weights).alias("days_if_staying"),
        _credibility_weighted_spend(individuals).alias("spend_per_day"),
        "shared_account",
        lit(model.converged).alias("converged"),
    )
    value_per_day = F.col("p_alive") * F.col("spend_per_day") * config.margin
    lost_days = expr(
        "IF(shared_account, 0, greatest(days_if_staying - discounted_days, 0))"
    )
    columns = {
        "lifetime_value": value_per_day * F.col("discounted_days"),
        "value_at_risk": value_per_day * lost_days,
    }
    return estimates.withColumns(
        {name: round_to_cents(col) for name, col in columns.items()}
    ).drop("days_if_staying")


def _is_shared_account(window: DateWindow) -> Column:
    """Return an aggregate expression over a customer's daily rows that flags shared accounts.

    The window counts as at least a year, since one large basket could exceed the threshold in a short window.
    """
    calendar_days = greatest(datediff(window.end_date, window.start_date), lit(365))
    return F.sum("row_count") > calendar_days * SHARED_ACCOUNT_ROWS_PER_DAY


def _compute_seasonal_factors(
    daily_spend: DataFrame, window: DateWindow
) -> list[float]:
    """Return factors for the next four quarters: past purchase days relative to their centred annual moving average.

    Requires two years of history; otherwise every factor is 1.
    """
    quarters_ago = floor(datediff(window.end_date, "day") / _DAYS_PER_QUARTER).alias(
        "quarters_ago"
    )
    counts = dict(
        daily_spend.groupBy(quarters_ago).count().filter("quarters_ago < 8").collect()
    )
    if len(counts) < 8 or (window.end - window.start).days < 2 * 364:
        return [1.0] * 4
    totals = {
        n: (counts[n - 2] + counts[n + 2]) / 2
        + counts[n - 1]
        + counts[n]
        + counts[n + 1]
        for n in (3, 2, 5, 4)
    }
    shares = [counts[n] / annual_total for n, annual_total in totals.items()]
    return [4 * share / sum(shares) for share in shares]


def _compute_inactivity_correction(
    model: RepeatBuyingModel, daily_spend: DataFrame, window: DateWindow
) -> Column:
    """Return the ratio of actual to predicted purchases for the customer's inactivity bucket, capped at 1.

    The model assumes one-time buyers never churn, so it heavily overpredicts for long-inactive customers. Ratios are
    normalized by that of recent repeat buyers, which cancels out the seasonality of the holdout period.
    """
    if not window.end or (window.end - window.start).days < 2 * _HOLDOUT_DAYS:
        return lit(1.0)
    periods = f"least((observed_age - last_age) DIV {_HOLDOUT_DAYS}, {_INACTIVITY_PERIODS - 1})"
    inactivity_bucket = expr(f"int(2 * {periods} + int(repeat_days = 0))")

    calibration = replace(window, end=window.end - timedelta(_HOLDOUT_DAYS))
    in_calibration = F.col("day") <= calibration.end_date
    histories = compute_purchase_histories(
        daily_spend.filter(in_calibration),
        calibration,
        _is_shared_account(calibration).alias("shared"),
    )
    holdout_counts = daily_spend.filter(~in_calibration).groupBy("track_id").count()
    outcomes = model.predict(histories.filter("NOT shared"), _HOLDOUT_DAYS).join(
        holdout_counts, "track_id", "left"
    )
    totals = (
        outcomes.groupBy(inactivity_bucket)
        .agg(F.sum("count"), F.sum("expected_days"))
        .collect()
    )

    by_bucket = {bucket: (actual or 0, expected) for bucket, actual, expected in totals}
    buckets = [
        by_bucket.get(bucket, (0, 0.0)) for bucket in range(2 * _INACTIVITY_PERIODS)
    ]
    seasonal_factor = (buckets[0][0] + _PRIOR_DAYS) / (buckets[0][1] + _PRIOR_DAYS)
    ratios = (
        (actual + _PRIOR_DAYS) / (seasonal_factor * expected + _PRIOR_DAYS)
        for actual, expected in buckets
    )
    return get(
        constant_array([round(min(ratio, 1.0), 9) for ratio in ratios], "double"),
        inactivity_bucket,
    )


def _credibility_weighted_spend(histories: DataFrame) -> Column:
    """Estimate spend per purchase day using Buhlmann credibility.

    The global mean has a weight of (within-customer variance / between-customer variance) days. The estimate is
    computed on the log scale so that mistyped amounts cannot dominate, then rescaled to match actual total spend.
    Shared accounts are not comparable to other customers, so they keep their own mean.
    """
    global_mean, within_var, var_of_means, mean_inverse_count = histories.agg(
        avg("log_mean"),
        avg("log_variance"),
        var_pop("log_mean"),
        avg(try_divide(lit(1), "log_count")),
    ).first()
    between_var = var_of_means - within_var * mean_inverse_count if within_var else 0.0
    prior_days = within_var / between_var if between_var > 0 else 1.0
    log_total = coalesce(F.col("log_mean") * F.col("log_count"), lit(0.0))
    shrunk_mean = exp(
        (log_total + prior_days * (global_mean or 0.0))
        / (F.col("log_count") + prior_days)
    )
    purchase_days = F.col("repeat_days") + 1
    (scale,) = histories.agg(
        try_divide(F.sum("spent"), F.sum(shrunk_mean * purchase_days))
    ).first()
    spend = when(F.col("shared_account"), F.col("spent") / purchase_days).otherwise(
        shrunk_mean * (scale or 0.0)
    )
    return greatest(spend, lit(0.0))


def value_by_sub_segment(
    values: DataFrame, customers: DataFrame, win_back_rate: float = 0.05
) -> DataFrame:
    """Aggregate lifetime values by the sub-segments in ``customers``, labelling unmatched customers ``Unscored``.

    ``retention_budget`` is the break-even spend for a campaign that recovers ``win_back_rate`` of the value at
    risk. Shared accounts cannot be targeted by campaigns, so they are reported in a separate row.
    """
    value = F.col("lifetime_value")
    totals = (
        values.join(customers.select("track_id", "sub_segments"), "track_id", "left")
        .fillna({"sub_segments": UNSCORED})
        .withColumn(
            "sub_segments",
            when(F.col("shared_account"), SHARED_ACCOUNTS).otherwise(
                F.col("sub_segments")
            ),
        )
        .groupBy("sub_segments")
        .agg(
            count("*").alias("customers"),
            F.round(F.sum("p_alive"), 2).alias("expected_active_customers"),
            exact_mean(value).alias("avg_lifetime_value"),
            exact_total(value).alias("total_lifetime_value"),
            exact_total(F.col("value_at_risk")).alias("value_at_risk"),
            bool_and("converged").alias("converged"),
        )
    )
    # A single-partition window is safe here: there is only one row per sub-segment.
    grand_total = F.sum("total_lifetime_value").over(Window.partitionBy(lit(0)))
    return totals.withColumns(
        {
            "value_share": try_divide("total_lifetime_value", grand_total),
            "retention_budget": round_to_cents(F.col("value_at_risk") * win_back_rate),
        }
    )
