"""DuckDB reference SQL for the reports."""

from string import ascii_lowercase, ascii_uppercase

from patronage.queries.periods import BASELINE_YEAR
from patronage.queries.sql_parts import (
    IN_REPORTING_YEAR,
    METRICS,
    PURCHASES,
    SCORED_YEAR,
    SNAPSHOTS,
    cents,
    cutpoints,
    last_days,
    metric_table_sql,
    money_sql,
    scored,
    trim_sql,
)

_BASELINE_METRICS = metric_table_sql(window=BASELINE_YEAR)
_IDENTIFIED_DATED_PURCHASES = (
    "(SELECT * FROM purchases WHERE customer_id IS NOT NULL AND tranx_date IS NOT NULL)"
)

SEGMENT_SPELLS = f"""
    SELECT track_id, min(end_date) AS valid_from,
        CASE WHEN month(max(end_date)) < 12 THEN CAST(max(end_date) + INTERVAL 1 MONTH AS DATE) END AS valid_to,
        sub_segments, lag(sub_segments) OVER (PARTITION BY track_id ORDER BY min(end_date)) AS previous_sub_segments,
        CAST(count(*) AS INTEGER) AS snapshot_count
    FROM (
        SELECT *, month(end_date) - row_number() OVER (PARTITION BY track_id, sub_segments ORDER BY end_date) AS island
        FROM {SNAPSHOTS})
    GROUP BY track_id, sub_segments, island"""


def _transitions_sql(from_scores: str, to_scores: str) -> str:
    return f"""
        SELECT coalesce(was.sub_segments, 'Absent') AS from_label, coalesce(now.sub_segments, 'Absent') AS to_label,
            count(*) AS customers, count(*) / sum(count(*)) OVER (PARTITION BY from_label) AS share,
            sum(coalesce({cents("now.monetary_value")}, 0) - coalesce({cents("was.monetary_value")}, 0)) / 100
                AS monetary_change
        FROM {from_scores} AS was FULL JOIN {to_scores} AS now USING (track_id)
        WHERE track_id IS NOT NULL GROUP BY from_label, to_label"""


def _filtered_year_scores_sql(condition: str) -> str:
    return scored(metric_table_sql(f"(SELECT * FROM {PURCHASES} WHERE {condition})"))


SEGMENT_MIGRATION = _transitions_sql(scored(_BASELINE_METRICS), SCORED_YEAR)
REFUND_SENSITIVITY = _transitions_sql(
    SCORED_YEAR, _filtered_year_scores_sql("gross_amount >= 0 OR gross_amount IS NULL")
)

LATE_ARRIVAL_IMPACT = " UNION ALL ".join(
    f"""SELECT {days} AS days_waited, count(*) AS customers,
        CAST(sum(final.frequency - coalesce(early.frequency, 0)) AS BIGINT) AS missing_rows,
        count(*) - count(early.sub_segments) AS missing_customers,
        count(*) FILTER (early.sub_segments <> final.sub_segments) AS mislabelled_customers,
        (customers - missing_customers - mislabelled_customers) / customers AS settled_share
    FROM {SCORED_YEAR} AS final
    LEFT JOIN {_filtered_year_scores_sql(f"loaded_at <= DATE '2024-12-31' + {days}")} AS early USING (track_id)
    WHERE track_id IS NOT NULL HAVING count(*) > 0""" for days in (0, 1, 7, 30, 90)
)


def _next_cutpoint_sql(metric: str) -> str:
    cutpoints_sql = f"(SELECT unnest({cutpoints(metric)}) AS cut FROM customers)"
    return f"(SELECT min(cut) FROM {cutpoints_sql} WHERE cut >= own.{metric})"


_LAPSED = "(SELECT track_id, recency + days_left + 1 AS recency, frequency, monetary_value FROM distances)"

NEXT_SCORE_TARGETS = f"""
    WITH customers AS (SELECT * FROM {SCORED_YEAR}),
    distances AS (
        SELECT track_id, {METRICS}, rfm_score, sub_segments, {_next_cutpoint_sql("recency")} - recency AS days_left,
            {_next_cutpoint_sql("frequency")} + 1 - frequency AS rows_needed,
            round({_next_cutpoint_sql("monetary_value")} + 0.01 - monetary_value, 2) AS spend_needed
        FROM customers AS own)
    SELECT distances.* EXCLUDE (rows_needed, spend_needed),
        if(days_left IS NULL, NULL, lapsed.sub_segments) AS lapses_to, rows_needed, spend_needed
    FROM distances JOIN {scored(_LAPSED, baseline="customers")} AS lapsed USING (track_id)"""


def _horizon_scores_sql(days: int) -> str:
    return f"{scored(metric_table_sql(window=last_days(days)))} AS last_{days}"


_HORIZON_COLUMNS = ", ".join(
    f"""coalesce(last_{days}.frequency, 0) AS frequency_{days}, last_{days}.monetary_value AS monetary_value_{days},
    last_{days}.rfm_score AS rfm_score_{days}"""
    for days in (30, 90, 365)
)

MULTI_HORIZON_SCORES = f"""
    SELECT track_id, last_365.end_date, last_365.recency, {_HORIZON_COLUMNS}
    FROM {_horizon_scores_sql(365)} LEFT JOIN {_horizon_scores_sql(90)} USING (track_id) LEFT JOIN {_horizon_scores_sql(30)} USING (track_id)
    WHERE track_id IS NOT NULL"""

REVENUE_BY_PRIOR_SEGMENT = f"""
    SELECT CAST(date_trunc('month', tranx_date) AS DATE) AS tranx_month,
        if(customer_id IS NULL, 'Anonymous', coalesce(sub_segments, 'Unscored')) AS prior_label,
        count(*) AS row_count, count(DISTINCT customer_id) AS customers, {money_sql("sum(gross_amount)")} AS amount
    FROM purchases LEFT JOIN {SNAPSHOTS} ON track_id = CAST(customer_id AS VARCHAR)
        AND end_date = date_trunc('month', tranx_date - INTERVAL 1 MICROSECOND)
    WHERE year(tranx_date) = 2024 GROUP BY tranx_month, prior_label"""

SCORE_DRIFT = f"""
    WITH both_years AS (
        SELECT * FROM {scored(_BASELINE_METRICS)} UNION ALL SELECT * FROM {scored(metric_table_sql(), baseline=_BASELINE_METRICS)}),
    grid AS (
        SELECT metric, unnest([1, 2, 3, 4, 5]) AS score
        FROM (SELECT unnest(['recency', 'frequency', 'monetary_value']) AS metric)),
    counts AS (
        SELECT metric, score, count(*) FILTER (year(end_date) = 2023) AS baseline_customers,
            count(*) FILTER (year(end_date) = 2024) AS current_customers
        FROM grid LEFT JOIN both_years
            ON score = CASE metric WHEN 'recency' THEN r_score WHEN 'frequency' THEN f_score ELSE m_score END
        GROUP BY metric, score),
    shares AS (
        SELECT *,
            (baseline_customers + 0.5) / (sum(baseline_customers) OVER (PARTITION BY metric) + 2.5) AS baseline_share,
            (current_customers + 0.5) / (sum(current_customers) OVER (PARTITION BY metric) + 2.5) AS current_share,
            (current_share - baseline_share) * ln(current_share / baseline_share) AS drift
        FROM counts)
    SELECT *, sum(drift) OVER (PARTITION BY metric) AS stability_index FROM shares"""


def _outlier_threshold_sql(expr: str) -> str:
    return f"""(SELECT 3 * list_sort(list({expr}))[(count(*) * 95 + 99) // 100]
        FROM customers WHERE {expr} IS NOT NULL)"""


OUTLIER_ACCOUNTS = f"""
    WITH customers AS (
        SELECT *, abs({cents("monetary_value")}) AS size FROM {metric_table_sql()} WHERE track_id IS NOT NULL)
    SELECT * FROM (
        SELECT track_id, frequency, monetary_value, frequency > {_outlier_threshold_sql("frequency")} AS high_frequency,
            coalesce(size > {_outlier_threshold_sql("size")}, false) AS high_value,
            frequency / (SELECT sum(frequency) FROM customers) AS row_share
        FROM customers)
    JOIN (
        SELECT track_id, max(abs(gross_amount)) AS largest_amount
        FROM {PURCHASES} WHERE {IN_REPORTING_YEAR} GROUP BY track_id) USING (track_id)
    WHERE high_frequency OR high_value"""

POINT_IN_TIME_METRICS = f"""
    WITH instants AS (SELECT DISTINCT customer_id, tranx_date FROM {_IDENTIFIED_DATED_PURCHASES})
    SELECT now.customer_id, now.tranx_date,
        CAST(CAST(now.tranx_date AS DATE) - CAST(max(earlier.tranx_date) AS DATE) AS INTEGER) AS prior_recency,
        count(*) FILTER (earlier.tranx_date >= now.tranx_date - INTERVAL 365 DAY) AS prior_frequency,
        {money_sql("sum(gross_amount) FILTER (earlier.tranx_date >= now.tranx_date - INTERVAL 365 DAY)")} AS prior_amount
    FROM instants AS now LEFT JOIN purchases AS earlier
        ON earlier.customer_id = now.customer_id AND earlier.tranx_date < now.tranx_date
    GROUP BY now.customer_id, now.tranx_date"""

COHORT_RETENTION = f"""
    WITH firsts AS (
        SELECT customer_id, CAST(date_trunc('month', min(tranx_date)) AS DATE) AS cohort_month
        FROM {_IDENTIFIED_DATED_PURCHASES} GROUP BY customer_id)
    SELECT cohort_month, CAST(date_diff('month', cohort_month, CAST(tranx_date AS DATE)) AS INTEGER) AS months_since,
        cohort_size, count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
        count(*) AS row_count, {money_sql("sum(gross_amount)")} AS amount
    FROM {_IDENTIFIED_DATED_PURCHASES}
    JOIN (SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM firsts) USING (customer_id)
    GROUP BY cohort_month, months_since, cohort_size"""

OVERDUE_CUSTOMERS = f"""
    WITH days AS (
        SELECT *, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap
        FROM (SELECT DISTINCT customer_id, CAST(tranx_date AS DATE) AS day
            FROM {_IDENTIFIED_DATED_PURCHASES} WHERE tranx_date <= DATE '2024-12-31')),
    rhythm AS (
        SELECT customer_id, count(*) AS purchase_days, max(day) AS last_day,
            CAST(DATE '2024-12-31' - last_day AS INTEGER) AS recency,
            (last_day - min(day)) / (count(*) - 1) AS mean_gap, CAST(max(gap) AS INTEGER) AS longest_gap,
            recency / mean_gap AS overdue_ratio
        FROM days GROUP BY customer_id HAVING count(*) >= 3)
    SELECT rhythm.*, sub_segments FROM rhythm LEFT JOIN {SCORED_YEAR} ON track_id = CAST(customer_id AS VARCHAR)
    WHERE rhythm.recency > 2 * mean_gap"""

PRODUCT_REPURCHASE_CYCLE = f"""
    WITH days AS (
        SELECT *, CAST(day - lag(day) OVER (PARTITION BY product, customer_id ORDER BY day) AS INTEGER) AS gap
        FROM (SELECT DISTINCT sku AS product, customer_id, CAST(tranx_date AS DATE) AS day
            FROM {_IDENTIFIED_DATED_PURCHASES} WHERE sku IS NOT NULL))
    SELECT product, count(DISTINCT customer_id) AS buyers,
        count(DISTINCT customer_id) FILTER (gap IS NOT NULL) AS repeat_buyers,
        count(gap) AS gap_count, avg(gap) AS mean_gap,
        list_sort(list(gap) FILTER (gap IS NOT NULL))[(count(gap) + 1) // 2] AS median_gap,
        list_sort(list(gap) FILTER (gap IS NOT NULL))[(count(gap) * 9 + 9) // 10] AS p90_gap
    FROM days GROUP BY product"""

REVENUE_CONCENTRATION = f"""
    WITH ranked AS (
        SELECT *, {cents("monetary_value")} AS own, row_number() OVER by_value AS value_rank,
            sum(own) OVER by_value AS so_far, sum(own) OVER () AS whole
        FROM {metric_table_sql()} WHERE track_id IS NOT NULL AND monetary_value > 0
        WINDOW by_value AS (ORDER BY monetary_value DESC, track_id))
    SELECT track_id, monetary_value, value_rank, so_far / whole AS cumulative_share,
        CASE WHEN (so_far - own) * 100 < whole * 80 THEN 'A' WHEN (so_far - own) * 100 < whole * 95 THEN 'B'
            ELSE 'C' END AS value_class
    FROM ranked"""

TOP_CUSTOMERS_PER_SEGMENT = f"""
    SELECT sub_segments, CAST(row_number() OVER (
            PARTITION BY sub_segments ORDER BY monetary_value DESC, frequency DESC, track_id) AS INTEGER) AS value_rank,
        track_id, {METRICS}, rfm_score, segments
    FROM {SCORED_YEAR} WHERE track_id IS NOT NULL AND monetary_value IS NOT NULL QUALIFY value_rank <= 100"""

SEGMENT_MARKET_ROLLUP = f"""
    SELECT CAST(grouping(segments, organization, country) AS INTEGER) AS rolled_up, segments, organization, country,
        count(DISTINCT customer_id) AS customers, count(*) AS row_count, {money_sql("sum(gross_amount)")} AS amount
    FROM {PURCHASES} JOIN {SCORED_YEAR} USING (track_id) WHERE {IN_REPORTING_YEAR}
    GROUP BY CUBE (segments, organization, country) HAVING count(*) > 0"""

SEGMENT_CATEGORY_AFFINITY = f"""
    WITH labelled AS (
        SELECT *, count(DISTINCT track_id) OVER (PARTITION BY sub_segments) AS segment_size,
            count(DISTINCT track_id) OVER (PARTITION BY category) / count(DISTINCT track_id) OVER () AS overall
        FROM {PURCHASES} JOIN {SCORED_YEAR} USING (track_id) LEFT JOIN assortment USING (sku)
        WHERE {IN_REPORTING_YEAR})
    SELECT sub_segments, category, count(DISTINCT track_id) AS buyers, {money_sql("sum(gross_amount)")} AS amount,
        buyers / segment_size AS penetration, penetration / overall AS lift
    FROM labelled GROUP BY sub_segments, category, segment_size, overall"""

SEGMENT_FORWARD_VALUE = f"""
    WITH future AS (
        SELECT * FROM {PURCHASES} WHERE tranx_date > DATE '2024-12-31' AND tranx_date <= DATE '2025-03-31'),
    outcomes AS (
        SELECT sub_segments, count(DISTINCT track_id) AS customers,
            count(DISTINCT customer_id) AS returning_customers, {money_sql("sum(gross_amount)")} AS future_amount
        FROM {SCORED_YEAR} LEFT JOIN future USING (track_id) WHERE track_id IS NOT NULL GROUP BY sub_segments)
    SELECT sub_segments, customers, returning_customers, returning_customers / customers AS return_rate,
        return_rate / nullif(sum(returning_customers) OVER () / sum(customers) OVER (), 0) AS lift,
        future_amount, CAST(future_amount AS DOUBLE) / customers AS amount_per_customer
    FROM outcomes"""

UNSCORED_MEMBERS = f"""
    SELECT customer_id,
        CASE WHEN bool_or(tranx_date < DATE '2024-01-01') THEN 'lapsed'
            WHEN bool_or(tranx_date > DATE '2024-12-31') THEN 'later'
            WHEN count(line_id) > 0 THEN 'undated' ELSE 'never' END AS status,
        count(*) FILTER (tranx_date < DATE '2024-01-01') AS earlier_rows,
        {money_sql("sum(gross_amount) FILTER (tranx_date < DATE '2024-01-01')")} AS earlier_amount,
        CAST(DATE '2024-12-31' - CAST(max(tranx_date) FILTER (tranx_date < DATE '2024-01-01') AS DATE) AS INTEGER)
            AS recency
    FROM loyalty_members LEFT JOIN purchases USING (customer_id)
    GROUP BY customer_id HAVING count(*) FILTER ({IN_REPORTING_YEAR}) = 0"""

# Exact distinct counts that approx_active_customers estimates.
EXACT_ACTIVE_CUSTOMERS = f"""
    WITH calendar AS (
        SELECT organization, DATE '2024-01-01' + CAST(unnest(range(366)) AS INTEGER) AS end_day
        FROM (SELECT DISTINCT org_code AS organization FROM {_IDENTIFIED_DATED_PURCHASES}))
    SELECT organization, end_day, count(*) FILTER (day = end_day) AS day_rows,
        count(DISTINCT customer_id) FILTER (day > end_day - 30) AS customers_30,
        count(DISTINCT customer_id) FILTER (day > end_day - 90) AS customers_90,
        count(DISTINCT customer_id) FILTER (day > end_day - 365) AS customers_365
    FROM calendar LEFT JOIN (SELECT *, CAST(tranx_date AS DATE) AS day FROM {_IDENTIFIED_DATED_PURCHASES})
        ON organization IS NOT DISTINCT FROM org_code AND day <= end_day
    GROUP BY organization, end_day"""

# Expected rows of winback_audience_export before control group assignment.
WINBACK_CANDIDATES = f"""
    WITH addresses AS (
        SELECT customer_id, translate({trim_sql("email")}, '{ascii_uppercase}', '{ascii_lowercase}') AS email
        FROM loyalty_members WHERE opt_in)
    SELECT customer_id, email, sub_segments, monetary_value
    FROM addresses JOIN {SCORED_YEAR} ON track_id = CAST(customer_id AS VARCHAR)
    WHERE sub_segments IN ('At Risk', 'Cant Lose Them', 'Hibernating')
        AND email LIKE '_%@_%' AND email NOT LIKE '%@%@%'
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY monetary_value DESC NULLS LAST, customer_id) = 1"""
