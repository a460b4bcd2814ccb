"""DuckDB reference SQL for the segmentation steps. Randomly generated UIDs are excluded."""

from patronage.queries.sql_parts import (
    IN_REPORTING_YEAR,
    LABELS,
    METRICS,
    PURCHASES,
    SCORED_YEAR,
    SCORES,
    TILL_ENTRIES,
    cents,
    cutpoints,
    last_days,
    metric_table_sql,
    rounded_division_sql,
    scored,
    segment_table_sql,
    total,
)

TYPED_PROJECTION = f"""
    SELECT track_id, organization, amount, tranx_date, product, orders, country, customer_type FROM {TILL_ENTRIES}"""


def _coverage_sql(mode: str, window: str) -> str:
    in_window = "tranx_date BETWEEN start_date AND end_date"
    excluded_on_last_day = (
        "tranx_date > end_date AND CAST(tranx_date AS DATE) = end_date"
    )
    return f"""
        SELECT '{mode}' AS window_mode, start_date, end_date,
            count(line_id) FILTER (tranx_date IS NULL) AS undated_rows,
            count(*) FILTER (tranx_date < start_date) AS before_rows,
            count(*) FILTER ({in_window}) AS inside_rows,
            count(*) FILTER ({excluded_on_last_day}) AS last_day_rows,
            count(*) FILTER (tranx_date >= end_date + 1) AS after_rows,
            count(DISTINCT customer_id) FILTER ({in_window}) AS inside_customers,
            count(DISTINCT customer_id) FILTER ({in_window} OR {excluded_on_last_day}) - inside_customers AS missed_customers
        FROM {window} LEFT JOIN purchases ON true GROUP BY start_date, end_date"""


WINDOW_COVERAGE = f"""
    {_coverage_sql("dates", "(SELECT DATE '2024-01-01' AS start_date, DATE '2024-12-31' AS end_date)")}
    UNION ALL {_coverage_sql("days", last_days(90))}"""


def _gaps_sql(partition_keys: str) -> str:
    return f"""
        SELECT line_id, {partition_keys}, tranx_date, CAST(CAST(tranx_date AS DATE) - lag(CAST(tranx_date AS DATE))
            OVER (PARTITION BY {partition_keys} ORDER BY tranx_date, line_id) AS INTEGER) AS lag_diff
        FROM {PURCHASES}"""


PURCHASE_GAPS = _gaps_sql("track_id")
PRODUCT_PURCHASE_GAPS = _gaps_sql("track_id, product")

CUSTOMER_METRICS = f"SELECT * FROM {metric_table_sql()}"

METRIC_CUTPOINTS = " UNION ALL ".join(
    f"""SELECT '{metric}' AS metric, value_count, cuts[1] AS q20, cuts[2] AS q40, cuts[3] AS q60, cuts[4] AS q80
    FROM (SELECT count({metric}) AS value_count, CAST({cutpoints(metric)} AS DOUBLE[]) AS cuts FROM {metric_table_sql()})"""
    for metric in ("recency", "frequency", "monetary_value")
)

RFM_SCORES = f"""
    SELECT track_id, {METRICS}, {SCORES}, rfm_score, rfm_score_avg, final_rfm_score, segments FROM {SCORED_YEAR}"""

SUB_SEGMENT_LABELS = f"SELECT track_id, {LABELS} FROM {SCORED_YEAR}"

SEGMENT_SUMMARY = segment_table_sql()
SEGMENT_SUMMARY_BY_PRODUCT = segment_table_sql(dimensions=["product"])
SEGMENT_SUMMARY_BY_MARKET = segment_table_sql(dimensions=["country", "customer_type"])


def _cells(*dimensions: str) -> str:
    return f"""
        SELECT {", ".join(["segments", "sub_segments", *dimensions])}, {SCORES}, rfm_score_avg, start_date, end_date,
            count(track_id) AS total_customers, CAST(sum(recency) AS BIGINT) AS total_recency,
            CAST(sum(frequency) AS BIGINT) AS total_frequency, {total("monetary_value")} AS total_monetary_value,
            sum(total_orders) AS total_orders
        FROM {scored(metric_table_sql(dimensions=dimensions))} GROUP BY ALL"""


SCORE_CELL_SUMMARY = _cells()
SCORE_CELL_SUMMARY_BY_PRODUCT = _cells("product")

AVERAGE_BASKET_SIZE = f"""
    SELECT track_id, sub_segments, frequency, receipts, monetary_value, total_orders,
        {rounded_division_sql(cents("monetary_value"), "frequency")} AS avg_basket_value,
        {rounded_division_sql(cents("monetary_value"), "receipts")} AS avg_receipt_value,
        {rounded_division_sql(cents("total_orders"), "receipts")} AS avg_receipt_units
    FROM {SCORED_YEAR} JOIN (
        SELECT track_id, count(DISTINCT receipt_id) + count(*) FILTER (receipt_id IS NULL) AS receipts
        FROM {PURCHASES} WHERE {IN_REPORTING_YEAR} GROUP BY track_id
    ) USING (track_id)"""
