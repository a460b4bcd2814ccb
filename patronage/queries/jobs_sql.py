"""DuckDB reference queries for the job's published tables, excluding the randomly generated uids."""

from patronage.queries.sql_parts import (
    LABELS,
    METRICS,
    SCORED_YEAR,
    TILL_ENTRIES,
    last_days,
    metric_table_sql,
    scored,
    segment_table_sql,
    typed_purchases_sql,
)

SEGMENTATION_JOB_DATES = f"SELECT * FROM {SCORED_YEAR}"
SEGMENTATION_JOB_LAST_DAYS = segment_table_sql(window=last_days(90))
SEGMENTATION_JOB_BY_PRODUCT = (
    f"SELECT * FROM {scored(metric_table_sql(dimensions=['product']))}"
)
SEGMENTATION_JOB_BY_MARKET = (
    f"SELECT * FROM {scored(metric_table_sql(dimensions=['country', 'customer_type']))}"
)
SEGMENTATION_JOB_TEXT_SOURCE = f"SELECT * FROM {scored(metric_table_sql(TILL_ENTRIES))}"

SEGMENTATION_JOB_BY_RECEIPT = f"""
    SELECT * EXCLUDE (total_orders) FROM ({segment_table_sql(typed_purchases_sql(track_id="receipt_id"))})"""

_HALF_YEARS = """(
    SELECT DATE '2024-01-01' AS start_date, DATE '2024-06-30' AS end_date
    UNION ALL SELECT DATE '2024-07-01', DATE '2024-12-31')"""

SEGMENTATION_JOB_APPEND_RUNS = f"""
    SELECT end_date, track_id, start_date, CAST(if(month(end_date) = 6, 1, 2) AS BIGINT) AS copies,
        copies AS distinct_uids, {METRICS}, {LABELS}
    FROM {scored(metric_table_sql(window=_HALF_YEARS), within=["end_date"])}"""
