"""DuckDB SQL for the final output of each streaming job, computed as a single batch over all rows."""

from patronage.queries.periods import BASELINE_YEAR, FISCAL_YEAR
from patronage.queries.sql_parts import (
    LABELS,
    METRICS,
    SCORES,
    VALIDATED_ENTRIES,
    last_days,
    metric_table_sql,
    money_sql,
    scored,
    segment_table_sql,
)

_BASELINE_METRICS = metric_table_sql(window=BASELINE_YEAR)
_ALL_TIME = """(
    SELECT CAST(min(tranx_date) AS DATE) AS start_date, CAST(max(tranx_date) AS DATE) + 1 AS end_date FROM purchases)"""

STREAM_TYPED_INGEST = f"""
    SELECT entry_no, track_id, organization, amount, tranx_date, product, orders, country, customer_type
    FROM {VALIDATED_ENTRIES} WHERE faults = ''"""

STREAM_CUSTOMER_METRICS = f"""
    SELECT * EXCLUDE (start_date, end_date) REPLACE (recency - 1 AS recency)
    FROM {metric_table_sql(window=_ALL_TIME)} WHERE track_id IS NOT NULL"""

STREAM_SEGMENTATION_REFRESH = segment_table_sql(window=last_days(180))

STREAM_SEGMENT_UPSERT = f"""
    SELECT track_id, {METRICS}, {SCORES}, {LABELS}
    FROM {scored(metric_table_sql(window=FISCAL_YEAR), baseline=_BASELINE_METRICS)} WHERE track_id IS NOT NULL"""

STREAM_SEGMENT_DAILY_REVENUE = f"""
    WITH labelled AS (
        SELECT customer_id, gross_amount, CAST(tranx_date AS DATE) AS tranx_day,
            if(customer_id IS NULL, 'Anonymous', coalesce(segments, 'Unscored')) AS segments,
            loaded_at > tranx_date + INTERVAL 168 HOUR AS late
        FROM purchases LEFT JOIN {scored(_BASELINE_METRICS)} ON track_id = CAST(customer_id AS VARCHAR)
        WHERE tranx_date >= DATE '2024-01-01')
    SELECT tranx_day, segments, count(*) FILTER (NOT late) AS row_count,
        count(DISTINCT customer_id) FILTER (NOT late) AS buyers,
        {money_sql("sum(gross_amount) FILTER (NOT late)")} AS amount,
        count(*) FILTER (late) AS late_rows, {money_sql("sum(gross_amount) FILTER (late)")} AS late_amount
    FROM labelled GROUP BY tranx_day, segments"""

STREAM_LAPSE_ALERTS = f"""
    WITH marked AS (
        SELECT *, tranx_date > lag(tranx_date) OVER (PARTITION BY customer_id ORDER BY tranx_date) + INTERVAL 90 DAY
            AS after_silence
        FROM purchases WHERE customer_id IS NOT NULL AND tranx_date IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY customer_id ORDER BY tranx_date) AS spell
        FROM marked),
    spells AS (
        SELECT customer_id, max(tranx_date) + INTERVAL 90 DAY AS lapsed_at,
            min(tranx_date) AS first_purchase_at, max(tranx_date) AS last_purchase_at,
            count(*) AS spell_rows, {money_sql("sum(gross_amount)")} AS spell_amount,
            lead(min(tranx_date)) OVER (PARTITION BY customer_id ORDER BY spell) AS returned_at
        FROM numbered GROUP BY customer_id, spell)
    SELECT * FROM spells WHERE lapsed_at < (SELECT max(tranx_date) FROM marked)"""
