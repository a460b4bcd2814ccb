"""DuckDB SQL for the final state of each maintained table, computed as a single batch over all rows."""

from patronage.queries.periods import BASELINE_YEAR
from patronage.queries.sql_parts import (
    CURRENT_LINES,
    LABELS,
    METRICS,
    PURCHASES,
    SCORES,
    VALIDATED_ENTRIES,
    SNAPSHOTS,
    metric_table_sql,
    scored,
    typed_purchases_sql,
)

SOURCE_QUARANTINE = f"""
    SELECT entry_no, copies, if(faults = '', 'accepted', 'quarantined') AS status, faults FROM {VALIDATED_ENTRIES}"""

PURCHASE_STORE_LOAD = f"""
    SELECT CAST(date_trunc('month', tranx_date) AS DATE) AS tranx_month, count(*) AS line_count,
        count(*) FILTER (versions > 1) AS revised_lines, count(DISTINCT customer_id) AS customers,
        CAST(sum(gross_amount) AS DECIMAL(22, 2)) AS amount, max(loaded_at) AS last_loaded_at
    FROM {CURRENT_LINES}
    JOIN (SELECT line_id, count(DISTINCT loaded_at) AS versions FROM purchases GROUP BY line_id) USING (line_id)
    GROUP BY tranx_month"""

INCREMENTAL_METRICS_MERGE = f"""
    SELECT * EXCLUDE (id)
    FROM {metric_table_sql(window="(SELECT DATE '2025-01-01' AS start_date, DATE '2025-03-31' AS end_date)")}
    JOIN (
        SELECT track_id AS id, max(CASE WHEN loaded_at < DATE '2025-01-01' THEN 1
            WHEN loaded_at < DATE '2025-02-01' THEN 2 WHEN loaded_at < DATE '2025-03-01' THEN 3 ELSE 4 END)
            AS last_delivery
        FROM {PURCHASES} WHERE tranx_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31' GROUP BY id
    ) ON track_id IS NOT DISTINCT FROM id"""

AMENDMENT_RESTATEMENT = f"""
    WITH old_lines AS (SELECT line_id, customer_id, tranx_date, gross_amount, quantity FROM {CURRENT_LINES}),
    winners AS (
        SELECT * FROM purchase_amendments WHERE change_kind IN ('upsert', 'void')
        QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY amended_at DESC, amendment_id DESC) = 1),
    new_lines AS (
        SELECT * FROM old_lines ANTI JOIN winners USING (line_id)
        UNION ALL
        SELECT line_id, customer_id, tranx_date, gross_amount, quantity FROM winners WHERE change_kind = 'upsert')
    SELECT track_id, was.frequency AS old_frequency, now.frequency AS new_frequency,
        was.monetary_value AS old_monetary_value, now.monetary_value AS new_monetary_value,
        was.sub_segments AS old_sub_segments, now.sub_segments AS new_sub_segments,
        was.sub_segments IS DISTINCT FROM now.sub_segments AS moved
    FROM {scored(metric_table_sql(typed_purchases_sql("old_lines")))} AS was
    FULL JOIN {scored(metric_table_sql(typed_purchases_sql("new_lines")))} AS now USING (track_id)
    WHERE track_id IS NOT NULL"""

_RUN_WINDOWS = """(
    SELECT end_date - 180 AS start_date, end_date
    FROM (VALUES (DATE '2024-06-30'), (DATE '2024-09-30'), (DATE '2024-12-31')) AS runs(end_date))"""

CURRENT_SEGMENT_UPSERT = f"""
    SELECT track_id, min(end_date) OVER (PARTITION BY track_id) AS first_end_date, end_date, {METRICS}, {LABELS}
    FROM {scored(metric_table_sql(window=_RUN_WINDOWS), within=["end_date"])} WHERE track_id IS NOT NULL
    QUALIFY end_date = max(end_date) OVER (PARTITION BY track_id)"""

MONTHLY_SEGMENT_SNAPSHOTS = f"SELECT * FROM {SNAPSHOTS}"

FROZEN_CUTPOINT_SCORES = f"""
    SELECT track_id, {METRICS}, {SCORES}, {LABELS}
    FROM {scored(metric_table_sql(), baseline=metric_table_sql(window=BASELINE_YEAR))}"""
