"""DuckDB SQL fragments shared by the ``*_sql`` modules.

Each rule uses the simplest implementation (sorting, row numbering, lag) regardless of scalability and shares
no code with the Spark plans, so the results serve as an independent reference.
"""

from __future__ import annotations

from collections.abc import Sequence

from patronage.functions.scores import SUB_SEGMENTS
from patronage.operators.windows import DateWindow
from patronage.queries.periods import REPORTING_YEAR

METRICS = "recency, frequency, monetary_value"
SCORES = "r_score, f_score, m_score"
LABELS = "rfm_score, segments, sub_segments"


def trim_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g')"


def parse_float_sql(expr: str) -> str:
    trimmed = trim_sql(f"CAST({expr} AS VARCHAR)")
    return rf"""CASE WHEN regexp_full_match({trimmed}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(TRY_CAST({trimmed} AS FLOAT)) THEN TRY_CAST({trimmed} AS FLOAT) END"""


def parse_timestamp_sql(expr: str) -> str:
    trimmed = trim_sql(expr)
    hh_mm_pattern = "([01][0-9]|2[0-3]):[0-5][0-9]"
    pattern = rf"[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T]{hh_mm_pattern}:[0-5][0-9](\.[0-9]+)?(Z|[+-]{hh_mm_pattern})?)?"
    return rf"""CASE WHEN regexp_full_match({trimmed}, '{pattern}') AND {trimmed} NOT LIKE '0000%'
        THEN TRY_CAST(left(regexp_replace({trimmed}, '(Z|[+-]..:..)$', ''), 26) AS TIMESTAMP)
            - coalesce(TRY_CAST(ltrim(regexp_extract({trimmed}, '[+-]..:..$'), '+') || ':00' AS INTERVAL), INTERVAL 0 DAY)
        END"""


def money_sql(expr: str) -> str:
    return f"CAST(coalesce({expr}, 0) AS DECIMAL(22, 2))"


def cents(expr: str) -> str:
    return f"CAST(round({expr} * 100) AS HUGEINT)"


def rounded_division_sql(total_cents: str, divisor: str) -> str:
    """Build SQL for exact division, rounded half away from zero to two decimal places."""
    return f"sign({total_cents}) * ((2 * abs({total_cents}) + {divisor}) // nullif(2 * {divisor}, 0)) / 100"


def total(expr: str) -> str:
    return f"sum({cents(expr)}) / 100"


def mean(expr: str) -> str:
    return rounded_division_sql(f"sum({cents(expr)})", f"count({expr})")


def typed_purchases_sql(
    source: str = "purchases", track_id: str = "customer_id"
) -> str:
    return f"""(
        SELECT *, CAST({track_id} AS VARCHAR) AS track_id, {parse_float_sql("gross_amount")} AS amount,
            CAST(quantity AS FLOAT) AS orders
        FROM {source})"""


PURCHASES = f"""(
    SELECT *, sku AS product, ship_country AS country, buyer_type AS customer_type, org_code AS organization
    FROM {typed_purchases_sql()})"""

TILL_ENTRIES = f"""(
    SELECT *, card_no AS track_id, store_chain AS organization, {parse_float_sql("paid")} AS amount,
        {parse_timestamp_sql("sold_at")} AS tranx_date, article AS product, {parse_float_sql("units")} AS orders,
        market AS country, tier AS customer_type
    FROM till_export)"""

CURRENT_LINES = "(SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) = 1)"

IN_REPORTING_YEAR = (
    f"tranx_date BETWEEN DATE '{REPORTING_YEAR.start}' AND DATE '{REPORTING_YEAR.end}'"
)


def last_days(days: int | str, transactions: str = PURCHASES) -> str:
    return f"""(SELECT end_date - {days} AS start_date, end_date
        FROM (SELECT CAST(max(tranx_date) AS DATE) AS end_date FROM {transactions}))"""


def metric_table_sql(
    transactions: str = PURCHASES,
    window: DateWindow | str = REPORTING_YEAR,
    dimensions: Sequence[str] = (),
) -> str:
    """Build SQL for metrics per track_id, dimensions and window. A SQL ``window`` may return multiple rows."""
    if isinstance(window, DateWindow):
        window = f"(SELECT DATE '{window.start}' AS start_date, DATE '{window.end}' AS end_date)"
    market_columns = [
        name for name in dimensions if name in ("country", "customer_type")
    ]
    partition_keys = ", ".join(
        ["track_id", *(name for name in dimensions if name not in market_columns)]
    )
    sort_keys = ", ".join(
        ["tranx_date", *(f"{name} NULLS FIRST" for name in market_columns)]
    )
    group_keys = ", ".join(["track_id", *dimensions])
    return f"""(
        SELECT {group_keys}, count(track_id) AS frequency,
            min(tranx_date) AS min_tranx_date, max(tranx_date) AS max_tranx_date,
            CAST(end_date - CAST(max(tranx_date) AS DATE) AS INTEGER) AS recency,
            round(sum(CAST(amount AS DOUBLE)), 2) AS monetary_value, sum(CAST(orders AS DOUBLE)) AS total_orders,
            start_date, end_date, CAST(sum(gap) AS BIGINT) AS total_latency
        FROM (
            SELECT *, CAST(tranx_date AS DATE) - lag(CAST(tranx_date AS DATE))
                OVER (PARTITION BY {partition_keys} ORDER BY {sort_keys}) AS gap
            FROM {transactions} WHERE tranx_date IS NOT NULL
        ) JOIN {window} ON tranx_date BETWEEN start_date AND end_date
        GROUP BY {group_keys}, start_date, end_date)"""


def cutpoints(metric: str) -> str:
    """Build an aggregate expression that returns a metric's four quintile cut points as a list."""
    sorted_values = f"list_sort(list({metric}) FILTER ({metric} IS NOT NULL))"
    return (
        "["
        + ", ".join(
            f"{sorted_values}[(count({metric}) * {quintile} + 4) // 5]"
            for quintile in range(1, 5)
        )
        + "]"
    )


def scored(
    metrics: str,
    within: Sequence[str] = (),
    baseline: str | None = None,
    no_amount: int = 5,
) -> str:
    """Build SQL that adds RFM scores and segment labels to ``metrics``.

    Cut points are computed per ``within`` group, from ``baseline`` if given and otherwise from ``metrics``.
    """
    peer_group = f"row({', '.join(['0', *within])})"

    def quintile_sql(metric: str) -> str:
        cases = " ".join(
            f"WHEN {metric} <= {metric}_cuts[{quintile}] THEN {quintile}"
            for quintile in range(1, 5)
        )
        return f"CASE {cases} ELSE 5 END"

    label_cases = " ".join(
        f"WHEN regexp_full_match(rfm_score, '{'|'.join(patterns)}') THEN '{label}'"
        for label, patterns in SUB_SEGMENTS.items()
    )
    return f"""(
        WITH measured AS MATERIALIZED (SELECT * FROM {metrics}),
        cuts AS (
            SELECT {peer_group} AS peer_group, {cutpoints("recency")} AS recency_cuts,
                {cutpoints("frequency")} AS frequency_cuts, {cutpoints("monetary_value")} AS monetary_value_cuts
            FROM {baseline or "measured"} GROUP BY peer_group),
        levelled AS (
            SELECT measured.*, 6 - {quintile_sql("recency")} AS r_score, {quintile_sql("frequency")} AS f_score,
                CASE WHEN monetary_value IS NULL THEN {no_amount} ELSE {quintile_sql("monetary_value")} END AS m_score
            FROM measured LEFT JOIN cuts ON {peer_group} IS NOT DISTINCT FROM peer_group)
        SELECT *, concat(r_score, f_score, m_score) AS rfm_score,
            round((r_score + f_score + m_score) / 3, 2) AS rfm_score_avg,
            r_score + f_score + m_score AS final_rfm_score,
            CASE WHEN final_rfm_score <= 6 THEN 'Low' WHEN final_rfm_score <= 10 THEN 'Mid' ELSE 'High' END
                || ' Value Segment' AS segments,
            CASE {label_cases} END AS sub_segments
        FROM levelled)"""


def segment_table_sql(
    transactions: str = PURCHASES,
    window: DateWindow | str = REPORTING_YEAR,
    dimensions: Sequence[str] = (),
) -> str:
    group_keys = ", ".join(["segments", "sub_segments", *dimensions])
    return f"""
        SELECT {group_keys}, count(track_id) AS total_customers,
            CAST(min(monetary_value) AS DECIMAL(38, 2)) || '-' || CAST(max(monetary_value) AS DECIMAL(38, 2))
                AS monetary_value_range,
            min(recency) || '-' || max(recency) || ' days' AS range_of_recency,
            min(frequency) || '-' || max(frequency) AS range_of_frequency,
            min(monetary_value) AS min_monetary_value, max(monetary_value) AS max_monetary_value,
            min(recency) AS min_recency, max(recency) AS max_recency,
            min(frequency) AS min_frequency, max(frequency) AS max_frequency,
            {mean("monetary_value")} AS avg_monetary_value,
            {mean("r_score")} AS r_score, {mean("f_score")} AS f_score, {mean("m_score")} AS m_score,
            min(final_rfm_score) || '-' || max(final_rfm_score) AS range_of_rfm_score,
            {mean("final_rfm_score")} AS final_rfm_score, {mean("rfm_score_avg")} AS rfm_score_avg,
            max(start_date) || '-' || max(end_date) AS date_range,
            CAST(sum(recency) AS BIGINT) AS total_recency, CAST(sum(frequency) AS BIGINT) AS total_frequency,
            {total("monetary_value")} AS total_monetary_value, CAST(sum(total_latency) AS BIGINT) AS total_latency,
            {mean("total_latency")} AS avg_latency, sum(total_orders) AS total_orders
        FROM {scored(metric_table_sql(transactions, window, dimensions))} GROUP BY {group_keys}"""


SCORED_YEAR = scored(metric_table_sql())

_MONTH_STARTS = """(
    SELECT make_date(2024, month, 1) - 365 AS start_date, make_date(2024, month, 1) AS end_date
    FROM generate_series(1, 12) AS months(month))"""

SNAPSHOTS = f"""(
    SELECT end_date, track_id, {METRICS}, {LABELS}
    FROM {scored(metric_table_sql(window=_MONTH_STARTS), within=["end_date"])} WHERE track_id IS NOT NULL)"""


def _is_missing_sql(expr: str) -> str:
    return f"coalesce({trim_sql(expr)}, '') = ''"


VALIDATED_ENTRIES = f"""(
    SELECT *, count(*) OVER (PARTITION BY entry_no) AS copies, concat_ws(',',
        CASE WHEN {_is_missing_sql("card_no")} THEN 'missing_id' END,
        CASE WHEN {_is_missing_sql("sold_at")} THEN 'missing_date' WHEN tranx_date IS NULL THEN 'bad_date' END,
        CASE WHEN {_is_missing_sql("paid")} THEN 'missing_amount' WHEN amount IS NULL THEN 'bad_amount' END,
        CASE WHEN NOT ({_is_missing_sql("units")}) AND orders IS NULL THEN 'bad_orders' END) AS faults
    FROM {TILL_ENTRIES} QUALIFY row_number() OVER (PARTITION BY entry_no) = 1)"""
