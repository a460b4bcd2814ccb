"""DuckDB SQL equivalents of the segmentation variants."""

from string import ascii_lowercase, ascii_uppercase

from patronage.queries.sql_parts import (
    CURRENT_LINES,
    IN_REPORTING_YEAR,
    LABELS,
    METRICS,
    PURCHASES,
    SCORED_YEAR,
    SCORES,
    TILL_ENTRIES,
    parse_float_sql,
    last_days,
    metric_table_sql,
    scored,
    segment_table_sql,
    trim_sql,
    typed_purchases_sql,
)

_STRICT_METRICS = f"""(
    SELECT CAST(customer_id AS VARCHAR) AS track_id,
        CAST(DATE '2024-12-31' - CAST(max(tranx_date) AS DATE) AS INTEGER) AS recency,
        count(*) AS frequency, CAST(sum(gross_amount) AS DECIMAL(22, 2)) AS monetary_value
    FROM {CURRENT_LINES} WHERE customer_id IS NOT NULL AND year(tranx_date) = 2024 GROUP BY customer_id)"""

SEGMENTS_STRICT_OPTIONS = f"SELECT track_id, {METRICS}, {SCORES}, {LABELS} FROM {scored(_STRICT_METRICS, no_amount=1)}"

SEGMENTS_PER_ORGANIZATION = f"""
    SELECT organization, track_id, {METRICS}, total_latency, {SCORES}, {LABELS}
    FROM {scored(metric_table_sql(dimensions=["organization"]), within=["organization"])}"""

_SHARED_SCORES = f"""(
    SELECT product, track_id, {METRICS}, rfm_score AS shared_rfm_score
    FROM {scored(metric_table_sql(dimensions=["product"]))})"""

SCORES_WITHIN_PRODUCT = f"""
    SELECT product, track_id, count(*) OVER (PARTITION BY product) AS product_pairs,
        {METRICS}, shared_rfm_score, {LABELS}
    FROM {scored(_SHARED_SCORES, within=["product"])}"""

_RULES = r"""
    checked AS (
        SELECT *, regexp_extract_all(code_pattern, '\[.-.\]|.') AS positions, CASE
            WHEN scheme IS NULL THEN 'no scheme'
            WHEN label_text IS NULL THEN 'no label'
            WHEN NOT regexp_full_match(coalesce(code_pattern, ''), '([1-5]|\[[1-5]-[1-5]\]){3}')
                THEN 'malformed pattern'
            WHEN list_bool_or([len(part) > 1 AND part[2] > part[4] FOR part IN positions]) THEN 'reversed range'
            END AS problem
        FROM label_rules),
    codes AS (
        SELECT CAST(number AS VARCHAR) AS rfm_score FROM generate_series(111, 555) AS numbers(number)
        WHERE regexp_full_match(rfm_score, '[1-5]+')),
    claims AS (
        SELECT *, row_number() OVER (PARTITION BY scheme, rfm_score ORDER BY priority NULLS LAST, rule_id) = 1 AS wins
        FROM checked JOIN codes ON problem IS NULL AND list_bool_and([
            rfm_score[place] BETWEEN trim(positions[place], '[]')[1] AND trim(positions[place], '[]')[-1]
            FOR place IN [1, 2, 3]]))"""

CUSTOM_LABEL_SCHEMES = f"""
    WITH {_RULES}
    SELECT scheme, track_id, rfm_score, rule_id, coalesce(label_text, rfm_score) AS label_text
    FROM {SCORED_YEAR} JOIN (SELECT DISTINCT scheme FROM label_rules) ON scheme IS NOT NULL AND track_id IS NOT NULL
    LEFT JOIN (SELECT * FROM claims WHERE wins) USING (scheme, rfm_score)"""

LABEL_RULE_AUDIT = f"""
    WITH {_RULES}
    SELECT rule_id, checked.scheme, checked.problem, CAST(count(DISTINCT rfm_score) AS INTEGER) AS codes_matched,
        CAST(count(DISTINCT rfm_score) FILTER (wins) AS INTEGER) AS codes_won,
        count(track_id) FILTER (wins) AS customers
    FROM checked LEFT JOIN claims USING (rule_id) LEFT JOIN {SCORED_YEAR} USING (rfm_score) GROUP BY ALL"""

_NORMALIZED_CARD = (
    f"translate({trim_sql('card_no')}, '{ascii_lowercase}', '{ascii_uppercase}')"
)

COMBINED_SOURCE_SEGMENTS = f"""
    WITH holders AS (SELECT {_NORMALIZED_CARD} AS card, min(customer_id) AS holder FROM loyalty_members GROUP BY card),
    pooled AS (
        SELECT track_id, tranx_date, amount, orders, false AS at_till FROM {PURCHASES}
        UNION ALL
        SELECT CAST(holder AS VARCHAR), tranx_date, amount, orders, true
        FROM {TILL_ENTRIES} LEFT JOIN holders ON {_NORMALIZED_CARD} = card AND card <> ''),
    tills AS (
        SELECT track_id AS id, count(*) FILTER (at_till) AS till_rows FROM pooled WHERE {IN_REPORTING_YEAR} GROUP BY id)
    SELECT track_id, till_rows, {METRICS}, {LABELS}
    FROM {scored(metric_table_sql("pooled"))} JOIN tills ON track_id IS NOT DISTINCT FROM id"""

_REKEYED_PURCHASES = typed_purchases_sql(
    "purchases LEFT JOIN buyers ON customer_id = account",
    "coalesce(buyer, customer_id)",
)

MERGED_ACCOUNT_SEGMENTS = f"""
    WITH RECURSIVE links AS (
        SELECT unnest([customer_id, merged_into]) AS one, unnest([merged_into, customer_id]) AS other
        FROM loyalty_members WHERE merged_into IS NOT NULL),
    reached(account, member) AS (
        SELECT DISTINCT one, one FROM links UNION SELECT account, other FROM reached JOIN links ON member = one),
    buyers AS (SELECT account, min(member) AS buyer, count(*) AS size FROM reached GROUP BY account)
    SELECT track_id, coalesce(size, if(track_id IS NULL, 0, 1)) AS accounts, {METRICS}, {LABELS}
    FROM {scored(metric_table_sql(_REKEYED_PURCHASES))} LEFT JOIN buyers ON track_id = CAST(account AS VARCHAR)"""

_WAREHOUSE_YEARS = (
    "(SELECT DATE '1998-01-01' AS start_date, DATE '2000-12-31' AS end_date)"
)

_ORDERS = f"""(
    SELECT CAST(o_custkey AS VARCHAR) AS track_id, o_orderdate AS tranx_date, {parse_float_sql("o_totalprice")} AS amount,
        NULL AS orders, n_name AS country, c_mktsegment AS customer_type
    FROM orders LEFT JOIN customer ON o_custkey = c_custkey LEFT JOIN nation ON c_nationkey = n_nationkey)"""

ORDER_MARKET_SEGMENTS = f"""
    SELECT * EXCLUDE (total_orders)
    FROM {scored(metric_table_sql(_ORDERS, _WAREHOUSE_YEARS, ["country", "customer_type"]))}"""

_ORDER_LINES = f"""(
    SELECT CAST(o_custkey AS VARCHAR) AS track_id, o_orderdate AS tranx_date, p_brand AS product,
        {parse_float_sql("l_extendedprice")} AS amount, {parse_float_sql("l_quantity")} AS orders
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey LEFT JOIN part ON l_partkey = p_partkey)"""

ORDER_LINE_BRAND_SEGMENTS = segment_table_sql(
    _ORDER_LINES, _WAREHOUSE_YEARS, ["product"]
)

_EVENTS = f"""(
    SELECT CAST(user_id AS VARCHAR) AS track_id, ts AS tranx_date, {parse_float_sql("value")} AS amount, NULL AS orders
    FROM events WHERE event_type = 'purchase')"""

EVENT_PURCHASE_SEGMENTS = f"""
    SELECT * EXCLUDE (total_orders) FROM {scored(metric_table_sql(_EVENTS, last_days(14, _EVENTS)))}"""
