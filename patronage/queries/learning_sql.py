"""DuckDB reference SQL for the segment mix forecast, the only model with an exact expected result."""

from patronage.functions.scores import SUB_SEGMENTS
from patronage.queries.sql_parts import SNAPSHOTS

SEGMENT_MIX_FORECAST = f"""
    WITH RECURSIVE history AS (SELECT track_id, month(end_date) AS number, sub_segments FROM {SNAPSHOTS}),
    labels AS (SELECT unnest({[*SUB_SEGMENTS, "Absent"]}) AS origin),
    states AS (
        SELECT number, coalesce(sub_segments, 'Absent') AS origin,
            lead(origin) OVER (PARTITION BY track_id ORDER BY number) AS destination
        FROM (SELECT track_id, unnest(generate_series(min(number), 12)) AS number FROM history GROUP BY track_id)
        LEFT JOIN history USING (track_id, number)),
    chances AS MATERIALIZED (
        SELECT origin, coalesce(destination, origin) AS target,
            count(*) / sum(count(*)) OVER (PARTITION BY origin) AS chance
        FROM labels LEFT JOIN (SELECT * FROM states WHERE number < 12) USING (origin) GROUP BY origin, target),
    forecast(months_ahead, state_label, expected_customers) AS (
        SELECT 0, origin, CAST(count(number) AS DOUBLE)
        FROM labels LEFT JOIN (SELECT * FROM states WHERE number = 12) USING (origin) GROUP BY origin
        UNION ALL
        SELECT months_ahead + 1, target, sum(expected_customers * chance)
        FROM forecast JOIN chances ON state_label = origin WHERE months_ahead < 12 GROUP BY months_ahead, target)
    SELECT * FROM forecast"""
