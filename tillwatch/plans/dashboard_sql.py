"""DuckDB reference queries for the dashboard plans."""

from tillwatch.plans.sql_fragments import (
    LATEST_SERVED_ROWS,
    finite_or_null,
    parse_timestamp,
    to_utc,
)

AVG_PREDICTION_BY_CLIENT = f"""
SELECT client_id, count(*) AS trx_count, avg({finite_or_null("prediction")}) AS avg_prediction
FROM {LATEST_SERVED_ROWS} GROUP BY client_id
"""

MAX_AMOUNT_BY_CLIENT = f"""
SELECT client_id, max({finite_or_null("trx_amount")}) AS max_amount FROM {LATEST_SERVED_ROWS} GROUP BY client_id
"""

AVG_AMOUNT_BY_TERMINAL = f"""
SELECT terminal_id, count(*) AS trx_count, avg({finite_or_null("trx_amount")}) AS avg_amount
FROM {LATEST_SERVED_ROWS} GROUP BY terminal_id
"""

NIGHT_COUNT_BY_CLIENT = f"""
SELECT client_id, coalesce(sum(on_night), 0)::BIGINT AS night_count
FROM {LATEST_SERVED_ROWS} GROUP BY client_id
"""

SCOPED_DASHBOARD = f"""
WITH wide AS (SELECT * FROM {LATEST_SERVED_ROWS} ORDER BY trx_id LIMIT 500),
narrow AS (SELECT * FROM wide ORDER BY trx_id LIMIT 100)
SELECT 1 AS panel, client_id AS group_id, avg({finite_or_null("prediction")}) AS panel_value
FROM wide GROUP BY client_id
UNION ALL SELECT 2, client_id, max({finite_or_null("trx_amount")}) FROM narrow GROUP BY client_id
UNION ALL SELECT 3, terminal_id, avg({finite_or_null("trx_amount")}) FROM narrow GROUP BY terminal_id
UNION ALL SELECT 4, client_id, coalesce(sum(on_night), 0)::DOUBLE FROM narrow GROUP BY client_id
"""

PREVIEW_LATEST_WRITES = f"""
SELECT write_seq, trx_id, trx_datetime, client_id, terminal_id, trx_amount, trx_seconds, on_night,
    {to_utc("ingested_at")} AS ingested_at, prediction
FROM served_log ORDER BY write_seq DESC LIMIT 20
"""

DAILY_REVIEW_QUEUE = f"""
SELECT trx_date,
    row_number() OVER (
        PARTITION BY trx_date ORDER BY flagged_count DESC, max_amount DESC NULLS LAST, client_id
    )::INT AS place,
    client_id, flagged_count, max_amount
FROM (
    SELECT {parse_timestamp("trx_datetime")}::DATE AS trx_date, client_id,
        count(*) AS flagged_count, max({finite_or_null("trx_amount")}) AS max_amount
    FROM {LATEST_SERVED_ROWS} WHERE prediction = 1 AND client_id IS NOT NULL GROUP BY ALL
)
WHERE trx_date IS NOT NULL QUALIFY place <= 10
"""

FRAUD_LOSS_ROLLUP = f"""
SELECT coalesce(month_name, 'all') AS trx_month, coalesce(part, 'all') AS daypart,
    count(*) AS trx_count,
    count(*) FILTER (prediction = 1) AS flagged_count,
    count(DISTINCT client_id) FILTER (prediction = 1) AS flagged_clients,
    coalesce(sum({finite_or_null("trx_amount")}) FILTER (prediction = 1), 0) AS flagged_amount
FROM (
    SELECT *, coalesce(strftime({parse_timestamp("trx_datetime")}, '%Y-%m'), 'unknown') AS month_name,
        CASE on_night WHEN 1 THEN 'night' WHEN 0 THEN 'day' ELSE 'unknown' END AS part
    FROM {LATEST_SERVED_ROWS}
)
GROUP BY CUBE (month_name, part)
"""
