"""DuckDB reference queries for the final results of the streaming plans."""

from tillwatch.plans.sql_fragments import (
    LATEST_SERVED_ROWS,
    DECODED_MESSAGES,
    DISTINCT_TRANSACTIONS,
    finite_or_null,
    is_large_amount,
    listed,
    to_utc,
)

STREAM_RULE_ALERTS = f"""
SELECT * FROM (
    SELECT trx_id, client_id, terminal_id, {is_large_amount()} AS large_amount,
        {listed("t", "terminal")} AS listed_terminal
    FROM {DISTINCT_TRANSACTIONS} t
)
WHERE large_amount OR listed_terminal
"""

STREAM_TERMINAL_HOURLY = f"""
SELECT terminal_id, date_trunc('hour', {to_utc("trx_datetime")}) AS hour_start, count(*) AS trx_count,
    coalesce(sum({finite_or_null("trx_amount")}), 0) AS total_amount,
    count(*) FILTER ({is_large_amount()}) AS large_count
FROM {DISTINCT_TRANSACTIONS} WHERE terminal_id IS NOT NULL AND trx_datetime IS NOT NULL GROUP BY ALL
"""

STREAM_CLIENT_SESSIONS = f"""
WITH gaps AS (
    SELECT *, epoch_us(trx_datetime) - lag(epoch_us(trx_datetime)) OVER (
        PARTITION BY client_id ORDER BY trx_datetime
    ) > 1800000000 AS opens
    FROM {DISTINCT_TRANSACTIONS} WHERE client_id IS NOT NULL AND trx_datetime IS NOT NULL
)
SELECT client_id, min({to_utc("trx_datetime")}) AS session_start,
    max({to_utc("trx_datetime")}) AS session_end, count(*) AS trx_count,
    coalesce(sum({finite_or_null("trx_amount")}), 0) AS total_amount
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY client_id ORDER BY trx_datetime) AS n
    FROM gaps
)
GROUP BY client_id, n
"""

STREAM_VELOCITY_ALERTS = f"""
SELECT trx_id, client_id, {to_utc("t.trx_datetime")} AS trx_datetime,
    count(*) OVER (
        PARTITION BY client_id ORDER BY epoch_us(t.trx_datetime) RANGE 599999999 PRECEDING
    ) AS recent_count
FROM {DISTINCT_TRANSACTIONS} t WHERE client_id IS NOT NULL AND t.trx_datetime IS NOT NULL
QUALIFY recent_count >= 5
"""

STREAM_CLIENT_PANELS = f"""
SELECT client_id, count(*) AS trx_count, avg({finite_or_null("prediction")}) AS avg_prediction,
    max({finite_or_null("trx_amount")}) AS max_amount, coalesce(sum(on_night), 0)::BIGINT AS night_count
FROM {LATEST_SERVED_ROWS} GROUP BY client_id
"""

STREAM_LABEL_FEEDBACK = """
SELECT write_seq, trx_id, s.client_id,
    if(prediction = 1, 'false_alarm', 'missed_fraud') AS mistake, fraud_scenario
FROM served_log s JOIN labelled_history USING (trx_id)
WHERE (prediction = 1 AND is_fraud = 0) OR (prediction = 0 AND is_fraud = 1)
"""

# The label is one of the features, so the model predicts fraud exactly when is_fraud > 0.5.
SCORED_STORE_DASHBOARD = f"""
WITH store AS (
    FROM {DECODED_MESSAGES} WHERE trx_id IS NOT NULL AND trx_amount + is_fraud IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trx_id ORDER BY msg_offset DESC) = 1
)
SELECT 'client' AS kind, client_id AS group_id, count(*) AS trx_count,
    avg((is_fraud > 0.5)::INT) AS avg_prediction, max(trx_amount) AS max_amount,
    coalesce(sum(on_night), 0)::BIGINT AS night_count, NULL::DOUBLE AS avg_amount
FROM store GROUP BY client_id
UNION ALL SELECT 'terminal', terminal_id, count(*), NULL, NULL, NULL, avg(trx_amount)
FROM store GROUP BY terminal_id
"""
