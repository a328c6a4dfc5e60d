"""DuckDB reference queries for the preparation plans."""

from tillwatch.plans.sql_fragments import (
    ASSIGNED_DRAFTS,
    DISTINCT_TRANSACTIONS,
    finite_or_null,
    member,
    parse_timestamp,
    to_utc,
    valid_json_or_null,
)

_SECONDS = "(trx_days::BIGINT * 86400 + second_of_day)"

_EVENT_TIME = f"""make_timestamp(1000000 * CASE
    WHEN 1719878400 + {_SECONDS} BETWEEN -62135596800 AND 253402300799 THEN 1719878400 + {_SECONDS}
END)"""


def _clean_amounts_sql(drafts: str) -> str:
    return f"""(
        SELECT *, coalesce(CASE
            WHEN abs(cents - trunc(cents)) = 0.5 AND trunc(cents) % 2 = 0 THEN trunc(cents)
            ELSE round(cents)
        END::DOUBLE / 100, chosen) AS trx_amount
        FROM (
            SELECT d.*, coalesce({finite_or_null("raw_amount")} < 0, false) AS replaced,
                if(replaced, {finite_or_null("average_amount")}, {finite_or_null("raw_amount")}) AS chosen,
                try_cast(chosen::VARCHAR AS DECIMAL(34, 20)) * 100::DECIMAL(3, 0) AS cents
            FROM {drafts} d LEFT JOIN cardholders USING (client_id)
        )
    )"""


ADAPT_EVENTS = f"""
SELECT event_id AS trx_id, whole AS trx_datetime, user_id AS client_id,
    {member("k", "bigint")} AS terminal_id, {finite_or_null("value")} AS trx_amount,
    date_diff('second', TIMESTAMP '2024-01-01', whole) AS trx_seconds,
    floor(trx_seconds / 86400)::INT AS trx_days, (hour(whole) < 7)::INT AS on_night
FROM (SELECT *, date_trunc('second', ts) AS whole, {valid_json_or_null("props")} AS doc FROM events)
"""

FILTER_TIME_OF_DAY = """
SELECT * FROM purchase_drafts WHERE second_of_day > 0 AND second_of_day < 86400
"""

DERIVE_EVENT_TIME = f"""
SELECT draft_id, {_SECONDS} AS trx_seconds, {_EVENT_TIME} AS trx_datetime,
    (hour(trx_datetime) < 7)::INT AS on_night
FROM purchase_drafts
"""

CLEAN_AMOUNTS = f"SELECT draft_id, trx_amount, replaced FROM {_clean_amounts_sql('purchase_drafts')}"

PREPARE_TRANSACTIONS = f"""
SELECT draft_id, {_EVENT_TIME} AS trx_datetime, client_id, terminal_id, trx_amount,
    {_SECONDS} AS trx_seconds, trx_days
FROM {_clean_amounts_sql(ASSIGNED_DRAFTS)} WHERE second_of_day > 0 AND second_of_day < 86400
"""

VALIDATE_TRANSACTIONS = f"""
WITH t AS (SELECT *, count(*) AS copies FROM card_transactions GROUP BY ALL)
SELECT trx_id, 'repeated' AS problem, copies FROM t WHERE copies > 1
UNION ALL SELECT trx_id, 'missing_field', copies FROM t
WHERE trx_datetime IS NULL OR client_id IS NULL OR terminal_id IS NULL
    OR {finite_or_null("trx_amount")} IS NULL OR trx_seconds IS NULL OR trx_days IS NULL
UNION ALL SELECT trx_id, 'negative_amount', copies FROM t WHERE {finite_or_null("trx_amount")} < 0
UNION ALL SELECT trx_id, 'unknown_client', copies FROM t
WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM cardholders)
UNION ALL SELECT trx_id, 'unknown_terminal', copies FROM t
WHERE terminal_id IS NOT NULL AND terminal_id NOT IN (SELECT terminal_id FROM terminals)
UNION ALL SELECT trx_id, 'time_mismatch', copies FROM t
WHERE trx_seconds <> floor(epoch_us(trx_datetime) / 1000000) - 1719878400
    OR trx_days <> floor(trx_seconds / 86400)
"""

MERGE_FEEDS = f"""
SELECT 'card_transactions' AS feed, trx_id, {to_utc("trx_datetime")} AS trx_datetime, client_id,
    terminal_id, {finite_or_null("trx_amount")} AS trx_amount, NULL::DOUBLE AS is_fraud,
    NULL::INT AS on_night, NULL::DOUBLE AS prediction
FROM card_transactions
UNION ALL SELECT 'labelled_history', trx_id, {to_utc("trx_datetime")}, client_id, terminal_id,
    {finite_or_null("trx_amount")}, {finite_or_null("is_fraud")}, on_night, NULL
FROM labelled_history
UNION ALL SELECT 'served_log', trx_id, {parse_timestamp("trx_datetime")}, client_id, terminal_id,
    {finite_or_null("trx_amount")}, NULL, on_night, {finite_or_null("prediction")}
FROM served_log
"""

ASSIGN_CHRONOLOGICAL_IDS = f"""
SELECT trx_id, row_number() OVER (ORDER BY t.trx_datetime NULLS LAST, trx_id) - 1 AS chrono_id,
    {to_utc("t.trx_datetime")} AS trx_datetime
FROM {DISTINCT_TRANSACTIONS} t
"""

DAY_SPINE = """
SELECT d::INT AS trx_days, DATE '2024-07-02' + d::INT AS trx_date,
    (SELECT count(DISTINCT trx_id) FROM card_transactions t WHERE t.trx_days = d) AS trx_count
FROM (SELECT unnest(generate_series(0, max(trx_days))) AS d FROM card_transactions)
"""

REFRESH_CLIENT_PROFILES = f"""
WITH used AS (
    SELECT * FROM {DISTINCT_TRANSACTIONS}
    WHERE client_id IS NOT NULL AND trx_days IS NOT NULL AND {finite_or_null("trx_amount")} >= 0
), seen AS (
    SELECT client_id, avg(trx_amount) AS mean, stddev_samp(trx_amount) AS deviation,
        count(*) / (SELECT max(trx_days)::BIGINT - min(trx_days) + 1 FROM used) AS rate
    FROM used GROUP BY client_id
)
SELECT *, 'kept' AS outcome FROM cardholders ANTI JOIN seen USING (client_id)
UNION ALL SELECT s.client_id, x_client_coordinate, y_client_coordinate, mean, deviation, rate,
    if(c.client_id IS NULL, 'inserted', 'updated')
FROM seen s LEFT JOIN cardholders c ON c.client_id = s.client_id
"""
