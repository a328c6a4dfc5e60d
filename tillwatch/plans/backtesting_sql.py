"""DuckDB reference queries for the backtesting plans."""

from tillwatch.plans.dashboard_sql import DAILY_REVIEW_QUEUE
from tillwatch.plans.sql_fragments import (
    LATEST_SERVED_ROWS,
    finite_or_null,
    is_large_amount,
    listed,
    parse_timestamp,
    to_utc,
)

RULE_BACKTEST = f"""
WITH flags AS (
    SELECT is_fraud = 1 AS fraud, {is_large_amount(120)} AS a120, {is_large_amount(300)} AS a300,
        {listed("h", "terminal")} AS terminal, {listed("h", "client")} AS client
    FROM labelled_history h WHERE is_fraud IN (0, 1)
), fired AS (
    SELECT rule_name, fraud, [a120, a300, terminal, client, a300 OR terminal OR client][n] AS hit
    FROM (
        VALUES (1, 'amount_120'), (2, 'amount_300'), (3, 'terminal_listed'), (4, 'client_listed'),
            (5, 'any')
    ) AS names(n, rule_name) LEFT JOIN flags ON true
)
SELECT rule_name, count(*) FILTER (hit) AS flagged, count(*) FILTER (hit AND fraud) AS caught,
    caught / nullif(flagged, 0) AS precision_rate,
    caught / nullif(count(*) FILTER (fraud), 0) AS recall_rate
FROM fired GROUP BY rule_name
"""

AMOUNT_THRESHOLD_CURVE = """
SELECT DISTINCT trx_amount + 0.0 AS threshold,
    count(*) OVER () - count(*) OVER up_to AS flagged,
    (sum(is_fraud) OVER () - sum(is_fraud) OVER up_to)::BIGINT AS caught,
    caught / nullif(flagged, 0) AS precision_rate,
    caught / nullif(sum(is_fraud) OVER (), 0) AS recall_rate
FROM labelled_history WHERE isfinite(trx_amount) AND is_fraud IN (0, 1)
WINDOW up_to AS (ORDER BY trx_amount)
"""

SERVED_CONFUSION_BY_DAY = f"""
SELECT trx_days,
    count(*) FILTER (prediction = 1 AND is_fraud = 1) AS tp,
    count(*) FILTER (prediction = 1 AND is_fraud = 0) AS fp,
    count(*) FILTER (prediction = 0 AND is_fraud = 1) AS fn,
    count(*) FILTER (prediction = 0 AND is_fraud = 0) AS tn,
    tp / nullif(tp + fp, 0) AS precision_rate, tp / nullif(tp + fn, 0) AS recall_rate
FROM {LATEST_SERVED_ROWS} JOIN labelled_history USING (trx_id)
WHERE prediction IN (0, 1) AND is_fraud IN (0, 1) GROUP BY trx_days
"""

AMOUNT_DRIFT = """
WITH bins(low, high) AS (
    VALUES ('-inf'::DOUBLE, 10::DOUBLE), (10, 25), (25, 50), (50, 80), (80, 120), (120, 300),
        (300, 'inf'::DOUBLE)
), scored AS (
    SELECT batch_id, low, count(*) AS row_count,
        (count(*) FILTER (trx_amount > low AND trx_amount <= high) + 1) / (count(*) + 7) AS p
    FROM bins JOIN served_log ON isfinite(trx_amount) GROUP BY batch_id, low
), trained AS (
    SELECT low,
        (count(*) FILTER (trx_amount > low AND trx_amount <= high) + 1) / (count(trx_id) + 7) AS q
    FROM bins LEFT JOIN labelled_history ON isfinite(trx_amount) GROUP BY low
)
SELECT batch_id, row_count, sum((p - q) * ln(p / q)) AS psi
FROM scored JOIN trained USING (low) GROUP BY batch_id, row_count
"""

TERMINAL_DELAYED_RISK = """
SELECT d.terminal_id, d.trx_days, count(*) FILTER (is_fraud IN (0, 1)) AS known_count,
    count(*) FILTER (is_fraud = 1) AS fraud_count,
    fraud_count / nullif(known_count, 0) AS fraud_rate
FROM (SELECT DISTINCT terminal_id, trx_days FROM labelled_history) d
LEFT JOIN labelled_history h
    ON h.terminal_id = d.terminal_id AND d.trx_days::BIGINT - h.trx_days BETWEEN 7 AND 34
WHERE d.terminal_id IS NOT NULL AND d.trx_days IS NOT NULL GROUP BY d.terminal_id, d.trx_days
"""

COMMON_POINTS_OF_PURCHASE = """
SELECT terminal_id, count(DISTINCT client_id) AS client_count,
    count(DISTINCT client_id) FILTER (victim) AS victim_count,
    victim_count / client_count AS victim_share
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM labelled_history f
        WHERE f.is_fraud = 1 AND f.client_id = v.client_id AND f.terminal_id <> v.terminal_id
            AND f.trx_days::BIGINT - v.trx_days BETWEEN 1 AND 14
    ) AS victim
    FROM labelled_history v
    WHERE client_id IS NOT NULL AND terminal_id IS NOT NULL AND trx_days IS NOT NULL
)
GROUP BY terminal_id HAVING victim_count > 0
"""

WATCHLIST_ENTRY_YIELD = " UNION ALL ".join(f"""
    SELECT '{kind}' AS kind, w.{kind}_id AS subject_id, start_day, count(trx_id) AS known_count,
        count(*) FILTER (is_fraud = 1) AS fraud_count,
        coalesce(sum({finite_or_null("trx_amount")}) FILTER (is_fraud = 1), 0) AS fraud_amount,
        fraud_count / nullif(known_count, 0) AS fraud_rate
    FROM (SELECT DISTINCT * FROM {kind}_watchlist) w
    LEFT JOIN labelled_history h ON h.{kind}_id = w.{kind}_id AND is_fraud IN (0, 1)
        AND trx_days::BIGINT - start_day BETWEEN 0 AND {days - 1}
    WHERE w.{kind}_id IS NOT NULL AND start_day IS NOT NULL GROUP BY w.{kind}_id, start_day
    """ for kind, days in (("terminal", 28), ("client", 14)))

RECALL_BY_SCENARIO = f"""
SELECT fraud_scenario, count(*) FILTER (prediction = 1) AS caught,
    count(*) FILTER (prediction = 0) AS missed, count(*) - caught - missed AS unjudged,
    caught / nullif(caught + missed, 0) AS recall_rate,
    coalesce(sum({finite_or_null("h.trx_amount")}) FILTER (prediction = 0), 0) AS missed_amount
FROM labelled_history h LEFT JOIN {LATEST_SERVED_ROWS} USING (trx_id)
WHERE is_fraud = 1 GROUP BY fraud_scenario
"""

REVIEW_QUEUE_PRECISION = f"""
SELECT trx_date, count(*) AS queued_clients, count(worst) AS judged_clients,
    count(*) FILTER (worst = 1) AS defrauded_clients,
    defrauded_clients / nullif(judged_clients, 0) AS precision_rate
FROM (
    SELECT trx_date, (
        SELECT max(is_fraud) FROM labelled_history h
        WHERE is_fraud IN (0, 1) AND h.client_id = q.client_id
            AND {to_utc("h.trx_datetime")}::DATE = q.trx_date
    ) AS worst
    FROM ({DAILY_REVIEW_QUEUE}) q
)
GROUP BY trx_date
"""

CARD_BLOCKING_REPLAY = f"""
WITH RECURSIVE used AS MATERIALIZED (
    SELECT trx_id, client_id, prediction, {finite_or_null("trx_amount")} AS amount,
        {parse_timestamp("trx_datetime")} AS paid_at
    FROM {LATEST_SERVED_ROWS} WHERE client_id IS NOT NULL AND paid_at IS NOT NULL
), blocks (client_id, opener) AS (
    SELECT client_id, min({{'paid_at': paid_at, 'trx_id': trx_id}})
    FROM used WHERE prediction = 1 GROUP BY client_id
    UNION ALL SELECT client_id, min({{'paid_at': paid_at, 'trx_id': trx_id}})
    FROM blocks JOIN used USING (client_id)
    WHERE prediction = 1 AND paid_at >= opener.paid_at + INTERVAL 14 DAY GROUP BY client_id
)
SELECT opener.trx_id AS trx_id, b.client_id, opener.paid_at AS blocked_at,
    count(u.trx_id) AS declined_count,
    count(*) FILTER (is_fraud = 1) AS fraud_count, count(*) FILTER (is_fraud = 0) AS clean_count,
    coalesce(sum(amount) FILTER (is_fraud = 1), 0) AS fraud_amount,
    coalesce(sum(amount) FILTER (is_fraud = 0), 0) AS clean_amount
FROM blocks b
LEFT JOIN used u ON u.client_id = b.client_id AND u.paid_at < opener.paid_at + INTERVAL 14 DAY
    AND (u.paid_at, u.trx_id) > (opener.paid_at, opener.trx_id)
LEFT JOIN labelled_history h ON h.trx_id = u.trx_id
GROUP BY opener, b.client_id
"""
