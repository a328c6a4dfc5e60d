"""DuckDB SQL equivalents of the delivery plans."""

from tillwatch.plans.sql_fragments import finite_or_null, night, to_utc

DAILY_EXPORT = f"""
SELECT trx_id AS v0, floor(epoch_us(trx_datetime) / 1000)::BIGINT AS v1, client_id AS v2,
    terminal_id AS v3, {finite_or_null("trx_amount")} AS v4, trx_seconds AS v5,
    (CASE WHEN is_fraud IN (0, 1) THEN is_fraud END)::INT AS v6, {night("trx_datetime")} AS v7
FROM labelled_history
"""

INCREMENTAL_DAILY_EXPORT = f"""
SELECT {to_utc("trx_datetime")}::DATE AS trx_date, count(*) AS record_count,
    sum({night("trx_datetime")})::BIGINT AS night_count,
    min(trx_id) AS min_trx_id, max(trx_id) AS max_trx_id
FROM labelled_history WHERE trx_datetime IS NOT NULL GROUP BY ALL
"""

DELIVERY_TO_DASHBOARD = f"""
SELECT client_id, count(*) AS trx_count, avg(is_fraud) AS avg_prediction,
    max(trx_amount) AS max_amount, coalesce(sum({night("trx_datetime")}), 0)::BIGINT AS night_count
FROM labelled_history WHERE isfinite(trx_amount) AND is_fraud IN (0, 1) GROUP BY client_id
"""
