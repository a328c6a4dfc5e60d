"""DuckDB reference queries for the serving plans."""

from tillwatch.plans.sql_fragments import LATEST_SERVED_ROWS, finite_or_null, to_utc

UPSERT_SERVED_TABLE = f"""
SELECT trx_id, trx_datetime, client_id, terminal_id, trx_amount, trx_seconds, on_night,
    {to_utc("ingested_at")} AS ingested_at, prediction
FROM {LATEST_SERVED_ROWS}
"""

SERVED_VERSION_HISTORY = f"""
WITH writes AS (
    SELECT trx_id, write_seq, client_id, terminal_id,
        {finite_or_null("trx_amount")} AS trx_amount, {finite_or_null("prediction")} AS prediction
    FROM served_log WHERE trx_id IS NOT NULL
), marked AS (
    SELECT *, lag(write_seq) OVER w IS NULL
        OR client_id IS DISTINCT FROM lag(client_id) OVER w
        OR terminal_id IS DISTINCT FROM lag(terminal_id) OVER w
        OR trx_amount IS DISTINCT FROM lag(trx_amount) OVER w
        OR prediction IS DISTINCT FROM lag(prediction) OVER w AS opens
    FROM writes WINDOW w AS (PARTITION BY trx_id ORDER BY write_seq)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY trx_id ORDER BY write_seq)::INT AS version_no
    FROM marked
)
SELECT trx_id, version_no, client_id, terminal_id, trx_amount, prediction,
    min(write_seq) AS from_seq,
    lead(min(write_seq)) OVER (PARTITION BY trx_id ORDER BY version_no) AS to_seq,
    count(*) AS writes
FROM numbered GROUP BY trx_id, version_no, client_id, terminal_id, trx_amount, prediction
"""

RECONCILE_SERVED_WITH_HISTORY = f"""
SELECT coalesce(h.trx_id, s.trx_id) AS trx_id,
    CASE WHEN s.trx_id IS NULL THEN 'not_served' WHEN h.trx_id IS NULL THEN 'not_in_history'
        ELSE 'differs' END AS finding,
    {finite_or_null("h.trx_amount")} AS history_amount, {finite_or_null("s.trx_amount")} AS served_amount
FROM labelled_history h FULL JOIN {LATEST_SERVED_ROWS} s ON h.trx_id = s.trx_id
WHERE h.trx_id IS NULL OR s.trx_id IS NULL OR h.client_id IS DISTINCT FROM s.client_id
    OR h.terminal_id IS DISTINCT FROM s.terminal_id OR history_amount IS DISTINCT FROM served_amount
"""
