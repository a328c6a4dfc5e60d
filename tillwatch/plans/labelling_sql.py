"""DuckDB SQL equivalents of the labelling plans."""

from tillwatch.plans.preparation_sql import PREPARE_TRANSACTIONS
from tillwatch.plans.sql_fragments import (
    DISTINCT_TRANSACTIONS,
    finite_or_null,
    is_large_amount,
    listed,
    to_utc,
)

_ALL_DAYS = (
    "(SELECT unnest(generate_series(0, max(trx_days))) AS d FROM card_transactions)"
)

# Draft day indexes are unbounded, so generate only days within a transaction's lookback window.
_LOOKBACK_DAYS = """(
    SELECT DISTINCT trx_days - back AS d FROM card_transactions, range(28) AS r(back) WHERE d >= 0
)"""


def _sampled_watchlist_sql(kind: str, days_sql: str) -> str:
    table, salt, sample_size = (
        ("terminals", "s2", 2) if kind == "terminal" else ("cardholders", "s3", 3)
    )
    return f"""(
        SELECT d::INT AS start_day, {kind}_id, row_number() OVER (
            PARTITION BY d ORDER BY md5(concat_ws(':', '{salt}', d, {kind}_id)), {kind}_id
        )::INT AS draw_no
        FROM {table}, {days_sql} QUALIFY draw_no <= {sample_size}
    )"""


def _watched_transactions_sql(client_watchlist: str) -> str:
    return f"""(
        SELECT DISTINCT start_day, trx_id, client_id, trx_days, {finite_or_null("trx_amount")} AS trx_amount
        FROM card_transactions JOIN {client_watchlist} USING (client_id)
        WHERE trx_days >= start_day AND trx_days < start_day::BIGINT + 14
    )"""


def _labelled_transactions_sql(terminal_watchlist: str, client_watchlist: str) -> str:
    return f"""(
        WITH picked AS (
            SELECT trx_id FROM {_watched_transactions_sql(client_watchlist)}
            QUALIFY row_number() OVER (
                PARTITION BY start_day ORDER BY md5(concat_ws(':', 'pick', start_day, trx_id))
            ) <= count(*) OVER (PARTITION BY start_day) // 3
        ), fired AS (
            SELECT *, {is_large_amount()} AS rule_1, {listed("t", "terminal", terminal_watchlist)} AS rule_2,
                (SELECT count(*) FROM picked p WHERE p.trx_id = t.trx_id)::INT AS picks
            FROM {DISTINCT_TRANSACTIONS} t
        )
        SELECT * REPLACE ({finite_or_null("trx_amount")} * pow(5, picks) AS trx_amount),
            (rule_1 OR rule_2 OR picks > 0)::INT AS is_fraud,
            CASE WHEN picks > 0 THEN 3 WHEN rule_2 THEN 2 ELSE rule_1::INT END AS fraud_scenario
        FROM fired
    )"""


def _dataset_sql(days_sql: str) -> str:
    return f"""
    SELECT t.trx_id AS source_trx_id,
        row_number() OVER (ORDER BY t.trx_datetime NULLS LAST, t.trx_id) - 1 AS trx_id,
        {to_utc("t.trx_datetime")} AS trx_datetime, client_id, terminal_id, trx_amount, trx_seconds,
        trx_days, is_fraud, fraud_scenario
    FROM {_labelled_transactions_sql(_sampled_watchlist_sql("terminal", days_sql), _sampled_watchlist_sql("client", days_sql))} t
    """


_LABELLED = _labelled_transactions_sql("terminal_watchlist", "client_watchlist")

BUILD_LABELLED_DATASET = _dataset_sql(_ALL_DAYS)

BUILD_DATASET_FROM_DRAFTS = f"""
WITH card_transactions AS (SELECT * RENAME (draft_id AS trx_id) FROM ({PREPARE_TRANSACTIONS}))
{_dataset_sql(_LOOKBACK_DAYS)}
"""

LABEL_TRANSACTIONS = f"""
SELECT trx_id, client_id, terminal_id, trx_days, trx_amount, picks, is_fraud, fraud_scenario
FROM {_LABELLED}
"""

RULE_HIT_COUNTS = f"""
WITH t AS {_LABELLED}
SELECT 1 AS rule_no, count(*) AS hits, count(*) AS new_hits FROM t WHERE rule_1
UNION ALL SELECT 2, count(*), count(*) FILTER (NOT rule_1) FROM t WHERE rule_2
UNION ALL SELECT 3, count(*), count(*) FILTER (NOT rule_1 AND NOT rule_2) FROM t WHERE picks > 0
"""

FLAG_TERMINAL_WATCHLIST = f"""
SELECT trx_id, terminal_id, trx_days, {listed("t", "terminal")} AS listed FROM {DISTINCT_TRANSACTIONS} t
"""

JOIN_CLIENT_WATCHLIST = f"SELECT * FROM {_watched_transactions_sql('client_watchlist')}"

DRAW_DAILY_WATCHLISTS = f"""
SELECT 'terminal' AS kind, start_day, draw_no, terminal_id AS subject_id
FROM {_sampled_watchlist_sql("terminal", _ALL_DAYS)}
UNION ALL SELECT 'client', start_day, draw_no, client_id FROM {_sampled_watchlist_sql("client", _ALL_DAYS)}
"""

SAMPLE_EXACT_THIRD = f"""
SELECT trx_id, terminal_id, count(*) OVER (PARTITION BY terminal_id) AS group_size
FROM {DISTINCT_TRANSACTIONS} WHERE terminal_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY terminal_id ORDER BY md5(concat_ws(':', 'pick', terminal_id, trx_id)), trx_id
) <= group_size // 3
"""

MERGE_WATCHLIST_PERIODS = """
WITH covered AS (
    SELECT kind, subject_id, start_day + age AS covered_day, bool_or(age = 0) AS starts
    FROM (
        SELECT 'terminal' AS kind, terminal_id AS subject_id, start_day, unnest(range(28)) AS age
        FROM terminal_watchlist
        UNION ALL SELECT 'client', client_id, start_day, unnest(range(14)) FROM client_watchlist
    )
    WHERE subject_id IS NOT NULL AND start_day IS NOT NULL GROUP BY ALL
)
SELECT kind, subject_id, min(covered_day) AS first_day, max(covered_day) AS last_day,
    count(*) FILTER (starts) AS entries
FROM (
    SELECT *,
        covered_day - row_number() OVER (PARTITION BY kind, subject_id ORDER BY covered_day) AS run
    FROM covered
)
GROUP BY kind, subject_id, run
"""

CARDS_TO_REISSUE = f"""
SELECT client_id, count(*) AS exposed_count, count(DISTINCT terminal_id) AS terminal_count,
    min(trx_days) AS first_day, max(trx_days) AS last_day,
    coalesce(sum({finite_or_null("trx_amount")}), 0) AS exposed_amount
FROM {DISTINCT_TRANSACTIONS} t WHERE client_id IS NOT NULL AND {listed("t", "terminal")} GROUP BY client_id
"""

RELABEL_AFTER_WATCHLIST_UPDATE = f"""
SELECT trx_id, terminal_id, trx_days, {is_large_amount()}::INT AS old_scenario, 2 AS new_scenario
FROM {DISTINCT_TRANSACTIONS} t
WHERE {listed("t", "terminal")}
    AND NOT {listed("t", "terminal", "(SELECT * FROM terminal_watchlist WHERE start_day < 152)")}
"""
