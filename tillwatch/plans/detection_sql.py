"""DuckDB SQL equivalents of the detection plans."""

from tillwatch.plans.sql_fragments import (
    HOME_DISTANCE,
    TERMINAL_LOCATIONS,
    DISTINCT_TRANSACTIONS,
    finite_or_null,
)

_EVENTS = f"""(
    SELECT *, epoch_us(trx_datetime) AS micros, {finite_or_null("trx_amount")} AS amount FROM {DISTINCT_TRANSACTIONS}
    WHERE client_id IS NOT NULL AND trx_datetime IS NOT NULL
)"""


def _trailing_window_sql(days: int) -> str:
    range_micros = days * 86400 * 10**6 - 1
    return f"(PARTITION BY client_id ORDER BY micros RANGE {range_micros} PRECEDING)"


CLIENT_ROLLING_SPEND = f"""
SELECT trx_id, client_id,
    count(*) OVER d1 AS count_1d, count(*) OVER d7 AS count_7d, count(*) OVER d30 AS count_30d,
    avg(amount) OVER d1 AS avg_1d, avg(amount) OVER d7 AS avg_7d, avg(amount) OVER d30 AS avg_30d
FROM {_EVENTS} WINDOW d1 AS {_trailing_window_sql(1)}, d7 AS {_trailing_window_sql(7)}, d30 AS {_trailing_window_sql(30)}
"""

IMPOSSIBLE_TRAVEL = f"""
SELECT trx_id, client_id, previous_trx_id, gap // 1000000 AS gap_seconds,
    sqrt(dx * dx + dy * dy) AS distance
FROM (
    SELECT trx_id, client_id, lag(trx_id) OVER w AS previous_trx_id,
        micros - lag(micros) OVER w AS gap, x - lag(x) OVER w AS dx, y - lag(y) OVER w AS dy
    FROM {_EVENTS} JOIN {TERMINAL_LOCATIONS} USING (terminal_id)
    WINDOW w AS (PARTITION BY client_id ORDER BY micros, trx_id)
)
WHERE gap <= 600000000 AND distance >= 10
"""

DOUBLE_CHARGES = f"""
SELECT trx_id, lag(trx_id) OVER w AS previous_trx_id, client_id, terminal_id, trx_amount,
    (micros - lag(micros) OVER w) // 1000000 AS gap_seconds
FROM {_EVENTS} WHERE terminal_id IS NOT NULL AND amount > 0
WINDOW w AS (PARTITION BY client_id, terminal_id, trx_amount ORDER BY micros, trx_id)
QUALIFY micros - lag(micros) OVER w <= 60000000
"""

OFF_PROFILE_TRANSACTIONS = f"""
SELECT trx_id, client_id, terminal_id,
    CASE WHEN isfinite(x_client_coordinate) AND isfinite(y_client_coordinate)
        THEN {HOME_DISTANCE} END AS distance,
    coalesce(distance >= 5, false) AS far_from_home,
    coalesce(
        {finite_or_null("trx_amount")} > {finite_or_null("average_amount")} + 3 * {finite_or_null("amount_std_dev")}, false
    ) AS unusual_amount
FROM {DISTINCT_TRANSACTIONS} LEFT JOIN cardholders USING (client_id) LEFT JOIN {TERMINAL_LOCATIONS} USING (terminal_id)
WHERE far_from_home OR unusual_amount
"""

CARD_TESTING_STRIKES = f"""
SELECT trx_id, client_id, trx_amount,
    count(*) FILTER (amount > 0 AND amount <= 5) OVER {_trailing_window_sql(1)} AS probe_count
FROM {_EVENTS} QUALIFY amount >= 50 AND probe_count >= 2
"""
