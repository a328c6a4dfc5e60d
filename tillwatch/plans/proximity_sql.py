"""DuckDB reference queries for the proximity plans."""

from tillwatch.plans.sql_fragments import (
    ASSIGNED_DRAFTS,
    HOME_DISTANCE,
    CARDHOLDER_LOCATIONS,
    NEARBY_PAIRS,
    TERMINAL_LOCATIONS,
)

RADIUS_JOIN = f"SELECT * FROM {NEARBY_PAIRS}"

REACHABLE_CLIENTS = f"""
SELECT client_id, client_id IN (SELECT client_id FROM {NEARBY_PAIRS}) AS reachable FROM cardholders
"""

NEAR_TERMINALS = f"""
SELECT client_id, coalesce(ids, []) AS near_terminals, coalesce(len(ids), 0)::INT AS terminal_count
FROM cardholders LEFT JOIN (
    SELECT client_id, list(terminal_id ORDER BY terminal_id) AS ids FROM {NEARBY_PAIRS} GROUP BY ALL
) USING (client_id)
"""

ASSIGN_NEAR_TERMINAL = (
    f"SELECT draft_id, client_id, terminal_id, candidates FROM {ASSIGNED_DRAFTS}"
)

NEAREST_TERMINALS = f"""
SELECT client_id,
    row_number() OVER (PARTITION BY client_id ORDER BY distance, terminal_id)::INT AS place,
    terminal_id, distance
FROM (SELECT client_id, terminal_id, {HOME_DISTANCE} AS distance FROM {CARDHOLDER_LOCATIONS}, {TERMINAL_LOCATIONS})
QUALIFY place <= 3
"""

CLIENTS_NEAR_LISTED_TERMINALS = f"""
SELECT client_id, count(DISTINCT terminal_id) AS listed_terminals,
    min(distance) AS nearest_distance, min(start_day) AS first_day,
    count(DISTINCT start_day + age) AS exposed_days
FROM {NEARBY_PAIRS} JOIN terminal_watchlist USING (terminal_id), range(28) AS ages(age)
WHERE start_day IS NOT NULL GROUP BY client_id
"""
