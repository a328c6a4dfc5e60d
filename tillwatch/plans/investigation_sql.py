"""DuckDB SQL equivalents of the investigation plans."""

from tillwatch.plans.sql_fragments import TERMINAL_LOCATIONS

# Label each node with its minimum reachable node. Needs `nodes(node)` and symmetric `edges(a, b)`.
_CONNECTED_COMPONENTS_CTE = """
smallest(node, root) USING KEY (node) AS (
    SELECT node, node FROM nodes
    UNION ALL
    SELECT b, min(s.root) FROM smallest s JOIN edges ON a = s.node
    JOIN recurring.smallest known ON known.node = b
    WHERE s.root < known.root GROUP BY b
)"""

FRAUD_RINGS = f"""
WITH RECURSIVE frauds AS (
    SELECT client_id, terminal_id, trx_days FROM labelled_history
    WHERE is_fraud = 1
        AND client_id IS NOT NULL AND terminal_id IS NOT NULL AND trx_days IS NOT NULL
), nodes AS (SELECT client_id AS node, count(*) AS n FROM frauds GROUP BY client_id),
edges AS (
    SELECT DISTINCT f.client_id AS a, g.client_id AS b
    FROM frauds f JOIN frauds g USING (terminal_id, trx_days)
), {_CONNECTED_COMPONENTS_CTE}
SELECT node AS client_id, root AS ring_id, count(*) OVER (PARTITION BY root) AS ring_clients,
    sum(n) OVER (PARTITION BY root)::BIGINT AS ring_frauds
FROM smallest JOIN nodes USING (node)
"""

SKIMMING_CAMPAIGNS = f"""
WITH RECURSIVE nodes AS (
    SELECT *, row_number() OVER (ORDER BY start_day, terminal_id) AS node
    FROM (SELECT DISTINCT * FROM terminal_watchlist WHERE start_day IS NOT NULL)
    JOIN {TERMINAL_LOCATIONS} USING (terminal_id)
), edges AS (
    SELECT m.node AS a, n.node AS b FROM nodes m, nodes n
    WHERE sqrt((m.x - n.x) * (m.x - n.x) + (m.y - n.y) * (m.y - n.y)) < 5
        AND abs(m.start_day::BIGINT - n.start_day) <= 7
), {_CONNECTED_COMPONENTS_CTE}
SELECT n.terminal_id, n.start_day, r.start_day AS campaign_day,
    r.terminal_id AS campaign_terminal_id, count(*) OVER (PARTITION BY root) AS campaign_size
FROM smallest s JOIN nodes n ON n.node = s.node JOIN nodes r ON r.node = s.root
"""

WATCHLIST_RISK_SPREAD = """
WITH RECURSIVE links AS (
    SELECT DISTINCT client_id, terminal_id,
        if(terminal_id IN (SELECT terminal_id FROM terminal_watchlist), 1, 0)::DOUBLE AS prior
    FROM card_transactions WHERE client_id IS NOT NULL AND terminal_id IS NOT NULL
), neighbours AS (
    SELECT 'terminal' AS kind, terminal_id AS node_id, prior, client_id AS other FROM links
    UNION ALL SELECT 'client', client_id, 0, terminal_id FROM links
), risks AS (
    SELECT DISTINCT 0 AS step, kind, node_id, prior AS risk FROM neighbours
    UNION ALL
    SELECT step + 1, n.kind, n.node_id, 0.15 * prior + 0.85 * avg(risk)
    FROM neighbours n JOIN risks r ON r.node_id = n.other AND r.kind <> n.kind
    WHERE step < 10 GROUP BY step, n.kind, n.node_id, prior
)
SELECT kind, node_id, risk FROM risks WHERE step = 10
"""

EXPOSURE_HOPS = """
WITH RECURSIVE today AS (SELECT max(trx_days)::BIGINT AS d FROM card_transactions),
links AS (
    SELECT DISTINCT client_id, terminal_id FROM card_transactions, today
    WHERE trx_days > d - 28 AND client_id IS NOT NULL AND terminal_id IS NOT NULL
), arcs AS (
    SELECT true AS to_client, terminal_id AS a, client_id AS b FROM links
    UNION ALL SELECT false, client_id, terminal_id FROM links
), reached(is_client, node, hops, source) USING KEY (is_client, node) AS (
    SELECT DISTINCT false, terminal_id, 0, terminal_id FROM terminal_watchlist, today
    WHERE d - start_day BETWEEN 0 AND 27 AND terminal_id IS NOT NULL
    UNION ALL
    SELECT to_client, b, min(r.hops) + 1, min(r.source)
    FROM reached r JOIN arcs ON a = r.node AND to_client <> r.is_client
    ANTI JOIN recurring.reached seen ON seen.is_client = to_client AND seen.node = b
    GROUP BY to_client, b
)
SELECT node AS client_id, hops, source AS source_terminal_id FROM reached WHERE is_client
"""
