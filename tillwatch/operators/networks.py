"""Fraud ring detection and risk propagation on the bipartite card-terminal graph."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, inline, least, lit, struct, when

from tillwatch.functions.numbers import null_to_zero
from tillwatch.operators.components import with_component
from tillwatch.operators.days import last_day
from tillwatch.operators.joins import lookup
from tillwatch.sources.tables import read_parts
from tillwatch.workspace import new_workspace_path, stash

# Number of risk propagation steps between checkpoints, which truncate the lineage.
_CHECKPOINT_INTERVAL = 5

# Frontiers with at most this many nodes are pushed down to the edge scan as a filter.
_SMALL_FRONTIER_THRESHOLD = 1000

_EXPOSURE_SCHEMA = "client_id bigint, hops int, source_terminal_id bigint"


def build_payment_edges(transactions: DataFrame) -> DataFrame:
    """Return the distinct card-terminal pairs in the transactions, excluding null ids."""
    return transactions.select("client_id", "terminal_id").dropna().distinct()


def detect_fraud_rings(history: DataFrame) -> DataFrame:
    """Group cards that are transitively connected by fraud at the same terminal on the same day.

    The cards for each terminal and day are linked to one representative rather than pairwise, so
    the edge count is linear in the number of victims even at a busy terminal.
    """
    incident_keys = ["terminal_id", "trx_days"]
    fraud_counts = stash(
        history.where(col("is_fraud") == 1)
        .select("client_id", *incident_keys)
        .dropna()
        .groupBy("client_id", *incident_keys)
        .agg(F.count("*").alias("frauds"))
    )
    representatives = fraud_counts.groupBy(*incident_keys).agg(
        F.min("client_id").alias("b")
    )
    edges = lookup(fraud_counts, representatives, incident_keys).select(
        col("client_id").alias("a"), "b"
    )
    victims = fraud_counts.groupBy("client_id").agg(F.sum("frauds").alias("frauds"))
    members = with_component(victims, edges, "client_id")
    rings = members.groupBy("component").agg(
        F.min("client_id").alias("ring_id"),
        F.count("*").alias("ring_clients"),
        F.sum("frauds").alias("ring_frauds"),
    )
    return lookup(members, rings, ["component"]).drop("component", "frauds")


def propagate_risk(
    transactions: DataFrame,
    watchlist: DataFrame,
    steps: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Propagate risk scores from watchlisted terminals.

    Each step takes a weighted average of a node's prior and its neighbours' mean risk. The steps
    between checkpoints form a single query plan, in which the edges are shuffled only once.
    """
    watchlisted = watchlist.select("terminal_id", lit(1.0).alias("listed")).distinct()
    edges = lookup(build_payment_edges(transactions), watchlisted, ["terminal_id"])

    def build_directed_edge(source: str, target: str, prior: Column) -> Column:
        return struct(
            lit(source == "terminal_id").alias("is_terminal"),
            col(source).alias("node_id"),
            col(target).alias("target"),
            prior.alias("target_prior"),
        )

    edge_pair = array(
        build_directed_edge("client_id", "terminal_id", null_to_zero("listed")),
        build_directed_edge("terminal_id", "client_id", lit(0.0)),
    )
    directed_edges = stash(edges.select(inline(edge_pair)))
    target_keys = [
        (~col("is_terminal")).alias("is_terminal"),
        col("target").alias("node_id"),
    ]
    damped_risk = (1 - damping) * F.max("target_prior") + damping * avg("risk")

    risk = directed_edges.groupBy(*target_keys).agg(F.max("target_prior").alias("risk"))
    for step in range(steps):
        if step and step % _CHECKPOINT_INTERVAL == 0:
            risk = stash(risk)
        messages = lookup(directed_edges, risk, ["is_terminal", "node_id"])
        risk = messages.groupBy(*target_keys).agg(
            least(damped_risk, lit(1.0)).alias("risk")
        )
    node_type = when(col("is_terminal"), "terminal").otherwise("client")
    return risk.select(node_type.alias("kind"), "node_id", "risk")


def compute_exposure_hops(
    transactions: DataFrame, watchlist: DataFrame, window_days: int
) -> DataFrame:
    """Compute each reachable card's hop count to the nearest currently watchlisted terminal.

    Run a breadth-first search over edges from the last ``window_days`` days. The graph is
    bipartite, so a node's neighbours lie in adjacent layers and each new layer is anti-joined only
    against the layer two hops back, rather than all visited nodes. Edges are stored sorted by each
    endpoint, so a small frontier reads only the pages containing its edges.
    """
    latest_day = last_day(transactions) or 0
    recent = transactions.where(col("trx_days") > latest_day - window_days)
    edges_sorted_by = {
        "terminal_id": stash(build_payment_edges(recent).orderBy("terminal_id"))
    }
    edges_sorted_by["client_id"] = stash(
        edges_sorted_by["terminal_id"].orderBy("client_id")
    )

    frontier = (
        watchlist.where(
            col("start_day").between(latest_day - window_days + 1, latest_day)
        )
        .select("terminal_id", col("terminal_id").alias("source_terminal_id"))
        .dropna()
        .distinct()
    )
    spark = transactions.sparkSession
    previous_frontier = edges_sorted_by["client_id"].limit(0)
    layers_path, source_key, target_key = (
        new_workspace_path(spark, "layers"),
        "terminal_id",
        "client_id",
    )
    for hops in count(1):
        frontier_ids = [
            str(node)
            for (node,) in frontier.select(source_key).head(
                _SMALL_FRONTIER_THRESHOLD + 1
            )
        ]
        if not frontier_ids:
            return read_parts(spark, f"{layers_path}/client_id", _EXPOSURE_SCHEMA)
        edges = edges_sorted_by[source_key]
        if len(frontier_ids) <= _SMALL_FRONTIER_THRESHOLD:
            edges = edges.where(f"{source_key} IN ({', '.join(frontier_ids)})")
        neighbours = lookup(edges, frontier, [source_key], "inner").groupBy(target_key)
        layer = neighbours.agg(
            lit(hops).alias("hops"),
            F.min("source_terminal_id").alias("source_terminal_id"),
        )
        next_frontier = stash(
            layer.join(previous_frontier, target_key, "left_anti"),
            f"{layers_path}/{target_key}/{hops}",
        )
        frontier, previous_frontier, source_key, target_key = (
            next_frontier,
            frontier,
            target_key,
            source_key,
        )
