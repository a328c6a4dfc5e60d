"""Graph analysis plans linking cards, terminals and watchlist entries."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import campaigns, networks
from tillwatch.operators.rules import RuleConfig
from tillwatch.operators.spatial import HOME_RADIUS
from tillwatch.sources.tables import read_table


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group defrauded cards into rings, linked by fraud at the same terminal on the same day."""
    return networks.detect_fraud_rings(read_table(spark, data_dir, "labelled_history"))


def skimming_campaigns(
    spark: SparkSession, data_dir: str, radius: float = HOME_RADIUS, days_apart: int = 7
) -> DataFrame:
    """Cluster terminal watchlist entries into campaigns by location and start day."""
    watchlist = read_table(spark, data_dir, "terminal_watchlist")
    terminals = read_table(spark, data_dir, "terminals")
    return campaigns.detect_skimming_campaigns(watchlist, terminals, radius, days_apart)


def watchlist_risk_spread(
    spark: SparkSession, data_dir: str, steps: int = 10, damping: float = 0.85
) -> DataFrame:
    """Score each card and terminal by propagating risk from watchlisted terminals."""
    transactions = read_table(spark, data_dir, "card_transactions")
    watchlist = read_table(spark, data_dir, "terminal_watchlist")
    return networks.propagate_risk(transactions, watchlist, steps, damping)


def exposure_hops(
    spark: SparkSession, data_dir: str, watch_days: int = RuleConfig.terminal_watch_days
) -> DataFrame:
    """Compute each card's hop distance to a currently watchlisted terminal via recent payments."""
    transactions = read_table(spark, data_dir, "card_transactions")
    watchlist = read_table(spark, data_dir, "terminal_watchlist")
    return networks.compute_exposure_hops(transactions, watchlist, watch_days)
