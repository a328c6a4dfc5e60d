"""Spatial joins between cardholder home locations and terminals."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import nearest, spatial
from tillwatch.operators.rules import RuleConfig
from tillwatch.operators.spatial import HOME_RADIUS
from tillwatch.sources.tables import read_repartitioned, read_table


def _read_dimensions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "cardholders"), read_table(
        spark, data_dir, "terminals"
    )


def radius_join(
    spark: SparkSession, data_dir: str, radius: float = HOME_RADIUS
) -> DataFrame:
    """Join each cardholder to every terminal strictly within ``radius`` of their home."""
    return spatial.radius_join(*_read_dimensions(spark, data_dir), radius)


def reachable_clients(
    spark: SparkSession, data_dir: str, radius: float = HOME_RADIUS
) -> DataFrame:
    """Flag whether each cardholder has any terminal within ``radius``."""
    return spatial.flag_reachable_clients(*_read_dimensions(spark, data_dir), radius)


def near_terminals(
    spark: SparkSession, data_dir: str, radius: float = HOME_RADIUS
) -> DataFrame:
    """List the terminals within ``radius`` of each cardholder's home."""
    return spatial.near_terminals(*_read_dimensions(spark, data_dir), radius)


def assign_near_terminal(
    spark: SparkSession, data_dir: str, radius: float = HOME_RADIUS
) -> DataFrame:
    """Deterministically sample one terminal near the cardholder's home for each purchase draft."""
    drafts = read_repartitioned(spark, data_dir, "purchase_drafts").select(
        "draft_id", "client_id"
    )
    return spatial.assign_near_terminal(
        drafts, *_read_dimensions(spark, data_dir), radius
    )


def nearest_terminals(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Find each cardholder's nearest terminals at any distance, as a fallback if none is in range."""
    return nearest.find_nearest_terminals(*_read_dimensions(spark, data_dir), count)


def clients_near_listed_terminals(
    spark: SparkSession,
    data_dir: str,
    radius: float = HOME_RADIUS,
    watch_days: int = RuleConfig.terminal_watch_days,
) -> DataFrame:
    """Find cardholders to warn about a watchlisted terminal within ``radius`` of their home."""
    watchlist = read_table(spark, data_dir, "terminal_watchlist")
    return spatial.find_clients_near_listed_terminals(
        *_read_dimensions(spark, data_dir), watchlist, watch_days, radius
    )
