"""Approximate distinct card counts and amount and lag quantiles for ``card_transactions``."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import statistics
from tillwatch.sources.tables import read_table


def approx_clients_per_terminal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cards per terminal to measure exposure if the terminal is compromised."""
    return statistics.estimate_clients_per_terminal(
        read_table(spark, data_dir, "card_transactions")
    )


def approx_active_clients(
    spark: SparkSession, data_dir: str, days: int = 28
) -> DataFrame:
    """Estimate distinct active cards per day and over a trailing window of ``days`` days."""
    return statistics.estimate_active_clients(
        read_table(spark, data_dir, "card_transactions"), days
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each terminal's median and upper amount quantiles.

    These allow per-terminal thresholds instead of a single global one.
    """
    return statistics.compute_terminal_amount_quantiles(
        read_table(spark, data_dir, "card_transactions")
    )


def posting_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the typical and worst-case lag between purchase and posting for each posting day."""
    return statistics.compute_posting_lags(
        read_table(spark, data_dir, "card_transactions")
    )
