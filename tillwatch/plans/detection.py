"""Rule-based fraud detection plans for ``card_transactions``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.times import SECONDS_PER_DAY
from tillwatch.operators import activity
from tillwatch.operators.spatial import HOME_RADIUS
from tillwatch.sources.tables import read_table


def client_rolling_spend(
    spark: SparkSession, data_dir: str, days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute the card's rolling transaction count and average amount at each transaction."""
    return activity.compute_rolling_spend(
        read_table(spark, data_dir, "card_transactions"), days
    )


def impossible_travel(
    spark: SparkSession,
    data_dir: str,
    seconds: int = 600,
    min_distance: float = 2 * HOME_RADIUS,
) -> DataFrame:
    """Detect likely cloned cards: rapid use at terminals too far apart to share a home area."""
    transactions = read_table(spark, data_dir, "card_transactions")
    terminals = read_table(spark, data_dir, "terminals")
    return activity.detect_impossible_travel(
        transactions, terminals, seconds, min_distance
    )


def double_charges(spark: SparkSession, data_dir: str, seconds: int = 60) -> DataFrame:
    """Detect distinct transactions with the same card, terminal and amount within ``seconds``."""
    return activity.detect_double_charges(
        read_table(spark, data_dir, "card_transactions"), seconds
    )


def off_profile_transactions(
    spark: SparkSession,
    data_dir: str,
    radius: float = HOME_RADIUS,
    deviations: float = 3.0,
) -> DataFrame:
    """Detect transactions outside the cardholder's home radius or far above their mean amount."""
    return activity.detect_off_profile(
        read_table(spark, data_dir, "card_transactions"),
        read_table(spark, data_dir, "cardholders"),
        read_table(spark, data_dir, "terminals"),
        radius,
        deviations,
    )


def card_testing_strikes(
    spark: SparkSession,
    data_dir: str,
    probes: int = 2,
    probe_amount: float = 5.0,
    strike_amount: float = 50.0,
    seconds: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Detect card testing: a large charge shortly after several small ones on the same card."""
    transactions = read_table(spark, data_dir, "card_transactions")
    return activity.detect_card_testing(
        transactions, probes, probe_amount, strike_amount, seconds
    )
