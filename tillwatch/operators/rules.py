"""The three rules that label transactions as fraud for training and backtests.

1. Large amount: the amount is above a threshold.
2. Compromised terminal: the terminal is on a watchlist.
3. Stolen card: a fraction of watchlisted cards' transactions is sampled, and their amounts scaled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from tillwatch.functions.numbers import any_of, finite, null_to_false, null_to_zero
from tillwatch.operators.joins import mitigate_duplicate_skew
from tillwatch.operators.layout import union_feeds
from tillwatch.operators.sampling import sample_exact_fraction, sample_keys_per_day
from tillwatch.operators.watchlists import (
    flag_terminal_watchlist,
    join_client_watchlist,
)


@dataclass(frozen=True)
class RuleConfig:
    """Rule parameters and the number of watchlist entries sampled per day."""

    amount_threshold: float = 300.0
    terminal_watch_days: int = 28
    client_watch_days: int = 14
    pick_denominator: int = 3
    amount_factor: float = 5.0
    terminals_per_day: int = 2
    clients_per_day: int = 3


def is_large_amount(threshold: float = RuleConfig.amount_threshold) -> Column:
    """Return whether ``trx_amount`` is finite and strictly above the threshold; never null."""
    return null_to_false(finite("trx_amount") > threshold)


def flag_large_amount(
    df: DataFrame, threshold: float = RuleConfig.amount_threshold
) -> DataFrame:
    """Add the ``large_amount`` flag (rule 1)."""
    return df.withColumn("large_amount", is_large_amount(threshold))


def flag_amount_and_terminal(
    df: DataFrame, watchlist: DataFrame, rules: RuleConfig
) -> DataFrame:
    """Apply rules 1 and 2, which are stateless and therefore also work on streams."""
    flagged_df = flag_large_amount(df, rules.amount_threshold)
    return flag_terminal_watchlist(flagged_df, watchlist, rules.terminal_watch_days)


def sample_stolen_card_transactions(
    transactions: DataFrame, watchlist: DataFrame, rules: RuleConfig
) -> DataFrame:
    """Sample an exact fraction of watchlisted cards' transactions per start day (rule 3)."""
    watchlisted_df = join_client_watchlist(
        transactions.select("trx_id", "client_id", "trx_days"),
        watchlist,
        rules.client_watch_days,
    )
    return sample_exact_fraction(
        watchlisted_df, "start_day", "trx_id", rules.pick_denominator
    )


def scale_selected_amounts(
    transactions: DataFrame,
    sampled_df: DataFrame,
    factor: float = RuleConfig.amount_factor,
) -> DataFrame:
    """Add ``picks`` (times sampled) and multiply the amount by ``factor ** picks``, without rounding."""
    counts_df = sampled_df.groupBy("trx_id").agg(count("*").cast("int").alias("picks"))
    times_sampled = null_to_zero("picks")
    return transactions.join(counts_df, "trx_id", "left").withColumns(
        {
            "picks": times_sampled,
            "trx_amount": col("trx_amount") * F.pow(lit(factor), times_sampled),
        }
    )


def label_transactions(
    transactions: DataFrame,
    terminal_watchlist: DataFrame,
    client_watchlist: DataFrame,
    rules: RuleConfig = RuleConfig(),
) -> DataFrame:
    """Deduplicate transactions and add ``is_fraud`` and ``fraud_scenario``, the last matching rule.

    ``large_amount``, ``listed_terminal`` and ``picks`` show which rules matched. Rule 1 uses the
    amount before rule 3 scales it.
    """
    # Deduplicating by id leaves the rows partitioned for the join with the sampled transactions.
    deduplicated_df = transactions.dropDuplicates(["trx_id"]).withColumn(
        "trx_amount", finite("trx_amount")
    )
    sampled_df = sample_stolen_card_transactions(transactions, client_watchlist, rules)
    scaled_df = scale_selected_amounts(
        flag_large_amount(deduplicated_df, rules.amount_threshold),
        sampled_df,
        rules.amount_factor,
    )
    flagged_df = flag_terminal_watchlist(
        scaled_df, terminal_watchlist, rules.terminal_watch_days
    )
    scenario = when(col("picks") > 0, 3).otherwise(row_scenario())
    return flagged_df.withColumns(
        {"is_fraud": (scenario > 0).cast("int"), "fraud_scenario": scenario}
    )


def row_scenario() -> Column:
    """Return the fraud scenario based only on rules 1 and 2."""
    return when(col("listed_terminal"), 2).when(col("large_amount"), 1).otherwise(0)


def get_flagged_transactions(
    transactions: DataFrame,
    terminal_watchlist: DataFrame,
    client_watchlist: DataFrame,
    rules: RuleConfig = RuleConfig(),
) -> DataFrame:
    """Return the rule flags of transactions that match any rule. Other rows are not shuffled."""
    flags = ["large_amount", "listed_terminal"]
    projected_df = transactions.select(
        "trx_id", "terminal_id", "trx_days", "trx_amount"
    )
    flagged_df = flag_amount_and_terminal(
        *mitigate_duplicate_skew(projected_df, terminal_watchlist), rules
    )
    sampled_df = sample_stolen_card_transactions(transactions, client_watchlist, rules)
    return (
        union_feeds(
            flagged_df.where(any_of(map(col, flags))),
            sampled_df.select("trx_id", "start_day"),
        )
        .groupBy("trx_id")
        .agg(
            *[null_to_false(F.max(flag)).alias(flag) for flag in flags],
            count("start_day").alias("picks")
        )
    )


def count_rule_hits(labelled_df: DataFrame) -> DataFrame:
    """Count each rule's ``hits`` and its ``new_hits``, those not flagged by an earlier rule."""
    conditions = [col("large_amount"), col("listed_terminal"), col("picks") > 0]
    counts = []
    already_flagged = lit(False)
    for rule_number, is_hit in enumerate(conditions, start=1):
        counts.append(
            struct(
                lit(rule_number).alias("rule_no"),
                count_if(is_hit).alias("hits"),
                count_if(is_hit & ~already_flagged).alias("new_hits"),
            )
        )
        already_flagged |= is_hit
    return labelled_df.agg(array(*counts).alias("rules")).select(inline("rules"))


def sample_watchlists(
    cardholders: DataFrame,
    terminals: DataFrame,
    days: DataFrame,
    rules: RuleConfig = RuleConfig(),
) -> tuple[DataFrame, DataFrame]:
    """Sample terminal and client watchlists with entries starting on each of the given days."""
    return (
        sample_keys_per_day(
            terminals, "terminal_id", days, rules.terminals_per_day, tag="s2"
        ),
        sample_keys_per_day(
            cardholders, "client_id", days, rules.clients_per_day, tag="s3"
        ),
    )


def get_relabelled_rows(
    labelled_df: DataFrame, new_entries: DataFrame, rules: RuleConfig = RuleConfig()
) -> DataFrame:
    """Return rows raised to scenario 2 by new terminal watchlist entries, with their ``old_scenario``."""
    candidates_df = labelled_df.where(col("fraud_scenario") < 2)
    return (
        flag_terminal_watchlist(
            candidates_df, new_entries, rules.terminal_watch_days, "_listed"
        )
        .where("_listed")
        .drop("_listed")
        .withColumns({"old_scenario": col("fraud_scenario"), "fraud_scenario": lit(2)})
    )
