"""Plans that label ``card_transactions`` with the fraud rules and process the watchlists."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.functions.numbers import finite
from tillwatch.operators import rules as fraud_rules
from tillwatch.operators import watchlists
from tillwatch.operators.days import count_days, day_spine, get_lookback_days
from tillwatch.operators.joins import mitigate_duplicate_skew
from tillwatch.operators.keys import deduplicate_transactions
from tillwatch.operators.ordering import assign_chronological_ids
from tillwatch.operators.rules import RuleConfig
from tillwatch.operators.sampling import sample_exact_fraction
from tillwatch.plans.preparation import prepare_transactions
from tillwatch.schemas import TRANSACTION_SCHEMA
from tillwatch.sources.merge_table import UpsertTable
from tillwatch.sources.tables import read_table, save_table
from tillwatch.workspace import new_workspace_path, stash

log = logging.getLogger(__name__)

_LABEL_COLUMNS = ["is_fraud", "fraud_scenario"]


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_transactions").select(*TRANSACTION_SCHEMA)


def _read_watchlists(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    terminal_watchlist = read_table(spark, data_dir, "terminal_watchlist")
    return terminal_watchlist, read_table(spark, data_dir, "client_watchlist")


def _save_with_report(labelled: DataFrame, output: str) -> DataFrame:
    stored = save_table(labelled, f"{output}/labelled")
    for rule in save_table(
        fraud_rules.count_rule_hits(stored), f"{output}/rule_hits"
    ).collect():
        log.info("rule %d newly flagged %d transactions", rule.rule_no, rule.new_hits)
    return stored


def _sample_watchlists(
    spark: SparkSession, data_dir: str, days: DataFrame, rules: RuleConfig
) -> tuple[DataFrame, DataFrame]:
    cardholders = read_table(spark, data_dir, "cardholders")
    terminals = read_table(spark, data_dir, "terminals")
    return fraud_rules.sample_watchlists(cardholders, terminals, days, rules)


def _build_dataset(
    transactions: DataFrame, data_dir: str, output: str, rules: RuleConfig
) -> DataFrame:
    # Sample only days whose entries could match a transaction, so outlier days add little cost.
    max_watch_days = max(rules.terminal_watch_days, rules.client_watch_days)
    days = stash(get_lookback_days(transactions, max_watch_days))
    sampled_watchlists = _sample_watchlists(
        transactions.sparkSession, data_dir, days, rules
    )
    labelled = fraud_rules.label_transactions(transactions, *sampled_watchlists, rules)
    timeline = deduplicate_transactions(transactions, "trx_datetime")
    numbered = (
        assign_chronological_ids(labelled, "position", timeline=timeline)
        .withColumnRenamed("trx_id", "source_trx_id")
        .withColumnRenamed("position", "trx_id")
    )
    return _save_with_report(numbered, output).select(
        "source_trx_id", *TRANSACTION_SCHEMA, *_LABEL_COLUMNS
    )


def build_labelled_dataset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: RuleConfig = RuleConfig(),
) -> DataFrame:
    """Sample daily watchlists, apply the three rules, and write the rows with chronological IDs."""
    output = output or new_workspace_path(spark, "dataset")
    return _build_dataset(_read_transactions(spark, data_dir), data_dir, output, rules)


def build_dataset_from_drafts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: RuleConfig = RuleConfig(),
) -> DataFrame:
    """Build a labelled training dataset with chronological IDs from purchase drafts."""
    output = output or new_workspace_path(spark, "dataset")
    prepared = prepare_transactions(spark, data_dir, output).withColumnRenamed(
        "draft_id", "trx_id"
    )
    return _build_dataset(prepared, data_dir, output, rules)


def label_transactions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: RuleConfig = RuleConfig(),
) -> DataFrame:
    """Apply the three rules with user-supplied watchlists and write the labelled table."""
    labelled = fraud_rules.label_transactions(
        _read_transactions(spark, data_dir), *_read_watchlists(spark, data_dir), rules
    )
    stored = _save_with_report(
        labelled, output or new_workspace_path(spark, "labelled")
    )
    return stored.select(
        "trx_id",
        "client_id",
        "terminal_id",
        "trx_days",
        "trx_amount",
        "picks",
        *_LABEL_COLUMNS,
    )


def rule_hit_counts(
    spark: SparkSession, data_dir: str, rules: RuleConfig = RuleConfig()
) -> DataFrame:
    """Count each rule's total hits and the hits not already flagged by an earlier rule."""
    flagged = fraud_rules.get_flagged_transactions(
        _read_transactions(spark, data_dir), *_read_watchlists(spark, data_dir), rules
    )
    return fraud_rules.count_rule_hits(flagged)


def flag_terminal_watchlist(
    spark: SparkSession, data_dir: str, watch_days: int = RuleConfig.terminal_watch_days
) -> DataFrame:
    """Flag whether each transaction's terminal was watchlisted on the transaction day."""
    deduplicated = deduplicate_transactions(
        _read_transactions(spark, data_dir), "terminal_id", "trx_days"
    )
    watchlist = read_table(spark, data_dir, "terminal_watchlist")
    return watchlists.flag_terminal_watchlist(
        deduplicated, watchlist, watch_days, "listed"
    )


def join_client_watchlist(
    spark: SparkSession, data_dir: str, watch_days: int = RuleConfig.client_watch_days
) -> DataFrame:
    """Return transactions on watchlisted cards, with one row per matching watchlist entry."""
    transactions = _read_transactions(spark, data_dir).select(
        "trx_id", "client_id", "trx_days", finite("trx_amount").alias("trx_amount")
    )
    watchlist = read_table(spark, data_dir, "client_watchlist")
    return watchlists.join_client_watchlist(transactions, watchlist, watch_days)


def draw_daily_watchlists(
    spark: SparkSession, data_dir: str, rules: RuleConfig = RuleConfig()
) -> DataFrame:
    """Deterministically sample terminals and cards per day for use in watchlists or audits."""
    days = day_spine(spark, count_days(_read_transactions(spark, data_dir)))
    return watchlists.union_by_kind(*_sample_watchlists(spark, data_dir, days, rules))


def sample_exact_third(
    spark: SparkSession, data_dir: str, denominator: int = 3
) -> DataFrame:
    """Sample ``1 / denominator`` of each terminal's transactions (rounded down) for auditing."""
    deduplicated = deduplicate_transactions(
        _read_transactions(spark, data_dir), "terminal_id"
    ).dropna()
    return sample_exact_fraction(deduplicated, "terminal_id", "trx_id", denominator)


def merge_watchlist_periods(
    spark: SparkSession, data_dir: str, rules: RuleConfig = RuleConfig()
) -> DataFrame:
    """Merge overlapping or adjacent watchlist periods for each terminal and card."""
    terminal_watchlist, client_watchlist = _read_watchlists(spark, data_dir)
    return watchlists.union_by_kind(
        watchlists.merge_watch_periods(
            terminal_watchlist, "terminal_id", rules.terminal_watch_days
        ),
        watchlists.merge_watch_periods(
            client_watchlist, "client_id", rules.client_watch_days
        ),
    )


def cards_to_reissue(
    spark: SparkSession, data_dir: str, watch_days: int = RuleConfig.terminal_watch_days
) -> DataFrame:
    """Return exposure metrics for cards used at a terminal while it was watchlisted."""
    watchlist = read_table(spark, data_dir, "terminal_watchlist")
    return watchlists.compute_card_exposure(
        _read_transactions(spark, data_dir), watchlist, watch_days
    )


def relabel_after_watchlist_update(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_new_day: int = 152,
    rules: RuleConfig = RuleConfig(),
) -> DataFrame:
    """Upsert labels for terminal watchlist entries from ``first_new_day`` on; return the changes.

    The first run initializes the table by applying rules 1 and 2 with the earlier entries.
    """
    output = output or new_workspace_path(spark, "relabelled")
    schema = {**TRANSACTION_SCHEMA, "fraud_scenario": "int", "revision": "bigint"}
    table = UpsertTable(
        spark, f"{output}/labelled", schema, key="trx_id", version="revision"
    )
    watchlist = read_table(spark, data_dir, "terminal_watchlist")
    is_new = col("start_day") >= first_new_day
    if table.last_number() is None:
        join_inputs = mitigate_duplicate_skew(
            _read_transactions(spark, data_dir), watchlist.where(~is_new)
        )
        flagged = fraud_rules.flag_amount_and_terminal(*join_inputs, rules)
        table.revise(flagged.withColumn("fraud_scenario", fraud_rules.row_scenario()))

    candidates = table.read(lambda df: df.where(col("trx_days") >= first_new_day))
    relabelled = fraud_rules.get_relabelled_rows(
        candidates, watchlist.where(is_new), rules
    )
    changes = save_table(relabelled, f"{output}/changes")
    table.revise(changes)
    new_scenario = col("fraud_scenario").alias("new_scenario")
    return changes.select(
        "trx_id", "terminal_id", "trx_days", "old_scenario", new_scenario
    )
