"""Plans that evaluate the rules, terminals and deployed model against ``labelled_history``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.times import SECONDS_PER_DAY
from tillwatch.operators import backtests, blocking, reports, statistics
from tillwatch.operators.backtests import LABEL_DELAY_DAYS
from tillwatch.operators.rules import RuleConfig
from tillwatch.operators.served import get_latest_records
from tillwatch.operators.watchlists import union_by_kind
from tillwatch.sources.tables import read_table


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labelled_history")


def _read_latest_served(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_records(read_table(spark, data_dir, "served_log"))


def rule_backtest(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[float] = (120, 300),
    rules: RuleConfig = RuleConfig(),
) -> DataFrame:
    """Compute precision and recall per amount threshold, per watchlist and for all rules combined."""
    return backtests.backtest_rules(
        _read_history(spark, data_dir),
        read_table(spark, data_dir, "terminal_watchlist"),
        read_table(spark, data_dir, "client_watchlist"),
        thresholds,
        rules,
    )


def amount_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount rule's full precision-recall curve for threshold tuning."""
    return backtests.compute_threshold_curve(_read_history(spark, data_dir))


def served_confusion_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's daily confusion matrix against the delayed labels."""
    return backtests.compute_daily_confusion_matrix(
        _read_latest_served(spark, data_dir), _read_history(spark, data_dir)
    )


def card_blocking_replay(
    spark: SparkSession, data_dir: str, days: int = 14
) -> DataFrame:
    """Simulate blocking cards on predicted fraud; report declined fraud and legitimate spending."""
    served = _read_latest_served(spark, data_dir)
    history = _read_history(spark, data_dir)
    return blocking.simulate_card_blocking(served, history, days * SECONDS_PER_DAY)


def amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each scored batch's amount drift from the training data, as a retraining signal."""
    scored = read_table(spark, data_dir, "served_log")
    return statistics.compute_amount_drift(scored, _read_history(spark, data_dir))


def terminal_delayed_risk(
    spark: SparkSession,
    data_dir: str,
    days: int = 28,
    label_delay: int = LABEL_DELAY_DAYS,
) -> DataFrame:
    """Compute each terminal's trailing fraud rate per active day, using only labels known by then."""
    return backtests.compute_lagged_fraud_rate(
        _read_history(spark, data_dir), "terminal_id", days, label_delay
    )


def common_points_of_purchase(
    spark: SparkSession, data_dir: str, days: int = 14
) -> DataFrame:
    """Find watchlist candidates: terminals whose customers are defrauded elsewhere soon after."""
    return backtests.find_common_points_of_purchase(
        _read_history(spark, data_dir), days
    )


def watchlist_entry_yield(
    spark: SparkSession, data_dir: str, rules: RuleConfig = RuleConfig()
) -> DataFrame:
    """Summarise the fraud covered by each watchlist entry to identify false positives."""
    history = _read_history(spark, data_dir)
    terminal_watchlist = read_table(spark, data_dir, "terminal_watchlist")
    client_watchlist = read_table(spark, data_dir, "client_watchlist")
    return union_by_kind(
        backtests.evaluate_watchlist_entries(
            history, terminal_watchlist, "terminal_id", rules.terminal_watch_days
        ),
        backtests.evaluate_watchlist_entries(
            history, client_watchlist, "client_id", rules.client_watch_days
        ),
    )


def recall_by_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's recall and missed amount for each fraud scenario."""
    return backtests.compute_recall_by_scenario(
        _read_latest_served(spark, data_dir), _read_history(spark, data_dir)
    )


def review_queue_precision(
    spark: SparkSession, data_dir: str, length: int = 10
) -> DataFrame:
    """Compute the precision of each day's review queue against the fraud labels."""
    queue = reports.build_review_queue(_read_latest_served(spark, data_dir), length)
    return backtests.compute_queue_precision(queue, _read_history(spark, data_dir))
