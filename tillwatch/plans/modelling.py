"""Batch model training, evaluation and scoring."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.ml import anomalies, behaviour, classifier, evaluation, segments
from tillwatch.ml.classifier import AMOUNT_ONLY, FINE_TOLERANCE
from tillwatch.operators.backtests import LABEL_DELAY_DAYS
from tillwatch.operators.keys import deduplicate_transactions
from tillwatch.operators.layout import drop_internal_columns
from tillwatch.operators.rules import RuleConfig
from tillwatch.sources.feeds import read_training_csv
from tillwatch.sources.tables import read_table, save_table
from tillwatch.workspace import checkpoint, new_workspace_path, stash

log = logging.getLogger(__name__)

# The last month of history, starting on this day, is held out for testing.
FIRST_TEST_DAY = 152


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labelled_history")


def _quarantine_invalid_rows(rows: DataFrame, is_valid: Column, output: str) -> None:
    invalid_rows = save_table(rows.where(~is_valid), f"{output}/set_aside")
    log.info("set aside %d rows that cannot be trained on", invalid_rows.count())


def train_from_csv(
    spark: SparkSession,
    history: str,
    features: Sequence[str],
    output: str | None = None,
) -> DataFrame:
    """Train on the CSV files in the ``history`` directory, save the model and score valid rows."""
    output = output or new_workspace_path(spark, "model")
    rows = stash(drop_internal_columns(read_training_csv(spark, history)))
    is_valid = (
        col("right_width")
        & col("trx_id").isNotNull()
        & classifier.is_valid_example(features)
    )
    _quarantine_invalid_rows(rows, is_valid, output)
    model = classifier.fit_classifier(rows.where(is_valid), features)
    classifier.save_model(spark, model, f"{output}/model")
    scored = classifier.score(model, rows.where(is_valid))
    return scored.select(
        "trx_id", "trx_amount", "is_fraud", "probability", "prediction"
    )


def fit_model_without_label(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the amount-only classifier, save it, and report its coefficients and loss."""
    output = output or new_workspace_path(spark, "model")
    history = _read_history(spark, data_dir)
    _quarantine_invalid_rows(history, classifier.is_valid_example(AMOUNT_ONLY), output)
    examples = checkpoint(classifier.aggregate_weighted_examples(history, AMOUNT_ONLY))
    model = classifier.fit_logistic_regression(
        examples, AMOUNT_ONLY, tolerance=FINE_TOLERANCE
    )
    classifier.save_model(spark, model, f"{output}/model")
    return evaluation.summarise_fit(model, examples)


def backfill_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on the history and write a score for every transaction in the unlabelled archive."""
    history = _read_history(spark, data_dir)
    model = classifier.fit_classifier(history, AMOUNT_ONLY, tolerance=FINE_TOLERANCE)
    archive = deduplicate_transactions(
        read_table(spark, data_dir, "card_transactions"),
        "client_id",
        "trx_days",
        *AMOUNT_ONLY,
    )
    scores = classifier.score(model, archive).drop(*AMOUNT_ONLY)
    return save_table(
        scores, f"{output or new_workspace_path(spark, 'backfill')}/scores"
    )


def holdout_evaluation(
    spark: SparkSession, data_dir: str, first_test_day: int = FIRST_TEST_DAY
) -> DataFrame:
    """Evaluate the amount-only model on a time-based train/test split."""
    return evaluation.evaluate_holdout(_read_history(spark, data_dir), first_test_day)


def tune_regularisation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    penalties: Sequence[float] = (0.0, 0.001, 0.01, 0.1),
    folds: int = 3,
) -> DataFrame:
    """Tune the penalty with cross-validation grouped by card, and save the best model."""
    report, model = evaluation.cross_validate(
        _read_history(spark, data_dir), penalties, folds
    )
    classifier.save_model(
        spark, model, f"{output or new_workspace_path(spark, 'model')}/model"
    )
    return report


def walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    period_days: int = 28,
    label_delay: int = LABEL_DELAY_DAYS,
) -> DataFrame:
    """Backtest periodic retraining, fitting on the labels available before each test period."""
    return evaluation.evaluate_walk_forward(
        _read_history(spark, data_dir), period_days, label_delay
    )


def behaviour_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_test_day: int = FIRST_TEST_DAY,
    rules: RuleConfig = RuleConfig(),
) -> DataFrame:
    """Score the test days using spending, location, time, watchlist and terminal fraud features.

    Saves the model and a ``quality`` table that compares it with the amount-only baseline.
    """
    output = output or new_workspace_path(spark, "model")
    table_names = ("cardholders", "terminals", "terminal_watchlist", "client_watchlist")
    lookup_tables = [read_table(spark, data_dir, name) for name in table_names]
    features = stash(
        behaviour.build_behaviour_features(
            _read_history(spark, data_dir), *lookup_tables, rules
        )
    )

    day = col("trx_days")
    model = behaviour.fit_behaviour_model(
        features.where(day < first_test_day - LABEL_DELAY_DAYS)
    )
    classifier.save_model(spark, model, f"{output}/model")
    scored = classifier.score(model, features.where(day >= first_test_day))
    for row in save_table(
        behaviour.compare_with_amount_baseline(scored), f"{output}/quality"
    ).collect():
        log.info(
            "ranking the test days by %s gives a ROC AUC of %s",
            row.ranked_by,
            row.roc_auc,
        )
    return scored.select("trx_id", col("probability").alias("score"))


def client_segments(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Segment cards by observed spending so that each can be compared with its peers."""
    features = segments.build_client_features(
        read_table(spark, data_dir, "card_transactions")
    )
    return segments.with_segment(features, count)


def unsupervised_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all transactions by anomaly score relative to their card and terminal, with reasons."""
    return anomalies.compute_anomaly_scores(
        read_table(spark, data_dir, "card_transactions"),
        read_table(spark, data_dir, "cardholders"),
        read_table(spark, data_dir, "terminals"),
    )
