"""Streaming jobs that read the input tables as file sources.

Each job processes the available files and returns the table it maintains. Rerunning with the same
``output`` processes only new files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwatch.ml import classifier
from tillwatch.ml.classifier import AMOUNT_AND_LABEL, AMOUNT_ONLY, FINE_TOLERANCE
from tillwatch.operators.rules import RuleConfig
from tillwatch.plans.dashboard import read_panel_metrics
from tillwatch.schemas import SERVED_SCHEMA
from tillwatch.sources.served_store import open_served_table
from tillwatch.sources.tables import (
    TriggerConfig,
    current_version_path,
    read_table,
    save_table,
    stream_table,
    table_path,
)
from tillwatch.streaming import contest, feedback, monitors, panels, scoring
from tillwatch.streaming.learning import SCORES_SCHEMA, OnlineScorer
from tillwatch.streaming.scoring import PROBABILITIES_SCHEMA, ScoringEndpoints
from tillwatch.workspace import new_workspace_path


def _build_route(data_dir: str, output: str) -> ScoringEndpoints:
    topic = table_path(data_dir, "topic_messages")
    return ScoringEndpoints(
        topic, f"{output}/served", f"{output}/rejects", f"{output}/checkpoint"
    )


def _ensure_model(history: DataFrame, features: Sequence[str], model_path: str) -> None:
    """Fit and save a model unless a trained one already exists at ``model_path``."""
    spark = history.sparkSession
    is_new = current_version_path(spark, model_path) == model_path
    if is_new or not classifier.is_trained(classifier.load_model(spark, model_path)):
        model = classifier.fit_classifier(history, features, tolerance=FINE_TOLERANCE)
        classifier.save_model(spark, model, model_path)


def score_stream_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Score the topic using amount and label as features, and upsert one row per transaction."""
    endpoints = _build_route(data_dir, output or new_workspace_path(spark, "scoring"))
    history_path = table_path(data_dir, "labelled_history")
    scoring.train_and_score(spark, history_path, endpoints, AMOUNT_AND_LABEL, pace=pace)
    return (
        open_served_table(spark, endpoints.target, SERVED_SCHEMA)
        .read()
        .select(*SERVED_SCHEMA)
    )


def scored_store_dashboard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    where: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Score the topic into the serving store and return metrics for the four dashboard panels."""
    output = output or new_workspace_path(spark, "scoring")
    score_stream_upsert(spark, data_dir, output, pace)
    return read_panel_metrics(spark, _build_route(data_dir, output).target, where)


def stream_score_without_label(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert each transaction's latest fraud probability, using a model saved on the first run."""
    output = output or new_workspace_path(spark, "scoring")
    endpoints = _build_route(data_dir, output)
    model_path = f"{output}/model"
    _ensure_model(
        read_table(spark, data_dir, "labelled_history"), AMOUNT_ONLY, model_path
    )
    scoring.score_with_saved_model(spark, model_path, endpoints, pace)
    return (
        open_served_table(spark, endpoints.target, PROBABILITIES_SCHEMA)
        .read()
        .select(*PROBABILITIES_SCHEMA)
    )


def champion_challenger(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Score the topic with amount-only and amount-plus-watchlist models; report disagreements."""
    output = output or new_workspace_path(spark, "contest")
    model_paths = f"{output}/champion", f"{output}/challenger"
    history = contest.with_watchlist_flag(
        read_table(spark, data_dir, "labelled_history"),
        read_table(spark, data_dir, "terminal_watchlist"),
    )
    _ensure_model(history, AMOUNT_ONLY, model_paths[0])
    _ensure_model(history, [*AMOUNT_ONLY, "listed"], model_paths[1])
    watchlist_path = table_path(data_dir, "terminal_watchlist")
    predictions = contest.score_side_by_side(
        spark, *model_paths, watchlist_path, _build_route(data_dir, output), pace
    )
    save_table(
        predictions.where("flagged_by IN ('champion', 'challenger')"),
        f"{output}/disputed",
    )
    save_table(predictions.groupBy("flagged_by").count(), f"{output}/verdict_counts")
    return predictions


def online_model_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topic: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Score the topic, updating the model from its labels after each micro-batch."""
    scorer = OnlineScorer(spark, output or new_workspace_path(spark, "learning"))
    history = read_table(spark, data_dir, "labelled_history")
    scorer.run(history, topic or table_path(data_dir, "topic_messages"), pace)
    return scorer.scores.read().select(*SCORES_SCHEMA)


def stream_rule_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: RuleConfig = RuleConfig(),
    pace: TriggerConfig = TriggerConfig(),
    lateness: str | None = None,
) -> DataFrame:
    """Emit one alert per incoming transaction with a large amount or a watchlisted terminal."""
    transactions = stream_table(spark, data_dir, "card_transactions", pace)
    watchlist = read_table(spark, data_dir, "terminal_watchlist")
    output = output or new_workspace_path(spark, "alerts")
    return monitors.run_rule_alerts(
        transactions, watchlist, output, rules, pace, lateness
    )


def stream_terminal_hourly(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = RuleConfig.amount_threshold,
    pace: TriggerConfig = TriggerConfig(),
    lateness: str | None = None,
) -> DataFrame:
    """Maintain hourly transaction volume and large-amount counts per terminal."""
    transactions = stream_table(spark, data_dir, "card_transactions", pace)
    output = output or new_workspace_path(spark, "hourly")
    return monitors.aggregate_terminal_hourly(
        transactions, output, threshold, pace, lateness
    )


def stream_client_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    quiet_seconds: int = 1800,
    pace: TriggerConfig = TriggerConfig(),
    lateness: str | None = None,
) -> DataFrame:
    """Group each card's transactions into sessions, with ``quiet_seconds`` as the inactivity gap."""
    transactions = stream_table(spark, data_dir, "card_transactions", pace)
    output = output or new_workspace_path(spark, "sessions")
    return monitors.sessionize_transactions(
        transactions, output, quiet_seconds, pace, lateness
    )


def stream_velocity_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    uses: int = 5,
    seconds: int = 600,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Emit alerts for cards with at least ``uses`` transactions in a window of ``seconds``."""
    transactions = stream_table(spark, data_dir, "card_transactions", pace)
    output = output or new_workspace_path(spark, "velocity")
    return monitors.run_velocity_alerts(transactions, output, uses, seconds, pace)


def heavy_terminals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    share: float = 0.002,
    error: float = 0.0005,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track heavy-hitter terminals in the stream, with estimated row counts."""
    transactions = stream_table(spark, data_dir, "card_transactions", pace)
    output = output or new_workspace_path(spark, "traffic")
    return monitors.track_heavy_hitter_terminals(
        transactions, output, share, error, pace
    )


def stream_client_panels(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain per-card dashboard metrics; resent transactions replace their earlier versions."""
    writes = stream_table(spark, data_dir, "served_log", pace)
    return panels.maintain_client_metrics(
        writes, output or new_workspace_path(spark, "panels"), pace
    )


def stream_label_feedback(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Join served predictions to investigation labels and return the misclassifications."""
    writes = stream_table(spark, data_dir, "served_log", pace)
    labels = stream_table(spark, data_dir, "labelled_history", pace)
    output = output or new_workspace_path(spark, "feedback")
    return feedback.track_misclassifications(writes, labels, output, pace)
