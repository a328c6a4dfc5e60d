"""Behavioural fraud model built on point-in-time transaction features."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from tillwatch.functions.numbers import (
    clip,
    finite,
    null_to_false,
    null_to_zero,
    signed_log,
)
from tillwatch.functions.times import night_flag
from tillwatch.ml import classifier, evaluation
from tillwatch.operators.backtests import (
    LABEL_DELAY_DAYS,
    compute_lagged_fraud_rate,
    is_labelled,
)
from tillwatch.operators.joins import lookup
from tillwatch.operators.layout import union_feeds
from tillwatch.operators.rules import RuleConfig, flag_amount_and_terminal
from tillwatch.operators.spatial import HOME_RADIUS, with_home_distance
from tillwatch.operators.watchlists import flag_watchlist
from tillwatch.workspace import stash

# Columns returned alongside the features but excluded from the feature vector.
_PASSTHROUGH_COLUMNS = ("trx_id", "trx_days", "trx_amount", "is_fraud")

# Lookback window for the terminal fraud rate, and the non-fraud pseudo-count that smooths it.
_RISK_WINDOW_DAYS = 28
_RISK_PRIOR_ROWS = 5

# Light regularisation keeps the coefficients of rare flags finite.
_L2_PENALTY = 1e-3


def build_behaviour_features(
    history: DataFrame,
    cardholders: DataFrame,
    terminals: DataFrame,
    terminal_watchlist: DataFrame,
    client_watchlist: DataFrame,
    rules: RuleConfig = RuleConfig(),
) -> DataFrame:
    """Build non-null features for each history row with a finite amount and a non-null day."""
    df = history.where(finite("trx_amount").isNotNull() & col("trx_days").isNotNull())
    df = with_home_distance(df, cardholders, terminals)
    df = flag_amount_and_terminal(df, terminal_watchlist, rules)
    df = flag_watchlist(
        df, client_watchlist, "client_id", rules.client_watch_days, "listed_client"
    )
    # Lag by one extra day to avoid label leakage from transactions made just before midnight.
    terminal_risk = compute_lagged_fraud_rate(
        history, "terminal_id", _RISK_WINDOW_DAYS, LABEL_DELAY_DAYS + 1
    )
    df = lookup(
        df,
        stash(terminal_risk.where(col("fraud_count") > 0)),
        ["terminal_id", "trx_days"],
    )

    excess_amount = col("trx_amount") - col("average_amount")
    z_score = clip(try_divide(excess_amount, F.abs("amount_std_dev") + 1), 0, 10)
    is_unusual_amount = null_to_false(z_score > 3)
    is_listed_client = col("listed_client")
    features: dict[str, Column] = {
        "log_amount": clip(signed_log("trx_amount"), 0, 15),
        "large_amount": col("large_amount"),
        "deviations_above_habit": z_score,
        "unusual_amount": is_unusual_amount,
        "far_from_home": col("distance") >= HOME_RADIUS,
        "at_night": night_flag("trx_datetime"),
        "listed_terminal": col("listed_terminal"),
        "listed_client": is_listed_client,
        "listed_client_unusual_amount": is_listed_client & is_unusual_amount,
        "terminal_fraud_rate": col("fraud_count")
        / (col("known_count") + _RISK_PRIOR_ROWS),
    }
    return df.select(
        *_PASSTHROUGH_COLUMNS,
        *[
            null_to_zero(value.cast("double")).alias(name)
            for name, value in features.items()
        ]
    )


def fit_behaviour_model(features: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the labelled rows from ``build_behaviour_features``."""
    feature_columns = [
        name for name in features.columns if name not in _PASSTHROUGH_COLUMNS
    ]
    examples = features.where(is_labelled()).withColumn("weight", lit(1))
    return classifier.fit_logistic_regression(examples, feature_columns, _L2_PENALTY)


def compare_with_amount_baseline(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC on labelled rows for ``probability`` and for an amount-only baseline."""
    examples = scored.where(is_labelled()).withColumn("weight", lit(1))
    return union_feeds(
        *[
            evaluation.with_negatives_below(examples, score_column).agg(
                lit(name).alias("ranked_by"), evaluation.roc_auc().alias("roc_auc")
            )
            for name, score_column in (
                ("behaviour", "probability"),
                ("amount", "trx_amount"),
            )
        ]
    )
