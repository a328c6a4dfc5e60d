"""Out-of-sample classifier evaluation.

Each evaluation scans the history once and aggregates it into distinct weighted examples. All model
fitting and metrics then run on that aggregate.
"""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import product
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc,
    exp,
    greatest,
    inline,
    lit,
    log1p,
    pmod,
    posexplode,
    struct,
    try_divide,
    when,
)

from tillwatch.functions.numbers import ColumnOrName, as_column, floor_div, null_to_zero
from tillwatch.ml import classifier
from tillwatch.ml.classifier import AMOUNT_ONLY, FINE_TOLERANCE
from tillwatch.operators.ordering import SeriesSpec, with_running_totals
from tillwatch.workspace import checkpoint

Key = TypeVar("Key")

_MAX_CONCURRENT_FITS = 6


def _weighted_count(condition: Column | None = None) -> Column:
    weight = col("weight")
    return null_to_zero(F.sum(weight if condition is None else when(condition, weight)))


def _weighted_mean(value: Column) -> Column:
    return try_divide(F.sum(value * col("weight")), F.sum("weight"))


def _is_fraud() -> Column:
    return col("is_fraud") == 1


def _brier_score(logit: Column) -> Column:
    return _weighted_mean((classifier.logistic(logit) - col("is_fraud")) ** 2)


def _fit_amount_model(examples: DataFrame, penalty: float = 0.0) -> PipelineModel:
    return classifier.fit_logistic_regression(
        examples, AMOUNT_ONLY, penalty, FINE_TOLERANCE
    )


def _fit_concurrently(
    spark: SparkSession, keys: Iterable[Key], fit: Callable[[Key], PipelineModel]
) -> dict[Key, PipelineModel]:
    """Fit one model per key in parallel, as one fit's small serial jobs underutilise the cluster."""
    keys = list(keys)
    with ThreadPoolExecutor(_MAX_CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit), key) for key in keys
        ]
        return {key: future.result() for key, future in zip(keys, futures, strict=True)}


def _case_when(column: str, cases: dict[int, Column]) -> Column:
    branches = [when(col(column) == key, value) for key, value in cases.items()]
    return coalesce(*branches, lit(None).cast("double"))


def _get_amount_coefficients(model: PipelineModel) -> tuple[Column, Column]:
    intercept, weights = classifier.coefficients(model)
    return lit(intercept), lit(weights["trx_amount"])


def with_negatives_below(examples: DataFrame, score: ColumnOrName) -> DataFrame:
    """Sum weights by ``score`` and label, and count lower-scoring negatives for ``roc_auc``."""
    score_counts = examples.groupBy(as_column(score).alias("score")).agg(
        _weighted_count(_is_fraud()).alias("frauds"),
        _weighted_count(~_is_fraud()).alias("cleans"),
    )
    score_series = SeriesSpec(keys=[], order=["score"], row_id=["score"])
    cumulative = with_running_totals(
        checkpoint(score_counts), score_series, {"cleans": col("cleans")}
    )
    return cumulative.select(
        "score",
        (col("running_cleans") - col("cleans") / 2).alias("cleans_below"),
        posexplode(array("cleans", "frauds")).alias("is_fraud", "weight"),
    )


def roc_auc() -> Column:
    """Return the ROC AUC aggregate: P(fraud score > non-fraud score), with ties counting half."""
    concordant_pairs = F.sum(when(_is_fraud(), col("weight") * col("cleans_below")))
    return try_divide(
        concordant_pairs,
        _weighted_count(_is_fraud()).cast("double") * _weighted_count(~_is_fraud()),
    )


def summarise_fit(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return one row with an amount model's training set size, coefficients and log loss."""
    logit = classifier.log_odds(model)
    neg_margin = when(_is_fraud(), -logit).otherwise(logit)
    loss = greatest(neg_margin, lit(0.0)) + log1p(exp(-F.abs(neg_margin)))
    intercept, weight = _get_amount_coefficients(model)
    return examples.agg(
        _weighted_count().alias("train_rows"),
        _weighted_count(_is_fraud()).alias("fraud_rows"),
        intercept.alias("intercept"),
        weight.alias("amount_weight"),
        _weighted_mean(loss).alias("log_loss"),
    )


def evaluate_holdout(history: DataFrame, first_test_day: int) -> DataFrame:
    """Train the amount model before ``first_test_day``; return one row of metrics on the rest."""
    is_holdout = (col("trx_days") >= first_test_day).alias("held_out")
    examples = checkpoint(
        classifier.aggregate_weighted_examples(history, AMOUNT_ONLY, is_holdout)
    )
    train_examples = examples.where(~col("held_out"))
    logit = classifier.log_odds(_fit_amount_model(train_examples))
    predicted_fraud = col("score") > 0
    return with_negatives_below(examples.where("held_out"), logit).agg(
        lit(train_examples.agg(_weighted_count()).first()[0])
        .cast("bigint")
        .alias("train_rows"),
        _weighted_count().alias("test_rows"),
        _weighted_count(_is_fraud()).alias("test_frauds"),
        roc_auc().alias("roc_auc"),
        _brier_score(col("score")).alias("brier"),
        _weighted_count(predicted_fraud & _is_fraud()).alias("tp"),
        _weighted_count(predicted_fraud & ~_is_fraud()).alias("fp"),
        _weighted_count(~predicted_fraud & _is_fraud()).alias("fn"),
        _weighted_count(~predicted_fraud & ~_is_fraud()).alias("tn"),
    )


def cross_validate(
    history: DataFrame, penalties: Sequence[float], num_folds: int
) -> tuple[DataFrame, PipelineModel]:
    """Return the Brier score per penalty and fold, and the model refitted with the best penalty.

    Folds are grouped by card, so no card appears in both the training and validation sets.
    """
    fold = pmod("client_id", lit(num_folds)).cast("int").alias("fold")
    examples = checkpoint(
        classifier.aggregate_weighted_examples(
            history.dropna(subset="client_id"), AMOUNT_ONLY, fold
        )
    )
    models = _fit_concurrently(
        history.sparkSession,
        product(penalties, range(num_folds)),
        lambda trial: _fit_amount_model(
            examples.where(col("fold") != trial[1]), penalty=trial[0]
        ),
    )

    def evaluate_penalty(penalty: float) -> Column:
        fold_logits = {
            fold: classifier.log_odds(models[penalty, fold])
            for fold in range(num_folds)
        }
        brier = _brier_score(_case_when("fold", fold_logits))
        return struct(lit(float(penalty)).alias("penalty"), brier.alias("brier"))

    scores = checkpoint(
        examples.groupBy("fold")
        .agg(
            _weighted_count().alias("validation_rows"),
            array(*map(evaluate_penalty, penalties)).alias("trials"),
        )
        .select("fold", "validation_rows", inline("trials"))
    )
    mean_scores = scores.groupBy("penalty").agg(avg("brier").alias("brier"))
    best = mean_scores.orderBy("brier", desc("penalty")).first()
    best_penalty = best.penalty if best else max(penalties)
    report = scores.select(
        "penalty",
        "fold",
        "validation_rows",
        "brier",
        (col("penalty") == best_penalty).alias("chosen"),
    )
    return report, _fit_amount_model(examples, best_penalty)


def evaluate_walk_forward(
    history: DataFrame, period_days: int, label_delay: int
) -> DataFrame:
    """Evaluate the amount model on each period after the first, using labels known at its start."""
    day = col("trx_days").cast("bigint")
    examples = checkpoint(
        classifier.aggregate_weighted_examples(
            history.where(day >= 0),
            AMOUNT_ONLY,
            floor_div(day, period_days).cast("int").alias("period_no"),
            (floor_div(day + label_delay, period_days) + 1).alias("known_from"),
        )
    )
    # Safe to collect: at most four rows per period.
    groups = examples.groupBy("period_no", "known_from", "is_fraud")
    group_counts = groups.agg(_weighted_count().alias("n")).collect()
    periods = sorted({row.period_no for row in group_counts} - {0})
    train_counts = {
        period: [row for row in group_counts if row.known_from <= period]
        for period in periods
    }
    models = _fit_concurrently(
        history.sparkSession,
        [
            period
            for period in periods
            if len({row.is_fraud for row in train_counts[period]}) == 2
        ],
        lambda period: _fit_amount_model(examples.where(col("known_from") <= period)),
    )

    def select_by_period(build_expr: Callable[[PipelineModel], Column]) -> Column:
        return _case_when(
            "period_no", {period: build_expr(model) for period, model in models.items()}
        )

    train_rows = {
        period: lit(sum(row.n for row in train_counts[period])) for period in periods
    }
    return (
        examples.where(col("period_no") > 0)
        .groupBy("period_no")
        .agg(
            _weighted_count().alias("test_rows"),
            _brier_score(select_by_period(classifier.log_odds)).alias("brier"),
        )
        .select(
            "period_no",
            _case_when("period_no", train_rows).cast("bigint").alias("train_rows"),
            "test_rows",
            select_by_period(lambda model: _get_amount_coefficients(model)[0]).alias(
                "intercept"
            ),
            select_by_period(lambda model: _get_amount_coefficients(model)[1]).alias(
                "amount_weight"
            ),
            "brier",
        )
    )
