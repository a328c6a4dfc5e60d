"""The logistic-regression fraud classifier: fitting, saving and scoring."""

import logging
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, lit

from tillwatch.functions.numbers import all_of, finite
from tillwatch.operators.backtests import is_labelled
from tillwatch.sources.tables import current_version_path, publish_version
from tillwatch.workspace import checkpoint

log = logging.getLogger(__name__)

AMOUNT_ONLY = ("trx_amount",)

# Deliberate label leakage: a model with these features just reproduces the label. It verifies
# end-to-end message flow but says nothing about fraud detection performance.
AMOUNT_AND_LABEL = ("trx_amount", "is_fraud")

# Convergence tolerances: the default suffices for predictions, the finer for reported coefficients.
DEFAULT_TOLERANCE = 1e-6
FINE_TOLERANCE = 1e-10

# Each solver iteration is a Spark job; with smaller partitions, scheduling overhead would dominate.
_EXAMPLES_PER_TASK = 100_000


class ModelCoefficients(NamedTuple):
    """The intercept and per-feature weights needed for scoring."""

    intercept: float
    weights: dict[str, float]


Model = PipelineModel | ModelCoefficients


def is_valid_example(features: Sequence[str]) -> Column:
    """Return whether a row is valid for training: its label is 0 or 1 and all features are finite."""
    return is_labelled() & all_of(finite(name).isNotNull() for name in features)


def aggregate_weighted_examples(
    rows: DataFrame, features: Sequence[str], *group_by: Column | str
) -> DataFrame:
    """Aggregate valid rows into distinct examples, with the row count as ``weight``.

    The likelihood is unchanged, but the solver then iterates over distinct amounts, not all rows.
    """
    columns = dict.fromkeys([*features, "is_fraud"])
    return (
        rows.where(is_valid_example(features))
        .groupBy(*group_by, *columns)
        .agg(count("*").alias("weight"))
    )


def _build_assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features")


def assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the vector column ``features``, for MLlib estimators."""
    return _build_assembler(features).transform(df)


def fit_logistic_regression(
    examples: DataFrame,
    features: Sequence[str],
    penalty: float = 0.0,
    tolerance: float = DEFAULT_TOLERANCE,
    max_iterations: int = 100,
) -> PipelineModel:
    """Fit a logistic regression on valid examples that have a ``weight`` column.

    The fit minimises the mean log loss plus ``penalty / 2`` times the squared weights of the
    standardised features. Empty input yields a placeholder model that always predicts probability
    0.5. It can be used in reports, but ``require_trained`` rejects it.
    """
    examples = checkpoint(
        examples.select(*dict.fromkeys([*features, "is_fraud"]), "weight")
    )
    weight = col("weight").cast("double")
    example_count, weight_sum, weight_sq_sum = examples.agg(
        count("*"), F.sum(weight), F.sum(weight * weight)
    ).first()
    regression = LogisticRegression(
        labelCol="is_fraud", weightCol="weight", tol=tolerance, maxIter=max_iterations
    )
    pipeline = Pipeline(stages=[_build_assembler(features), regression])
    if not example_count:
        log.warning(
            "no usable training rows: the model gives every transaction even odds"
        )
        regression.setMaxIter(0)
        return pipeline.fit(
            _build_placeholder_examples(examples.sparkSession, features)
        )
    if weight_sum > 1:
        # Rescale the penalty: MLlib standardises with reliability weights, but ours are frequencies.
        regression.setRegParam(
            penalty * (weight_sum - weight_sq_sum / weight_sum) / (weight_sum - 1)
        )
    return pipeline.fit(
        examples.coalesce(math.ceil(example_count / _EXAMPLES_PER_TASK))
    )


def _build_placeholder_examples(
    spark: SparkSession, features: Sequence[str]
) -> DataFrame:
    zero_features = dict.fromkeys(features, lit(0.0))
    return spark.range(2).withColumns(
        {**zero_features, "is_fraud": col("id"), "weight": lit(1)}
    )


def fit_classifier(
    history: DataFrame,
    features: Sequence[str],
    penalty: float = 0.0,
    tolerance: float = DEFAULT_TOLERANCE,
) -> PipelineModel:
    """Fit a classifier that predicts ``is_fraud`` from ``features``, using all valid rows."""
    return fit_logistic_regression(
        aggregate_weighted_examples(history, features), features, penalty, tolerance
    )


def is_trained(model: Model) -> bool:
    """Return whether the model was trained on at least one row."""
    return isinstance(model, ModelCoefficients) or model.stages[-1].getMaxIter() > 0


def require_trained(model: Model) -> Model:
    """Return the model for serving, or raise ``ValueError`` if it is an untrained placeholder."""
    if not is_trained(model):
        raise ValueError(
            "the model was fitted without any usable row, and cannot score messages"
        )
    return model


def get_feature_columns(model: Model) -> list[str]:
    """Return the model's input column names."""
    return (
        list(model.weights)
        if isinstance(model, ModelCoefficients)
        else model.stages[0].getInputCols()
    )


def coefficients(model: Model) -> ModelCoefficients:
    """Return the intercept and per-feature weights on the original feature scale."""
    if isinstance(model, ModelCoefficients):
        return model
    regression = model.stages[-1]
    weights = regression.coefficients.toArray().tolist()
    return ModelCoefficients(
        regression.intercept,
        dict(zip(get_feature_columns(model), weights, strict=True)),
    )


def log_odds(model: Model) -> Column:
    """Return the model's log-odds of fraud, or null if any feature is null or not finite."""
    intercept, weights = coefficients(model)
    return sum(
        (finite(name) * weight for name, weight in weights.items()), lit(intercept)
    )


def logistic(logit: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-logit))


def score(model: Model, df: DataFrame) -> DataFrame:
    """Add the fraud ``probability`` and a ``prediction`` that is 1.0 when it exceeds 0.5.

    Equivalent to ``model.transform``, but builds no vectors and returns null for invalid features.
    """
    scored = df.withColumn("probability", logistic(log_odds(model)))
    return scored.withColumn("prediction", (col("probability") > 0.5).cast("double"))


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> str:
    """Save the model as the next version under ``path`` and return that version's directory."""
    return publish_version(spark, path, model.save)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest version under ``path``, or the specific version that ``path`` points to."""
    return PipelineModel.load(current_version_path(spark, path))
