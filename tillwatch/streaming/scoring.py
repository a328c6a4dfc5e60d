"""Topic consumers that archive messages, or score them and write to the served store."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillwatch.ml import classifier
from tillwatch.operators.decode import decode_messages, message_status
from tillwatch.operators.enrich import format_epoch_millis
from tillwatch.operators.layout import drop_internal_columns, select_serving_columns
from tillwatch.schemas import RECORD_SCHEMA, SERVED_SCHEMA, ColumnTypes
from tillwatch.sources.feeds import read_training_csv
from tillwatch.sources.served_store import open_store
from tillwatch.sources.storage import Folder
from tillwatch.sources.tables import TriggerConfig, current_version_path
from tillwatch.sources.topic import read_topic
from tillwatch.streaming.runner import MicroBatch, append_stream, run_stream
from tillwatch.streaming.watch import BatchMonitor

# Output schema of the scorer that does not use labels.
PROBABILITIES_SCHEMA = {
    "trx_id": "bigint",
    "msg_offset": "bigint",
    "trx_amount": "double",
    "probability": "double",
    "prediction": "double",
}

_PINNED_FORMULA_FILE = "formula.json"


@dataclass(frozen=True)
class ScoringEndpoints:
    """Source and sinks of a scoring stream. The formats apply to file-based topics and targets."""

    topic: str
    target: str
    rejects: str
    checkpoint: str
    topic_format: str = "parquet"
    target_format: str = "parquet"


def decode_and_validate(
    messages: DataFrame, required: Sequence[str], layout: ColumnTypes = RECORD_SCHEMA
) -> DataFrame:
    """Decode messages and add a ``status``, keeping the raw payload only when it is not ``ok``."""
    decoded_df = decode_messages(messages, layout).withColumn(
        "status", message_status(required)
    )
    return decoded_df.withColumn(
        "msg_value", when(col("status") != "ok", col("msg_value"))
    )


def divert_rejected_messages(batch: MicroBatch, rejects: str) -> DataFrame:
    """Write messages that failed ``decode_and_validate`` to ``rejects`` and return the rest."""
    is_valid = col("status") == "ok"
    reject_cols = ["msg_partition", "msg_offset", "msg_position", "status", "msg_value"]
    batch.append(batch.rows.where(~is_valid).select(*reject_cols), rejects)
    return batch.rows.where(is_valid)


def archive_topic(
    spark: SparkSession,
    topic: str,
    archive: str,
    checkpoint: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append every message to a typed table, with its status, and return that table."""
    decoded_df = decode_and_validate(
        read_topic(spark, topic, pace=pace), ["trx_id", "trx_amount", "is_fraud"]
    )
    archive_df = format_epoch_millis(decoded_df).select(
        "msg_partition", "msg_offset", "status", *RECORD_SCHEMA, "ingested_at"
    )
    return append_stream(archive_df, archive, checkpoint, pace)


def run_scoring_stream(
    spark: SparkSession,
    model: classifier.Model,
    route: ScoringEndpoints,
    pace: TriggerConfig = TriggerConfig(),
    watch: BatchMonitor = BatchMonitor(),
) -> None:
    """Score the topic with a fixed model and upsert the latest record for each transaction."""
    store = open_store(spark, route.target, SERVED_SCHEMA, route.target_format)
    messages = read_topic(spark, route.topic, route.topic_format, pace)

    def process_batch(batch: MicroBatch) -> None:
        valid_df = divert_rejected_messages(batch, route.rejects)
        scored_df = classifier.score(classifier.require_trained(model), valid_df)
        serving_df = select_serving_columns(
            format_epoch_millis(scored_df), "msg_position"
        )
        batch.merge(serving_df, store)
        watch.report("score", batch, serving_df.select(*SERVED_SCHEMA))

    required = ["trx_id", *classifier.get_feature_columns(model)]
    metrics = watch.figures(col("status") == "ok")
    run_stream(
        decode_and_validate(messages, required),
        route.checkpoint,
        process_batch,
        pace,
        figures=metrics,
    )


def train_and_score(
    spark: SparkSession,
    history: str,
    route: ScoringEndpoints,
    features: Sequence[str],
    history_format: str = "parquet",
    pace: TriggerConfig = TriggerConfig(),
    watch: BatchMonitor = BatchMonitor(),
) -> None:
    """Fit the classifier on the history once, then score the topic with it.

    The coefficients are saved with the checkpoint, so a restart reuses them without refitting.
    """
    checkpoint_dir = Folder(spark, route.checkpoint)
    if checkpoint_dir.has(_PINNED_FORMULA_FILE):
        model = classifier.ModelCoefficients(
            *json.loads(checkpoint_dir.read_text(_PINNED_FORMULA_FILE))
        )
    else:
        model = classifier.fit_classifier(
            _read_history(spark, history, history_format), features
        )
        if classifier.is_trained(model):
            checkpoint_dir.publish_text(
                _PINNED_FORMULA_FILE, json.dumps(classifier.coefficients(model))
            )
    if classifier.get_feature_columns(model) != list(features):
        raise ValueError(
            f"{route.checkpoint} was started with other features; use a new one"
        )
    run_scoring_stream(spark, model, route, pace, watch)


def _read_history(spark: SparkSession, history: str, history_format: str) -> DataFrame:
    if history_format == "csv":
        return drop_internal_columns(
            read_training_csv(spark, history).where("right_width")
        )
    return drop_internal_columns(
        spark.read.load(current_version_path(spark, history), history_format)
    )


def score_with_saved_model(
    spark: SparkSession,
    model: str,
    route: ScoringEndpoints,
    pace: TriggerConfig = TriggerConfig(),
    watch: BatchMonitor = BatchMonitor(),
) -> None:
    """Upsert each transaction's latest fraud probability, decoding only the required fields.

    The model version is pinned on the first run. Use a new checkpoint to pick up the latest one.
    """
    pinned_model = load_pinned_model(spark, model, route.checkpoint)
    required = ["trx_id", "trx_amount", *classifier.get_feature_columns(pinned_model)]
    store = open_store(spark, route.target, PROBABILITIES_SCHEMA, route.target_format)
    messages = read_topic(spark, route.topic, route.topic_format, pace)

    def process_batch(batch: MicroBatch) -> None:
        valid_df = divert_rejected_messages(batch, route.rejects)
        scored_df = classifier.score(classifier.require_trained(pinned_model), valid_df)
        batch.merge(scored_df, store)
        watch.report("score", batch, scored_df.select(*PROBABILITIES_SCHEMA))

    schema = {field: RECORD_SCHEMA[field] for field in required}
    metrics = watch.figures(col("status") == "ok")
    run_stream(
        decode_and_validate(messages, required, schema),
        route.checkpoint,
        process_batch,
        pace,
        figures=metrics,
    )


def load_pinned_model(
    spark: SparkSession, model_path: str, checkpoint: str, role: str = "model"
) -> PipelineModel:
    """Load the model version pinned to this checkpoint, or load the latest and pin it if trained."""
    pin_dir = Folder(spark, f"{checkpoint}/{role}")
    if pinned_versions := pin_dir.names():
        return classifier.load_model(spark, f"{model_path}/{pinned_versions[0]}")
    latest_path = current_version_path(spark, model_path)
    model = classifier.load_model(spark, latest_path)
    if latest_path != model_path and classifier.is_trained(model):
        pin_dir.mark(latest_path.removeprefix(f"{model_path}/"))
    return model
