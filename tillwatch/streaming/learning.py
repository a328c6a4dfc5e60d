"""Online scoring with continuous retraining on labelled messages.

Each batch is scored before it is used for training, so no message is scored by a model trained on
it. Training data is stored as weighted examples. A batch adds its labelled transactions and
retracts their previous versions from the history or earlier messages, so a duplicate counts once
and a corrected label replaces the old one. Refitting on the weighted examples is equivalent to
fitting on all rows, without rescanning them. Predictions are null until a label is available.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from tillwatch.ml import classifier
from tillwatch.ml.classifier import AMOUNT_ONLY
from tillwatch.operators.keys import latest_per_key
from tillwatch.sources.merge_table import WeightedTable
from tillwatch.sources.served_store import open_served_table
from tillwatch.sources.storage import Folder
from tillwatch.sources.tables import TriggerConfig
from tillwatch.sources.topic import read_topic
from tillwatch.streaming.runner import MicroBatch, run_stream
from tillwatch.streaming.scoring import (
    PROBABILITIES_SCHEMA,
    divert_rejected_messages,
    decode_and_validate,
)

SCORES_SCHEMA = {
    **PROBABILITIES_SCHEMA,
    "is_fraud": "double",
    "model_version": "bigint",
}

_TRAINING_EXAMPLE_SCHEMA = {"trx_amount": "double", "is_fraud": "double"}


class OnlineScorer:
    """A scoring stream that stores its scores, weighted examples and models under ``base_dir``.

    Model 0 is fitted on the history, and model ``n + 1`` after batch ``n``.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.folder = base_dir
        self.models = Folder(spark, f"{base_dir}/models")
        self.scores = open_served_table(spark, f"{base_dir}/scores", SCORES_SCHEMA)
        self.labels = open_served_table(
            spark,
            f"{base_dir}/labels",
            {"trx_id": "bigint", **_TRAINING_EXAMPLE_SCHEMA},
        )
        self.examples = WeightedTable(
            spark, f"{base_dir}/examples", _TRAINING_EXAMPLE_SCHEMA
        )
        self._in_memory: dict[int, PipelineModel] = {}

    def run(
        self, history_df: DataFrame, topic: str, pace: TriggerConfig = TriggerConfig()
    ) -> None:
        """Bootstrap from the history, or resume a previous run, then consume the topic."""
        # History rows get an empty position, which sorts before that of any message.
        valid_df = history_df.where(classifier.is_valid_example(AMOUNT_ONLY))
        self.labels.add(
            valid_df.withColumn("msg_position", array().cast("array<bigint>")), 0
        )
        self.examples.add(
            classifier.aggregate_weighted_examples(self.labels.read(), AMOUNT_ONLY), 0
        )
        self._refit(0)
        messages = decode_and_validate(
            read_topic(self.spark, topic, pace=pace),
            required=["trx_id", *AMOUNT_ONLY],
            layout={"trx_id": "bigint", **_TRAINING_EXAMPLE_SCHEMA},
        )
        run_stream(messages, f"{self.folder}/checkpoint", self._handle, pace)

    def model(self, version: int) -> PipelineModel:
        """Return the given model version, loading it from storage if it is not cached."""
        return self._in_memory.get(version) or PipelineModel.load(
            f"{self.models.path}/{version}"
        )

    def versions(self) -> list[int]:
        """List the saved model versions in ascending order."""
        return sorted(int(name) for name in self.models.names() if name.isdigit())

    def _handle(self, batch: MicroBatch) -> None:
        self.scores.claim(batch.stream_id)
        version = max(version for version in self.versions() if version <= batch.number)
        valid_df = divert_rejected_messages(batch, f"{self.folder}/rejects")
        model = self.model(version)
        scored_df = classifier.score(model, valid_df)
        if not classifier.is_trained(model):
            scored_df = scored_df.withColumns(
                dict.fromkeys(["probability", "prediction"], lit(None))
            )
        batch.merge(scored_df.withColumn("model_version", lit(version)), self.scores)

        labelled_df = valid_df.where(classifier.is_valid_example(AMOUNT_ONLY)).select(
            *self.labels.layout
        )
        previous_df = self.labels.rows_for(labelled_df)
        latest_df = latest_per_key(
            previous_df.unionByName(labelled_df), ["trx_id"], "msg_position"
        )
        retractions = classifier.aggregate_weighted_examples(
            previous_df, AMOUNT_ONLY
        ).withColumn("weight", -col("weight"))
        # Update the examples first: their deltas can only be computed before the labels change.
        deltas = classifier.aggregate_weighted_examples(
            latest_df, AMOUNT_ONLY
        ).unionByName(retractions)
        self.examples.add(deltas, batch.number + 1)
        self.labels.add(labelled_df, batch.number + 1)
        self._refit(batch.number + 1)

    def _refit(self, version: int) -> None:
        if not self.models.has(str(version)):
            model = classifier.fit_logistic_regression(
                self.examples.read(), AMOUNT_ONLY
            )
            self.models.publish(str(version), model.save)
            self._in_memory = {version: model}
