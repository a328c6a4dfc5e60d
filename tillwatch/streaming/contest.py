"""Champion/challenger scoring on the live topic to evaluate a candidate model before promotion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillwatch.functions.numbers import floor_div
from tillwatch.functions.times import SECONDS_PER_DAY
from tillwatch.ml import classifier
from tillwatch.operators.rules import RuleConfig
from tillwatch.operators.watchlists import flag_terminal_watchlist
from tillwatch.schemas import RECORD_SCHEMA, TABLES, to_ddl
from tillwatch.sources.served_store import open_served_table
from tillwatch.sources.tables import TriggerConfig
from tillwatch.sources.topic import read_topic
from tillwatch.streaming.runner import MicroBatch, run_stream
from tillwatch.streaming.scoring import (
    ScoringEndpoints,
    divert_rejected_messages,
    load_pinned_model,
    decode_and_validate,
)

PREDICTIONS_SCHEMA = {
    "trx_id": "bigint",
    "msg_offset": "bigint",
    "trx_amount": "double",
    "listed": "boolean",
    "champion_probability": "double",
    "challenger_probability": "double",
    "flagged_by": "string",
}

_FIELDS = ("trx_id", "trx_amount", "terminal_id", "trx_seconds")


def with_watchlist_flag(df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Add ``listed``: 1 if the terminal was on the watchlist on the day of ``trx_seconds``."""
    with_day_df = df.withColumn("trx_days", floor_div("trx_seconds", SECONDS_PER_DAY))
    flagged_df = flag_terminal_watchlist(
        with_day_df, watchlist, RuleConfig.terminal_watch_days, "listed"
    )
    return flagged_df.withColumn("listed", col("listed").cast("double"))


def score_side_by_side(
    spark: SparkSession,
    champion: str,
    challenger: str,
    watchlist: str,
    route: ScoringEndpoints,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Score the topic with two saved models and upsert each transaction's latest predictions.

    The models may use ``trx_amount`` and ``listed`` as features. Model versions are pinned on the
    stream's first run.
    """
    model_paths = {"champion": champion, "challenger": challenger}
    models = {
        role: load_pinned_model(spark, model_paths[role], route.checkpoint, role)
        for role in model_paths
    }
    watchlist_df = spark.read.schema(to_ddl(TABLES["terminal_watchlist"])).parquet(
        watchlist
    )
    store = open_served_table(
        spark, route.target, PREDICTIONS_SCHEMA, route.target_format
    )

    def process_batch(batch: MicroBatch) -> None:
        scored_df = with_watchlist_flag(
            divert_rejected_messages(batch, route.rejects), watchlist_df
        )
        for role, model in models.items():
            log_odds = classifier.log_odds(classifier.require_trained(model))
            scored_df = scored_df.withColumn(
                f"{role}_probability", classifier.logistic(log_odds)
            )
        champion_flag, challenger_flag = (
            col(f"{role}_probability") > 0.5 for role in models
        )
        flagged_by = (
            when(champion_flag & challenger_flag, "both")
            .when(champion_flag, "champion")
            .when(challenger_flag, "challenger")
        )
        batch.merge(
            scored_df.withColumn("flagged_by", flagged_by.otherwise("neither")), store
        )

    messages_df = read_topic(spark, route.topic, route.topic_format, pace)
    decoded_df = decode_and_validate(
        messages_df, _FIELDS[:2], {field: RECORD_SCHEMA[field] for field in _FIELDS}
    )
    run_stream(decoded_df, route.checkpoint, process_batch, pace)
    return store.read().select(*PREDICTIONS_SCHEMA)
