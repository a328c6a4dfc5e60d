"""Plans that export ``labelled_history`` as masked records and process them for the dashboard."""

import logging
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillwatch.ml import classifier
from tillwatch.operators import reports
from tillwatch.schemas import MASKED_FIELD_NAMES, SERVED_SCHEMA
from tillwatch.sources import deliveries
from tillwatch.sources.served_store import open_served_table
from tillwatch.sources.tables import (
    TriggerConfig,
    read_repartitioned,
    read_table,
    table_path,
)
from tillwatch.streaming.ingest import IngestOutputs, ingest_feed, ingest_payloads
from tillwatch.streaming.scoring import (
    ScoringEndpoints,
    run_scoring_stream,
    train_and_score,
)
from tillwatch.streaming.watch import BatchMonitor
from tillwatch.workspace import new_workspace_path

log = logging.getLogger(__name__)


def export_history(
    spark: SparkSession, data_dir: str, output: str, delivery: str
) -> None:
    """Export the full history to ``output``, unless ``delivery`` already exists there."""
    history = read_repartitioned(spark, data_dir, "labelled_history")
    written = deliveries.run_daily_export(history, output, delivery)
    log.info(
        "delivery %s %s", delivery, "was written" if written else "is already there"
    )


def daily_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Export a delivery (today's by default) and return all records in the output directory."""
    output = output or new_workspace_path(spark, "deliveries")
    export_history(
        spark, data_dir, output, delivery or datetime.now(UTC).date().isoformat()
    )
    exported = deliveries.read_deliveries(spark, output)
    return exported.toDF(*[name.lower() for name in exported.columns])


def export_new_dates(
    spark: SparkSession, data_dir: str, output: str, cutoff: date | None = None
) -> None:
    """Export the date partitions up to ``cutoff`` that are missing from ``output``."""
    history = read_table(spark, data_dir, "labelled_history")
    dates = deliveries.export_new_dates(
        history, f"{output}/dates", f"{output}/rejects", cutoff
    )
    log.info("delivered %d new dates", len(dates))


def incremental_daily_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date | None = None,
) -> DataFrame:
    """Export missing dates up to ``cutoff`` and return audit metrics for every stored date."""
    output = output or new_workspace_path(spark, "deliveries")
    export_new_dates(spark, data_dir, output, cutoff)
    return (
        deliveries.read_partitioned_deliveries(spark, f"{output}/dates")
        .groupBy("trx_date")
        .agg(
            count("*").alias("record_count"),
            F.sum(MASKED_FIELD_NAMES["on_night"]).alias("night_count"),
            F.min(MASKED_FIELD_NAMES["trx_id"]).alias("min_trx_id"),
            F.max(MASKED_FIELD_NAMES["trx_id"]).alias("max_trx_id"),
        )
    )


def _build_pipeline_config(output: str) -> tuple[IngestOutputs, ScoringEndpoints]:
    topic = f"{output}/topic"
    ingest_outputs = IngestOutputs(
        topic,
        f"{output}/quarantine",
        f"{output}/ingest_checkpoint",
        staging=f"{output}/staging",
    )
    endpoints = ScoringEndpoints(
        topic, f"{output}/served", f"{output}/rejects", f"{output}/scoring_checkpoint"
    )
    return ingest_outputs, endpoints


def ingest_and_score(
    spark: SparkSession,
    data_dir: str,
    landing: str,
    output: str,
    source_format: str = "text",
    files_per_batch: int | None = None,
    watch: BatchMonitor = BatchMonitor(),
) -> None:
    """Ingest and score the payloads in ``landing``, upsert them into the served table, and stop."""
    (ingest_outputs, endpoints), trigger = _build_pipeline_config(
        output
    ), TriggerConfig(files_per_batch=files_per_batch)
    ingest_payloads(spark, landing, ingest_outputs, source_format, trigger, watch)
    history_path = table_path(data_dir, "labelled_history")
    train_and_score(
        spark,
        history_path,
        endpoints,
        classifier.AMOUNT_AND_LABEL,
        pace=trigger,
        watch=watch,
    )


def delivery_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: int = 2,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Run export, ingest, scoring and upsert for each of ``days`` deliveries, then report per card.

    Both streams stop after each delivery and resume from their checkpoints for the next. The label
    is a model feature (target leakage), so the report checks integration, not detection quality.
    """
    output = output or new_workspace_path(spark, "chain")
    landing, (ingest_outputs, endpoints) = (
        f"{output}/deliveries",
        _build_pipeline_config(output),
    )
    history = read_table(spark, data_dir, "labelled_history")
    model = classifier.fit_classifier(history, classifier.AMOUNT_AND_LABEL)
    for day in range(1, days + 1):
        export_history(spark, data_dir, landing, f"day-{day}")
        ingest_feed(spark, landing, ingest_outputs, pace=pace)
        run_scoring_stream(spark, model, endpoints, pace)
    return reports.build_client_report(
        open_served_table(spark, endpoints.target, SERVED_SCHEMA).read()
    )
