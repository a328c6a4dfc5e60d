"""Plans that ingest the raw feeds and audit both the feeds and the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from tillwatch.operators import decode, quality
from tillwatch.schemas import RECORD_SCHEMA
from tillwatch.sources.tables import (
    TriggerConfig,
    read_repartitioned,
    read_table,
    save_table,
    table_path,
)
from tillwatch.sources.topic import encode_messages, decode_trusted_messages
from tillwatch.streaming import ingest, replay
from tillwatch.streaming.scoring import archive_topic
from tillwatch.workspace import new_workspace_path


def _build_ingest_outputs(base_dir: str) -> ingest.IngestOutputs:
    subdirs = ("topic", "quarantine", "checkpoint", "staging")
    return ingest.IngestOutputs(
        **{subdir: f"{base_dir}/{subdir}" for subdir in subdirs}
    )


def ingest_payload_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Stream ``wire_payloads`` to staging files and a topic; return the published records."""
    outputs = _build_ingest_outputs(output or new_workspace_path(spark, "ingest"))
    ingest.ingest_payloads(
        spark, table_path(data_dir, "wire_payloads"), outputs, "parquet", pace
    )
    delivery_id = col("msg_source").cast("bigint").alias("delivery_id")
    return ingest.read_published_records(spark, outputs.topic).select(
        delivery_id, *RECORD_SCHEMA, "ingested_at"
    )


def ingest_feed_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Stream ``feed_lines`` to staging files and a topic; return the published records."""
    outputs = _build_ingest_outputs(output or new_workspace_path(spark, "ingest"))
    ingest.ingest_feed(
        spark, table_path(data_dir, "feed_lines"), outputs, "parquet", pace
    )
    return ingest.read_published_records(spark, outputs.topic).select(
        col("msg_source").cast("bigint").alias("source_id"),
        col("msg_format").alias("line_format"),
        *RECORD_SCHEMA,
        "ingested_at",
    )


def replay_quarantine(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Ingest ``feed_lines``, replay its quarantine with ``sender_fixes``; return recovered rows."""
    outputs = _build_ingest_outputs(output or new_workspace_path(spark, "ingest"))
    ingest.ingest_feed(
        spark, table_path(data_dir, "feed_lines"), outputs, "parquet", pace
    )
    fixes_path = table_path(data_dir, "sender_fixes")
    replay.replay_quarantined(spark, outputs.quarantine, fixes_path, outputs.topic)
    published = ingest.read_published_records(spark, outputs.topic)
    return published.where(col("msg_format").isin("sender", "parser")).select(
        col("msg_source").cast("bigint").alias("source_id"),
        col("msg_position")[2].alias("line_no"),
        col("msg_format").alias("repair"),
        *RECORD_SCHEMA,
        "ingested_at",
    )


def decode_topic_messages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Archive ``topic_messages`` as a typed table with a decode status for each message."""
    output = output or new_workspace_path(spark, "archive")
    topic = table_path(data_dir, "topic_messages")
    archive = archive_topic(
        spark, topic, f"{output}/archive", f"{output}/checkpoint", pace
    )
    return archive.drop("msg_partition")


def recover_legacy_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Normalize messages with legacy or masked field names and republish them for scoring."""
    recovered = decode.recover_messages(
        read_repartitioned(spark, data_dir, "topic_messages")
    )
    messages = encode_messages(recovered, array("msg_offset"), "msg_offset", "naming")
    stored = save_table(
        messages, f"{output or new_workspace_path(spark, 'recovered')}/topic"
    )
    return decode_trusted_messages(stored).select(
        col("msg_source").cast("bigint").alias("msg_offset"),
        col("msg_format").alias("naming"),
        *RECORD_SCHEMA,
    )


def assemble_multiline_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the HTTP lines in ``feed_lines`` into records, each tagged as JSON or CSV."""
    lines = read_table(spark, data_dir, "feed_lines")
    return decode.assemble_records(lines.where(col("channel") == "http"))


def feed_resend_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transactions in the raw feeds and count their distinct amounts."""
    return quality.find_duplicate_deliveries(
        decode.payload_records(read_repartitioned(spark, data_dir, "wire_payloads")),
        decode.feed_records(read_repartitioned(spark, data_dir, "feed_lines")),
    )


def recover_multiline_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover multiline HTTP records that line-by-line ingestion cannot parse."""
    lines = read_table(spark, data_dir, "feed_lines").where(col("channel") == "http")
    recovered = decode.parse_multiline_records(lines)
    return recovered.select(
        "source_id", "line_no", *RECORD_SCHEMA, "ingested_at", "leftover_text"
    )


def ingest_outcomes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count published and rejected records by feed, day and reason to identify faulty senders."""
    return quality.count_ingest_outcomes(
        wire_payloads=decode.payload_records(
            read_repartitioned(spark, data_dir, "wire_payloads")
        ),
        feed_lines=decode.feed_records(
            read_repartitioned(spark, data_dir, "feed_lines")
        ),
    )
