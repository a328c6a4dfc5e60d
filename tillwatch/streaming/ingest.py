"""Ingest streams: normalise input, quarantine invalid records, stage and publish valid ones."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    monotonically_increasing_id,
    unix_micros,
    xxhash64,
)

from tillwatch.operators import decode
from tillwatch.operators.layout import conform_to_schema
from tillwatch.schemas import RECORD_SCHEMA, to_ddl
from tillwatch.sources import feeds
from tillwatch.sources.storage import Folder
from tillwatch.sources.tables import TriggerConfig, read_parts
from tillwatch.sources.topic import (
    create_topic,
    encode_messages,
    decode_trusted_messages,
    scan_topic,
    write_topic,
)
from tillwatch.streaming.runner import MicroBatch, run_stream
from tillwatch.streaming.watch import BatchMonitor

_MANIFEST_SCHEMA = {
    "file_path": "string",
    "line_count": "bigint",
    "empty_lines": "bigint",
    "text_bytes": "bigint",
}
_QUARANTINE_SCHEMA = {
    "source_id": "string",
    "line_no": "bigint",
    "line_format": "string",
    "ingested_at": "timestamp",
    "problem": "string",
    "raw_text": "string",
}


@dataclass(frozen=True)
class IngestOutputs:
    """Output locations of an ingest stream. Streams may share all but the checkpoint."""

    topic: str
    quarantine: str
    checkpoint: str
    staging: str | None = None
    manifest: str | None = None

    def check_outside(self, source: Folder) -> None:
        """Raise if an output is inside ``source``, where the stream would re-ingest it."""
        for name, path in vars(self).items():
            if path and not path.startswith("kafka://") and source.encloses(path):
                raise ValueError(
                    f"the {name} folder {path} lies inside the source {source.path}"
                )


def run_ingest_stream(
    stream_df: DataFrame,
    normalise: Callable[[DataFrame], DataFrame],
    outputs: IngestOutputs,
    pace: TriggerConfig = TriggerConfig(),
    watch: BatchMonitor = BatchMonitor(),
    source_format: str = "text",
) -> None:
    """Normalise each micro-batch, quarantine invalid rows, and stage and publish valid ones."""
    track_files = bool(outputs.manifest) and source_format == "text"

    def process_batch(batch: MicroBatch) -> None:
        valid_df = batch.rows.where(col("problem").isNull())
        invalid_df = batch.rows.where(col("problem").isNotNull())
        batch.append(
            conform_to_schema(invalid_df, _QUARANTINE_SCHEMA), outputs.quarantine
        )
        if outputs.staging:
            batch.publish(outputs.staging, partial(feeds.write_staging_csv, valid_df))
        messages = encode_messages(
            valid_df, arrival_position(), "source_id", "line_format"
        )
        write_topic(messages, outputs.topic, batch.part)
        watch.report("ingest", batch, valid_df.select(*RECORD_SCHEMA))
        # Write the manifest last, so a file is listed only after all its lines are processed.
        if outputs.manifest:
            files = batch.files() if track_files else None
            batch.append(
                feeds.build_ingest_manifest(batch.rows, files), outputs.manifest
            )

    create_topic(stream_df.sparkSession, outputs.topic)
    run_stream(
        stream_df,
        outputs.checkpoint,
        process_batch,
        pace,
        prepare=normalise,
        even_empty=track_files,
        figures=watch.figures(col("problem").isNull()),
    )


def arrival_position() -> Column:
    """Return an arrival-order sort key, under which a correction sorts after its original."""
    source_id = col("source_id")
    return array(
        unix_micros("ingested_at"),
        coalesce(source_id.try_cast("bigint"), xxhash64(source_id)),
        "line_no",
        monotonically_increasing_id(),
    )


def ingest_payloads(
    spark: SparkSession,
    landing: str,
    outputs: IngestOutputs,
    source_format: str = "text",
    pace: TriggerConfig = TriggerConfig(),
    watch: BatchMonitor = BatchMonitor(),
) -> None:
    """Ingest posted JSON arrays of masked records from the landing directory."""
    outputs.check_outside(Folder(spark, landing))
    payloads = feeds.read_payloads(spark, landing, source_format, pace)
    run_ingest_stream(
        payloads, decode.payload_records, outputs, pace, watch, source_format
    )


def ingest_feed(
    spark: SparkSession,
    source: str,
    outputs: IngestOutputs,
    source_format: str = "text",
    pace: TriggerConfig = TriggerConfig(),
    multiline: bool = False,
    watch: BatchMonitor = BatchMonitor(),
) -> None:
    """Ingest a feed in which each line is a JSON object or eight comma-separated fields.

    With ``multiline``, a line that does not start with ``{`` continues the previous record. This
    supports indented JSON, but would collapse a CSV file into one malformed record.
    """

    def parse_multiline_records(batch_df: DataFrame) -> DataFrame:
        numbered_df = (
            feeds.with_line_order(batch_df) if source_format == "text" else batch_df
        )
        return decode.feed_records(decode.collapse_multiline_records(numbered_df))

    outputs.check_outside(Folder(spark, source))
    lines = feeds.read_staged_stream(spark, source, source_format, pace)
    normalise = parse_multiline_records if multiline else decode.feed_records
    run_ingest_stream(lines, normalise, outputs, pace, watch, source_format)


def publish_staged(
    spark: SparkSession,
    source: str,
    outputs: IngestOutputs,
    pace: TriggerConfig = TriggerConfig(),
    watch: BatchMonitor = BatchMonitor(),
) -> None:
    """Publish records from completed staging CSV files as the files arrive."""
    outputs.check_outside(Folder(spark, source))
    lines = feeds.read_staged_stream(spark, source, pace=pace)
    run_ingest_stream(
        lines, partial(decode.feed_records, accept_json=False), outputs, pace, watch
    )


def audit_staged(
    spark: SparkSession,
    source: str,
    manifest: str,
    checkpoint: str,
    pace: TriggerConfig = TriggerConfig(),
) -> None:
    """Record each new staging file in the ``manifest`` table without parsing or publishing it."""
    lines = feeds.read_staged_stream(spark, source, pace=pace)
    run_stream(
        lines.select("source_id", decode.text_bytes().alias("text_bytes")),
        checkpoint,
        lambda batch: batch.append(
            feeds.build_ingest_manifest(batch.rows, batch.files()), manifest
        ),
        pace,
        even_empty=True,
    )


def read_manifest(spark: SparkSession, manifest: str) -> DataFrame:
    """Read the manifest of ingested files and their line counts."""
    return read_parts(spark, manifest, to_ddl(_MANIFEST_SCHEMA))


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """Read quarantined records with their raw text and rejection reason."""
    return read_parts(spark, quarantine, to_ddl(_QUARANTINE_SCHEMA))


def read_published_records(spark: SparkSession, topic: str) -> DataFrame:
    """Read and decode the records published to a file-based topic."""
    return decode_trusted_messages(scan_topic(spark, topic))
