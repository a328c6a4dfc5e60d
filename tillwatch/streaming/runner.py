"""Run streaming queries with exactly-once output across stops, restarts and replays."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp

from tillwatch.operators.layout import union_feeds
from tillwatch.session import (
    limit_listing_parallelism,
    fallback_settings,
    temporary_settings,
)
from tillwatch.sources.storage import Folder
from tillwatch.sources.tables import TriggerConfig, read_parts
from tillwatch.workspace import scratch_space

# State outgrows the heap, so use RocksDB unless the session overrides these settings.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class IncrementalStore(Protocol):
    """A single-writer store that accepts incremental updates identified by batch ID."""

    def claim(self, writer_id: str) -> None: ...

    def add(self, df: DataFrame, batch_id: int) -> None: ...


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch, which may be replayed after a restart with the same number and rows."""

    rows: DataFrame
    size: int
    number: int
    stream_id: str
    checkpoint: str
    figures: Row

    @property
    def part(self) -> str:
        """The batch's partition directory name, stable across replays and unique across streams."""
        return f"batch={self.stream_id}-{self.number:010d}"

    def files(self) -> DataFrame:
        """Return the ``path`` of each input file in this batch of a file stream.

        Paths come from the file source's metadata log, because empty files produce no rows.
        """
        spark = self.rows.sparkSession
        offset_log = Folder(spark, f"{self.checkpoint}/offsets")
        source_log = Folder(spark, f"{self.checkpoint}/sources/0")

        def read_log_offset(batch_id: int) -> int:
            return json.loads(offset_log.read_text(str(batch_id)).splitlines()[-1])[
                "logOffset"
            ]

        start_offset = read_log_offset(self.number - 1) + 1 if self.number else 0
        offsets = map(str, range(start_offset, read_log_offset(self.number) + 1))
        paths = [
            f"{source_log.path}/{n}{'' if source_log.has(n) else '.compact'}"
            for n in offsets
        ]
        entries = spark.read.json(paths, "path string, batchId bigint")
        return entries.where(col("batchId") >= start_offset).select("path")

    def publish(self, path: str, write_fn: Callable[[str], None]) -> None:
        """Write this batch's partition under ``path`` with ``write_fn``, unless it already exists."""
        Folder(self.rows.sparkSession, path).publish(self.part, write_fn)

    def append(self, df: DataFrame, path: str) -> None:
        """Idempotently append ``df`` to the Parquet table at ``path``."""
        self.publish(path, df.write.parquet)

    def merge(self, df: DataFrame, store: IncrementalStore) -> None:
        """Idempotently merge ``df`` into ``store``."""
        store.claim(self.stream_id)
        store.add(df, self.number)


def run_stream(
    stream_df: DataFrame,
    checkpoint: str,
    handler: Callable[[MicroBatch], None],
    pace: TriggerConfig = TriggerConfig(),
    output_mode: str = "append",
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    even_empty: bool = False,
    figures: Sequence[Column] = (),
) -> None:
    """Run the stream with the ``pace`` trigger, calling ``handler`` for each micro-batch.

    Empty batches are skipped unless ``even_empty`` is set.
    ``prepare`` transforms each batch first, and may use operations unsupported on streams.
    ``figures`` are named aggregates, computed in the same pass as the batch's row count.
    Intermediate results written with ``stash`` are deleted when the batch finishes.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        stream_id = session.sparkContext.getLocalProperty("sql.streaming.queryId")
        # A batch is a static DataFrame, so its joins can use AQE even if the streaming plan cannot.
        with temporary_settings(
            session, {"spark.sql.adaptive.enabled": "true"}
        ), scratch_space():
            df = prepare(batch_df) if prepare else batch_df
            # The count materialises the batch once for all outputs and commits all of its state.
            df.persist()
            try:
                metrics = df.agg(count("*").alias("size"), *figures).first()
                if metrics.size or even_empty:
                    handler(
                        MicroBatch(
                            df, metrics.size, batch_id, stream_id, checkpoint, metrics
                        )
                    )
            finally:
                df.unpersist()

    spark = stream_df.sparkSession
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with fallback_settings(spark, _STATE_DEFAULTS), limit_listing_parallelism(spark):
        query = writer.start(checkpointLocation=checkpoint)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def append_stream(
    stream_df: DataFrame,
    table: str,
    checkpoint: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append each batch to the Parquet table at ``table``, and return that table."""
    run_stream(
        stream_df, checkpoint, lambda batch: batch.append(batch.rows, table), pace
    )
    return read_parts(stream_df.sparkSession, table, stream_df.schema)


def run_deduplicated_stream(
    stream_df: DataFrame,
    base_dir: str,
    handler: Callable[[MicroBatch], None],
    pace: TriggerConfig = TriggerConfig(),
    lateness: str | None = None,
) -> None:
    """Deduplicate the stream, passing each row to ``handler`` in the batch where it first appears.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them map-side. A row is new if it has appeared in only one batch, identified by the
    batch's start time.

    By default, state is retained indefinitely, so duplicates are detected however late they are.
    A ``lateness`` such as ``"60 days"`` sets a watermark on ``trx_datetime`` to bound the state.
    Rows behind the watermark go to the ``late`` table under ``base_dir``, next to the checkpoint.
    """
    watermarked_df = (
        stream_df.withWatermark("trx_datetime", lateness) if lateness else stream_df
    )
    flagged_df = (
        watermarked_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_new"))
    )

    def route_rows(batch: MicroBatch) -> None:
        def filter_rows(condition: str) -> DataFrame:
            return batch.rows.where(condition).drop("_new")

        if lateness:
            batch.append(
                filter_rows("_new IS NULL").subtract(filter_rows("_new IS NOT NULL")),
                f"{base_dir}/late",
            )
        handler(replace(batch, rows=filter_rows("_new")))

    # The aggregation silently drops late rows, so union it with the raw stream to detect them.
    output_df = (
        union_feeds(flagged_df, stream_df) if lateness else flagged_df.where("_new")
    )
    run_stream(output_df, f"{base_dir}/checkpoint", route_rows, pace, "update")
