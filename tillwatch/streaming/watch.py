"""Per-batch stream monitoring. It does not affect what a stream publishes or serves."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    lit,
    stddev_samp,
    timestamp_micros,
    unix_micros,
    when,
)

from tillwatch.operators.layout import conform_to_schema
from tillwatch.schemas import to_ddl
from tillwatch.sources.feeds import preview
from tillwatch.sources.tables import read_parts
from tillwatch.streaming.runner import MicroBatch

log = logging.getLogger(__name__)

_BATCH_LOG_SCHEMA = {
    "stage": "string",
    "batch_no": "bigint",
    "first_ingested_at": "timestamp",
    "last_ingested_at": "timestamp",
    "rows_in": "bigint",
    "passed": "bigint",
    "rejected": "bigint",
    "mean_amount": "double",
    "stddev_amount": "double",
    "min_amount": "double",
    "max_amount": "double",
}


@dataclass(frozen=True)
class BatchMonitor:
    """Logs row counts for each micro-batch, with optional summaries and previews.

    With ``batch_log``, it appends a summary to that table, which several streams may share. With
    ``preview_rows``, it prints that many output rows.
    """

    batch_log: str | None = None
    preview_rows: int = 0

    def figures(self, is_valid: Column) -> list[Column]:
        """Build the aggregates for ``report``, counting rows that match ``is_valid`` as passed."""
        counts = [
            count_if(is_valid).alias("passed"),
            count_if(~is_valid).alias("rejected"),
        ]
        if not self.batch_log:
            return counts
        amount = when(is_valid, col("trx_amount"))
        # Epoch microseconds can be collected to Python regardless of year or local time zone.
        micros = unix_micros("ingested_at")
        return [
            *counts,
            F.min(micros).alias("first_micros"),
            F.max(micros).alias("last_micros"),
            avg(amount).alias("mean_amount"),
            stddev_samp(amount).alias("stddev_amount"),
            F.min(amount).alias("min_amount"),
            F.max(amount).alias("max_amount"),
        ]

    def report(self, stage: str, batch: MicroBatch, output_df: DataFrame) -> None:
        """Report the batch metrics computed with ``figures``, optionally previewing ``output_df``."""
        if self.batch_log:
            batch.append(_summarize_batch(stage, batch), self.batch_log)
        counts = batch.figures.passed, batch.figures.rejected
        log.info("%s batch %d: %d passed, %d rejected", stage, batch.number, *counts)
        if self.preview_rows:
            preview(output_df, self.preview_rows)


def read_batch_log(spark: SparkSession, batch_log: str) -> DataFrame:
    """Read the per-batch row counts and amount statistics logged by monitored streams."""
    return read_parts(spark, batch_log, to_ddl(_BATCH_LOG_SCHEMA))


def _summarize_batch(stage: str, batch: MicroBatch) -> DataFrame:
    metadata = {"stage": stage, "batch_no": batch.number, "rows_in": batch.size}
    literal_cols = {
        name: lit(value) for name, value in (metadata | batch.figures.asDict()).items()
    }
    timestamp_cols = {
        f"{bound}_ingested_at": timestamp_micros(f"{bound}_micros")
        for bound in ("first", "last")
    }
    summary_df = batch.rows.sparkSession.range(1, numPartitions=1).withColumns(
        literal_cols
    )
    return conform_to_schema(summary_df.withColumns(timestamp_cols), _BATCH_LOG_SCHEMA)
