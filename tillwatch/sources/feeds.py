"""Readers and writers for transaction feed files: request payloads, text lines, CSV and JSON."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    substr,
    when,
)

from tillwatch.functions.numbers import null_to_zero
from tillwatch.operators.decode import parse_history_records
from tillwatch.operators.ordering import row_in_partition
from tillwatch.schemas import RECORD_SCHEMA, TABLES
from tillwatch.sources.tables import (
    TriggerConfig,
    file_stream_reader,
    repartition_if_small_file,
    stream_parquet,
    stream_path,
)
from tillwatch.workspace import new_workspace_path


def read_training_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of history CSV files, mapping the eleven columns by position.

    Each file's header and blank lines are skipped. Lines are parsed in a second step because the
    CSV reader stops validating the field count once column pruning applies.
    """
    # Use a delimiter that never occurs in the data so the reader returns whole lines.
    lines_df = spark.read.csv(
        path,
        schema="line_text string",
        header=True,
        sep=f"\ufffe{uuid.uuid4().hex}",
        lineSep="\n",
        quote="",
        recursiveFileLookup=True,
    )
    return parse_history_records(lines_df.select(_strip_line_ending("line_text")))


def _strip_line_ending(line_col: str) -> Column:
    """Strip the trailing CR left by a CRLF line ending, preserving any other carriage returns."""
    stripped = substr(line_col, lit(1), length(line_col) - 1)
    return (
        when(col(line_col).endswith("\r"), stripped)
        .otherwise(col(line_col))
        .alias("line_text")
    )


def read_staged_stream(
    spark: SparkSession,
    path: str,
    source_format: str = "text",
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Stream ``source_id``, ``line_no``, ``line_text`` and ``received_at`` from completed files.

    For ``text``, ``source_id`` is the file path and ``line_no`` is the input split's byte offset,
    so large files can be read in parallel. A ``parquet`` table already has all four columns.
    """
    if source_format != "text":
        return _stream_table(spark, path, "feed_lines", source_format, pace)
    return _stream_text(spark, path, pace, whole_files=False).select(
        *_file_metadata_columns(),
        col("_metadata.file_block_start").alias("line_no"),
        _strip_line_ending("value"),
    )


def with_line_order(lines_df: DataFrame) -> DataFrame:
    """Make ``line_no`` strictly increasing within each text file of a batch.

    Must be applied directly after the scan. A split has no more lines than bytes, so its line
    numbers stay below the next split's offset.
    """
    row_index = row_in_partition(monotonically_increasing_id())
    return lines_df.withColumn("line_no", col("line_no") + row_index)


def read_payloads(
    spark: SparkSession,
    path: str,
    source_format: str = "text",
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Stream ``delivery_id``, ``body`` and ``received_at`` for each text file or Parquet row."""
    if source_format != "text":
        return _stream_table(spark, path, "wire_payloads", source_format, pace)
    payloads_df = _stream_text(spark, path, pace, whole_files=True)
    return payloads_df.select(
        *_file_metadata_columns("delivery_id"), col("value").alias("body")
    )


def _stream_text(
    spark: SparkSession, path: str, pace: TriggerConfig, whole_files: bool
) -> DataFrame:
    return file_stream_reader(spark, pace).text(
        stream_path(spark, path),
        wholetext=whole_files,
        lineSep="\n",
        recursiveFileLookup=True,
    )


def _stream_table(
    spark: SparkSession,
    path: str,
    schema_name: str,
    source_format: str,
    pace: TriggerConfig,
) -> DataFrame:
    if source_format != "parquet":
        raise ValueError(
            f"source_format must be 'text' or 'parquet', got {source_format!r}"
        )
    return repartition_if_small_file(
        stream_parquet(spark, path, TABLES[schema_name], pace), path
    )


def _file_metadata_columns(path_alias: str = "source_id") -> list[Column]:
    return [
        col("_metadata.file_path").alias(path_alias),
        col("_metadata.file_modification_time").alias("received_at"),
    ]


def build_ingest_manifest(
    lines_df: DataFrame, files_df: DataFrame | None = None
) -> DataFrame:
    """Build one audit row per file from lines with ``source_id`` and ``text_bytes`` columns.

    Empty files are included if their ``path`` appears in ``files_df``.
    """
    entries_df = lines_df.select(
        col("source_id").cast("string").alias("path"),
        "text_bytes",
        lit(1).alias("line"),
    )
    if files_df is not None:
        entries_df = entries_df.unionByName(
            files_df.select("path"), allowMissingColumns=True
        )
    # Normalise URIs without a host, which file listings and scans format differently.
    return entries_df.groupBy(
        regexp_replace("path", r"^(\w+):///", "$1:/").alias("file_path")
    ).agg(
        count("line").alias("line_count"),
        count_if(col("text_bytes") == 0).alias("empty_lines"),
        null_to_zero(F.sum("text_bytes")).alias("text_bytes"),
    )


def write_staging_csv(records: DataFrame, path: str) -> None:
    """Write the eight record fields as CSV in schema order, without a header."""
    records.select(*RECORD_SCHEMA).write.csv(path)


def write_json_records(records: DataFrame, path: str, *partition_by: str) -> None:
    """Write records as splittable JSON Lines files, keeping null fields."""
    records.write.partitionBy(*partition_by).json(path, ignoreNullFields=False)


def preview(df: DataFrame, num_rows: int = 20) -> None:
    """Print the first rows of a DataFrame, or of each available micro-batch of a stream."""
    if not df.isStreaming:
        df.show(num_rows, truncate=False)
        return
    writer = df.writeStream.foreachBatch(
        lambda batch_df, _: preview(batch_df, num_rows)
    )
    checkpoint = new_workspace_path(df.sparkSession, "preview")
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint
    ).awaitTermination()
