"""Reprocess quarantined feed lines using sender corrections or simple automatic repairs.

A replay first writes the recovered records to a ledger in the quarantine directory, then
publishes them. Lines in the ledger no longer count as quarantined, so none is recovered twice.
If a replay is interrupted between the two steps, the next one completes it.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    max_by,
    regexp_replace,
    translate,
    trim,
    when,
)

from tillwatch.operators.decode import feed_records
from tillwatch.operators.joins import lookup
from tillwatch.schemas import RECORD_SCHEMA, TABLES, to_ddl
from tillwatch.sources.storage import Folder
from tillwatch.sources.topic import encode_messages, write_topic
from tillwatch.streaming.ingest import arrival_position, read_quarantine

# Composite key of a quarantined line. `line_no` is not necessarily unique within a text file.
_LINE_COLUMNS = ["source_id", "line_no", "raw_text"]


def replay_quarantined(
    spark: SparkSession, quarantine: str, fixes: str, topic: str
) -> None:
    """Recover quarantined lines using the latest sender fix or a repair, and publish each once."""
    ledger = _ledger_folder(spark, quarantine)
    fixes_df = spark.read.schema(to_ddl(TABLES["sender_fixes"])).parquet(fixes)
    recovered_df = recover_lines(still_quarantined(spark, quarantine), fixes_df)
    ledger.publish(f"replay-{uuid.uuid4().hex}", recovered_df.write.parquet)
    for name in _list_replays(ledger):
        if not ledger.has(f"_sent-{name}"):
            records = spark.read.schema(recovered_df.schema).parquet(
                f"{ledger.path}/{name}"
            )
            messages = encode_messages(
                records, arrival_position(), "source_id", "repair"
            )
            write_topic(messages, topic, name)
            ledger.mark(f"_sent-{name}")


def still_quarantined(spark: SparkSession, quarantine: str) -> DataFrame:
    """Return quarantined lines not yet recovered, with their raw text and rejection reason."""
    ledger = _ledger_folder(spark, quarantine)
    lines = read_quarantine(spark, quarantine)
    if replay_paths := [f"{ledger.path}/{name}" for name in _list_replays(ledger)]:
        recovered_keys = (
            spark.read.parquet(*replay_paths).select(*_LINE_COLUMNS).distinct()
        )
        return lookup(
            lines, recovered_keys, _LINE_COLUMNS, "left_anti", nulls_match=True
        )
    return lines


def recover_lines(quarantined_df: DataFrame, fixes: DataFrame) -> DataFrame:
    """Reparse quarantined lines and return valid records, with ``repair`` as sender or parser."""
    latest_fixes = (
        fixes.where(col("fixed_text").isNotNull())
        .groupBy(col("source_id").cast("string").alias("source_id"), "line_no")
        .agg(max_by("fixed_text", "fix_id").alias("fixed_text"))
    )
    lines = lookup(quarantined_df, latest_fixes, ["source_id", "line_no"]).select(
        "source_id",
        "line_no",
        col("ingested_at").alias("received_at"),
        col("raw_text").alias("original"),
        when(col("fixed_text").isNull(), "parser").otherwise("sender").alias("repair"),
        _repair_line(coalesce("fixed_text", "raw_text")).alias("line_text"),
    )
    valid_df = feed_records(lines, carried=["original", "repair"]).where(
        "problem IS NULL"
    )
    recovered_df = valid_df.withColumn("raw_text", col("original"))
    return recovered_df.select(*_LINE_COLUMNS, "repair", *RECORD_SCHEMA, "ingested_at")


def _repair_line(text: Column) -> Column:
    """Strip padding and enclosing brackets; if there are no commas, convert semicolons to commas."""
    stripped = regexp_replace(trim(text), r"(?s)\A\[(.*)\]\z", "$1")
    return when(stripped.contains(","), stripped).otherwise(
        translate(stripped, ";", ",")
    )


def _ledger_folder(spark: SparkSession, quarantine: str) -> Folder:
    return Folder(spark, f"{quarantine}/_replayed")


def _list_replays(ledger: Folder) -> list[str]:
    return [name for name in ledger.names() if name.startswith("replay-")]
