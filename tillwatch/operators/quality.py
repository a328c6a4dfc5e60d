"""Data quality checks on incoming transactions."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    size,
    unix_seconds,
    when,
)

from tillwatch.functions.numbers import any_of, finite, floor_div
from tillwatch.functions.times import SECONDS_PER_DAY, date_to_epoch_seconds, utc_date
from tillwatch.operators.joins import lookup
from tillwatch.operators.layout import union_feeds
from tillwatch.schemas import ORIGIN_DATE, TRANSACTION_SCHEMA


def validate(
    transactions: DataFrame,
    cardholders: DataFrame,
    terminals: DataFrame,
    origin: date = ORIGIN_DATE,
) -> DataFrame:
    """Return distinct transactions with their count (``copies``) and failed checks (``problems``)."""
    cleaned_df = transactions.withColumn("trx_amount", finite("trx_amount"))
    deduplicated_df = cleaned_df.groupBy(*cleaned_df.columns).agg(
        count("*").alias("copies")
    )
    enriched_df = deduplicated_df
    for key, dimension_df in (("client_id", cardholders), ("terminal_id", terminals)):
        enriched_df = lookup(
            enriched_df,
            dimension_df.select(key, lit(True).alias(f"known_{key}")),
            [key],
        )

    def is_unknown_key(key: str) -> Column:
        return col(key).isNotNull() & col(f"known_{key}").isNull()

    elapsed_seconds = unix_seconds("trx_datetime") - date_to_epoch_seconds(origin)
    checks = {
        "repeated": col("copies") > 1,
        "missing_field": any_of(col(name).isNull() for name in TRANSACTION_SCHEMA),
        "negative_amount": col("trx_amount") < 0,
        "unknown_client": is_unknown_key("client_id"),
        "unknown_terminal": is_unknown_key("terminal_id"),
        "time_mismatch": (col("trx_seconds") != elapsed_seconds)
        | (col("trx_days") != floor_div("trx_seconds", SECONDS_PER_DAY)),
    }
    problems = array_compact(
        array(*[when(failed, name) for name, failed in checks.items()])
    )
    return enriched_df.select(*deduplicated_df.columns, problems.alias("problems"))


def is_valid_transaction() -> Column:
    """Return whether a validated transaction passed all checks, ignoring duplicate delivery."""
    return size(array_remove("problems", "repeated")) == 0


def find_duplicate_deliveries(
    payload_records: DataFrame, line_records: DataFrame
) -> DataFrame:
    """Return the transactions delivered more than once, within or across the two raw feeds."""

    def select_valid_records(records: DataFrame, from_payload: bool) -> DataFrame:
        return records.where(col("problem").isNull()).select(
            "trx_id",
            "trx_amount",
            "ingested_at",
            lit(from_payload).alias("from_payload"),
        )

    return (
        union_feeds(
            select_valid_records(payload_records, True),
            select_valid_records(line_records, False),
        )
        .groupBy("trx_id")
        .agg(
            count_if("from_payload").alias("payload_records"),
            count_if(~col("from_payload")).alias("line_records"),
            count_distinct("trx_amount").alias("distinct_amounts"),
            F.min("ingested_at").alias("first_received"),
            F.max("ingested_at").alias("last_received"),
        )
        .where(col("payload_records") + col("line_records") > 1)
    )


def count_ingest_outcomes(**feeds: DataFrame) -> DataFrame:
    """Count published and rejected records by feed, ingestion date and rejection reason."""
    outcome = coalesce("problem", lit("published")).alias("outcome")
    received_date = utc_date("ingested_at").alias("received_date")
    counts_df = (
        union_feeds(
            *[
                df.select(lit(name).alias("feed"), received_date, outcome)
                for name, df in feeds.items()
            ]
        )
        .groupBy("feed", "received_date", "outcome")
        .agg(count("*").alias("records"))
    )
    daily_total = F.sum("records").over(Window.partitionBy("feed", "received_date"))
    return counts_df.withColumn("share", col("records") / daily_total)
