"""Data preparation jobs that enrich, validate and number transactions and refresh profiles."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)

from tillwatch.functions import documents, times
from tillwatch.functions.numbers import finite
from tillwatch.operators import (
    days,
    enrich,
    layout,
    ordering,
    profiles,
    quality,
    spatial,
)
from tillwatch.operators.joins import lookup
from tillwatch.operators.keys import deduplicate_transactions
from tillwatch.schemas import ORIGIN_DATE, TRANSACTION_SCHEMA
from tillwatch.sources.merge_table import UpsertTable
from tillwatch.sources.tables import read_repartitioned, read_table, save_table
from tillwatch.workspace import new_workspace_path


def adapt_events(
    spark: SparkSession, data_dir: str, origin: date = date(2024, 1, 1)
) -> DataFrame:
    """Map an external event table to the transaction schema so that the rules can run on it."""
    tagged_field = documents.parse_tagged_fields("props", ["k"])["k"]
    events = layout.with_computed(
        read_repartitioned(spark, data_dir, "events"), {"k": tagged_field}
    )
    terminal_id = documents.cast_tagged_field(col("k"), "bigint")
    transactions = events.select(
        col("event_id").alias("trx_id"),
        timestamp_seconds(unix_seconds("ts")).alias("trx_datetime"),
        col("user_id").alias("client_id"),
        terminal_id.alias("terminal_id"),
        finite("value").alias("trx_amount"),
    )
    enriched = enrich.with_night_flag(enrich.with_relative_time(transactions, origin))
    return enriched.select(*TRANSACTION_SCHEMA, "on_night")


def filter_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase drafts with ``0 < second_of_day < 86400``."""
    return enrich.filter_time_of_day(read_table(spark, data_dir, "purchase_drafts"))


def derive_event_time(
    spark: SparkSession, data_dir: str, origin: date = ORIGIN_DATE
) -> DataFrame:
    """Derive each draft's seconds since ``origin``, timestamp and night flag."""
    timestamped = enrich.with_event_time(
        read_table(spark, data_dir, "purchase_drafts"), origin=origin
    )
    flagged = enrich.with_night_flag(timestamped)
    return flagged.select("draft_id", "trx_seconds", "trx_datetime", "on_night")


def _with_clean_amounts(drafts: DataFrame, cardholders: DataFrame) -> DataFrame:
    with_average = lookup(
        drafts, cardholders.select("client_id", "average_amount"), ["client_id"]
    )
    return enrich.clean_amounts(
        with_average, "raw_amount", replacement="average_amount"
    )


def clean_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round draft amounts to the nearest cent, replacing negatives with the cardholder's average."""
    drafts = read_table(spark, data_dir, "purchase_drafts")
    cleaned = _with_clean_amounts(drafts, read_table(spark, data_dir, "cardholders"))
    return cleaned.select("draft_id", "trx_amount", "replaced")


def prepare_transactions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    radius: float = spatial.HOME_RADIUS,
    origin: date = ORIGIN_DATE,
) -> DataFrame:
    """Convert drafts with a valid time of day to transactions and save them.

    Assigns a nearby terminal, cleans the amount and derives the event time.
    """
    cardholders = read_table(spark, data_dir, "cardholders")
    terminals = read_table(spark, data_dir, "terminals")
    valid_drafts = enrich.filter_time_of_day(
        read_repartitioned(spark, data_dir, "purchase_drafts")
    )
    with_terminal = spatial.assign_near_terminal(
        valid_drafts, cardholders, terminals, radius
    )
    cleaned = _with_clean_amounts(with_terminal, cardholders)
    columns = [name for name in TRANSACTION_SCHEMA if name != "trx_id"]
    prepared = enrich.with_event_time(cleaned, origin=origin).select(
        "draft_id", *columns
    )
    return save_table(
        prepared, f"{output or new_workspace_path(spark, 'prepared')}/transactions"
    )


def validate_transactions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    origin: date = ORIGIN_DATE,
) -> DataFrame:
    """Write transactions to clean and quarantine partitions, and return all validation failures."""
    output = output or new_workspace_path(spark, "validated")
    validated = quality.validate(
        read_table(spark, data_dir, "card_transactions"),
        read_table(spark, data_dir, "cardholders"),
        read_table(spark, data_dir, "terminals"),
        origin,
    )
    status = when(quality.is_valid_transaction(), "clean").otherwise("quarantine")
    # Partition by `verdict` to write clean and quarantined rows in one pass, as one table version.
    stored = save_table(
        validated.withColumn("verdict", status), f"{output}/transactions", "verdict"
    )
    return stored.select("trx_id", explode("problems").alias("problem"), "copies")


def merge_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw, labelled and served feeds, keeping duplicates."""

    def read_feed(name: str) -> DataFrame:
        return read_table(spark, data_dir, name).withColumn("feed", lit(name))

    served = read_feed("served_log").withColumn(
        "trx_datetime", times.parse_time("trx_datetime")
    )
    combined = layout.union_feeds(
        read_feed("card_transactions"), read_feed("labelled_history"), served
    )
    common_columns = [
        "trx_id",
        "trx_datetime",
        "client_id",
        "terminal_id",
        "trx_amount",
    ]
    return layout.nullify_non_finite(
        combined.select("feed", *common_columns, "is_fraud", "on_night", "prediction")
    )


def assign_chronological_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate transactions and assign consecutive IDs in time order, starting at 0."""
    deduplicated = deduplicate_transactions(
        read_table(spark, data_dir, "card_transactions"), "trx_datetime"
    )
    numbered = ordering.assign_chronological_ids(deduplicated, "chrono_id")
    return numbered.select("trx_id", "chrono_id", "trx_datetime")


def day_spine(
    spark: SparkSession, data_dir: str, origin: date = ORIGIN_DATE
) -> DataFrame:
    """Build a date spine up to the last transaction, with daily volumes to expose missing days."""
    return days.compute_daily_volume(
        read_table(spark, data_dir, "card_transactions"), origin
    )


def refresh_client_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert observed spending into a copy of the cardholders table, created on the first run."""
    cardholders = read_table(spark, data_dir, "cardholders").withColumn(
        "outcome", lit("kept")
    )
    table = UpsertTable(
        spark,
        f"{output or new_workspace_path(spark, 'profiles')}/cardholders",
        {**dict(cardholders.dtypes), "revision": "bigint"},
        key="client_id",
        version="revision",
    )
    if table.last_number() is None:
        table.revise(cardholders)
    observed = profiles.compute_observed_profiles(
        read_table(spark, data_dir, "card_transactions")
    )
    table.revise(profiles.get_profile_upserts(table.read(), observed))
    return table.read().drop("revision")
