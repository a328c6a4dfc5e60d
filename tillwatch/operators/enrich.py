"""Row-level enrichment with derived time and amount columns."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bround,
    col,
    current_timestamp,
    lit,
    unix_seconds,
    when,
)

from tillwatch.functions import times
from tillwatch.functions.numbers import ColumnOrName, finite, floor_div, null_to_false
from tillwatch.schemas import ORIGIN_DATE


def filter_time_of_day(
    df: DataFrame,
    column: str = "second_of_day",
    low: int = 0,
    high: int = times.SECONDS_PER_DAY,
) -> DataFrame:
    """Keep rows with ``low < column < high``. The default bounds exclude exact midnight."""
    return df.where((col(column) > low) & (col(column) < high))


def with_night_flag(
    df: DataFrame,
    time_column: str = "trx_datetime",
    end_hour: int = times.NIGHT_END_HOUR,
) -> DataFrame:
    """Set ``on_night`` from the UTC time of day."""
    return df.withColumn("on_night", times.night_flag(time_column, end_hour))


def with_event_time(
    df: DataFrame,
    day_column: str = "trx_days",
    second_column: str = "second_of_day",
    origin: date = ORIGIN_DATE,
) -> DataFrame:
    """Add ``trx_seconds`` and ``trx_datetime`` to rows that have only relative times."""
    elapsed = col(day_column).cast("bigint") * times.SECONDS_PER_DAY + col(
        second_column
    )
    event_time = times.epoch_seconds_to_timestamp(
        elapsed + times.date_to_epoch_seconds(origin)
    )
    return df.withColumns({"trx_seconds": elapsed, "trx_datetime": event_time})


def with_relative_time(df: DataFrame, origin: date = ORIGIN_DATE) -> DataFrame:
    """Derive ``trx_seconds`` and ``trx_days`` from ``trx_datetime``, as required by the rules."""
    elapsed = unix_seconds("trx_datetime") - times.date_to_epoch_seconds(origin)
    days = floor_div(elapsed, times.SECONDS_PER_DAY).cast("int")
    return df.withColumns({"trx_seconds": elapsed, "trx_days": days})


def with_ingest_time(
    df: DataFrame, ingested_at: Column | datetime | None = None
) -> DataFrame:
    """Add ``ingested_at``, the ingestion time (not event time), defaulting to the current time."""
    return df.withColumn(
        "ingested_at", current_timestamp() if ingested_at is None else lit(ingested_at)
    )


def format_epoch_millis(df: DataFrame, column: str = "trx_datetime") -> DataFrame:
    """Format epoch milliseconds as the UTC string used in the serving table."""
    return df.withColumn(column, times.format_millis(column))


def clean_amounts(df: DataFrame, column: str, replacement: ColumnOrName) -> DataFrame:
    """Add ``trx_amount``, rounded half to even to two decimal places.

    Negative amounts are substituted with ``replacement`` and flagged in ``replaced``.
    """
    is_negative = null_to_false(finite(column) < 0)
    amount = when(is_negative, finite(replacement)).otherwise(finite(column))
    return df.withColumns({"trx_amount": bround(amount, 2), "replaced": is_negative})
