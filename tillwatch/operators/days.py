"""Date spines and gap-filled daily series that include days without data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_add,
    explode,
    greatest,
    lit,
    sequence,
)

from tillwatch.functions.numbers import null_to_zero
from tillwatch.schemas import ORIGIN_DATE


def last_day(df: DataFrame) -> int | None:
    """Return the maximum ``trx_days``, or None if there are no non-null values."""
    return df.agg(F.max("trx_days")).first()[0]


def count_days(df: DataFrame) -> int:
    """Return the number of days from day 0 through the last day with data."""
    max_day = last_day(df)
    return 0 if max_day is None else max(max_day + 1, 0)


def get_lookback_days(df: DataFrame, window_days: int) -> DataFrame:
    """Return the distinct non-negative ``trx_days`` in the lookback window of any row.

    Each window spans ``window_days`` days, up to and including the row's own day.
    """
    day = col("trx_days")
    lookback_day = explode(
        sequence(greatest(day - (window_days - 1), lit(0)), day)
    ).alias("trx_days")
    return df.select(day).where(day >= 0).distinct().select(lookback_day).distinct()


def day_spine(spark: SparkSession, num_days: int) -> DataFrame:
    """Return one row per ``trx_days`` value in ``[0, num_days)``."""
    return spark.range(num_days).select(col("id").cast("int").alias("trx_days"))


def compute_daily_volume(
    transactions: DataFrame, origin: date = ORIGIN_DATE
) -> DataFrame:
    """Return the date and distinct transaction count per day, filling gaps with zero."""
    spine = day_spine(transactions.sparkSession, count_days(transactions))
    counts = transactions.groupBy("trx_days").agg(
        count_distinct("trx_id").alias("trx_count")
    )
    return spine.join(counts, "trx_days", "left").select(
        "trx_days",
        date_add(lit(origin), "trx_days").alias("trx_date"),
        null_to_zero("trx_count").alias("trx_count"),
    )
