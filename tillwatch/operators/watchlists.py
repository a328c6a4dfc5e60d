"""Interval joins against watchlists.

An entry ``(start_day, subject)`` covers ``days`` days. Time is divided into blocks of that length,
so an entry overlaps at most its starting block and the next, and the interval join becomes an
equi-join on subject and block with a bounded number of entries per join key.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    posexplode,
    when,
)

from tillwatch.functions.numbers import finite_sum, floor_div, null_to_false
from tillwatch.operators.joins import mitigate_duplicate_skew, lookup, stream_lookup


def entries(watchlist: DataFrame, subject: str) -> DataFrame:
    """Return the distinct watchlist entries with a non-null start day and subject."""
    return watchlist.select("start_day", subject).dropna().distinct()


def union_by_kind(terminals: DataFrame, clients: DataFrame) -> DataFrame:
    """Union terminal and client results, identifying each row by ``kind`` and ``subject_id``."""

    def with_kind(df: DataFrame, kind: str) -> DataFrame:
        renamed = df.withColumnRenamed(f"{kind}_id", "subject_id")
        return renamed.select(lit(kind).alias("kind"), "*")

    return with_kind(terminals, "terminal").unionByName(with_kind(clients, "client"))


def _block(day_column: str, days: int) -> Column:
    if days < 1:
        raise ValueError(f"an entry must cover at least one day, got {days}")
    return floor_div(day_column, days)


def _explode_day_blocks(watchlist: DataFrame, subject: str, days: int) -> DataFrame:
    start_block = _block("start_day", days)
    blocks = posexplode(array(start_block, start_block + 1)).alias("_runs_on", "_block")
    return watchlist.select("start_day", subject).dropna().select("*", blocks)


def _compute_block_coverage(watchlist: DataFrame, subject: str, days: int) -> DataFrame:
    """Compute coverage per subject and block: a day is covered if >= ``_from`` or < ``_until``."""
    start_day = col("start_day").cast("bigint")
    return (
        _explode_day_blocks(watchlist, subject, days)
        .groupBy(subject, "_block")
        .agg(
            F.min(when(col("_runs_on") == 0, start_day)).alias("_from"),
            F.max(when(col("_runs_on") == 1, start_day + days)).alias("_until"),
        )
    )


def flag_watchlist(
    transactions: DataFrame,
    watchlist: DataFrame,
    subject: str,
    days: int,
    flag_column: str,
) -> DataFrame:
    """Add ``flag_column``, which is true if an entry covers the row's subject on its ``trx_days``.

    Overlapping entries do not duplicate rows. ``transactions`` may be a streaming DataFrame.
    """
    join_fn = stream_lookup if transactions.isStreaming else lookup
    facts = transactions.withColumn("_block", _block("trx_days", days))
    joined = join_fn(
        facts, _compute_block_coverage(watchlist, subject, days), [subject, "_block"]
    )
    day = col("trx_days")
    is_covered = null_to_false((day >= col("_from")) | (day < col("_until")))
    return joined.select(*transactions.columns, is_covered.alias(flag_column))


def flag_terminal_watchlist(
    transactions: DataFrame,
    watchlist: DataFrame,
    days: int,
    flag_column: str = "listed_terminal",
) -> DataFrame:
    """Flag the transactions made at a terminal while it was on the watchlist."""
    return flag_watchlist(transactions, watchlist, "terminal_id", days, flag_column)


def join_watchlist(
    df: DataFrame, watchlist: DataFrame, subject: str, days: int
) -> DataFrame:
    """Return each row once per covering entry's ``start_day``, including overlapping entries."""
    days_since_start = col("trx_days").cast("bigint") - col("start_day")
    matched = lookup(
        df.withColumn("_block", _block("trx_days", days)),
        _explode_day_blocks(entries(watchlist, subject), subject, days),
        [subject, "_block"],
        "inner",
        where=days_since_start.between(0, days - 1),
    )
    return matched.select("start_day", *df.columns)


def join_client_watchlist(
    transactions: DataFrame, watchlist: DataFrame, days: int
) -> DataFrame:
    """Return the transactions of watchlisted cards, deduplicating both rows and entries."""
    transactions, watchlist = mitigate_duplicate_skew(transactions, watchlist)
    return join_watchlist(transactions, watchlist, "client_id", days).distinct()


def merge_watch_periods(watchlist: DataFrame, subject: str, days: int) -> DataFrame:
    """Merge each subject's overlapping or adjacent entries into contiguous periods."""
    start_day = col("start_day").cast("bigint")
    # A subject has at most one entry per day here, so the date range bounds each window partition.
    subject_window = Window.partitionBy(subject).orderBy("start_day")
    is_after_gap = null_to_false(start_day - lag(start_day).over(subject_window) > days)
    return (
        entries(watchlist, subject)
        .withColumn("_after_gap", is_after_gap)
        .withColumn("_period", count_if("_after_gap").over(subject_window))
        .groupBy(subject, "_period")
        .agg(
            F.min(start_day).alias("first_day"),
            F.max(start_day + (days - 1)).alias("last_day"),
            count("*").alias("entries"),
        )
        .drop("_period")
    )


def compute_card_exposure(
    transactions: DataFrame, watchlist: DataFrame, days: int
) -> DataFrame:
    """Summarise each card's payments at terminals that were on the watchlist at the time."""
    payments = transactions.select(
        "trx_id", "client_id", "terminal_id", "trx_days", "trx_amount"
    )
    payments, watchlist = mitigate_duplicate_skew(
        payments.dropna(subset="client_id"), watchlist
    )
    exposed = (
        flag_terminal_watchlist(payments, watchlist, days)
        .where("listed_terminal")
        .distinct()
    )
    return exposed.groupBy("client_id").agg(
        count("*").alias("exposed_count"),
        count_distinct("terminal_id").alias("terminal_count"),
        F.min("trx_days").alias("first_day"),
        F.max("trx_days").alias("last_day"),
        finite_sum("trx_amount").alias("exposed_amount"),
    )
