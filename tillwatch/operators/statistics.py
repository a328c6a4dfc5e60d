"""Distributions and counts from mergeable aggregates whose state does not grow with group size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    log,
    percentile_approx,
    sequence,
    stddev_samp,
    struct,
    try_add,
    unix_micros,
    when,
)

from tillwatch.functions.numbers import ColumnOrName, finite, floor_div, null_to_zero
from tillwatch.functions.times import SECONDS_PER_DAY, MICROS_PER_SECOND, utc_date
from tillwatch.operators.days import count_days, day_spine
from tillwatch.operators.keys import deduplicate_transactions
from tillwatch.workspace import checkpoint

# Upper edges of the amount bins used to measure drift; an overflow bin follows the last edge.
DRIFT_BIN_EDGES = (10, 25, 50, 80, 120, 300)

# The relative rank error of an approximate quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000

# HyperLogLog sketches of 2**14 registers: 8 KB each at most, with a standard error of 0.8%.
_SKETCH_BITS = 14


def approx_quantiles(value: ColumnOrName, probabilities: Sequence[float]) -> Column:
    """Aggregate into an array of approximate quantiles, each of which is an input value."""
    return percentile_approx(value, list(probabilities), _QUANTILE_ACCURACY)


def summarise_batches(
    df: DataFrame, columns: Sequence[str], batch_column: str = "batch_id"
) -> DataFrame:
    """Return per-batch count, mean, stddev, min, max and quartiles of each column's finite values."""

    def summarise_column(name: str) -> Column:
        value = finite(col(name).cast("double"))
        quartiles = approx_quantiles(value, [0.25, 0.5, 0.75])
        return struct(
            lit(name).alias("column_name"),
            count(value).alias("n"),
            avg(value).alias("mean"),
            stddev_samp(value).alias("stddev"),
            F.min(value).alias("min_value"),
            quartiles[0].alias("p25"),
            quartiles[1].alias("p50"),
            quartiles[2].alias("p75"),
            F.max(value).alias("max_value"),
        )

    summaries = df.groupBy(batch_column).agg(
        array(*map(summarise_column, columns)).alias("columns")
    )
    return summaries.select(batch_column, inline("columns"))


def compute_amount_drift(
    scored: DataFrame, training: DataFrame, bin_edges: Sequence[float] = DRIFT_BIN_EDGES
) -> DataFrame:
    """Compute the population stability index (PSI) of each batch's amounts against training."""
    bins = range(len(bin_edges) + 1)
    amount = finite("trx_amount")
    bin_index = sum((amount > edge).cast("int") for edge in bin_edges)
    # Laplace (add-one) smoothing keeps every bin proportion above zero.
    proportions = [
        (count_if(bin_index == i) + 1) / (count(amount) + len(bins)) for i in bins
    ]
    expected = training.agg(*proportions).first()
    psi = sum((p - q) * log(p / q) for p, q in zip(proportions, expected, strict=True))
    return (
        scored.where(amount.isNotNull())
        .groupBy("batch_id")
        .agg(count("*").alias("row_count"), psi.alias("psi"))
    )


def estimate_clients_per_terminal(transactions: DataFrame) -> DataFrame:
    """Estimate the number of distinct clients per terminal."""
    approx_clients = hll_sketch_estimate(hll_sketch_agg("client_id", _SKETCH_BITS))
    visits = transactions.select("terminal_id", "client_id").dropna()
    return visits.groupBy("terminal_id").agg(approx_clients.alias("approx_clients"))


def estimate_active_clients(transactions: DataFrame, days: int) -> DataFrame:
    """Estimate distinct active clients per day and over a trailing window of ``days`` days.

    The transactions are scanned once; the trailing count is derived by merging daily sketches.
    """
    daily_sketches = checkpoint(
        transactions.where(col("client_id").isNotNull() & (col("trx_days") >= 0))
        .groupBy("trx_days")
        .agg(hll_sketch_agg("client_id", _SKETCH_BITS).alias("cards"))
    )
    same_day_estimate = when(col("age") == 0, hll_sketch_estimate("cards"))
    estimates = (
        daily_sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(try_add("trx_days", "age").alias("trx_days"))
        .agg(
            F.max(same_day_estimate).alias("day"),
            hll_sketch_estimate(hll_union_agg("cards")).alias("span"),
        )
    )
    spine = day_spine(transactions.sparkSession, count_days(daily_sketches))
    return spine.join(estimates, "trx_days", "left").select(
        "trx_days",
        null_to_zero("day").alias("active_1d"),
        null_to_zero(greatest("day", "span")).alias(f"active_{days}d"),
    )


def compute_terminal_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Compute each terminal's transaction count and approximate p50, p95 and p99 amounts."""
    cleaned = transactions.withColumn("trx_amount", finite("trx_amount"))
    quantiles = approx_quantiles("trx_amount", [0.5, 0.95, 0.99])
    return (
        deduplicate_transactions(cleaned, "terminal_id", "trx_amount")
        .dropna()
        .groupBy("terminal_id")
        .agg(
            count("*").alias("n"),
            quantiles[0].alias("p50"),
            quantiles[1].alias("p95"),
            quantiles[2].alias("p99"),
        )
    )


def compute_posting_lags(
    transactions: DataFrame, late_after_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Summarise the lag in seconds between purchase and posting for each posting date."""
    lag = floor_div(
        unix_micros("posted_at") - unix_micros("trx_datetime"), MICROS_PER_SECOND
    )
    timestamped = transactions.where(col("trx_datetime").isNotNull())
    quantiles = approx_quantiles("lag", [0.5, 0.99])
    return (
        deduplicate_transactions(
            timestamped, utc_date("posted_at").alias("posted_date"), lag.alias("lag")
        )
        .groupBy("posted_date")
        .agg(
            count("*").alias("n"),
            count_if(col("lag") > late_after_seconds).alias("late_count"),
            F.max("lag").alias("max_lag"),
            quantiles[0].alias("p50_lag"),
            quantiles[1].alias("p99_lag"),
        )
    )
