"""Card activity over time: rolling spend, velocity, sessions, impossible travel, double charges."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, unix_micros

from tillwatch.functions import exact_sums, geometry
from tillwatch.functions.geometry import point_from_columns
from tillwatch.functions.numbers import finite, floor_div, null_to_false, null_to_zero
from tillwatch.functions.times import SECONDS_PER_DAY, MICROS_PER_SECOND
from tillwatch.operators.joins import mitigate_duplicate_skew, lookup
from tillwatch.operators.keys import deduplicate_transactions
from tillwatch.operators.ordering import SeriesSpec, with_previous, with_trailing_totals
from tillwatch.operators.spatial import HOME_RADIUS, sites, with_home_distance

_CARD_TIMELINE = SeriesSpec(keys=["client_id"], order=["micros"], row_id=["trx_id"])


def get_card_events(transactions: DataFrame, *columns: Column | str) -> DataFrame:
    """Return deduplicated transactions that have a card and a timestamp, as epoch ``micros``."""
    valid_transactions = transactions.where(
        col("client_id").isNotNull() & col("trx_datetime").isNotNull()
    )
    micros = unix_micros("trx_datetime").alias("micros")
    return deduplicate_transactions(valid_transactions, "client_id", micros, *columns)


def compute_rolling_spend(
    transactions: DataFrame, window_days: Sequence[int]
) -> DataFrame:
    """For each transaction, compute its card's count and mean amount over each trailing window.

    Amounts are summed exactly, so even a very large amount outside a window cannot affect it.
    """
    limbs = exact_sums.find_used_limbs(transactions, "trx_amount")
    measures = {
        "count": lit(1),
        "priced": col("trx_amount").isNotNull().cast("int"),
        **{
            f"limb{index}": exact_sums.limb(col("trx_amount"), index) for index in limbs
        },
    }
    window_micros = {
        f"{days}d": days * SECONDS_PER_DAY * MICROS_PER_SECOND for days in window_days
    }
    events = get_card_events(transactions, finite("trx_amount").alias("trx_amount"))

    def compute_mean(window: str) -> Column:
        limb_sums = {index: col(f"limb{index}_{window}") for index in limbs}
        return exact_sums.mean_of_limbs(limb_sums, col(f"priced_{window}"))

    return with_trailing_totals(
        events, _CARD_TIMELINE, measures, window_micros, spread=True
    ).select(
        "trx_id",
        "client_id",
        *[f"count_{window}" for window in window_micros],
        *[compute_mean(window).alias(f"avg_{window}") for window in window_micros],
    )


def with_recent_count(events: DataFrame, window_seconds: int) -> DataFrame:
    """Add ``recent_count``, the card's trailing-window event count, to ``get_card_events`` output."""
    window_micros = {"count": window_seconds * MICROS_PER_SECOND}
    return with_trailing_totals(
        events, _CARD_TIMELINE, {"recent": lit(1)}, window_micros
    )


def detect_card_testing(
    transactions: DataFrame,
    min_probes: int,
    probe_amount: float,
    large_amount: float,
    window_seconds: int,
) -> DataFrame:
    """Find large charges that follow at least ``min_probes`` small ones within ``window_seconds``."""
    if probe_amount >= large_amount:
        raise ValueError(
            f"a probe of {probe_amount} is not below the strike of {large_amount}"
        )
    amount = finite("trx_amount")
    is_probe = (amount > 0) & (amount <= probe_amount)
    is_large = amount >= large_amount
    with_probe_counts = with_trailing_totals(
        get_card_events(transactions.where(is_probe | is_large), "trx_amount"),
        _CARD_TIMELINE,
        {"probe": is_probe.cast("int")},
        {"count": window_seconds * MICROS_PER_SECOND},
    )
    flagged = with_probe_counts.where(is_large & (col("probe_count") >= min_probes))
    return flagged.select("trx_id", "client_id", "trx_amount", "probe_count")


def _find_rapid_repeats(
    events: DataFrame, keys: Sequence[str], max_gap_seconds: int, *lag_columns: str
) -> DataFrame:
    """Return events within ``max_gap_seconds`` of the key's prior event, with ``previous_`` values."""
    series = SeriesSpec(keys, order=["micros", "trx_id"], row_id=["trx_id"])
    previous_columns = {
        f"previous_{name}": name for name in ["trx_id", "micros", *lag_columns]
    }
    gap = col("micros") - col("previous_micros")
    return (
        with_previous(events, series, previous_columns)
        .where(gap <= max_gap_seconds * MICROS_PER_SECOND)
        .withColumn("gap_seconds", floor_div(gap, MICROS_PER_SECOND))
    )


def detect_impossible_travel(
    transactions: DataFrame,
    terminals: DataFrame,
    max_gap_seconds: int,
    min_distance: float,
) -> DataFrame:
    """Find transactions too soon after, and too far from, the card's previous transaction."""
    located_events = lookup(
        get_card_events(transactions, "terminal_id"),
        sites(terminals),
        ["terminal_id"],
        "inner",
    )
    return (
        _find_rapid_repeats(located_events, ["client_id"], max_gap_seconds, "x", "y")
        .withColumn(
            "distance",
            geometry.distance(point_from_columns(), point_from_columns("previous_")),
        )
        .where(col("distance") >= min_distance)
        .select("trx_id", "client_id", "previous_trx_id", "gap_seconds", "distance")
    )


def detect_double_charges(transactions: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Find repeat charges with the same card, terminal and amount within ``max_gap_seconds``."""
    charges = transactions.where(
        col("terminal_id").isNotNull() & (finite("trx_amount") > 0)
    )
    charge_keys = ["client_id", "terminal_id", "trx_amount"]
    repeats = _find_rapid_repeats(
        get_card_events(charges, "terminal_id", "trx_amount"),
        charge_keys,
        max_gap_seconds,
    )
    return repeats.select("trx_id", "previous_trx_id", *charge_keys, "gap_seconds")


def detect_off_profile(
    transactions: DataFrame,
    cardholders: DataFrame,
    terminals: DataFrame,
    radius: float = HOME_RADIUS,
    max_stddevs: float = 3.0,
) -> DataFrame:
    """Find transactions outside the cardholder's home radius or far above their profile's mean."""
    amount_threshold = col("average_amount") + max_stddevs * col("amount_std_dev")
    flags = {
        "far_from_home": null_to_false(col("distance") >= radius),
        "unusual_amount": null_to_false(finite("trx_amount") > amount_threshold),
    }
    payments = transactions.select("trx_id", "client_id", "terminal_id", "trx_amount")
    payments, cardholders = mitigate_duplicate_skew(payments, cardholders)
    payments, terminals = mitigate_duplicate_skew(payments, terminals)
    flagged = (
        with_home_distance(payments, cardholders, terminals)
        .withColumns(flags)
        .where(col("far_from_home") | col("unusual_amount"))
    )
    return deduplicate_transactions(
        flagged, "client_id", "terminal_id", "distance", *flags
    )


def init_sessions(transactions: DataFrame) -> DataFrame:
    """Convert each transaction to a single-event session for ``merge_sessions``."""
    return transactions.select(
        "client_id",
        col("trx_datetime").alias("session_start"),
        col("trx_datetime").alias("session_end"),
        lit(1).alias("trx_count"),
        null_to_zero(finite("trx_amount")).alias("total_amount"),
    )


def merge_sessions(sessions: DataFrame, quiet_seconds: int) -> DataFrame:
    """Merge a card's sessions that overlap or are at most ``quiet_seconds`` apart.

    Sessions starting in the same time bucket of that length always merge, so they are aggregated
    map-side. The window then sees one row per bucket, which bounds its partition size by the time
    range even for a hot key.
    """
    max_gap_micros = quiet_seconds * MICROS_PER_SECOND
    session_aggs = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("trx_count").alias("trx_count"),
        F.sum("total_amount").alias("total_amount"),
    ]
    start_micros = unix_micros("session_start")
    client_window = Window.partitionBy("client_id").orderBy("session_start")
    previous_end = F.max("session_end").over(
        client_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.groupBy("client_id", floor_div(start_micros, max_gap_micros))
        .agg(*session_aggs)
        .withColumn(
            "after_quiet", start_micros - unix_micros(previous_end) > max_gap_micros
        )
        .withColumn("session_no", count_if("after_quiet").over(client_window))
        .groupBy("client_id", "session_no")
        .agg(*session_aggs)
        .drop("session_no")
    )
