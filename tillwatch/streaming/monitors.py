"""Incrementally maintained tables over the transaction stream.

Each monitor stores its table and checkpoint under ``base_dir``, resumes from them on restart,
and returns the table. Results are independent of row order and batching. Rows that exceed a
``lateness`` threshold are written to the ``late`` table in the same directory.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from tillwatch.functions.numbers import finite, floor_div, null_to_zero
from tillwatch.functions.times import MICROS_PER_SECOND, hour_start
from tillwatch.operators import activity
from tillwatch.operators.joins import lookup
from tillwatch.operators.keys import build_range_filter, sum_per_key
from tillwatch.operators.rules import (
    RuleConfig,
    flag_amount_and_terminal,
    is_large_amount,
)
from tillwatch.sources.merge_table import UpsertTable, MergeTable
from tillwatch.sources.tables import TriggerConfig, read_parts
from tillwatch.streaming.runner import MicroBatch, run_deduplicated_stream, run_stream
from tillwatch.workspace import stash

_HOURLY_SCHEMA = {
    "terminal_id": "bigint",
    "hour_start": "timestamp",
    "trx_count": "bigint",
    "total_amount": "double",
    "large_count": "bigint",
}
_SESSION_SCHEMA = {
    "client_id": "bigint",
    "session_start": "timestamp",
    "session_end": "timestamp",
    "trx_count": "bigint",
    "total_amount": "double",
}
_CARD_EVENT_SCHEMA = {
    "trx_id": "bigint",
    "client_id": "bigint",
    "micros": "bigint",
    "slot": "bigint",
}


def run_rule_alerts(
    transactions: DataFrame,
    watchlist: DataFrame,
    base_dir: str,
    rules: RuleConfig = RuleConfig(),
    pace: TriggerConfig = TriggerConfig(),
    lateness: str | None = None,
) -> DataFrame:
    """Emit one alert per transaction with a large amount or a watchlisted terminal.

    Only alerts are kept in streaming state.
    """
    flagged_df = flag_amount_and_terminal(transactions, watchlist, rules)
    alerts = flagged_df.where(col("large_amount") | col("listed_terminal")).select(
        "trx_id",
        "trx_datetime",
        "client_id",
        "terminal_id",
        "large_amount",
        "listed_terminal",
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.append(batch.rows.drop("trx_datetime"), f"{base_dir}/alerts")

    run_deduplicated_stream(alerts, base_dir, process_batch, pace, lateness)
    schema = alerts.drop("trx_datetime").schema
    return read_parts(transactions.sparkSession, f"{base_dir}/alerts", schema)


def _select_valid_payments(transactions: DataFrame, key_col: str) -> DataFrame:
    non_null_df = transactions.dropna(subset=[key_col, "trx_datetime"])
    amount = finite("trx_amount").alias("trx_amount")
    return non_null_df.select("trx_id", key_col, "trx_datetime", amount)


def aggregate_terminal_hourly(
    transactions: DataFrame,
    base_dir: str,
    threshold: float = RuleConfig.amount_threshold,
    pace: TriggerConfig = TriggerConfig(),
    lateness: str | None = None,
) -> DataFrame:
    """Aggregate volume and large-amount counts per terminal and event-time hour."""
    contribution_cols = [
        "terminal_id",
        hour_start("trx_datetime").alias("hour_start"),
        lit(1).alias("trx_count"),
        null_to_zero("trx_amount").alias("total_amount"),
        is_large_amount(threshold).cast("int").alias("large_count"),
    ]
    merge_fn = partial(sum_per_key, keys=["terminal_id", "hour_start"])
    table = MergeTable(
        transactions.sparkSession, f"{base_dir}/hourly", _HOURLY_SCHEMA, merge_fn
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.merge(batch.rows.select(*contribution_cols), table)

    run_deduplicated_stream(
        _select_valid_payments(transactions, "terminal_id"),
        base_dir,
        process_batch,
        pace,
        lateness,
    )
    return table.read()


def sessionize_transactions(
    transactions: DataFrame,
    base_dir: str,
    quiet_seconds: int,
    pace: TriggerConfig = TriggerConfig(),
    lateness: str | None = None,
) -> DataFrame:
    """Build per-card sessions, including open ones. A late row can merge two sessions."""
    merge_fn = partial(activity.merge_sessions, quiet_seconds=quiet_seconds)
    table = MergeTable(
        transactions.sparkSession, f"{base_dir}/sessions", _SESSION_SCHEMA, merge_fn
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.merge(activity.init_sessions(batch.rows), table)

    run_deduplicated_stream(
        _select_valid_payments(transactions, "client_id"),
        base_dir,
        process_batch,
        pace,
        lateness,
    )
    return table.read()


def run_velocity_alerts(
    transactions: DataFrame,
    base_dir: str,
    min_count: int,
    window_seconds: int,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Flag transactions whose card was used at least ``min_count`` times in the trailing window.

    Each batch is counted together with the stored events in the same or adjacent time buckets.
    Events at the boundary may be undercounted, which is safe: counts only increase, and the upsert
    keeps the maximum. ``window_seconds`` must not change between runs with the same ``base_dir``.
    """
    spark = transactions.sparkSession
    events_table = MergeTable(
        spark, f"{base_dir}/events", _CARD_EVENT_SCHEMA, _deduplicate_and_sort
    )
    schema = {**_CARD_EVENT_SCHEMA, "recent_count": "bigint"}
    alerts_table = UpsertTable(
        spark, f"{base_dir}/alerts", schema, "trx_id", version="recent_count"
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.merge(batch.rows, events_table)
        if batch.number == 0:
            events = events_table.read()
        else:
            events = events_table.read(partial(_find_adjacent_events, batch.rows))
        counts_df = activity.with_recent_count(events, window_seconds)
        batch.merge(counts_df.where(col("recent_count") >= min_count), alerts_table)

    event_stream = (
        transactions.select(
            "trx_id", "client_id", unix_micros("trx_datetime").alias("micros")
        )
        .dropna()
        .withColumn("slot", floor_div("micros", window_seconds * MICROS_PER_SECOND))
    )
    run_stream(event_stream, f"{base_dir}/checkpoint", process_batch, pace)
    return alerts_table.read().select(
        "trx_id",
        "client_id",
        timestamp_micros("micros").alias("trx_datetime"),
        "recent_count",
    )


def _deduplicate_and_sort(events: DataFrame) -> DataFrame:
    return events.distinct().sortWithinPartitions("micros")


def _find_adjacent_events(new: DataFrame, stored: DataFrame) -> DataFrame:
    """Return stored events for each new event's card in the same or an adjacent time bucket."""
    slot = col("slot")
    adjacent_slots = explode(array(slot - 1, slot, slot + 1)).alias("slot")
    affected_keys = stash(new.select("client_id", adjacent_slots).distinct())
    in_range_df = stored.where(build_range_filter(affected_keys, "slot"))
    return lookup(in_range_df, affected_keys, ["client_id", "slot"], "left_semi")


def track_heavy_hitter_terminals(
    transactions: DataFrame,
    base_dir: str,
    min_share: float,
    max_error: float,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Return all terminals above ``min_share`` of rows, and none below ``min_share - max_error``.

    Uses lossy counting: each batch keeps counts for terminals with more than ``max_error`` of its
    rows (at most ``1 / max_error`` terminals) and groups the rest under a null key. No terminal is
    undercounted by more than ``max_error`` times the total row count.
    """
    if not 0 < max_error < min_share:
        raise ValueError(
            f"error must lie between 0 and the share {min_share}, got {max_error}"
        )
    counts_table = MergeTable(
        transactions.sparkSession,
        f"{base_dir}/counts",
        {"terminal_id": "bigint", "approx_rows": "bigint"},
        partial(sum_per_key, keys=["terminal_id"]),
    )

    def process_batch(batch: MicroBatch) -> None:
        batch_counts = batch.rows.groupBy("terminal_id").agg(
            count("*").alias("approx_rows")
        )
        frequent_terminal_id = when(
            col("approx_rows") > max_error * batch.size, col("terminal_id")
        )
        batch.merge(
            batch_counts.withColumn("terminal_id", frequent_terminal_id), counts_table
        )

    run_stream(
        transactions.select("terminal_id").dropna(),
        f"{base_dir}/checkpoint",
        process_batch,
        pace,
    )
    counts_df = counts_table.read()
    total_rows = counts_df.agg(null_to_zero(F.sum("approx_rows"))).first()[0]
    heavy_hitters = counts_df.dropna().where(
        col("approx_rows") >= (min_share - max_error) * total_rows
    )
    return heavy_hitters.withColumn("total_rows", lit(total_rows).cast("bigint"))
