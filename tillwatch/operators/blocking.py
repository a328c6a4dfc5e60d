"""Simulation of a policy that temporarily blocks a card after a fraud prediction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    lit,
    sort_array,
    struct,
    timestamp_seconds,
    try_element_at,
    unix_seconds,
    when,
)

from tillwatch.functions.numbers import finite_sum, floor_div, null_to_false
from tillwatch.functions.times import parse_time
from tillwatch.operators.joins import lookup
from tillwatch.operators.keys import top_per_group
from tillwatch.operators.layout import union_feeds
from tillwatch.workspace import stash

# Alarms processed in order per card and pass. Later alarms within the resulting blocks are skipped.
ALARMS_PER_PASS = 1000


def simulate_card_blocking(
    served: DataFrame, history: DataFrame, seconds: int
) -> DataFrame:
    """Return one row per block, with the fraudulent and legitimate spend it would have declined.

    A fraud prediction blocks the card for ``seconds`` unless the card is already blocked.
    """
    timestamped = served.withColumn("second", unix_seconds(parse_time("trx_datetime")))
    events = stash(
        timestamped.dropna(subset=["client_id", "second"]).select(
            "trx_id", "client_id", "second", "trx_amount", "prediction"
        )
    )
    block_start = col("opener.second")
    start_bucket = floor_div(block_start, seconds)
    blocks = _find_block_triggers(
        events.where(col("prediction") == 1), seconds
    ).withColumn("slot", explode(array(start_bucket, start_bucket + 1)))
    at_or_after_trigger = struct("second", "trx_id") >= col("opener")
    block_events = lookup(
        events.withColumn("slot", floor_div("second", seconds)),
        blocks,
        ["client_id", "slot"],
        "inner",
        where=at_or_after_trigger & (col("second") < block_start + seconds),
    )
    is_declined = col("trx_id") != col("opener.trx_id")
    label = when(is_declined, col("is_fraud"))
    label_conditions = {"fraud": label == 1, "clean": label == 0}
    outcomes = (
        block_events.join(history.select("trx_id", "is_fraud"), "trx_id", "left")
        .groupBy("opener", "client_id")
        .agg(
            count_if(is_declined).alias("declined_count"),
            *[
                count_if(condition).alias(f"{name}_count")
                for name, condition in label_conditions.items()
            ],
            *[
                finite_sum(when(condition, col("trx_amount"))).alias(f"{name}_amount")
                for name, condition in label_conditions.items()
            ],
        )
    )
    blocked_at = timestamp_seconds(block_start).alias("blocked_at")
    return outcomes.select(
        "opener.trx_id", "client_id", blocked_at, *outcomes.columns[2:]
    )


def _find_block_triggers(alarms: DataFrame, seconds: int) -> DataFrame:
    """Return each block's ``client_id`` and ``opener``, its trigger's ``second`` and ``trx_id``.

    Whether an alarm triggers a block depends on all earlier alarms, so they are processed in batches
    to avoid loading a card's full history in one task. Each pass advances a card by at least one
    block, so the time range bounds the number of passes even for a hot key.
    """

    def append_if_unblocked(triggers: Column, alarm: Column) -> Column:
        is_blocked = null_to_false(
            alarm["second"] < try_element_at(triggers, lit(-1))["second"] + seconds
        )
        return when(is_blocked, triggers).otherwise(array_append(triggers, alarm))

    sorted_alarms = sort_array(collect_list(struct("second", "trx_id")))
    empty_triggers = array().cast("array<struct<second: bigint, trx_id: bigint>>")
    results, pending = [], alarms
    while True:
        batch = top_per_group(
            pending, ["client_id"], ["second", "trx_id"], ALARMS_PER_PASS, "no"
        )
        batch_triggers = stash(
            batch.groupBy("client_id").agg(
                aggregate(sorted_alarms, empty_triggers, append_if_unblocked).alias(
                    "openers"
                ),
                (count("*") == ALARMS_PER_PASS).alias("unfinished"),
            )
        )
        results.append(
            batch_triggers.select("client_id", explode("openers").alias("opener"))
        )
        unfinished = batch_triggers.where("unfinished").select("client_id", "openers")
        if unfinished.isEmpty():
            return union_feeds(*results)
        is_after_last_block = (
            col("second") >= element_at("openers", -1)["second"] + seconds
        )
        pending = lookup(
            alarms, unfinished, ["client_id"], "left_semi", where=is_after_last_block
        )
