"""Dashboard panels and other reports over served transactions. Inputs have one row per transaction."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    lit,
    stack,
    substring,
    when,
)

from tillwatch.functions.numbers import finite, finite_sum, null_to_false, null_to_zero
from tillwatch.functions.times import parse_time, utc_date
from tillwatch.operators.keys import sum_per_key, top_per_group
from tillwatch.operators.layout import union_feeds
from tillwatch.workspace import checkpoint

# The number of rows that each panel of the saved dashboard reads.
SAVED_PANEL_LIMITS = (500, 100, 100, 100)


def build_client_report(served: DataFrame) -> DataFrame:
    """Aggregate all per-card metrics. Spark prunes those that a panel does not select."""
    return served.groupBy("client_id").agg(
        count("*").alias("trx_count"),
        avg(finite("prediction")).alias("avg_prediction"),
        F.max(finite("trx_amount")).alias("max_amount"),
        null_to_zero(F.sum("on_night")).alias("night_count"),
    )


def avg_prediction_by_client(served: DataFrame) -> DataFrame:
    """Return each card's predicted fraud rate (panel 1)."""
    return build_client_report(served).select(
        "client_id", "trx_count", "avg_prediction"
    )


def max_amount_by_client(served: DataFrame) -> DataFrame:
    """Return each card's maximum amount (panel 2)."""
    return build_client_report(served).select("client_id", "max_amount")


def avg_amount_by_terminal(served: DataFrame) -> DataFrame:
    """Return each terminal's mean amount (panel 3)."""
    return served.groupBy("terminal_id").agg(
        count("*").alias("trx_count"), avg(finite("trx_amount")).alias("avg_amount")
    )


def night_count_by_client(served: DataFrame) -> DataFrame:
    """Return each card's number of night transactions (panel 4)."""
    return build_client_report(served).select("client_id", "night_count")


_PANEL_COLUMNS = (
    "trx_id",
    "client_id",
    "terminal_id",
    "trx_amount",
    "on_night",
    "prediction",
)

_PANELS = (
    (avg_prediction_by_client, "client_id", "avg_prediction"),
    (max_amount_by_client, "client_id", "max_amount"),
    (avg_amount_by_terminal, "terminal_id", "avg_amount"),
    (night_count_by_client, "client_id", "night_count"),
)


def apply_report_scope(
    served: DataFrame, condition: Column | str | None = None, limit: int | None = None
) -> DataFrame:
    """Filter by ``condition``, then keep the ``limit`` rows with the lowest ids. Both are optional."""
    filtered_df = served if condition is None else served.where(condition)
    return filtered_df if limit is None else filtered_df.orderBy("trx_id").limit(limit)


def build_dashboard(
    served: DataFrame,
    condition: Column | str | None = None,
    limits: Sequence[int | None] | None = None,
) -> DataFrame:
    """Union all four panels. ``limits`` holds each panel's input row limit, or None for no limit."""
    limits = limits or [None] * len(_PANELS)
    if None in limits:
        scoped_df = apply_report_scope(served, condition)
    else:
        scoped_df = checkpoint(
            apply_report_scope(served, condition, max(limits)).select(*_PANEL_COLUMNS)
        )
    panels = [
        build_panel(apply_report_scope(scoped_df, limit=limit)).select(
            lit(panel_number).alias("panel"),
            col(group_col).alias("group_id"),
            col(value_col).cast("double").alias("panel_value"),
        )
        for panel_number, ((build_panel, group_col, value_col), limit) in enumerate(
            zip(_PANELS, limits, strict=True), start=1
        )
    ]
    return union_feeds(*panels)


def compute_panel_metrics(served: DataFrame) -> DataFrame:
    """Compute all four panels' metrics in one pass, with one row per ``kind`` and ``group_id``."""
    is_client = col("kind") == "client"
    amount = finite("trx_amount")
    unpivoted_keys = stack(
        lit(2), lit("client"), "client_id", lit("terminal"), "terminal_id"
    )
    return (
        served.select("*", unpivoted_keys.alias("kind", "group_id"))
        .groupBy("kind", "group_id")
        .agg(
            count("*").alias("trx_count"),
            when(is_client, avg(finite("prediction"))).alias("avg_prediction"),
            when(is_client, F.max(amount)).alias("max_amount"),
            when(is_client, null_to_zero(F.sum("on_night"))).alias("night_count"),
            when(~is_client, avg(amount)).alias("avg_amount"),
        )
    )


def build_review_queue(served: DataFrame, top_n: int) -> DataFrame:
    """Return each day's ``top_n`` cards by flagged transaction count, then largest flagged amount."""
    flagged_df = (
        served.where(col("prediction") == 1)
        .withColumn("trx_date", utc_date(parse_time("trx_datetime")))
        .dropna(subset=["trx_date", "client_id"])
        .groupBy("trx_date", "client_id")
        .agg(
            count("*").alias("flagged_count"),
            F.max(finite("trx_amount")).alias("max_amount"),
        )
    )
    sort_order = [desc("flagged_count"), desc_nulls_last("max_amount"), "client_id"]
    queue_df = top_per_group(flagged_df, ["trx_date"], sort_order, top_n, "place")
    return queue_df.select(
        "trx_date", "place", "client_id", "flagged_count", "max_amount"
    )


def compute_loss_rollup(served: DataFrame) -> DataFrame:
    """Aggregate predicted fraud counts and amounts by month and daypart, with ``all`` for subtotals."""
    has_timestamp = parse_time("trx_datetime").isNotNull()
    month = when(has_timestamp, substring("trx_datetime", 1, 7)).otherwise("unknown")
    night_flag = col("on_night")
    daypart = (
        when(night_flag == 1, "night").when(night_flag == 0, "day").otherwise("unknown")
    )
    is_flagged = null_to_false(col("prediction") == 1)
    # The cube expands each row into four, so pre-aggregate to one row per cell and flagged card.
    preaggregated_df = served.groupBy(
        month.alias("trx_month"),
        daypart.alias("daypart"),
        when(is_flagged, col("client_id")).alias("flagged_client"),
    ).agg(
        count("*").alias("rows"),
        count_if(is_flagged).alias("flags"),
        finite_sum(when(is_flagged, col("trx_amount"))).alias("amount"),
    )
    cube_df = preaggregated_df.cube("trx_month", "daypart").agg(
        F.sum("rows").alias("trx_count"),
        F.sum("flags").alias("flagged_count"),
        count_distinct("flagged_client").alias("flagged_clients"),
        F.sum("amount").alias("flagged_amount"),
    )
    # The cube of an empty table has no rows, so add a row of zeros to guarantee a grand total.
    keys = ["trx_month", "daypart"]
    zero_metrics = [lit(0).alias(name) for name in cube_df.columns if name not in keys]
    grand_total_df = served.sparkSession.range(1, numPartitions=1).select(*zero_metrics)
    return sum_per_key(union_feeds(cube_df, grand_total_df).fillna("all", keys), keys)
