"""Backtests of rules, terminal risk and predictions against labels from fraud investigations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from tillwatch.functions.numbers import finite, finite_sum, null_to_false, null_to_zero
from tillwatch.functions.times import utc_date
from tillwatch.operators.joins import lookup
from tillwatch.operators.keys import sum_per_key
from tillwatch.operators.ordering import SeriesSpec, with_running_totals
from tillwatch.operators.rules import (
    RuleConfig,
    flag_amount_and_terminal,
    is_large_amount,
)
from tillwatch.operators.watchlists import entries, flag_watchlist, join_watchlist

# An investigation takes this many days to produce a label.
LABEL_DELAY_DAYS = 7


def is_labelled() -> Column:
    """Return whether the row has a final label, meaning ``is_fraud`` is 0 or 1."""
    return null_to_false(col("is_fraud").isin(0, 1))


def _is_fraud() -> Column:
    return null_to_false(col("is_fraud") == 1)


def _with_precision_recall(
    df: DataFrame, true_positives: Column, flagged_count: Column, fraud_count: Column
) -> DataFrame:
    return df.withColumns(
        {
            "precision_rate": try_divide(true_positives, flagged_count),
            "recall_rate": try_divide(true_positives, fraud_count),
        }
    )


def evaluate_flags(history: DataFrame, flags: Mapping[str, Column]) -> DataFrame:
    """Compute precision and recall of each named flag over the labelled rows, in a single pass."""
    rule_aggs = [
        struct(
            lit(name).alias("rule_name"),
            count_if(flag).alias("flagged"),
            count_if(flag & _is_fraud()).alias("caught"),
        )
        for name, flag in flags.items()
    ]
    rule_counts = (
        history.where(is_labelled())
        .agg(array(*rule_aggs).alias("rules"), count_if(_is_fraud()).alias("frauds"))
        .select(inline("rules"), "frauds")
    )
    return _with_precision_recall(
        rule_counts, col("caught"), col("flagged"), col("frauds")
    ).drop("frauds")


def backtest_rules(
    history: DataFrame,
    terminal_watchlist: DataFrame,
    client_watchlist: DataFrame,
    thresholds: Sequence[float],
    rules: RuleConfig = RuleConfig(),
) -> DataFrame:
    """Compute precision and recall per amount threshold, per watchlist and for all active rules."""
    flagged = flag_amount_and_terminal(history, terminal_watchlist, rules)
    flagged = flag_watchlist(
        flagged, client_watchlist, "client_id", rules.client_watch_days, "listed_client"
    )
    flags = {
        **{
            f"amount_{threshold:g}": is_large_amount(threshold)
            for threshold in thresholds
        },
        "terminal_listed": col("listed_terminal"),
        "client_listed": col("listed_client"),
        "any": col("large_amount") | col("listed_terminal") | col("listed_client"),
    }
    return evaluate_flags(flagged, flags)


def compute_threshold_curve(history: DataFrame) -> DataFrame:
    """Compute the amount rule's precision-recall curve, using each distinct amount as a threshold."""
    amount_counts = (
        history.where(is_labelled() & finite("trx_amount").isNotNull())
        .groupBy(col("trx_amount").alias("threshold"))
        .agg(count("*").alias("rows"), count_if(_is_fraud()).alias("frauds"))
    )
    threshold_series = SeriesSpec(keys=[], order=["threshold"], row_id=["threshold"])
    cumulative = with_running_totals(
        amount_counts, threshold_series, {"rows": col("rows"), "frauds": col("frauds")}
    )
    curve = cumulative.select(
        "threshold",
        (col("total_rows") - col("running_rows")).alias("flagged"),
        (col("total_frauds") - col("running_frauds")).alias("caught"),
        "total_frauds",
    )
    metrics = _with_precision_recall(
        curve, col("caught"), col("flagged"), col("total_frauds")
    )
    return metrics.drop("total_frauds")


def compute_daily_confusion_matrix(served: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the confusion matrix, precision and recall of served predictions per transaction day."""
    predictions = served.where(col("prediction").isin(0, 1)).select(
        "trx_id", "prediction"
    )
    labels = history.where(is_labelled()).select("trx_id", "trx_days", "is_fraud")
    predicted_fraud = col("prediction") == 1
    counts = (
        predictions.join(labels, "trx_id")
        .groupBy("trx_days")
        .agg(
            count_if(predicted_fraud & _is_fraud()).alias("tp"),
            count_if(predicted_fraud & ~_is_fraud()).alias("fp"),
            count_if(~predicted_fraud & _is_fraud()).alias("fn"),
            count_if(~predicted_fraud & ~_is_fraud()).alias("tn"),
        )
    )
    tp = col("tp")
    return _with_precision_recall(counts, tp, tp + col("fp"), tp + col("fn"))


def compute_lagged_fraud_rate(
    history: DataFrame, key_column: str, window_days: int, lag_days: int
) -> DataFrame:
    """Compute the fraud rate per key and active day over a window ending ``lag_days`` earlier."""
    # The window sees one row per day, so the date range bounds its partition size even for a hot key.
    lagged_window = (
        Window.partitionBy(key_column)
        .orderBy(col("trx_days").cast("bigint"))
        .rangeBetween(-(lag_days + window_days - 1), -lag_days)
    )
    return (
        history.dropna(subset=[key_column, "trx_days"])
        .groupBy(key_column, "trx_days")
        .agg(
            count_if(is_labelled()).alias("labels"),
            count_if(_is_fraud()).alias("frauds"),
        )
        .select(
            key_column,
            "trx_days",
            null_to_zero(F.sum("labels").over(lagged_window)).alias("known_count"),
            null_to_zero(F.sum("frauds").over(lagged_window)).alias("fraud_count"),
        )
        .withColumn("fraud_rate", try_divide("fraud_count", "known_count"))
    )


def find_common_points_of_purchase(
    history: DataFrame, lookahead_days: int
) -> DataFrame:
    """Find terminals whose customers were defrauded elsewhere within ``lookahead_days`` of a visit.

    This avoids a many-to-many join of visits and frauds. Per card and day, the minimum and maximum
    terminal IDs of subsequent frauds are enough to tell whether any occurred at another terminal.
    """
    visits = history.dropna(subset=["client_id", "terminal_id", "trx_days"]).select(
        "client_id",
        "terminal_id",
        col("trx_days").cast("bigint").alias("day"),
        "is_fraud",
    )
    preceding_days = explode(
        sequence(col("day") - lookahead_days, col("day") - 1, lit(1))
    )
    subsequent_frauds = (
        visits.where(_is_fraud())
        .groupBy("client_id", "day")
        .agg(
            F.min("terminal_id").alias("least"), F.max("terminal_id").alias("greatest")
        )
        .withColumn("day", preceding_days)
        .groupBy("client_id", "day")
        .agg(F.min("least").alias("least"), F.max("greatest").alias("greatest"))
    )
    terminal_id = col("terminal_id")
    defrauded_elsewhere = null_to_false(
        (col("least") != terminal_id) | (col("greatest") != terminal_id)
    )
    return (
        lookup(visits, subsequent_frauds, ["client_id", "day"])
        .groupBy("terminal_id", "client_id")
        .agg(F.max(defrauded_elsewhere).alias("victim"))
        .groupBy("terminal_id")
        .agg(count("*").alias("client_count"), count_if("victim").alias("victim_count"))
        .where(col("victim_count") > 0)
        .withColumn("victim_share", col("victim_count") / col("client_count"))
    )


def evaluate_watchlist_entries(
    history: DataFrame, watchlist: DataFrame, key_column: str, watch_days: int
) -> DataFrame:
    """Compute the labelled row count and fraud metrics over each watchlist entry's active period."""
    daily_totals = (
        history.where(is_labelled())
        .groupBy(key_column, "trx_days")
        .agg(
            count("*").alias("known_count"),
            count_if(_is_fraud()).alias("fraud_count"),
            finite_sum(when(_is_fraud(), col("trx_amount"))).alias("fraud_amount"),
        )
    )
    entry_keys = [key_column, "start_day"]
    entry_totals = sum_per_key(
        join_watchlist(daily_totals, watchlist, key_column, watch_days).drop(
            "trx_days"
        ),
        entry_keys,
    )
    all_entries = (
        entries(watchlist, key_column).join(entry_totals, entry_keys, "left").fillna(0)
    )
    return all_entries.withColumn(
        "fraud_rate", try_divide("fraud_count", "known_count")
    )


def compute_recall_by_scenario(served: DataFrame, history: DataFrame) -> DataFrame:
    """Compute recall and the counts of detected, missed and unscored frauds per fraud scenario."""
    predictions = served.select("trx_id", "prediction")
    frauds = history.where(_is_fraud()).join(predictions, "trx_id", "left")
    tp = count_if(col("prediction") == 1)
    fn = count_if(col("prediction") == 0)
    return frauds.groupBy("fraud_scenario").agg(
        tp.alias("caught"),
        fn.alias("missed"),
        (count("*") - tp - fn).alias("unjudged"),
        try_divide(tp, tp + fn).alias("recall_rate"),
        finite_sum(when(col("prediction") == 0, col("trx_amount"))).alias(
            "missed_amount"
        ),
    )


def compute_queue_precision(queue: DataFrame, history: DataFrame) -> DataFrame:
    """Compute daily review queue precision: the share of its labelled cards defrauded that day.

    A card counts if it has a labelled transaction on that date. Precision is null if no card does.
    """
    daily_labels = (
        history.where(is_labelled())
        .groupBy(utc_date("trx_datetime").alias("trx_date"), "client_id")
        .agg(F.max(_is_fraud()).alias("defrauded"))
    )
    return (
        queue.join(daily_labels, ["trx_date", "client_id"], "left")
        .groupBy("trx_date")
        .agg(
            count("*").alias("queued_clients"),
            count("defrauded").alias("judged_clients"),
            count_if("defrauded").alias("defrauded_clients"),
        )
        .withColumn("precision_rate", try_divide("defrauded_clients", "judged_clients"))
    )
