"""Per-card dashboard metrics, maintained incrementally as transactions are upserted.

Counts and sums are corrected by retracting the replaced row. A maximum cannot be corrected that
way, so it is recomputed for the affected cards from a table of amount counts organised by card.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, try_divide, when

from tillwatch.functions.numbers import null_to_false, null_to_zero
from tillwatch.operators.joins import lookup
from tillwatch.operators.keys import latest_per_key
from tillwatch.operators.layout import union_feeds, nullify_non_finite
from tillwatch.sources.merge_table import UpsertTable, WeightedTable
from tillwatch.sources.tables import TriggerConfig
from tillwatch.streaming.runner import MicroBatch, run_stream
from tillwatch.workspace import stash

_WRITE_SCHEMA = {
    "trx_id": "bigint",
    "write_seq": "bigint",
    "client_id": "bigint",
    "trx_amount": "double",
    "on_night": "int",
    "prediction": "double",
}
_AMOUNT_SCHEMA = {"client_id": "bigint", "trx_amount": "double"}
_SUMS_SCHEMA = {
    "trx_count": "bigint",
    "night_count": "bigint",
    "predictions": "bigint",
    "prediction_sum": "double",
}
_METRICS_SCHEMA = {
    "client_id": "bigint",
    **_SUMS_SCHEMA,
    "max_amount": "double",
    "batch_no": "bigint",
}


def maintain_client_metrics(
    writes: DataFrame, base_dir: str, pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Update the metrics table under ``base_dir`` from a stream of served writes and return it."""
    spark = writes.sparkSession
    served_table = UpsertTable(
        spark, f"{base_dir}/served", _WRITE_SCHEMA, "trx_id", "write_seq"
    )
    metrics_table = UpsertTable(
        spark, f"{base_dir}/report", _METRICS_SCHEMA, "client_id", "batch_no"
    )
    amounts_table = WeightedTable(spark, f"{base_dir}/amounts", _AMOUNT_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        previous_df = served_table.rows_for(batch.rows)
        latest_df = latest_per_key(
            union_feeds(previous_df, batch.rows), ["trx_id"], "write_seq"
        )
        deltas = stash(
            union_feeds(
                _signed_contributions(latest_df, 1),
                _signed_contributions(previous_df, -1),
            )
        )
        # Upsert the served table last: computing the deltas requires its previous rows.
        amount_deltas = deltas.dropna(subset="trx_amount").withColumnRenamed(
            "trx_count", "weight"
        )
        batch.merge(amount_deltas, amounts_table)
        metrics_df = _recompute_stale_maxima(
            stash(_apply_metric_deltas(metrics_table, deltas)), amounts_table
        )
        batch.merge(metrics_df.withColumn("batch_no", lit(batch.number)), metrics_table)
        batch.merge(batch.rows, served_table)

    valid_writes = nullify_non_finite(
        writes.where(col("trx_id").isNotNull()).select(*_WRITE_SCHEMA)
    )
    run_stream(valid_writes, f"{base_dir}/checkpoint", process_batch, pace)
    return (
        metrics_table.read()
        .where(col("trx_count") > 0)
        .withColumn("avg_prediction", try_divide("prediction_sum", "predictions"))
        .select("client_id", "trx_count", "avg_prediction", "max_amount", "night_count")
    )


def _signed_contributions(df: DataFrame, sign: int) -> DataFrame:
    contributions = {
        "trx_count": lit(1),
        "night_count": null_to_zero("on_night"),
        "predictions": col("prediction").isNotNull(),
        "prediction_sum": null_to_zero("prediction"),
    }
    signed_cols = [
        (expr.cast(_SUMS_SCHEMA[name]) * sign).alias(name)
        for name, expr in contributions.items()
    ]
    return df.select("client_id", *signed_cols, "trx_amount")


def _apply_metric_deltas(metrics_table: UpsertTable, deltas: DataFrame) -> DataFrame:
    """Return updated metrics for the affected cards, flagging stale maxima as ``lost_maximum``."""
    stored_max = F.max("max_amount")
    added_max, retracted_max = (
        F.max(when(col("trx_count") == sign, col("trx_amount"))) for sign in (1, -1)
    )
    return (
        union_feeds(deltas, metrics_table.rows_for(deltas))
        .groupBy("client_id")
        .agg(
            *[F.sum(name).alias(name) for name in _SUMS_SCHEMA],
            greatest(stored_max, added_max).alias("max_amount"),
            (
                null_to_false(retracted_max >= stored_max)
                & ~null_to_false(added_max >= stored_max)
            ).alias("lost_maximum"),
        )
    )


def _recompute_stale_maxima(
    metrics_df: DataFrame, amounts_table: WeightedTable
) -> DataFrame:
    stale_df = metrics_df.where("lost_maximum").drop("max_amount")
    if stale_df.isEmpty():
        return metrics_df
    amounts_df = amounts_table.rows_for(stale_df)
    maxima_df = amounts_df.groupBy("client_id").agg(
        F.max("trx_amount").alias("max_amount")
    )
    recomputed_df = lookup(stale_df, maxima_df, ["client_id"], nulls_match=True)
    return metrics_df.where(~col("lost_maximum")).unionByName(recomputed_df)
