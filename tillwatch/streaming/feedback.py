"""Join streams of served predictions and investigation labels to track misclassifications.

Either side may arrive arbitrarily late. Labels are stored once in an upsert table, and each write
is buffered only until its label arrives. Each micro-batch is joined with both as a static
DataFrame, so adaptive query execution can handle skew from frequently rewritten transactions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tillwatch.operators.backtests import is_labelled
from tillwatch.operators.joins import lookup
from tillwatch.operators.layout import union_feeds
from tillwatch.schemas import to_ddl
from tillwatch.sources.merge_table import UpsertTable, WeightedTable
from tillwatch.sources.tables import TriggerConfig, read_parts
from tillwatch.streaming.runner import MicroBatch, run_stream
from tillwatch.workspace import stash

_WRITE_SCHEMA = {
    "trx_id": "bigint",
    "write_seq": "bigint",
    "client_id": "bigint",
    "prediction": "double",
}
_LABEL_SCHEMA = {"trx_id": "bigint", "is_fraud": "double", "fraud_scenario": "int"}
_MISCLASSIFICATION_SCHEMA = {
    "write_seq": "bigint",
    "trx_id": "bigint",
    "client_id": "bigint",
    "mistake": "string",
    "fraud_scenario": "int",
}


def track_misclassifications(
    writes_df: DataFrame,
    labels_df: DataFrame,
    base_dir: str,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain a table under ``base_dir`` of writes whose prediction differs from the label."""
    spark = writes_df.sparkSession
    schema = {**_LABEL_SCHEMA, "batch_no": "bigint"}
    labels_table = UpsertTable(
        spark, f"{base_dir}/labels", schema, "trx_id", "batch_no"
    )
    pending_table = WeightedTable(spark, f"{base_dir}/waiting", _WRITE_SCHEMA)
    has_label = col("is_fraud").isNotNull()

    def process_batch(batch: MicroBatch) -> None:
        new_labels_df = batch.rows.where(has_label).withColumn(
            "batch_no", lit(batch.number)
        )
        batch.merge(new_labels_df, labels_table)
        candidates_df = union_feeds(
            batch.rows.where(~has_label).select(*_WRITE_SCHEMA),
            pending_table.rows_for(new_labels_df),
        )
        joined_df = stash(
            lookup(candidates_df, labels_table.rows_for(batch.rows), ["trx_id"])
        )

        # Write misclassifications first: a retry can only find them while their writes are pending.
        error_type = when(col("prediction") == 1, "false_alarm").otherwise(
            "missed_fraud"
        )
        misclassified_df = joined_df.where("prediction <> is_fraud").withColumn(
            "mistake", error_type
        )
        batch.append(
            misclassified_df.select(*_MISCLASSIFICATION_SCHEMA), f"{base_dir}/mistakes"
        )
        weight_delta = when(has_label, -col("weight")).otherwise(1)
        batch.merge(
            joined_df.withColumn("weight", weight_delta).dropna(subset="weight"),
            pending_table,
        )

    predictions_df = writes_df.where(
        col("trx_id").isNotNull() & col("prediction").isin(0, 1)
    )
    events_df = union_feeds(
        predictions_df.select(*_WRITE_SCHEMA),
        labels_df.where(is_labelled()).select(*_LABEL_SCHEMA),
    )
    run_stream(events_df, f"{base_dir}/checkpoint", process_batch, trigger)
    return read_parts(spark, f"{base_dir}/mistakes", to_ddl(_MISCLASSIFICATION_SCHEMA))
