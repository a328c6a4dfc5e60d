"""Latest records, version history and reconciliation for the served table's write log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, max_by, struct, when

from tillwatch.functions.numbers import finite
from tillwatch.operators.layout import nullify_non_finite
from tillwatch.operators.ordering import SeriesSpec, with_previous, with_running_totals
from tillwatch.workspace import stash

_VERSIONED_COLUMNS = ["client_id", "terminal_id", "trx_amount", "prediction"]


def get_latest_records(write_log: DataFrame) -> DataFrame:
    """Return the latest write for each transaction. Writes without an id are ignored.

    Using one aggregate per column lets Spark prune unused columns and avoid a sort.
    """
    latest_values = [
        max_by(name, "write_seq").alias(name)
        for name in write_log.columns
        if name != "trx_id"
    ]
    return (
        write_log.where(col("trx_id").isNotNull()).groupBy("trx_id").agg(*latest_values)
    )


def build_version_history(write_log: DataFrame) -> DataFrame:
    """Collapse each transaction's consecutive identical writes into versions with ``write_seq`` ranges."""
    writes_df = nullify_non_finite(
        write_log.where(col("trx_id").isNotNull()).select(
            "trx_id", "write_seq", *_VERSIONED_COLUMNS
        )
    )
    series = SeriesSpec(keys=["trx_id"], order=["write_seq"], row_id=["write_seq"])
    tracked_values = struct(*_VERSIONED_COLUMNS)
    # Version numbering reads its input three times, so materialize the change flags once.
    change_flags_df = stash(
        with_previous(writes_df, series, {"before": tracked_values}).select(
            *writes_df.columns,
            (~tracked_values.eqNullSafe(col("before"))).alias("opens"),
        )
    )
    versioned_df = with_running_totals(
        change_flags_df, series, {"opens": col("opens").cast("int")}
    )

    # A write that opens a version also closes the previous one.
    write_version = col("running_opens").cast("int")
    affected_versions = when(
        col("opens") & (write_version > 1), array(write_version, write_version - 1)
    ).otherwise(array(write_version))
    in_version = col("version_no") == write_version
    return (
        versioned_df.withColumn("version_no", explode(affected_versions))
        .groupBy("trx_id", "version_no")
        .agg(
            *[
                F.max(when(in_version, col(name))).alias(name)
                for name in _VERSIONED_COLUMNS
            ],
            F.min("write_seq").alias("from_seq"),
            F.max(when(~in_version, col("write_seq"))).alias("to_seq"),
            count_if(in_version).alias("writes"),
        )
    )


def reconcile(served: DataFrame, history: DataFrame) -> DataFrame:
    """Return transactions that are missing from either side or differ in card, terminal or amount."""

    def select_compared_fields(df: DataFrame, alias: str) -> DataFrame:
        compared_fields = struct(
            "client_id", "terminal_id", finite("trx_amount").alias("trx_amount")
        )
        return df.select("trx_id", compared_fields.alias(alias))

    mismatch_type = (
        when(col("served").isNull(), "not_served")
        .when(col("history").isNull(), "not_in_history")
        .otherwise("differs")
    )
    return (
        select_compared_fields(history, "history")
        .join(select_compared_fields(served, "served"), "trx_id", "full")
        .where(~col("history").eqNullSafe(col("served")))
        .select(
            "trx_id",
            mismatch_type.alias("finding"),
            col("history.trx_amount").alias("history_amount"),
            col("served.trx_amount").alias("served_amount"),
        )
    )
