"""Update cardholder spending profiles from observed transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_samp, when

from tillwatch.functions.numbers import all_of, finite, null_to_false
from tillwatch.operators.keys import deduplicate_transactions

PROFILE_COLUMNS = ("average_amount", "amount_std_dev", "avg_transactions_per_day")

# Relative tolerance for floating-point differences caused by summation order.
_FLOAT_TOLERANCE = 1e-9


def compute_observed_profiles(transactions: DataFrame) -> DataFrame:
    """Compute each card's mean amount, standard deviation and transactions per day.

    Refunds and undated rows are excluded.
    """
    valid_df = transactions.where(finite("trx_amount") >= 0).dropna(
        subset=["client_id", "trx_days"]
    )
    first_day, last_day = valid_df.agg(F.min("trx_days"), F.max("trx_days")).first()
    num_days = 1 if first_day is None else last_day - first_day + 1
    return (
        deduplicate_transactions(valid_df, "client_id", "trx_amount")
        .groupBy("client_id")
        .agg(
            avg("trx_amount").alias("average_amount"),
            stddev_samp("trx_amount").alias("amount_std_dev"),
            (count("*") / num_days).alias("avg_transactions_per_day"),
        )
    )


def get_profile_upserts(stored_df: DataFrame, observed_df: DataFrame) -> DataFrame:
    """Return the rows to upsert into ``stored_df``, with ``outcome`` set to ``updated`` or ``inserted``.

    Profiles that are already up to date from an earlier merge are skipped.
    """

    def is_unchanged(name: str) -> Column:
        new, old = col(name), col(f"stored_{name}")
        return new.eqNullSafe(old) | (
            F.abs(new - old) <= _FLOAT_TOLERANCE * (1 + F.abs(old))
        )

    previous_df = stored_df.withColumnsRenamed(
        {name: f"stored_{name}" for name in PROFILE_COLUMNS}
    )
    already_merged = null_to_false(col("outcome") != "kept")
    up_to_date = all_of(
        [
            already_merged,
            *[null_to_false(is_unchanged(name)) for name in PROFILE_COLUMNS],
        ]
    )
    outcome = when(col("outcome").isNull(), "inserted").otherwise("updated")
    return (
        observed_df.join(previous_df, "client_id", "left")
        .where(~up_to_date)
        .withColumn("outcome", outcome)
        .select(*stored_df.columns)
    )
