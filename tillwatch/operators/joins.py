"""Equi-joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from tillwatch.session import get_shuffle_partitions
from tillwatch.workspace import stash

# Maximum row count for a broadcast hint: tens of megabytes for a narrow dimension table.
BROADCAST_ROWS = 500_000

_STREAM_SALT_BUCKETS = 16


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join a potentially skewed fact table to a dimension with few rows per key.

    Spark broadcasts the dimension if it is small enough. Otherwise adaptive query execution (AQE)
    splits skewed partitions, but only if no other operator reuses the join's shuffles. Null-safe
    equality ensures that no upstream or downstream aggregation shares the join's partitioning.
    Consecutive lookups on the same keys do share it, and should be combined into one.
    """
    if not nulls_match:
        dimension = dimension.where(
            " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
        )
    key_aliases = {key: f"_dimension_{key}" for key in keys}
    keys_match = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    condition = keys_match if where is None else keys_match & where
    return facts.join(dimension.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def mitigate_duplicate_skew(
    facts: DataFrame, dimension: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Prepare both sides of a join whose duplicate fact rows will be dropped afterwards.

    Identical rows compress so well that AQE does not detect their partition as skewed. Broadcast
    the dimension if its row count is small enough; otherwise deduplicate the facts before the join.
    """
    if dimension.count() <= BROADCAST_ROWS:
        return facts, broadcast(dimension)
    return facts.distinct(), dimension


def stream_lookup(
    stream: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a stream to a static dimension, materialised once rather than per micro-batch.

    Use a broadcast join if the dimension's row count is small enough, and a salted join otherwise.
    """
    static_dimension = stash(dimension)
    if static_dimension.count() <= BROADCAST_ROWS:
        return stream.join(broadcast(static_dimension), list(keys), "left")
    salt = spark_partition_id()
    return salted_join(
        stream, static_dimension.hint("merge"), keys, salt, _STREAM_SALT_BUCKETS, "left"
    )


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    salt: Column,
    lanes: int,
    how: str = "inner",
) -> DataFrame:
    """Join on salted keys, replicating the dimension to every salt bucket.

    ``lanes`` is the number of buckets, and ``salt`` assigns each fact row to one. Intended for
    stateful streams, where AQE cannot split skewed partitions.
    """
    if lanes < 1:
        raise ValueError(f"lanes must be at least 1, got {lanes}")
    salted_facts = facts.withColumn("_lane", pmod(salt, lit(lanes)).cast("int"))
    replicated_dimension = dimension.withColumn(
        "_lane", explode(sequence(lit(0), lit(lanes - 1)))
    )
    return salted_facts.join(replicated_dimension, [*keys, "_lane"], how).drop("_lane")


def repartition_by(df: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition rows across all shuffle partitions ahead of compute-heavy work.

    AQE sizes tasks by input bytes and would otherwise coalesce such work into too few tasks.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *columns)
