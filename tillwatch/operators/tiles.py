"""Salted many-to-many joins that bound the work per task regardless of key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillwatch.functions.numbers import floor_div
from tillwatch.operators.joins import lookup, repartition_by
from tillwatch.operators.ordering import SeriesSpec, with_running_totals
from tillwatch.session import get_shuffle_partitions

# Approximate number of rows from each side of the join in one tile.
TILE_ROWS = 1024


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: Column,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or semi join where both sides may be heavily skewed on the join keys.

    For each key, left rows are salted by ``lane`` and right rows by ``block``, then replicated so
    each (lane, block) pair is joined as a separate tile. A semi join returns a left row once per
    matching block. Blocks already assigned to the right side by ``with_range_block`` are preserved.
    """

    def explode_salts(count_column: str) -> Column:
        return explode(sequence(lit(0), col(count_column) - 1))

    tile_counts = _compute_tile_counts(left, right, keys)
    salted_left = lookup(left, tile_counts, keys, "inner").select(
        *left.columns,
        pmod(xxhash64(*left.columns), "_lanes").alias("lane"),
        explode_salts("_blocks").alias("block"),
    )
    salted_right = lookup(right, tile_counts, keys, "inner")
    if "block" not in right.columns:
        salted_right = salted_right.withColumn(
            "block", pmod(xxhash64(*right.columns), "_blocks")
        )
    salted_right = salted_right.withColumn("lane", explode_salts("_lanes")).drop(
        "_lanes", "_blocks"
    )

    key_aliases = {name: f"_right_{name}" for name in [*keys, "lane", "block"]}
    tile_conditions = [col(name) == col(alias) for name, alias in key_aliases.items()]
    # A sort-merge join keeps the partitioning from `repartition_by` and buffers one block at a time.
    joined = repartition_by(salted_left, *key_aliases).join(
        salted_right.withColumnsRenamed(key_aliases).hint("merge"),
        [*tile_conditions, condition],
        how,
    )
    return joined.drop(*key_aliases.values())


def with_range_block(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Add a ``block`` index that splits each key's rows into ascending ranges of ``order``.

    The ``order`` values must be unique within a key.
    """
    numbered = with_running_totals(
        df, SeriesSpec(keys, [order], [order]), {"rows": lit(1)}
    )
    block = floor_div(col("running_rows") - 1, TILE_ROWS)
    return numbered.select(*df.columns, block.alias("block"))


def tiled_cross_join(
    left: DataFrame, left_count: int, right: DataFrame, right_count: int
) -> DataFrame:
    """Cross join two DataFrames, for workloads that require the full Cartesian product.

    The join runs in tiles of bounded size, and neither side is broadcast or collected.
    """
    num_lanes = max(
        -(-left_count // TILE_ROWS), 4 * get_shuffle_partitions(left.sparkSession)
    )
    num_blocks = max(-(-right_count // TILE_ROWS), 1)

    def salt_and_replicate(
        df: DataFrame,
        salt_column: str,
        num_salts: int,
        replica_column: str,
        num_replicas: int,
    ) -> DataFrame:
        salted = df.withColumn(salt_column, pmod(F.hash(*df.columns), lit(num_salts)))
        return salted.withColumn(
            replica_column, explode(sequence(lit(0), lit(num_replicas - 1)))
        )

    tile_keys = ["lane", "block"]
    salted_left = repartition_by(
        salt_and_replicate(left, "lane", num_lanes, "block", num_blocks), *tile_keys
    )
    return salted_left.join(
        salt_and_replicate(right, "block", num_blocks, "lane", num_lanes).hint("merge"),
        tile_keys,
    ).drop(*tile_keys)


def _compute_tile_counts(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the number of ``_lanes`` and ``_blocks`` for each key present on both sides."""
    is_left = col("is_left")
    return (
        left.select(*keys, lit(True).alias("is_left"))
        .union(right.select(*keys, lit(False)))
        .groupBy(*keys)
        .agg(
            ceil(count_if(is_left) / TILE_ROWS).alias("_lanes"),
            ceil(count_if(~is_left) / TILE_ROWS).alias("_blocks"),
        )
        .where("_lanes > 0 AND _blocks > 0")
    )
