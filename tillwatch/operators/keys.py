"""Per-key deduplication and aggregation. Map-side reduction keeps hot keys cheap to shuffle."""

from collections.abc import Sequence
from heapq import nlargest
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from tillwatch.functions.numbers import ColumnOrName, floor_div

# Range filters group values into about this many buckets, then split at the widest gaps.
_KEY_BUCKETS = 4096
_MAX_RANGES = 32


def deduplicate_transactions(
    transactions: DataFrame, *columns: ColumnOrName
) -> DataFrame:
    """Return distinct rows of ``trx_id`` and ``columns``. Assumes rows with the same id match."""
    return transactions.select("trx_id", *columns).distinct()


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Return the row with the highest ``version`` for each key."""
    return top_per_group(df, keys, [desc(version)], 1, "_place").drop("_place")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered from 1 in ``rank_column``.

    Spark applies the per-group limit within each input partition before the shuffle.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_column, row_number().over(window)).where(
        col(rank_column) <= limit
    )


def sum_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum all non-key columns per key."""
    value_columns = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in value_columns])


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a predicate that covers every value of an integer column with a few ranges.

    When pushed down to the scan of a sorted table, it skips files and pages outside those ranges.
    """
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    if min_value is None:
        return col(column).isNull()
    bucket = floor_div(column, (max_value - min_value) // _KEY_BUCKETS + 1)
    bucket_stats = df.groupBy(bucket).agg(F.min(column), F.max(column)).collect()
    ranges = sorted((low, high) for _, low, high in bucket_stats if low is not None)
    gaps = [(left[1], right[0]) for left, right in pairwise(ranges)]
    widest_gaps = sorted(
        nlargest(_MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [min_value, *chain.from_iterable(widest_gaps), max_value]
    predicates = [
        f"`{column}` BETWEEN {a} AND {b}"
        for a, b in zip(bounds[::2], bounds[1::2], strict=True)
    ]
    if len(ranges) < len(bucket_stats):
        predicates.append(f"`{column}` IS NULL")
    return expr(" OR ".join(predicates))
