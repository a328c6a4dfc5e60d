"""Skew-resistant window calculations and row numbering.

A window partitioned by card or terminal sorts all rows of a hot key in a single task. Here a
fixed-size sample of the rows supplies range *boundaries*: sort key values that split a group into
*buckets*. A group gets boundaries in proportion to its size, so most get none. Windows run per
bucket, and values cross boundaries through a few replicated rows and a small table of bucket
totals. The sample only affects partitioning; results are exact.

Bucket ``2n`` lies between the group's boundaries ``n - 1`` and ``n``. Bucket ``2n + 1`` holds the
rows equal to boundary ``n``. Boundaries are stored in ``_cuts`` and bucket ids in ``_piece``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftright,
    sort_array,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from tillwatch.functions.numbers import ColumnOrName, as_column, integer_array
from tillwatch.operators.joins import lookup, repartition_by
from tillwatch.session import get_shuffle_partitions
from tillwatch.workspace import checkpoint

# The boundary count scales with the cluster, not the data. It bounds both broadcasts in this module.
_BOUNDARIES_PER_PARTITION = 8
_MAX_BOUNDARIES = 2**16

# `monotonically_increasing_id` stores the row index within a partition in this many low bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class SeriesSpec:
    """Rows grouped by ``keys`` (one global group if empty) and sorted by ascending ``order``.

    ``row_id`` names the columns that uniquely identify a row within its group.
    """

    keys: Sequence[str]
    order: Sequence[ColumnOrName]
    row_id: Sequence[str]

    @property
    def sort_columns(self) -> dict[str, Column]:
        """The sort expressions, keyed by temporary column name."""
        return {
            f"_order{index}": as_column(value) for index, value in enumerate(self.order)
        }


def with_previous(
    df: DataFrame, series: SeriesSpec, values: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Add ``values`` from the previous row in the group. The sort order must have no ties."""
    bucket = col("_piece0")
    # A boundary row ends the preceding bucket, and its replica starts the following bucket.
    target_buckets = when(bucket % 2 == 1, array(bucket - 1, bucket + 1)).otherwise(
        array(bucket)
    )
    bucket_window = Window.partitionBy(*series.keys, "_piece").orderBy(
        *series.sort_columns
    )
    return (
        _with_range_buckets(df, series, lags=[0])
        .withColumns(series.sort_columns)
        .select("*", posexplode(target_buckets).alias("_copy", "_piece"))
        .withColumns(
            {name: F.lag(value).over(bucket_window) for name, value in values.items()}
        )
        .where(col("_copy") == 0)
        .select(*df.columns, *values)
    )


def with_running_totals(
    df: DataFrame,
    series: SeriesSpec,
    measures: Mapping[str, Column],
    spread: bool = False,
) -> DataFrame:
    """Add the cumulative ``running_<measure>``, including ties, and the group's ``total_<measure>``.

    ``spread`` keeps one task per shuffle partition, for work that is expensive for its input size.
    """
    return _compute_cumulative_sums(
        df, series, measures, lags=[0], spread=spread
    ).select(
        *df.columns,
        *[col(f"_until0_{name}").alias(f"running_{name}") for name in measures],
        *[col(f"_total_{name}").alias(f"total_{name}") for name in measures],
    )


def with_trailing_totals(
    df: DataFrame,
    series: SeriesSpec,
    measures: Mapping[str, Column],
    spans: Mapping[str, int],
    spread: bool = False,
) -> DataFrame:
    """Add ``<measure>_<span>``: the rolling sum over the rows in ``(t - span, t]``.

    The series is ordered by one integer ``t``. Each sum is a difference of two running totals, so
    unlike with a sliding window frame, the cost does not depend on the number of rows in a span.
    ``spread`` keeps one task per shuffle partition, for work that is expensive for its input size.
    """
    return _compute_cumulative_sums(
        df, series, measures, lags=[0, *spans.values()], spread=spread
    ).select(
        *df.columns,
        *[
            expr(f"_until0_{name} - _until{index}_{name} AS {name}_{span}")
            for name in measures
            for index, span in enumerate(spans, start=1)
        ],
    )


def row_in_partition(increasing_id: Column) -> Column:
    """Extract the row index within a partition from a ``monotonically_increasing_id``."""
    return increasing_id.bitwiseAND(2**_ROW_BITS - 1)


def with_row_index(sorted_df: DataFrame, output_col: str) -> DataFrame:
    """Add a consecutive 0-based row index to a sorted DataFrame, preserving its order.

    Each partition numbers its own rows, offset by the sizes of the preceding partitions. The
    checkpoint pins the partition bounds, which Spark would otherwise resample on each evaluation.
    """
    indexed_df = checkpoint(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    offset = get(integer_array(offsets, "bigint"), partition_id)
    return indexed_df.withColumn(output_col, offset + row_in_partition(col(output_col)))


def sort_chronologically(df: DataFrame, tiebreaker: str = "trx_id") -> DataFrame:
    """Sort by event time, nulls last. ``tiebreaker`` makes the order deterministic."""
    return df.orderBy(*_time_order(tiebreaker))


def _time_order(tiebreaker: str) -> list[ColumnOrName]:
    return [asc_nulls_last("trx_datetime"), tiebreaker]


def assign_chronological_ids(
    df: DataFrame,
    output_col: str,
    tiebreaker: str = "trx_id",
    timeline: DataFrame | None = None,
) -> DataFrame:
    """Sort by event time and add consecutive 0-based ids in ``output_col``.

    ``tiebreaker`` is a unique integer column. Range boundaries and sizes are computed from it and
    the event time alone, so full rows are shuffled once and never materialized. ``timeline`` may
    supply those two columns for the same rows, if it is cheaper to compute than ``df``.
    """
    timeline = df if timeline is None else timeline
    sort_key = array(coalesce(unix_micros("trx_datetime"), lit(2**63 - 1)), tiebreaker)
    sort_keys_df = checkpoint(timeline.select(sort_key.alias("place")))
    num_partitions = min(
        get_shuffle_partitions(df.sparkSession),
        _MAX_BOUNDARIES // _BOUNDARIES_PER_PARTITION,
    )
    sample = (
        sort_keys_df.orderBy(xxhash64("place"))
        .limit(num_partitions * _BOUNDARIES_PER_PARTITION)
        .collect()
    )
    boundaries = sorted(row.place for row in sample)[
        _BOUNDARIES_PER_PARTITION::_BOUNDARIES_PER_PARTITION
    ]

    sizes = dict(
        _with_range_index(sort_keys_df, col("place"), boundaries)
        .groupBy("_range")
        .count()
        .collect()
    )
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(len(boundaries))), initial=0
    )
    offset = get(integer_array(offsets, "bigint"), "_range")
    return (
        _with_range_index(df, sort_key, boundaries)
        .repartitionById(len(boundaries) + 1, "_range")
        .sortWithinPartitions(*_time_order(tiebreaker))
        .withColumn(
            output_col, offset + row_in_partition(monotonically_increasing_id())
        )
        .drop("_range")
    )


def _with_range_index(
    df: DataFrame, sort_key: Column, boundaries: Sequence[Sequence[int]]
) -> DataFrame:
    """Add ``_range``: the number of sorted ``boundaries`` below ``sort_key``, by binary search."""
    boundary_array = integer_array(boundaries, "array<bigint>")
    range_index = col("_range")
    df = df.withColumn("_range", lit(0))
    for step in (2**bit for bit in reversed(range(len(boundaries).bit_length()))):
        exceeds_boundary = get(boundary_array, range_index + step - 1) < sort_key
        df = df.withColumn(
            "_range", range_index + when(exceeds_boundary, step).otherwise(0)
        )
    return df


def _with_range_boundaries(
    df: DataFrame, series: SeriesSpec, sample_size: int
) -> DataFrame:
    """Add ``_cuts``: the group's sorted boundaries, or null if none of its rows was sampled."""
    sample_df = (
        df.withColumn("_ticket", xxhash64(*series.keys, *series.row_id))
        .groupBy(pmod("_ticket", lit(sample_size)))
        .agg(*[min_by(name, "_ticket").alias(name) for name in df.columns])
        .withColumns(series.sort_columns)
    )
    boundaries_df = sample_df.groupBy(*series.keys).agg(
        sort_array(collect_set(struct(*series.sort_columns))).alias("_cuts")
    )
    if not series.keys:
        return df.withColumn("_cuts", boundaries_df.scalar())
    return lookup(df, broadcast(boundaries_df), series.keys, nulls_match=True)


def _with_range_buckets(
    df: DataFrame, series: SeriesSpec, lags: Sequence[int]
) -> DataFrame:
    """Add ``_piece<i>``: the bucket containing the row's sort key plus ``lags[i]``."""
    sample_size = (
        min(
            _BOUNDARIES_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
            _MAX_BOUNDARIES,
        )
        - 1
    )
    sort_key = f"struct({', '.join(series.sort_columns)})"
    search_keys = {
        f"_piece{index}": f"struct(_order0 + {lag} AS _order0)" if lag else sort_key
        for index, lag in enumerate(lags)
    }
    # Sort keys may be expensive to compute, and a group without boundaries is always one bucket.
    is_split = col("_cuts").isNotNull()
    sort_columns = {
        name: when(is_split, value) for name, value in series.sort_columns.items()
    }
    search_df = _with_range_boundaries(df, series, sample_size).withColumns(
        {**sort_columns, **dict.fromkeys(search_keys, lit(0))}
    )
    # Binary search for the number of boundaries below each key, one bit at a time.
    for step in (2**bit for bit in reversed(range(sample_size.bit_length()))):
        search_df = search_df.withColumns(
            {
                name: expr(
                    f"{name} + if(get(_cuts, {name} + {step - 1}) < {key}, {step}, 0)"
                )
                for name, key in search_keys.items()
            }
        )
    bucket_columns = {
        name: expr(f"2 * {name} + if(get(_cuts, {name}) = {key}, 1, 0)")
        for name, key in search_keys.items()
    }
    return search_df.withColumns({**bucket_columns, "_divided": is_split}).drop(
        "_cuts", *sort_columns
    )


def _compute_cumulative_sums(
    df: DataFrame,
    series: SeriesSpec,
    measures: Mapping[str, Column],
    lags: Sequence[int],
    spread: bool,
) -> DataFrame:
    """Add ``_total_<measure>`` and ``_until<i>_<measure>``, the sum up to ``lags[i]`` before the row.

    For each lag, a row first contributes to the bucket containing its sort key plus the lag, so it
    is replicated there. Later buckets include it through the table of bucket totals. Each measure
    and lag needs its own contribution column, so these are computed only after the shuffle and sort.
    """
    buckets = array(*[f"_piece{index}" for index in range(len(lags))])
    target_buckets = when(col("_divided"), array_distinct(buckets)).otherwise(
        array(lit(0))
    )
    contributions = {
        f"{index}_{name}": (index, name)
        for index in range(len(lags))
        for name in measures
    }
    value_columns = {f"_value_{name}": value for name, value in measures.items()}

    def with_contributions(bucketed_df: DataFrame) -> DataFrame:
        return bucketed_df.withColumns(value_columns).selectExpr(
            "*",
            "_piece % 2 = 1 AS _on_cut",
            *[
                f"if(_piece = _piece{index}, coalesce(_value_{name}, 0), 0) AS _share{suffix}"
                for suffix, (index, name) in contributions.items()
            ],
        )

    replicated_df = _with_range_buckets(df, series, lags).withColumn(
        "_piece", explode(target_buckets)
    )
    sorted_df = with_contributions(_sort_into_buckets(replicated_df, series, spread))
    lag_by_suffix = {
        suffix: lags[index] for suffix, (index, _) in contributions.items()
    }
    local_sums_df = _sum_within_buckets(sorted_df, series, lag_by_suffix).where(
        "_piece = _piece0"
    )
    prefix_sums_df = broadcast(
        _sum_across_buckets(
            with_contributions(replicated_df), series, list(contributions)
        )
    )
    return lookup(
        local_sums_df, prefix_sums_df, [*series.keys, "_piece"], nulls_match=True
    ).selectExpr(
        "*",
        *[
            f"coalesce(_carried{s}, 0) + if(_on_cut, 0, coalesce(_local{s}, 0)) AS _until{s}"
            for s in contributions
        ],
        *[
            f"coalesce(_group0_{name}, _whole0_{name}) AS _total_{name}"
            for name in measures
        ],
    )


def _sort_into_buckets(df: DataFrame, series: SeriesSpec, spread: bool) -> DataFrame:
    """Repartition and sort the rows for ``_sum_within_buckets``, adding the salt ``_scatter``."""
    # Rows on a boundary all tie and need only the prefix sums, so they can be salted across tasks.
    on_boundary = col("_piece") % 2 == 1
    salted_df = df.withColumn("_scatter", when(on_boundary, F.hash(*series.row_id)))
    partition_keys = [*series.keys, "_piece", "_scatter"]
    partitioned_df = (
        repartition_by(salted_df, *partition_keys)
        if spread
        else salted_df.repartition(*partition_keys)
    )
    # Add sort keys after the shuffle: a computed key, such as a digest, can be far wider than its inputs.
    return partitioned_df.withColumns(series.sort_columns).sortWithinPartitions(
        *partition_keys, *series.sort_columns
    )


def _sum_within_buckets(
    df: DataFrame, series: SeriesSpec, lag_by_suffix: Mapping[str, int]
) -> DataFrame:
    """Add each contribution's lagged running sum (``_local``) and, at lag 0, bucket total (``_whole``)."""
    bucket_window = Window.partitionBy(*series.keys, "_piece", "_scatter").orderBy(
        *series.sort_columns
    )
    total_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lag_windows = {
        lag: bucket_window.rangeBetween(Window.unboundedPreceding, -lag)
        for lag in lag_by_suffix.values()
    }
    sum_columns = []
    for suffix, lag in lag_by_suffix.items():
        sum_expr = F.sum(f"_share{suffix}")
        sum_columns.append(sum_expr.over(lag_windows[lag]).alias(f"_local{suffix}"))
        if lag == 0:
            sum_columns.append(sum_expr.over(total_window).alias(f"_whole{suffix}"))
    return df.select("*", *sum_columns)


def _sum_across_buckets(
    df: DataFrame, series: SeriesSpec, suffixes: Sequence[str]
) -> DataFrame:
    """Compute prefix sums (``_carried``) and group totals (``_group``) per bucket of a split group.

    A prefix sum covers the preceding buckets and, for a boundary bucket, its own rows too. The
    result has at most three rows per boundary.
    """
    group_keys = ["_divided", *series.keys]
    partition_clause = f"PARTITION BY {', '.join(group_keys)}"
    running_window = f"OVER ({partition_clause} ORDER BY _piece)"
    return (
        df.where("_divided")
        .groupBy(*group_keys, "_piece", "_on_cut")
        .agg(*[expr(f"sum(_share{s}) AS _sum{s}") for s in suffixes])
        .selectExpr(
            *series.keys,
            "_piece",
            *[
                f"sum(_sum{s}) {running_window} - if(_on_cut, 0, _sum{s}) AS _carried{s}"
                for s in suffixes
            ],
            *[f"sum(_sum{s}) OVER ({partition_clause}) AS _group{s}" for s in suffixes],
        )
    )
