"""Deterministic, exact-size sampling that is independent of partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, get, lit, try_mod

from tillwatch.functions.hashing import digest, uniform_hash
from tillwatch.functions.numbers import floor_div
from tillwatch.operators.keys import top_per_group
from tillwatch.operators.ordering import SeriesSpec, with_running_totals
from tillwatch.operators.tiles import tiled_cross_join
from tillwatch.workspace import stash

# Oversampling factor: each day's initial prefilter keeps about this many keys per requested key.
_SIFT_MARGIN = 32


def sample_keys_per_day(
    keys: DataFrame, key: str, days: DataFrame, count: int, tag: str
) -> DataFrame:
    """Sample ``count`` of the unique ``keys`` for each ``start_day``, numbered by ``draw_no``.

    ``days`` must have a single column of distinct days.
    Every key is hashed once per day, but only digests below a threshold are ranked. The threshold
    is raised until every day has enough keys, so the sample is always exact.
    """
    if count < 0:
        raise ValueError(f"count must not be negative, got {count}")
    num_keys, num_days = keys.count(), days.count()
    expected_count = min(count, num_keys) * num_days
    candidates_df = tiled_cross_join(
        keys.select(key), num_keys, days.toDF("start_day"), num_days
    )
    candidates_df = candidates_df.withColumn("_digest", digest(tag, "start_day", key))
    fraction = _SIFT_MARGIN * count / max(num_keys, 1)
    while True:
        prefilter = (
            col("_digest") < f"{int(fraction * 16**16):016x}"
            if fraction < 1
            else lit(True)
        )
        ranked_df = top_per_group(
            candidates_df.where(prefilter),
            ["start_day"],
            ["_digest", key],
            count,
            "draw_no",
        )
        sampled_df = stash(ranked_df.select("start_day", "draw_no", key))
        if fraction >= 1 or sampled_df.count() == expected_count:
            return sampled_df
        fraction *= 16


def sample_exact_fraction(
    df: DataFrame, group_col: str, key: str, denominator: int = 3, tag: str = "pick"
) -> DataFrame:
    """Sample exactly ``floor(n / denominator)`` of each group's ``n`` rows and add ``group_size``.

    ``key`` must be unique within a group.
    """
    if denominator < 1:
        raise ValueError(f"denominator must be at least 1, got {denominator}")
    hash_ordered_series = SeriesSpec(
        keys=[group_col], order=[digest(tag, group_col, key), key], row_id=[key]
    )
    return (
        with_running_totals(df, hash_ordered_series, {"rows": lit(1)}, spread=True)
        .where(col("running_rows") <= floor_div("total_rows", denominator))
        .select(*df.columns, col("total_rows").alias("group_size"))
    )


def candidate_position(key: str, num_candidates: Column) -> Column:
    """Hash ``key`` to a 0-based index below ``num_candidates``."""
    return try_mod(uniform_hash("near", lit(0), key), num_candidates)


def pick_candidate(
    df: DataFrame,
    candidates_col: str,
    key: str,
    output_col: str,
    offset_col: str | None = None,
    total_col: str | None = None,
) -> DataFrame:
    """Add ``output_col``, sampled uniformly from the array ``candidates_col``; drop rows where it is null.

    A long array may be chunked across rows, each with the full length in ``total_col`` and the
    chunk's offset in ``offset_col``. Only the row whose chunk contains the sampled element is kept.
    """
    position = candidate_position(
        key, col(total_col) if total_col else array_size(candidates_col)
    )
    local_index = position - col(offset_col) if offset_col else position
    sampled_df = df.withColumn(output_col, get(candidates_col, local_index.cast("int")))
    return sampled_df.where(col(output_col).isNotNull())
