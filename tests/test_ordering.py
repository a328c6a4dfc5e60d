"""Compare skew-aware windows with brute force, using groups and ties large enough to be split."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from tests.support import assert_rows_equal, create_df, rows
from tests.tables import at
from tillwatch.operators.ordering import (
    SeriesSpec,
    assign_chronological_ids,
    sort_chronologically,
    with_row_index,
    with_previous,
    with_running_totals,
    with_trailing_totals,
)
from tillwatch.session import temporary_settings

BY_TIME = SeriesSpec(keys=["key"], order=["time"], row_id=["id"])
BY_TIME_AND_ID = SeriesSpec(keys=["key"], order=["time", "id"], row_id=["id"])


@pytest.fixture(scope="module")
def events():
    rng = random.Random(1)
    return [
        (
            event_id,
            rng.choice([0, 0, None, rng.randrange(1, 60)]),
            rng.choice([500, rng.randrange(-1000, 1000), rng.randrange(490, 510)]),
            rng.choice([None, rng.randrange(-5, 50)]),
        )
        for event_id in range(1500)
    ]


@pytest.fixture
def df(spark, events):
    return create_df(
        spark, "id bigint, key bigint, time bigint, value bigint", events
    ).repartition(3)


def total(events, predicate):
    return sum(value or 0 for _, key, time, value in events if predicate(key, time))


def test_previous_row_is_found_across_partition_boundaries(df, events):
    expected, last_id_by_key = [], {}
    for event_id, key, _, _ in sorted(events, key=lambda event: (event[2], event[0])):
        expected.append((event_id, last_id_by_key.get(key)))
        last_id_by_key[key] = event_id
    lagged_df = with_previous(df, BY_TIME_AND_ID, {"before": "id"})
    assert_rows_equal(lagged_df.select("id", "before"), expected)


def test_running_totals_include_ties(df, events):
    expected = [
        (
            event_id,
            total(events, lambda k, t: k == key and t <= time),
            total(events, lambda k, t: k == key),
        )
        for event_id, key, time, _ in events
    ]
    totals_df = with_running_totals(df, BY_TIME, {"sum": col("value")})
    assert_rows_equal(totals_df.select("id", "running_sum", "total_sum"), expected)


def test_running_totals_without_partition_keys(df, events):
    expected = [
        (event_id, total(events, lambda k, t: t <= time))
        for event_id, _, time, _ in events
    ]
    totals_df = with_running_totals(
        df, SeriesSpec([], ["time"], ["id"]), {"sum": col("value")}
    )
    assert_rows_equal(totals_df.select("id", "running_sum"), expected)


def test_trailing_totals_exclude_window_lower_bound(df, events):
    window_sizes = {"tied": 1, "short": 10, "long": 700}
    expected = [
        (
            event_id,
            *[
                total(events, lambda k, t: k == key and 0 <= time - t < n)
                for n in window_sizes.values()
            ],
        )
        for event_id, key, time, _ in events
    ]
    totals_df = with_trailing_totals(df, BY_TIME, {"sum": col("value")}, window_sizes)
    assert_rows_equal(
        totals_df.select("id", "sum_tied", "sum_short", "sum_long"), expected
    )


def test_row_index_is_contiguous_and_preserves_order(spark, df, events):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        indexed_df = with_row_index(df.orderBy("time", "id"), "position")
    sorted_ids = [
        event[0] for event in sorted(events, key=lambda event: (event[2], event[0]))
    ]
    assert indexed_df.select(spark_partition_id()).distinct().count() == 8
    assert rows(indexed_df.select("position", "id")) == list(enumerate(sorted_ids))


@pytest.mark.parametrize(
    "time", ["id", "7L"], ids=["spread over time", "all at one instant"]
)
def test_hot_key_is_distributed_across_all_partitions(spark, time):
    num_rows = 40_000
    skewed_df = spark.range(num_rows).selectExpr(
        "id", "id div 1000000 AS key", f"{time} AS time"
    )
    result_dfs = [
        with_previous(skewed_df, BY_TIME_AND_ID, {"found": "id"}),
        with_trailing_totals(
            skewed_df, BY_TIME, {"n": lit(1)}, {"all": num_rows}
        ).withColumnRenamed("n_all", "found"),
    ]
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        for result_df in result_dfs:
            partition_stats = rows(
                result_df.groupBy(spark_partition_id()).agg(count("*"), F.max("found"))
            )
            assert len(partition_stats) == 8
            assert max(row_count for _, row_count, _ in partition_stats) < num_rows / 3


def test_chronological_ids_follow_sort_order_with_null_timestamps_last(spark):
    transactions = [
        (trx_id, None if trx_id % 7 == 0 else at(trx_id % 5))
        for trx_id in range(-300, 300)
    ]
    df = create_df(
        spark, "trx_id bigint, trx_datetime timestamp", transactions
    ).repartition(3)
    expected = sorted(transactions, key=lambda row: (row[1] or at(9), row[0]))
    assert [row[0] for row in rows(sort_chronologically(df))] == [
        row[0] for row in expected
    ]
    indexed_df = assign_chronological_ids(df, "number").select("number", "trx_id")
    assert rows(indexed_df) == list(enumerate(row[0] for row in expected))
