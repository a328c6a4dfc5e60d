"""Test that approximate plans stay within their error bounds relative to exact results."""

import statistics
from bisect import bisect_left, bisect_right

import pytest

from tests.support import rows, fetch_sql_rows
from tillwatch.operators import statistics as estimates
from tillwatch.plans import dashboard, traffic
from tillwatch.plans.sql_fragments import DISTINCT_TRANSACTIONS, to_utc


def assert_quantiles(sorted_values, quantiles, relative_error):
    """Assert that each quantile occurs in ``sorted_values`` within the allowed rank error."""
    for probability, value in quantiles.items():
        min_rank = bisect_left(sorted_values, value) + 1
        max_rank = bisect_right(sorted_values, value)
        tolerance = relative_error * len(sorted_values) + 1
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= probability * len(sorted_values)
            <= max_rank + tolerance
        )


def test_batch_summary(spark, data_dir):
    actual = {
        row[:2]: row[2:] for row in rows(dashboard.batch_summary(spark, data_dir))
    }
    for column in ("trx_amount", "trx_seconds", "on_night", "prediction"):
        values_expr = (
            f"list({column}::DOUBLE ORDER BY {column}) FILTER (isfinite({column}))"
        )
        query = f"SELECT batch_id, {values_expr} FROM served_log GROUP BY 1"
        for batch, values in fetch_sql_rows(data_dir, query):
            summary = actual.pop((batch, column))
            n, mean, stddev, minimum, p25, p50, p75, maximum = summary
            if not values:
                assert summary == (0, *[None] * 7)
                continue
            assert (n, minimum, maximum) == (len(values), values[0], values[-1])
            assert mean == pytest.approx(statistics.fmean(values))
            assert stddev == (
                pytest.approx(statistics.stdev(values)) if n > 1 else None
            )
            assert_quantiles(values, {0.25: p25, 0.5: p50, 0.75: p75}, 0.001)
    assert not actual


def test_amount_quantiles(spark, data_dir):
    query = f"""
        SELECT terminal_id, list(trx_amount ORDER BY trx_amount) FROM {DISTINCT_TRANSACTIONS}
        WHERE terminal_id IS NOT NULL AND isfinite(trx_amount) GROUP BY 1"""
    exact = dict(fetch_sql_rows(data_dir, query))
    for terminal, n, p50, p95, p99 in rows(
        traffic.approx_amount_quantiles(spark, data_dir)
    ):
        values = exact.pop(terminal)
        assert n == len(values)
        assert_quantiles(values, {0.5: p50, 0.95: p95, 0.99: p99}, 0.002)
    assert not exact


def test_posting_lags(spark, data_dir):
    lag_expr = "floor((epoch_us(posted_at) - epoch_us(trx_datetime)) / 1e6)::BIGINT"
    query = f"""
        SELECT {to_utc("posted_at")}::DATE, list_sort(list({lag_expr})) FROM {DISTINCT_TRANSACTIONS}
        WHERE trx_datetime IS NOT NULL GROUP BY 1"""
    exact = dict(fetch_sql_rows(data_dir, query))
    for day, n, late_count, max_lag, p50, p99 in rows(
        traffic.posting_lag_quantiles(spark, data_dir)
    ):
        lags = exact.pop(day)
        assert (n, late_count, max_lag) == (
            len(lags),
            sum(lag > 86400 for lag in lags),
            lags[-1],
        )
        assert_quantiles(lags, {0.5: p50, 0.99: p99}, 0.002)
    assert not exact


def test_clients_per_terminal(spark, data_dir):
    query = """
        SELECT terminal_id, count(DISTINCT client_id) FROM card_transactions
        WHERE terminal_id IS NOT NULL AND client_id IS NOT NULL GROUP BY 1"""
    actual = dict(rows(traffic.approx_clients_per_terminal(spark, data_dir)))
    assert actual == pytest.approx(dict(fetch_sql_rows(data_dir, query)), rel=0.05)


def test_active_clients(spark, data_dir):
    query = "SELECT trx_days, client_id FROM card_transactions WHERE trx_days >= 0"
    activity = [
        (day, client)
        for day, client in fetch_sql_rows(data_dir, query)
        if client is not None
    ]
    actual = sorted(rows(traffic.approx_active_clients(spark, data_dir)))
    assert [row[0] for row in actual] == list(range(max(activity)[0] + 1))
    for day, *counts in actual:
        exact = [
            len({client for d, client in activity if 0 <= day - d < window_days})
            for window_days in (1, 28)
        ]
        assert counts == pytest.approx(exact, rel=0.05)


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    transactions = spark.range(300_000).selectExpr(
        "id AS trx_id",
        "id % 100003 AS client_id",
        "id % 2 AS terminal_id",
        "cast(id div 50000 AS int) AS trx_days",
        "cast(id * 7919 % 300000 AS double) AS trx_amount",
    )
    for _, client_count in rows(estimates.estimate_clients_per_terminal(transactions)):
        assert client_count == pytest.approx(100_003, rel=0.05)
    for day, daily_count, rolling_count in rows(
        estimates.estimate_active_clients(transactions, 28)
    ):
        assert (daily_count, rolling_count) == pytest.approx(
            (50_000, 100_000 if day else 50_000), rel=0.05
        )
    for _, _, *quantiles in rows(
        estimates.compute_terminal_amount_quantiles(transactions)
    ):
        assert quantiles == pytest.approx(
            [150_000, 285_000, 297_000], abs=0.002 * 300_000
        )
