"""Test plan boundary conditions on small synthetic inputs against hand-computed results."""

import json
from datetime import date
from math import inf, log, nan

import pytest

from tests.support import assert_rows_equal
from tests.tables import at, write_tables
from tillwatch.operators import blocking
from tillwatch.plans import (
    backtesting,
    dashboard,
    delivery,
    detection,
    ingestion,
    labelling,
    preparation,
    serving,
)

DAY = 86400
NOON = "2024-07-02 12:00:00"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given input tables and runs a plan on them."""
    return lambda plan, **tables: plan(spark, write_tables(tmp_path, **tables))


def records(columns, *values):
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def writes(columns, *values):
    """Build ``served_log`` rows with sequential ``write_seq`` values starting at 1."""
    return [
        {"write_seq": seq, **row}
        for seq, row in enumerate(records(columns, *values), 1)
    ]


# Later writes change transaction 1's client and terminal, and set transaction 2's prediction to null.
DASHBOARD_LOG = writes(
    "trx_id client_id terminal_id trx_amount on_night prediction",
    (1, 9, 90, 999.0, 1, 0.0),
    (2, 7, 70, 30.0, 1, 1.0),
    (1, 7, 70, 10.0, 1, 1.0),
    (2, 7, 70, -4.0, None, None),
    (3, 7, 70, inf, 1, 0.0),
    (4, None, None, nan, None, nan),
    (5, 8, 80, -2.0, 0, 1.0),
    (None, 8, 80, 500.0, 1, 0.0),
)


@pytest.mark.parametrize(
    ("panel", "expected"),
    [
        (
            dashboard.avg_prediction_by_client,
            [(7, 3, 0.5), (8, 1, 1.0), (None, 1, None)],
        ),
        (dashboard.max_amount_by_client, [(7, 10.0), (8, -2.0), (None, None)]),
        (
            dashboard.avg_amount_by_terminal,
            [(70, 3, 3.0), (80, 1, -2.0), (None, 1, None)],
        ),
        (dashboard.night_count_by_client, [(7, 2), (8, 0), (None, 0)]),
    ],
)
def test_panels_aggregate_only_latest_write_per_transaction(run, panel, expected):
    assert_rows_equal(run(panel, served_log=DASHBOARD_LOG), expected)


def test_review_queue_breaks_ties_and_keeps_top_ten(run):
    served = writes(
        "trx_id trx_datetime client_id trx_amount prediction",
        *[(client, NOON, client, 5.0, 1.0) for client in range(11, 18)],
        *[(1, NOON, 30, 1.0, 1.0), (2, "2024-07-02 23:59:59", 30, nan, 1.0)],
        *[(3, NOON, 20, 6.0, 1.0), (4, NOON, 20, 99.0, 0.0)],
        *[(5, NOON, 1, None, 1.0), (6, NOON, 2, None, 1.0), (7, NOON, None, 9.0, 1.0)],
        *[
            (8, "2024-07-03 00:00:00", 2, 3.0, 1.0),
            (9, "2024-02-30 00:00:00", 2, 3.0, 1.0),
        ],
    )
    first_day = [
        (30, 2, 1.0),
        (20, 1, 6.0),
        *[(n, 1, 5.0) for n in range(11, 18)],
        (1, 1, None),
    ]
    expected = [(date(2024, 7, 2), rank, *row) for rank, row in enumerate(first_day, 1)]
    expected.append((date(2024, 7, 3), 1, 2, 1, 3.0))
    assert_rows_equal(run(dashboard.daily_review_queue, served_log=served), expected)


def test_loss_rollup_counts_distinct_cards_per_subtotal(run):
    served = writes(
        "trx_id trx_datetime client_id trx_amount on_night prediction",
        (1, NOON, 7, 10.0, 1, 1.0),
        (2, NOON, 7, 5.0, 0, 1.0),
        (3, NOON, 8, 99.0, 0, 0.0),
        (4, "2024-07-32 12:00:00", None, nan, 2, 1.0),
    )
    expected = [
        *[(month, "night", 1, 1, 1, 10.0) for month in ("2024-07", "all")],
        *[(month, "day", 2, 1, 1, 5.0) for month in ("2024-07", "all")],
        *[(month, "unknown", 1, 1, 0, 0.0) for month in ("unknown", "all")],
        ("2024-07", "all", 3, 2, 1, 15.0),
        ("unknown", "all", 1, 1, 0, 0.0),
        ("all", "all", 4, 3, 1, 15.0),
    ]
    assert_rows_equal(run(dashboard.fraud_loss_rollup, served_log=served), expected)


def test_reverting_to_earlier_values_creates_new_version(run):
    served = writes(
        "trx_id trx_amount",
        (1, 5.0),
        (1, 5.0),
        (None, 1.0),
        (1, nan),
        (1, None),
        (1, 5.0),
    )
    versions = run(serving.served_version_history, served_log=served)
    expected = [(1, 5.0, 1, 4, 2), (2, None, 4, 6, 2), (3, 5.0, 6, None, 1)]
    assert_rows_equal(
        versions.select("version_no", "trx_amount", "from_seq", "to_seq", "writes"),
        expected,
    )


def test_reconciliation_treats_nan_as_null(run):
    columns = "trx_id client_id trx_amount"
    mismatches = run(
        serving.reconcile_served_with_history,
        served_log=writes(
            columns, (1, 7, 9.0), (1, 7, 5.0), (2, 7, nan), (3, None, 5.0), (4, 7, 1.0)
        ),
        labelled_history=records(
            columns, (1, 7, 5.0), (2, 7, None), (3, 7, 5.0), (5, 7, inf)
        ),
    )
    expected = [
        (3, "differs", 5.0, 5.0),
        (4, "not_in_history", None, 1.0),
        (5, "not_served", None, None),
    ]
    assert_rows_equal(mismatches, expected)


def test_legacy_field_names_take_precedence_over_masked_names(run):
    payloads = [
        {"TRANSACTION_ID": 1, "V0": 9, "TX_AMOUNT": 2.5, "V4": 7, "CUSTOMER_ID": 1.0},
        {"TRX_ID": None, "TRANSACTION_ID": "2", "V0": 2, "V2": 8, "V4": "7"},
        {"TRX_ID": "x", "V0": 3},
        {"V0": 4.0},
    ]
    messages = [
        (offset, at(0), json.dumps(payload).encode())
        for offset, payload in enumerate(payloads)
    ]
    recovered = run(ingestion.recover_legacy_messages, topic_messages=messages)
    expected = [(0, "legacy", 1, None, 2.5), (1, "masked", 2, 8, None)]
    assert_rows_equal(
        recovered.select("msg_offset", "naming", "trx_id", "client_id", "trx_amount"),
        expected,
    )


def make_http_payloads(*lines):
    return [
        (1, line_no, "http", at(line_no), line) for line_no, line in enumerate(lines, 1)
    ]


def test_resend_audit_compares_amounts_numerically(run):
    audit = run(
        ingestion.feed_resend_audit,
        wire_payloads=[
            (1, at(0), '[{"V0":1,"V4":1.50},{"V0":2}]'),
            (2, at(9), '[{"V0":2},3]'),
        ],
        feed_lines=make_http_payloads(
            '{"TRX_ID":"1.9","TRX_AMOUNT":" 15e-1"}', "1,,,,2,,,", "1,,,,,,,", "2,,"
        ),
    )
    assert_rows_equal(audit, [(1, 1, 3, 2, at(0), at(3))])


def test_multiline_record_ends_at_matching_closing_brace(run):
    lines = ['{"V0": 1,', ' "note": {"a": "}"}', "}", "2,,,,,,,", '{"V0": 3}', "x"]
    lines += ['{"V0":', " 4} ", "", '{"V0": 5,', "y"]
    recovered = run(
        ingestion.recover_multiline_records, feed_lines=make_http_payloads(*lines)
    )
    assert_rows_equal(
        recovered.select("line_no", "trx_id", "leftover_text"),
        [(1, 1, "2,,,,,,,"), (7, 4, None)],
    )


def test_ingest_outcome_rates_are_computed_per_feed_and_day(run):
    outcomes = run(
        ingestion.ingest_outcomes_by_day,
        wire_payloads=[
            (1, at(DAY - 1), '[{"V0":1},{}]'),
            (2, at(DAY), None),
            (3, at(DAY), "[]"),
        ],
        feed_lines=make_http_payloads("1,,,,,,,", None, "{x}", "1,2"),
    )
    reasons = ["published", "missing_line", "invalid_json", "wrong_field_count"]
    expected = [
        *[("feed_lines", date(2024, 7, 2), reason, 1, 0.25) for reason in reasons],
        ("wire_payloads", date(2024, 7, 2), "published", 1, 0.5),
        ("wire_payloads", date(2024, 7, 2), "missing_id", 1, 0.5),
        ("wire_payloads", date(2024, 7, 3), "invalid_body", 1, 1.0),
    ]
    assert_rows_equal(outcomes, expected)


def test_pipeline_serves_only_valid_rows_and_recomputes_night_flag(run):
    history = records(
        "trx_id trx_datetime client_id trx_amount is_fraud on_night",
        (1, at(25199), 7, 10.0, 1.0, 0),
        (2, at(25200), 7, 30.0, 0.0, 1),
        (3, None, None, 20.0, 1.0, 1),
        (4, at(0), 7, nan, 1.0, 1),
        (5, at(0), 7, 99.0, None, 1),
        (6, at(0), 8, 5.0, 0.0, None),
    )
    expected = [(7, 2, 0.5, 30.0, 1), (None, 1, 1.0, 20.0, 0), (8, 1, 0.0, 5.0, 1)]
    assert_rows_equal(
        run(delivery.delivery_to_dashboard, labelled_history=history), expected
    )


def test_event_terminal_is_parsed_despite_duplicate_json_keys(run):
    props = ['{"k":7,"a":1,"a":2}', '{"k":"x","k":8}', '{"k":9,"k":"9"}']
    events = run(
        preparation.adapt_events, events=records("event_id props", *enumerate(props))
    )
    assert_rows_equal(
        events.select("trx_id", "terminal_id"), [(0, 7), (1, 8), (2, None)]
    )


def payments(*values):
    """Build client 1's transactions from (second, terminal, amount) tuples, with IDs from 1."""
    return [
        (trx_id, at(second), 1, *rest)
        for trx_id, (second, *rest) in enumerate(values, 1)
    ]


def test_impossible_travel_flags_at_least_ten_units_within_ten_minutes(run):
    transactions = payments((0, 1), (300, 9), (600, 2), (1201, 1), (1201, 3), (1201, 4))
    terminals = [
        (1, 0.0, 0.0),
        (2, 6.0, 8.0),
        (3, 9.99, 0.0),
        (4, 9.99, 20.0),
        (9, None, 0.0),
    ]
    result = run(
        detection.impossible_travel, card_transactions=transactions, terminals=terminals
    )
    assert_rows_equal(result, [(3, 1, 1, 600, 10.0), (6, 1, 5, 0, 20.0)])


def test_double_charge_requires_distinct_ids_within_one_minute(run):
    transactions = payments(
        (0, 1, 5.0),
        (60, 1, 5.0),
        (60, 1, 5.0),
        (121, 1, 5.0),
        (1, 2, 5.0),
        *[(0, 1, 0.0)] * 2,
    )
    result = run(
        detection.double_charges, card_transactions=transactions + transactions[:1]
    )
    assert_rows_equal(result, [(2, 1, 1, 1, 5.0, 60), (3, 2, 1, 1, 5.0, 0)])


def test_profile_distance_bound_is_exclusive_and_amount_bound_is_inclusive(run):
    result = run(
        detection.off_profile_transactions,
        card_transactions=payments(
            (0, 1, 16.0), (0, 2, 16.0), (0, 2, 16.01), (0, 9, 17.0), (0, 9, inf)
        ),
        cardholders=[(1, 0.0, 0.0, 10.0, 2.0)],
        terminals=[(1, 3.0, 4.0), (2, 0.0, 4.99)],
    )
    expected = [
        (1, 1, 1, 5.0, True, False),
        (3, 1, 2, 4.99, False, True),
        (4, 1, 9, None, False, True),
    ]
    assert_rows_equal(result, expected)


def test_rolling_window_includes_ties_and_excludes_lower_bound(run):
    transactions = payments(
        (0, 1, 10.0),
        (DAY, 1, 20.0),
        (DAY, 1, nan),
        (7 * DAY, 1, -5.0),
        (40 * DAY, 1, None),
    )
    expected = [
        (1, 1, 1, 1, 1, 10.0, 10.0, 10.0),
        *[(trx_id, 1, 2, 3, 3, 20.0, 15.0, 15.0) for trx_id in (2, 3)],
        (4, 1, 1, 3, 4, -5.0, 7.5, 25 / 3),
        (5, 1, 1, 1, 1, None, None, None),
    ]
    assert_rows_equal(
        run(detection.client_rolling_spend, card_transactions=transactions), expected
    )


def test_rolling_spend_deduplicates_and_skips_null_client_or_timestamp(run):
    transactions = [(1, at(0), 7, 1, 10.0)] * 3 + [
        (2, at(1), None, 1, 99.0),
        (3, None, 7, 1, 99.0),
    ]
    # Rows with the same ID but different amounts are not duplicates.
    transactions += [
        (4, at(2), 7, 1, 20.0),
        (4, at(2), 7, 1, 60.0),
        (None, at(3), 7, None, inf),
    ]
    expected = [
        (1, 7, 1, 1, 1, 10.0, 10.0, 10.0),
        *[(4, 7, 3, 3, 3, 30.0, 30.0, 30.0)] * 2,
        (None, 7, 4, 4, 4, 30.0, 30.0, 30.0),
    ]
    assert_rows_equal(run(detection.client_rolling_spend, card_transactions=[]), [])
    assert_rows_equal(
        run(detection.client_rolling_spend, card_transactions=transactions), expected
    )


def test_extreme_amount_does_not_affect_means_of_other_windows(run):
    amounts = [1e30, 2e11, 12.346, 1.7e308, 1.7e308, 10.0, 5e-324]
    transactions = payments(
        *[
            (day * DAY, 1, x)
            for day, x in zip([0, 100, 200, 300, 300, 400, 500], amounts)
        ]
    )
    means = run(detection.client_rolling_spend, card_transactions=transactions).select(
        "trx_id", "avg_30d"
    )
    assert_rows_equal(means, enumerate(amounts, 1), tolerance=0)


def test_card_testing_requires_two_small_charges_within_one_day(run):
    transactions = payments(
        (0, 1, 5.0), (1, 1, 0.0), (2, 1, 5.01), (3, 1, 60.0), (4, 1, 0.01)
    )
    transactions += [
        (6, at(5), 1, 1, 49.99),
        (7, at(DAY - 1), 1, 1, 50.0),
        (8, at(DAY), 1, 1, 50.0),
    ]
    assert_rows_equal(
        run(detection.card_testing_strikes, card_transactions=transactions),
        [(7, 1, 50.0, 2)],
    )


CASES = records(
    "trx_id client_id terminal_id trx_days trx_amount is_fraud fraud_scenario",
    (1, 1, 1, 27, 120.0, 1.0, 2),
    (2, 1, 1, 28, 300.0, 0.0, 0),
    (3, 2, 2, 13, 300.01, 1.0, 1),
    (4, 2, 2, 14, inf, 1.0, 1),
    (5, 2, 1, 0, 999.0, None, None),
    (6, 3, 1, 0, 120.0, 0.0, 0),
)
WATCHLISTS = {
    "terminal_watchlist": [(0, 1), (0, 1), (None, 2)],
    "client_watchlist": [(0, 2), (9, 4)],
}


def test_rule_backtest_uses_labelled_rows_and_respects_watchlist_expiry(run):
    expected = [
        ("amount_120", 2, 1, 1 / 2, 1 / 3),
        ("amount_300", 1, 1, 1.0, 1 / 3),
        ("terminal_listed", 2, 1, 1 / 2, 1 / 3),
        ("client_listed", 1, 1, 1.0, 1 / 3),
        ("any", 3, 2, 2 / 3, 2 / 3),
    ]
    assert_rows_equal(
        run(backtesting.rule_backtest, labelled_history=CASES, **WATCHLISTS), expected
    )


def test_watchlist_entry_yield_counts_labelled_rows_in_active_period(run):
    expected = [
        ("terminal", 1, 0, 2, 1, 120.0, 0.5),
        ("client", 2, 0, 1, 1, 300.01, 1.0),
        ("client", 4, 9, 0, 0, 0.0, None),
    ]
    assert_rows_equal(
        run(backtesting.watchlist_entry_yield, labelled_history=CASES, **WATCHLISTS),
        expected,
    )


def test_threshold_curve_groups_equal_amounts(run):
    expected = [
        (120.0, 2, 1, 0.5, 0.5),
        (300.0, 1, 1, 1.0, 0.5),
        (300.01, 0, 0, None, 0.0),
    ]
    assert_rows_equal(
        run(backtesting.amount_threshold_curve, labelled_history=CASES), expected
    )


PREDICTION_LOG = writes(
    "trx_id prediction",
    (1, 0.0),
    (1, 1.0),
    (2, 1.0),
    (3, 0.0),
    (4, 0.5),
    (5, 1.0),
    (6, 0.0),
)


def test_confusion_matrix_joins_latest_predictions_to_labelled_rows(run):
    expected = [
        (27, 1, 0, 0, 0, 1.0, 1.0),
        (28, 0, 1, 0, 0, 0.0, None),
        (13, 0, 0, 1, 0, None, 0.0),
        (0, 0, 0, 0, 1, None, None),
    ]
    result = run(
        backtesting.served_confusion_by_day,
        labelled_history=CASES,
        served_log=PREDICTION_LOG,
    )
    assert_rows_equal(result, expected)


def test_recall_excludes_fraud_without_valid_prediction(run):
    result = run(
        backtesting.recall_by_scenario,
        labelled_history=CASES,
        served_log=PREDICTION_LOG,
    )
    assert_rows_equal(result, [(2, 1, 0, 0, 1.0, 0.0), (1, 0, 1, 1, 0.0, 300.01)])


def test_amount_on_bin_edge_falls_into_lower_drift_bin(run):
    drift = run(
        backtesting.amount_drift,
        labelled_history=records("trx_id trx_amount", (1, 3.0)),
        served_log=writes("batch_id trx_amount", (1, 10.0), (2, 10.01), (3, nan)),
    )
    assert_rows_equal(drift, [(1, 1, 0.0), (2, 1, 2 * (2 / 8 - 1 / 8) * log(2))])


def test_delayed_risk_window_covers_34_to_7_days_prior(run):
    day_labels = [(0, 1.0), (1, 0.0), (6, None), (7, None), (34, None), (35, None)]
    history = records(
        "trx_id terminal_id trx_days is_fraud",
        *[(day, 1, day, label) for day, label in day_labels],
    )
    expected = [(1, day, 0, 0, None) for day in (0, 1, 6)]
    expected += [(1, 7, 1, 1, 1.0), (1, 34, 2, 1, 0.5), (1, 35, 1, 0, 0.0)]
    assert_rows_equal(
        run(backtesting.terminal_delayed_risk, labelled_history=history), expected
    )


def test_common_points_of_purchase_count_fraud_elsewhere_in_next_14_days(run):
    frauds = [(1, 2, 14, 1.0), (2, 2, 15, 1.0), (3, 2, 0, 1.0), (4, 1, 5, 1.0)]
    visits = [(client, 1, 0, None) for client in (1, 1, 2, 3, 4)]
    history = records("client_id terminal_id trx_days is_fraud", *frauds, *visits)
    assert_rows_equal(
        run(backtesting.common_points_of_purchase, labelled_history=history),
        [(1, 4, 1, 0.25)],
    )


def test_queue_precision_counts_only_labelled_cards(run):
    alerts = [(n, NOON, n, 1.0) for n in (1, 2, 3)] + [
        (4, "2024-07-03 12:00:00", 1, 1.0)
    ]
    labels = [(at(0), 1, 1.0), (at(1), 1, 0.0), (at(0), 2, 0.0), (at(0), 3, None)]
    precision = run(
        backtesting.review_queue_precision,
        served_log=writes("trx_id trx_datetime client_id prediction", *alerts),
        labelled_history=records("trx_datetime client_id is_fraud", *labels),
    )
    assert_rows_equal(
        precision, [(date(2024, 7, 2), 3, 2, 1, 0.5), (date(2024, 7, 3), 1, 0, 0, None)]
    )


def test_alert_on_blocked_card_does_not_start_or_extend_block(run, monkeypatch):
    monkeypatch.setattr(blocking, "ALARMS_PER_PASS", 2)
    served = writes(
        "trx_id trx_datetime client_id trx_amount prediction",
        *[(0, NOON, 7, 1.0, 0.0), (1, NOON, 7, 2.0, 1.0), (2, NOON, 7, -4.0, 0.0)],
        (3, "2024-07-16 11:59:59", 7, 8.0, 1.0),
        (4, "2024-07-16 12:00:00", 7, 16.0, 1.0),
        (5, "2024-07-17 12:00:00", 7, 32.0, 0.0),
    )
    blocks = run(
        backtesting.card_blocking_replay, served_log=served, labelled_history=CASES
    )
    noon = DAY // 2
    assert_rows_equal(
        blocks,
        [
            (1, 7, at(noon), 2, 1, 1, 8.0, -4.0),
            (4, 7, at(14 * DAY + noon), 1, 0, 0, 0.0, 0.0),
        ],
    )


def test_dataset_from_drafts_assigns_ids_in_time_order(run):
    # The only terminal is sampled every day; a one-third sample of two purchases is empty.
    dataset = run(
        labelling.build_dataset_from_drafts,
        purchase_drafts=[
            (7, 1, 1, 5, -1.0),
            (8, 1, 0, 9, 2.004),
            (9, 1, 0, 0, 3.0),
            (10, 2, 0, 9, 3.0),
        ],
        cardholders=[(1, 0.0, 0.0, 40.0), (2, 5.0, 0.0, 40.0)],
        terminals=[(3, 0.0, 0.0)],
    )
    expected = [
        (8, 0, at(9), 1, 3, 2.0, 9, 0, 1, 2),
        (7, 1, at(DAY + 5), 1, 3, 40.0, DAY + 5, 1, 1, 2),
    ]
    assert_rows_equal(dataset, expected)
