"""Streams give the batch answer across batches, restarts, failures and any order of arrival."""

import json
import os
from collections import Counter
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_matches_sql, assert_rows_equal, create_df, rows
from tests.tables import at, make_edge_case_tables, write_tables
from tillwatch.ml import classifier
from tillwatch.operators import joins
from tillwatch.plans import ingestion, ingestion_sql, live, live_sql
from tillwatch.sources.storage import Folder
from tillwatch.sources.tables import load_table
from tillwatch.streaming.learning import OnlineScorer
from tillwatch.workspace import shared_root


@contextmanager
def failure_after_write(number=1):
    """Make the stream fail just after a write, before its batch is recorded as done."""
    publish, written = Folder.publish, []

    def publish_then_fail(folder, name, write):
        written.append(publish(folder, name, write))
        if len(written) == number:
            raise OSError("made-up failure")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "publish", publish_then_fail)
        yield


TRANSACTIONS = ["card_transactions"]
LOG = ["served_log"]

STREAMS = [
    (live.stream_rule_alerts, live_sql.STREAM_RULE_ALERTS, TRANSACTIONS),
    (live.stream_terminal_hourly, live_sql.STREAM_TERMINAL_HOURLY, TRANSACTIONS),
    (live.stream_client_sessions, live_sql.STREAM_CLIENT_SESSIONS, TRANSACTIONS),
    (live.stream_velocity_alerts, live_sql.STREAM_VELOCITY_ALERTS, TRANSACTIONS),
    (live.stream_client_panels, live_sql.STREAM_CLIENT_PANELS, LOG),
    (
        live.stream_label_feedback,
        live_sql.STREAM_LABEL_FEEDBACK,
        [*LOG, "labelled_history"],
    ),
    (ingestion.ingest_feed_stream, ingestion_sql.INGEST_FEED_STREAM, ["feed_lines"]),
    (
        ingestion.ingest_payload_stream,
        ingestion_sql.INGEST_PAYLOAD_STREAM,
        ["wire_payloads"],
    ),
    (
        ingestion.decode_topic_messages,
        ingestion_sql.DECODE_TOPIC_MESSAGES,
        ["topic_messages"],
    ),
]


@pytest.mark.parametrize(
    ("plan", "statement", "arriving"),
    STREAMS,
    ids=[plan.__name__ for plan, _, _ in STREAMS],
)
def test_shuffled_batches_with_a_failure_in_between(
    spark, tmp_path, plan, statement, arriving
):
    tables = make_edge_case_tables(seed=1)
    output = str(tmp_path / "out")
    folder = write_tables(tmp_path, terminal_watchlist=tables["terminal_watchlist"])

    def deliver(third):
        write_tables(tmp_path, **{name: tables[name][third::3] for name in arriving})

    deliver(0)
    plan(spark, folder, output)
    deliver(1)
    with failure_after_write():
        plan(spark, folder, output)
    deliver(2)
    assert_matches_sql(plan(spark, folder, output), folder, statement)


def test_alerts_with_a_watchlist_too_large_to_broadcast(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    alerts = live.stream_rule_alerts(spark, awkward_dir)
    assert_matches_sql(alerts, awkward_dir, live_sql.STREAM_RULE_ALERTS)


@pytest.fixture
def arrive(spark, tmp_path):
    """Add files to the tables and run a plan on from its checkpoint."""

    def run(plan, options=None, **tables):
        return plan(
            spark,
            write_tables(tmp_path, **tables),
            str(tmp_path / "out"),
            **options or {},
        )

    return run


def uses(*seconds):
    return [(second, at(second), 1, 1, 10.0) for second in seconds]


def test_a_late_row_joins_two_sessions(arrive):
    apart = arrive(live.stream_client_sessions, card_transactions=uses(0, 3600))
    assert apart.count() == 2
    joined = arrive(
        live.stream_client_sessions, card_transactions=uses(1800, 3600, 5401)
    )
    assert_rows_equal(
        joined, [(1, at(0), at(3600), 3, 30.0), (1, at(5401), at(5401), 1, 10.0)]
    )


def test_a_late_row_alerts_a_transaction_seen_earlier(arrive):
    four_uses = uses(600, 700, 800, 1100)
    assert not rows(arrive(live.stream_velocity_alerts, card_transactions=four_uses))
    alerts = arrive(live.stream_velocity_alerts, card_transactions=uses(500, 501))
    assert_rows_equal(alerts.select("trx_id", "recent_count"), [(800, 5), (1100, 5)])


def test_a_lateness_limit_sets_aside_only_rows_behind_it(spark, arrive, tmp_path):
    limit = {"lateness": "1 hour"}
    arrive(live.stream_terminal_hourly, limit, card_transactions=uses(36_000))
    arrive(live.stream_terminal_hourly, limit, card_transactions=uses(36_001))
    hourly = arrive(
        live.stream_terminal_hourly, limit, card_transactions=uses(5, 35_000, 36_000)
    )
    assert_rows_equal(
        hourly.select("hour_start", "trx_count"), [(at(32_400), 1), (at(36_000), 2)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/late").select("trx_id"), [(5,)]
    )


def test_a_rewrite_lowers_a_maximum_and_removes_an_emptied_card(spark, arrive):
    def writes(*values):
        names = ("write_seq", "trx_id", "client_id", "trx_amount")
        return [dict(zip(names, row, strict=True)) for row in values]

    workspace = Folder(spark, shared_root(spark))
    stashes = workspace.names()
    arrive(
        live.stream_client_panels,
        served_log=writes((2, 1, None, 90.0), (3, 2, None, 40.0)),
    )
    arrive(
        live.stream_client_panels, served_log=writes((4, 3, 8, 5.0), (1, 2, 9, 999.0))
    )
    report = arrive(
        live.stream_client_panels, served_log=writes((5, 1, None, 1.0), (6, 3, 7, 5.0))
    )
    expected = [(None, 2, 40.0), (7, 1, 5.0)]
    assert_rows_equal(report.select("client_id", "trx_count", "max_amount"), expected)
    assert workspace.names() == stashes


def test_feedback_stores_a_label_once_and_a_write_until_it_is_judged(
    spark, arrive, tmp_path
):
    def stored(name):
        return spark.read.parquet(f"{tmp_path}/out/{name}/increments*")

    writes = [{"write_seq": n, "trx_id": n // 2, "prediction": 1.0} for n in range(3)]
    arrive(live.stream_label_feedback, served_log=writes, labelled_history=[])
    wrong = arrive(
        live.stream_label_feedback, labelled_history=[{"trx_id": 0, "is_fraud": 0.0}]
    )
    assert_rows_equal(
        wrong.select("write_seq", "mistake"), [(0, "false_alarm"), (1, "false_alarm")]
    )
    assert stored("labels").count() == 1
    assert_rows_equal(
        stored("waiting").groupBy("trx_id").sum("weight"), [(0, 0), (1, 1)]
    )


def test_heavy_terminals_are_found_even_if_light_in_most_batches(arrive):
    batches = [
        [*range(100, 4100), *[1] * 900, *[2] * 2, *[3] * 3, None],
        [*range(100, 4100), *[1] * 900, *[2] * 2, *[3] * 3],
        [*[2] * 17, *[3] * 3],
    ]
    for batch in batches:
        found = arrive(
            live.heavy_terminals, card_transactions=[{"terminal_id": n} for n in batch]
        )
    exact = Counter(terminal for batch in batches for terminal in batch if terminal)
    assert {terminal for terminal, _, _ in rows(found)} == {1, 2}
    for terminal, estimate, total in rows(found):
        assert total == exact.total()
        assert 0 <= exact[terminal] - estimate <= 0.001 * total


def make_messages(first_offset, *records):
    names = ("TRX_ID", "TRX_AMOUNT", "IS_FRAUD")
    return [
        (offset, at(0), json.dumps(dict(zip(names, record))).encode())
        for offset, record in enumerate(records, start=first_offset)
    ]


TRAINING_ROWS = [
    {
        "trx_id": n,
        "trx_amount": float(n % 50),
        "is_fraud": float(n % 50 > 40 or n % 17 == 0),
    }
    for n in range(200)
]


def test_the_greatest_offset_wins_and_a_reject_replaces_nothing(arrive):
    first = make_messages(10, (1, 5.0, 0), (2, 6.0, 1), (2, 7.0, 0))
    arrive(
        live.score_stream_upsert, labelled_history=TRAINING_ROWS, topic_messages=first
    )
    later = make_messages(0, (1, 99.0, 1)) + make_messages(
        20, (2, None, 1), (3, 8.0, 1)
    )
    with failure_after_write(2):
        arrive(live.score_stream_upsert, topic_messages=later)
    served = arrive(live.score_stream_upsert).select(
        "trx_id", "trx_amount", "prediction"
    )
    assert_rows_equal(served, [(1, 5.0, 0.0), (2, 7.0, 0.0), (3, 8.0, 1.0)])


def test_an_empty_batch_writes_nothing(arrive, tmp_path):
    assert not rows(
        arrive(
            live.score_stream_upsert, labelled_history=TRAINING_ROWS, topic_messages=[]
        )
    )
    assert os.listdir(tmp_path / "out") == ["checkpoint"]


def test_serving_waits_for_a_history_and_a_restart_does_not_refit(arrive, monkeypatch):
    with pytest.raises(StreamingQueryException, match="without any usable row"):
        arrive(
            live.score_stream_upsert,
            labelled_history=[],
            topic_messages=make_messages(0, (1, 5.0, 1)),
        )
    arrive(live.score_stream_upsert, labelled_history=TRAINING_ROWS)
    monkeypatch.delattr(classifier, "fit_classifier")
    served = arrive(
        live.score_stream_upsert, topic_messages=make_messages(1, (2, 5.0, 0))
    )
    assert_rows_equal(served.select("trx_id", "prediction"), [(1, 1.0), (2, 0.0)])


def test_a_resent_history_counts_once_and_its_labels_can_be_corrected(
    spark, arrive, tmp_path
):
    resent = [
        (row["trx_id"], row["trx_amount"], int(row["trx_id"] < 30))
        for row in TRAINING_ROWS
    ]
    arrive(
        live.online_model_refresh,
        labelled_history=TRAINING_ROWS,
        topic_messages=make_messages(0, *resent),
    )
    examples = OnlineScorer(spark, f"{tmp_path}/out").examples.read()
    assert_rows_equal(
        examples.groupBy("is_fraud").sum("weight"), [(1.0, 30), (0.0, 170)]
    )


def test_champion_and_challenger_give_the_rates_of_their_own_groups(
    spark, arrive, tmp_path
):
    # Amount, terminal and frauds among four rows. Three groups let the challenger fit each exactly.
    groups = [(10.0, 1, 3), (10.0, 2, 1), (10.0, 2, 1), (20.0, 2, 3)]
    history = [
        {
            "trx_amount": amount,
            "terminal_id": terminal,
            "trx_seconds": 0,
            "is_fraud": float(n < frauds),
        }
        for amount, terminal, frauds in groups
        for n in range(4)
    ]
    purchases = [(10.0, 28 * 86400 - 1), (10.0, 28 * 86400), (20.0, -1)]
    bodies = [
        {"TRX_ID": n, "TRX_AMOUNT": amount, "TERMINAL_ID": 1, "TRX_SECONDS": seconds}
        for n, (amount, seconds) in enumerate(purchases)
    ]
    verdicts = arrive(
        live.champion_challenger,
        labelled_history=history,
        terminal_watchlist=[(0, 1), (0, 1)],
        topic_messages=[
            (n, at(0), json.dumps(body).encode()) for n, body in enumerate(bodies)
        ],
    )
    expected = [
        (0, 0, 10.0, True, 5 / 12, 0.75, "challenger"),
        (1, 1, 10.0, False, 5 / 12, 0.25, "neither"),
        (2, 2, 20.0, False, 0.75, 0.75, "both"),
    ]
    assert_rows_equal(verdicts, expected, tolerance=1e-5)
    assert_rows_equal(
        load_table(spark, f"{tmp_path}/out/disputed").select("trx_id"), [(0,)]
    )


def test_a_restarted_scorer_keeps_its_model_although_a_newer_one_is_saved(
    spark, arrive, tmp_path
):
    plan = live.stream_score_without_label
    arrive(
        plan, labelled_history=TRAINING_ROWS, topic_messages=make_messages(0, (1, 45.0))
    )
    all_clean = create_df(
        spark, "trx_amount double, is_fraud double", [(1.0, 0.0), (2.0, 0.0)]
    )
    newer = classifier.fit_classifier(all_clean, classifier.AMOUNT_ONLY)
    classifier.save_model(spark, newer, str(tmp_path / "out" / "model"))
    scored = arrive(plan, topic_messages=make_messages(1, (2, 45.0)))
    (first,), (second,) = rows(scored.select("probability"))
    assert first == second > 0


def test_online_learning_equals_a_fresh_fit_on_the_latest_labels(
    spark, arrive, tmp_path
):
    # Fraud moves to tiny amounts; the second batch corrects ten of those labels and resends ten.
    wave = [(1000 + n, 1.0, 1) for n in range(300)]
    revised = [(trx_id, 1.0, int(trx_id >= 1010)) for trx_id, _, _ in wave[:20]]
    plan = live.online_model_refresh
    arrive(plan, labelled_history=TRAINING_ROWS, topic_messages=make_messages(0, *wave))
    with failure_after_write(2):
        arrive(plan, topic_messages=make_messages(1000, *revised, (5000, 1.0)))
    scored = arrive(plan).where("trx_id IN (1299, 5000)")
    expected = [(1299, 0, 0.0), (5000, 1, 1.0)]
    assert_rows_equal(scored.select("trx_id", "model_version", "prediction"), expected)

    known = [(row["trx_amount"], row["is_fraud"]) for row in TRAINING_ROWS]
    known += [(amount, float(label)) for _, amount, label in revised + wave[20:]]
    fresh = classifier.fit_classifier(
        create_df(spark, "trx_amount double, is_fraud double", known),
        classifier.AMOUNT_ONLY,
    )
    intercept, weights = classifier.coefficients(
        OnlineScorer(spark, f"{tmp_path}/out").model(2)
    )
    assert intercept == pytest.approx(classifier.coefficients(fresh)[0], rel=1e-4)
    assert weights == pytest.approx(classifier.coefficients(fresh)[1], rel=1e-4)
