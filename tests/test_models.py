"""Validate the models with an independent Newton fit, brute-force metrics and holdout accuracy."""

import random

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from tests.support import assert_rows_equal, create_df, rows, fetch_sql_rows
from tests.tables import at, make_edge_case_tables, write_tables
from tillwatch.ml import anomalies, classifier, segments
from tillwatch.plans import live, modelling
from tillwatch.plans.sql_fragments import (
    DECODED_MESSAGES,
    DISTINCT_TRANSACTIONS,
    finite_or_null,
    format_epoch_millis,
)
from tillwatch.schemas import TRANSACTION_SCHEMA
from tillwatch.sources.tables import load_table, read_table

TOLERANCE = 1e-5


def examples(data_dir, where="true"):
    query = f"""
        SELECT trx_amount, is_fraud FROM labelled_history
        WHERE isfinite(trx_amount) AND is_fraud IN (0, 1) AND {where}"""
    return np.array(fetch_sql_rows(data_dir, query)).T


def fit_reference_logistic(amounts, labels, penalty=0.0):
    design = np.column_stack([np.ones_like(amounts), amounts])
    ridge = np.diag([0, penalty * amounts.var(ddof=1) * len(labels)])
    coefs = np.zeros(2)
    for _ in range(50):
        p = probability(coefs, amounts)
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + ridge
        coefs -= np.linalg.solve(hessian, design.T @ (p - labels) + ridge @ coefs)
    return coefs.tolist()


def probability(coefs, amounts):
    return 1 / (1 + np.exp(-(coefs[0] + coefs[1] * amounts)))


def brier(coefs, amounts, labels):
    return float(np.mean((probability(coefs, amounts) - labels) ** 2))


def pairwise_auc(scores, labels):
    margins = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float(np.mean((margins > 0) + (margins == 0) / 2))


def verdict(coefs, amount):
    if amount is None:
        return None, None
    fraud_probability = float(probability(coefs, amount))
    return fraud_probability, float(fraud_probability > 0.5)


def test_model_matches_maximum_likelihood_fit_and_can_be_loaded(
    spark, data_dir, tmp_path
):
    amounts, labels = examples(data_dir)
    coefs = fit_reference_logistic(amounts, labels)
    log_loss = -np.mean(np.log(np.abs(1 - labels - probability(coefs, amounts))))
    summary_df = modelling.fit_model_without_label(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        summary_df,
        [(len(labels), int(labels.sum()), *coefs, float(log_loss))],
        TOLERANCE,
    )

    history_df = read_table(spark, data_dir, "labelled_history")
    assert load_table(
        spark, str(tmp_path / "set_aside")
    ).count() == history_df.count() - len(labels)
    model = classifier.load_model(spark, str(tmp_path / "model"))
    amounts_df = create_df(spark, "trx_amount double", [(-5.0,), (100.0,), (5000.0,)])
    mllib_df = model.transform(amounts_df).withColumn(
        "probability", vector_to_array("probability")[1]
    )
    expected = rows(mllib_df.select("trx_amount", "probability", "prediction"))
    assert_rows_equal(classifier.score(model, amounts_df), expected)


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.0), ([0.0] * 3, 0.0), ([1.0] * 3, 1.0)]
)
def test_classifier_fits_empty_and_single_class_training_sets(spark, labels, expected):
    history_df = create_df(
        spark, "is_fraud double, trx_amount double", zip(labels, [1.0, 2.0, 3.0])
    )
    model = classifier.fit_classifier(history_df, classifier.AMOUNT_ONLY)
    scored_df = classifier.score(model, create_df(spark, "trx_amount double", [(2.0,)]))
    assert rows(scored_df.select("prediction")) == [(expected,)]


def test_model_with_label_leakage_reproduces_label(spark, tmp_path):
    lines = [f"{n},,,,{n * 7 % 100}.5,,,{int(n % 9 == 0)},,," for n in range(200)]
    # Deliberately invalid rows: missing ID, label of 2, NaN amount, too few fields.
    lines += [",,,,5,,,1,,,", "1,,,,5,,,2,,,", "1,,,,NaN,,,1,,,", "1,,,,5,,,1"]
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "history.csv").write_text("\n".join(["header", *lines]))
    scored_df = modelling.train_from_csv(
        spark, str(tmp_path / "csv"), classifier.AMOUNT_AND_LABEL, str(tmp_path / "out")
    )
    assert_rows_equal(
        scored_df.select("trx_id", "prediction"),
        [(n, float(n % 9 == 0)) for n in range(200)],
    )
    assert load_table(spark, str(tmp_path / "out" / "set_aside")).count() == 4


def test_backfill_scores_every_transaction_once(spark, awkward_dir):
    coefs = fit_reference_logistic(*examples(awkward_dir))
    query = f"SELECT trx_id, client_id, trx_days, {finite_or_null('trx_amount')} FROM {DISTINCT_TRANSACTIONS}"
    expected = [
        (*row, *verdict(coefs, amount))
        for *row, amount in fetch_sql_rows(awkward_dir, query)
    ]
    assert_rows_equal(
        modelling.backfill_scores(spark, awkward_dir), expected, TOLERANCE
    )


def test_holdout_metrics_match_reference(spark, data_dir):
    train_set = examples(data_dir, "trx_days < 152")
    amounts, labels = examples(data_dir, "trx_days >= 152")
    coefs = fit_reference_logistic(*train_set)
    predictions = probability(coefs, amounts) > 0.5
    confusion_counts = [
        int(np.sum((predictions == pred) & (labels == label)))
        for pred in (1, 0)
        for label in (1, 0)
    ]
    metrics = pairwise_auc(amounts * coefs[1], labels), brier(coefs, amounts, labels)
    expected = (
        train_set.shape[1],
        len(labels),
        int(labels.sum()),
        *metrics,
        *confusion_counts,
    )
    assert_rows_equal(
        modelling.holdout_evaluation(spark, data_dir), [expected], TOLERANCE
    )


def test_cross_validation_selects_best_penalty_and_saves_model(
    spark, awkward_dir, tmp_path
):
    report = rows(modelling.tune_regularisation(spark, awkward_dir, str(tmp_path)))
    assert len(report) == 12
    for penalty, fold, size, score, _ in report:
        fold_filter = f"(client_id % 3 + 3) % 3 = {fold}"
        coefs = fit_reference_logistic(
            *examples(awkward_dir, f"NOT {fold_filter}"), penalty
        )
        validation_set = examples(awkward_dir, fold_filter)
        assert (size, score) == (
            validation_set.shape[1],
            pytest.approx(brier(coefs, *validation_set)),
        )

    def sum_fold_scores(penalty):
        return sum(row[3] for row in report if row[0] == penalty)

    best_penalty = min({row[0] for row in report}, key=sum_fold_scores)
    assert all(
        is_selected == (penalty == best_penalty) for penalty, *_, is_selected in report
    )
    intercept, weights = classifier.coefficients(
        classifier.load_model(spark, f"{tmp_path}/model")
    )
    refit_coefs = fit_reference_logistic(
        *examples(awkward_dir, "client_id IS NOT NULL"), best_penalty
    )
    assert [intercept, weights["trx_amount"]] == pytest.approx(
        refit_coefs, rel=TOLERANCE
    )


def test_walk_forward_backtest_trains_on_labels_known_before_each_period(
    spark, awkward_dir
):
    expected = []
    for period in range(1, 7):
        train_set = examples(awkward_dir, f"trx_days BETWEEN 0 AND {28 * period - 8}")
        test_set = examples(awkward_dir, f"trx_days // 28 = {period}")
        coefs = fit_reference_logistic(*train_set)
        expected.append(
            (
                period,
                train_set.shape[1],
                test_set.shape[1],
                *coefs,
                brier(coefs, *test_set),
            )
        )
    assert_rows_equal(
        modelling.walk_forward_backtest(spark, awkward_dir), expected, TOLERANCE
    )


def test_walk_forward_backtest_fits_no_model_for_single_class_training_set(
    spark, tmp_path
):
    history = [
        {"trx_id": day, "trx_days": day, "trx_amount": 5.0, "is_fraud": label}
        for day, label in [(20, 0.0), (21, 1.0), (28, 0.0)]
    ]
    input_dir = write_tables(tmp_path, labelled_history=history)
    report_df = modelling.walk_forward_backtest(spark, input_dir)
    assert_rows_equal(report_df, [(1, 1, 1, None, None, None)])


def test_behaviour_model_outperforms_amount_baseline_on_holdout(
    spark, sample_dir, tmp_path
):
    scores = dict(rows(modelling.behaviour_model(spark, sample_dir, str(tmp_path))))
    query = """
        SELECT trx_id, trx_amount, is_fraud FROM labelled_history
        WHERE isfinite(trx_amount) AND trx_days >= 152"""
    ids, amounts, labels = zip(*fetch_sql_rows(sample_dir, query), strict=True)
    assert scores.keys() == set(ids)
    labels = np.array(labels, dtype=float)
    model_auc = pairwise_auc(np.array([scores[trx_id] for trx_id in ids]), labels)
    baseline_auc = pairwise_auc(np.array(amounts), labels)
    assert model_auc > baseline_auc + 0.1
    metrics_df = load_table(spark, str(tmp_path / "quality"))
    assert_rows_equal(metrics_df, [("behaviour", model_auc), ("amount", baseline_auc)])


def test_behaviour_scores_ignore_immature_labels_and_future_watchlist_entries(
    spark, awkward_dir, tmp_path
):
    tables = make_edge_case_tables()
    for row in tables["labelled_history"]:
        if (row["trx_days"] or 0) >= 153:
            row["is_fraud"], row["fraud_scenario"] = 1.0, 3
    tables["terminal_watchlist"] += [(161, terminal) for terminal in range(80)]
    tables["client_watchlist"] += [(161, client) for client in range(40)]
    before = dict(rows(modelling.behaviour_model(spark, awkward_dir)))
    after = dict(
        rows(modelling.behaviour_model(spark, write_tables(tmp_path, **tables)))
    )
    day_by_id = {row["trx_id"]: row["trx_days"] for row in tables["labelled_history"]}
    changed_days = {
        day_by_id[n]
        for n, score in before.items()
        if score != pytest.approx(after[n], abs=1e-7)
    }
    assert all(0 <= score <= 1 for score in before.values())
    assert min(changed_days) > 160


def test_segments_converge_and_are_ordered_by_amount(spark, data_dir):
    segment_rows = rows(modelling.client_segments(spark, data_dir))
    _, counts, amounts, night_shares, labels = np.array(segment_rows).T
    features = np.column_stack([np.log(counts), amounts, night_shares])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_centroid = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert np.mean(nearest_centroid == labels) >= 0.95
    assert list(centroids[:, 1]) == sorted(centroids[:, 1])


@pytest.mark.parametrize("distinct", [1, 3])
def test_segment_count_is_capped_by_distinct_profiles(spark, distinct):
    schema = "client_id bigint, trx_count bigint, avg_amount double, night_share double"
    profiles_df = create_df(
        spark, schema, [(n, 4, 0.1 + n % distinct, 0.5) for n in range(9)]
    )
    segments_df = segments.with_segment(profiles_df, 5).select("client_id", "segment")
    assert_rows_equal(segments_df, [(n, n % distinct) for n in range(9)])


def test_injected_anomalies_rank_first_with_expected_reasons(spark, tmp_path):
    rng = random.Random(5)

    def make_transaction(trx_id, client, **overrides):
        defaults = {
            "trx_datetime": at(
                trx_id // 20 * 86400 + rng.randrange(9 * 3600, 15 * 3600)
            ),
            "terminal_id": rng.choice([client, 99]),
            "trx_amount": round(rng.uniform(20, 30), 2),
        }
        return {"trx_id": trx_id, "client_id": client, **defaults, **overrides}

    outliers = [make_transaction(3000, 1, trx_amount=250.0, terminal_id=None)]
    outliers += [make_transaction(3001, 2, terminal_id=7)]
    outliers += [
        make_transaction(3002 + n, 3, trx_datetime=at(12 * 3600 + n)) for n in range(4)
    ]
    input_dir = write_tables(
        tmp_path,
        card_transactions=[make_transaction(n, n % 20) for n in range(2000)]
        + outliers
        + [{"trx_id": -1}],
        cardholders=[(client, 20.0 * client, 0.0) for client in range(20)],
        # Terminal 99 is an online merchant located far from every cardholder.
        terminals=[(terminal, 20.0 * terminal, 1.0) for terminal in [*range(20), 99]],
    )
    scored_df = modelling.unsupervised_anomaly_scores(spark, input_dir)
    ranked = rows(scored_df.select("anomaly_rank", "trx_id", "main_reason"))
    assert [rank for rank, _, _ in ranked] == list(range(1, 2008))
    assert {trx_id: reason for _, trx_id, reason in ranked[:6]} == {
        3000: "card_amount",
        3001: "place",
        **dict.fromkeys(range(3002, 3006), "burst"),
    }
    assert (-1, "none") in [row[1:] for row in ranked]


def test_burst_rarity_increases_with_burst_size(spark, tmp_path):
    bursts = [(0, 1)] * 60 + [(0, 2)] * 120 + [(day * 86400, 3) for day in range(100)]
    transactions = [
        (n, at(second), client, 1, 10.0) for n, (second, client) in enumerate(bursts)
    ]
    input_dir = write_tables(
        tmp_path, card_transactions=transactions, cardholders=[], terminals=[]
    )
    scored_df = modelling.unsupervised_anomaly_scores(spark, input_dir)
    rarity = dict(rows(scored_df.select("client_id", "burst_rarity")))
    assert rarity[2] > rarity[1] > rarity[3]


def test_top_anomalies_have_high_fraud_lift_without_using_labels(spark, sample_dir):
    table_names = ("labelled_history", "cardholders", "terminals")
    history_df, *dimension_dfs = [
        read_table(spark, sample_dir, name) for name in table_names
    ]
    ranked = rows(
        anomalies.compute_anomaly_scores(
            history_df.select(*TRANSACTION_SCHEMA), *dimension_dfs
        )
    )
    fraud_ids = {
        trx_id for (trx_id,) in rows(history_df.where("is_fraud = 1").select("trx_id"))
    }
    is_fraud = [row[0] in fraud_ids for row in ranked]
    assert np.mean(is_fraud[: len(is_fraud) // 100]) > 5 * np.mean(is_fraud)


def get_latest_messages(data_dir, columns, required_fields):
    query = f"""
        SELECT {columns} FROM {DECODED_MESSAGES}
        WHERE {" AND ".join(f"{field} IS NOT NULL" for field in required_fields)}
        QUALIFY row_number() OVER (PARTITION BY trx_id ORDER BY msg_offset DESC) = 1"""
    return fetch_sql_rows(data_dir, query)


def test_upsert_serves_latest_scorable_message(spark, data_dir, tmp_path):
    required_fields = ["trx_id", "trx_amount", "is_fraud"]
    columns = f"""trx_id, {format_epoch_millis("trx_datetime")}, client_id, terminal_id, trx_amount,
        trx_seconds, on_night, ingested_at, is_fraud"""
    expected = get_latest_messages(data_dir, columns, required_fields)
    served_df = live.score_stream_upsert(spark, data_dir, str(tmp_path))
    assert_rows_equal(served_df.drop("prediction"), [row[:-1] for row in expected])
    predictions = dict(rows(served_df.select("trx_id", "prediction")))
    assert all(predictions[row[0]] == row[-1] for row in expected if row[-1] in (0, 1))

    reject_filter = " OR ".join(f"{field} IS NULL" for field in required_fields)
    expected_rejects = fetch_sql_rows(
        data_dir, f"SELECT msg_offset FROM {DECODED_MESSAGES} WHERE {reject_filter}"
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "rejects")).select("msg_offset"),
        expected_rejects,
    )


def test_label_free_scoring_keeps_latest_probability(spark, awkward_dir):
    coefs = fit_reference_logistic(*examples(awkward_dir))
    columns = "trx_id, msg_offset, trx_amount"
    latest_messages = get_latest_messages(
        awkward_dir, columns, ["trx_id", "trx_amount"]
    )
    expected = [(*row, *verdict(coefs, row[-1])) for row in latest_messages]
    assert_rows_equal(
        live.stream_score_without_label(spark, awkward_dir), expected, TOLERANCE
    )
