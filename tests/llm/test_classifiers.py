"""Tests for the quality classifier, language identification, sampling and fold assignment."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows_equal, create_df, rows, fetch_sql_rows
from tillwatch.llm import language_id, plans, quality_classifier
from tillwatch.llm.training import SampleLimits, in_fold, sample_labelled_documents

LABELS_SCHEMA = "doc_id long, label int"


def test_folds_are_assigned_by_crc32_of_doc_id(spark):
    ids = [0, 1, 2, 3, -7, 2**63 - 1]
    expected = [(n, zlib.crc32(str(n).encode()) % 4 == 1) for n in ids] + [
        (None, False)
    ]
    docs = documents(spark, [(n,) for n in [*ids, None]])
    assert_rows_equal(docs.select("doc_id", in_fold(4, 1)), expected)


def test_sampling_deduplicates_rows_and_skips_null_or_conflicting_labels(spark):
    docs = documents(
        spark, [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (4, None), (None, "e")]
    )
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 0), (None, 1)],
    )
    sample = sample_labelled_documents(docs, labels, SampleLimits(10, 10))
    assert_rows_equal(sample.drop("row_key"), [("a", 1), ("", 0)])


@pytest.mark.parametrize("bound", [SampleLimits(7, 10**6), SampleLimits(1000, 75)])
def test_sampling_respects_row_and_size_limits(spark, bound):
    docs = documents(spark, [(doc_id, "0123456789") for doc_id in range(100)])
    assert (
        sample_labelled_documents(
            docs, docs.selectExpr("doc_id", "1 AS label"), bound
        ).count()
        == 7
    )


def test_quality_score_matches_softmax_of_averaged_embeddings():
    settings = quality_classifier.Settings(buckets=999, steps=50)
    texts = pa.array([generate_text(1), generate_text(2, language="cc"), "", "a a a"])
    examples = quality_classifier.build_examples(texts, [1, 0, 1, 0], settings)
    model = quality_classifier.train_sgd(examples, settings)
    for (buckets, weights, _), score in zip(
        examples, model.score(texts).to_pylist(), strict=True
    ):
        exp_logits = np.exp(
            model.output @ (weights @ model.embeddings[buckets]) + model.bias
        )
        assert score == pytest.approx(exp_logits[1] / exp_logits.sum(), rel=1e-4)


def test_quality_model_recall_on_held_out_documents(spark, sample_dir):
    quality_by_id = dict(
        fetch_sql_rows(sample_dir, "SELECT doc_id, quality FROM labels")
    )
    scored = plans.quality_scores(spark, sample_dir).where("held_out").collect()
    for label in (0, 1):
        predictions = [
            row.predicted for row in scored if quality_by_id.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_quality_model_fits_and_scores_edge_cases(spark):
    docs = make_edge_case_documents(spark)
    labels = create_df(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(20)])
    model = quality_classifier.fit_quality_model(
        docs, labels, quality_classifier.Settings(steps=99)
    )
    scores = [score for _, score in rows(quality_classifier.score_quality(docs, model))]
    assert len(scores) == len(EDGE_CASE_ROWS)
    assert all(0 <= score <= 1 for score in scores)


def test_quality_scores_are_neutral_without_training_data(spark, no_documents):
    model = quality_classifier.fit_quality_model(
        no_documents, create_df(spark, LABELS_SCHEMA, [])
    )
    assert model.score(pa.array(["", "some words"])).to_pylist() == [0.5, 0.5]
    assert not rows(quality_classifier.score_quality(no_documents, model))


@pytest.fixture(scope="module")
def languages(spark):
    training_rows = [
        (n, generate_text(n, 200, language), language)
        for n in range(5)
        for language in SYLLABLES
    ]
    return language_id.fit_language_model(
        make_edge_case_documents(spark, [*training_rows, (9, "123", "digits")])
    )


def test_expectation_maximization_finds_maximum_likelihood_mixture():
    likelihoods = np.random.default_rng(0).random((2, 200)) ** 4 + 1e-3
    grid = np.linspace(0, 1, 1001)
    grid_log_likelihoods = np.log(np.column_stack([grid, 1 - grid]) @ likelihoods).sum(
        axis=1
    )
    proportions, log_likelihood = language_id.estimate_proportions(likelihoods)
    assert proportions[0] == pytest.approx(
        grid[grid_log_likelihoods.argmax()], abs=0.01
    )
    assert log_likelihood == pytest.approx(grid_log_likelihoods.max(), abs=0.01)


def test_estimates_mixed_language_proportions_and_ignores_loanword(languages):
    mixed_text = f"{generate_text(50, 30, 'aa')} {generate_text(51, 70, 'bb')}"
    loanword_text = f"{generate_text(52, 100, 'aa')} {generate_text(53, 1, 'cc')}"
    mixed_result, loanword_result = languages.identify(
        pa.array([mixed_text, loanword_text])
    ).to_pylist()
    assert dict(mixed_result["proportions"]) == pytest.approx(
        {"bb": 0.7, "aa": 0.3}, abs=0.02
    )
    assert (mixed_result["lang_pred"], mixed_result["score"]) == (
        "bb",
        pytest.approx(0.7, abs=0.02),
    )
    assert loanword_result["proportions"] == [("aa", 1.0)]


def test_only_texts_without_letters_are_undetermined(spark, languages):
    assert languages.languages == list(SYLLABLES)
    predictions = language_id.identify_languages(
        make_edge_case_documents(spark), languages
    ).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS)
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        0,
        1,
        2,
        5,
        None,
    }
    assert all(0 <= row.score <= 1 for row in predictions)


def test_language_is_undetermined_without_training_data(no_documents):
    model = language_id.fit_language_model(no_documents)
    assert model.identify(pa.array(["word"])).field("lang_pred").to_pylist() == ["und"]
    assert not rows(language_id.identify_languages(no_documents, model))


def test_rejects_too_many_languages_to_broadcast(spark):
    docs = documents(spark, [(n, "a", str(n)) for n in range(3)])
    with pytest.raises(ValueError, match="max_languages"):
        language_id.fit_language_model(docs, language_id.Settings(max_languages=2))


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    language_by_id = dict(
        fetch_sql_rows(sample_dir, "SELECT doc_id, lang FROM documents")
    )
    predictions = plans.language_mixtures(spark, sample_dir).where("held_out").collect()
    assert (
        np.mean([row.lang_pred == language_by_id[row.doc_id] for row in predictions])
        > 0.98
    )
