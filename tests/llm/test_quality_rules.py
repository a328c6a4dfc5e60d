import math
import random
from collections import Counter, defaultdict
from string import ascii_letters, punctuation

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    rows,
    fetch_sql_rows,
)
from tillwatch.llm import kneser_ney, plans, plans_sql
from tillwatch.llm.quality_rules import (
    STATISTICS,
    QualityThresholds,
    apply_quality_rules,
)


def ngrams(text, order):
    padded = b"\xff" * (order - 1) + text.encode() + b"\xff"
    return [padded[start : start + order] for start in range(len(padded) - order + 1)]


def reference_kneser_ney(texts, order):
    """Fit a textbook interpolated modified Kneser-Ney model and return its probability function."""
    counts = {order: Counter(gram for text in texts for gram in ngrams(text, order))}
    for size in range(order - 1, 0, -1):
        counts[size] = Counter(gram[1:] for gram in counts[size + 1])
    discounts = {}
    counts_by_context = defaultdict(dict)
    for size, ngram_counts in counts.items():
        count_freqs = Counter(ngram_counts.values())
        discounts[size] = [0]
        for n in (1, 2, 3):
            ratio = count_freqs[n] and count_freqs[n + 1] / count_freqs[
                n
            ] * count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2] or 1)
            estimate = n - (n + 1) * ratio
            discounts[size].append(estimate if 0 < estimate < n else n / 2)
        for gram, count in ngram_counts.items():
            counts_by_context[gram[:-1]][gram] = count

    def probability(gram, leave_one_out=False):
        count = counts[len(gram)][gram] - leave_one_out
        discount = discounts[len(gram)]
        backoff_prob = (
            probability(gram[1:], leave_one_out and not count)
            if len(gram) > 1
            else 1 / 256
        )
        context_counts = (counts_by_context[gram[:-1]] | {gram: count}).values()
        backoff_mass = sum(discount[min(n, 3)] for n in context_counts)
        return (
            (count - discount[min(count, 3)] + backoff_mass * backoff_prob)
            / sum(context_counts)
            if any(context_counts)
            else backoff_prob
        )

    return probability


def test_probabilities_are_normalized_for_seen_and_unseen_contexts(spark):
    texts = [generate_text(seed, 30) for seed in range(8)]
    model = kneser_ney.fit_kneser_ney(documents(spark, enumerate(texts)), order=3)
    grams = [
        context + bytes([last])
        for context in (b"ta", b"?a", b"??")
        for last in range(256)
    ]
    query_grams = create_df(
        spark, "gram long, lang string", [(int.from_bytes(gram),) for gram in grams]
    )
    costs = model.costs(
        query_grams.select("gram", kneser_ney.language_key()), leave_one_out=False
    )
    actual = {
        gram: 2 ** (-cost / kneser_ney.UNITS_PER_BIT) for _, gram, cost in rows(costs)
    }
    probability = reference_kneser_ney(texts, 3)
    expected = {int.from_bytes(gram): probability(gram) for gram in grams}
    assert actual == pytest.approx(expected, rel=1e-4)
    assert sum(actual.values()) == pytest.approx(3, rel=1e-4)


def test_leave_one_out_perplexity_matches_reference_when_ngrams_exceed_array_limit(
    spark,
):
    corpus = [
        (n, generate_text(n, 60, language), language)
        for n, language in enumerate(["aa", "cc"] * 9)
    ]
    models = {
        model_language: reference_kneser_ney(
            [text for _, text, language in corpus if language == model_language], 5
        )
        for model_language in ("aa", "cc")
    }
    expected = [
        (
            doc_id,
            -sum(math.log2(models[language](gram, True)) for gram in ngrams(text, 5))
            / 60,
        )
        for doc_id, text, language in corpus
    ]
    results = apply_quality_rules(
        documents(spark, corpus), QualityThresholds(array_ngrams=300)
    )
    assert_rows_equal(
        results.select("doc_id", "log2_perplexity"), expected, tolerance=1e-5
    )


def test_each_rule_rejects_expected_documents(spark):
    rng = random.Random(0)
    # Synthetic low-quality texts: random letters, and a random sequence of the shortest words.
    gibberish = " ".join("".join(rng.choices(ascii_letters, k=6)) for _ in range(60))
    filler = " ".join(rng.choices("ta ko mi ru pa lo ni ke du ti".split(), k=60))
    half_repeated = (
        f"{generate_text(20, 15)} {generate_text(21, 30)} {generate_text(20, 15)}"
    )
    cases = {
        100: (gibberish, "aa", False, False),
        101: (filler, "aa", False, False),
        102: (gibberish, "zz", False, True),
        103: (generate_text(22, 49), "aa", True, False),
        104: (generate_text(22, 50), "aa", False, True),
        105: (half_repeated, "aa", False, True),
        106: (
            half_repeated.replace(generate_text(21, 30), generate_text(21, 29)),
            "aa",
            True,
            False,
        ),
    }
    docs = make_edge_case_documents(
        spark, [(doc_id, *case[:2]) for doc_id, case in cases.items()]
    )
    results = apply_quality_rules(docs).collect()
    by_id = {row.doc_id: row for row in results}
    assert len(results) == len(EDGE_CASE_ROWS) + len(cases)
    assert all(row.kept is not None for row in results)
    for doc_id, case in cases.items():
        assert (by_id[doc_id].base_failed, by_id[doc_id].kept) == case[2:], doc_id
    assert by_id[100].log2_perplexity > by_id[100].band_high
    assert by_id[101].log2_perplexity < by_id[101].band_low
    assert [by_id[0][name] for name in [*STATISTICS, "log2_perplexity"]] == [
        0,
        0,
        0,
        0,
        0,
        None,
    ]
    assert [by_id[8][name] for name in STATISTICS] == [6, 23, 6, 1, 0]


def test_standalone_punctuation_does_not_dilute_perplexity(spark):
    # Synthetic low-quality texts: pipe-delimited keywords, and punctuation with no words.
    keywords = " | ".join(dict.fromkeys(generate_text(40, 200).split()))
    punctuation_only = " ".join(random.Random(0).choices(punctuation, k=200))
    with_dashes = " - ".join(generate_text(seed, 40) for seed in range(50, 55))
    texts = [
        keywords,
        punctuation_only,
        with_dashes,
        *(generate_text(seed, 200) for seed in range(20)),
    ]
    rejected = apply_quality_rules(documents(spark, enumerate(texts))).where("NOT kept")
    reasons = rejected.selectExpr("doc_id", "base_failed", "lowest_quarter > band_high")
    assert_rows_equal(reasons, [(0, False, True), (1, False, True)])


@pytest.mark.parametrize("copied", [0, 50], ids=["common language", "rare language"])
def test_heavily_duplicated_text_does_not_change_results(spark, copied):
    rng = random.Random(0)
    # Synthetic low-quality texts: random letters, and a random sequence of the shortest words.
    gibberish = " ".join("".join(rng.choices(ascii_letters, k=6)) for _ in range(80))
    filler = " ".join(rng.choices("ta ko mi ru pa lo ni ke du ti".split(), k=80))
    texts = [
        (generate_text(n, 80, language), language)
        for n, language in enumerate(["aa"] * 50 + ["cc"] * 7)
    ]
    texts += [(gibberish, "aa"), (filler, "aa"), (texts[copied][0], None)]

    def evaluate_quality(corpus):
        docs = documents(spark, [(doc_id, *text) for doc_id, text in enumerate(corpus)])
        return apply_quality_rules(docs).drop("row_key")

    baseline = evaluate_quality(texts).orderBy("doc_id").collect()
    assert [row.doc_id for row in baseline if not row.kept] == [57, 58]
    duplicates = [(doc_id, *baseline[copied][1:]) for doc_id in range(60, 90)]
    assert_rows_equal(
        evaluate_quality(texts + [texts[copied]] * 30), [*baseline, *duplicates]
    )


def test_single_outlier_quarter_does_not_decide_document_quality(spark):
    rng = random.Random(0)

    # Synthetic low-quality texts: random letters, and a random sequence of the shortest words.
    def generate_gibberish(num_words):
        return " ".join(
            "".join(rng.choices(ascii_letters, k=4)) for _ in range(num_words)
        )

    filler = " ".join(rng.choices("ta ko mi ru pa lo ni ke du ti".split(), k=200))
    texts = [
        f"{generate_text(100, 70)} {generate_gibberish(120)}",
        f"{generate_text(101, 120)} {generate_gibberish(70)}",
        f"{filler} {generate_gibberish(8)}",
        f"{generate_text(102, 170)} {generate_gibberish(30)}",
        *(generate_text(seed, 200) for seed in range(40)),
    ]
    results = (
        apply_quality_rules(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    for row in results[:4]:
        assert not row.base_failed
        assert not row.band_low <= row.log2_perplexity <= row.band_high
        assert (
            row.lowest_quarter <= row.band_high and row.highest_quarter >= row.band_low
        )
    assert results[2].log2_perplexity < results[2].band_low
    assert [row.doc_id for row in results if not row.kept] == [0, 1, 2]


def test_matches_sql_and_keeps_high_quality_documents_on_sample_data(spark, sample_dir):
    results = plans.quality_verdicts(spark, sample_dir)
    statistics = results.select("doc_id", *STATISTICS, "base_failed")
    assert_matches_sql(statistics, sample_dir, plans_sql.TEXT_STATISTICS)
    quality_by_id = dict(
        fetch_sql_rows(sample_dir, "SELECT doc_id, quality FROM labels")
    )
    out_of_band = rows(results.where("NOT base_failed AND NOT kept").select("doc_id"))
    out_of_band_counts = Counter(quality_by_id.get(doc_id) for (doc_id,) in out_of_band)
    assert out_of_band_counts[0] > 5 * out_of_band_counts[1]
    retained_counts = Counter(
        quality_by_id.get(doc_id) for doc_id, *_ in rows(results.where("kept"))
    )
    assert out_of_band_counts[0] > 5 * retained_counts[0]
