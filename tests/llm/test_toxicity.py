"""Tests for toxicity scoring. All insults and misspellings are synthetic test data."""

from collections import Counter
from functools import cache
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    create_df,
    rows,
    fetch_sql_rows,
)
from tillwatch.llm import plans, toxicity
from tillwatch.llm.lexicon import FuzzyLexicon, allowed_edits
from tillwatch.llm.toxic_terms import ToxicTerms
from tillwatch.llm.toxicity import THRESHOLD, ToxicityModel

INSULTS = ["idiot", "moron", "worthless"]


@cache
def distance(a, b):
    if not a or not b:
        return len(a + b)
    substitution_cost = distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(substitution_cost, distance(a[1:], b) + 1, distance(a, b[1:]) + 1)


def assess(model, *texts):
    return model.assess(pa.array(texts)).to_pylist()


@pytest.fixture
def listed():
    return ToxicityModel(ToxicTerms(dict.fromkeys(INSULTS, 1.0)))


@given(
    st.sets(st.text("ab", min_size=1, max_size=11)),
    st.lists(st.text("abc", max_size=12)),
)
def test_fuzzy_lexicon_matches_brute_force_edit_distance(terms, words):
    lexicon = FuzzyLexicon(terms)
    for word in [
        *words,
        *(term[1:] + "c" for term in terms),
        *(f"a{term}" for term in terms),
    ]:
        distances = [(distance(word, term), term) for term in terms]
        candidates = [
            (edits, term) for edits, term in distances if edits <= allowed_edits(term)
        ]
        assert lexicon.match(word) == min(candidates, default=None)


@pytest.mark.parametrize(
    "word", ["IDIOT!!", "idiiot", "1d10t", "id!ot", "m*ron", "wortless"]
)
def test_detects_misspelled_insults(listed, word):
    abusive, harmless = assess(listed, f"go away,you {word}", "go away, you two")
    assert abusive["score"] >= THRESHOLD > harmless["score"]


def test_distinguishes_quoted_terms_from_abuse(listed):
    quoted = ['He wrote "you idiot" on the wall.', "The word idiot comes from Greek."]
    abusive = ["You are an idiot.", '"Fine," then. Idiot.', "I said you idiot."]
    assert all(
        row["quoted"] and row["score"] < THRESHOLD for row in assess(listed, *quoted)
    )
    assert all(row["score"] >= THRESHOLD for row in assess(listed, *abusive))


def test_quote_context_resets_per_text_and_unmatched_quote_does_not_mask_abuse(listed):
    _, second, third = assess(
        listed, 'you said "', "idiot", f'" {generate_text(0, 20)} idiot'
    )
    assert second["plain"] == third["plain"] == 1


def test_fit_learns_lexicon_excluding_duplicate_only_words_and_benign_near_matches(
    spark,
):
    clean = [
        f"{generate_text(n, 20)} boron grumpkinseed {generate_text(n + 500, 20)}"
        for n in range(1, 200)
    ]
    toxic = [
        f"{generate_text(n, 20)} {INSULTS[n % 3]} {generate_text(n + 500, 20)}"
        for n in range(200, 230)
    ]
    duplicates = ["one quaint idiot"] * 20
    stem_variants = [
        f"grump{suffix}" for suffix in ("ers", "ily", "face", "ton", "usses", "head")
    ]
    texts = [*clean, *toxic, *duplicates, *stem_variants]
    labels = [(n, int(n >= len(clean))) for n in range(len(texts))]
    model = toxicity.fit_toxicity_model(
        documents(spark, enumerate(texts)),
        create_df(spark, "doc_id long, label int", labels),
    )
    assert {
        term for term, weight in model.terms.weights.items() if weight > 0.99
    } == set(INSULTS)
    assert "quaint" not in model.terms.weights
    assert model.terms.weigh("grumpwhacker") > 0.9
    benign, misspelled = assess(
        model, "quaint old boron grumpkinseed", "what an idiiot"
    )
    assert misspelled["score"] >= THRESHOLD > benign["score"]


def test_large_vocabulary_retains_all_terms_stems_and_benign_near_matches(spark):
    roots = ["".join(letters) + "zz" for letters in product("abcdefgh", repeat=4)]
    insults = [root + suffix for root in roots for suffix in "wxy"]
    base_terms = [letter * 5 for letter in "klmnop"]
    near_matches = [
        term + chr(0x4E00 + n) for term in base_terms for n in range(17_000)
    ]
    toxic = [f" {n} ".join([*insults, *base_terms]) for n in range(3)]
    clean = [" ".join([*near_matches, "0 1 2 " * 30_000])] * 5
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic) + len(clean))]
    terms = toxicity.fit_toxicity_model(
        documents(spark, enumerate(toxic + clean)),
        create_df(spark, "doc_id long, label int", labels),
    ).terms
    assert (len(terms.weights), len(terms.stems), len(terms.innocent)) == (
        12_294,
        12_288,
        102_000,
    )
    assert terms.weights.keys() == {*insults, *base_terms}
    assert not any(map(terms.weigh, near_matches))


def test_filter_keeps_clean_edge_case_rows_without_shuffle(spark, listed):
    docs = make_edge_case_documents(
        spark,
        [(2**63 - 1, "you idiot"), (None, f"{generate_text(1, 30_000)} you moron")],
    )
    clean_df = toxicity.drop_toxic_documents(docs, listed)
    assert clean_df.dtypes == docs.dtypes
    assert_rows_equal(clean_df.select("doc_id", "text", "lang"), EDGE_CASE_ROWS)
    assert get_executed_plan(clean_df).count("Exchange") == get_executed_plan(
        docs
    ).count("Exchange")


def test_empty_training_set_uses_only_known_terms(spark, no_documents):
    labels = create_df(spark, "doc_id long, label int", [])
    model = toxicity.fit_toxicity_model(
        no_documents, labels, toxicity.Settings(known_terms=["Oaf"])
    )
    assert [row["score"] >= THRESHOLD for row in assess(model, "oaf", "idiot", "")] == [
        1,
        0,
        0,
    ]
    assert not rows(toxicity.score_toxicity(no_documents, model))


def test_predicts_toxicity_on_held_out_documents(spark, sample_dir):
    labels = dict(fetch_sql_rows(sample_dir, "SELECT doc_id, toxic FROM labels"))
    scored = plans.toxicity_scores(spark, sample_dir).where("held_out").collect()
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in scored
    )
    assert confusion_matrix[1, 1] >= 2 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1], 1
    )
