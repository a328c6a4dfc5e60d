import random
from itertools import combinations

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
    mutate_words,
)
from tests.support import assert_matches_sql, assert_rows_equal
from tests.test_executor_loss import simulate_executor_loss
from tillwatch.llm import plans, plans_sql
from tillwatch.llm.jaccard_join import drop_near_duplicates, jaccard_join


def brute_force_jaccard_join(rows, width, percent):
    """Compare all pairs and return each row's id, shingle count, component id and degree."""
    word_lists = [(row[1] or "").encode().lower().split() for row in rows]
    start_ranges = [
        range(max(len(words) - width + 1, bool(words))) for words in word_lists
    ]
    shingles = [
        {tuple(words[n : n + width]) for n in starts}
        for words, starts in zip(word_lists, start_ranges)
    ]
    components = [{n} for n in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    member_ids = [
        {rows[member][0] for member in component} - {None} for component in components
    ]
    component_ids = [min(ids, default=None) for ids in member_ids]
    return [
        (row[0], len(shingles[n]), component_ids[n], degrees[n])
        for n, row in enumerate(rows)
    ]


def make_numbered_words(start, end):
    return " ".join(f"w{number}" for number in range(start, end))


def test_near_duplicate_groups_match_sql_on_sample_data(spark, sample_dir):
    groups = plans.near_duplicate_groups(spark, sample_dir)
    assert_matches_sql(groups, sample_dir, plans_sql.NEAR_DUPLICATE_GROUPS)


def test_small_tiles_match_brute_force_on_clusters_chains_and_edge_cases(spark):
    cluster = [
        mutate_words(generate_text(10, 120), seed, seed % 4) for seed in range(150)
    ]
    chain = [make_numbered_words(start, start + 100) for start in range(0, 100, 10)]
    # Similarity to the first text is exactly 80% for the second and just below that for the third.
    boundary = [
        make_numbered_words(1000, 1104),
        make_numbered_words(1000, 1084),
        make_numbered_words(1021, 1104),
    ]
    # Two texts with the same profile that both match a third text but not each other.
    same_profile = [
        make_numbered_words(2000, 2104),
        *(
            f"{make_numbered_words(2000, 2104)} {generate_text(n, 20)}"
            for n in (11, 12)
        ),
    ]
    edge_variants = [
        "ONE",
        "one two three",
        "É",
        "é",
        mutate_words(generate_text(1, 30_000), 0, 50),
    ]
    extra_rows = list(
        enumerate(
            [*cluster, *chain, *boundary, *same_profile, *edge_variants], start=100
        )
    )
    actual = jaccard_join(
        make_edge_case_documents(spark, extra_rows), tile_sets=16
    ).drop("is_first", "row_key")
    assert_rows_equal(
        actual, brute_force_jaccard_join([*EDGE_CASE_ROWS, *extra_rows], 5, 80)
    )


def test_dense_random_sets_match_brute_force_despite_executor_loss(spark, monkeypatch):
    original_write = DataFrame.write.fget
    write_with_executor_loss = property(
        lambda df: simulate_executor_loss(spark) or original_write(df)
    )
    monkeypatch.setattr(DataFrame, "write", write_with_executor_loss)
    rng = random.Random(4)
    token_sets = (rng.sample(range(30), rng.randint(1, 14)) for _ in range(250))
    rows = [
        (doc_id, " ".join(map(str, tokens))) for doc_id, tokens in enumerate(token_sets)
    ]
    actual = jaccard_join(documents(spark, rows), width=1, percent=55, tile_sets=32)
    assert_rows_equal(
        actual.drop("is_first", "row_key"), brute_force_jaccard_join(rows, 1, 55)
    )


def test_keeps_one_document_per_group_and_all_documents_without_words(spark):
    docs = make_edge_case_documents(
        spark, [(50, generate_text(2) + " more"), (51, generate_text(4).upper())]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = {row[:2] for row in EDGE_CASE_ROWS} - {
        (None, generate_text(2)),
        (2**63 - 1, generate_text(4)),
    }
    expected |= {(50, generate_text(2) + " more"), (51, generate_text(4).upper())}
    assert_rows_equal(deduplicated.select("doc_id", "text"), expected)


@pytest.mark.parametrize(("width", "percent"), [(0, 80), (5, 0), (5, 101)])
def test_rejects_invalid_parameters(no_documents, width, percent):
    with pytest.raises(ValueError, match="width"):
        jaccard_join(no_documents, width, percent)
