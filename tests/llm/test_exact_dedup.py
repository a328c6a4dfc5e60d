import hashlib

import pytest
from pyspark.sql.functions import col, expr

from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_edge_case_documents
from tests.support import assert_matches_sql, assert_rows_equal, rows
from tillwatch.llm import bloom, plans, plans_sql
from tillwatch.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates


def test_exact_duplicate_groups_match_sql_on_sample_data(spark, sample_dir):
    groups = plans.exact_duplicate_groups(spark, sample_dir)
    assert_matches_sql(groups, sample_dir, plans_sql.EXACT_DUPLICATE_GROUPS)


def test_bloom_filter_finds_all_duplicates_with_few_false_positives(spark):
    # The first 500 values are duplicated across partitions, and -1 within a single partition.
    value = expr("if(id BETWEEN 1000 AND 9999, -1, id % 79500)")
    hashes = spark.range(0, 80_000, 1, 4).select(value.alias("value"))
    is_candidate = bloom.build_duplicate_filter(hashes)(col("value"))
    candidates = {value for (value,) in rows(hashes.where(is_candidate))}
    assert set(range(-1, 500)) <= candidates
    assert len(candidates) < 501 + 700


@pytest.mark.parametrize("filter_bytes", [8, bloom.MAX_FILTER_BYTES])
def test_normalization_only_collapses_whitespace(spark, filter_bytes):
    texts = {
        5: "a b",
        2: "a \t\r\nb",
        9: "a\nb",
        None: "a  b",
        3: " a b",
        4: "A b",
        7: None,
        6: "",
    }
    normalized = {
        5: "a b",
        2: "a b",
        9: "a b",
        None: "a b",
        3: " a b",
        4: "A b",
        7: "",
        6: "",
    }
    groups = {"a b": (2, 4), " a b": (3, 1), "A b": (4, 1), "": (6, 2)}
    expected = [
        (
            doc_id,
            *groups[text],
            doc_id == groups[text][0],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in normalized.items()
    ]
    assert_rows_equal(
        find_exact_duplicates(documents(spark, texts.items()), filter_bytes).drop(
            "row_key"
        ),
        expected,
    )


def test_keeps_one_row_per_text_and_preserves_schema(spark):
    docs = make_edge_case_documents(
        spark, [(doc_id, "one") for doc_id in range(100, 2000)]
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = {row[:2] for row in EDGE_CASE_ROWS} - {(1, ""), (None, None)}
    assert_rows_equal(deduplicated.select("doc_id", "text"), expected)


def test_treats_invalid_utf8_as_replacement_characters(spark):
    docs = spark.sql("VALUES (1, string(x'61ff')), (2, 'a�') AS docs (doc_id, text)")
    assert_rows_equal(
        find_exact_duplicates(docs).select("doc_id", "keep_id"), [(1, 1), (2, 1)]
    )
