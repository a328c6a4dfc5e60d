"""Tests for the corpus pipeline. All documents, including the toxic ones, are synthetic."""

import corpus_pipeline
from tests.llm.corpus import documents, unpack_token_ids, generate_text
from tests.support import create_df, rows
from tillwatch.llm import plans
from tillwatch.workspace import stash

CLEAN_TEXTS = {doc_id: generate_text(doc_id, 120) for doc_id in range(100)}
LOW_QUALITY_TEXTS = {100: None, 101: "too short", 102: "again and again " * 40}
TOXIC_TEXTS = {
    n: f"{generate_text(n, 60)} dolt {generate_text(n + 500, 60)} dolt"
    for n in range(200, 220)
}
EXACT_DUPLICATES = {300: CLEAN_TEXTS[1], 301: CLEAN_TEXTS[2].replace(" ", "\n", 1)}
NEAR_DUPLICATES = {400: CLEAN_TEXTS[3] + " ta", 401: CLEAN_TEXTS[4].capitalize()}


def write_corpus(spark, corpus_dir, texts):
    documents(spark, texts.items()).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = create_df(
        spark, "doc_id long, toxic int", [(n, int(n in TOXIC_TEXTS)) for n in texts]
    )
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_stages_drop_expected_documents_and_pack_the_rest(spark, tmp_path, library_ids):
    remaining = (
        CLEAN_TEXTS
        | LOW_QUALITY_TEXTS
        | TOXIC_TEXTS
        | EXACT_DUPLICATES
        | NEAR_DUPLICATES
    )
    corpus_dir = write_corpus(spark, tmp_path, remaining)
    docs = original = plans.read_documents(spark, corpus_dir)
    *filters, (_, packing) = corpus_pipeline.STAGES
    for (name, stage), removed in zip(
        filters,
        [LOW_QUALITY_TEXTS, TOXIC_TEXTS, EXACT_DUPLICATES, NEAR_DUPLICATES],
        strict=True,
    ):
        docs = stash(stage(spark, docs, corpus_dir))
        remaining = {
            doc_id: text for doc_id, text in remaining.items() if doc_id not in removed
        }
        assert docs.dtypes == original.dtypes
        assert sorted(rows(docs.select("doc_id", "text"))) == sorted(
            remaining.items()
        ), name

    pieces = sorted(
        rows(packing(spark, docs, corpus_dir).select("doc_id", "start", "ids"))
    )
    expected = [token for text in CLEAN_TEXTS.values() for token in library_ids(text)]
    assert unpack_token_ids(b"".join(ids for _, _, ids in pieces)) == expected


def test_downstream_stages_handle_all_null_or_blank_input(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, {1: None, 200: ""})
    docs = documents(spark, [(None, None), (1, None), (1, None), (2, ""), (3, " ")])
    _, *downstream_stages = corpus_pipeline.STAGES
    counts = {
        name: len(rows(stage(spark, docs, corpus_dir)))
        for name, stage in downstream_stages
    }
    assert counts == {"toxicity": 5, "exact_dedup": 2, "near_dedup": 5, "packing": 5}


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert not rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {})))
