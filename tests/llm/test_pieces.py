"""Tests for SentencePiece tokenization and WordPiece counts. Small vocabularies are synthetic."""

import zlib
from functools import cache
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import EDGE_CASE_ROWS, unpack_token_ids, make_edge_case_documents
from tests.support import assert_rows_equal, create_df, rows, fetch_sql_rows
from tillwatch.llm import plans
from tillwatch.llm.sentence_pieces import (
    PieceVocabulary,
    with_decoded_text,
    with_piece_ids,
)
from tillwatch.llm.token_counts import PieceCounter, count_tokens
from tillwatch.llm.tokens import vocabulary_path
from tillwatch.llm.viterbi import Segmenter

PIECES = st.text("abc", min_size=1, max_size=4)


@pytest.fixture(scope="module")
def vocabulary():
    return PieceVocabulary(vocabulary_path(plans.PIECE_VOCABULARY))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=vocabulary_path(plans.PIECE_VOCABULARY))


@given(
    st.dictionaries(PIECES, st.floats(-9, -0.1), min_size=1),
    st.text("abcd", max_size=30),
)
def test_streaming_viterbi_finds_optimal_segmentation(scores, text):
    def score_piece(piece):
        return scores.get(
            piece, min(scores.values()) - 10 if len(piece) == 1 else -np.inf
        )

    @cache
    def best_score(suffix):
        ends = range(1, len(suffix) + 1)
        return max(
            (score_piece(suffix[:end]) + best_score(suffix[end:]) for end in ends),
            default=0,
        )

    pieces = list(Segmenter(scores, merged=False).stream(text))
    assert "".join(pieces) == text
    assert sum(map(score_piece, pieces)) == pytest.approx(best_score(text))


def test_segmenter_emits_pieces_incrementally_on_unbounded_input():
    segmenter = Segmenter(
        {"a": -2.0, "b": -2.0, "c": -2.0, "ab": -1.0, "bc": -1.5}, merged=False
    )
    assert list(islice(segmenter.stream(cycle("abc")), 4)) == ["ab", "c", "ab", "c"]


@given(
    st.lists(
        st.text() | st.text(" \n\r=-theirng.é▁", max_size=80), min_size=1, max_size=4
    )
)
def test_token_ids_match_sentencepiece_and_decode_to_text(vocabulary, library, texts):
    encoded = vocabulary.encode(pa.array(texts))
    assert [
        unpack_token_ids(packed) for packed in encoded.to_pylist()
    ] == library.encode(texts)
    assert vocabulary.decode(encoded).to_pylist() == [
        t.replace("▁", " ").encode() for t in texts
    ]
    exact = vocabulary.encode_checked(pa.array(texts)).field("exact").to_pylist()
    assert exact == ["▁" not in text for text in texts]


def test_edge_cases_round_trip(spark, vocabulary, library, no_documents):
    decoded = with_decoded_text(
        with_piece_ids(make_edge_case_documents(spark), vocabulary), vocabulary
    )
    expected = [
        (doc_id, text or "", np.array(library.encode(text or ""), "<u4").tobytes())
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert_rows_equal(decoded.select("doc_id", "text", "ids"), expected)
    assert not rows(with_piece_ids(no_documents, vocabulary))


def test_decoding_handles_nulls_control_tokens_and_invalid_bytes(
    spark, vocabulary, library
):
    special_ids = [library.bos_id(), library.piece_to_id("<0xFF>"), library.eos_id()]
    encoded = create_df(
        spark, "ids binary", [(None,), (np.array(special_ids, "<u4").tobytes(),)]
    )
    assert_rows_equal(
        with_decoded_text(encoded, vocabulary).select("text"), [("",), ("�",)]
    )


def test_token_ids_match_sentencepiece_on_sample_data(spark, sample_dir, library):
    expected = [
        (
            doc_id,
            len(ids := library.encode(text)),
            zlib.crc32(np.array(ids, "<u4")),
            True,
        )
        for doc_id, text in fetch_sql_rows(
            sample_dir, "SELECT doc_id, coalesce(text, '') FROM documents"
        )
    ]
    assert_rows_equal(plans.sentence_piece_round_trip(spark, sample_dir), expected)


def greedy_count(word, initial_pieces, continuation_pieces):
    """Try the longest piece first, again and again; 0 if none fits."""
    count, pieces = 0, initial_pieces
    while word:
        ends = [end for end in range(min(len(word), 20) + 1) if word[:end] in pieces]
        if not ends:
            return 0
        count, word, pieces = count + 1, word[ends[-1] :], continuation_pieces
    return count


@settings(max_examples=300)
@given(
    st.sets(PIECES | st.just("")),
    st.sets(PIECES),
    st.text("abc", min_size=1, max_size=25),
)
def test_automaton_count_matches_greedy_reference(
    initial_pieces, continuation_pieces, word
):
    for extra in (set(), set("abc")):
        counter = PieceCounter(initial_pieces | extra, continuation_pieces | extra)
        assert counter.count(word) == greedy_count(
            word, initial_pieces | extra, continuation_pieces | extra
        )


def test_from_word_pieces_parses_continuation_prefixes():
    counter = PieceCounter.from_word_pieces(
        ["a", "abcdx", "##b", "##c", "##cdy", "##dz"]
    )
    assert [counter.count(word) for word in ("abcdz", "abcdx", "abcd", "b")] == [
        4,
        1,
        0,
        0,
    ]


def test_counts_edge_case_tokens_without_truncation(spark, vocabulary, no_documents):
    initial_pieces = {piece[1:] for piece in vocabulary.ids if piece.startswith(" ")}
    count_pieces = cache(
        lambda word: greedy_count(word.decode(), initial_pieces, vocabulary.ids)
    )
    expected = []
    for doc_id, text, _ in EDGE_CASE_ROWS:
        counts = [count_pieces(word) for word in (text or "").encode().split()]
        expected.append(
            (doc_id, len(counts), sum(counts) + counts.count(0), counts.count(0))
        )
    counter = PieceCounter.from_sentence_pieces(vocabulary_path(plans.PIECE_VOCABULARY))
    assert_rows_equal(count_tokens(make_edge_case_documents(spark), counter), expected)
    assert not rows(count_tokens(no_documents, counter))
