import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    unpack_token_ids,
    make_edge_case_documents,
)
from tests.support import get_executed_plan, fetch_sql_rows
from tillwatch.llm import differencing, plans
from tillwatch.llm.packing import PackingSettings, Piece, pack_documents, pack_pool


def group_contiguous_pieces(pieces, key, order):
    """Group pieces by ``key``, asserting that each group is contiguous when sorted by ``order``."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[order]):
        assert piece[order] == sum(previous.length for previous in groups[piece[key]])
        groups[piece[key]].append(piece)
    return groups


def sequence_lengths(pieces):
    sequences = group_contiguous_pieces(pieces, "sequence_id", "offset").values()
    return [sum(piece.length for piece in sequence) for sequence in sequences]


def test_differencing_matches_hand_computed_partitions():
    sizes = [8, 7, 6, 5, 4]
    assert [load for load, _ in differencing.partition(sizes, 2)] == [14, 16]
    assert [load for load, _ in differencing.partition(sizes, 3)] == [8, 11, 11]


def test_fit_adds_bins_until_none_exceeds_capacity():
    assert len(differencing.fit([8, 7, 6, 5, 4], 16)) == 2
    assert len(differencing.fit([8, 7, 6, 5, 4], 15)) == 3
    assert len(differencing.fit([6] * 10, 10)) == 10
    with pytest.raises(ValueError, match="larger than the capacity"):
        differencing.fit([11], 10)


@given(st.lists(st.integers(1, 70), max_size=40), st.integers(1, 32), st.integers(0, 2))
def test_pack_pool_assigns_each_token_to_exactly_one_window(lengths, capacity, trims):
    pool = [
        Piece(doc_id, length, 0, np.arange(length))
        for doc_id, length in enumerate(lengths)
    ]
    windows = pack_pool(pool, PackingSettings(capacity, trims))
    pieces = [piece for window in windows for piece in window]
    assert all(
        0 < sum(len(piece.ids) for piece in window) <= capacity for window in windows
    )
    assert all(piece.ids[0] == piece.start for piece in pieces)
    packed_tokens = sorted(
        (piece.doc_id, token) for piece in pieces for token in piece.ids
    )
    assert packed_tokens == [
        (piece.doc_id, token) for piece in pool for token in piece.ids
    ]
    assert trims or all(piece.start % capacity == 0 for piece in pieces)


@pytest.mark.parametrize("length", [700, 1100, 1500])
def test_padding_is_low_for_hard_to_pack_uniform_lengths(length):
    pool = [Piece(doc_id, length, 0, np.zeros(length)) for doc_id in range(400)]
    assert 400 * length > 0.97 * 2048 * len(pack_pool(pool, PackingSettings()))


def test_packs_edge_cases_without_losing_tokens(spark, encoder, library_ids):
    pieces = pack_documents(
        make_edge_case_documents(spark), encoder, PackingSettings(64, pool_tokens=300)
    ).collect()
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 64
    assert sum(lengths) == sum(len(library_ids(row[1])) for row in EDGE_CASE_ROWS)
    unique_id_pieces = [
        piece for piece in pieces if piece.doc_id in range(len(EDGE_CASE_TEXTS))
    ]
    for doc_id, doc_pieces in group_contiguous_pieces(
        unique_id_pieces, "doc_id", "start"
    ).items():
        assert unpack_token_ids(
            b"".join(piece.ids for piece in doc_pieces)
        ) == library_ids(EDGE_CASE_TEXTS[doc_id])


def test_packs_sample_data_with_low_padding_and_no_shuffle(
    spark, sample_dir, library_ids
):
    packed = plans.packed_sequences(spark, sample_dir)
    assert "Exchange" not in get_executed_plan(packed)
    pieces = packed.collect()
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 2048
    assert sum(lengths) > 0.98 * 2048 * len(lengths)
    pieces_by_doc = group_contiguous_pieces(pieces, "doc_id", "start")
    for doc_id, text in fetch_sql_rows(
        sample_dir, "SELECT doc_id, text FROM documents"
    ):
        ids, doc_pieces = np.array(library_ids(text), "<u4"), pieces_by_doc[doc_id]
        assert (
            doc_pieces[-1].start + doc_pieces[-1].length
            == doc_pieces[0].doc_tokens
            == len(ids)
        )
        assert all(
            zlib.crc32(ids[p.start : p.start + p.length]) == p.ids_crc32
            for p in doc_pieces
        )
