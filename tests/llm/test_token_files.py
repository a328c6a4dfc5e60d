from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    unpack_token_ids,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows_equal, rows
from tillwatch.llm.huffman import HuffmanCode, code_lengths
from tillwatch.llm.token_files import read_token_files, write_token_files
from tillwatch.session import temporary_settings


@settings(max_examples=60)
@given(st.lists(st.integers(1, 1000), min_size=1, max_size=6), st.integers(3, 4))
def test_length_limited_prefix_code_is_optimal(counts, max_bits):
    lengths = code_lengths(np.array(counts), max_bits)
    codes = product(range(1, max_bits + 1), repeat=len(counts))
    valid_codes = [code for code in codes if sum(2.0**-bits for bits in code) <= 1]
    assert tuple(lengths) in valid_codes
    assert lengths @ np.array(counts) == (np.array(valid_codes) @ counts).min()


def test_codewords_are_canonical():
    # Token ids 2, 0, 3 and 4 map to codewords 0, 10, 110 and 111.
    bits, checkpoints = HuffmanCode(np.array([2, 0, 1, 3, 3], np.uint8), 2).encode(
        [0, 2, 3, 4]
    )
    assert (bits, checkpoints.tolist()) == (bytes([0b10011011, 0b10000000]), [0, 3])


@given(st.lists(st.integers(0, 39), min_size=1, max_size=200), st.integers(1, 9))
def test_blocks_decode_independently_from_checkpoints(ids, block_size):
    code = HuffmanCode(code_lengths(2 ** np.arange(40), 12), block_size)
    bits, checkpoints = code.encode(np.array(ids))
    assert code.decode(bits, checkpoints, len(ids)).tolist() == ids
    for block_index, checkpoint in enumerate(checkpoints):
        expected = ids[block_index * block_size : (block_index + 1) * block_size]
        assert code.decode(bits, [checkpoint], len(expected)).tolist() == expected


def test_rejects_unencodable_input():
    with pytest.raises(ValueError, match="cannot code 5 ids"):
        code_lengths(np.ones(5, int), 2)
    with pytest.raises(ValueError, match="no code word"):
        HuffmanCode(code_lengths(np.array([0, 4]), 8), 4).encode(np.array([0]))


def test_token_files_contain_all_rows_sorted_by_doc_id(
    spark, tmp_path, encoder, library_ids
):
    extra_rows = [(seed * 37 % 211 + 20, generate_text(seed)) for seed in range(200)]
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            make_edge_case_documents(spark, extra_rows), encoder, str(tmp_path)
        )
    stored = read_token_files(spark, str(tmp_path))
    expected = [
        (row[0], np.array(library_ids(row[1]), "<u4").tobytes())
        for row in EDGE_CASE_ROWS + extra_rows
    ]
    assert_rows_equal(stored.select("doc_id", "ids"), expected)

    doc_ids, starts, lengths, token_ids = zip(
        *sorted(rows(stored), key=lambda row: row[1]), strict=True
    )
    assert list(doc_ids) == [*sorted(doc_ids[:-2]), None, None]
    assert list(lengths) == [len(unpack_token_ids(packed)) for packed in token_ids]
    assert list(starts) == list(accumulate(lengths[:-1], initial=0))
    files = list(tmp_path.glob("*/segments/*.parquet"))
    assert len(files) > 1
    assert sum(file.stat().st_size for file in files) < 2 * sum(lengths)


def test_empty_corpus_round_trip(spark, tmp_path, encoder, no_documents):
    write_token_files(no_documents, encoder, str(tmp_path))
    assert not rows(read_token_files(spark, str(tmp_path)))
