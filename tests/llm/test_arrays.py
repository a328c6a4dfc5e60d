import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS
from tillwatch.llm import arrays
from tillwatch.llm.tasks import slice_batches
from tillwatch.llm.tokens import DocumentEncoder, vocabulary_path
from tillwatch.llm.words import WordCache, Words

TEXTS = st.lists(
    st.text() | st.text(" \t\n\x0b\x1c\xa0aAΣ'sé.1"), min_size=1, max_size=5
)


def split_by_offsets(values, offsets):
    return [part.tolist() for part in np.split(values, offsets[1:-1])]


@given(st.lists(st.lists(st.integers(0, 2**63 - 1))))
def test_array_compression_round_trip(lists):
    compressed = arrays.compress_arrays(
        *[np.array(values, np.int64) for values in lists]
    )
    assert [values.tolist() for values in arrays.decompress_arrays(compressed)] == lists


def test_empty_segments_sum_to_zero():
    sums = arrays.segment_sum(np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3]))
    assert sums.tolist() == [0, 3, 0, 3, 0]


@given(TEXTS)
def test_words_are_split_on_ascii_whitespace_only(texts):
    words = Words.of(pa.array(["cut off", *texts])[1:])
    decoded_words = np.array(words.distinct.to_pylist(), object)[words.index]
    expected = [[word.decode() for word in text.encode().split()] for text in texts]
    assert split_by_offsets(decoded_words, words.offsets) == expected


def test_slice_batches_limits_size_without_splitting_texts():
    batch = pa.record_batch({"text": ["aa", "", "bb", "c" * 9, "d"]})
    assert [len(part) for part in slice_batches([batch], max_bytes=4)] == [3, 1, 1]


def test_word_cache_returns_correct_values_after_eviction():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words) or pa.array(words, pa.string()), 200
    )
    for start in range(0, 100, 3):
        words = ["0th", *map(str, range(start, start + 6))]
        assert cache(pa.array(words)).to_pylist() == words
    assert cache_misses.count("0th") == 1


@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(encoder, library_ids, texts):
    assert split_by_offsets(*encoder(pa.array(texts))) == [
        library_ids(text) for text in texts
    ]


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    path = vocabulary_path("byte_bpe_50k.json")
    texts = EDGE_CASE_TEXTS[1:-1]
    expected = [
        [*encoding.ids, 7] for encoding in Tokenizer.from_file(path).encode_batch(texts)
    ]
    assert split_by_offsets(*DocumentEncoder(path, 7)(pa.array(texts))) == expected
