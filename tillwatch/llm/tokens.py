"""Encode documents as token IDs using a ``tokenizers`` vocabulary file.

Token IDs are serialized as little-endian unsigned 32-bit integers, which training code can
memory-map directly.
"""

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillwatch.llm.arrays import (
    ragged_to_binary,
    binary_to_ragged,
    ragged_to_list_array,
    lengths_to_offsets,
)
from tillwatch.llm.words import WordCache, Words

ID_TYPE = np.dtype("<u4")

# Encoding needs little working memory, and larger slices benefit more from word deduplication.
ENCODING_SLICE_BYTES = 4 * 2**20

# Per-worker size limit for the word-to-token-ID cache.
ID_CACHE_BYTES = 40 * 2**20

_WORDS_PER_CALL = 32
_WHITESPACE_PROBE = " One,  two's\tthree.\n\n(4 5) \x0b\x0csix\r\n"


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path to vocabulary file ``name`` in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class DocumentEncoder:
    """Encodes each text without special tokens and appends ``end_id``.

    A tokenizer that discards whitespace encodes words independently, so each distinct word is
    encoded once and cached. This produces the same token IDs many times faster. Other tokenizers
    are run on the full text.
    """

    def __init__(self, path: str, end_id: int):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.end_id = end_id
        self.id_count = max(*self._tokenizer.get_vocab().values(), end_id) + 1
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe_text = " ".join([_WHITESPACE_PROBE, *added_tokens])
        words = _pre_tokenize(pa.array([probe_text]))
        per_word_ids = words.expand(self._encode_words(words.distinct.to_pylist()))[0]
        ignores_whitespace = np.array_equal(per_word_ids, self._encode_text(probe_text))
        self._word_ids = (
            WordCache(self._encode_words, ID_CACHE_BYTES)
            if ignores_whitespace
            else None
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts as a ragged array of ``(token_ids, offsets)``."""
        if self._word_ids:
            words = _pre_tokenize(texts)
            token_ids, offsets = words.expand(self._word_ids(words.distinct))
        else:
            encoded = [self._encode_text(text) for text in texts.to_pylist()]
            token_ids = np.concatenate(encoded)
            offsets = lengths_to_offsets(np.array([*map(len, encoded)]))
        return np.insert(token_ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_text(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        )

    def _encode_words(self, words: list[str]) -> pa.Array:
        token_ids, word_indices = [], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            token_ids += encoding.ids
            word_indices += [start + word_index for word_index in encoding.word_ids]
        lengths = np.bincount(np.array(word_indices, np.int64), minlength=len(words))
        return ragged_to_list_array(
            np.array(token_ids, ID_TYPE), lengths_to_offsets(lengths)
        )


def _pre_tokenize(texts: pa.Array) -> Words:
    """Split on whitespace, and between an ASCII letter and a following comma or period.

    This avoids re-encoding most words for each trailing punctuation mark.
    """
    data, offsets = binary_to_ragged(texts)
    punct_positions = (
        np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    )
    prev_lower = data[punct_positions - 1] | 0x20
    split_points = punct_positions[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))]
    spaced_texts = ragged_to_binary(
        np.insert(data, split_points, ord(" ")),
        offsets + split_points.searchsorted(offsets),
    )
    return Words.of(spaced_texts.view(pa.string()))
