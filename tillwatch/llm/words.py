"""Dictionary-encode the words in a batch of texts, so expensive work runs once per distinct word."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillwatch.llm.arrays import (
    binary_to_ragged,
    hash_to_bucket,
    lengths_to_offsets,
    segment_sum,
    rolling_hashes,
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words, where text ``i`` is ``distinct[index[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split texts on ASCII whitespace (U+0020 and U+0009 to U+000D)."""
        words = cls.from_lists(pc.ascii_split_whitespace(texts))
        return words.where(pc.binary_length(words.distinct).to_numpy() > 0)

    @classmethod
    def from_lists(cls, word_lists: pa.Array) -> Self:
        """Build from a list array with one list of words per text."""
        return cls.from_runs(
            word_lists.flatten(),
            lengths_to_offsets(pc.list_value_length(word_lists).to_numpy()),
        )

    @classmethod
    def from_runs(cls, words: pa.Array, offsets: np.ndarray) -> Self:
        """Build from a flat array of words and per-text offsets."""
        encoded = pc.dictionary_encode(words)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def where(self, mask: np.ndarray) -> "Words":
        """Filter each text's words by ``mask``, which has one boolean per distinct word."""
        occurrence_mask = mask[self.index]
        return Words(
            self.distinct,
            self.index[occurrence_mask],
            lengths_to_offsets(segment_sum(occurrence_mask, self.offsets)),
        )

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of every word occurrence, in text order."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.index]

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which has one row per distinct word, over the words in each text."""
        return segment_sum(values.take(self.index, axis=0), self.offsets)

    def expand(self, value_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Replace each word with its list of values and concatenate the lists per text.

        ``value_lists`` has one list per distinct word. Returns a ragged ``(values, offsets)`` array.
        """
        expanded = value_lists.take(self.index)
        return expanded.values.to_numpy(), expanded.offsets.to_numpy()[
            self.offsets
        ].astype(np.int64)


def character_ngrams(
    words: pa.Array, sizes: Iterable[int], n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, yield a ragged array of the hash buckets of each word's character n-grams.

    Words are padded with a space on both sides to mark their boundaries.
    """
    padded = pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
    concatenated = binary_to_ragged(padded)[0].tobytes().decode()
    code_points = np.frombuffer(concatenated.encode("utf-32-le"), "<u4")
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    for size in sizes:
        hashes, ngram_offsets = rolling_hashes(code_points, offsets, size)
        yield hash_to_bucket(hashes, n_buckets), ngram_offsets


class WordCache:
    """Caches the result of ``compute`` per word, in about ``max_bytes`` of Arrow arrays.

    When full, it evicts the most recently added half, since frequent words tend to appear early.
    """

    def __init__(self, compute: Callable[[list[str]], pa.Array], max_bytes: int):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._values = compute([])

    @classmethod
    def of(
        cls, function: Callable[[str], object], kind: pa.DataType, max_bytes: int
    ) -> Self:
        """Create a cache for a function that takes a single word."""
        return cls(partial(_map_words, function, kind), max_bytes)

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the value for each word, computing cache misses. ``words`` must be distinct."""
        words = words.cast(pa.string())
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        uncached_words = words.take(misses)
        computed = self._compute(uncached_words.to_numpy(zero_copy_only=False).tolist())
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._values = pa.concat_arrays([self._values, computed])
        values = self._values.take(cache_indices)
        if self._words.nbytes + self._values.nbytes > self._max_bytes:
            midpoint = len(self._words) // 2
            self._words, self._values = self._words[:midpoint], self._values[:midpoint]
        return values


def _map_words(
    function: Callable[[str], object], kind: pa.DataType, words: list[str]
) -> pa.Array:
    return pa.array(map(function, words), kind)
