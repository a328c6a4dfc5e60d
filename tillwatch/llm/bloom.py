"""Distributed construction of blocked Bloom filters over a column of 64-bit hashes.

Each hash sets four bits in one 64-bit word. Each task builds two partial filters from its
partition, ``seen`` and ``twice``, which are merged by segment in parallel. A bit is set in the
merged ``twice`` filter if one task set it more than once or if multiple tasks set it. Only filter
bits are shuffled, never input rows.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tillwatch.llm.arrays import hash_to_bucket, mix64
from tillwatch.llm.tasks import Batches, map_batches

# Maximum size of a broadcast filter. Its capacity is about 16 million hashes; exceeding that only
# increases the false positive rate.
MAX_FILTER_BYTES = 32 * 2**20

_BYTES_PER_HASH = 2
_SEGMENT_WORDS = 2**13
_SEGMENT_SCHEMA = "segment int, seen binary, twice binary"

Test = Callable[[Column], Column]
ArrayPredicate = Callable[[pa.Array], pa.Array]


def build_duplicate_filter(
    hashes_df: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> Test:
    """Build a predicate matching every duplicated hash in a single-column DataFrame.

    False positives are possible.
    """
    return to_column_predicate(build_array_duplicate_filter(hashes_df, max_bytes))


def build_membership_filter(
    hashes_df: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> Test:
    """Build a predicate matching every hash in a single-column DataFrame.

    False positives are possible.
    """
    return to_column_predicate(_build_bloom_filter(hashes_df, "seen", max_bytes))


def build_array_duplicate_filter(
    hashes_df: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> ArrayPredicate:
    """Build the ``build_duplicate_filter`` predicate for use on Arrow arrays inside a task."""
    return _build_bloom_filter(hashes_df, "twice", max_bytes)


def to_column_predicate(predicate: ArrayPredicate) -> Test:
    """Wrap an Arrow array predicate in a UDF so that it can be applied to a Column."""
    return arrow_udf(predicate, "boolean")


def _build_bloom_filter(
    hashes_df: DataFrame, filter_column: str, max_bytes: int
) -> ArrayPredicate:
    size = max(min(hashes_df.count() * _BYTES_PER_HASH, max_bytes) // 8, 1)
    partial_filters_df = map_batches(
        hashes_df, partial(_build_partial_filters, size=size), _SEGMENT_SCHEMA
    )
    merged_df = map_batches(
        partial_filters_df.repartition("segment"), _merge, _SEGMENT_SCHEMA
    )
    words = np.zeros(size, np.uint64)
    for segment, compressed in merged_df.select("segment", filter_column).collect():
        words[segment * _SEGMENT_WORDS : (segment + 1) * _SEGMENT_WORDS] = (
            _decompress_bits(compressed)
        )
    broadcast_filter = hashes_df.sparkSession.sparkContext.broadcast(words)

    def might_contain(values: pa.Array) -> pa.Array:
        word_indices, masks = _word_indices_and_masks(_bit_positions(values, size))
        return pa.array((broadcast_filter.value[word_indices] & masks).all(axis=0))

    return might_contain


def _bit_positions(hashes: pa.Array, size: int) -> np.ndarray:
    """Return four bit positions per hash, one in each 16-bit lane of its word."""
    mixed = mix64(hashes.to_numpy())
    lanes = np.arange(4)[:, None]
    return (
        64 * hash_to_bucket(mixed, size)
        + 16 * lanes
        + (mixed.view(np.int64) >> 4 * lanes & 15)
    )


def _word_indices_and_masks(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return positions >> 6, (1 << (positions & 63)).view(np.uint64)


def _build_partial_filters(batches: Batches, size: int) -> Batches:
    seen, seen_twice = np.zeros((2, size), np.uint64)
    for batch in batches:
        positions, counts = np.unique(
            _bit_positions(batch.column(0), size), return_counts=True
        )
        word_indices, masks = _word_indices_and_masks(positions)
        np.bitwise_or.at(
            seen_twice,
            word_indices,
            np.where(counts > 1, masks, seen[word_indices] & masks),
        )
        np.bitwise_or.at(seen, word_indices, masks)
    for segment, start in enumerate(range(0, size, _SEGMENT_WORDS)):
        segment_slice = slice(start, start + _SEGMENT_WORDS)
        if seen[segment_slice].any():
            yield _segment_row(segment, seen[segment_slice], seen_twice[segment_slice])


def _merge(batches: Batches) -> Batches:
    merged = {}
    for row in (row for batch in batches for row in batch.to_pylist()):
        seen, seen_twice = merged.get(row["segment"], (0, 0))
        partial_seen = _decompress_bits(row["seen"])
        merged[row["segment"]] = seen | partial_seen, seen_twice | _decompress_bits(
            row["twice"]
        ) | (seen & partial_seen)
    for segment, (seen, seen_twice) in merged.items():
        yield _segment_row(segment, seen, seen_twice)


def _segment_row(
    segment: int, seen: np.ndarray, seen_twice: np.ndarray
) -> pa.RecordBatch:
    compressed_filters = [
        [zstandard.compress(words.tobytes(), 1)] for words in (seen, seen_twice)
    ]
    return pa.record_batch(
        [pa.array([segment], pa.int32()), *compressed_filters],
        ["segment", "seen", "twice"],
    )


def _decompress_bits(compressed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(compressed), np.uint64)
