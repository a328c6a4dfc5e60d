"""Canonical, length-limited Huffman coding of integer ids.

Code lengths are computed with the Larmore-Hirschberg package-merge algorithm. The lengths fully
define the code: ids are assigned consecutive code words, ordered by length and then by id. Bits are
written most significant first. The bit offset of each block of ids is stored as a checkpoint, so
blocks can be decoded independently and in parallel.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tillwatch.llm.arrays import lengths_to_offsets

# A code word must fit in a 32-bit window after an offset of up to seven bits.
MAX_CODE_BITS = 25


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits``. Unused ids get length 0."""
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(f"cannot code {len(used_ids)} ids in at most {max_bits} bits")
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[used_ids]

    leaf_masks, items = [], leaves[:0]
    for _ in range(max_bits):
        packages = items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([leaves, packages])
        order = np.argsort(merged, kind="stable")
        leaf_masks.append(order < len(leaves))
        items = merged[order]

    # An id's code length is the number of levels where it is selected as a lowest-weight item.
    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(leaf_masks):
        num_selected_leaves = int(is_leaf[:num_selected].sum())
        lengths[used_ids[:num_selected_leaves]] += 1
        num_selected = 2 * (num_selected - num_selected_leaves)
    return lengths


@dataclass(frozen=True)
class HuffmanCode:
    """A canonical Huffman code built from ``lengths``, checkpointed every ``block_ids`` ids."""

    lengths: np.ndarray
    block_ids: int

    @cached_property
    def _longest(self) -> int:
        return int(self.lengths.max(initial=1))

    @cached_property
    def _spans(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids in canonical order, and the number of decoding table entries for each."""
        used_ids = np.flatnonzero(self.lengths)
        sorted_ids = used_ids[np.argsort(self.lengths[used_ids], kind="stable")]
        return sorted_ids, 1 << (
            self._longest - self.lengths[sorted_ids].astype(np.int64)
        )

    @cached_property
    def _code_words(self) -> np.ndarray:
        """The code word for each id, left-aligned in a 64-bit integer."""
        sorted_ids, spans = self._spans
        code_words = np.zeros(len(self.lengths), np.uint64)
        code_words[sorted_ids] = lengths_to_offsets(spans)[:-1].astype(np.uint64) << (
            64 - self._longest
        )
        return code_words

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table from each maximum-length bit pattern to the id whose code prefixes it."""
        sorted_ids, spans = self._spans
        return np.repeat(sorted_ids.astype(np.uint32), spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Encode ``ids``, returning the bitstream and the starting bit offset of each block."""
        lengths = self.lengths[ids]
        if not lengths.all():
            raise ValueError("an id has no code word")
        offsets = lengths_to_offsets(lengths)
        starts = offsets[:-1]
        num_bytes = -(-offsets[-1] // 8)

        # A code word starts in one 32-bit output word and may extend into the next.
        bit_buffers = np.zeros(num_bytes // 4 + 2, np.uint64)
        np.add.at(
            bit_buffers,
            starts >> 5,
            self._code_words[ids] >> (starts & 31).view(np.uint64),
        )
        words = (bit_buffers >> 32).astype(np.uint32)
        words[1:] |= bit_buffers[:-1].astype(np.uint32)
        return (
            words.astype(">u4").tobytes()[:num_bytes],
            starts[:: self.block_ids].copy(),
        )

    def decode(
        self, bitstream: bytes, checkpoints: np.ndarray, count: int
    ) -> np.ndarray:
        """Decode the first ``count`` ids from the blocks starting at ``checkpoints``."""
        # Pad the input because decoding a partial last block reads past the end of the stream.
        padded = bitstream + bytes(4 * self.block_ids + 4)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(np.int64)
        positions = np.array(checkpoints, np.int64)
        ids = np.empty((min(self.block_ids, count), len(positions)), np.uint32)
        for step_ids in ids:
            lookahead = (windows[positions >> 3] << (positions & 7)) & 0xFFFFFFFF
            step_ids[:] = self._table[lookahead >> (32 - self._longest)]
            positions += self.lengths[step_ids]
        return ids.T.ravel()[:count]
