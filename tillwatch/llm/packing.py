"""Pack tokenized documents into training sequences using multiway differencing.

Documents longer than a sequence are first split into full sequences. Their remainders and all
shorter documents become bin-packing items. These are buffered into pools of about ``pool_tokens``,
and each pool is divided into sequences of near-equal length. Packing is local to each partition,
so no tokens are shuffled.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tillwatch.llm import differencing
from tillwatch.llm.arrays import ragged_to_binary, lengths_to_offsets
from tillwatch.llm.tasks import (
    Batches,
    document_id,
    map_batches,
    slice_batches,
    sanitized_text,
)
from tillwatch.llm.tokens import ENCODING_SLICE_BYTES, DocumentEncoder

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long"
)

# A sequence id is the partition id followed by a per-partition counter of this many bits.
_SEQUENCE_BITS = 32

# Each document counts as at least this many tokens, which bounds the number of items per pool.
_MIN_POOL_SHARE = 32


@dataclass(frozen=True)
class PackingSettings:
    """Settings for sequence length and padding reduction.

    Differencing balances poorly when items are large, so a trial packing is run first. If the
    fraction of overflowing tokens exceeds ``tolerance``, the overflow is split off into small items,
    up to ``trims`` times. On web-like text, one trim splits about 10% of documents and more than
    halves the padding. With ``trims=0``, only documents longer than ``capacity`` are split.
    """

    capacity: int = 2048
    trims: int = 4
    tolerance: float = 0.005
    pool_tokens: int = 2_000_000

    def __post_init__(self):
        if self.capacity < 1:
            raise ValueError(f"capacity must be at least 1, got {self.capacity}")


class Piece(NamedTuple):
    """A contiguous span of token ids from one document."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first ``length`` token ids and the remainder."""
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


def pack_documents(
    docs_df: DataFrame,
    encoder: DocumentEncoder,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Tokenize and pack documents into one row per piece, with its document and sequence offsets.

    The columns are ``doc_id``, ``start``, ``length``, ``ids``, ``doc_tokens``, ``sequence_id`` and
    ``offset``. Every token belongs to exactly one piece, and a sequence's pieces are contiguous and
    in the same partition. An empty text yields only the end token. Duplicate rows are each packed
    separately.
    """
    broadcast_encoder = docs_df.sparkSession.sparkContext.broadcast(encoder)

    def pack_partition(batches: Batches) -> Batches:
        sequence_ids = count(TaskContext.get().partitionId() << _SEQUENCE_BITS)
        for pool in _iter_pools(
            _encode_documents(batches, broadcast_encoder.value), settings.pool_tokens
        ):
            yield _build_piece_batch(pack_pool(pool, settings), sequence_ids)

    # Sort so that a retried task sees its rows in the same order.
    sorted_df = docs_df.select(sanitized_text(), document_id()).sortWithinPartitions(
        "doc_id", "text"
    )
    return map_batches(sorted_df, pack_partition, _PIECE_SCHEMA)


def pack_pool(
    documents: Iterable[Piece], settings: PackingSettings
) -> list[list[Piece]]:
    """Split and pack documents into sequences of at most ``settings.capacity`` tokens."""
    sequences, items = [], []
    for piece in documents:
        while len(piece.ids) >= settings.capacity:
            full_piece, piece = piece.cut(settings.capacity)
            sequences.append([full_piece])
        if len(piece.ids):
            items.append(piece)
    for _ in range(settings.trims):
        trimmed, overflow = _trim_overflow(items, settings.capacity)
        if _total_tokens(overflow) <= settings.tolerance * _total_tokens(items):
            break
        items = trimmed + overflow
    bins = differencing.fit([len(item.ids) for item in items], settings.capacity)
    return sequences + [[items[i] for i in indices] for _, indices in bins]


def _total_tokens(pieces: list[Piece]) -> int:
    return sum(len(piece.ids) for piece in pieces)


def _trim_overflow(
    items: list[Piece], capacity: int
) -> tuple[list[Piece], list[Piece]]:
    """Pack into the minimum number of bins and split each bin's overflow off its largest item."""
    sizes = [len(item.ids) for item in items]
    trimmed, overflow = list(items), []
    for load, indices in differencing.partition(sizes, -(-sum(sizes) // capacity)):
        largest = max(indices, key=sizes.__getitem__)
        if 0 < load - capacity < sizes[largest]:
            trimmed[largest], excess = items[largest].cut(
                sizes[largest] - (load - capacity)
            )
            overflow.append(excess)
    return trimmed, overflow


def _encode_documents(batches: Batches, encoder: DocumentEncoder) -> Iterator[Piece]:
    for batch in slice_batches(batches, ENCODING_SLICE_BYTES):
        ids, offsets = encoder(batch["text"])
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(), np.split(ids, offsets[1:-1])
        ):
            yield Piece(doc_id, len(token_ids), 0, token_ids)


def _iter_pools(documents: Iterable[Piece], pool_tokens: int) -> Iterator[list[Piece]]:
    pool, n_tokens = [], 0
    for document in documents:
        pool.append(document)
        n_tokens += max(document.doc_tokens, _MIN_POOL_SHARE)
        if n_tokens >= pool_tokens:
            yield pool
            pool, n_tokens = [], 0
    if pool:
        yield pool


def _build_piece_batch(
    sequences: list[list[Piece]], sequence_ids: Iterator[int]
) -> pa.RecordBatch:
    doc_ids, doc_tokens, starts, ids = zip(
        *(piece for sequence in sequences for piece in sequence)
    )
    offsets = lengths_to_offsets(np.array([*map(len, ids)]))
    pieces_per_sequence = np.array([*map(len, sequences)])
    sequence_starts = offsets[lengths_to_offsets(pieces_per_sequence)[:-1]]
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "start": np.array(starts),
            "length": np.diff(offsets),
            "ids": ragged_to_binary(np.concatenate(ids), offsets),
            "doc_tokens": np.array(doc_tokens),
            "sequence_id": np.repeat(
                [next(sequence_ids) for _ in sequences], pieces_per_sequence
            ),
            "offset": offsets[:-1] - np.repeat(sequence_starts, pieces_per_sequence),
        }
    )
