"""Build each document's set of word shingles, ordered by global document frequency, rarest first.

A shingle is a 56-bit hash. Its *token* stores the log-scale bin of its document frequency in the
high bits, so sorting tokens puts rare shingles first. A shingle unique to one document cannot match
anything, so it counts towards the set size but is not stored.

Document frequencies are computed in one request/response round trip. Documents are grouped into
*blocks*. A block sends each distinct hash once, with a count, to the *shard* that owns that hash
range, and receives tokens for the hashes that are shared. This limits skew: however common a
shingle is, its shard receives at most one entry for it per block.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from tillwatch.llm.arrays import (
    ragged_to_binary,
    binary_to_ragged,
    hash_to_bucket,
    factorize,
    ragged_to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    compress_arrays,
    concat_ranges,
    decompress_arrays,
    rolling_hashes,
)
from tillwatch.llm.selection import row_key
from tillwatch.llm.tasks import (
    Batches,
    document_id,
    map_batches,
    map_groups,
    slice_batches,
    sanitized_text,
)
from tillwatch.llm.words import Words
from tillwatch.session import get_shuffle_partitions

_HASH_BYTES = 7
_HASH_BITS = 8 * _HASH_BYTES
_LEVELS_PER_DOUBLING = 3
_TOP_LEVEL = 127

# Target bytes of input text per block and per shard.
_BLOCK_BYTES = 4 * 2**20
_SHARD_BYTES = 6 * 2**20

# A request holds its block's distinct `hashes` starting at index `first`, with counts in `numbers`.
# A response holds tokens instead, with their positions in the block's hashes. A block's inverted
# index maps each hash to its `members`, and passes through a dedicated negative shard id.
_MESSAGE_SCHEMA = (
    "shard long, block long, first long, hashes binary, numbers binary, "
    "members array<struct<doc_id: long, row_key: long>>"
)
_MEMBERS_TYPE = pa.list_(pa.struct({"doc_id": pa.int64(), "row_key": pa.int64()}))
_SHINGLE_SET_SCHEMA = (
    "doc_id long, row_key long, n_shingles long, shared array<long>, profile binary"
)


def build_shingle_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return ``doc_id``, ``row_key``, ``n_shingles``, ``shared`` and ``profile`` per document.

    The profile is a 128-bit digest of the set size and the ``shared`` tokens. Documents with the
    same profile are equally similar to any other document. If a document has too many unique
    shingles to reach a Jaccard similarity of ``percent`` with any other, its profile is null and
    ``shared`` is empty.
    """
    texts = docs.select(sanitized_text(), document_id(), row_key())
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    shards = max(
        -(-total_bytes // _SHARD_BYTES), get_shuffle_partitions(docs.sparkSession)
    )
    # Sort for determinism: a retried task must produce the same blocks.
    sorted_texts = texts.sortWithinPartitions("doc_id", "row_key")
    requests = map_batches(
        sorted_texts,
        partial(_emit_shard_requests, width=width, shards=shards),
        _MESSAGE_SCHEMA,
    )
    responses = map_groups(requests, ["shard"], _build_shard_responses, _MESSAGE_SCHEMA)
    return map_groups(
        responses,
        ["block"],
        partial(_assemble_shingle_sets, percent=percent),
        _SHINGLE_SET_SCHEMA,
    )


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every shingle, including duplicates.

    ASCII letters are lowercased. A text with at least one word but fewer than ``width`` produces a
    single shingle.
    """
    words = Words.of(pc.ascii_lower(texts))
    word_hashes, counts = words.hashes(), words.counts
    lengths = np.where(counts > 0, np.maximum(counts, width), 0)
    offsets = lengths_to_offsets(lengths)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], counts)] = word_hashes
    hashes, shingle_offsets = rolling_hashes(padded, offsets, width)
    return (hashes >> (64 - _HASH_BITS)).view(np.int64), offsets_to_parent_indices(
        shingle_offsets
    )


def _build_inverted_index(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted distinct hashes, their document frequencies and concatenated posting lists."""
    hashes, doc_indices = shingle_hashes(texts, width)
    order = np.argsort(hashes)
    hashes = hashes[order]
    is_new = np.diff(hashes, prepend=-1) > 0
    pairs = np.sort((np.cumsum(is_new) - 1) << 32 | doc_indices[order])
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return hashes[is_new], np.bincount(pairs >> 32), pairs & 0xFFFFFFFF


def _emit_shard_requests(batches: Batches, width: int, shards: int) -> Batches:
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, batch in enumerate(
        slice_batches(batches, _BLOCK_BYTES), first_block_id
    ):
        hashes, counts, doc_indices = _build_inverted_index(batch["text"], width)
        members = (
            batch.select(["doc_id", "row_key"])
            .to_struct_array()
            .cast(_MEMBERS_TYPE.value_type)
        )
        member_list = pa.ListArray.from_arrays([0, len(batch)], members)
        yield _build_message_batch(
            [-1 - block_id],
            [block_id],
            [0],
            [b""],
            [compress_arrays(counts, doc_indices)],
            member_list,
        )

        shard_ids = hash_to_bucket(hashes.view(np.uint64) << (64 - _HASH_BITS), shards)
        starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
        offsets = np.append(starts, len(hashes))
        low_bytes = hashes.view(np.uint8).reshape(-1, 8)[:, :_HASH_BYTES].ravel()
        yield _build_message_batch(
            shard_ids[starts],
            np.full(len(starts), block_id),
            starts,
            ragged_to_binary(low_bytes, offsets * _HASH_BYTES),
            ragged_to_binary(counts.astype(np.int32), offsets),
        )


def _build_shard_responses(requests: pa.Table) -> pa.Table:
    if requests["shard"][0].as_py() < 0:
        return requests
    counts, offsets = binary_to_ragged(requests["numbers"].combine_chunks(), np.int32)
    low_bytes = binary_to_ragged(requests["hashes"].combine_chunks())[0].reshape(
        -1, _HASH_BYTES
    )
    hashes = np.pad(low_bytes, [(0, 0), (0, 8 - _HASH_BYTES)]).view(np.int64).ravel()
    hash_ids = factorize(hashes)[1]
    doc_frequency = np.bincount(hash_ids, counts)[hash_ids]

    shared_indices = np.flatnonzero(doc_frequency > 1)
    levels = np.minimum(
        _LEVELS_PER_DOUBLING * np.log2(doc_frequency[shared_indices]), _TOP_LEVEL
    )
    bounds = np.searchsorted(shared_indices, offsets)
    shard_ids, block_ids, starts = (
        requests[name].to_numpy() for name in ("shard", "block", "first")
    )
    positions = shared_indices + np.repeat(starts - offsets[:-1], np.diff(bounds))
    tokens = ragged_to_binary(
        levels.astype(np.int64) << _HASH_BITS | hashes[shared_indices], bounds
    )
    responses = _build_message_batch(
        shard_ids,
        block_ids,
        starts,
        tokens,
        ragged_to_binary(positions.astype(np.int32), bounds),
    )
    return pa.table(responses).filter(np.diff(bounds) > 0)


def _assemble_shingle_sets(messages: pa.Table, percent: int) -> pa.Table:
    messages = messages.sort_by("shard")
    members = messages["members"][0].values
    responses = messages.slice(1)
    counts, doc_indices = decompress_arrays(messages["numbers"][0].as_py())
    tokens = np.zeros(len(counts), np.int64)
    positions = binary_to_ragged(responses["numbers"].combine_chunks(), np.int32)[0]
    tokens[positions] = binary_to_ragged(
        responses["hashes"].combine_chunks(), np.int64
    )[0]
    tokens = np.repeat(tokens, counts)

    n_shingles = np.bincount(doc_indices, minlength=len(members))
    n_shared = np.bincount(doc_indices[tokens > 0], minlength=len(members))
    is_candidate = (n_shared > 0) & (100 * n_shared >= percent * n_shingles)
    keep_mask = (tokens > 0) & is_candidate[doc_indices]
    tokens, doc_indices = tokens[keep_mask], doc_indices[keep_mask]
    tokens, offsets = tokens[np.lexsort((tokens, doc_indices))], lengths_to_offsets(
        n_shared * is_candidate
    )
    profiles = [
        xxhash.xxh3_128_digest(doc_tokens.tobytes(), size) if len(doc_tokens) else None
        for doc_tokens, size in zip(
            np.split(tokens, offsets[1:-1]), n_shingles.tolist(), strict=True
        )
    ]
    return pa.table(
        {
            "doc_id": members.field("doc_id"),
            "row_key": members.field("row_key"),
            "n_shingles": n_shingles,
            "shared": ragged_to_list_array(tokens, offsets),
            "profile": pa.array(profiles, pa.binary()),
        }
    )


def _build_message_batch(
    shards, block_ids, starts, hashes, numbers, members=None
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "shard": pa.array(shards, pa.int64()),
            "block": pa.array(block_ids, pa.int64()),
            "first": pa.array(starts, pa.int64()),
            "hashes": hashes,
            "numbers": numbers,
            "members": members or pa.nulls(len(shards), _MEMBERS_TYPE),
        }
    )
