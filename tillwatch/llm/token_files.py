"""Store a corpus's token IDs as one Huffman-coded stream, in ascending ``doc_id`` order.

A dataset is a directory with two tables. Parquet is used only as a container, so the files work
on any storage backend and are committed safely when tasks are retried.

``header``
    A single row: ``code_lengths`` (one byte per token ID), ``block_ids``, and ``part_starts``, the
    starting token offset of each partition.
``segments``
    One row per batch of whole documents: its partition (``part``), its token offset within that
    partition (``before``), ``doc_ids``, ``n_tokens``, the encoded ``bits`` and their block
    ``checkpoints``.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, expr, xxhash64

from tillwatch.llm.arrays import (
    ragged_to_binary,
    lengths_to_offsets,
    compress_arrays,
    decompress_arrays,
)
from tillwatch.llm.huffman import HuffmanCode, code_lengths
from tillwatch.llm.tasks import (
    Batches,
    make_arrow_udf,
    document_id,
    map_batches,
    slice_batches,
    sanitized_text,
)
from tillwatch.llm.tokens import ENCODING_SLICE_BYTES, ID_TYPE, DocumentEncoder
from tillwatch.sources.tables import current_version_path, publish_version
from tillwatch.workspace import scratch_space, stash

_HEADER_SCHEMA = "code_lengths binary, block_ids long, part_starts array<long>"
_SEGMENT_SCHEMA = (
    "part long, before long, doc_ids array<long>, n_tokens array<long>, "
    "checkpoints array<long>, bits binary"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

_SEGMENT_BYTES = 2**20

# Tuned for a small number of large rows that are already compressed.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


@scratch_space()
def write_token_files(
    docs: DataFrame,
    encoder: DocumentEncoder,
    path: str,
    max_code_bits: int = 18,
    block_ids: int = 256,
) -> None:
    """Encode all documents and publish them as the next version of the dataset at ``path``.

    The Huffman code is built from corpus-wide token frequencies. An empty text is encoded as just
    the end-of-document token. Rows with a duplicate ``doc_id`` are all written, in a deterministic
    order, and rows with a null ``doc_id`` come last.
    """
    spark = docs.sparkSession
    encode_udf = make_arrow_udf(
        spark, partial(_encode_and_compress, encoder), "binary", ENCODING_SLICE_BYTES
    )
    tokens_df = stash(
        docs.select(encode_udf(sanitized_text()).alias("packed"), document_id())
    )
    bit_lengths = code_lengths(_count_ids(tokens_df, encoder.id_count), max_code_bits)
    sorted_df = tokens_df.orderBy(asc_nulls_last("doc_id"), xxhash64("packed"))
    code = HuffmanCode(bit_lengths, block_ids)
    segments_df = map_batches(
        sorted_df, partial(_encode_segments, code=code), _SEGMENT_SCHEMA
    )

    def write_version(version_path: str) -> None:
        segments_df.write.options(**_PARQUET_OPTIONS).parquet(
            f"{version_path}/segments"
        )
        part_starts = _compute_partition_offsets(
            spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{version_path}/segments")
        )
        header = pa.table(
            {
                "code_lengths": [bit_lengths.tobytes()],
                "block_ids": [block_ids],
                "part_starts": [part_starts],
            }
        )
        spark.createDataFrame(header, _HEADER_SCHEMA).write.parquet(
            f"{version_path}/header"
        )

    publish_version(spark, path, write_version)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset (``start``), ``n_tokens`` and ``ids``."""
    version_path = current_version_path(spark, path)
    header = spark.read.schema(_HEADER_SCHEMA).parquet(f"{version_path}/header").first()
    code = HuffmanCode(np.frombuffer(header.code_lengths, np.uint8), header.block_ids)
    decode = partial(
        _decode_segments, code=code, part_starts=np.array(header.part_starts)
    )
    segments_df = spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{version_path}/segments")
    return map_batches(segments_df, decode, _DOCUMENT_SCHEMA)


def _encode_and_compress(encoder: DocumentEncoder, texts: pa.Array) -> pa.Array:
    token_ids, offsets = encoder(texts)
    return pa.array(
        [
            compress_arrays(doc_tokens)
            for doc_tokens in np.split(token_ids, offsets[1:-1])
        ],
        pa.binary(),
    )


def _decompress_ids(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [
        decompress_arrays(compressed)[0] for compressed in batch["packed"].to_pylist()
    ]


def _count_ids(tokens_df: DataFrame, vocab_size: int) -> np.ndarray:
    def count_partition(batches: Batches) -> Batches:
        partition_counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches):
            partition_counts += np.bincount(
                np.concatenate(_decompress_ids(batch)), minlength=vocab_size
            )
        yield pa.record_batch(
            {
                "id": np.flatnonzero(partition_counts),
                "n": partition_counts[partition_counts > 0],
            }
        )

    partial_counts_df = map_batches(
        tokens_df.select("packed"), count_partition, "id long, n long"
    )
    totals = partial_counts_df.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _encode_segments(batches: Batches, code: HuffmanCode) -> Batches:
    token_offset = 0
    for batch in slice_batches(batches, _SEGMENT_BYTES):
        documents = _decompress_ids(batch)
        n_tokens = [len(token_ids) for token_ids in documents]
        bits, checkpoints = code.encode(np.concatenate(documents))
        yield pa.record_batch(
            {
                "part": [TaskContext.get().partitionId()],
                "before": [token_offset],
                "doc_ids": pa.array(
                    [batch["doc_id"].to_pylist()], pa.list_(pa.int64())
                ),
                "n_tokens": [n_tokens],
                "checkpoints": [checkpoints],
                "bits": [bits],
            }
        )
        token_offset += sum(n_tokens)


def _compute_partition_offsets(segments_df: DataFrame) -> np.ndarray:
    token_count = expr("aggregate(n_tokens, 0L, (total, n) -> total + n)")
    partition_sizes = dict(
        segments_df.groupBy("part").agg(F.sum(token_count)).collect()
    )
    partition_ids = range(max(partition_sizes, default=0))
    return lengths_to_offsets(
        np.array(
            [partition_sizes.get(partition_id, 0) for partition_id in partition_ids],
            np.int64,
        )
    )


def _decode_segments(
    batches: Batches, code: HuffmanCode, part_starts: np.ndarray
) -> Batches:
    for segment in (
        segment for batch in batches for segment in batch.to_struct_array()
    ):
        offsets = lengths_to_offsets(segment["n_tokens"].values.to_numpy())
        checkpoints = segment["checkpoints"].values.to_numpy()
        token_ids = code.decode(segment["bits"].as_py(), checkpoints, offsets[-1])
        segment_start = part_starts[segment["part"].as_py()] + segment["before"].as_py()
        yield pa.record_batch(
            {
                "doc_id": segment["doc_ids"].values,
                "start": segment_start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": ragged_to_binary(token_ids.astype(ID_TYPE, copy=False), offsets),
            }
        )
