"""NumPy helpers for ragged arrays: variable-length segments stored as flat values and offsets.

Segment ``i`` is ``values[offsets[i]:offsets[i + 1]]``, as in Arrow's list and string layouts.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis in 64-bit precision. Empty segments sum to 0."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    nonempty_indices = np.flatnonzero(np.diff(offsets))
    sums[nonempty_indices] = np.add.reduceat(
        values, offsets[nonempty_indices], dtype=dtype
    )
    return sums


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of appearance, and each value's index into them."""
    encoded = pc.dictionary_encode(pa.array(values))
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS, strict=True):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map 64-bit hashes to bucket indices in ``[0, num_buckets)``."""
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32).view(np.int64)


def rolling_hashes(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every sliding window of ``width`` values, returning the hashes and their offsets.

    Windows never cross segment boundaries.
    """
    num_windows = max(len(values) - width + 1, 0)
    hashes = np.full(num_windows, width, np.uint64)
    for step in range(width):
        hashes *= _GOLDEN_RATIO
        hashes += values[step : step + num_windows]
    window_counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return mix64(
        hashes[concat_ranges(offsets[:-1], window_counts)]
    ), lengths_to_offsets(window_counts)


def binary_to_ragged(
    column: pa.Array, dtype: np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """View an Arrow string or binary array as a ragged array of ``dtype``."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def ragged_to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array with one element per segment."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def ragged_to_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.Array:
    """Convert a ragged array to an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def compress_arrays(*arrays: np.ndarray) -> bytes:
    """Compress arrays of non-negative integers for a shuffle or an intermediate table.

    Bytes of equal significance are stored together in planes, so small values compress well.
    """
    header, planes = [len(arrays)], []
    for values in arrays:
        width = (int(values.max(initial=0)).bit_length() + 7) // 8
        header += [len(values), width]
        planes.append(
            values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
        )
    return zstandard.compress(b"".join([np.array(header, "<u4").tobytes(), *planes]), 1)


def decompress_arrays(compressed: bytes) -> list[np.ndarray]:
    """Decompress the output of ``compress_arrays`` into 64-bit integer arrays."""
    data = zstandard.decompress(compressed)
    num_arrays = int.from_bytes(data[:4], "little")
    arrays, offset = [], 4 + 8 * num_arrays
    for length, width in (
        np.frombuffer(data, "<u4", 2 * num_arrays, 4).reshape(-1, 2).tolist()
    ):
        value_bytes = np.zeros((length, 8), np.uint8)
        for plane in range(width):
            value_bytes[:, plane] = np.frombuffer(data, np.uint8, length, offset)
            offset += length
        arrays.append(value_bytes.view("<i8").ravel())
    return arrays
