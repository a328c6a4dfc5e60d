"""Helpers for running vectorised code in Spark tasks, on Arrow batches of bounded byte size."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct

from tillwatch.llm.arrays import lengths_to_offsets
from tillwatch.session import get_shuffle_partitions

# Vectorised code needs a few dozen bytes of working memory per byte of input.
SLICE_BYTES = 2 * 2**20

Batches = Iterator[pa.RecordBatch]


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def document_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches into slices whose first column holds at most ``max_bytes``.

    A row that exceeds the limit on its own is yielded as a single-row slice.
    """
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch.column(0)).fill_null(0).to_numpy()
        )
        start = 0
        while start < len(batch):
            end_within_limit = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
            )
            end = max(end_within_limit, start + 1)
            yield batch.slice(start, end - start)
            start = end


def split_by(
    batch: pa.RecordBatch, column: str
) -> Iterator[tuple[object, pa.RecordBatch]]:
    """Yield each distinct value of ``column`` with its rows. The column must not contain nulls."""
    for value in pc.unique(batch[column]):
        yield value.as_py(), batch.filter(pc.equal(batch[column], value))


def struct_column(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.record_batch(fields).to_struct_array()


def make_arrow_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as a UDF. Its first argument must be string or binary.

    ``func`` is broadcast, so any model it holds must be of bounded size. Each worker loads it
    once, so anything it caches is reused by later tasks on that worker.
    """
    add_package_to_worker_path(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    @arrow_udf(return_type)
    def apply_to_slices(arguments: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            map(pa.RecordBatch.from_struct_array, arguments), max_bytes
        ):
            yield broadcast_func.value(*batch.columns)

    return lambda *columns: apply_to_slices(struct(*columns))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of record batches."""
    add_package_to_worker_path(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    add_package_to_worker_path(df.sparkSession)
    repartitioned = df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    return repartitioned.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's location on the driver to the Python workers' ``PYTHONPATH``.

    This is sufficient on a single machine or a shared filesystem. Otherwise, install the package
    on the workers or use ``--py-files``.
    """
    environment = spark.sparkContext.environment
    existing_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    root = str(Path(__file__).resolve().parents[2])
    if root not in existing_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*existing_paths, root])
