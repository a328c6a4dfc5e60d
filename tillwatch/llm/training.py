"""Holdout folds and bounded sampling of labelled documents for training classifiers."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, octet_length

from tillwatch.llm.selection import row_key
from tillwatch.llm.tasks import document_id, sanitized_text
from tillwatch.operators.joins import lookup


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and total text size in bytes for a training sample."""

    rows: int
    text_bytes: int


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string mod ``n_folds`` is ``fold``; false if null."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Return ``text``, ``label`` and ``row_key`` for a deterministic, uniform document sample.

    ``labels`` must have ``doc_id`` and ``label`` columns. Only IDs labelled consistently as 0 or 1
    are eligible; nulls are ignored. Duplicate rows are sampled at most once. Sampling uses only
    IDs and sizes, so only the selected texts are shuffled.
    """
    consistent_labels_df = (
        labels.where(col("label").isin(0, 1))
        .groupBy(document_id())
        .agg(
            F.min("label").cast("long").alias("label"), F.max("label").alias("greatest")
        )
        .where("label = greatest")
    )
    sizes_df = docs.select(
        document_id(), row_key(), octet_length(sanitized_text()).alias("size")
    )
    candidates = (
        lookup(
            sizes_df.where(col("size") <= limits.text_bytes),
            consistent_labels_df,
            ["doc_id"],
            "inner",
        )
        .select("doc_id", "row_key", "label", "size")
        .distinct()
        .orderBy("row_key")
        .limit(limits.rows)
        .toArrow()
    )
    selected = candidates.filter(
        np.cumsum(candidates["size"].to_numpy(), dtype=np.int64) <= limits.text_bytes
    )
    sample_keys_df = broadcast(docs.sparkSession.createDataFrame(selected))
    sample_df = docs.select(sanitized_text(), document_id(), row_key()).join(
        sample_keys_df, ["doc_id", "row_key"]
    )
    return sample_df.dropDuplicates(["row_key"]).select("text", "label", "row_key")
