"""Filter full documents using keep/drop decisions computed on a narrow projection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, xxhash64

from tillwatch.llm.bloom import build_membership_filter
from tillwatch.llm.tasks import document_id
from tillwatch.operators.joins import lookup
from tillwatch.workspace import stash

_ROW_KEY_COLUMNS = ["doc_id", "row_key"]


def row_key(*extra_columns: str) -> Column:
    """Hash the id, text and ``extra_columns`` to distinguish rows that share a ``doc_id``."""
    return xxhash64(document_id(), "text", *extra_columns).alias("row_key")


def dedup_priority() -> Column:
    """Return a struct whose minimum marks the row to keep: the smallest ``doc_id``, nulls last."""
    return struct(col("doc_id").isNull().alias("unnamed"), *_ROW_KEY_COLUMNS)


def filter_by_decisions(
    docs: DataFrame, decisions: DataFrame, key: Column
) -> DataFrame:
    """Filter ``docs`` according to ``decisions``, preserving all columns.

    ``decisions`` has one row per evaluated document, with ``doc_id``, ``row_key`` (the value of
    ``key``) and ``stays``. Rows without a decision are kept. If a kept id and key has multiple
    decisions, its rows are duplicates and only one of them is kept.

    A Bloom filter of the rows to remove lets the other documents bypass the shuffle.
    """
    removals = stash(
        decisions.groupBy(*_ROW_KEY_COLUMNS)
        .agg(F.max("stays").alias("stays"), count("*").alias("repeats"))
        .where("NOT stays OR repeats > 1")
    )
    is_candidate = build_membership_filter(removals.select("row_key"))(key)
    full_row = struct("*").alias("whole")
    candidates = lookup(
        docs.where(is_candidate).select(document_id(), key, full_row),
        removals,
        _ROW_KEY_COLUMNS,
        nulls_match=True,
    )
    false_positives = candidates.where("stays IS NULL")
    deduplicated = candidates.where("stays").dropDuplicates(_ROW_KEY_COLUMNS)
    return docs.where(~is_candidate).union(
        false_positives.union(deduplicated).select("whole.*")
    )
