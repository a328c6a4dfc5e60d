"""Exact deduplication using two-pass Bloom filtering.

Texts are read once and hashed. The first pass over the digests builds a Bloom filter of candidate
duplicates. The second groups and joins only the rows that match the filter; all other rows are
guaranteed to be unique and skip the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    lower,
    regexp_replace,
    sha2,
    unhex,
    xxhash64,
)

from tillwatch.llm.bloom import MAX_FILTER_BYTES, build_duplicate_filter
from tillwatch.llm.selection import filter_by_decisions, dedup_priority, row_key
from tillwatch.llm.tasks import document_id, sanitized_text
from tillwatch.operators.joins import lookup
from tillwatch.workspace import stash

# Matches any whitespace sequence except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def text_digest(text: Column) -> Column:
    """Return the SHA-256 hex digest after collapsing each whitespace sequence to a single space."""
    return sha2(regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " "), 256)


def find_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Group documents whose texts are identical after whitespace normalization.

    Returns ``doc_id``, ``keep_id`` (the group's smallest id, null only if all its ids are null),
    ``group_size``, ``kept``, ``text_sha256`` and ``row_key``. Null and empty texts form one group.
    Fully identical rows each count toward ``group_size`` and produce the same output, including
    ``kept``. ``max_filter_bytes`` affects how many rows are shuffled, never the result.
    """
    digests_df = stash(
        docs.select(
            document_id(),
            row_key(),
            unhex(text_digest(sanitized_text())).alias("digest"),
        )
    )
    digest_hash = xxhash64("digest")
    is_candidate = build_duplicate_filter(
        digests_df.select(digest_hash), max_filter_bytes
    )(digest_hash)

    unique_df = digests_df.where(~is_candidate).withColumns(
        {"first": dedup_priority(), "group_size": lit(1).cast("long")}
    )
    candidates_df = digests_df.where(is_candidate)
    groups_df = candidates_df.groupBy("digest").agg(
        F.min(dedup_priority()).alias("first"), count("*").alias("group_size")
    )
    return unique_df.unionByName(
        lookup(candidates_df, groups_df, ["digest"], "inner")
    ).select(
        "doc_id",
        col("first.doc_id").alias("keep_id"),
        "group_size",
        (col("first") == dedup_priority()).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by text, keeping exactly one row per group with all its columns."""
    decisions_df = (
        find_exact_duplicates(docs)
        .where("group_size > 1")
        .withColumnRenamed("kept", "stays")
    )
    return filter_by_decisions(docs, decisions_df, row_key())
