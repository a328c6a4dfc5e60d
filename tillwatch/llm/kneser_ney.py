"""Interpolated modified Kneser-Ney n-gram models, one per language, trained with Spark.

The models are byte-level, so no language needs a tokenizer. Each n-gram is packed into one integer
with the predicted byte in the lowest position. A byte that never occurs in UTF-8 serves as start
padding and end marker. Estimates follow Chen and Goodman, "An empirical study of smoothing
techniques for language modeling", 1998. There is no pruning, so the model grows with the corpus.

For scoring, the most frequent n-grams are broadcast as parallel arrays of sorted hashes and costs
(negative log probabilities). All other n-grams are looked up by joining against the full tables,
which gives the same result.
"""

from collections import defaultdict
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    rint,
    sequence,
    shiftright,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillwatch.llm.arrays import (
    binary_to_ragged,
    ragged_to_list_array,
    mix64,
    concat_ranges,
    segment_sum,
)
from tillwatch.llm.bloom import to_column_predicate, build_array_duplicate_filter
from tillwatch.llm.tasks import (
    Batches,
    map_batches,
    slice_batches,
    split_by,
    sanitized_text,
)
from tillwatch.operators.joins import lookup
from tillwatch.workspace import stash

# Fixed-point scale for costs. Integer costs make sums independent of summation order.
UNITS_PER_BIT = 2**16

# Maximum number of n-grams to broadcast, at 12 bytes each.
MAX_ARRAY_NGRAMS = 2**21

# Number of equal-length parts each text is split into for scoring.
PARTS = 4

_BOUNDARY = b"\xff"
_ALPHABET_SIZE = 256

# A task flushes its counts once it has buffered more than this many distinct n-grams.
_MAX_BUFFERED_NGRAMS = 2**21

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_LEVEL_KEYS = ["language", "size"]


def language_key() -> Column:
    """Return a 64-bit hash of the ``lang`` column. Null is treated as a separate language."""
    return xxhash64(col("lang").cast("string")).alias("language")


def text_key() -> Column:
    """Return a 64-bit hash of language and text, used as the deduplication key."""
    return xxhash64(language_key(), sanitized_text()).alias("text_key")


def text_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each byte and end marker, with per-text offsets."""
    parts = [_BOUNDARY * (order - 1), texts.cast(pa.binary()), _BOUNDARY, b""]
    data, offsets = binary_to_ragged(pc.binary_join_element_wise(*parts))
    windows = np.ndarray(len(data), ">u8", data.tobytes() + bytes(7), strides=1)
    is_complete = np.ones(len(data), bool)
    is_complete[
        concat_ranges(offsets[1:] - (order - 1), np.full(len(texts), order - 1))
    ] = False
    ngrams = (windows.astype(np.uint64)[is_complete] >> 8 * (8 - order)).view(np.int64)
    return ngrams, offsets - (order - 1) * np.arange(len(offsets))


@dataclass(frozen=True)
class NgramCostTable:
    """Lookup table of n-gram ``costs``, aligned with ``hashes`` sorted in ascending order."""

    order: int
    hashes: np.ndarray
    costs: np.ndarray

    def measure(
        self, texts: pa.Array, languages: pa.Array
    ) -> dict[str, np.ndarray | pa.Array]:
        """Sum the ``costs`` of matched n-grams per text and part; list the misses in ``rare``."""
        ngrams, offsets = text_ngrams(texts, self.order)
        keys = pc.dictionary_encode(
            ngrams ^ np.repeat(languages.to_numpy(), np.diff(offsets))
        )
        query_hashes = mix64(keys.dictionary.to_numpy())
        positions = np.searchsorted(self.hashes, query_hashes)
        found = positions < len(self.hashes)
        found[found] = self.hashes[positions[found]] == query_hashes[found]
        costs = np.zeros(len(query_hashes), np.int32)
        costs[found] = self.costs[positions[found]]

        indices = keys.indices.to_numpy()
        missing = np.flatnonzero(~found.take(indices))
        starts = (
            offsets[:-1, None] + np.diff(offsets)[:, None] * np.arange(PARTS) // PARTS
        )
        part_offsets = np.append(starts, offsets[-1])
        text_offsets = PARTS * np.arange(len(offsets))
        return {
            "costs": ragged_to_list_array(
                segment_sum(costs.take(indices), part_offsets), text_offsets
            ),
            "rare": ragged_to_list_array(
                ragged_to_list_array(
                    ngrams[missing], missing.searchsorted(part_offsets)
                ),
                text_offsets,
            ),
        }


@dataclass(frozen=True)
class KneserNey:
    """N-gram model where ``p(byte | context) = own + backoff * p(byte | shorter context)``.

    ``contexts`` has the columns ``language``, ``size``, ``context`` and ``backoff``. ``ngrams`` has
    ``language``, ``size``, ``gram``, the count ``n`` and ``own``, plus the leave-one-out terms
    ``own_without`` and ``backoff_without``, computed with that count decremented by one.
    """

    order: int
    ngrams: DataFrame
    contexts: DataFrame

    def costs(self, query_df: DataFrame, leave_one_out: bool = True) -> DataFrame:
        """Compute the ``cost`` of each distinct ``language`` and full-length ``gram``, seen or not.

        With ``leave_one_out``, n-grams seen in training are scored with one occurrence removed.
        Otherwise random strings, whose contexts occur nowhere else, would score as highly probable.
        """
        suffixes_df = _explode_suffixes(
            query_df.select("language", "gram"), 1, self.order
        )
        suffixes_df = suffixes_df.withColumn("context", shiftright("gram", 8))
        terms_df = lookup(suffixes_df, self.ngrams, [*_LEVEL_KEYS, "gram"])
        terms_df = lookup(terms_df, self.contexts, [*_LEVEL_KEYS, "context"])

        def get_term(name: str, size: int, default: float) -> Column:
            full_term, leave_one_out_term = (
                F.max(when(col("size") == size, col(c)))
                for c in (name, f"{name}_without")
            )
            # A suffix's count is decremented only if every longer suffix has a count of 1.
            is_decremented = bool_and((col("size") <= size) | col("n").eqNullSafe(1))
            return coalesce(
                when(is_decremented & leave_one_out, leave_one_out_term),
                full_term,
                lit(default),
            )

        probability = lit(1 / _ALPHABET_SIZE)
        for size in range(1, self.order + 1):
            probability = (
                get_term("own", size, 0.0)
                + get_term("backoff", size, 1.0) * probability
            )
        cost = rint(-log2(probability) * UNITS_PER_BIT).cast("int")
        return terms_df.groupBy("language", col("whole").alias("gram")).agg(
            cost.alias("cost")
        )

    def hash_arrays(self, limit: int = MAX_ARRAY_NGRAMS) -> NgramCostTable:
        """Build a cost table of the most frequent n-grams, or of all if they fit in ``limit``."""
        log_count = floor(log2("n"))
        highest_order_df = self.ngrams.where(col("size") == self.order)
        min_bucket, remaining = 0, limit
        for bucket, count in sorted(
            highest_order_df.groupBy(log_count).count().collect(), reverse=True
        ):
            remaining -= count
            if remaining < 0:
                min_bucket = bucket + 1
                break
        key = col("gram").bitwiseXOR(col("language")).alias("key")
        table = (
            self.costs(highest_order_df.where(log_count >= min_bucket))
            .select(key, "cost")
            .toArrow()
        )
        hashes = mix64(table["key"].to_numpy())
        sort_indices = np.argsort(hashes)
        return NgramCostTable(
            self.order, hashes[sort_indices], table["cost"].to_numpy()[sort_indices]
        )

    def settle(self, partial_costs_df: DataFrame) -> DataFrame:
        """Score each row's ``rare`` n-grams for its ``language`` and add them to ``costs``."""
        rows_df = stash(
            partial_costs_df.withColumn("row", monotonically_increasing_id())
        )
        parts_df = rows_df.select(
            "row", "language", posexplode("rare").alias("part", "gram")
        )
        occurrences_df = parts_df.withColumn("gram", explode("gram"))
        costs_df = self.costs(occurrences_df.select("language", "gram").distinct())
        scored_df = lookup(occurrences_df, costs_df, ["language", "gram"], "inner")
        part_sums = [
            F.sum(when(col("part") == part, col("cost"))) for part in range(PARTS)
        ]
        rare_costs_df = scored_df.groupBy("row").agg(array(*part_sums).alias("extra"))
        totals = [
            col("costs")[part] + zeroifnull(col("extra")[part]) for part in range(PARTS)
        ]
        result_df = rows_df.join(rare_costs_df, "row", "left").withColumn(
            "costs", array(*totals)
        )
        return result_df.drop("row", "rare", "extra")


def fit_kneser_ney(docs_df: DataFrame, order: int = 5) -> KneserNey:
    """Fit the model from the n-gram counts of the deduplicated texts in each ``lang``."""
    if not 2 <= order <= 7:
        raise ValueError(f"order must be from 2 to 7, got {order}")
    partial_counts_df = _count_distinct_text_ngrams(docs_df, order)
    highest_order_df = stash(
        partial_counts_df.groupBy("language", "gram").agg(F.sum("n").alias("n"))
    )
    counts_df = stash(_adjusted_counts(highest_order_df, order))

    context_keys = [*_LEVEL_KEYS, "context"]
    discounted_df = lookup(
        counts_df, _estimate_discounts(counts_df), _LEVEL_KEYS, "inner"
    ).selectExpr(
        *counts_df.columns,
        "shiftright(gram, 8) AS context",
        "get(discounts, int(least(n, 3))) AS discount",
        "get(discounts, int(least(n - 1, 3))) AS lower_discount",
    )
    totals = F.sum("n").alias("total"), F.sum("discount").alias("freed")
    contexts_df = stash(discounted_df.groupBy(*context_keys).agg(*totals))
    ngrams_df = lookup(discounted_df, contexts_df, context_keys, "inner").selectExpr(
        *counts_df.columns,
        "(n - discount) / total AS own",
        "if(total = 1, 0, (n - 1 - lower_discount) / (total - 1)) AS own_without",
        "if(total = 1, 1, (freed - discount + lower_discount) / (total - 1)) AS backoff_without",
    )
    backoffs_df = contexts_df.selectExpr(*context_keys, "freed / total AS backoff")
    return KneserNey(order, stash(ngrams_df), backoffs_df)


def _explode_suffixes(ngrams_df: DataFrame, min_size: int, order: int) -> DataFrame:
    """Explode each n-gram (``whole``) into one row per suffix (``gram``) of each ``size``."""
    sizes = explode(sequence(lit(min_size), lit(order))).alias("size")
    return ngrams_df.select("language", col("gram").alias("whole"), sizes).selectExpr(
        "*", "whole & (shiftleft(1L, 8 * size) - 1) AS gram"
    )


def _adjusted_counts(highest_order_df: DataFrame, order: int) -> DataFrame:
    """Add the lower orders, using continuation counts (number of distinct preceding bytes)."""
    continuations_df = (
        _explode_suffixes(highest_order_df, 2, order)
        .select(*_LEVEL_KEYS, "gram")
        .distinct()
        .selectExpr(
            "language",
            "size - 1 AS size",
            "gram & (shiftleft(1L, 8 * size - 8) - 1) AS gram",
        )
        .groupBy(*_LEVEL_KEYS, "gram")
        .agg(F.count("*").alias("n"))
    )
    return continuations_df.unionByName(highest_order_df.withColumn("size", lit(order)))


def _estimate_discounts(counts_df: DataFrame) -> DataFrame:
    """Estimate the ``discounts`` for counts of 0, 1, 2 and 3+ per language and n-gram size."""
    count_of_counts = {n: count_if(col("n") == n) for n in (1, 2, 3, 4)}
    base = try_divide(count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2])

    def estimate_discount(n: int) -> Column:
        estimate = n - (n + 1) * base * try_divide(
            count_of_counts[n + 1], count_of_counts[n]
        )
        is_valid = (estimate > 0) & (estimate < n)
        return when(is_valid, estimate).otherwise(_FALLBACK_DISCOUNTS[n - 1])

    discounts = array(lit(0.0), *map(estimate_discount, (1, 2, 3)))
    return counts_df.groupBy(*_LEVEL_KEYS).agg(discounts.alias("discounts"))


def _count_distinct_text_ngrams(docs_df: DataFrame, order: int) -> DataFrame:
    """Return partial n-gram counts over texts deduplicated within each language.

    Only candidate duplicates are shuffled.
    """
    texts_df = docs_df.select(sanitized_text(), language_key(), text_key())
    maybe_duplicate = build_array_duplicate_filter(texts_df.select("text_key"))
    deduplicated_df = texts_df.where(
        to_column_predicate(maybe_duplicate)("text_key")
    ).distinct()

    # Filtering here avoids a second Python worker per task and its memory overhead.
    def count_unique_text_ngrams(batches: Batches) -> Batches:
        unique = (
            batch.filter(pc.invert(maybe_duplicate(batch["text_key"])))
            for batch in batches
        )
        return _count_ngrams(unique, order)

    schema = "language long, gram long, n long"
    deduplicated_counts_df = map_batches(
        deduplicated_df, partial(_count_ngrams, order=order), schema
    )
    return map_batches(texts_df, count_unique_text_ngrams, schema).union(
        deduplicated_counts_df
    )


def _count_ngrams(batches: Batches, order: int) -> Batches:
    empty = np.zeros(0, np.int64)
    buffers = defaultdict(lambda: (empty, empty))

    def flush() -> Batches:
        while buffers:
            language, (ngrams, counts) = buffers.popitem()
            languages = np.full(len(ngrams), language)
            yield pa.record_batch({"language": languages, "gram": ngrams, "n": counts})

    for language, rows in (
        group for batch in batches for group in split_by(batch, "language")
    ):
        for chunk in slice_batches([rows]):
            chunk_counts = np.unique(
                text_ngrams(chunk["text"], order)[0], return_counts=True
            )
            ngrams, counts = map(
                np.concatenate, zip(buffers[language], chunk_counts, strict=True)
            )
            sort_indices = np.argsort(ngrams, kind="stable")
            starts = np.flatnonzero(np.diff(ngrams[sort_indices], prepend=-1))
            buffers[language] = ngrams[sort_indices[starts]], np.add.reduceat(
                counts[sort_indices], starts
            )
            if (
                sum(len(buffered) for buffered, _ in buffers.values())
                > _MAX_BUFFERED_NGRAMS
            ):
                yield from flush()
    yield from flush()
