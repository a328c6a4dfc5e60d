"""Quality rules based on text statistics and a per-language band of acceptable perplexity.

Unusually high perplexity under a language's model indicates garbled or mislabelled text, while
unusually low perplexity indicates filler. A text is rejected if its overall perplexity and that of
at least two of its quarters fall outside the band on the same side. A foreign passage or a serial
number within one quarter therefore does not cause otherwise good prose to be rejected.

Perplexity is normalised per *term*, a word containing a letter or a digit. Standalone punctuation
adds to a text's cost but not to its length. Otherwise, highly predictable separators would make a
keyword list score like prose.

Texts are deduplicated within each language when fitting the model and the bands. A heavily
duplicated text would otherwise be overfitted and skew the quartiles towards its own perplexity.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    count,
    greatest,
    lit,
    log2,
    rint,
    size,
    sqrt,
    transform,
    try_divide,
    when,
)

from tillwatch.llm.arrays import (
    factorize,
    offsets_to_parent_indices,
    concat_ranges,
    segment_sum,
)
from tillwatch.llm.kneser_ney import (
    MAX_ARRAY_NGRAMS,
    PARTS,
    UNITS_PER_BIT,
    NgramCostTable,
    fit_kneser_ney,
    language_key,
    text_key,
)
from tillwatch.llm.selection import filter_by_decisions, row_key
from tillwatch.llm.tasks import (
    make_arrow_udf,
    document_id,
    struct_column,
    sanitized_text,
)
from tillwatch.llm.words import Words
from tillwatch.operators.joins import lookup
from tillwatch.schemas import to_ddl
from tillwatch.workspace import stash

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_COUNT_FIELDS = dict.fromkeys([*STATISTICS, "n_terms"], "long")
_METRICS_SCHEMA = to_ddl(
    {**_COUNT_FIELDS, "costs": "array<long>", "rare": "array<array<long>>"}
)
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_TERM_CHAR_PATTERN = r"[\p{L}\p{N}]"
_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
_REPEAT_NGRAM_SIZE = 3

# Quartiles are computed from a histogram of all distinct texts, with bins about 0.3% wide.
_BINS_PER_DOUBLING = 256


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules.

    Perplexity is measured on a log scale, in bits per term. A language's band extends ``fence``
    interquartile ranges beyond each quartile, and at least ``margin`` times that quartile's value.
    A mean over few words has higher variance, so for shorter-than-average texts this tolerance
    scales with the standard error. ``array_ngrams`` limits the broadcast size and never affects
    the result.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    order: int = 5
    fence: float = 3.0
    margin: float = 0.15
    array_ngrams: int = MAX_ARRAY_NGRAMS


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` and ``n_terms`` for each text.

    The statistics count words, code points in words, symbols, non-blank lines that duplicate an
    earlier line, and words covered by a trigram that occurs more than once in the text.
    """
    words = Words.of(texts)
    is_term = pc.match_substring_regex(words.distinct, _TERM_CHAR_PATTERN)
    return {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.distinct).to_numpy()),
        "n_symbols": words.total(
            pc.count_substring_regex(words.distinct, _SYMBOL_PATTERN).to_numpy()
        ),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
        "n_terms": words.total(is_term.to_numpy(zero_copy_only=False)),
    }


def apply_quality_rules(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Evaluate every document using a model and bands fitted on all distinct texts in ``docs``.

    Returns ``doc_id``, the ``STATISTICS``, ``base_failed`` (too short or too repetitive), ``kept``,
    ``log2_perplexity`` with its ``lowest_quarter`` and ``highest_quarter``, ``band_low``,
    ``band_high`` and ``row_key``. Documents with a null ``lang`` are treated as one language. A
    text with no words fails the base rules and has null perplexity; a punctuation-only text counts
    as a single term. Bands are computed from the texts that pass the base rules, and are null if
    none do. The bounds are inclusive, so a language's only document falls within its band.
    """
    model = fit_kneser_ney(docs, thresholds.order)
    cost_table = model.hash_arrays(thresholds.array_ngrams)
    metrics_udf = make_arrow_udf(
        docs.sparkSession, partial(_compute_metrics, cost_table), _METRICS_SCHEMA
    )
    keys = document_id(), row_key("lang"), text_key(), language_key()
    metrics = docs.select(
        *keys, metrics_udf(sanitized_text(), language_key()).alias("found")
    )

    n_words = col("n_words")
    n_terms = when(n_words > 0, greatest("n_terms", lit(1)))
    is_repetitive = (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    costs = {
        "log2_perplexity": sum(col("costs")[part] for part in range(PARTS)),
        "lowest_quarter": PARTS * array_min("costs"),
        "highest_quarter": PARTS * array_max("costs"),
    }
    bits_per_term = {
        name: cost / UNITS_PER_BIT / n_terms for name, cost in costs.items()
    }
    scored = stash(
        model.settle(
            metrics.select("doc_id", "row_key", "text_key", "language", "found.*")
        ).withColumns(
            {
                "base_failed": (n_words < max(thresholds.min_words, 1)) | is_repetitive,
                **bits_per_term,
            }
        )
    )
    tolerance_scale = sqrt(greatest(try_divide("usual_words", n_words), lit(1)))
    band_low = col("lower") - tolerance_scale * col("reach_below")
    band_high = col("upper") + tolerance_scale * col("reach_above")
    quarter_bits = transform(
        "costs", lambda cost: PARTS * cost / UNITS_PER_BIT / n_terms
    )

    def is_outlier(out_of_bounds: Callable[[Column], Column]) -> Column:
        return out_of_bounds(col("log2_perplexity")) & (
            size(F.filter(quarter_bits, out_of_bounds)) >= 2
        )

    in_band = ~(
        is_outlier(lambda bits: bits < band_low)
        | is_outlier(lambda bits: bits > band_high)
    )
    return lookup(
        scored, _compute_perplexity_bands(scored, thresholds), ["language"]
    ).select(
        "doc_id",
        *STATISTICS,
        "base_failed",
        (~col("base_failed") & in_band).alias("kept"),
        *bits_per_term,
        band_low.alias("band_low"),
        band_high.alias("band_high"),
        "row_key",
    )


def drop_low_quality_documents(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the documents that pass the rules, preserving all columns and any duplicate rows."""
    rejected = apply_quality_rules(docs, thresholds).where("NOT kept")
    return filter_by_decisions(
        docs, rejected.withColumnRenamed("kept", "stays"), row_key("lang")
    )


def _compute_perplexity_bands(
    scored: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Compute each language's quartiles, their tolerances, and its harmonic mean word count."""
    bin_index = rint(log2(1 + col("log2_perplexity")) * _BINS_PER_DOUBLING)
    histogram = (
        scored.where("NOT base_failed")
        .select("language", "text_key", "log2_perplexity", "n_words")
        .distinct()
        .groupBy(
            "language", (F.pow(2, bin_index / _BINS_PER_DOUBLING) - 1).alias("bits")
        )
        .agg(count("*").alias("n"), F.sum(1 / col("n_words")).alias("inverse_words"))
    )
    language_window = Window.partitionBy("language")
    ranked = histogram.withColumn(
        "rank",
        F.sum("n").over(language_window.orderBy("bits"))
        / F.sum("n").over(language_window),
    )
    q1, q3 = (
        F.min(when(col("rank") >= quantile, col("bits"))) for quantile in (0.25, 0.75)
    )
    tolerance = thresholds.fence * (q3 - q1)
    return ranked.groupBy("language").agg(
        q1.alias("lower"),
        q3.alias("upper"),
        greatest(tolerance, thresholds.margin * q1).alias("reach_below"),
        greatest(tolerance, thresholds.margin * q3).alias("reach_above"),
        rint(F.sum("n") / F.sum("inverse_words")).alias("usual_words"),
    )


def _compute_metrics(
    arrays: NgramCostTable, texts: pa.Array, languages: pa.Array
) -> pa.Array:
    return struct_column(**text_statistics(texts), **arrays.measure(texts, languages))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = Words.from_lists(pc.split_pattern(texts, "\n"))
    is_non_blank = pc.match_substring_regex(lines.distinct, _WORD_CHAR_PATTERN)
    lines = lines.where(is_non_blank.to_numpy(zero_copy_only=False))
    distinct_keys = factorize(
        offsets_to_parent_indices(lines.offsets) << 32 | lines.index
    )[0]
    return lines.counts - np.bincount(distinct_keys >> 32, minlength=len(texts))


def _count_repeated_words(words: Words) -> np.ndarray:
    ngram_counts = np.maximum(words.counts - _REPEAT_NGRAM_SIZE + 1, 0)
    starts = concat_ranges(words.offsets[:-1], ngram_counts)
    # Two n-grams share an id if and only if they are in the same text and have the same words.
    ngram_ids = np.repeat(np.arange(len(ngram_counts)), ngram_counts)
    for position in range(_REPEAT_NGRAM_SIZE):
        ngram_ids = factorize(ngram_ids << 32 | words.index[starts + position])[1]
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_covered = np.zeros(len(words.index), bool)
    for position in range(_REPEAT_NGRAM_SIZE):
        is_covered[repeated_starts + position] = True
    return segment_sum(is_covered, words.offsets)
