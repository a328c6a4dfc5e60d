"""Learn a weighted lexicon of toxic terms from labelled documents."""

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    exp,
    explode,
    left,
    lit,
    sequence,
)

from tillwatch.llm.arrays import mix64
from tillwatch.llm.lexicon import FuzzyLexicon, FuzzyMatch
from tillwatch.llm.tasks import (
    Batches,
    make_arrow_udf,
    map_batches,
    slice_batches,
    split_by,
)
from tillwatch.llm.words import WordCache, Words
from tillwatch.workspace import stash

# Double quotation marks, which are treated as separate tokens.
QUOTATION_MARKS = '"“”„«»'

# Words may contain symbols in place of letters, as in "id!ot" and "m*ron".
_TOKEN_PATTERN = regex.compile(
    rf"[$@]?[\p{{L}}\p{{M}}\p{{N}}]+(?:[$@!*][\p{{L}}\p{{M}}\p{{N}}]+)*|[{QUOTATION_MARKS}]"
)

# Maps leetspeak digits and symbols to the letters they represent.
_LEETSPEAK_TABLE = str.maketrans("013457$@!", "oieastsai")

# Assumed fraction of a toxic term's occurrences that are in toxic documents, and the expected
# number of terms.
_TERM_PURITY = 0.9
_EXPECTED_TERMS = 200
_MIN_WEIGHT = 0.15

# Candidate stem (prefix) lengths, and the minimum number of distinct toxic words per stem.
_STEM_LENGTHS = range(4, 9)
_STEM_WORDS = 3

# Prior probability that a fuzzy match is a misspelling of the term, by edit distance.
_PRIOR_RELIABILITY = {1: 0.8, 2: 0.6}


def tokens_of(word: str) -> list[str]:
    """Split a whitespace-free string into words and quotation marks, normalizing leetspeak."""
    if word.isalpha():
        return [word]
    tokens = _TOKEN_PATTERN.findall(word)
    return [
        token if token.isdigit() else token.translate(_LEETSPEAK_TABLE)
        for token in tokens
    ]


class WordTokenizer:
    """Splits texts into lowercase words and quotation marks."""

    def __init__(self):
        self._cache = WordCache.of(tokens_of, pa.list_(pa.string()), max_bytes=2**23)

    def __call__(self, texts: pa.Array) -> Words:
        raw_words = Words.of(pc.utf8_lower(texts))
        tokens = Words.from_lists(self._cache(raw_words.distinct))
        token_indices = pa.ListArray.from_arrays(
            pa.array(tokens.offsets, pa.int32()), tokens.index
        )
        return Words(tokens.distinct, *raw_words.expand(token_indices))


@dataclass(frozen=True)
class ToxicTerms:
    """A lexicon of terms weighted by toxicity probability, with fuzzy match calibration.

    ``innocent`` is an allowlist of clean words that resemble a term, e.g. "closer" vs. "loser".
    ``reliability`` is the precision of the remaining fuzzy matches, by term and edit distance.
    ``stems`` holds weights for prefixes shared by toxic words, to cover unseen word forms.
    """

    weights: dict[str, float]
    innocent: frozenset[str] = frozenset()
    reliability: dict[FuzzyMatch, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)

    @cached_property
    def automaton(self) -> FuzzyLexicon:
        """The fuzzy matcher for the lexicon terms."""
        return FuzzyLexicon(self.weights)

    def weigh(self, word: str) -> float:
        """Return the probability that the word is a toxic term or a misspelling of one."""
        if word in self.innocent:
            return 0.0
        weight = self._stem_weight(word)
        if match := self.automaton.match(word):
            reliability = self.reliability.get(
                match, _PRIOR_RELIABILITY.get(match.edits, 1.0)
            )
            weight = max(weight, self.weights[match.term] * reliability)
        return weight

    def resembles(self, words: pa.Array) -> pa.Array:
        """Flag words that are not in the lexicon but get a weight from a fuzzy or stem match."""
        mask = [
            word not in self.weights and self.weigh(word) > 0
            for word in words.to_pylist()
        ]
        return pa.array(mask, pa.bool_())

    def _stem_weight(self, word: str) -> float:
        if word[: _STEM_LENGTHS[0]] not in self._stem_starts:
            return 0.0
        return max(self.stems.get(word[:-1][:length], 0.0) for length in _STEM_LENGTHS)

    @cached_property
    def _stem_starts(self) -> set[str]:
        return {stem[: _STEM_LENGTHS[0]] for stem in self.stems}


def learn_terms(sample_df: DataFrame, known_terms: Iterable[str]) -> ToxicTerms:
    """Build a lexicon from the words that predict ``label`` 1, plus ``known_terms``.

    Every qualifying word, stem and near match is kept, so only the sample bounds the lexicon size.
    """
    word_counts_df = stash(_word_counts(sample_df))
    vocab_size, n_toxic, n_clean = word_counts_df.agg(
        F.count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    base_rate = ((n_toxic or 0) + 1) / ((n_toxic or 0) + (n_clean or 0) + 2)

    log_odds = (
        col("toxic") * math.log(_TERM_PURITY / base_rate)
        + col("clean") * math.log((1 - _TERM_PURITY) / (1 - base_rate))
        - math.log(max(vocab_size / _EXPECTED_TERMS, 100))
    )

    def collect_toxic_weights(counts_df: DataFrame) -> dict[str, float]:
        weights_df = (
            counts_df.where("toxic > clean")
            .select("word", log_odds.alias("log_odds"))
            .withColumn("weight", 1 / (1 + exp(-col("log_odds"))))
            .where(col("weight") >= _MIN_WEIGHT)
        )
        return {row.word: row.weight for row in weights_df.collect()}

    known_weights = {
        token: 1.0 for term in known_terms for token in tokens_of(term.lower())
    }
    terms = ToxicTerms(
        collect_toxic_weights(word_counts_df) | known_weights,
        stems=collect_toxic_weights(_stem_counts(word_counts_df)),
    )
    is_near_match = make_arrow_udf(sample_df.sparkSession, terms.resembles, "boolean")
    # Sort so that floating-point sums over these rows do not depend on partitioning.
    near_matches = sorted(word_counts_df.where(is_near_match("word")).collect())
    return _calibrate_fuzzy_matches(terms, near_matches, base_rate)


def _stem_counts(word_counts_df: DataFrame) -> DataFrame:
    """For each stem (as ``word``), count the mostly ``toxic`` and ``clean`` words extending it."""
    stem_length = explode(sequence(lit(_STEM_LENGTHS[0]), lit(_STEM_LENGTHS[-1])))
    is_toxic = col("toxic") > col("clean")
    return (
        word_counts_df.withColumn("length", stem_length)
        .where(col("length") < F.length("word"))
        .groupBy(left("word", "length").alias("word"))
        .agg(count_if(is_toxic).alias("toxic"), count_if(~is_toxic).alias("clean"))
        .where(col("toxic") >= _STEM_WORDS)
    )


def _word_counts(sample_df: DataFrame) -> DataFrame:
    """Count each word's occurrences in ``clean`` texts and distinct contexts in ``toxic`` texts.

    Counting distinct contexts keeps ordinary words in heavily duplicated toxic texts out of the
    lexicon.
    """
    schema = "word string, surroundings long, clean long"
    return (
        map_batches(sample_df.select("text", "label"), _count_partition, schema)
        .where(~col("word").isin(*QUOTATION_MARKS))
        .groupBy("word")
        .agg(
            count_distinct("surroundings").alias("toxic"), F.sum("clean").alias("clean")
        )
    )


def _count_partition(batches: Batches) -> Batches:
    tokenizer = WordTokenizer()
    for label, label_batch in (
        group for batch in batches for group in split_by(batch, "label")
    ):
        for batch_slice in slice_batches([label_batch]):
            tokens = tokenizer(batch_slice["text"])
            if label:
                words = tokens.distinct.take(tokens.index)
                clean_counts = np.zeros(len(tokens.index), int)
                context_hashes = _context_hashes(tokens)
            else:
                words = tokens.distinct
                clean_counts = np.bincount(tokens.index)
                context_hashes = pa.nulls(len(words), pa.int64())
            yield pa.record_batch(
                {"word": words, "surroundings": context_hashes, "clean": clean_counts}
            )


def _context_hashes(tokens: Words) -> np.ndarray:
    """Hash each token's context: the previous and next token in the same text."""
    hashes = tokens.hashes()
    prev_hashes = np.roll(hashes, 1)
    next_hashes = np.roll(hashes, -1)
    non_empty = np.flatnonzero(tokens.counts)
    prev_hashes[tokens.offsets[non_empty]] = next_hashes[
        tokens.offsets[non_empty + 1] - 1
    ] = 0
    return (mix64(prev_hashes) ^ next_hashes).view(np.int64)


def _calibrate_fuzzy_matches(
    terms: ToxicTerms, near_matches: list[tuple[str, int, int]], base_rate: float
) -> ToxicTerms:
    """Use observed near matches to set the allowlist and reliability per term and edit distance."""
    match_counts = Counter()
    true_positives = Counter()
    for word, n_toxic, n_clean in near_matches:
        if match := terms.automaton.match(word):
            match_counts[match] += 1
            true_positives[match] += (n_toxic / (n_toxic + n_clean) - base_rate) / (
                1 - base_rate
            )
    reliability = {
        match: (max(true_positives[match], 0) + _PRIOR_RELIABILITY[match.edits])
        / (count + 1)
        for match, count in match_counts.items()
    }
    allowlist = frozenset(
        word for word, n_toxic, n_clean in near_matches if n_clean >= n_toxic
    )
    return replace(terms, innocent=allowlist, reliability=reliability)
