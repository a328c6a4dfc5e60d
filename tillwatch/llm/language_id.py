"""Language identification with support for multilingual documents.

Each language is modelled as a distribution over hashed character n-grams, which assigns every word
a likelihood. A document is a mixture: each word comes from one language, drawn according to the
document's mixture proportions. Expectation-maximisation (EM) estimates the proportions, and a
language is added only if it improves the log-likelihood by more than a penalty. Based on Lui, Lau
and Baldwin, "Automatic detection and language identification of multilingual documents", TACL 2014.
"""

from collections import defaultdict
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillwatch.llm.arrays import segment_sum
from tillwatch.llm.tasks import (
    SLICE_BYTES,
    Batches,
    make_arrow_udf,
    document_id,
    map_batches,
    slice_batches,
    split_by,
    struct_column,
    sanitized_text,
)
from tillwatch.llm.words import Words, character_ngrams

UNDETERMINED = "und"

_RESULT_SCHEMA = "lang_pred string, score double, proportions map<string, double>"

# Interpolation weight of the average distribution over all languages, to smooth unseen n-grams.
_POOLED_SHARE = 0.01

# Floor on a word's likelihood relative to its best language, since it may be a name or loanword.
_LIKELIHOOD_FLOOR = 0.002

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class Settings:
    """Settings for a model of up to ``max_languages`` languages with ``buckets`` weights each.

    Each additional language must improve a document's log-likelihood by more than
    ``penalty * log(1 + n_words) + word_penalty * n_words``.
    """

    ngram_sizes: tuple[int, ...] = (2, 3, 4)
    buckets: int = 2**16
    max_languages: int = 256
    penalty: float = 3.0
    word_penalty: float = 0.02


@dataclass(frozen=True)
class LanguageModel:
    """Fitted language identifier. ``log_probabilities`` has shape (n-gram buckets, languages)."""

    settings: Settings
    languages: list[str]
    log_probabilities: np.ndarray

    def identify(self, texts: pa.Array) -> pa.Array:
        """Return each text's primary language, confidence score and language proportions."""
        results = [(UNDETERMINED, 0.0, [])] * len(texts)
        if self.languages:
            words = _extract_words_with_letters(texts)
            likelihoods = self._word_likelihoods(words.distinct)
            for i in np.flatnonzero(words.counts):
                word_indices = words.index[words.offsets[i] : words.offsets[i + 1]]
                results[i] = self._describe(likelihoods.take(word_indices, axis=1))
        names, scores, proportions = zip(*results, strict=True)
        return struct_column(
            lang_pred=pa.array(names),
            score=pa.array(scores),
            proportions=pa.array(proportions, pa.map_(pa.string(), pa.float64())),
        )

    def _word_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return a (languages, words) likelihood matrix, relative to each word's best language."""
        sizes = self.settings.ngram_sizes
        log_likelihoods = sum(
            segment_sum(self.log_probabilities.take(buckets, axis=0), offsets)
            for buckets, offsets in character_ngrams(
                words, sizes, self.settings.buckets
            )
        )
        # Average across n-gram sizes, since they all cover the same characters.
        log_likelihoods = np.ascontiguousarray(log_likelihoods.T) / len(sizes)
        return np.exp(log_likelihoods - log_likelihoods.max(axis=0)) + _LIKELIHOOD_FLOOR

    def _describe(
        self, likelihoods: np.ndarray
    ) -> tuple[str, float, list[tuple[str, float]]]:
        n_words = likelihoods.shape[1]
        penalty = (
            self.settings.penalty * np.log1p(n_words)
            + self.settings.word_penalty * n_words
        )
        monolingual_loglik = np.log(likelihoods).sum(axis=1)
        selected, proportions = select_languages(
            likelihoods, monolingual_loglik, penalty
        )
        primary = selected[proportions.argmax()]
        # Score: the primary language's proportion times its posterior against unselected languages.
        likelihood_ratios = np.exp(
            np.minimum(monolingual_loglik - monolingual_loglik[primary], 0)
        )
        likelihood_ratios[selected] = 0
        score = min(float(proportions.max() / (1 + likelihood_ratios.sum())), 1.0)
        names = [self.languages[language] for language in selected]
        return (
            self.languages[primary],
            score,
            list(zip(names, proportions.tolist(), strict=True)),
        )


def estimate_proportions(likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit mixture proportions over the rows with EM and return them with the log-likelihood."""
    n_languages, n_words = likelihoods.shape
    proportions = np.full(n_languages, 1 / n_languages)
    for _ in range(_MAX_ITERATIONS):
        previous = proportions
        proportions = (
            proportions * (likelihoods @ (1 / (proportions @ likelihoods))) / n_words
        )
        if np.abs(proportions - previous).max() < _TOLERANCE:
            break
    return proportions, np.log(proportions @ likelihoods).sum()


def select_languages(
    likelihoods: np.ndarray, monolingual_loglik: np.ndarray, penalty: float
) -> tuple[list[int], np.ndarray]:
    """Run forward selection on penalised likelihood and return the languages and proportions.

    ``monolingual_loglik`` is the log-likelihood under each single language. The mixture of all
    languages ranks the candidates and gives an upper bound on the possible improvement.
    """
    selected = [int(monolingual_loglik.argmax())]
    proportions = np.ones(1)
    best_loglik = monolingual_loglik.max()
    full_proportions, upper_bound = estimate_proportions(likelihoods)
    for candidate in np.argsort(-full_proportions, kind="stable").tolist():
        if upper_bound - best_loglik <= penalty:
            break
        if candidate not in selected:
            trial_proportions, trial_loglik = estimate_proportions(
                likelihoods[[*selected, candidate]]
            )
            if trial_loglik - best_loglik > penalty:
                selected = [*selected, candidate]
                proportions = trial_proportions
                best_loglik = trial_loglik
    return selected, proportions


def fit_language_model(
    docs_df: DataFrame, settings: Settings = Settings()
) -> LanguageModel:
    """Fit the model from the n-gram counts of all documents with a non-null ``lang``.

    Languages whose texts contain no letters are skipped. Raises ``ValueError`` if there are more
    than ``settings.max_languages`` languages, since the model is broadcast.
    """
    labelled_df = docs_df.select(sanitized_text(), col("lang").cast("string")).where(
        "lang IS NOT NULL"
    )
    if labelled_df.select("lang").distinct().count() > settings.max_languages:
        raise ValueError(
            f"more than {settings.max_languages} languages; raise max_languages"
        )
    count_ngrams = partial(_count_ngrams, settings=settings)
    totals = (
        map_batches(labelled_df, count_ngrams, "lang string, bucket long, n double")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = pc.unique(totals["lang"]).sort()
    counts = np.zeros((settings.buckets, len(languages)))
    language_indices = pc.index_in(totals["lang"], value_set=languages).to_numpy()
    counts[totals["bucket"].to_numpy(), language_indices] = totals["n"].to_numpy()

    language_probs = counts / counts.sum(axis=0)
    pooled_probs = (
        language_probs.sum(axis=1, keepdims=True) + 1 / settings.buckets
    ) / (len(languages) + 1)
    log_probs = np.log(
        (1 - _POOLED_SHARE) * language_probs + _POOLED_SHARE * pooled_probs
    ).astype(np.float32)
    return LanguageModel(settings, languages.to_pylist(), log_probs)


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each document's ``doc_id``, ``lang_pred``, ``score`` and language ``proportions``.

    The score, from 0 to 1, is the primary language's proportion of the words times its confidence.
    Texts with no letters, or all texts if the model is empty, get ``und`` with a score of 0. Ties
    between languages are broken alphabetically.
    """
    # Memory use grows with the number of languages, so scale down the slice size to match.
    slice_bytes = SLICE_BYTES // (1 + len(model.languages) // 16)
    identify_udf = make_arrow_udf(
        docs_df.sparkSession, model.identify, _RESULT_SCHEMA, slice_bytes
    )
    predictions_df = docs_df.select(
        document_id(), identify_udf(sanitized_text()).alias("found")
    )
    return predictions_df.select("doc_id", "found.*")


def _extract_words_with_letters(texts: pa.Array) -> Words:
    words = Words.of(pc.utf8_lower(texts))
    has_letter = pc.match_substring_regex(words.distinct, r"\pL")
    return words.where(has_letter.to_numpy(zero_copy_only=False))


def _count_ngrams(batches: Batches, settings: Settings) -> Batches:
    counts = defaultdict(lambda: np.zeros(settings.buckets))
    for language, rows in (
        group for batch in batches for group in split_by(batch, "lang")
    ):
        for chunk in slice_batches([rows]):
            words = _extract_words_with_letters(chunk["text"])
            word_counts = np.bincount(words.index, minlength=len(words.distinct))
            ngrams = character_ngrams(
                words.distinct, settings.ngram_sizes, settings.buckets
            )
            for buckets, offsets in ngrams:
                weights = np.repeat(word_counts, np.diff(offsets))
                counts[language] += np.bincount(buckets, weights, settings.buckets)
    for language, bucket_counts in counts.items():
        nonzero_buckets = np.flatnonzero(bucket_counts)
        names = pa.repeat(language, len(nonzero_buckets))
        yield pa.record_batch(
            {
                "lang": names,
                "bucket": nonzero_buckets,
                "n": bucket_counts[nonzero_buckets],
            }
        )
