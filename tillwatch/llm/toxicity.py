"""Lexicon-based toxicity scoring that handles misspellings and distinguishes quotes from abuse.

Each lexicon match is classified by its context window. In order of precedence, it is *quoted* if
inside quotation marks, *aimed* if near a second-person word, *quoted* if it follows a reporting
word, and *plain* otherwise. Logistic regression converts the three sums of match weights and the
text length into a probability.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from tillwatch.llm.tasks import (
    make_arrow_udf,
    document_id,
    struct_column,
    sanitized_text,
)
from tillwatch.llm.toxic_terms import (
    QUOTATION_MARKS,
    WordTokenizer,
    ToxicTerms,
    learn_terms,
)
from tillwatch.llm.training import SampleLimits, sample_labelled_documents
from tillwatch.llm.words import WordCache, Words
from tillwatch.workspace import scratch_space, stash

# Documents scoring at or above this threshold are classified as toxic.
THRESHOLD = 0.3

# English, German, French and Spanish words that signal reported speech or the mention of a term.
REPORTING_WORDS = (
    "said says called calling wrote quoted quote word term slur insult "
    "sagte nannte schrieb zitat wort begriff "
    "disait traité écrit citation mot terme "
    "dijo llamó escribió palabra término"
).split()

# English, German, French and Spanish words that address someone directly.
SECOND_PERSON_WORDS = "you your yourself dich dein bist tu toi vous eres usted".split()

_EVIDENCE_COLUMNS = ["plain", "aimed", "quoted", "n_words"]
_RESULT_SCHEMA = "score double, plain double, aimed double, quoted double, n_words long"

# Weights of plain, aimed and quoted matches in a text's abuse score.
_CONTEXT_SCORES = np.array([1.0, 2.0, 0.1])

# Mean and precision of the Gaussian prior on the coefficients for `_build_features`.
_PRIOR_COEFFICIENTS = (-4.0, 4.0, 1.0)
_PRIOR_PRECISION = 0.5
_NEWTON_STEPS = 100


@dataclass(frozen=True)
class Settings:
    """Training settings for the toxicity model.

    ``window`` is the number of context tokens on each side of a match. ``known_terms`` are added
    to the learned lexicon.
    """

    window: int = 4
    known_terms: Sequence[str] = ()
    sample: SampleLimits = SampleLimits(rows=50_000, text_bytes=128 * 2**20)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, a context window size and logistic regression coefficients."""

    terms: ToxicTerms
    window: int = Settings.window
    coefficients: tuple[float, ...] = _PRIOR_COEFFICIENTS

    @cached_property
    def _read(self) -> WordTokenizer:
        return WordTokenizer()

    @cached_property
    def _weigh(self) -> WordCache:
        return WordCache.of(self.terms.weigh, pa.float64(), max_bytes=2**22)

    def assess(self, texts: pa.Array) -> pa.Array:
        """Return each text's score, total match weight per context, and word count."""
        tokens = self._read(texts)
        weights = self._weigh(tokens.distinct).to_numpy()[tokens.index]
        match_positions = np.flatnonzero(weights)
        text_indices = np.searchsorted(tokens.offsets, match_positions, "right") - 1
        context_sums = np.zeros((3, len(texts)))
        np.add.at(
            context_sums,
            (self._contexts(tokens, match_positions, text_indices), text_indices),
            weights[match_positions],
        )
        n_words = tokens.total(~_is_one_of(tokens, QUOTATION_MARKS))
        scores = _sigmoid(_build_features(*context_sums, n_words) @ self.coefficients)
        return struct_column(
            score=scores,
            **dict(zip(_EVIDENCE_COLUMNS, [*context_sums, n_words], strict=True)),
        )

    def _contexts(
        self, tokens: Words, match_positions: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Classify each match as plain (0), aimed (1) or quoted (2)."""
        text_starts = tokens.offsets[text_indices]
        window_starts = np.maximum(match_positions - self.window, text_starts)
        window_ends = np.minimum(
            match_positions + 1 + self.window, tokens.offsets[text_indices + 1]
        )

        def count_in_spans(
            words: Sequence[str], *spans: tuple[np.ndarray, np.ndarray]
        ) -> list[np.ndarray]:
            positions = np.flatnonzero(_is_one_of(tokens, words)[tokens.index])
            return [
                positions.searchsorted(end) - positions.searchsorted(start)
                for start, end in spans
            ]

        quotes_before, quotes_in_window = count_in_spans(
            QUOTATION_MARKS,
            (text_starts, match_positions),
            (window_starts, window_ends),
        )
        (n_reporting,) = count_in_spans(
            REPORTING_WORDS, (window_starts, match_positions)
        )
        (n_second_person,) = count_in_spans(
            SECOND_PERSON_WORDS, (window_starts, window_ends)
        )
        in_quotes = (quotes_before % 2 == 1) & (quotes_in_window > 0)
        return np.select(
            [in_quotes, n_second_person > 0, n_reporting > 0], [2, 1, 2], 0
        )


@scratch_space()
def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: Settings = Settings()
) -> ToxicityModel:
    """Fit the lexicon and coefficients on a bounded sample, with ``labels.label`` as the target.

    With no training examples, the model falls back to the known terms and prior coefficients.
    """
    sample_df = stash(sample_labelled_documents(docs, labels, settings.sample))
    terms = learn_terms(sample_df, settings.known_terms)
    model = ToxicityModel(terms, settings.window)
    scored_df = sample_df.select(
        "row_key", "label", _toxicity_column(docs.sparkSession, model)
    )
    examples = (
        scored_df.select("row_key", "label", "found.*").toArrow().sort_by("row_key")
    )
    features = _build_features(
        *(examples[name].to_numpy() for name in _EVIDENCE_COLUMNS)
    )
    return replace(
        model, coefficients=_fit_logistic(features, examples["label"].to_numpy())
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's ``doc_id``, toxicity ``score`` from 0 to 1, and evidence columns.

    The evidence columns are ``plain``, ``aimed``, ``quoted`` and ``n_words``. All texts without a
    match, including empty texts, get the same score.
    """
    scored_df = docs.select(document_id(), _toxicity_column(docs.sparkSession, model))
    return scored_df.select("doc_id", "found.*")


def drop_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep documents that score below ``threshold``. Preserves all columns and does not shuffle."""
    return docs.where(_toxicity_column(docs.sparkSession, model)["score"] < threshold)


def _toxicity_column(spark: SparkSession, model: ToxicityModel) -> Column:
    return make_arrow_udf(spark, model.assess, _RESULT_SCHEMA)(sanitized_text()).alias(
        "found"
    )


def _is_one_of(tokens: Words, words: Sequence[str]) -> np.ndarray:
    return pc.is_in(tokens.distinct, pa.array(list(words))).to_numpy(
        zero_copy_only=False
    )


def _build_features(
    plain: np.ndarray, aimed: np.ndarray, quoted: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    """Build the feature matrix: intercept, log1p(abuse score), log1p(abuse density in percent)."""
    abuse_score = _CONTEXT_SCORES @ np.stack([plain, aimed, quoted])
    density = 100 * abuse_score / (n_words + 50)
    return np.column_stack(
        [np.ones(len(abuse_score)), np.log1p(abuse_score), np.log1p(density)]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Compute MAP coefficients under a Gaussian prior, using Newton's method with clipped steps."""
    prior = np.array(_PRIOR_COEFFICIENTS)
    coefficients = prior.copy()
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (probs - labels) + _PRIOR_PRECISION * (
            coefficients - prior
        )
        hessian = (features.T * probs * (1 - probs)) @ features
        step = np.linalg.solve(
            hessian + _PRIOR_PRECISION * np.eye(len(prior)), gradient
        )
        coefficients -= step / max(np.linalg.norm(step), 1)
    return tuple(coefficients.tolist())
