"""A quality classifier based on supervised subword embeddings (fastText).

A document is represented by the mean embedding of its hashed word unigrams, word bigrams and
character n-grams. A linear layer and a softmax map that mean to label probabilities. Based on
Joulin, Grave, Bojanowski and Mikolov, "Bag of tricks for efficient text classification", EACL 2017.
"""

import pickle
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwatch.llm.arrays import (
    hash_to_bucket,
    offsets_to_parent_indices,
    concat_ranges,
    segment_sum,
    rolling_hashes,
)
from tillwatch.llm.tasks import (
    Batches,
    make_arrow_udf,
    document_id,
    map_batches,
    slice_batches,
    sanitized_text,
)
from tillwatch.llm.training import SampleLimits, sample_labelled_documents
from tillwatch.llm.words import Words, character_ngrams

# Materialising every n-gram of every word takes roughly a hundred times the text's size in memory.
_TRAINING_SLICE_BYTES = 2**17


@dataclass(frozen=True)
class Settings:
    """Model hyperparameters. Training runs ``steps`` updates on a sample bounded by ``sample``."""

    buckets: int = 2**18
    dimensions: int = 8
    ngram_sizes: tuple[int, ...] = (3, 4)
    steps: int = 12_000
    learning_rate: float = 0.3
    sample: SampleLimits = SampleLimits(rows=20_000, text_bytes=16 * 2**20)
    seed: int = 0


class TrainingExample(NamedTuple):
    """A document's distinct feature buckets, their relative frequencies, and its label."""

    buckets: np.ndarray
    shares: np.ndarray
    label: int


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier, with one ``embeddings`` row per bucket and ``output`` row per label."""

    settings: Settings
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @cached_property
    def _bucket_logits(self) -> np.ndarray:
        # The output layer is linear, so it can be applied before the embeddings are averaged.
        return self.embeddings @ self.output.T

    def score(self, texts: pa.Array) -> pa.Array:
        """Return each text's probability of label 1. Texts with no words use only the bias."""
        words, settings = Words.of(texts), self.settings
        logit_sums, counts = 0.0, 0
        for buckets, offsets in _word_features(words, settings.buckets):
            logit_sums += segment_sum(
                self._bucket_logits.take(buckets, axis=0), offsets
            )
            counts += np.diff(offsets)
        ngrams = character_ngrams(
            words.distinct, settings.ngram_sizes, settings.buckets
        )
        for buckets, offsets in ngrams:
            logit_sums += words.total(
                segment_sum(self._bucket_logits.take(buckets, axis=0), offsets)
            )
            counts += words.total(np.diff(offsets))
        return pa.array(
            _softmax(logit_sums / np.maximum(counts, 1)[:, None] + self.bias)[:, 1]
        )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, settings: Settings = Settings()
) -> QualityModel:
    """Fit the classifier on a bounded sample of the documents labelled 0 or 1 in ``labels.label``.

    SGD is sequential, so training runs in a single task. With no examples, every score is 0.5.
    """
    sample = sample_labelled_documents(docs, labels, settings.sample)
    sorted_sample = sample.repartition(1).sortWithinPartitions("row_key")
    model_df = map_batches(
        sorted_sample, partial(_fit_partition, settings=settings), "model binary"
    )
    models = [pickle.loads(row.model) for row in model_df.collect()]
    return models[0] if models else train_sgd([], settings)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each document's ``doc_id`` and ``score``, the probability of label 1 given its text."""
    score_udf = make_arrow_udf(docs.sparkSession, model.score, "double")
    return docs.select(document_id(), score_udf(sanitized_text()).alias("score"))


def build_examples(
    texts: pa.Array, labels: list[int], settings: Settings
) -> list[TrainingExample]:
    """Extract hashed features from labelled texts, returning one training example per text."""
    words = Words.of(texts)
    doc_indices = offsets_to_parent_indices(words.offsets)
    keys = [
        offsets_to_parent_indices(offsets) << 32 | buckets
        for buckets, offsets in _word_features(words, settings.buckets)
    ]
    ngrams = character_ngrams(words.distinct, settings.ngram_sizes, settings.buckets)
    for buckets, offsets in ngrams:
        counts = np.diff(offsets)[words.index]
        keys.append(
            np.repeat(doc_indices, counts) << 32
            | buckets[concat_ranges(offsets[words.index], counts)]
        )
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    bounds = np.searchsorted(keys, np.arange(1, len(texts)) << 32)
    features = zip(
        np.split(keys.astype(np.int32), bounds), np.split(counts, bounds), labels
    )
    return [
        TrainingExample(doc_buckets, (n / n.sum()).astype(np.float32), label)
        for doc_buckets, n, label in features
    ]


def train_sgd(examples: list[TrainingExample], settings: Settings) -> QualityModel:
    """Minimise cross-entropy by stochastic gradient descent with linear learning rate decay."""
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((settings.buckets, settings.dimensions), np.float32)
    output = rng.normal(0, settings.dimensions**-0.5, (2, settings.dimensions))
    bias = np.zeros(2)
    epochs = -(-settings.steps // max(len(examples), 1))
    shuffled_indices = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(epochs)]
    )
    for step, example_index in enumerate(shuffled_indices[: settings.steps]):
        buckets, weights, label = examples[example_index]
        vectors = embeddings.take(buckets, axis=0)
        hidden = weights @ vectors
        error = _softmax(output @ hidden + bias)
        error[label] -= 1
        error *= settings.learning_rate * (1 - step / settings.steps)
        # Normalise so that the mean embedding's step size does not depend on the feature count.
        update_weights = weights / max(weights @ weights, 1e-12)
        embeddings[buckets] = vectors - np.outer(
            update_weights, (error @ output).astype(np.float32)
        )
        output -= np.outer(error, hidden) / (1 + hidden @ hidden)
        bias -= error
    return QualityModel(settings, embeddings, output.astype(np.float32), bias)


def _word_features(words: Words, n_buckets: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the hash buckets and per-text offsets of word unigrams and of word bigrams.

    A word that repeats the previous word gets a sentinel hash, so consecutive repetition produces
    the same feature whichever word is repeated.
    """
    hashes = words.hashes()
    doc_word_keys = offsets_to_parent_indices(words.offsets) << 32 | words.index
    hashes[1:][doc_word_keys[1:] == doc_word_keys[:-1]] = 0
    ngrams = [rolling_hashes(hashes, words.offsets, width) for width in (1, 2)]
    return [(hash_to_bucket(values, n_buckets), offsets) for values, offsets in ngrams]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _fit_partition(batches: Batches, settings: Settings) -> Batches:
    examples = []
    for batch in slice_batches(batches, _TRAINING_SLICE_BYTES):
        examples += build_examples(batch["text"], batch["label"].to_pylist(), settings)
    yield pa.record_batch({"model": [pickle.dumps(train_sgd(examples, settings))]})
