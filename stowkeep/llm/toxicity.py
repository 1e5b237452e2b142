"""A toxicity classifier on averaged subword embeddings (Joulin et al., Bojanowski et al., 2017).

Each word is represented by itself and its character n-grams, each hashed to a row of an
embedding table. These vectors are averaged per text and passed to a linear softmax layer.
Out-of-vocabulary misspellings still share most of their n-grams with the intended word.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stowkeep.llm.arrays import (
    RaggedArray,
    iter_bounded_slices,
    lengths_to_offsets,
    ranges,
)
from stowkeep.llm.training import (
    Classifier,
    ConstantClassifier,
    Examples,
    logistic,
    sample_examples,
)
from stowkeep.llm.words import find_words, lower, mix64, ngram_hashes

NGRAM_WIDTHS = (3, 4, 5, 6)

_VOCABULARY_BATCH_BYTES = 128 << 10
# Smoothing pseudocount, added to each bucket at the overall rate before comparing class rates.
_PRIOR_OCCURRENCES = 5
# Log-likelihood ratio threshold that only a few of a million buckets reach by chance.
_SIGNIFICANCE = 8
_LEARNING_RATE = 0.4
_MOMENTUM, _SQUARE_MOMENTUM = 0.8, 0.95


@dataclass
class SubwordModel:
    """`embeddings` has a row per hash bucket; `output` and `bias` have a column per class."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def scores(self, texts: RaggedArray) -> np.ndarray:
        bags = SubwordBags(texts, len(self.embeddings))
        return logistic(
            bags.averages(self._bucket_log_odds) + self.bias[1] - self.bias[0]
        )

    @cached_property
    def _bucket_log_odds(self) -> np.ndarray:
        """Per-bucket log odds. The output layer is linear, so it can be applied before averaging."""
        return self.embeddings @ (self.output[:, 1] - self.output[:, 0])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 20_000,
    max_bytes: int = 12 << 20,
    n_buckets: int = 1 << 20,
    dimensions: int = 4,
    epochs: int = 25,
) -> Classifier:
    """Fit a classifier for `labels.toxic` on a sample capped at `max_rows` and `max_bytes`.

    Texts are never truncated. Apply the model with `training.with_scores`. A text without words
    maps to the zero vector, so its score depends only on the bias. If the sample has one class,
    every score is that label; if it is empty, every score is 0. See `training.sample_examples`
    for how null and duplicate labels are handled.
    """
    examples = sample_examples(
        docs, labels, "toxic", max_rows=max_rows, max_bytes=max_bytes
    )
    if len(set(examples.labels)) < 2:
        return ConstantClassifier(float(examples.labels.any()))
    return train(examples, n_buckets, dimensions, epochs)


def train(
    examples: Examples, n_buckets: int, dimensions: int, epochs: int
) -> SubwordModel:
    """Jointly fit the embeddings and softmax layer by gradient descent on cross-entropy loss.

    A few words determine the label, and averaging over a long text dilutes their signal. To
    compensate, each embedding's learning rate grows with the class skew of its n-grams.
    """
    bags = SubwordBags(examples.texts, n_buckets)
    pa.default_memory_pool().release_unused()
    lr_scales = _squared_log_ratios(bags, examples.labels).astype(np.float32)[:, None]
    rng = np.random.default_rng(0)
    embeddings = np.zeros((n_buckets, dimensions), np.float32)
    output = rng.standard_normal((dimensions, 2), np.float32)
    bias = np.zeros(2, np.float32)
    optimizers = _Adam(embeddings, lr_scales), _Adam(output), _Adam(bias)
    signs = np.array([-1, 1], np.float32)
    for _ in range(epochs):
        direction = output @ signs
        predicted = logistic(bags.averages(embeddings @ direction) + bias @ signs)
        errors = (predicted - examples.labels) * examples.weights
        bucket_errors = bags.spread(errors / bags.sizes).astype(np.float32)
        gradients = (
            np.outer(bucket_errors, direction),
            np.outer(bucket_errors @ embeddings, signs),
            errors.sum() * signs,
        )
        for optimizer, gradient in zip(optimizers, gradients):
            optimizer.step(gradient)
    return SubwordModel(embeddings, output, bias)


class SubwordBags:
    """Bag-of-subwords features, stored as word IDs per text and batches of buckets per word."""

    def __init__(self, texts: RaggedArray, n_buckets: int):
        self._words, vocabulary = find_words(lower(texts)).numbered()
        self._n_words = len(vocabulary)
        self._n_buckets = n_buckets
        self._slices = [
            (word_slice, subword_buckets(vocabulary.take(word_slice), n_buckets))
            for word_slice in iter_bounded_slices(
                vocabulary.bounds, _VOCABULARY_BATCH_BYTES
            )
        ]
        self.sizes = np.maximum(self._sums_by_text(np.ones(n_buckets, np.int32)), 1)

    def averages(self, bucket_values: np.ndarray) -> np.ndarray:
        """Average per-bucket values over the subwords of each text."""
        return self._sums_by_text(bucket_values) / self.sizes

    def spread(self, text_values: np.ndarray) -> np.ndarray:
        """Scatter-add per-text values into buckets, once per subword occurrence."""
        word_sums = np.zeros(self._n_words)
        np.add.at(
            word_sums, self._words.values, np.repeat(text_values, self._words.lengths)
        )
        return self._sums_by_bucket(word_sums)

    def occurrences(self, text_indices: np.ndarray) -> np.ndarray:
        """Count bucket occurrences in the selected texts, counting each word once per text."""
        doc_frequencies = np.zeros(self._n_words)
        for text_index in text_indices:
            doc_frequencies[self._words[text_index]] += 1
        return self._sums_by_bucket(doc_frequencies)

    def _sums_by_bucket(self, word_values: np.ndarray) -> np.ndarray:
        bucket_sums = np.zeros(self._n_buckets)
        for word_slice, buckets in self._slices:
            np.add.at(
                bucket_sums,
                buckets.values,
                word_values[word_slice].repeat(buckets.lengths),
            )
        return bucket_sums

    def _sums_by_text(self, bucket_values: np.ndarray) -> np.ndarray:
        word_sums = np.zeros(self._n_words)
        for word_slice, buckets in self._slices:
            word_sums[word_slice] = RaggedArray(
                bucket_values[buckets.values], buckets.bounds
            ).sums()
        return RaggedArray(word_sums[self._words.values], self._words.bounds).sums()


def subword_buckets(vocabulary: RaggedArray, n_buckets: int) -> RaggedArray:
    """Hash each word and its character n-grams to buckets, with `<` and `>` as boundary markers."""
    padded_words = [f"<{str(word, 'utf-8')}>" for word in vocabulary]
    code_points = np.frombuffer("".join(padded_words).encode("utf-32-le"), "<u4")
    char_hashes = RaggedArray.of_lengths(
        mix64(code_points.astype(np.uint64)), list(map(len, padded_words))
    )
    hash_groups = [ngram_hashes(char_hashes, width) for width in NGRAM_WIDTHS]
    hash_groups.append(find_words(vocabulary).hashes())
    offsets = lengths_to_offsets(sum(hashes.lengths for hashes in hash_groups))
    buckets = np.empty(offsets[-1], np.int32)
    write_offsets = offsets[:-1].copy()
    for hashes in hash_groups:
        buckets[ranges(write_offsets, hashes.lengths)] = hashes.values % n_buckets
        write_offsets += hashes.lengths
    return RaggedArray(buckets, offsets)


def _squared_log_ratios(bags: SubwordBags, labels: np.ndarray) -> np.ndarray:
    """Return the squared log ratio of each bucket's class rates, weighted by significance."""
    class_indices = (np.flatnonzero(labels == value) for value in (0, 1))
    counts = np.array(
        [bags.occurrences(indices) for indices in class_indices], np.float32
    )
    class_priors = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    clean, toxic = counts / class_priors + _PRIOR_OCCURRENCES
    expected = counts.sum(axis=0) * class_priors
    log_likelihood_ratio = (counts * np.log((counts + 1e-9) / (expected + 1e-9))).sum(
        axis=0
    )
    return np.log(toxic / clean) ** 2 * logistic(log_likelihood_ratio - _SIGNIFICANCE)


class _Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates a parameter array in place."""

    def __init__(self, parameters: np.ndarray, lr_scales: np.ndarray | float = 1.0):
        self._parameters = parameters
        self._rates = _LEARNING_RATE * lr_scales
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)
        self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        """Apply one update, overwriting `gradient` as a scratch buffer."""
        self._steps += 1
        self._mean *= _MOMENTUM
        self._mean += gradient
        self._square *= _SQUARE_MOMENTUM
        self._square += np.square(gradient, out=gradient)
        mean_correction, square_correction = (
            (1 - momentum**self._steps) / (1 - momentum)
            for momentum in (_MOMENTUM, _SQUARE_MOMENTUM)
        )
        update = np.sqrt(self._square, out=gradient)
        update += 1e-12
        np.divide(self._mean, update, out=update)
        update *= self._rates * (square_correction**0.5 / mean_correction)
        self._parameters -= update
