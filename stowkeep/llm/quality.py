"""Compression-based text quality classifier.

Zstandard dictionaries are trained on each class (good and bad), and the normalised difference
between a text's two compressed sizes is calibrated into a probability. A small dictionary captures
only a class's most common patterns, while a large one also captures its vocabulary, so one pair is
trained per size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from stowkeep.llm.arrays import RaggedArray
from stowkeep.llm.training import (
    Classifier,
    ConstantClassifier,
    Examples,
    logistic,
    sample_examples,
)

COMPRESSION_LEVEL = 3

# Hold out every nth example from dictionary training so that calibration uses unseen texts.
_CALIBRATION_STEP = 3
_PIECE_BYTES = 1024
_FRAME_BYTES = 16
_RIDGE_PENALTY = 0.3
_NEWTON_STEPS = 30


@dataclass(frozen=True)
class Dictionaries:
    """Zstandard dictionaries trained on bad and good texts, paired by size."""

    bad: Sequence[bytes]
    good: Sequence[bytes]

    def measure(self, texts: RaggedArray) -> np.ndarray:
        """Return each text's normalised size difference per pair, plus two reliability features.

        The difference is noisy for short texts and smaller for highly repetitive ones.
        """
        bad_sizes = _compressed_sizes(texts, self.bad)
        good_sizes = _compressed_sizes(texts, self.good)
        inv_sqrt_size = good_sizes[0] ** -0.5
        compression_ratio = good_sizes[0] / (texts.lengths + _FRAME_BYTES)
        return np.column_stack(
            [
                *((bad_sizes - good_sizes) / (bad_sizes + good_sizes)),
                inv_sqrt_size,
                compression_ratio,
            ]
        )


@dataclass(frozen=True)
class CompressionModel:
    """Compression dictionaries and a logistic model that maps their features to a probability."""

    dictionaries: Dictionaries
    slopes: np.ndarray
    intercept: float

    def scores(self, texts: RaggedArray) -> np.ndarray:
        log_odds = (self.dictionaries.measure(texts) * self.slopes).sum(
            axis=1
        ) + self.intercept
        return np.where(texts.lengths > 0, logistic(log_odds), 0.0)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 20_000,
    max_bytes: int = 24 << 20,
    dictionary_sizes: Sequence[int] = (4 << 10, 64 << 10),
) -> Classifier:
    """Fit a classifier for `labels.quality` on at most `max_rows` texts and `max_bytes` in total.

    Texts are not truncated. Apply the result with `training.with_scores`. Empty texts score 0. If
    either class has fewer than two examples, every score is the fraction of good labels, or 0.5
    if there are no examples. See `training.sample_examples` for null and duplicate label handling.
    """
    examples = sample_examples(
        docs, labels, "quality", max_rows=max_rows, max_bytes=max_bytes
    )
    if np.bincount(examples.labels, minlength=2).min() < 2:
        return ConstantClassifier(
            float(examples.labels @ examples.weights) if len(examples.labels) else 0.5
        )
    return train(examples, dictionary_sizes)


def train(examples: Examples, dictionary_sizes: Sequence[int]) -> CompressionModel:
    """Train the dictionaries on most of the examples and calibrate on the remaining holdout set."""
    rows_by_class = [np.flatnonzero(examples.labels == label) for label in (0, 1)]
    holdout_rows = np.concatenate([rows[::_CALIBRATION_STEP] for rows in rows_by_class])
    bad_texts, good_texts = (
        examples.texts.take(np.setdiff1d(rows, holdout_rows)) for rows in rows_by_class
    )
    # Use the same size for both classes, or the larger dictionary would compress every text better.
    sizes = [
        min(size, len(bad_texts.values) + 256, len(good_texts.values) + 256)
        for size in dictionary_sizes
    ]
    dictionaries = Dictionaries(
        *(
            [_train_dictionary(texts, n) for n in sizes]
            for texts in (bad_texts, good_texts)
        )
    )
    features = dictionaries.measure(examples.texts.take(holdout_rows))
    coefficients = _calibrate(
        features, examples.labels[holdout_rows], examples.weights[holdout_rows]
    )
    return CompressionModel(dictionaries, *coefficients)


def _train_dictionary(texts: RaggedArray, size: int) -> bytes:
    """Train a dictionary, falling back to the raw text bytes if there are too few samples."""
    try:
        samples = [text.tobytes() for text in texts]
        return zstandard.train_dictionary(
            size, samples, k=200, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return texts.values[:size].tobytes()


def _compressed_sizes(texts: RaggedArray, dictionaries: Sequence[bytes]) -> np.ndarray:
    """Return the compressed size of each text with each dictionary.

    A dictionary only helps at the start of a frame, so texts are compressed in short chunks.
    """
    sizes = np.zeros((len(dictionaries), len(texts)))
    for text_sizes, dictionary_bytes in zip(sizes, dictionaries):
        dictionary = zstandard.ZstdCompressionDict(dictionary_bytes)
        compress = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL, dictionary, write_dict_id=False
        ).compress
        for row, text in enumerate(texts):
            starts = range(0, max(len(text), 1), _PIECE_BYTES)
            text_sizes[row] = sum(
                len(compress(text[start : start + _PIECE_BYTES])) for start in starts
            )
    return sizes


def _calibrate(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression (Platt scaling) by Newton's method; return slopes and intercept."""
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 1e-3
    design_matrix = np.column_stack([(features - mean) / scale, np.ones(len(features))])
    weights = weights / weights.mean()
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = logistic(design_matrix @ coefficients)
        gradient = (
            design_matrix.T @ (weights * (predicted - labels))
            + _RIDGE_PENALTY * coefficients
        )
        hessian = (
            design_matrix.T * (weights * predicted * (1 - predicted)) @ design_matrix
        )
        step = np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(coefficients)), gradient
        )
        coefficients -= step / max(1.0, np.abs(step).max())
    slopes = coefficients[:-1] / scale
    return slopes, float(coefficients[-1] - slopes @ mean)
