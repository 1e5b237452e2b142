"""Bounded sampling of labelled texts for classifier training, and document scoring."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    crc32,
    monotonically_increasing_id,
    octet_length,
    xxhash64,
)

from stowkeep.llm.arrays import RaggedArray, iter_text_slices
from stowkeep.llm.corpus import broadcast_with_code, store, utf8_bytes
from stowkeep.sinks.scratch import short_lived_scratch

_SCORING_BYTES = 2 << 20


class Classifier(Protocol):
    def scores(self, texts: RaggedArray) -> np.ndarray:
        """Return the probability of label 1 for each text."""


@dataclass(frozen=True)
class ConstantClassifier:
    """Fixed-score fallback for an empty or single-class training set."""

    score: float

    def scores(self, texts: RaggedArray) -> np.ndarray:
        return np.full(len(texts), self.score)


@dataclass(frozen=True)
class Examples:
    """Untruncated texts with binary labels, weighted to restore the original class proportions."""

    texts: RaggedArray
    labels: np.ndarray
    weights: np.ndarray


def in_fold(n_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of the `doc_id` string modulo `n_folds` is `fold`. False for null."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def sample_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, *, max_rows: int, max_bytes: int
) -> Examples:
    """Take a stratified sample of full texts in hash order, giving each class half of each limit.

    Labels other than 0 and 1, or with no matching document, are ignored. Conflicting labels
    resolve to 1, and identical texts are deduplicated. Sampling is done on IDs, so texts are
    neither shuffled nor collected beyond the limits.
    """
    with short_lived_scratch(docs.sparkSession):
        valid_labels = store(
            labels.select("doc_id", col(label_col).cast("int").alias("label"))
            .where(col("label").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.max("label").alias("label"))
            .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
            .withColumn("draw", xxhash64("doc_id"))
        )
        counts_by_label = dict(valid_labels.groupBy("label").count().take(2))
        sampled_labels = _limit_per_class(valid_labels, max_rows // 2, "draw")
        texts = docs.select("doc_id", utf8_bytes().alias("text")).join(
            broadcast(sampled_labels), "doc_id"
        )
        metadata_cols = {
            "size": octet_length("text"),
            "text_hash": xxhash64("text"),
            "row": monotonically_increasing_id(),
        }
        texts = store(
            texts.withColumns(metadata_cols).where(col("size") <= max_bytes // 2)
        )
        sort_cols = "draw", "text_hash", "row"
        cumulative_bytes = F.sum("size").over(
            Window.partitionBy("label").orderBy(*sort_cols)
        )
        rows_within_limits = (
            _limit_per_class(texts.drop("text"), max_rows // 2, *sort_cols)
            .select("row", cumulative_bytes.alias("so_far"))
            .where(col("so_far") <= max_bytes // 2)
        )
        sample = texts.join(broadcast(rows_within_limits), "row", "left_semi").toArrow()
    sample = sample.sort_by([(name, "ascending") for name in sort_cols])
    _, first_indices = np.unique(sample["text_hash"].to_numpy(), return_index=True)
    sample = sample.take(np.sort(first_indices))
    classes = sample["label"].to_numpy()
    class_counts = np.array([counts_by_label.get(value, 0) for value in (0, 1)])
    weights = class_counts[classes] / np.bincount(classes, minlength=2)[classes]
    return Examples(
        RaggedArray.of_bytes(sample["text"]), classes, weights / max(weights.sum(), 1)
    )


def with_scores(docs: DataFrame, model: Classifier) -> DataFrame:
    """Add a `score` column between 0 and 1, computed only from each row's full text.

    Null text is scored as empty, and an existing `score` column is replaced. No shuffle is
    needed, and the model size is independent of the corpus.
    """
    broadcast_model = broadcast_with_code(docs.sparkSession, model)

    @arrow_udf("double")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_text_slices(batch, _SCORING_BYTES):
                yield pa.array(broadcast_model.value.scores(texts), pa.float64())

    return docs.withColumn("score", score_batches(utf8_bytes()))


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Compute the sigmoid of a logit difference, equivalent to a two-class softmax."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _limit_per_class(df: DataFrame, limit: int, *sort_cols: str) -> DataFrame:
    negatives, positives = (
        df.where(col("label") == n).orderBy(*sort_cols).limit(limit) for n in (0, 1)
    )
    return negatives.unionByName(positives)
