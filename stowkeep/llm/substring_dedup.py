"""Word-level substring deduplication across a corpus, using one FM-index per shard."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from stowkeep.llm import corpus
from stowkeep.llm.arrays import RaggedArray, find_runs
from stowkeep.llm.fm_index import FMIndex
from stowkeep.llm.passages import (
    PASSAGES_PER_ANCHOR,
    RepeatedRuns,
    WordWindows,
    covered_length,
    outside,
    find_repeated_windows,
    merge_spans_by_document,
)
from stowkeep.llm.words import find_words

SHARD_BYTES = 2 << 20

_CLEANED_SCHEMA = "n_words long, removed_spans array<int>, kept_text string"


def remove_repeated_words(
    docs: DataFrame,
    *,
    width: int = 35,
    shard_bytes: int = SHARD_BYTES,
    passages_per_anchor: int = PASSAGES_PER_ANCHOR,
) -> DataFrame:
    """Remove every sequence of `width` consecutive words that occurs more than once in the corpus.

    All occurrences are removed, including repeats within a document. Words are split on ASCII
    whitespace and compared exactly. Adds `n_words`, `removed_spans` (alternating start and end
    word offsets of each maximal span), `n_removed` and `kept_text` (joined by single spaces).

    A null or empty text has no words. IDs are ignored, so duplicate rows of at least `width` words
    are all emptied. Existing output columns are overwritten. `shard_bytes` and
    `passages_per_anchor` control shard size (see `passages`) and don't affect the result.
    """
    windows = WordWindows(width)
    search_fn = partial(long_matches, width=width)
    with corpus.passing_steps(docs.sparkSession) as materialize:
        texts_df = corpus.deduplicate_texts(docs)
        repeats_df = find_repeated_windows(
            texts_df, windows, search_fn, shard_bytes, passages_per_anchor
        )
        spans_df = materialize(
            merge_spans_by_document(texts_df, repeats_df).where(col("copies") == 1)
        )

    @arrow_udf(_CLEANED_SCHEMA)
    def clean_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = (
            _remove_word_spans(text.as_py(), text_spans.as_py(), width)
            for text, text_spans in zip(texts, spans)
        )
        fields = {
            "n_words": pa.int64(),
            "removed_spans": spans.type,
            "kept_text": pa.string(),
        }
        return pa.array(rows, pa.struct(fields))

    def build_span_columns(matched: Column) -> dict[str, Column]:
        return {"removed_spans": matched["spans"]}

    joined_df = corpus.join_results(
        docs, corpus.document_key(), spans_df, build_span_columns
    )
    result = clean_texts(corpus.utf8_bytes(), "removed_spans")
    return corpus.with_struct_fields(
        joined_df, result, "n_words", "removed_spans", "kept_text"
    ).withColumn("n_removed", covered_length("removed_spans"))


def long_matches(shard: pa.Table, width: int) -> RepeatedRuns:
    """Find matches of at least `width` words by querying a shard's FM-index with its passages.

    Every passage matches itself, so a match must occur twice unless the passage has duplicates.
    """
    word_ids, _ = find_words(RaggedArray.of_bytes(shard["passage"])).numbered()
    min_counts = np.where(shard["copies"].to_numpy() > 1, 1, 2)
    is_long_match = (
        FMIndex(word_ids).matching_statistics(word_ids, min_counts).values >= width
    )
    word_to_passage = word_ids.owners()
    starts, sizes = find_runs(word_to_passage, is_long_match)
    starts, sizes = starts[is_long_match[starts]], sizes[is_long_match[starts]]
    passage_idx = word_to_passage[starts]
    return RepeatedRuns(passage_idx, starts - word_ids.starts[passage_idx], sizes)


def _remove_word_spans(
    text: bytes, spans: list[int] | None, width: int
) -> tuple[int, list[int], str]:
    """Remove word spans from a text. `spans=None` means the whole text is duplicated."""
    words = text.split()
    if spans is None:
        spans = [0, len(words)] if len(words) >= width else []
    kept_bytes = b" ".join(b" ".join(run) for run in outside(spans, words) if run)
    return len(words), spans, kept_bytes.decode(errors="replace")
