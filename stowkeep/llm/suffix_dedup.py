"""Byte-level substring deduplication against earlier documents, using suffix arrays."""

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    octet_length,
    when,
)

from stowkeep.llm import corpus
from stowkeep.llm.arrays import RaggedArray, ranges, find_runs
from stowkeep.llm.passages import (
    PASSAGES_PER_ANCHOR,
    ByteWindows,
    RepeatedRuns,
    covered_length,
    outside,
    find_repeated_windows,
    merge_spans_by_document,
)
from stowkeep.llm.suffix_array import suffix_arrays

SHARD_BYTES = 1 << 20


def remove_repeated_bytes(
    docs: DataFrame,
    *,
    width: int = 50,
    shard_bytes: int = SHARD_BYTES,
    passages_per_anchor: int = PASSAGES_PER_ANCHOR,
) -> DataFrame:
    """Remove every `width`-byte substring that also occurs in a document with a smaller ID.

    Matches are computed on the original input and never cross documents. Adds `removed_spans`
    (alternating start and end offsets of each maximal span), `n_removed`, `kept_bytes` and
    `kept_text`, which also drops any partial UTF-8 characters left at span boundaries.

    Nothing is removed from null, empty or short texts. Rows with the same ID are not deduplicated
    against each other, and null IDs sort last. Existing output columns are overwritten.
    `shard_bytes` and `passages_per_anchor` affect shard size (see `passages`) but not the result.
    """
    windows = ByteWindows(width)
    search_fn = partial(first_holders, width=width)
    with corpus.passing_steps(docs.sparkSession) as materialize:
        texts_df = corpus.deduplicate_texts(docs)
        repeats_df = find_repeated_windows(
            texts_df, windows, search_fn, shard_bytes, passages_per_anchor
        )
        later_repeats_df = repeats_df.where(col("holder") < col("first_id"))
        spans_df = materialize(merge_spans_by_document(texts_df, later_repeats_df))

    def build_span_columns(matched: Column) -> dict[str, Column]:
        n_bytes = octet_length(corpus.utf8_bytes())
        is_later_copy = matched.isNull() & (n_bytes >= width)
        text_spans = coalesce(matched["spans"], array().cast("array<int>"))
        return {
            "removed_spans": when(is_later_copy, array(lit(0), n_bytes)).otherwise(
                text_spans
            )
        }

    joined_df = corpus.join_results(
        docs, corpus.document_key(), spans_df, build_span_columns
    )
    kept_bytes = arrow_udf(_remove_spans_as_bytes, "binary")(
        corpus.utf8_bytes(), "removed_spans"
    )
    return joined_df.withColumns(
        {
            "n_removed": covered_length("removed_spans"),
            "kept_bytes": kept_bytes,
            "kept_text": arrow_udf(_remove_spans_as_text, "string")(
                corpus.utf8_bytes(), "removed_spans"
            ),
        }
    )


def first_holders(shard: pa.Table, width: int) -> RepeatedRuns:
    """Find the minimum document rank (`first_id`) for each repeated window in a shard.

    Passages with the same anchor are concatenated for suffix sorting. Equal windows are adjacent
    in the suffix array after dropping suffixes with fewer than `width` bytes left in their passage.
    """
    passages = RaggedArray.of_bytes(shard["passage"])
    anchor_starts, _ = find_runs(shard["anchor"].to_numpy())
    by_anchor = RaggedArray(
        passages.values, passages.bounds[np.append(anchor_starts, len(passages))]
    )
    byte_to_passage = passages.owners()
    suffixes = suffix_arrays(by_anchor)
    suffixes = suffixes[
        suffixes + width <= passages.bounds[byte_to_passage[suffixes] + 1]
    ]

    run_starts, sizes = find_runs(
        sliding_window_view(passages.values, width)[suffixes].view(f"V{width}")[:, 0]
    )
    ranks = shard["first_id"].to_numpy()[byte_to_passage[suffixes]]
    copies = shard["copies"].to_numpy()[byte_to_passage[suffixes]]
    min_rank = np.zeros(len(passages.values), np.int64)
    is_repeated = np.zeros(len(passages.values), bool)
    min_rank[suffixes] = np.minimum.reduceat(ranks, run_starts).repeat(sizes)
    is_repeated[suffixes] = (np.add.reduceat(copies, run_starts) > 1).repeat(sizes)

    windows = ranges(passages.starts, passages.lengths - width + 1)
    run_starts, sizes = find_runs(
        byte_to_passage[windows], min_rank[windows], is_repeated[windows]
    )
    starts = windows[run_starts]
    sizes = sizes[is_repeated[windows[run_starts]]]
    starts = starts[is_repeated[starts]]
    passage_idx = byte_to_passage[starts]
    return RepeatedRuns(
        passage_idx, starts - passages.starts[passage_idx], sizes, min_rank[starts]
    )


def _remove_spans_as_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        map(b"".join, map(_slices_outside_spans, texts, spans)), pa.binary()
    )


def _remove_spans_as_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = map(_slices_outside_spans, texts, spans)
    decoded = ([chunk.decode(errors="ignore") for chunk in chunks] for chunks in rows)
    return pa.array(map("".join, decoded), pa.string())


def _slices_outside_spans(text: pa.Scalar, spans: pa.Scalar) -> list[bytes]:
    return outside(spans.as_py(), text.as_py())
