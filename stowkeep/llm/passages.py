"""Shard a corpus so that indexing each shard independently finds every repeated window.

A *window* is a fixed number of consecutive symbols (bytes or words). Its *anchor* is its
minimizer, the smallest hash among its half-length n-grams, so identical windows always have the
same anchor. A *passage* is the text covered by consecutive windows with the same anchor, and
passages are partitioned into *shards* by anchor. No cross-shard comparison is needed, and the
work is linear in the corpus size.

Three optimizations keep shards small without changing the results. Passages with a unique anchor
cannot repeat and are filtered out. Identical passages are deduplicated before indexing. If an
anchor still has too many passages, they are split into single windows, each its own anchor.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftleft,
    xxhash64,
)

from stowkeep.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    ranges,
    find_runs,
    iter_text_batches,
)
from stowkeep.llm.corpus import choose_group_count, store, total
from stowkeep.llm.repeats import KeyBatch, find_repeated_keys
from stowkeep.llm.words import (
    LOW_BYTE_MASKS,
    GOLDEN_RATIO_64,
    find_words,
    mix64,
    sliding_uint64,
    rolling_hashes,
)

PASSAGES_PER_ANCHOR = 48

_WINDOWS_PER_BATCH = 1 << 15
_PASSAGES_PER_BATCH = 10_000

# Join key from search results back to passage occurrences: 128 bits of hash, including the anchor.
_PASSAGE_KEY = ["anchor", "passage_hash"]
_TEXT_COLUMNS = ["text_id", "first_id", "copies"]
_OCCURRENCE_SCHEMA = """
    text_id long, first_id long, copies long,
    start int, n_windows int, anchor long, passage binary"""


class RepeatedRuns(NamedTuple):
    """Runs of repeated windows within passages.

    `holder`, if known, is the lowest rank among the documents that contain each run.
    """

    passage: np.ndarray
    offset: np.ndarray
    n_windows: np.ndarray
    holder: np.ndarray | None = None


class PassageSplits(NamedTuple):
    """The passages of a batch of texts, in order.

    `n_anchors` is 2 if repeats within a text count and the anchor occurs more than once in the
    passage, as in periodic text, since the passage may then contain duplicate windows.
    """

    text: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    n_anchors: np.ndarray


@dataclass(frozen=True)
class ByteWindows:
    """Windows of `width` bytes, which count as repeated only if they occur in multiple texts."""

    width: int
    bytes_per_symbol = 1
    within_texts = False

    def cut(self, texts: RaggedArray, gram: int) -> PassageSplits:
        def hash_ngrams(data: np.ndarray) -> np.ndarray:
            packed_bytes = sliding_uint64(data) & LOW_BYTE_MASKS[min(gram, 8)]
            n_grams = len(data) - gram + 1
            hashes = packed_bytes[max(gram - 8, 0) :][:n_grams]
            for offset in range(0, gram - 8, 8):
                hashes = (
                    hashes * GOLDEN_RATIO_64 + packed_bytes[offset : offset + n_grams]
                )
            return mix64(hashes)

        return _split_at_anchors(texts, hash_ngrams, gram, self.width)

    def spell(
        self, texts: RaggedArray, batches: list[PassageSplits]
    ) -> Iterator[pa.Array]:
        for splits in batches:
            starts = texts.starts[splits.text] + splits.start
            yield texts.spans(starts, splits.n_windows + self.width - 1).to_binary()


@dataclass(frozen=True)
class WordWindows:
    """Windows of `width` words. Words in a passage are separated by a single space."""

    width: int
    bytes_per_symbol = 5
    within_texts = True

    def cut(self, texts: RaggedArray, gram: int) -> PassageSplits:
        hashes = find_words(texts).hashes()
        splits = _split_at_anchors(
            hashes, lambda chunk: rolling_hashes(chunk, gram), gram, self.width
        )
        n_grams = splits.n_windows + self.width - gram
        positions = ranges(hashes.starts[splits.text] + splits.start, n_grams)
        is_anchor = mix64(rolling_hashes(hashes.values, gram))[
            positions
        ] == splits.anchor.repeat(n_grams)
        n_anchors = RaggedArray.of_lengths(is_anchor.astype(np.int64), n_grams).sums()
        return splits._replace(n_anchors=np.minimum(n_anchors, 2))

    def spell(
        self, texts: RaggedArray, batches: list[PassageSplits]
    ) -> Iterator[pa.Array]:
        words = find_words(texts)
        word_bytes = words.spellings().to_binary()
        for splits in batches:
            lengths = splits.n_windows + self.width - 1
            passage_words = word_bytes.take(
                ranges(words.bounds[splits.text] + splits.start, lengths)
            )
            yield pc.binary_join(
                pa.LargeListArray.from_arrays(
                    lengths_to_offsets(lengths), passage_words
                ),
                b" ",
            )


Windows = ByteWindows | WordWindows


def find_repeated_windows(
    texts: DataFrame,
    windows: Windows,
    search: Callable[[pa.Table], RepeatedRuns],
    shard_bytes: int,
    passages_per_anchor: int = PASSAGES_PER_ANCHOR,
) -> DataFrame:
    """Search each shard of the `corpus.deduplicate_texts` output and map matches back to the texts.

    `search` receives a shard's distinct `(anchor, passage, first_id, copies)` rows, sorted by
    anchor. Returns `(text_id, first_id, start, end, holder)` for the span of symbols covered by
    each run of repeated windows.
    """
    occurrences = _find_candidate_passages(
        texts, windows, gram=max((windows.width - 1) // 2, 1)
    )
    passages = store(_deduplicate_passages(occurrences))
    hot_anchors = store(
        passages.groupBy("anchor").count().where(col("count") > passages_per_anchor)
    )
    text_columns = {
        "text_id": monotonically_increasing_id(),
        "n_bytes": octet_length("passage"),
    }
    hot_passages = _with_passage_hash(
        passages.join(hot_anchors, "anchor", "left_semi")
    ).withColumns(text_columns)
    hot_passages = store(hot_passages.withColumnRenamed("passage", "text"))
    single_windows = _find_candidate_passages(hot_passages, windows, gram=windows.width)

    distinct_windows = store(_deduplicate_passages(single_windows))
    total_bytes = total(passages.unionByName(distinct_windows), octet_length("passage"))
    passages_to_index = passages.join(hot_anchors, "anchor", "left_anti").unionByName(
        distinct_windows
    )
    n_shards = choose_group_count(texts.sparkSession, total_bytes, shard_bytes)
    runs = store(
        _search_shards(_with_passage_hash(passages_to_index), search, n_shards)
    )

    window_runs = _map_runs_to_texts(runs, single_windows).join(
        hot_passages.select("text_id", *_PASSAGE_KEY), "text_id"
    )
    duplicate_runs = hot_passages.where(col("copies") > 1).select(
        *_PASSAGE_KEY, lit(0), "n_windows", "first_id"
    )
    hot_passage_runs = store(window_runs.select(runs.columns).union(duplicate_runs))
    end = col("offset") + col("n_windows") + windows.width - 1
    return _map_runs_to_texts(runs.union(hot_passage_runs), occurrences).select(
        "text_id", "first_id", col("offset").alias("start"), end.alias("end"), "holder"
    )


def merge_spans_by_document(texts: DataFrame, covered_spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent `(text_id, start, end)` spans within each text.

    Returns `(key, copies, spans)` for every text, keyed by its first document. `spans` is a flat
    array of alternating start and end offsets.
    """

    @arrow_udf("array<int>")
    def merge_spans(packed: pa.Array) -> pa.Array:
        spans = RaggedArray.of_lists(packed)
        row_prefixes = spans.owners() << 32
        starts = np.sort(row_prefixes | spans.values >> 32)
        ends = np.sort(row_prefixes | spans.values & 0xFFFFFFFF)
        is_gap = np.ones(len(starts) + 1, bool)
        is_gap[1:-1] = starts[1:] > ends[:-1]
        boundaries = np.column_stack([starts[is_gap[:-1]], ends[is_gap[1:]]]).ravel()
        counts = np.bincount(boundaries >> 32, minlength=len(spans))
        return RaggedArray.of_lengths(boundaries.astype(np.int32), counts).to_lists()

    packed = shiftleft(col("start").cast("long"), 32) + col("end")
    spans = covered_spans.groupBy("text_id").agg(
        merge_spans(collect_list(packed)).alias("spans")
    )
    spans_or_empty = coalesce("spans", array().cast("array<int>")).alias("spans")
    return texts.join(spans, "text_id", "left").select("key", "copies", spans_or_empty)


def covered_length(spans_col: str) -> Column:
    """Return the number of symbols covered by the spans in `spans_col`."""
    return aggregate(
        spans_col, lit(0).cast("long"), lambda acc, boundary: boundary - acc
    )


def outside(spans: list[int], symbols: Sequence) -> list[Sequence]:
    """Return the slices of `symbols` before, between and after the spans."""
    boundaries = [0, *spans, len(symbols)]
    return [symbols[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]


def _find_candidate_passages(
    texts: DataFrame, windows: Windows, gram: int
) -> DataFrame:
    """Return all occurrences of passages whose anchor is repeated.

    Detecting repeated anchors shuffles only numeric values, not text.
    """

    def iter_anchor_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[KeyBatch]:
        for batch, text_bytes in iter_text_batches(batches):
            splits = windows.cut(text_bytes, gram)
            slots = ranges(0, np.bincount(splits.text))
            columns = splits.anchor, batch["text_id"].to_numpy()[splits.text], slots
            yield KeyBatch(*(column.repeat(splits.n_anchors) for column in columns))

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text_bytes in iter_text_batches(batches):
            all_splits, slots = windows.cut(text_bytes, gram), RaggedArray.of_lists(
                batch["slots"]
            )
            indices = np.searchsorted(all_splits.text, slots.owners()) + slots.values
            indices = np.flatnonzero(np.bincount(indices))
            chunks = np.array_split(indices, len(indices) // _PASSAGES_PER_BATCH + 1)
            split_batches = [
                PassageSplits(*(column[chunk] for column in all_splits))
                for chunk in chunks
            ]
            for splits, passage_bytes in zip(
                split_batches, windows.spell(text_bytes, split_batches)
            ):
                yield pa.record_batch(
                    {
                        **{
                            name: batch[name].take(splits.text)
                            for name in _TEXT_COLUMNS
                        },
                        "start": splits.start.astype(np.int32),
                        "n_windows": splits.n_windows.astype(np.int32),
                        "anchor": splits.anchor.view(np.int64),
                        "passage": passage_bytes,
                    }
                )

    n_symbols = total(texts, "n_bytes") // windows.bytes_per_symbol
    n_anchors = 2 * n_symbols // (windows.width - gram + 2)
    repeated = find_repeated_keys(
        texts["text_id", "text"], iter_anchor_keys, n_anchors, windows.within_texts
    )
    slots = store(repeated.groupBy("text_id").agg(collect_list("slot").alias("slots")))
    candidate_texts = texts.select(*_TEXT_COLUMNS, "text").join(
        slots.hint("merge"), "text_id"
    )
    return store(candidate_texts.mapInArrow(extract_passages, _OCCURRENCE_SCHEMA))


def _with_passage_hash(df: DataFrame) -> DataFrame:
    return df.withColumn("passage_hash", xxhash64("passage"))


def _deduplicate_passages(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("anchor", "passage", "n_windows").agg(
        F.min("first_id").alias("first_id"), F.sum("copies").alias("copies")
    )


def _map_runs_to_texts(runs: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Join runs to every occurrence of their passage, making offsets relative to the text."""
    joined = _with_passage_hash(occurrences.drop("n_windows")).join(
        runs.hint("merge"), _PASSAGE_KEY
    )
    offset = (col("start") + col("offset")).alias("offset")
    return joined.select("text_id", "first_id", offset, "n_windows", "holder")


def _search_shards(
    passages: DataFrame, search: Callable[[pa.Table], RepeatedRuns], n_shards: int
) -> DataFrame:
    def search_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("anchor")
        runs = search(shard)
        keys = {name: shard[name].take(runs.passage) for name in _PASSAGE_KEY}
        offset = runs.offset.astype(np.int32)
        n_windows = runs.n_windows.astype(np.int32)
        min_rank = (
            pa.nulls(len(offset), pa.int64()) if runs.holder is None else runs.holder
        )
        return pa.table(
            {**keys, "offset": offset, "n_windows": n_windows, "holder": min_rank}
        )

    schema = "anchor long, passage_hash long, offset int, n_windows int, holder long"
    sharded = passages.withColumn("shard", pmod("anchor", lit(n_shards)))
    return sharded.groupBy("shard").applyInArrow(search_shard, schema)


def _split_at_anchors(
    symbols: RaggedArray,
    hash_ngrams: Callable[[np.ndarray], np.ndarray],
    gram: int,
    width: int,
) -> PassageSplits:
    """Split texts into passages, starting a new one wherever the anchor changes."""
    n_grams = width - gram + 1
    run_starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for chunk_start in range(0, len(symbols.values) - width + 1, _WINDOWS_PER_BATCH):
        chunk = symbols.values[chunk_start : chunk_start + _WINDOWS_PER_BATCH + width]
        min_hashes = _sliding_minimum(hash_ngrams(chunk), n_grams)
        starts = find_runs(min_hashes)[0][1 if chunk_start else 0 :]
        run_starts.append(chunk_start + starts)
        anchors.append(min_hashes[starts])
    run_starts = np.concatenate(run_starts)
    anchors = np.concatenate(anchors)

    # The batch was scanned as one concatenated text, so clip each run to the text boundaries.
    n_windows = np.maximum(symbols.lengths - width + 1, 0)
    first_run = np.searchsorted(run_starts, symbols.starts, "right") - 1
    n_runs = (np.searchsorted(run_starts, symbols.starts + n_windows) - first_run) * (
        n_windows > 0
    )
    text, run = np.repeat(np.arange(len(symbols)), n_runs), ranges(first_run, n_runs)
    start = np.maximum(run_starts[run] - symbols.starts[text], 0)
    end = np.append(run_starts, len(symbols.values))[run + 1] - symbols.starts[text]
    end = np.minimum(end, n_windows[text])

    # The anchor never changes in periodic text, so split long runs into bounded pieces.
    n_pieces = (end - start + n_grams - 1) // n_grams
    text, run, start, end = (
        column.repeat(n_pieces) for column in (text, run, start, end)
    )
    start += ranges(0, n_pieces) * n_grams
    return PassageSplits(
        text,
        start,
        np.minimum(end - start, n_grams),
        mix64(anchors[run]),
        np.ones_like(run),
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
