"""Detect documents that contain benchmark items, even as reordered fragments.

A *seed* is a word n-gram of the minimum tile length. Documents are equi-joined to items on
seeds, and pairs with enough overlap are verified by greedy string tiling. Document text is never
shuffled: a size-capped Bloom filter keeps only the seeds that may occur in the benchmark.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_set,
    count,
    desc,
    expr,
    lag,
    min_by,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from stowkeep.llm import corpus
from stowkeep.llm.arrays import RaggedArray, iter_text_batches
from stowkeep.llm.corpus import store
from stowkeep.llm.tiling import find_greedy_tiles
from stowkeep.llm.words import ALPHANUMERIC, find_words, lower, ngram_hashes
from stowkeep.workers import Rows, map_partitions

# 32 MiB. More seeds than 64-bit words means more false positives, but never false negatives.
MAX_FILTER_WORDS = 1 << 22

# Each seed sets three bits in one filter word, selected by the hash bits at these offsets.
_BIT_SHIFTS = (40, 46, 52)


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    min_match: int = 4,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Add the columns `contaminated`, `n_leaked_items`, `leaked_item` and `coverage`.

    The last two describe the item with the highest coverage, with ties broken by smallest item
    id, and are null and 0 for a clean document. Existing columns with these names are
    overwritten. See `find_leaks` for the definition of a leak.
    """
    leaks = find_leaks(docs, benchmark, min_match=min_match, min_coverage=min_coverage)
    leak_summary = leaks.groupBy("key").agg(
        count("*").alias("n_items"),
        min_by("item_id", struct(-col("coverage"), corpus.rank("item_id"))).alias(
            "item_id"
        ),
        F.max("coverage").alias("coverage"),
    )

    def build_columns(result: Column) -> dict[str, Column]:
        return {
            "contaminated": result.isNotNull(),
            "n_leaked_items": zeroifnull(result["n_items"]),
            "leaked_item": result["item_id"],
            "coverage": zeroifnull(result["coverage"]),
        }

    return corpus.join_results(
        docs, corpus.document_key(), store(leak_summary), build_columns
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    min_match: int = 4,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Find document-item pairs whose tiles cover at least `min_coverage` of the item's words.

    `benchmark` has columns `(item_id, text)`. Returns
    `(doc_id, key, item_id, coverage, n_tiles, longest_tile)`.

    A tile is a match of at least `min_match` consecutive words, ignoring case and ASCII
    punctuation, so shorter texts (including null and empty ones) never match. Both inputs are
    deduplicated by id and text, null ids are reported as null, and other columns are ignored.
    """
    with corpus.passing_steps(docs.sparkSession) as save_result:
        items = store(_prepare_benchmark_items(benchmark, min_match))
        seeds = store(_extract_seeds(items, min_match, min_coverage))
        hits = store(_find_seed_hits(docs, _build_bloom_filter(seeds), min_match))

        coverage_bound = (F.max("exempt_words") + min_match * count("*")) / F.max(
            "n_words"
        )
        candidates = store(
            hits.join(seeds.where(~col("exempt")), "seed")
            .groupBy("key", "item")
            .agg(coverage_bound.alias("reach"))
            .where(col("reach") >= min_coverage)
        )
        first_offsets = store(
            seeds.groupBy("item", "seed").agg(F.min("in_item").alias("in_item"))
        )
        shared_seeds = store(
            candidates.join(first_offsets, "item")
            .join(hits, ["key", "seed"])
            .groupBy("key", "item")
            .agg(collect_set(struct("in_doc", "in_item")).alias("shared"))
        )
        pairs = shared_seeds.join(items, "item").select(
            "key", "item_id", "words", "shared"
        )
        scored_pairs = map_partitions(
            pairs,
            lambda rows: _tile_pairs(rows, min_match),
            "key struct<rank: long, text_hash: long>, item_id long, "
            "coverage double, n_tiles int, longest_tile int",
        )
        leaks = scored_pairs.where(col("coverage") >= min_coverage)
        return save_result(
            leaks.select(corpus.id_from_rank(col("key.rank")).alias("doc_id"), "*")
        )


def _words(texts: RaggedArray) -> RaggedArray:
    return find_words(lower(texts), ALPHANUMERIC).hashes()


def _prepare_benchmark_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_batches(batches):
            words = _words(texts)
            hashes = {
                "words": words.to_lists(),
                "seeds": ngram_hashes(words, min_match).to_lists(),
            }
            yield pa.record_batch({"item_id": batch["item_id"], **hashes})

    texts = benchmark.select(
        col("item_id").cast("long"), corpus.utf8_bytes().alias("text")
    ).distinct()
    items = texts.mapInArrow(
        hash_batches, "item_id long, words array<long>, seeds array<long>"
    )
    return items.withColumn("item", monotonically_increasing_id())


def _extract_seeds(items: DataFrame, min_match: int, min_coverage: float) -> DataFrame:
    """Explode each item's seeds and mark the most frequent as `exempt` from candidate generation.

    This is prefix filtering: a phrase shared by many items would otherwise pair each of them with
    every document containing it. An item's exempt seeds cover too few words to reach
    `min_coverage`, so every leak must also share a non-exempt seed.
    """
    seeds = items.select(
        "item",
        F.size("words").alias("n_words"),
        posexplode("seeds").alias("in_item", "seed"),
    )
    seed_counts = store(seeds.groupBy("seed").count())
    # A seed covers only one new word if the preceding seed is at least as frequent.
    by_position = Window.partitionBy("item").orderBy("in_item")
    added_words = when(lag("count").over(by_position) >= col("count"), 1).otherwise(
        min_match
    )
    by_frequency = Window.partitionBy("item").orderBy(desc("count"), "in_item")
    n_covered = F.sum("adds").over(by_frequency)
    exempt_words = F.sum(col("adds") * col("exempt").cast("int"))
    return (
        seeds.join(seed_counts, "seed")
        .withColumn("adds", added_words)
        .withColumn(
            "exempt", (col("count") > 1) & (n_covered / col("n_words") < min_coverage)
        )
        .withColumn("exempt_words", exempt_words.over(Window.partitionBy("item")))
        .drop("count", "adds")
    )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    size = min(1 << (4 * seeds.count()).bit_length(), MAX_FILTER_WORDS)
    mask = " | ".join(
        f"shiftleft(1L, int(seed >> {shift} & 63))" for shift in _BIT_SHIFTS
    )
    words = (
        seeds.groupBy(col("seed").bitwiseAND(size - 1))
        .agg(bit_or(expr(mask)))
        .toArrow()
    )
    bloom_filter = np.zeros(size, np.int64)
    bloom_filter[words[0].to_numpy()] = words[1].to_numpy()
    return bloom_filter


def _find_seed_hits(
    docs: DataFrame, bloom_filter: np.ndarray, min_match: int
) -> DataFrame:
    """Return `(key, seed, in_doc)` for each document seed that passes the Bloom filter."""
    broadcast_filter = corpus.broadcast_with_code(docs.sparkSession, bloom_filter)

    def probe_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_batches(batches):
            doc_seeds = ngram_hashes(_words(texts), min_match)
            seeds = doc_seeds.values.view(np.int64)
            filter_words = broadcast_filter.value[
                seeds & (len(broadcast_filter.value) - 1)
            ]
            hits = np.flatnonzero(filter_words)
            for shift in _BIT_SHIFTS:
                hits = hits[filter_words[hits] >> (seeds[hits] >> shift & 63) & 1 > 0]
            doc_indices = np.searchsorted(doc_seeds.bounds, hits, "right") - 1
            hit_columns = {
                "seed": seeds[hits],
                "in_doc": hits - doc_seeds.starts[doc_indices],
            }
            yield pa.record_batch(
                {"key": batch["key"].take(doc_indices), **hit_columns}
            )

    texts = docs.select(
        corpus.document_key().alias("key"), corpus.utf8_bytes().alias("text")
    )
    schema = texts.select("key").schema.add("seed", "long").add("in_doc", "long")
    return texts.mapInArrow(probe_filter, schema).distinct()


def _tile_pairs(pairs: Rows, min_match: int) -> Rows:
    """Run greedy string tiling on each pair and add its coverage and tile statistics.

    Only words within a shared seed can be part of a tile, so the document excerpt is
    reconstructed from those seeds.
    """
    for pair in pairs:
        words, excerpt, prev_end = pair["words"], [], 0
        for doc_pos, item_pos in sorted(
            tuple(seed.values()) for seed in pair["shared"]
        ):
            if doc_pos > prev_end:
                excerpt.append(None)
            excerpt += words[
                item_pos + max(prev_end - doc_pos, 0) : item_pos + min_match
            ]
            prev_end = doc_pos + min_match
        tile_lengths = [
            tile.length for tile in find_greedy_tiles(words, excerpt, min_match)
        ]
        yield pair | {
            "coverage": sum(tile_lengths) / len(words),
            "n_tiles": len(tile_lengths),
            "longest_tile": max(tile_lengths),
        }
