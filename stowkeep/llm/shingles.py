"""Shingle sets and partitioning for set similarity joins (Deng, Li, Wen and Feng, 2015).

Two similar sets differ in few shingles. If the universe of shingles is hashed into segments, the
pigeonhole principle says that in some segment their subsets are equal or differ by one shingle.
The number of segments required depends on set size, so sizes are grouped into *bands*. A pair
belongs to the band of its smaller set, so each set is assigned to its own band, and also to the
next lower band if it could have matches there.
"""

from typing import NamedTuple

import numpy as np

from stowkeep.llm.arrays import RaggedArray, lengths_to_offsets, ranges, find_runs
from stowkeep.llm.words import (
    GOLDEN_RATIO_64,
    find_words,
    lower_ascii,
    mix64,
    ngram_hashes,
    rolling_hashes,
)

_BAND_GROWTH_PERCENT = 150
_SHINGLES_PER_BATCH = 2048


def build_shingle_sets(texts: RaggedArray, width: int) -> RaggedArray:
    """Return sorted, distinct 64-bit hashes of each ASCII-lowercased text's `width`-word shingles.

    A text with fewer than `width` words yields one shingle, or none if it has no words.
    """
    word_hashes = find_words(lower_ascii(texts)).hashes()
    sets = [
        (
            np.sort(shingles)
            if len(shingles)
            else rolling_hashes(text_words, max(len(text_words), 1))
        )
        for text_words, shingles in zip(word_hashes, ngram_hashes(word_hashes, width))
    ]
    all_shingles = RaggedArray.of_lengths(np.concatenate(sets), list(map(len, sets)))
    is_first = np.ones(len(all_shingles.values) + 1, bool)
    is_first[1:-1] = all_shingles.values[1:] != all_shingles.values[:-1]
    is_first[all_shingles.bounds] = True
    unique_idx = np.flatnonzero(is_first[:-1])
    return RaggedArray(
        all_shingles.values[unique_idx],
        np.searchsorted(unique_idx, all_shingles.bounds),
    )


class PartitionedSets(NamedTuple):
    """A batch of shingle sets, each partitioned into the segments of one band.

    A subset's signature is the sum of its shingles and a seed for its band and segment, so
    deleting a shingle is a subtraction. `homes` maps each shingle to its signature's index.
    """

    rows: np.ndarray
    sets: RaggedArray
    bands: np.ndarray
    signatures: RaggedArray
    homes: np.ndarray

    def deletions(self) -> np.ndarray:
        """Return, for each shingle, the signature of its subset with that shingle removed."""
        return self.signatures.values[self.homes] - self.sets.values


class SizeBands:
    """Set size bands for a Jaccard similarity threshold of `percent`.

    Below 50 there would be more segments than shingles, so signatures would not be selective.
    """

    def __init__(self, percent: int):
        if not 50 <= percent <= 100:
            raise ValueError(f"the similarity must be 50 to 100 percent, not {percent}")
        lower_bounds = [1]
        while lower_bounds[-1] < 2**31:
            scaled_bound = lower_bounds[-1] * _BAND_GROWTH_PERCENT // 100
            lower_bounds.append(
                max(scaled_bound, lower_bounds[-1] * 100 // percent) + 1
            )
        self._percent = percent
        self._tops = np.array(lower_bounds[1:]) - 1
        # Use more segments than the minimum so that each set can skip some when probing.
        self._n_segments = (100 - percent) * self._tops // percent * 5 // 4 + 2

    def partition(self, sets: RaggedArray, use_lower_band: bool) -> PartitionedSets:
        """Partition sets for their own band or, with `use_lower_band`, eligible sets one band down."""
        bands = np.searchsorted(self._tops, sets.lengths)
        min_bands = np.searchsorted(self._tops, -(-sets.lengths * self._percent // 100))
        rows = np.flatnonzero(min_bands < bands if use_lower_band else sets.lengths)
        sets = sets.take(rows)
        bands = bands[rows] - use_lower_band
        n_segments = self._n_segments[bands]
        bounds = lengths_to_offsets(n_segments)
        segments = (sets.values >> 33).view(np.int64) * n_segments.repeat(
            sets.lengths
        ) >> 31
        signature_idx = bounds[:-1].repeat(sets.lengths) + segments
        signatures = mix64(
            ranges(bands << 40, n_segments).view(np.uint64) + GOLDEN_RATIO_64
        )
        np.add.at(signatures, signature_idx, sets.values)
        return PartitionedSets(
            rows, sets, bands, RaggedArray(signatures, bounds), signature_idx
        )

    def equal_segments(self, partitioned: PartitionedSets) -> np.ndarray:
        """Return the minimum number of segments each set shares exactly with any match in the band."""
        smaller_size = np.minimum(
            partitioned.sets.lengths, self._tops[partitioned.bands]
        )
        return (
            partitioned.signatures.lengths
            - (100 - self._percent) * smaller_size // self._percent
        )

    def spare_units(self, partitioned: PartitionedSets) -> np.ndarray:
        """Return how many probe units (two per segment) each set can skip.

        A set missed by the probes differs by at least one shingle per unit probed. Probing one unit
        more than the maximum symmetric difference thus finds every match of equal or smaller size.
        """
        size_sum = partitioned.sets.lengths + np.minimum(
            partitioned.sets.lengths, self._tops[partitioned.bands]
        )
        max_difference = (100 - self._percent) * size_sum // (100 + self._percent)
        return 2 * partitioned.signatures.lengths - max_difference - 1


def find_similar_pairs(
    sets: RaggedArray, left: np.ndarray, right: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (left, right) row pairs whose exact Jaccard similarity is at least `percent`.

    Intersection sizes are products of binary matrices with one column per shared shingle.
    """
    order = np.argsort(sets.values)
    _, counts = find_runs(sets.values[order])
    set_idx = sets.owners()[order[np.repeat(counts > 1, counts)]]
    counts = counts[counts > 1]
    columns = np.arange(len(counts)).repeat(counts)
    bounds = lengths_to_offsets(counts)
    overlaps = np.zeros((len(left), len(right)))
    for start in range(0, len(counts), _SHINGLES_PER_BATCH):
        end = min(start + _SHINGLES_PER_BATCH, len(counts))
        entries = slice(bounds[start], bounds[end])
        matrix = np.zeros((len(sets), end - start), np.float32)
        matrix[set_idx[entries], columns[entries] - start] = 1
        overlaps += matrix[left] @ matrix[right].T
    size_sum = np.add.outer(sets.lengths[left], sets.lengths[right])
    is_similar = (100 + percent) * overlaps >= percent * size_sum
    rows, columns = np.nonzero(is_similar & np.not_equal.outer(left, right))
    return left[rows], right[columns]
