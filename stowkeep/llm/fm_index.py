"""A compressed FM-index (Ferragina and Manzini, 2000) for computing matching statistics.

Symbols are consecutive integers starting at 0. All queries in a batch advance in lockstep.
"""

import numpy as np

from stowkeep.llm.arrays import RaggedArray, lengths_to_offsets, find_runs


class WaveletTree:
    """A sequence encoded as bit vectors whose total size is close to its entropy.

    Each node splits its symbol range at the frequency-weighted median, so frequent symbols
    have short paths. Leaves stay in symbol order, so they map directly to FM-index rows.
    """

    def __init__(self, sequence: np.ndarray):
        offsets = lengths_to_offsets(np.bincount(sequence, minlength=2))
        lows = np.array([0])
        highs = np.array([len(offsets) - 1])
        levels, n_nodes, n_bits, n_ones = [], 1, 0, 0
        while len(lows):
            sizes = offsets[highs] - offsets[lows]
            splits = np.searchsorted(offsets, offsets[lows] + sizes // 2).clip(
                lows + 1, highs - 1
            )
            bits = sequence >= splits.repeat(sizes)
            rank1 = n_ones + lengths_to_offsets(bits)
            rank0 = n_bits + np.arange(len(rank1)) - rank1
            n_bits = n_bits + len(bits)
            n_ones = rank1[-1]
            starts = lengths_to_offsets(sizes)[:-1]

            lows = _interleave(lows, splits)
            highs = _interleave(splits, highs)
            is_inner = highs - lows > 1
            inner_starts = (
                n_bits
                + lengths_to_offsets((offsets[highs] - offsets[lows]) * is_inner)[:-1]
            )
            shifts = np.where(is_inner, inner_starts, offsets[lows])
            shifts -= _interleave(rank0[starts], rank1[starts])
            children = np.where(is_inner, n_nodes + np.cumsum(is_inner) - 1, -1)
            levels.append((bits, splits, shifts, children))

            edges = 2 * np.arange(len(sizes)).repeat(sizes) + bits
            next_positions = (
                shifts[edges] + np.where(bits, rank1[:-1], rank0[:-1]) - n_bits
            )
            next_symbols = sequence[is_inner[edges]]
            sequence = np.empty_like(next_symbols)
            sequence[next_positions[is_inner[edges]]] = next_symbols
            lows = lows[is_inner]
            highs = highs[is_inner]
            n_nodes = n_nodes + is_inner.sum()
        bits, self._splits, self._shifts, self._children = map(
            np.concatenate, zip(*levels)
        )
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self.words))

    def last_to_first(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Compute the LF mapping: count all smaller symbols plus equal ones before the position."""
        rows = np.empty_like(positions)
        pending = np.arange(len(positions))
        nodes = np.zeros_like(positions)
        while len(pending):
            bits = symbols >= self._splits[nodes]
            word_idx = positions >> 6
            low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
            rank1 = self._ones_before[word_idx] + np.bitwise_count(
                self.words[word_idx] & low_mask
            )
            edges = 2 * nodes + bits
            rows[pending] = positions = self._shifts[edges] + np.where(
                bits, rank1, positions - rank1
            )
            inner = ((nodes := self._children[edges]) >= 0).nonzero()[0]
            pending, nodes = pending[inner], nodes[inner]
            symbols = symbols[inner]
            positions = positions[inner]
        return rows


class FMIndex:
    """An FM-index over multiple texts, each terminated by a sentinel that never matches."""

    def __init__(self, texts: RaggedArray):
        sequence = np.insert(texts.values.astype(np.int64) + 1, texts.bounds[1:], 0)
        suffixes, lcp = _build_suffix_array(sequence)
        self._transform = WaveletTree(sequence[suffixes - 1])
        self._n_symbols = sequence.max()
        self._shared = np.concatenate([[0], lcp, [0]])
        self._left = _previous_smaller_indices(self._shared)
        self._right = (
            len(sequence) - _previous_smaller_indices(self._shared[::-1])[::-1]
        )

    def matching_statistics(
        self, queries: RaggedArray, min_counts: np.ndarray
    ) -> RaggedArray:
        """Return the length of the longest match starting at each query position.

        A match must occur at least `min_counts` times in the index. Backward search extends it
        to the left. If that fails, the match is truncated on the right by moving to the parent
        LCP interval (Ohlebusch, Gog and Kügel, 2010).
        """
        statistics = np.zeros(len(queries.values), np.int64)
        n_rows = len(self._shared) - 1
        starts = queries.starts
        positions = queries.bounds[1:] - 1
        lengths, lows, highs = (
            np.full(len(queries), value) for value in (0, 0, n_rows)
        )
        while len(active := (positions >= starts).nonzero()[0]):
            state = starts, positions, lengths, lows, highs, min_counts
            starts, positions, lengths, lows, highs, min_counts = (
                array[active] for array in state
            )
            symbols = np.tile(queries.values[positions] + 1, 2)
            rows = np.append(lows, highs)
            new_lows, new_highs = self._transform.last_to_first(symbols, rows).reshape(
                2, -1
            )
            in_alphabet = queries.values[positions] < self._n_symbols
            can_extend = in_alphabet & (new_highs - new_lows >= min_counts)

            boundary = np.where(self._shared[lows] >= self._shared[highs], lows, highs)
            should_advance = can_extend | (lengths == 0)
            lengths = np.where(can_extend, lengths + 1, self._shared[boundary])
            lows = np.where(can_extend, new_lows, self._left[boundary])
            highs = np.where(can_extend, new_highs, self._right[boundary])
            statistics[positions] = lengths
            positions = positions - should_advance
        return RaggedArray(statistics, queries.bounds)


def _build_suffix_array(sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and longest common prefix (LCP) array by prefix doubling."""
    size = len(sequence)
    keys = np.where(sequence > 0, sequence + size, np.arange(size))
    ranks_by_level = []
    while True:
        suffixes = keys.argsort()
        run_starts, run_lengths = find_runs(keys[suffixes])
        if len(run_starts) == size:
            break
        ranks = np.empty(size, np.int64)
        ranks[suffixes] = run_starts.repeat(run_lengths)
        keys = ranks << 32 | np.roll(ranks, -(1 << len(ranks_by_level)))
        ranks_by_level.append(ranks)
    lcp = np.zeros(size - 1, np.int64)
    for level, ranks in reversed(list(enumerate(ranks_by_level))):
        lcp += (ranks[suffixes[:-1] + lcp] == ranks[suffixes[1:] + lcp]) << level
    return suffixes, lcp


def _previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of each previous smaller value, or 0 if none. `values[0]` must be 0."""
    indices = np.where(values > 0, np.arange(len(values)) - 1, 0)
    pending = np.flatnonzero(values)
    while len(pending := pending[values[indices[pending]] >= values[pending]]):
        indices[pending] = indices[indices[pending]]
    return indices


def _interleave(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.column_stack([left, right]).ravel()
