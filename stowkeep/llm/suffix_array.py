"""Linear-time, non-recursive suffix array construction by grouping (Baier, 2016).

The *Lyndon prefix* of a suffix extends to the next smaller suffix. The first phase groups
suffixes by that prefix, and the second sorts each group. Both phases are sequential, so they are
vectorized across the texts in a batch: each array operation applies the same step to every text.
Position -1 is a sentinel for "none" and indexes an extra trailing element in each array.
"""

import numpy as np

from stowkeep.llm.arrays import RaggedArray, ranges, find_runs


def suffix_arrays(texts: RaggedArray) -> np.ndarray:
    """Return the concatenated suffix arrays of the byte texts, as offsets into `texts.values`."""
    starts = texts.starts[texts.lengths > 0]
    ends = texts.bounds[1:][texts.lengths > 0]
    predecessors = np.arange(-1, len(texts.values))
    predecessors[starts] = -1
    groups = _SuffixGroups(texts)
    previous_smaller = _group_by_lyndon_prefix(groups, predecessors, starts, ends)
    return _order_groups(groups.of, previous_smaller, predecessors, starts, ends)


class _SuffixGroups:
    """Ordered suffix groups, initially keyed by first byte. A group's ID is its first slot."""

    def __init__(self, texts: RaggedArray):
        keys = texts.owners() << 8 | texts.values
        self.suffixes = np.argsort(keys)
        run_starts, sizes = find_runs(keys[self.suffixes])
        self.of = np.full(len(keys) + 1, -1)
        self.of[self.suffixes] = np.repeat(run_starts, sizes)
        self._slots = np.empty_like(self.suffixes)
        self._slots[self.suffixes] = np.arange(len(keys))
        self._sizes = np.zeros_like(self.suffixes)
        self._sizes[run_starts] = sizes

    def split_off(self, suffixes: np.ndarray, counts: np.ndarray) -> None:
        """Move suffixes into new groups directly after their old ones, in ascending count order."""
        keys = self.of[suffixes] << 32 | counts
        order = keys.argsort()
        suffixes, keys = suffixes[order], keys[order]
        old_groups = keys >> 32
        run_starts, n_moved = find_runs(old_groups)
        self._sizes[old_groups[run_starts]] -= n_moved
        group_ends = old_groups + self._sizes[old_groups]
        sources = self._slots[suffixes]
        targets = ranges(group_ends[run_starts], n_moved)

        self.suffixes[sources] = -1
        displaced = self.suffixes[targets]
        free_slots = sources[sources < group_ends]
        displaced = displaced[displaced >= 0]
        self.suffixes[free_slots], self._slots[displaced] = displaced, free_slots
        self.suffixes[targets], self._slots[suffixes] = suffixes, targets

        run_starts, sizes = find_runs(keys)
        self.of[suffixes] = targets[run_starts].repeat(sizes)
        self._sizes[targets[run_starts]] = sizes


def _group_by_lyndon_prefix(
    groups: _SuffixGroups,
    predecessors: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Refine the groups in descending order and return each suffix's previous smaller suffix.

    A group's Lyndon prefix is complete by the time it is processed. It is appended to the prefixes
    of its members' previous smaller suffixes, once for each member that points to them.
    """
    previous_smaller = predecessors.copy()
    while len(ends):
        current_groups = groups.of[groups.suffixes[ends - 1]]
        members = np.sort(
            groups.suffixes[ranges(current_groups, ends - current_groups)]
        )
        member_groups = groups.of[members]
        candidates = predecessors[members]
        unresolved = (groups.of[candidates] > member_groups).nonzero()[0]
        while len(unresolved):
            candidates[unresolved] = next_candidates = previous_smaller[
                candidates[unresolved]
            ]
            unresolved = unresolved[
                groups.of[next_candidates] > member_groups[unresolved]
            ]

        # A member whose candidate is the preceding member shares its previous smaller suffix.
        run_starts = (groups.of[candidates] < member_groups).nonzero()[0]
        parents = candidates[run_starts]
        counts = np.diff(run_starts, append=len(members))
        previous_smaller[members] = parents.repeat(counts)
        groups.split_off(parents[parents >= 0], counts[parents >= 0])
        is_active = current_groups > starts
        starts = starts[is_active]
        ends = current_groups[is_active]
    return previous_smaller


def _order_groups(
    group_ids: np.ndarray,
    previous_smaller: np.ndarray,
    predecessors: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Scan up from the empty suffix, placing suffixes whose Lyndon prefix ends at the current one."""
    suffix_array = np.empty(len(group_ids) - 1, np.int64)
    next_free = np.arange(len(suffix_array))
    is_pending = np.append(np.ones(len(suffix_array), bool), False)
    slots, chain = starts, ends - 1
    while len(slots):
        while len(chain := chain[is_pending[chain]]):
            group = group_ids[chain]
            suffix_array[next_free[group]], is_pending[chain] = chain, False
            next_free[group] += 1
            chain = previous_smaller[chain]
        chain = predecessors[suffix_array[slots]]
        is_active = slots + 1 < ends
        slots = slots[is_active] + 1
        ends = ends[is_active]
    return suffix_array
