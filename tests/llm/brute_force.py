"""Brute-force reference implementations of the operators, favoring clarity over speed."""

import math
from collections import Counter
from collections.abc import Callable, Sequence
from itertools import combinations

from tests.llm.corpora import Docs


def rank(doc_id: int | None) -> float:
    return math.inf if doc_id is None else doc_id


def utf8(text: str | None) -> bytes:
    return (text or "").encode()


def windows(symbols: Sequence, width: int) -> list[Sequence]:
    return [symbols[start : start + width] for start in range(len(symbols) - width + 1)]


def remove_repeated_windows(
    symbols: Sequence, width: int, is_repeated: Callable
) -> list:
    keep_mask = [True] * len(symbols)
    for start, window in enumerate(windows(symbols, width)):
        if is_repeated(window):
            keep_mask[start : start + width] = [False] * width
    return [symbol for symbol, keep in zip(symbols, keep_mask) if keep]


def kept_bytes(docs: Docs, width: int) -> list[bytes]:
    first_rank = {}
    for doc_id, text in sorted(docs, key=lambda doc: rank(doc[0])):
        for window in windows(utf8(text), width):
            first_rank.setdefault(window, rank(doc_id))
    return [
        bytes(
            remove_repeated_windows(
                utf8(text), width, lambda window: first_rank[window] < rank(doc_id)
            )
        )
        for doc_id, text in docs
    ]


def deduplicate_words(docs: Docs, width: int) -> list[list[bytes]]:
    texts = [tuple(utf8(text).split()) for _, text in docs]
    counts = Counter(window for words in texts for window in windows(words, width))
    return [
        remove_repeated_windows(words, width, lambda window: counts[window] > 1)
        for words in texts
    ]


def shingles(text: str | None, width: int) -> set:
    words = tuple(utf8(text).lower().split())
    return set(windows(words, min(width, len(words)))) if words else set()


def is_similar(left: set, right: set, percent: int) -> bool:
    n_common = len(left & right)
    return n_common > 0 and 100 * n_common >= percent * (
        len(left) + len(right) - n_common
    )


def connected_component_ids(
    ids: list[int | None], edges: list[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest ID in each row's connected component."""
    min_ids = list(ids)
    while any(min_ids[a] != min_ids[b] for a, b in edges):
        for a, b in edges:
            min_ids[a] = min_ids[b] = min(min_ids[a], min_ids[b], key=rank)
    return min_ids


def near_duplicate_groups(docs: Docs, width: int, percent: int) -> list[tuple]:
    ids = [doc_id for doc_id, _ in docs]
    shingle_sets = [shingles(text, width) for _, text in docs]
    pairs = combinations(range(len(docs)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if is_similar(shingle_sets[a], shingle_sets[b], percent)
    ]
    return list(zip(ids, map(len, shingle_sets), connected_component_ids(ids, edges)))


def tile_lengths(pattern: Sequence, text: Sequence, min_match: int) -> list[int]:
    pattern, text, lengths = list(pattern), list(text), []

    def match_length(p: int, t: int) -> int:
        pairs = enumerate(
            zip([*pattern[p:], None], [*text[t : t + len(pattern)], None])
        )
        return next(length for length, (a, b) in pairs if a is None or a != b)

    starts = [
        (p, t) for p, a in enumerate(pattern) for t, b in enumerate(text) if a == b
    ]
    while starts:
        p, t = max(starts, key=lambda start: match_length(*start))
        if (length := match_length(p, t)) < min_match:
            break
        pattern[p : p + length] = text[t : t + length] = [None] * length
        lengths.append(length)
    return lengths
