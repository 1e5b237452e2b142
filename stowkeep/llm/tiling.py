"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

_INITIAL_SEARCH_LENGTH = 16
_BASE, _MODULUS = 1_000_003, 2**61 - 1

# None marks a token that is already covered by a tile or is excluded from matching.
Tokens = list[int | None]


class Tile(NamedTuple):
    """A contiguous token sequence shared by a pattern and a text."""

    in_pattern: int
    in_text: int
    length: int


def find_greedy_tiles(
    pattern: Sequence[int], text: Sequence[int | None], min_match: int
) -> list[Tile]:
    """Repeatedly tile the longest match of unmarked tokens, down to a length of `min_match`.

    Ties are broken by earliest position in the pattern, then in the text. Searching for long
    matches first avoids examining the many shorter matches they contain.
    """
    pattern, text, tiles = list(pattern), list(text), []
    search_length = 2 * max(_INITIAL_SEARCH_LENGTH, min_match)
    while search_length > min_match:
        search_length = max(search_length // 2, min_match)
        queue = sorted(_find_maximal_matches(pattern, text, search_length))
        while queue:
            neg_length, p, t = heapq.heappop(queue)
            length = -neg_length
            is_unmarked = [
                None not in (pattern[p + n], text[t + n]) for n in range(length)
            ]
            if all(is_unmarked):
                pattern[p : p + length] = text[t : t + length] = [None] * length
                tiles.append(Tile(p, t, length))
                continue
            for is_unmarked_run, run in groupby(range(length), is_unmarked.__getitem__):
                if is_unmarked_run and len(offsets := list(run)) >= search_length:
                    heapq.heappush(
                        queue, (-len(offsets), p + offsets[0], t + offsets[0])
                    )
    return tiles


def _find_maximal_matches(
    pattern: Tokens, text: Tokens, min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield `(-length, in_pattern, in_text)` for maximal unmarked matches of at least `min_length`."""

    def tokens_match(p: int, t: int) -> bool:
        in_bounds = 0 <= p < len(pattern) and 0 <= t < len(text)
        return in_bounds and pattern[p] is not None and pattern[p] == text[t]

    starts_by_hash = defaultdict(list)
    for p, window_hash in _karp_rabin_hashes(pattern, min_length):
        starts_by_hash[window_hash].append(p)
    for t, window_hash in (
        _karp_rabin_hashes(text, min_length) if starts_by_hash else ()
    ):
        for p in starts_by_hash.get(window_hash, ()):
            if not tokens_match(p - 1, t - 1):
                length = 0
                while tokens_match(p + length, t + length):
                    length += 1
                if length >= min_length:
                    yield -length, p, t


def _karp_rabin_hashes(tokens: Tokens, width: int) -> Iterator[tuple[int, int]]:
    """Yield the start offset and Karp-Rabin hash of each window of `width` unmarked tokens."""
    outgoing_weight = pow(_BASE, width, _MODULUS)
    window_hash = 0
    run_length = 0
    for position, token in enumerate(tokens):
        if token is None:
            window_hash = run_length = 0
            continue
        outgoing = (
            tokens[position - width] * outgoing_weight if run_length >= width else 0
        )
        window_hash = (window_hash * _BASE + token - outgoing) % _MODULUS
        run_length = run_length + 1
        if run_length >= width:
            yield position - width + 1, window_hash
