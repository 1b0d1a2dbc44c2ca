"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993).

The longest common span of two word sequences is marked as a *tile*, then the longest among the
unmarked words, and so on. Tiles never overlap but may appear in any order, so a text with reordered
sentences is still covered.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

# A Mersenne prime and an arbitrary base for the polynomial hash.
_HASH_MODULUS = (1 << 61) - 1
_HASH_BASE = 0x1F351F351F351F35

# None represents a word that is already marked or cannot match anything.
Words = Sequence[int | None]


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


def find_greedy_tiles(pattern: Words, text: Words, min_match: int) -> list[Tile]:
    """Return tiles of at least ``min_match`` words. Ties go to the earliest start on each side."""
    pattern = list(pattern)
    text = list(text)
    tiles = []
    length = min(len(pattern), len(text)) + 1
    while length := _find_longest_match_length(pattern, text, min_match, length - 1):
        for tile in _iter_matches(pattern, text, length):
            pattern[tile.pattern_start : tile.pattern_start + length] = [None] * length
            text[tile.text_start : tile.text_start + length] = [None] * length
            tiles.append(tile)
    return tiles


def _find_longest_match_length(pattern: Words, text: Words, low: int, high: int) -> int:
    """Binary search for the longest match length in bounds, or 0 if none. Tries ``high`` first."""
    best, length = 0, high
    while low <= high:
        if next(_iter_matches(pattern, text, length), None):
            best, low = length, length + 1
        else:
            high = length - 1
        length = (low + high) // 2
    return best


def _iter_matches(pattern: Words, text: Words, length: int) -> Iterator[Tile]:
    """Yield unmarked matches of ``length`` words, skipping spans the caller marks mid-iteration."""
    starts_by_hash = defaultdict(deque)
    for start, span_hash in _iter_rolling_hashes(text, length):
        starts_by_hash[span_hash].append(start)
    for start, span_hash in list(_iter_rolling_hashes(pattern, length)):
        candidates = starts_by_hash.get(span_hash)
        while candidates and _overlaps_tile(text, candidates[0], length):
            candidates.popleft()
        if candidates and not _overlaps_tile(pattern, start, length):
            span = pattern[start : start + length]
            text_start = next(
                (pos for pos in candidates if text[pos : pos + length] == span), None
            )
            if text_start is not None:
                yield Tile(start, text_start, length)


def _overlaps_tile(words: Words, start: int, length: int) -> bool:
    """Check only the span's endpoints, since an overlapping tile of equal length must cover one."""
    return words[start] is None or words[start + length - 1] is None


def _iter_rolling_hashes(words: Words, length: int) -> Iterator[tuple[int, int]]:
    """Yield the start and hash of every span of ``length`` unmarked words in a single pass."""
    base_power = pow(_HASH_BASE, length, _HASH_MODULUS)
    rolling_hash = 0
    run_length = 0
    for end, word in enumerate(words):
        if word is None:
            rolling_hash = run_length = 0
            continue
        run_length += 1
        outgoing_term = words[end - length] * base_power if run_length > length else 0
        rolling_hash = (
            rolling_hash * _HASH_BASE + word - outgoing_term
        ) % _HASH_MODULUS
        if run_length >= length:
            yield end - length + 1, rolling_hash
