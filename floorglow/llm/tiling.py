"""Greedy string tiling with running Karp-Rabin matching, based on Wise, *String Similarity via Greedy String Tiling and
Running Karp-Rabin Matching* (1993).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

_MODULUS = (1 << 61) - 1
_BASE = 1_000_003
_INITIAL_SEARCH_LENGTH = 16


class Tile(NamedTuple):
    """A run of tokens that a pattern and a text have in common."""

    pattern_start: int
    text_start: int
    length: int


def greedy_tiles(
    pattern: Sequence[int | None], text: Sequence[int | None], min_length: int
) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens, until no run of at least ``min_length`` remains.

    Ties are broken by start position in the pattern, then in the text. ``None`` never matches.
    """
    pattern = list(pattern)
    text = list(text)
    tiles = []
    search_length = max(min_length, _INITIAL_SEARCH_LENGTH)
    while True:
        matches = _longest_matches(pattern, text, search_length)
        if not matches and search_length == min_length:
            return tiles
        if not matches:
            search_length = max(min_length, search_length // 2)
        for tile in sorted(matches):
            pattern_slice, text_slice = (
                slice(start, start + tile.length) for start in tile[:2]
            )
            if None not in pattern[pattern_slice] and None not in text[text_slice]:
                pattern[pattern_slice] = text[text_slice] = [None] * tile.length
                tiles.append(tile)


def _rolling_hashes(tokens: list[int | None], length: int) -> Iterator[tuple[int, int]]:
    """Yield the start position and Karp-Rabin hash of each window of ``length`` unmarked tokens."""
    outgoing_weight = pow(_BASE, length, _MODULUS)
    hash_value = 0
    unmarked_count = 0
    for position, token in enumerate(tokens):
        if token is None:
            hash_value = unmarked_count = 0
            continue
        unmarked_count += 1
        outgoing_token = tokens[position - length] if unmarked_count > length else 0
        hash_value = (
            hash_value * _BASE + token - outgoing_token * outgoing_weight
        ) % _MODULUS
        if unmarked_count >= length:
            yield position - length + 1, hash_value


def _longest_matches(
    pattern: list[int | None], text: list[int | None], search_length: int
) -> list[Tile]:
    """Return all longest common runs of at least ``search_length`` tokens, verifying hash hits against the tokens."""
    starts_by_hash = defaultdict(list)
    for start, hash_value in _rolling_hashes(pattern, search_length):
        starts_by_hash[hash_value].append(start)
    best_length, matches = search_length, []
    for text_start, hash_value in (
        _rolling_hashes(text, search_length) if starts_by_hash else ()
    ):
        for pattern_start in starts_by_hash.get(hash_value, ()):
            length = search_length
            max_length = min(len(pattern) - pattern_start, len(text) - text_start)
            if max_length < best_length or (
                pattern_start
                and text_start
                and pattern[pattern_start - 1] == text[text_start - 1] is not None
            ):
                continue
            if (
                pattern[pattern_start : pattern_start + length]
                != text[text_start : text_start + length]
            ):
                continue
            while (
                length < max_length
                and pattern[pattern_start + length]
                == text[text_start + length]
                is not None
            ):
                length += 1
            if length > 2 * search_length:
                # Restart with a longer window to get fewer hash hits, which matters most in repetitive text.
                return _longest_matches(pattern, text, length)
            if length > best_length:
                best_length, matches = length, []
            if length == best_length:
                matches.append(Tile(pattern_start, text_start, length))
    return matches
