"""Compute a bounded longest common prefix (LCP) array from the Burrows-Wheeler transform (BWT).

Implements Beller, Gog, Ohlebusch and Schnattinger, *Computing the Longest Common Prefix Array Based on the
Burrows-Wheeler Transform* (2013), with early termination at a maximum length and each level vectorized.
"""

from __future__ import annotations

import numpy as np

from floorglow.llm.arrays import run_start_mask, concat_ranges

_SYMBOL_BITS = 9


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices.

    When both fit in 63 bits, packing the index into the key's low bits is several times faster than ``argsort``.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def _pack_rank_pairs(ranks: np.ndarray, offset: int, rank_bits: int) -> np.ndarray:
    pairs = ranks << rank_bits
    pairs[:-offset] |= ranks[offset:]
    return pairs


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, sorted on at least the first ``depth`` symbols of each suffix."""
    ranks = symbols.astype(np.int64)
    keys = _pack_rank_pairs(
        _pack_rank_pairs(ranks, 1, _SYMBOL_BITS), 2, 2 * _SYMBOL_BITS
    )
    prefix_length = 4
    while True:
        keys, order = _sort_with_indices(keys)
        if prefix_length >= depth:
            return order
        ranks[order] = np.cumsum(run_start_mask(keys))
        keys = _pack_rank_pairs(ranks, prefix_length, len(ranks).bit_length())
        prefix_length = 2 * prefix_length


def compute_bounded_lcp(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the common prefix length of each sorted suffix and its predecessor, capped at ``max_lcp``.

    Level ``n`` holds intervals of suffixes that share their first ``n`` symbols. Each interval is extended backwards
    by every symbol in its slice of the BWT. If an extended interval ends at a previously unvisited boundary, the
    suffixes on either side share exactly ``n`` symbols. Only those intervals advance to the next level.
    """
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable").astype(np.int32)
    is_first_occurrence = run_start_mask(bwt[symbol_order])
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[symbol_order] = np.arange(size, dtype=np.int32)
    prev_occurrence[symbol_order] = np.where(
        is_first_occurrence, -1, np.roll(symbol_order, 1)
    )
    next_occurrence[symbol_order] = np.where(
        np.roll(is_first_occurrence, -1), size, np.roll(symbol_order, -1)
    )

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for level in range(max_lcp):
        widths = ends - starts
        positions = concat_ranges(starts, widths)
        # A symbol's first and last occurrences in an interval bound its extension. Extensions never overlap.
        starts = np.sort(
            lf_mapping[
                positions[prev_occurrence[positions] < np.repeat(starts, widths)]
            ]
        )
        ends = (
            np.sort(
                lf_mapping[
                    positions[next_occurrence[positions] >= np.repeat(ends, widths)]
                ]
            )
            + 1
        )
        unvisited = lcp[ends] == max_lcp
        starts, ends = starts[unvisited], ends[unvisited]
        if not len(starts):
            break
        lcp[ends] = level
    return lcp[:size]


def min_label_per_substring(
    data: np.ndarray, labels: np.ndarray, length: int
) -> np.ndarray:
    """For each position in ``data``, return the minimum label over positions starting the same ``length`` bytes."""
    symbols = np.append(data.astype(np.uint16) + 1, np.uint16(0))
    suffix_array = build_suffix_array(symbols, length)
    # Skip the first suffix, which contains only the sentinel.
    lcp = compute_bounded_lcp(symbols[suffix_array - 1], length)[1:]
    suffix_array = suffix_array[1:]
    starts = np.flatnonzero(lcp < length)
    min_labels = np.empty_like(labels)
    min_labels[suffix_array] = np.repeat(
        np.minimum.reduceat(labels[suffix_array], starts),
        np.diff(starts, append=len(suffix_array)),
    )
    return min_labels
