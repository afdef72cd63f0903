"""Arithmetic on bit-sliced columns, based on Rinfret, O'Neil and O'Neil, *Bit-Sliced Index Arithmetic* (2001).

An integer column is stored in two's complement as one bitmap (*slice*) per bit position, least significant first,
with 64 rows per word. In bit-sliced arrays, the first axis indexes slices and the last axis indexes words.
"""

from __future__ import annotations

import numpy as np

_DIGIT_BITS = 8


def pack_bitmaps(mask: np.ndarray) -> np.ndarray:
    """Pack the last axis of a boolean array into 64-bit words, padding with zeros."""
    padding = [(0, 0)] * (mask.ndim - 1) + [(0, -mask.shape[-1] % 64)]
    return np.ascontiguousarray(
        np.packbits(np.pad(mask, padding), axis=-1, bitorder="little")
    ).view(np.uint64)


def unpack_bitmaps(bitmaps: np.ndarray) -> np.ndarray:
    """Unpack the output of ``pack_bitmaps`` into a boolean array, keeping the padding bits."""
    return np.unpackbits(
        np.ascontiguousarray(bitmaps).view(np.uint8), axis=-1, bitorder="little"
    ).view(bool)


def to_bit_slices(matrix: np.ndarray) -> np.ndarray:
    """Convert a ``(rows, attributes)`` integer matrix to bit slices of shape ``(slices, attributes, words)``."""
    width = int(np.abs(matrix).max(initial=0)).bit_length() + 1
    return np.stack(
        [pack_bitmaps((matrix.T >> bit & 1).astype(bool)) for bit in range(width)]
    )


def gather_values(
    slices: np.ndarray, column_indices: np.ndarray, row_indices: np.ndarray
) -> np.ndarray:
    """Decode the integers at the given column and row indices of a ``(slices, columns, words)`` array."""
    bits = slices[:, column_indices, row_indices // 64] >> (row_indices % 64).astype(
        np.uint64
    ) & np.uint64(1)
    unused_bits = 64 - len(slices)
    return (
        np.bitwise_or.reduce(
            bits << np.arange(unused_bits, 64, dtype=np.uint64)[:, None]
        ).view(np.int64)
        >> unused_bits
    )


def add(left: np.ndarray, right: np.ndarray, subtract: bool = False) -> np.ndarray:
    """Add or subtract bit-sliced values with a ripple-carry adder, modulo ``2 ** len(left)``."""
    total = np.empty(np.broadcast_shapes(left.shape, right.shape), np.uint64)
    carry, right = (~np.uint64(0), ~right) if subtract else (np.uint64(0), right)
    for bit, (left_slice, right_slice) in enumerate(zip(left, right)):
        half_sum = left_slice ^ right_slice
        total[bit], carry = (
            half_sum ^ carry,
            left_slice & right_slice | half_sum & carry,
        )
    return total


def weighted_sums(slices: np.ndarray, weights: np.ndarray, width: int) -> np.ndarray:
    """Compute the weighted sum of the attributes per row of integer ``weights``, as ``(width, weight rows, words)``.

    The final sums must fit in ``width`` slices; intermediate overflow cancels out. Weights are processed one byte at
    a time: an attribute's multiples are precomputed in a lookup table, and each weight row accumulates its entry
    with a carry-save adder.
    """
    total, carry = np.zeros((2, width, len(weights), slices.shape[-1]), np.uint64)
    half_radix = 1 << (_DIGIT_BITS - 1)
    for attribute in range(min(slices.shape[1], weights.shape[1])):
        remaining, shift = weights[:, attribute], 0
        while remaining.any():
            digits = (remaining + half_radix) % (2 * half_radix) - half_radix
            multiples = _build_multiples_table(
                slices[:, attribute, None], shift, width, digits
            )
            if shift == 0:
                _carry_save_add(
                    total, carry, multiples.take(digits, axis=1, mode="wrap")
                )
            else:
                active_rows = np.flatnonzero(digits)
                active_total = total[:, active_rows]
                active_carry = carry[:, active_rows]
                _carry_save_add(
                    active_total, active_carry, multiples[:, digits[active_rows]]
                )
                total[:, active_rows], carry[:, active_rows] = (
                    active_total,
                    active_carry,
                )
            remaining = (remaining - digits) >> _DIGIT_BITS
            shift = shift + _DIGIT_BITS
    return add(total, carry)


def select_top_k_rows(
    slices: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the column and row indices of each column's ``k`` largest values among its ``eligible`` rows.

    Slices are scanned from the most significant down. At each step a row is *selected* for the top k, *tied* with
    the threshold so far, or eliminated. Rows still tied after the last slice equal the threshold exactly, and ties
    are broken by lowest row index.
    """
    selected, tied = np.zeros_like(eligible), eligible
    for ranks_higher in [~slices[-1], *slices[:-1][::-1]]:
        candidates = selected | tied & ranks_higher
        exceeds_k = np.bitwise_count(candidates).sum(axis=1, keepdims=True) > k
        selected = np.where(exceeds_k, selected, candidates)
        tied = tied & np.where(exceeds_k, ranks_higher, ~ranks_higher)
    selected = unpack_bitmaps(selected)
    tied = unpack_bitmaps(tied)
    remaining_slots = k - selected.sum(axis=1, keepdims=True)
    return np.nonzero(
        selected | tied & (tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
    )


def _shift_left(slices: np.ndarray, shift: int, width: int) -> np.ndarray:
    """Shift the values left by ``shift`` bits and sign-extend them to ``width`` slices."""
    result = slices[np.clip(np.arange(width) - shift, 0, len(slices) - 1)]
    result[:shift] = 0
    return result


def _build_multiples_table(
    slices: np.ndarray, shift: int, width: int, digits: np.ndarray
) -> np.ndarray:
    """Build a lookup table of a shifted attribute's multiples covering ``digits``; negatives index from the end."""
    num_bits = int(np.maximum(digits, ~digits).max()).bit_length()
    table = np.zeros((width, 1, slices.shape[-1]), np.uint64)
    for bit in range(num_bits + 1):
        table = np.concatenate(
            [
                table,
                add(
                    table,
                    _shift_left(slices, shift + bit, width),
                    subtract=bit == num_bits,
                ),
            ],
            axis=1,
        )
    return table


def _carry_save_add(total: np.ndarray, carry: np.ndarray, addend: np.ndarray) -> None:
    """Add ``addend`` in place to a sum stored as ``total + carry``, for all slices at once. Overwrites ``addend``."""
    generated_carry = total & addend
    total ^= addend
    np.bitwise_and(total, carry, out=addend)
    total ^= carry
    np.bitwise_or(generated_carry[:-1], addend[:-1], out=carry[1:])
