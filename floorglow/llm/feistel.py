"""A keyed permutation of an arbitrary integer range, using a Feistel network with cycle-walking and no lookup table.

See Black and Rogaway, *Ciphers with Arbitrary Finite Domains* (2002). For shuffling only; not cryptographically secure.
"""

from __future__ import annotations

import numpy as np

from floorglow.llm.arrays import mix

_NUM_ROUNDS = 8


def permute(
    indices: np.ndarray, size: int, key: int, inverse: bool = False
) -> np.ndarray:
    """Apply the permutation of ``range(size)`` selected by ``key`` to ``indices``, or its inverse if ``inverse``.

    The network permutes a domain smaller than four times ``size``. Out-of-range outputs are permuted again until they
    are in range (cycle-walking), which always terminates because each cycle starts from an in-range value.
    """
    if len(indices) and not 0 <= indices.min() <= indices.max() < size:
        raise ValueError(f"Only numbers from 0 to {size - 1} can be permuted")
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half_bits) - 1)
    round_keys = mix(
        mix(np.array([key % (1 << 64)], np.uint64))
        + np.arange(_NUM_ROUNDS, dtype=np.uint64)
    )
    result = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = result[pending] >> half_bits
        right = result[pending] & mask
        for round_key in round_keys[::-1] if inverse else round_keys:
            left, right = right, left ^ (mix(right + round_key) & mask)
        result[pending] = right << half_bits | left
        pending = pending[result[pending] >= size]
    return result.view(np.int64)
