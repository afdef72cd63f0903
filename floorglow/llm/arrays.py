"""Vectorised idioms that the tasks of several operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble integers one to one into ``uint64`` values that look uniform."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these lengths start, and where the last one ends."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each of the lengths, one range after the other."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive pieces of these lengths, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Which rows are the first, or differ from the row before in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the maximal runs of ``True``."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2] - edges[::2]


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut consecutive items into slices whose sizes, without the last item's, add up to less than ``limit``."""
    for start, length in zip(*find_runs(lengths_to_bounds(sizes)[:-1] // limit)):
        yield slice(int(start), int(start + length))


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The raw bytes of ``values[bounds[i]:bounds[i + 1]]`` for each ``i``."""
    values = np.ascontiguousarray(values)
    offsets = np.asarray(bounds, np.int64) * (
        values.itemsize * int(np.prod(values.shape[1:]))
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.reshape(-1))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The values and bounds of a binary or string column without nulls; the reverse of ``binary_array``."""
    array = column.cast(pa.large_binary())
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    if not len(array):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """The lists ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))
