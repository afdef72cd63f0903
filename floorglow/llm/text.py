"""Vectorised 64-bit hashing of the words and word n-grams in a batch of texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from floorglow.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    mix,
    chunk_by_size,
    concat_ranges,
    find_true_runs,
    unpack_binary,
)

WHITE_SPACE = b" \t\n\v\f\r"
NOT_WHITE_SPACE = bytes(byte not in WHITE_SPACE for byte in range(256))

# Small enough that the arrays derived from one chunk fit in the CPU cache.
CHUNK_BYTES = 1 << 19

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Word hashes and lengths for a batch of texts. The words of text ``i`` are at ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def text_bytes(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' UTF-8 bytes and bounds, wrapping each in ``before`` and ``after``. Null is treated as empty."""
    raw = texts.cast(pa.large_binary()).fill_null(b"")
    if before or after:
        prefix, suffix, separator = (
            pa.scalar(part, pa.large_binary()) for part in (before, after, b"")
        )
        raw = pc.binary_join_element_wise(prefix, raw, suffix, separator)
    return unpack_binary(raw)


def chunk_texts(texts: pa.Array, target_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Group texts into slices of about ``target_bytes`` bytes. Individual texts are never split."""
    return chunk_by_size(
        np.asarray(pc.binary_length(texts).fill_null(0)) + 16, target_bytes
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column, since Spark sizes them by row count."""
    for batch in batches:
        for chunk in chunk_texts(batch["text"], target_bytes):
            yield batch[chunk]


def translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte to ``table[byte]``."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters, leaving other bytes unchanged."""
    return np.frombuffer(data.tobytes().lower(), np.uint8)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian ``uint64`` that starts at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash the full contents of each byte span."""
    chunks = sliding_uint64(data)
    hashes = (
        mix(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span = np.repeat(long_spans, tail_counts)
    offset = 8 * concat_ranges(1, tail_counts)
    tail_chunks = (
        chunks[starts[span] + offset]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span] - offset, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix(tail_chunks ^ mix(offset)), lengths_to_bounds(tail_counts)[:-1]
    )
    return hashes


def split_words(texts: pa.Array, word_bytes: bytes = NOT_WHITE_SPACE) -> Words:
    """Split texts into words, the maximal runs of bytes that ``word_bytes`` maps to 1, and hash them ASCII-lowercased.

    ``word_bytes`` must map the line feed to 0, because it is used to separate the texts.
    """
    data, bounds = text_bytes(texts, after=b"\n")
    starts, lengths = find_true_runs(translate_bytes(data, word_bytes).view(bool))
    return Words(
        span_hashes(lower_ascii(data), starts, lengths),
        lengths,
        np.searchsorted(starts, bounds),
    )


def ngram_hashes(
    words: Words, ngram_size: int, keep_short: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all word n-grams in order, and the n-gram count of each text.

    With ``keep_short``, a text that has at least one word but fewer than ``ngram_size`` gets one hash of all its words.
    """
    word_counts = np.diff(words.bounds)
    ngram_counts = np.maximum(
        word_counts - ngram_size + 1, (word_counts > 0) & keep_short
    )
    starts = words.bounds[:-1] + ngram_size * np.arange(len(ngram_counts))
    padded = np.zeros(
        len(words.hashes) + ngram_size * (len(ngram_counts) + 1), np.uint64
    )
    padded[concat_ranges(starts, word_counts)] = words.hashes
    rolling_hashes = np.zeros(len(padded) - ngram_size, np.uint64)
    for offset in range(ngram_size):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[offset : offset + len(rolling_hashes)]
    return mix(rolling_hashes[concat_ranges(starts, ngram_counts)]), ngram_counts
