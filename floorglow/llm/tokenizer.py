"""Byte-level BPE with a public vocabulary, fast on large batches because each distinct word is encoded once."""

from __future__ import annotations

import base64
import os
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from floorglow.llm.arrays import binary_array, unpack_binary
from floorglow.llm.text import WHITE_SPACE, text_bytes, translate_bytes

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# The pre-tokenisation regex that the rank files' tokenizer applies before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_END_MARKER = b"\xff"
_MAX_CACHE_BYTES = 3 << 20
# The regex engine overflows its stack on runs of a million characters, so long pieces are encoded in chunks.
_MAX_PIECE_LENGTH = 100_000

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_DEFINITELY_NON_SPACE = bytes(
    byte > 32 and byte not in _UNICODE_SPACE_LEAD_BYTES + _END_MARKER
    for byte in range(256)
)
_ASCII_LETTER = bytes(bytes([byte]).isalpha() for byte in range(256))
_ASCII_SPACE = bytes(byte in WHITE_SPACE for byte in range(256))


class Tokenizer:
    """A BPE tokenizer built from merge ranks. The id after the highest rank is the end-of-document token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.end_id = max(ranks.values()) + 1
        self.dtype = np.dtype("<u2" if self.end_id < 1 << 16 else "<u4")
        self._known_pieces = self._known_ids = pa.array([], pa.binary())

    @classmethod
    def load(cls, path: str | None = None) -> Tokenizer:
        """Load a ``.tiktoken`` rank file, by default ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        )

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        """The underlying encoder. It has no special tokens, so input text can never encode to ``end_id``."""
        return tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    def encode(self, texts: pa.Array) -> np.ndarray:
        """Return the concatenated token ids of valid UTF-8 texts, with ``end_id`` after each. Null is treated as empty."""
        data, bounds = text_bytes(texts, after=_END_MARKER)
        # Put cached pieces first so they keep their dictionary indices and only the new pieces need encoding.
        num_cached = len(self._known_pieces)
        batch_pieces = binary_array(data, _find_safe_split_points(data, bounds))
        pieces = pa.concat_arrays(
            [self._known_pieces, batch_pieces]
        ).dictionary_encode()
        new_ids = pa.array(
            map(self._encode_piece, pieces.dictionary[num_cached:].to_numpy(False)),
            pa.binary(),
        )
        ids = pa.concat_arrays([self._known_ids, new_ids])
        num_to_cache = (
            np.searchsorted(unpack_binary(pieces.dictionary)[1], _MAX_CACHE_BYTES) - 1
        )
        self._known_pieces, self._known_ids = (
            pieces.dictionary[:num_to_cache],
            ids[:num_to_cache],
        )
        return unpack_binary(ids.take(pieces.indices[num_cached:]), self.dtype)[0]

    def _encode_piece(self, piece: bytes) -> bytes:
        ids = array(self.dtype.char)
        if piece == _END_MARKER:
            ids.append(self.end_id)
        else:
            text = piece.decode()
            for offset in range(0, len(text), _MAX_PIECE_LENGTH):
                ids.extend(
                    self.encoding.encode_ordinary(
                        text[offset : offset + _MAX_PIECE_LENGTH]
                    )
                )
        return ids.tobytes()


def _find_safe_split_points(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return offsets where ``SPLIT_PATTERN`` always splits and where splitting leaves the tokens on both sides unchanged.

    These are the end of a run of ASCII letters, the start of the last whitespace character before a non-whitespace
    character, the end of that whitespace character unless it is a space, and both sides of each end marker.
    """
    lookup_tables = _ASCII_LETTER, _ASCII_SPACE, _DEFINITELY_NON_SPACE
    is_letter, is_space, is_non_space = (
        translate_bytes(data, table).view(bool) for table in lookup_tables
    )
    is_last_space = is_space[:-1] & is_non_space[1:]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = is_letter[:-1] & ~is_letter[1:] & (
        data[1:] < 128
    ) | is_last_space & (data[:-1] != ord(" "))
    is_split[:-2] |= is_last_space
    is_split[bounds] = is_split[bounds[1:] - 1] = True
    return np.flatnonzero(is_split)
