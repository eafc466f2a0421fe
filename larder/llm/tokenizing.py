"""Encode batches of texts with a public byte-level BPE tokenizer."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import tiktoken

from larder.llm.batches import (
    wrap_strings,
    strings_to_buffers,
    lengths_to_offsets,
    concat_ranges,
    buffers_to_strings,
)

# The published tokenizer's pre-tokenization pattern, applied before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Safe as a delimiter because no chunk contains a printable ASCII character followed by a space.
_CHUNK_SEPARATOR = "| "
# BPE is slow on very long runs without a space, so they are split into chunks of about this size.
MAX_CHUNK_BYTES = 16_384


def _chunk_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return chunk offsets, splitting before each space that follows a printable ASCII or two-byte character.

    No token spans such a boundary.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    after_printable = (data[:-1] > 0x20) & (data[:-1] < 0x80)
    after_printable[1:] |= data[:-2] >= 0xC3
    is_boundary[1:-1] = after_printable & (data[1:] == 0x20)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    oversized = np.flatnonzero(np.diff(boundaries) > MAX_CHUNK_BYTES)
    for start, end in zip(boundaries[oversized], boundaries[oversized + 1]):
        character_starts = start + np.flatnonzero(data[start:end] >> 6 != 0b10)
        nearest = (
            np.searchsorted(
                character_starts, range(start, end, MAX_CHUNK_BYTES), "right"
            )
            - 1
        )
        is_boundary[character_starts[nearest]] = True
    return np.flatnonzero(is_boundary) if len(oversized) else boundaries


class Encoder:
    """Batch encoder that produces the tokenizer's ids while encoding each distinct chunk only once per batch."""

    def __init__(self, pieces: Sequence[bytes], dtype: np.dtype) -> None:
        self._end, self._dtype = len(pieces), dtype
        ranks = {piece: rank for rank, piece in enumerate(pieces)}
        self._encoding = tiktoken.Encoding(
            "pieces",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={_CHUNK_SEPARATOR: self._end},
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets. Each text ends with an EOS id, the vocabulary size."""
        data, offsets = strings_to_buffers(texts)
        chunk_offsets = _chunk_offsets(data, offsets)
        chunks = buffers_to_strings(data, chunk_offsets).dictionary_encode()
        joined = (
            strings_to_buffers(wrap_strings(chunks.dictionary, "", _CHUNK_SEPARATOR))[0]
            .tobytes()
            .decode()
        )
        ids = self._encoding.encode_to_numpy(joined, allowed_special="all").astype(
            self._dtype
        )
        starts = np.concatenate([[0], np.flatnonzero(ids == self._end) + 1])

        chunk_ids = chunks.indices.to_numpy()
        lengths = (np.diff(starts) - 1).take(chunk_ids)
        token_offsets = lengths_to_offsets(lengths)[
            np.searchsorted(chunk_offsets, offsets)
        ]
        tokens = np.insert(
            ids.take(concat_ranges(starts.take(chunk_ids), lengths)),
            token_offsets[1:],
            self._end,
        )
        return tokens, token_offsets + np.arange(len(token_offsets))
