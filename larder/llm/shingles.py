"""Compute word shingle sets for a batch of texts, as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from larder.llm.batches import EncodedWords

# An odd constant with well-distributed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``width`` words."""
    num_windows = max(len(word_hashes) - width + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for position in range(width):
        hashes += word_hashes[position : position + num_windows]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes.view(np.int64)


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_duplicate = values[1:] == values[:-1]
    return (
        np.delete(values, np.flatnonzero(is_duplicate))
        if is_duplicate.any()
        else values
    )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle, or none if it has no words.
    """
    words = EncodedWords.of(pc.ascii_lower(texts))
    word_bytes = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    ).take(words.ids)
    hashes = _window_hashes(word_hashes, width)
    offsets = words.offsets.tolist()

    def get_shingles(start: int, end: int) -> np.ndarray:
        if end - start >= width:
            return _sorted_distinct(hashes[start : end - width + 1])
        return _window_hashes(word_hashes[start:end], max(end - start, 1))

    return [get_shingles(start, end) for start, end in zip(offsets, offsets[1:])]


def set_digests(sets: list[np.ndarray]) -> np.ndarray:
    """Return a 128-bit digest of each set, as a row of two int64 values."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64).reshape(
        -1, 2
    )
