"""Batched subword segmentation lattices, with forward-backward likelihoods and expected piece counts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from larder.llm.batches import (
    wrap_strings,
    strings_to_buffers,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)

# Words are split into spans of at most this many bytes; as with whitespace, no piece crosses a span boundary.
# This bounds the lattice depth for scripts and noisy text without spaces, and no bytes are dropped.
SPAN_BYTES = 256
_NOWHERE, _ROOT, _PIECE = 0, 1, 16


def build_trie(pieces: Sequence[bytes]) -> np.ndarray:
    """Build a nibble trie with one row per node: its 16 children, then the id of the piece ending there or -1."""
    nodes = [[_NOWHERE] * 16 + [-1] for _ in range(2)]
    for piece_id, piece in enumerate(pieces):
        node = _ROOT
        for nibble in (nibble for byte in piece for nibble in divmod(byte, 16)):
            if nodes[node][nibble] == _NOWHERE:
                nodes[node][nibble] = len(nodes)
                nodes.append([_NOWHERE] * 16 + [-1])
            node = nodes[node][nibble]
        nodes[node][_PIECE] = piece_id
    return np.array(nodes, np.int32)


class Lattice:
    """A segmentation lattice for a batch of words, each prefixed with a space.

    Nodes are byte boundaries, and each edge is a piece that connects one node to a later one.
    Nodes are numbered level by level, longest spans first, so each step of a pass is vectorised across all words.
    """

    def __init__(self, words: pa.Array, trie: np.ndarray) -> None:
        data, offsets = strings_to_buffers(wrap_strings(words, " "))
        self._spans_per_word = -(-np.diff(offsets) // SPAN_BYTES)
        index_in_word = concat_ranges(
            np.zeros(len(words), np.int64), self._spans_per_word
        )
        starts = (
            np.repeat(offsets[:-1], self._spans_per_word) + index_in_word * SPAN_BYTES
        )
        lengths = np.diff(starts, append=len(data))

        longest_first = np.argsort(-lengths, kind="stable")
        level_widths = np.cumsum(np.bincount(lengths)[::-1])[::-1]
        self._levels = lengths_to_offsets(level_widths)
        self._last_nodes = self._levels[lengths] + np.argsort(longest_first)
        self._edges = []

        starts = starts[longest_first]
        flat_trie = trie.ravel()
        stride = trie.shape[1]
        span = src = trie_node = np.zeros(0, np.int64)
        for depth, width in enumerate(level_widths[1:]):
            active = np.flatnonzero((span < width) & (trie_node != _NOWHERE))
            level_spans = np.arange(width)
            span = np.concatenate([span[active], level_spans])
            src = np.concatenate([src[active], self._levels[depth] + level_spans])
            trie_node = np.concatenate([trie_node[active], np.full(width, _ROOT)])
            byte = data[starts[:width] + depth][span]
            trie_node = flat_trie[
                flat_trie[trie_node * stride + (byte >> 4)] * stride + (byte & 15)
            ]
            piece = flat_trie[trie_node * stride + _PIECE]
            matched = np.flatnonzero(piece >= 0)
            self._edges.append(
                (span[matched], src[matched], piece[matched].astype(np.int64))
            )

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        """Run the forward pass, returning the log of the total probability of all paths to each node."""
        log_alpha = np.zeros(self._levels[-1])
        for (span, src, piece), start, end in zip(
            self._edges, self._levels[1:], self._levels[2:]
        ):
            scores = log_alpha[src] + log_probs[piece]
            max_scores = np.full(end - start, -np.inf)
            np.maximum.at(max_scores, span, scores)
            log_alpha[start:end] = max_scores + np.log(
                np.bincount(span, np.exp(scores - max_scores[span]))
            )
        return log_alpha

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalised over all its segmentations."""
        return segment_sums(
            self._forward(log_probs)[self._last_nodes],
            lengths_to_offsets(self._spans_per_word),
        )

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count under the posterior over segmentations, weighted by ``word_counts``."""
        log_alpha = self._forward(log_probs)
        node_counts = np.zeros(self._levels[-1])
        node_counts[self._last_nodes] = np.repeat(word_counts, self._spans_per_word)
        piece_counts = np.zeros(len(log_probs))
        for (span, src, piece), start in zip(self._edges[::-1], self._levels[-2::-1]):
            dst = start + span
            edge_counts = node_counts[dst] * np.exp(
                log_alpha[src] + log_probs[piece] - log_alpha[dst]
            )
            node_counts[src] += edge_counts
            np.add.at(piece_counts, piece, edge_counts)
        return piece_counts
