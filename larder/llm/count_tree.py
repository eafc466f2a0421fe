"""An R-tree over count vectors that finds candidate pairs for set similarity joins (based on Zhang et al., 2017).

Tokens are hashed into groups, and each set is represented by its vector of counts per group. The sum of
the element-wise minima of two vectors is an upper bound on the overlap of their sets. The same bound holds
for the upper corners of two bounding boxes, so entire subtrees can be pruned.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

FAN_OUT = 8
_MAX_COUNTS_PER_BATCH = 1 << 21
# With more tokens per group, count vectors of unrelated sets become too similar to distinguish.
_TOKENS_PER_GROUP = 6


def is_similar(
    overlap: np.ndarray, size_sum: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return whether the Jaccard similarity meets the threshold, using integer arithmetic."""
    return threshold.denominator * overlap >= threshold.numerator * (size_sum - overlap)


def _num_groups_for_size(size: int) -> int:
    return max(16, 1 << (int(size) // _TOKENS_PER_GROUP).bit_length())


def count_vector(tokens: np.ndarray) -> bytes:
    """Serialize per-group token counts in the smallest dtype that fits; the group count scales with set size."""
    num_groups = _num_groups_for_size(len(tokens))
    counts = np.bincount(tokens & (num_groups - 1), minlength=num_groups)
    return counts.astype(np.min_scalar_type(counts.max())).tobytes()


def vectors_to_points(vectors: Sequence[bytes], sizes: np.ndarray) -> np.ndarray:
    """Deserialize count vectors into points, merging groups to match the dimensionality of the smallest set."""
    num_groups = _num_groups_for_size(sizes.min())
    decoded = (
        np.frombuffer(vector, f"u{len(vector) // _num_groups_for_size(size)}")
        for vector, size in zip(vectors, sizes)
    )
    return np.array(
        [
            counts.reshape(-1, num_groups).sum(axis=0, dtype=np.int32)
            for counts in decoded
        ]
    )


@dataclass(frozen=True)
class _Level:
    """One tree level, holding each node's bounding box upper corner and minimum set size."""

    upper: np.ndarray
    smallest: np.ndarray


class CountTree:
    """A packed R-tree: node ``i`` has up to ``FAN_OUT`` children, starting at ``i * FAN_OUT`` in the next level."""

    def __init__(self, points: np.ndarray, height: int) -> None:
        self.order = _spatial_order(points, np.arange(len(points)))
        self.levels = [_Level(points[self.order], points.sum(axis=1)[self.order])]
        while len(self.levels) < height:
            children = self.levels[0]
            offsets = np.arange(0, len(children.upper), FAN_OUT)
            parents = _Level(
                np.maximum.reduceat(children.upper, offsets),
                np.minimum.reduceat(children.smallest, offsets),
            )
            self.levels.insert(0, parents)


def _spatial_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order point indices by recursively splitting along the widest dimension, to keep bounding boxes small."""
    if len(indices) <= FAN_OUT:
        return indices
    subset = points[indices]
    indices = indices[
        np.argsort(subset[:, np.ptp(subset, axis=0).argmax()], kind="stable")
    ]
    split = 1 << (len(indices) - 1).bit_length() - 1
    return np.concatenate(
        [
            _spatial_order(points, indices[:split]),
            _spatial_order(points, indices[split:]),
        ]
    )


def find_candidate_pairs(
    left: np.ndarray, right: np.ndarray | None, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``left`` and ``right`` row indices of candidate pairs; self-join ``left`` if ``right`` is None."""
    height = 1
    while FAN_OUT**height < max(len(left), 0 if right is None else len(right)):
        height += 1
    left_tree = CountTree(left, height)
    right_tree = left_tree if right is None else CountTree(right, height)

    left_child, right_child = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    left_idx = np.zeros(1, np.int64)
    right_idx = np.zeros(1, np.int64)
    for left_level, right_level in zip(left_tree.levels, right_tree.levels):
        left_idx = (left_idx[:, None] * FAN_OUT + left_child).ravel()
        right_idx = (right_idx[:, None] * FAN_OUT + right_child).ravel()
        is_valid = (left_idx < len(left_level.upper)) & (
            right_idx < len(right_level.upper)
        )
        if right is None:
            is_valid &= (
                (left_idx < right_idx)
                if left_level is left_tree.levels[-1]
                else (left_idx <= right_idx)
            )
        left_idx = left_idx[is_valid]
        right_idx = right_idx[is_valid]
        max_overlap = np.empty(len(left_idx), np.int64)
        batch_size = max(1, _MAX_COUNTS_PER_BATCH // left.shape[1])
        for start in range(0, len(left_idx), batch_size):
            batch = slice(start, start + batch_size)
            max_overlap[batch] = np.minimum(
                left_level.upper[left_idx[batch]], right_level.upper[right_idx[batch]]
            ).sum(axis=1)
        is_candidate = is_similar(
            max_overlap,
            left_level.smallest[left_idx] + right_level.smallest[right_idx],
            threshold,
        )
        left_idx = left_idx[is_candidate]
        right_idx = right_idx[is_candidate]
    return left_tree.order[left_idx], right_tree.order[right_idx]
