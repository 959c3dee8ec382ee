"""An in-memory R-tree over token count vectors, for use inside a task (Zhang et al., 2017).

Tokens are hashed into buckets, and each set is represented by its per-bucket token counts. For two
sets, the sum of element-wise minima is an upper bound on intersection size, and the sum of maxima a
lower bound on union size. The same sums over two bounding boxes' corners bound all pairs in them.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

FAN_OUT = 8

# Counts are only selective when a set has few tokens per bucket, so larger sets get more buckets.
_MIN_GROUPS, _MAX_GROUPS = 16, 2048
_COORDINATES_PER_STEP = 1 << 20


class Boxes(NamedTuple):
    """The bounding boxes of one tree level: their corners and minimum and maximum set sizes."""

    low: np.ndarray
    high: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "Boxes":
        """Build the parent level, with one bounding box per `FAN_OUT` consecutive boxes."""
        starts = np.arange(0, len(self.low), FAN_OUT)
        reducers = 2 * (np.minimum, np.maximum)
        return Boxes(
            *(reducer.reduceat(field, starts) for reducer, field in zip(reducers, self))
        )

    def may_link(
        self, left: np.ndarray, right: np.ndarray, min_percent: int
    ) -> np.ndarray:
        """Return a mask of box pairs whose sets could reach `min_percent` Jaccard similarity."""
        overlap_counts = np.minimum(self.high[left], self.high[right])
        union_counts = np.maximum(
            overlap_counts, np.maximum(self.low[left], self.low[right])
        )
        overlap, union = (
            counts.sum(axis=1, dtype=np.int64)
            for counts in (overlap_counts, union_counts)
        )
        shorter = np.minimum(self.largest[left], self.largest[right])
        longer = np.maximum(self.smallest[left], self.smallest[right])
        return (100 * overlap >= min_percent * union) & (
            100 * shorter >= min_percent * longer
        )


def count_vectors(token_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a count vector for each set of token hashes, delimited by consecutive `offsets`."""
    sizes = np.diff(offsets)
    n_buckets = min(max(2 * len(token_hashes) // len(sizes), _MIN_GROUPS), _MAX_GROUPS)
    buckets = ((token_hashes >> 32) * np.uint64(n_buckets) >> 32).astype(np.int64)
    flat_indices = np.repeat(np.arange(len(sizes)) * n_buckets, sizes) + buckets
    counts = np.bincount(flat_indices, minlength=len(sizes) * n_buckets).reshape(
        -1, n_buckets
    )
    return counts.astype(np.min_scalar_type(counts.max()))


class CountTree:
    """A packed R-tree. Level 0 holds the points sorted by `order`; the last level is the root."""

    def __init__(self, points: np.ndarray):
        sizes = points.sum(axis=1, dtype=np.int64)
        self.order = _packing_order(points, sizes, np.arange(len(points)))
        points = points[self.order]
        sizes = sizes[self.order]
        self.levels = [Boxes(points, points, sizes, sizes)]
        while len(self.levels[-1].low) > 1:
            self.levels.append(self.levels[-1].parents())

    def close_pairs(
        self, min_percent: int, labels: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate point pairs that pass the similarity bound.

        Pairs with the same label are skipped. The caller may merge labels between batches.
        """
        batch_size = _COORDINATES_PER_STEP // max(
            self.levels[0].low.shape[1], FAN_OUT**2
        )

        def traverse(
            level: int, pairs: np.ndarray
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for start in range(0, len(pairs), batch_size):
                batch = pairs[start : start + batch_size]
                if level == 0:
                    batch = batch[np.not_equal(*labels[self.order[batch.T]])]
                batch = batch[self.levels[level].may_link(*batch.T, min_percent)]
                if level == 0:
                    yield tuple(self.order[batch.T])
                else:
                    yield from traverse(
                        level - 1,
                        _expand_child_pairs(batch, len(self.levels[level - 1].low)),
                    )

        return traverse(len(self.levels) - 1, np.zeros((1, 2), np.int64))


def _packing_order(
    points: np.ndarray, sizes: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Order `indices` by recursively splitting on the highest-variance axis to keep boxes tight."""
    if len(indices) <= FAN_OUT:
        return indices
    coords = np.column_stack([sizes[indices], points[indices]])
    indices = indices[np.argsort(coords[:, coords.var(axis=0).argmax()], kind="stable")]
    # Split at a power of two so that no box straddles the two halves.
    halves = np.split(indices, [1 << (len(indices) - 1).bit_length() - 1])
    return np.concatenate([_packing_order(points, sizes, half) for half in halves])


def _expand_child_pairs(pairs: np.ndarray, n_children: int) -> np.ndarray:
    """Expand pairs of boxes into all unordered pairs of their children."""
    offsets = np.indices((FAN_OUT, FAN_OUT)).reshape(2, -1).T
    child_pairs = (FAN_OUT * pairs[:, None] + offsets).reshape(-1, 2)
    return child_pairs[
        (child_pairs[:, 0] <= child_pairs[:, 1]) & (child_pairs[:, 1] < n_children)
    ]
