"""Array-based decision trees and vectorized tree traversal."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# The n-th split of a tree divides ``leaf``, moving the users in its right branch to a new leaf n.
# ``gain`` is the loss reduction attributed to the split.
SPLIT_DTYPE = np.dtype([("leaf", "i4"), ("input", "i4"), ("cut", "f4"), ("gain", "f8")])

_TREE_BATCH_SIZE = 128


class Tree(NamedTuple):
    """A tree's splits in creation order, and each leaf's contribution to the log-odds."""

    splits: np.ndarray
    values: np.ndarray


def goes_right(
    values: np.ndarray, thresholds: np.ndarray, is_categorical: np.ndarray
) -> np.ndarray:
    """Return a mask of the values that take the right branch, with one row per split.

    Numeric values go right if they exceed the threshold. For categorical splits, the threshold is
    a bitmask of the categories that go right.
    """
    right_mask = values > thresholds[:, None]
    if is_categorical.any():
        bitmasks = thresholds[is_categorical, None].astype(int)
        levels = values[is_categorical].astype(int)
        right_mask[is_categorical] = bitmasks >> levels & 1
    return right_mask


class Forest(NamedTuple):
    """A tree ensemble packed into three flat arrays, which are cheap to store and send to tasks."""

    sizes: np.ndarray
    splits: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, trees: Sequence[Tree]) -> Forest:
        """Pack trees into flat arrays."""
        return cls(
            np.array([len(tree.splits) for tree in trees], np.int64),
            np.frombuffer(
                b"".join(tree.splits.tobytes() for tree in trees), SPLIT_DTYPE
            ),
            np.concatenate([[], *(tree.values for tree in trees)]),
        )

    def trees(self) -> list[Tree]:
        """Unpack the arrays into individual trees, reversing :meth:`of`."""
        splits = np.split(self.splits, np.cumsum(self.sizes))
        return list(
            map(Tree, splits[:-1], np.split(self.values, np.cumsum(self.sizes + 1)))
        )

    def steps(
        self, values: np.ndarray, is_categorical: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each tree's log-odds contribution for each user, in batches of trees.

        ``values`` has shape ``(features, users)``.
        """
        offsets = np.cumsum(self.sizes) - self.sizes
        for batch_start in range(0, len(offsets), _TREE_BATCH_SIZE):
            tree_idx = batch_start + np.argsort(
                -self.sizes[batch_start : batch_start + _TREE_BATCH_SIZE]
            )
            sizes = self.sizes[tree_idx]
            leaves = np.zeros(
                (len(tree_idx), values.shape[1]), np.min_scalar_type(sizes[0])
            )
            for split_idx in range(sizes[0]):
                splits = self.splits[offsets[tree_idx[sizes > split_idx]] + split_idx]
                parent = splits["leaf"].astype(leaves.dtype)[:, None]
                current = leaves[: len(splits)]
                feature_idx = splits["input"]
                right_mask = goes_right(
                    values[feature_idx], splits["cut"], is_categorical[feature_idx]
                )
                current += (right_mask & (current == parent)).view(np.uint8) * (
                    split_idx + 1 - parent
                )
            yield self.values.take((offsets[tree_idx] + tree_idx)[:, None] + leaves)[
                np.argsort(tree_idx)
            ]
