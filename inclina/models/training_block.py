"""A single task's in-memory training rows and their gradient and hessian histograms."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from inclina.models.forest import Forest, Tree, goes_right
from inclina.models.growth import ExactSumsMixin
from inclina.models.histograms import Histograms
from inclina.models.recipes import Recipe
from inclina.schema import FLAG


class TrainingBlock(ExactSumsMixin):
    """In-memory implementation of :class:`~inclina.models.growth.TrainingData`.

    ``rows`` has the columns ``draw``, ``flag``, ``weight`` and ``learns``, which is false for the
    validation rows used in early stopping. ``bins`` has shape (features, rows). Fits on the same
    bins can share ``histograms``.
    """

    def __init__(
        self,
        rows: pa.Table | pa.RecordBatch,
        bins: np.ndarray,
        margins: np.ndarray,
        recipe: Recipe,
        categorical: np.ndarray,
        histograms: Histograms | None = None,
    ):
        self.margins, self._bins = margins, bins
        self._recipe = recipe
        self._categorical = categorical
        columns = (
            np.asarray(rows[name]) for name in ("draw", FLAG, "weight", "learns")
        )
        self._draws, self._flags, self._weights, self._learns = columns
        self._histograms = histograms or Histograms(bins, recipe.bins)
        self._derivatives = np.empty(0, complex)
        self._leaves = []

    def start_tree(self, round_no: int) -> None:
        """Recompute the derivatives and assign this round's sampled rows to the root.

        Each gradient and hessian is packed into one complex number so both can be added at once.
        """
        recipe = self._recipe
        probs = np.exp(-np.logaddexp(0, -self.margins))
        self._derivatives = self._weights * (
            probs - self._flags + 1j * probs * (1 - probs)
        )
        sample_no = (round_no - 1) // recipe.redraw_rows_every
        row_mask = sample_rows(self._draws, recipe.seed, sample_no, recipe.row_share)
        self._leaves = [np.flatnonzero(row_mask & self._learns)]

    def split(self, leaf: int, feature_idx: int, split_value: int) -> int:
        row_indices = self._leaves[leaf]
        bins = self._bins[feature_idx].take(row_indices)
        (right_mask,) = goes_right(
            bins[None], np.array([split_value]), self._categorical[[feature_idx]]
        )
        self._leaves[leaf] = row_indices.compress(~right_mask)
        self._leaves.append(row_indices.compress(right_mask))
        return min(
            leaf,
            len(self._leaves) - 1,
            key=lambda leaf_idx: len(self._leaves[leaf_idx]),
        )

    def sums(self, leaves: Sequence[int]) -> list[np.ndarray]:
        return [self._sums_of(self._leaves[leaf]) for leaf in leaves]

    def add_tree(self, *trees: Tree) -> None:
        for leaf_values in Forest.of(trees).steps(self._bins, self._categorical):
            self.margins = self.margins + leaf_values.sum(axis=0)

    def _sums_of(self, row_indices: np.ndarray) -> np.ndarray:
        return self._histograms.running_sums(
            row_indices, self._derivatives[row_indices]
        )


def sample_rows(
    random_keys: np.ndarray, seed: int, sample_no: int, fraction: float
) -> np.ndarray:
    """Return a boolean mask of the sampled rows, given a random 64-bit key per row."""
    multiplier = (
        np.random.SeedSequence([seed, sample_no]).generate_state(1, np.uint64) | 1
    )
    return random_keys.view(np.uint64) * multiplier <= np.uint64(
        int(fraction * 2**64) - 1
    )
