"""Find a leaf's best split while building exact histograms for only a few features.

Each row's gradient and hessian are quantized and packed into one double, with the gradient in the
integer part and the hessian in the fractional part. Packed values sum without further error and
need half the additions. Quantization changes a sum by at most half a unit per row, which gives an
upper bound on each split's gain. Exact histograms are then built in descending order of that bound
until no remaining feature can beat the best split found. The best split is therefore never missed,
and no quantized sum ends up in a tree.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np

from inclina.models.growth import SplitCandidates, compute_split_scores, zero_gain_score
from inclina.models.training_block import TrainingBlock

# Exclusive limits on a tree's quantized sums. Together they fill a double's 53-bit significand.
_GRADIENT_UNITS, _HESSIAN_UNITS = 2**27, 2**26
# Absolute (in quantized units) and relative tolerances for computing the upper bounds in float32.
_SPARE_UNITS, _SPARE_SHARE = 64, 1e-5
# Up to this many rows, a leaf's quantization error is small enough to use one bound for all splits.
_SMALL_LEAF_SIZE = 4_000


class ScreenedBlock(TrainingBlock):
    """A block of numeric features with quantized histograms, and exact ones for candidates only."""

    def start_tree(self, round_no: int) -> None:
        super().start_tree(round_no)
        gradients = self._derivatives.real
        hessians = self._derivatives.imag
        self._exact = np.array([gradients, hessians])
        max_abs_sums = (
            np.abs(gradients).sum() + abs(gradients.sum())
        ) / 2, hessians.sum()
        available_units = (
            np.array([_GRADIENT_UNITS, _HESSIAN_UNITS]) - len(gradients) - 1
        )
        self._units = (np.array(max_abs_sums) + 2 * self._recipe.l2) / available_units
        quantized_gradients, quantized_hessians = np.rint(
            self._exact / self._units[:, None]
        )
        self._packed = quantized_gradients + quantized_hessians / _HESSIAN_UNITS

    def sums(self, leaves: Sequence[int]) -> list[np.ndarray]:
        leaf_rows = (self._leaves[leaf] for leaf in leaves)
        return [
            self._histograms.running_totals(indices, self._packed[indices])
            for indices in leaf_rows
        ]

    def total(self, sums: np.ndarray) -> np.ndarray:
        return self._exact.take(self._leaves[0], axis=1).sum(axis=1)

    def contenders(
        self, sums: Mapping[int, np.ndarray], feature_mask: np.ndarray
    ) -> list[SplitCandidates]:
        return [
            self._contenders_of(leaf, hist, feature_mask) for leaf, hist in sums.items()
        ]

    def _contenders_of(
        self, leaf: int, sums: np.ndarray, feature_mask: np.ndarray
    ) -> SplitCandidates:
        row_indices = self._leaves[leaf]
        num_bins = self._recipe.bins
        derivatives = self._exact.take(row_indices, axis=1)
        total = derivatives.sum(axis=1)
        upper_bounds = self._ceilings(sums, total, len(row_indices)) * feature_mask
        exact_sums = {}
        best_score = max(zero_gain_score(total, self._recipe.l2), 0)
        while upper_bounds[feature_idx := int(upper_bounds.argmax())] > best_score:
            bins = self._bins[feature_idx].take(row_indices).astype(np.intp)
            exact_sums[feature_idx] = np.cumsum(
                [np.bincount(bins, values, num_bins) for values in derivatives], axis=1
            )
            best_score = max(
                best_score,
                compute_split_scores(
                    exact_sums[feature_idx], total, self._recipe
                ).max(),
            )
            upper_bounds[feature_idx] = 0
        feature_indices = sorted(exact_sums)
        candidate_sums = np.reshape(
            [exact_sums[feature_idx] for feature_idx in feature_indices],
            (-1, 2, num_bins),
        )
        return SplitCandidates(
            np.array(feature_indices, int), candidate_sums.transpose(1, 2, 0)
        )

    def _ceilings(self, sums: np.ndarray, total: np.ndarray, users: int) -> np.ndarray:
        """Return per-feature upper bounds on :func:`~inclina.models.growth.compute_split_scores`.

        ``users`` is the leaf's row count. Values stay in quantized units until the final rescaling.
        A sum's error is at most half a unit per row on the smaller side of the split, plus the
        quantization error of the leaf's ``total``.
        """
        recipe, (gradient_unit, hessian_unit) = self._recipe, self._units.tolist()
        gradient, hessian = (total / self._units).tolist()
        l2 = recipe.l2 / hessian_unit
        total_weight = hessian + 2 * l2
        min_weight = recipe.min_child_weight / hessian_unit + l2
        mean_gradient = gradient / total_weight
        min_product = min_weight * (total_weight - min_weight)

        int_part, frac_part = divmod(float(sums[-1, 0]), 1)
        error_bound = _SPARE_UNITS + max(
            abs(int_part - gradient), abs(frac_part * _HESSIAN_UNITS - hessian)
        )
        error_bound += (
            users / 4
            if users <= _SMALL_LEAF_SIZE
            else np.minimum(self._half_sides, users / 4)
        )

        int_parts = np.floor(sums)
        scores = int_parts.astype(np.float32)
        left = np.subtract(sums, int_parts, out=int_parts).astype(np.float32)
        left *= _HESSIAN_UNITS
        left += l2
        weight_products = total_weight - left
        weight_products *= left
        left *= mean_gradient
        scores -= left
        np.abs(scores, out=scores)
        scores += error_bound * (1 + abs(mean_gradient))
        scores *= scores
        error_bound *= total_weight + _SPARE_UNITS + users
        scores *= weight_products >= min_product - error_bound
        weight_products -= error_bound
        scores /= weight_products.clip(min_product, np.inf, out=weight_products)
        scale = (1 + _SPARE_SHARE) * (gradient_unit / hessian_unit) ** 2
        return scale * scores.max(axis=0).astype(float)

    @cached_property
    def _half_sides(self) -> np.ndarray:
        """Half the block's row count on the smaller side of each split, by bin and feature."""
        all_rows = np.arange(len(self.margins))
        left = self._histograms.running_totals(all_rows, np.full(len(all_rows), 0.5))
        return np.minimum(left, left[-1] - left).astype(np.float32)
