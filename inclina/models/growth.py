"""Histogram-based Newton boosting (Friedman, 2001; Chen and Guestrin, 2016).

Each round recomputes the gradients and evaluates every bin of every sampled feature as a split
point. Rows are accessed through :class:`TrainingData`, which exposes only aggregates.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Protocol

import numpy as np

from inclina.models.binning import Binning
from inclina.models.forest import SPLIT_DTYPE, Tree
from inclina.models.recipes import Recipe
from inclina.models.trees import BoostedTrees

_MIN_GAIN = 1e-9
# Gains within this relative tolerance are ties: they differ only due to summation order.
_TIE_TOLERANCE = 1e-11


class SplitCandidates(NamedTuple):
    """Features that may contain a leaf's best split, with their histograms.

    ``inputs`` holds the feature indices in ascending order. ``sums`` holds the gradient and hessian
    sums by bin and feature, cumulative over bins.
    """

    inputs: np.ndarray
    sums: np.ndarray


class TrainingData(Protocol):
    """Training rows with their margins and current leaf assignments. Splits are defined on bins."""

    def start_tree(self, round_no: int) -> None:
        """Recompute the gradients and assign this round's sampled rows to leaf 0."""

    def split(self, leaf: int, feature_idx: int, split_value: int) -> int:
        """Move the right child's rows to a new leaf; return the child that is cheaper to sum."""

    def sums(self, leaves: Sequence[int]) -> Sequence[np.ndarray]:
        """Return one histogram per leaf, in any format that supports sibling subtraction."""

    def total(self, sums: np.ndarray) -> np.ndarray:
        """Return the root's total gradient and hessian, given its histogram ``sums``."""

    def contenders(
        self, sums: Mapping[int, np.ndarray], feature_mask: np.ndarray
    ) -> Iterable[SplitCandidates]:
        """Return the split candidates among the sampled features for each leaf in ``sums``."""

    def add_tree(self, tree: Tree) -> None:
        """Add a finished tree's predictions to every row's margin."""

    def stopping_area(self) -> float | None:
        """Return the validation ROC AUC, or ``None``. Only required when ``patience`` is set."""


class ExactSumsMixin:
    """Mixin for :class:`TrainingData` with exact cumulative histograms for every feature."""

    def total(self, sums: np.ndarray) -> np.ndarray:
        return sums[:, -1, 0].copy()

    def contenders(
        self, sums: Mapping[int, np.ndarray], feature_mask: np.ndarray
    ) -> Iterable[SplitCandidates]:
        feature_indices = np.flatnonzero(feature_mask)
        return (
            SplitCandidates(feature_indices, hist.take(feature_indices, axis=2))
            for hist in sums.values()
        )


@dataclass
class EarlyStopping:
    """Track the earliest round with the best validation ROC AUC."""

    patience: int | None
    best_round: int | None = None
    best_area: float | None = None

    def ends_with(self, round_no: int, auc: float | None) -> bool:
        """Record a round's AUC and return whether training should stop."""
        if self.best_round is None or (auc is not None and auc > self.best_area):
            self.best_round, self.best_area = round_no, auc
        return round_no - self.best_round >= self.patience


def boost(
    init_model: BoostedTrees, data: TrainingData, binning: Binning, last_round: int
) -> BoostedTrees:
    """Add trees to ``init_model`` until ``last_round`` or until early stopping triggers."""
    recipe = init_model.recipe
    trees = list(init_model.trees)
    categorical = init_model.inputs.categorical
    early_stopping = EarlyStopping(recipe.patience)
    for round_no in range(len(trees) + 1, last_round + 1):
        data.start_tree(round_no)
        feature_mask = sample_inputs(
            len(categorical), recipe.seed, round_no, recipe.column_share
        )
        tree = _GrowingTree(recipe, feature_mask, categorical).grow(data)
        data.add_tree(tree)
        trees.append(_bins_to_thresholds(tree, binning.edges, categorical))
        if recipe.patience is not None and early_stopping.ends_with(
            round_no, data.stopping_area()
        ):
            break
    return replace(init_model, trees=trees, best_round=early_stopping.best_round)


def sample_inputs(
    num_features: int, seed: int, round_no: int, fraction: float
) -> np.ndarray:
    """Return a boolean mask of the features that this round's tree may split on."""
    return np.random.default_rng([seed, round_no]).permutation(
        num_features
    ) < math.ceil(fraction * num_features)


def _bins_to_thresholds(tree: Tree, edges: np.ndarray, categorical: np.ndarray) -> Tree:
    splits = tree.splits.copy()
    is_numeric = ~categorical[splits["input"]]
    splits["cut"][is_numeric] = edges[
        splits["input"][is_numeric], splits["cut"][is_numeric].astype(int)
    ]
    return Tree(splits, tree.values)


@dataclass
class _Leaf:
    """A leaf's gradient and hessian ``total`` and, after the split search, its best split."""

    total: np.ndarray
    depth: int
    gain: float = 0.0
    input_no: int = 0
    cut: int = 0
    left: np.ndarray | None = None
    sums: np.ndarray | None = None


class _GrowingTree:
    def __init__(
        self, recipe: Recipe, feature_mask: np.ndarray, categorical: np.ndarray
    ):
        self._recipe = recipe
        self._drawn = feature_mask
        self._categorical = categorical
        self._leaves: list[_Leaf] = []
        self._splits: list[tuple] = []

    def grow(self, data: TrainingData) -> Tree:
        """Grow a tree, building one histogram per split and deriving its sibling by subtraction."""
        (sums,) = data.sums([0])
        self._leaves.append(_Leaf(data.total(sums), 0))
        self._search({0: sums}, data)
        while to_split := self._leaves_to_split():
            siblings = [self._split(leaf_idx, data) for leaf_idx in to_split]
            siblings = [
                pair
                for pair in siblings
                if self._is_open(pair[0]) or self._is_open(pair[1])
            ]
            level_sums = {}
            for (built_leaf, derived_leaf, derived_sums), sums in zip(
                siblings, data.sums([s[0] for s in siblings])
            ):
                derived_sums -= sums
                level_sums |= {built_leaf: sums, derived_leaf: derived_sums}
            self._search(level_sums, data)
        gradients, hessians = np.transpose([leaf.total for leaf in self._leaves])
        newton_steps = -gradients / (hessians + self._recipe.l2)
        return Tree(
            np.array(self._splits, SPLIT_DTYPE),
            self._recipe.learning_rate * newton_steps,
        )

    def _leaves_to_split(self) -> list[int]:
        """Return all leaves with positive gain, or only the best one if ``max_leaves`` is set."""
        gains = np.array([leaf.gain for leaf in self._leaves])
        if not self._has_room() or gains.max() <= _MIN_GAIN:
            return []
        if self._recipe.max_leaves:
            return [_argmax_with_tolerance(gains)]
        return np.flatnonzero(gains > _MIN_GAIN).tolist()

    def _has_room(self) -> bool:
        return len(self._leaves) < (self._recipe.max_leaves or math.inf)

    def _is_open(self, leaf_idx: int) -> bool:
        leaf = self._leaves[leaf_idx]
        recipe = self._recipe
        has_min_weight = leaf.total[1] >= 2 * recipe.min_child_weight
        return (
            has_min_weight
            and leaf.depth < (recipe.max_depth or math.inf)
            and self._has_room()
        )

    def _split(self, leaf_idx: int, data: TrainingData) -> tuple[int, int, np.ndarray]:
        leaf = self._leaves[leaf_idx]
        right_idx = len(self._leaves)
        self._splits.append((leaf_idx, leaf.input_no, leaf.cut, leaf.gain))
        self._leaves[leaf_idx] = _Leaf(leaf.left, leaf.depth + 1)
        self._leaves.append(_Leaf(leaf.total - leaf.left, leaf.depth + 1))
        cheaper_idx = data.split(leaf_idx, leaf.input_no, leaf.cut)
        return cheaper_idx, leaf_idx + right_idx - cheaper_idx, leaf.sums

    def _search(self, sums: Mapping[int, np.ndarray], data: TrainingData) -> None:
        sums = {
            leaf_idx: hist for leaf_idx, hist in sums.items() if self._is_open(leaf_idx)
        }
        for leaf_idx, candidates in zip(sums, data.contenders(sums, self._drawn)):
            self._leaves[leaf_idx].sums = sums[leaf_idx]
            if len(candidates.inputs):
                self._choose_cut(self._leaves[leaf_idx], *candidates)

    def _choose_cut(
        self, leaf: _Leaf, feature_indices: np.ndarray, sums: np.ndarray
    ) -> None:
        is_categorical = self._categorical[feature_indices]
        if is_categorical.any():
            sums[:, :, is_categorical], category_order = _sort_by_mean_gradient(
                sums[:, :, is_categorical]
            )
        scores = compute_split_scores(sums, leaf.total, self._recipe)
        best_scores = scores.max(axis=0)
        best_idx, leaf.gain = _argmax_with_tolerance(best_scores), _gain(
            best_scores.max(), leaf.total, self._recipe.l2
        )
        leaf.input_no, leaf.cut = int(
            feature_indices[best_idx]
        ), _argmax_with_tolerance(scores[:, best_idx])
        leaf.left = sums[:, leaf.cut, best_idx].copy()
        if is_categorical[best_idx]:
            leaf.cut = (
                1 << category_order[leaf.cut + 1 :, is_categorical[:best_idx].sum()]
            ).sum()


def _argmax_with_tolerance(gains: np.ndarray) -> int:
    max_gain = gains.max()
    return int((gains >= max_gain - _TIE_TOLERANCE * abs(max_gain)).argmax())


def compute_split_scores(
    left_sums: np.ndarray, total: np.ndarray, recipe: Recipe
) -> np.ndarray:
    """Compute the split-dependent term of :func:`_gain`; 0 if ``min_child_weight`` is not met.

    The score is the squared deviation of the left gradient from its proportional share of the
    total, divided by the product of the child weights. This is the hot path of training, so the
    arithmetic is done in place.
    """
    total_weight = total[1] + 2 * recipe.l2
    min_weight = recipe.min_child_weight + recipe.l2
    scores = left_sums[1] + recipe.l2
    weight_products = total_weight - scores
    weight_products *= scores
    scores *= -total[0] / total_weight
    scores += left_sums[0]
    scores *= scores
    scores /= weight_products
    scores *= weight_products >= min_weight * (total_weight - min_weight)
    return scores


def zero_gain_score(total: np.ndarray, l2: float) -> float:
    """Return the score that a split must exceed to have positive gain."""
    return -2 * _gain(0.0, total, l2) / (total[1] + 2 * l2)


def _gain(score: float, total: np.ndarray, l2: float) -> float:
    """Return the second-order loss reduction: half of ``G^2 / (H + l2)``, children minus parent."""
    gradient = total[0]
    total_weight = total[1] + 2 * l2
    return (
        score * total_weight
        + gradient**2 * (1 / total_weight - 1 / (total_weight - l2))
    ) / 2


def _sort_by_mean_gradient(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort categories so that the best subset is a prefix (Fisher, 1958). Empty ones sort first."""
    gradients, hessians = bin_sums = np.diff(sums, axis=1, prepend=0)
    present = hessians > 1e-12 * sums[1, -1]
    means = np.divide(
        gradients, hessians, np.full_like(gradients, -np.inf), where=present
    )
    category_order = np.argsort(means, axis=0, kind="stable")
    return (
        np.take_along_axis(bin_sums, category_order[None], axis=1).cumsum(axis=1),
        category_order,
    )
