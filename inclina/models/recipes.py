"""Hyperparameters for the boosted-tree models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product


@dataclass(frozen=True)
class Recipe:
    """Boosting hyperparameters. Each round adds one tree.

    ``min_child_weight`` is the minimum hessian sum in each child of a split, and ``l2`` regularizes
    leaf values. ``row_share`` and ``column_share`` are the fractions of rows and features sampled
    per tree. ``max_leaves`` enables leaf-wise growth, which always splits the highest-gain leaf
    next. ``patience`` enables early stopping after that many rounds without an improvement in
    validation ROC AUC.

    Each feature is discretized into at most ``bins`` bins. ``max_users`` caps the number of
    labelled users in the training set, never the validation set; ``None`` means no limit. See
    :mod:`inclina.models.boosting`.
    """

    rounds: int
    learning_rate: float
    max_depth: int | None = None
    max_leaves: int | None = None
    min_child_weight: float = 1.0
    l2: float = 1.0
    row_share: float = 1.0
    redraw_rows_every: int = 1
    column_share: float = 1.0
    patience: int | None = None
    seed: int = 0
    bins: int = 64
    max_users: int | None = 100_000

    def __post_init__(self):
        if self.max_depth is None and self.max_leaves is None:
            raise ValueError("A recipe needs max_depth or max_leaves")
        if not (0 < self.row_share <= 1 and 0 < self.column_share <= 1):
            raise ValueError("Shares must lie in (0, 1]")
        if min(self.rounds, self.learning_rate, self.l2, self.redraw_rows_every) <= 0:
            raise ValueError(
                "rounds, learning_rate, l2 and redraw_rows_every must be positive"
            )
        if not 16 <= self.bins <= 256:
            raise ValueError("bins must lie between 16 and 256")


MAIN = Recipe(
    rounds=2000,
    learning_rate=0.01,
    max_depth=6,
    min_child_weight=9,
    row_share=0.9,
    column_share=0.8,
    seed=2018,
)
BASELINE = Recipe(
    rounds=800,
    learning_rate=0.02,
    max_depth=5,
    min_child_weight=9,
    row_share=0.7,
    column_share=0.7,
)
EARLY_STOPPED = Recipe(
    rounds=40000,
    learning_rate=0.02,
    max_leaves=32,
    row_share=0.8,
    redraw_rows_every=5,
    column_share=0.9,
    patience=40,
    seed=2018,
)
# A small model for comparisons and frequent rescoring.
COMPACT = Recipe(
    rounds=100,
    learning_rate=0.04,
    max_depth=4,
    min_child_weight=5,
    row_share=0.8,
    column_share=0.8,
    seed=2018,
)

# Base hyperparameters and parameter grid for the grid search.
SEARCH_BASE = Recipe(
    rounds=100,
    learning_rate=0.1,
    max_depth=3,
    row_share=0.9,
    column_share=0.9,
    seed=2018,
)
SEARCH_GRID = {
    "max_depth": (3, 4, 5, 6, 7, 8),
    "learning_rate": (0.01, 0.02, 0.05, 0.1),
    "min_child_weight": (2, 3, 4, 5, 6, 7, 8, 9),
}


def expand_grid(base: Recipe, grid: Mapping[str, Sequence]) -> list[Recipe]:
    """Return a copy of ``base`` for every combination of values in ``grid``."""
    return [
        replace(base, **dict(zip(grid, values))) for values in product(*grid.values())
    ]
