"""Input features of a boosted model and their extraction from user rows."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column

from inclina.functions.literals import double_array
from inclina.operators.crosses import Feature, iter_feature_values, get_source_columns

_MAX_LEVELS = 15


@dataclass(frozen=True)
class ModelInputs:
    """An ordered list of ``features``, with the sorted ``levels`` of each categorical feature."""

    features: list[Feature]
    levels: list[list[float] | None]

    @classmethod
    def of(
        cls,
        features: Sequence[Feature],
        levels: Mapping[Feature, Sequence[float]] | None = None,
    ) -> ModelInputs:
        """Create model inputs, treating the features in ``levels`` as unordered categoricals."""
        levels = levels or {}
        if any(len(values) > _MAX_LEVELS for values in levels.values()):
            raise ValueError(
                f"A categorical input can have at most {_MAX_LEVELS} levels"
            )
        if not features:
            raise ValueError("A model needs at least one input")
        return cls(
            list(features),
            [sorted(levels[f]) if f in levels else None for f in features],
        )

    @property
    def categorical(self) -> np.ndarray:
        """Boolean mask of the categorical features."""
        return np.array([levels is not None for levels in self.levels])

    @property
    def families(self) -> list[list[int]]:
        """Feature indices, grouped by their source columns."""
        indices_by_source = {}
        for feature_idx, feature in enumerate(self.features):
            indices_by_source.setdefault(
                frozenset(get_source_columns([feature])), []
            ).append(feature_idx)
        return list(indices_by_source.values())

    def only(self, indices: Sequence[int]) -> ModelInputs:
        """Select the features at the given indices."""
        return ModelInputs(
            [self.features[i] for i in indices], [self.levels[i] for i in indices]
        )

    def parents(self) -> Column:
        """Return the features' source columns as a single array column."""
        return double_array(get_source_columns(self.features)).alias("parents")

    def values(self, source_values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each feature's values. Categories become 1-based level indices, or 0 if unseen.

        Casting to float32 hides the rounding noise from Spark's nondeterministic summation order.
        """
        for values, levels in zip(
            iter_feature_values(self.features, source_values), self.levels
        ):
            values = values.astype(np.float32)
            if levels is not None:
                levels = np.float32(levels)
                values = np.float32(
                    (np.searchsorted(levels, values) + 1) * np.isin(values, levels)
                )
            yield values
