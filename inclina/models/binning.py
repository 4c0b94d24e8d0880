"""Feature binning: candidate split thresholds for trees, computed from training data only.

A low-cardinality feature can be split after each distinct value. Other features are split at
quantiles that are denser in both tails, so that rare extreme values get their own bins.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import percentile_approx

from inclina.functions.literals import constant_array
from inclina.models.model_inputs import ModelInputs
from inclina.operators.crosses import unpivot_features
from inclina.operators.profiling import categorical_levels


@dataclass(frozen=True)
class Binning:
    """Inclusive bin upper bounds, with one row of ``edges`` per feature, padded with infinity."""

    inputs: ModelInputs
    edges: np.ndarray

    @classmethod
    def of_sample(
        cls, inputs: ModelInputs, parents: np.ndarray, num_bins: int
    ) -> Binning:
        """Compute bin edges from the exact quantiles of an in-memory sample."""
        ranks = np.ceil(_quantiles(num_bins) * len(parents)).astype(int) - 1

        def compute_edges(values: np.ndarray) -> np.ndarray:
            sorted_values = np.sort(values)
            run_ends = np.flatnonzero(sorted_values[1:] != sorted_values[:-1])
            return sorted_values[run_ends if len(run_ends) < num_bins else ranks]

        return cls._padded(inputs, map(compute_edges, inputs.values(parents)), num_bins)

    @classmethod
    def of_table(cls, inputs: ModelInputs, users: DataFrame, num_bins: int) -> Binning:
        """Compute bin edges from approximate quantiles over the full DataFrame."""
        sketch = percentile_approx(
            "value", constant_array(_quantiles(num_bins).tolist(), "double")
        )
        unpivoted_df = unpivot_features(users, inputs.features)
        quantiles = dict(unpivoted_df.groupBy("position").agg(sketch).collect())
        distinct_values = categorical_levels(users, inputs.features, num_bins)
        edges = (
            (
                distinct_values[feature][:-1]
                if feature in distinct_values
                else quantiles.get(position, [])
            )
            for position, feature in enumerate(inputs.features)
        )
        return cls._padded(inputs, edges, num_bins)

    @classmethod
    def _padded(
        cls, inputs: ModelInputs, edges: Iterable[Sequence[float]], num_bins: int
    ) -> Binning:
        padded_edges = np.full((len(inputs.features), num_bins), np.inf, np.float32)
        for row, bin_edges, levels in zip(padded_edges, edges, inputs.levels):
            bin_edges = (
                np.unique(np.float32(bin_edges))
                if levels is None
                else np.arange(len(levels))
            )
            row[: len(bin_edges)] = bin_edges
        return cls(inputs, padded_edges)

    def encode(self, parents: np.ndarray) -> np.ndarray:
        """Return bin indices with shape ``(features, users)``."""
        bins = np.empty((len(self.edges), len(parents)), np.uint8)
        for feature_bins, edges, values in zip(
            bins, self.edges[:, :-1], self.inputs.values(parents)
        ):
            feature_bins[:] = _bins(edges, values)
        return bins


def _bins(edges: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Bin each value by counting the edges below it, which beats binary search for so few edges."""
    bins = (
        (values > edges[edges < np.inf, None])
        .view(np.uint8)
        .sum(axis=0, dtype=np.uint8)
    )
    nan_idx = np.flatnonzero(np.isnan(values))
    bins[nan_idx] = np.searchsorted(edges, values[nan_idx])
    return bins


def _quantiles(num_bins: int) -> np.ndarray:
    """Return cosine-spaced quantile levels, following the t-digest scale (Dunning, 2021)."""
    return (1 - np.cos(np.pi * np.arange(1, num_bins) / num_bins)) / 2
