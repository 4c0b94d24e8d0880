"""Gradient and hessian histogram construction, which dominates training time.

Building histograms feature by feature costs one addition per row and feature. Features that share
source columns or have low cardinality produce few distinct bin combinations, so they are grouped
into a *bundle*: rows are first aggregated by combination, and the combinations then by bin. The
result is the same, but large leaves need only a fraction of the additions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np

# Reference leaf size, in rows, used to decide whether bundling is cheaper.
_LEAF_USERS = 6_000
# Aggregate in tiles of rows and features that fit in the CPU cache.
_TILE_USERS = 512
_TILE_INPUTS = 48
_BAND_BUNDLES = 16
# Limits on a bundle's observed combinations (codes must fit in uint16) and on its possible ones.
_MAX_COMBINATIONS, _MAX_POSSIBLE = 2**16, 2**22
# Call overhead per bundle, as an equivalent number of additions.
_CALL_COST = 2_000
# For leaves with at least this fraction of all rows, zero-filling the rest beats filtering.
_LARGE_SHARE = 0.6


class Histograms:
    """Histogram builder for any subset of the rows in ``bins``, which has shape (features, rows).

    ``families`` groups the features into candidate bundles. Omit it to disable bundling, which
    suits rows that are aggregated only once.
    """

    def __init__(
        self, bins: np.ndarray, size: int, families: Sequence[Sequence[int]] = ()
    ):
        self._shape = (len(bins), size)
        width = min(len(bins), _TILE_INPUTS)
        self._bands = _reshape_to_bands(bins, width, np.uint8)
        self._offsets = np.tile(np.arange(width, dtype=np.uint16) * size, _TILE_USERS)
        use_bundles = families and 2 * bins.shape[1] >= _LEAF_USERS
        self._bundled = (
            _BundledInputs(_build_bundles(bins, families), self._shape)
            if use_bundles
            else None
        )

    def additions(self, num_rows: int) -> int:
        """Estimate the cost, in additions, of building histograms for ``num_rows`` rows."""
        unbundled_cost = num_rows * self._shape[0]
        return (
            min(unbundled_cost, self._bundled.additions(num_rows))
            if self._bundled
            else unbundled_cost
        )

    def running_sums(
        self, row_indices: np.ndarray, derivatives: np.ndarray
    ) -> np.ndarray:
        """Return cumulative histograms of the real and imaginary parts of ``derivatives``."""
        parts = derivatives.real.copy(), derivatives.imag.copy()
        return np.array([self.running_totals(row_indices, part) for part in parts])

    def running_totals(self, row_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` by bin and feature, cumulatively over bins. Row indices must be unique."""
        use_bundles = (
            self.additions(len(row_indices)) < len(row_indices) * self._shape[0]
        )
        cumulative = (self._bundled.sums if use_bundles else self._single_sums)(
            row_indices, values
        ).T.copy()
        for previous, current in pairwise(cumulative):
            current += previous
        return cumulative

    def _single_sums(self, row_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        (num_features, num_bins), width = self._shape, self._bands.shape[2]
        sums = np.zeros((len(self._bands), width * num_bins))
        for start in range(0, len(row_indices), _TILE_USERS):
            chunk = slice(start, start + _TILE_USERS)
            repeated = values[chunk].repeat(width)
            offsets = self._offsets[: len(repeated)]
            for band_sums, tile in zip(
                sums, self._bands.take(row_indices[chunk], axis=1)
            ):
                band_sums += np.bincount(
                    tile.ravel() + offsets, repeated, len(band_sums)
                )
        return sums.reshape(-1, num_bins)[:num_features]


class _Bundle(NamedTuple):
    """Dictionary-encoded features: their indices, observed bin combinations and per-row codes."""

    inputs: list[int]
    combinations: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, feature_idx: int, bins: np.ndarray) -> _Bundle:
        return cls(
            [feature_idx], np.arange(int(bins.max(initial=0)) + 1)[:, None], bins
        )

    def additions(self, num_rows: int) -> int:
        return num_rows + self.combinations.size + _CALL_COST

    def joined(self, other: _Bundle, max_combinations: int) -> _Bundle | None:
        """Merge with ``other``, or return ``None`` if the result has too many combinations."""
        shape = len(self.combinations), len(other.combinations)
        if math.prod(shape) > _MAX_POSSIBLE or max(shape) > max_combinations:
            return None
        pair_codes = self.codes.astype(np.intp)
        pair_codes *= shape[1]
        pair_codes += other.codes
        is_observed = np.zeros(math.prod(shape), bool)
        is_observed[pair_codes] = True
        if np.count_nonzero(is_observed) > max_combinations:
            return None
        observed_pairs = np.flatnonzero(is_observed)
        code_lookup = np.empty(len(is_observed), np.uint16)
        code_lookup[observed_pairs] = np.arange(len(observed_pairs))
        left_codes, right_codes = np.divmod(observed_pairs, shape[1])
        combinations = np.hstack(
            [self.combinations[left_codes], other.combinations[right_codes]]
        )
        return _Bundle(
            self.inputs + other.inputs, combinations, code_lookup.take(pair_codes)
        )


def _build_bundles(
    bins: np.ndarray, families: Sequence[Sequence[int]]
) -> list[_Bundle]:
    """Merge each feature family, then the smallest bundles, wherever that lowers the cost."""
    family_bundles = (
        _merge_if_cheaper([_Bundle.of(idx, bins[idx]) for idx in family])
        for family in families
    )
    bundles = []
    for bundle in sorted(
        chain.from_iterable(family_bundles), key=lambda b: len(b.combinations)
    ):
        bundles[-1:] = _merge_if_cheaper([*bundles[-1:], bundle])
    return bundles


def _merge_if_cheaper(bundles: list[_Bundle]) -> list[_Bundle]:
    """Merge the bundles into one if that lowers the cost; otherwise return them unchanged."""
    cost_budget = (
        sum(bundle.additions(_LEAF_USERS) for bundle in bundles)
        - _LEAF_USERS
        - _CALL_COST
    )
    max_combinations = min(
        cost_budget // sum(len(bundle.inputs) for bundle in bundles), _MAX_COMBINATIONS
    )
    merged = bundles[0]
    for bundle in bundles[1:]:
        if (merged := merged.joined(bundle, max_combinations)) is None:
            return bundles
    return [merged]


class _BundledInputs:
    """Bundles covering all features, with a combination-to-bin lookup for each feature."""

    def __init__(self, bundles: Sequence[_Bundle], shape: tuple[int, int]):
        self._codes = [bundle.codes for bundle in bundles]
        self._shape = shape
        self._bands = _reshape_to_bands(self._codes, _BAND_BUNDLES, np.uint16)
        self._fixed = sum(bundle.additions(0) for bundle in bundles)
        self._members = [
            list(zip(feature_indices, combinations.T.astype(np.intp, order="C")))
            for feature_indices, combinations, _ in bundles
        ]

    def additions(self, num_rows: int) -> int:
        return num_rows * len(self._codes) + self._fixed

    def sums(self, row_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        sums = np.empty(self._shape)
        total_rows = len(self._codes[0])
        if len(row_indices) >= _LARGE_SHARE * total_rows:
            columns = self._codes
            values = np.bincount(row_indices, values, total_rows)
        else:
            columns = (
                codes
                for band in self._bands
                for codes in band.take(row_indices, axis=0).T
            )
        for members, codes in zip(self._members, columns):
            combination_sums = np.bincount(codes, values, len(members[0][1]))
            for feature_idx, bins in members:
                sums[feature_idx] = np.bincount(bins, combination_sums, self._shape[1])
        return sums


def _reshape_to_bands(
    codes: Sequence[np.ndarray], width: int, dtype: type
) -> np.ndarray:
    """Group code columns into an array of shape (bands, rows, width). Zero-pad the last band."""
    starts = range(0, len(codes), width)
    bands = np.zeros((len(starts), len(codes[0]), width), dtype)
    for band, start in zip(bands, starts):
        band_codes = np.asarray(codes[start : start + width])
        band[:, : len(band_codes)] = band_codes.T
    return bands
