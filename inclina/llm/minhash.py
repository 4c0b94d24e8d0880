"""Shingle sets and their circulant MinHash signatures (Li and Li, 2022)."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from inclina.functions.arrow import from_matrix
from inclina.llm.batches import to_list_array, lengths_to_offsets, run_starts
from inclina.llm.words import extended, hash_words

_SLOTS = 1 << 20
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHash:
    """Converts texts to shingle sets and assigns them to locality-sensitive hashing (LSH) buckets.

    Shingles are hashed to slots, and one permutation reorders the slots. Coordinate k of a
    signature is the minimum of a second permutation, circularly shifted by k, over the permuted
    slots. All coordinates of a shingle therefore form a contiguous slice of one lookup table.

    Two sets with Jaccard similarity J share no bucket with probability ``(1 - J ** band_width) **
    bands``. With the defaults, that is about one in eight million at J = 0.8.
    """

    shingle_words: int = 5
    bands: int = 40
    band_width: int = 5
    seed: int = 1

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingle hashes of each text.

        A text shorter than ``shingle_words`` forms a single shingle, or none if it has no words.
        """
        word_hashes, bounds = hash_words(texts)
        width = self.shingle_words
        num_windows = max(len(word_hashes) - width + 1, 0)
        shingles = reduce(
            extended, (word_hashes[i : i + num_windows] for i in range(width))
        )
        sets = []
        for start, stop in pairwise(bounds.tolist()):
            if stop - start >= width:
                text_shingles = np.sort(shingles[start : stop - width + 1])
                sets.append(text_shingles[run_starts(text_shingles)])
            elif stop > start:
                sets.append(reduce(extended, word_hashes[start:stop, None]))
            else:
                sets.append(word_hashes[:0])
        return sets

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute a signature of ``bands * band_width`` coordinates.

        Two sets match in each coordinate with probability equal to their Jaccard similarity.
        """
        permutation, shifts = self._permutations
        slots = permutation[shingles % _SLOTS]
        minima = np.full(shifts.shape[1], _SLOTS, np.uint32)
        for start in range(0, len(slots), _SHINGLE_BATCH_SIZE):
            np.minimum(
                minima,
                shifts[slots[start : start + _SHINGLE_BATCH_SIZE]].min(axis=0),
                minima,
            )
        return minima

    def summarize(self, texts: pa.Array) -> list[pa.Array]:
        """Return columns of set sizes, 128-bit set digests and LSH buckets (one per band)."""
        sets = self.shingle_sets(texts)
        bands = np.uint64([self.signature(shingles) for shingles in sets]).reshape(
            len(sets), self.bands, -1
        )
        buckets = reduce(
            extended, np.moveaxis(bands, 2, 0), np.arange(self.bands, dtype=np.uint64)
        )
        return [
            pa.array(map(len, sets), pa.int64()),
            pa.array(hashlib.sha256(shingles).digest()[:16] for shingles in sets),
            from_matrix(buckets.view(np.int64)),
        ]

    def list_shingles(self, texts: pa.Array) -> list[pa.Array]:
        """Return the shingle sets as a single list column."""
        sets = self.shingle_sets(texts)
        return [
            to_list_array(
                np.concatenate(sets).view(np.int64),
                lengths_to_offsets(list(map(len, sets))),
            )
        ]

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        num_hashes = self.bands * self.band_width
        permutation, values = (
            rng.permutation(_SLOTS).astype(np.uint32) for _ in range(2)
        )
        return permutation, sliding_window_view(
            np.concatenate([values, values[: num_hashes - 1]]), num_hashes
        )
