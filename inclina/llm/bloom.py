"""Log-frequency Bloom filter (Talbot and Osborne, 2007).

A count is quantised to the level ``1 + floor(log2(count))``, and the key is inserted once for each
level up to that. A lookup probes successive levels until one misses. Levels are therefore never
underestimated, and are overestimated by d with a probability of about ``0.01 ** d``.

The high bits of a key select its *cell*, a small independent filter sized by its entry count. Any
contiguous range of cells can be built and queried on its own, and the bits do not depend on how
the cells are partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from inclina.llm.batches import lengths_to_offsets
from inclina.llm.words import extended

CELL_BITS = 18
CELLS = 1 << CELL_BITS

_BITS_PER_ENTRY = 10
_HASHES = 5
_MAX_LEVEL = 63

# Mean of the counts that quantise to each level.
TYPICAL_COUNTS = np.concatenate([[0], (3 * 2.0 ** np.arange(_MAX_LEVEL) - 1) / 2])


def cell_index(keys: np.ndarray) -> np.ndarray:
    """Return the cell index of each 64-bit key. The mapping preserves sort order."""
    return (keys >> np.uint64(64 - CELL_BITS)).astype(np.int64)


class LogFrequencyFilter(NamedTuple):
    """Consecutive cells from ``first_cell``; ``bounds`` holds their byte offsets in ``bits``."""

    first_cell: int
    bounds: np.ndarray
    bits: np.ndarray

    @classmethod
    def build(
        cls, cells: range, keys: np.ndarray, counts: np.ndarray
    ) -> LogFrequencyFilter:
        """Build a filter from distinct keys and positive counts. Keys must belong to ``cells``."""
        levels = np.frexp(counts)[1]
        entries = np.bincount(
            cell_index(keys) - cells.start, levels, len(cells)
        ).astype(np.int64)
        offsets = lengths_to_offsets(entries * _BITS_PER_ENTRY // 8 + 2)
        layout = cls(cells.start, offsets, np.empty(0, np.uint8))
        bits = np.zeros(8 * offsets[-1], bool)
        for level in range(1, levels.max(initial=0) + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            for bit_indices in layout._places(keys, level):
                bits[bit_indices] = True
        return layout._replace(bits=np.packbits(bits, bitorder="little"))

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return the estimated level of each key, where 0 means it was never inserted."""
        levels = np.zeros(len(keys), np.uint8)
        candidates = np.arange(len(keys))
        for level in range(1, _MAX_LEVEL + 1):
            all_set = np.ones(len(candidates), np.uint8)
            for bit_indices in self._places(keys[candidates], level):
                all_set &= self.bits[bit_indices >> 3] >> (
                    bit_indices.astype(np.uint8) & 7
                )
            candidates = candidates[all_set.view(bool)]
            if not len(candidates):
                break
            levels[candidates] = level
        return levels

    def _places(self, keys: np.ndarray, level: int) -> Iterator[np.ndarray]:
        """Yield each key's bit indices at ``level``, using double hashing within its cell."""
        cells = cell_index(keys) - self.first_cell
        starts = 8 * self.bounds[cells]
        sizes = (8 * self.bounds[cells + 1] - starts).view(np.uint64)
        hashes, steps = (
            extended(keys, np.uint64(level)).view(np.uint32).reshape(-1, 2).T
        )
        for _ in range(_HASHES):
            yield starts + (hashes * sizes >> np.uint64(32)).view(np.int64)
            hashes = hashes + steps
