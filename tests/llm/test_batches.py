"""Tests for passing flat arrays between Spark and NumPy."""

import numpy as np

from inclina.llm.batches import pack_lists, unpack_lists


def test_unpack_lists_handles_sliced_arrays():
    packed_lists = pack_lists(np.arange(6, dtype=np.uint32), np.array([0, 1, 1, 4, 6]))
    values, offsets = unpack_lists(packed_lists[1:3], np.uint32)
    assert (values.tolist(), offsets.tolist()) == ([1, 2, 3], [0, 0, 3])
