"""Count all n-grams in a corpus and store the counts in a sharded log-frequency Bloom filter.

Tasks pre-aggregate their n-grams and shuffle them as sorted, packed runs, one per shard. Each
n-gram takes one entry per run regardless of its frequency, so hot keys do not skew the shards.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from inclina.llm.batches import (
    lengths_to_offsets,
    pack_lists,
    concat_ranges,
    run_starts,
    slice_batches,
    unpack_lists,
    select_with_clean_text,
)
from inclina.llm.bloom import CELLS, LogFrequencyFilter, cell_index
from inclina.llm.words import extended, hash_words

SHARD_SCHEMA = (
    "shard long, tokens long, vocabulary long, first_cell long, "
    "cell_sizes binary, bits binary, token_keys binary, token_counts binary"
)

# Unigram keys are odd. Keys for higher-order n-grams and the start marker are even.
_LOW_BIT = np.uint64(1)
_START, _END = np.uint64(2), np.uint64(3)
_SLICES_PER_RUN = 6
_MIN_KEYS_PER_MERGE = 2_000_000


class Ngrams(NamedTuple):
    """N-gram keys for texts, each tokenized as a start marker, its words and an end token.

    ``keys[n - 1]`` holds the n-gram ending at each position. It is valid only where ``depths``, the
    zero-based position within the text, is at least n - 1.
    """

    keys: list[np.ndarray]
    depths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> Ngrams:
        """Extract all n-grams of 1 to ``order`` tokens."""
        words = hash_words(texts)
        lengths = np.diff(words.bounds)
        offsets = lengths_to_offsets(lengths + 2)
        tokens = np.full(offsets[-1], _END)
        tokens[offsets[:-1]] = _START
        tokens[concat_ranges(offsets[:-1] + 1, lengths)] = words.hashes | _LOW_BIT
        keys = [tokens]
        for _ in range(1, order):
            keys.append(extended(np.roll(keys[-1], 1), tokens) & ~_LOW_BIT)
        return cls(keys, concat_ranges(0, lengths + 2), offsets)

    def flat(self) -> np.ndarray:
        """Return all valid keys in one array, shortest n-grams first."""
        return np.concatenate(
            [keys[self.depths >= n] for n, keys in enumerate(self.keys)]
        )


class ShardCounts(NamedTuple):
    """Quantized n-gram counts and exact unigram counts for one or more adjacent shards."""

    quantised: LogFrequencyFilter
    token_keys: np.ndarray
    token_counts: np.ndarray

    @classmethod
    def unpack(cls, row: dict) -> ShardCounts:
        """Deserialize a :data:`SHARD_SCHEMA` row, or several with concatenated binary columns."""
        offsets = lengths_to_offsets(np.frombuffer(row["cell_sizes"], np.int32))
        return cls(
            LogFrequencyFilter(
                row["first_cell"], offsets, np.frombuffer(row["bits"], np.uint8)
            ),
            np.frombuffer(row["token_keys"], np.uint64),
            np.frombuffer(row["token_counts"], np.int64),
        )

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the quantized count level of every key and the exact count of each unigram."""
        unigram_keys = keys[is_unigram(keys)]
        indices = np.searchsorted(self.token_keys, unigram_keys)
        found = np.searchsorted(self.token_keys, unigram_keys, "right") > indices
        counts = np.zeros(len(unigram_keys), np.int64)
        counts[found] = self.token_counts[indices[found]]
        return self.quantised.levels(keys), counts


def is_unigram(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the keys that represent a single word or the end token."""
    return (keys & _LOW_BIT).astype(bool)


def split_by_shard(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard ids and their offsets into ``keys``, which must be sorted ascending."""
    shard_ids = cell_index(keys) * shards // CELLS
    starts = run_starts(shard_ids)
    return shard_ids[starts], np.append(starts, len(keys))


def repartition_by_shard(df: DataFrame, shards: int, *order: str) -> DataFrame:
    """Put each ``shard`` in its own partition, sorted by the ``order`` columns."""
    partitioned_df = df.repartitionById(shards, df["shard"].cast("int"))
    return partitioned_df.sortWithinPartitions("shard", *order)


def iter_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Yield each shard id and its batches from a partition of :func:`repartition_by_shard`."""

    def iter_shard_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            shard_ids = batch["shard"].to_numpy()
            for start, stop in pairwise([*run_starts(shard_ids), len(batch)]):
                yield int(shard_ids[start]), batch[start:stop]

    for shard, group in groupby(iter_shard_slices(), itemgetter(0)):
        yield shard, map(itemgetter(1), group)


def count_ngrams(docs: DataFrame, order: int, shards: int) -> DataFrame:
    """Count n-grams and return one :data:`SHARD_SCHEMA` row per shard, including empty shards."""
    runs_df = select_with_clean_text(docs, ()).mapInArrow(
        partial(_count_runs, order, shards), "shard long, keys binary, counts binary"
    )
    empty_runs_df = docs.sparkSession.range(0, shards, 1, 1).selectExpr(
        "id", "X''", "X''"
    )
    partitioned_df = repartition_by_shard(runs_df.union(empty_runs_df), shards)
    return partitioned_df.mapInArrow(partial(_build_shards, shards), SHARD_SCHEMA)


def _count_runs(
    order: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    key_arrays = (
        Ngrams.of(batch.columns[-1], order).flat() for batch in slice_batches(batches)
    )
    while buffer := list(islice(key_arrays, _SLICES_PER_RUN)):
        keys = np.concatenate(buffer)
        buffer.clear()
        keys.sort()
        starts = run_starts(keys)
        keys, counts = keys[starts], np.diff(starts, append=len(keys)).astype(np.uint32)
        shard_ids, offsets = split_by_shard(keys, shards)
        yield pa.record_batch(
            {
                "shard": shard_ids,
                "keys": pack_lists(keys, offsets),
                "counts": pack_lists(counts, offsets),
            }
        )


def _build_shards(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard, runs in iter_shards(batches):
        keys, counts = _merge_runs(runs)
        cells = range(-(-shard * CELLS // shards), -(-(shard + 1) * CELLS // shards))
        bloom_filter = LogFrequencyFilter.build(cells, keys, counts)
        unigram_mask = is_unigram(keys)
        row = {
            "shard": shard,
            "tokens": int(counts[unigram_mask].sum()),
            "vocabulary": int(unigram_mask.sum()),
            "first_cell": cells.start,
            "cell_sizes": np.diff(bloom_filter.bounds).astype(np.int32).tobytes(),
            "bits": bloom_filter.bits.tobytes(),
            "token_keys": keys[unigram_mask].tobytes(),
            "token_counts": counts[unigram_mask].tobytes(),
        }
        yield pa.RecordBatch.from_pylist([row])


def _merge_runs(runs: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Merge runs whenever pending keys outnumber merged keys, so memory scales with cardinality."""
    buffer, num_pending = [], 0
    for batch in runs:
        buffer.append(
            (
                unpack_lists(batch["keys"], np.uint64)[0],
                unpack_lists(batch["counts"], np.uint32)[0],
            )
        )
        num_pending += len(buffer[-1][0])
        if num_pending > max(len(buffer[0][0]), _MIN_KEYS_PER_MERGE):
            buffer, num_pending = [_merge(buffer)], 0
    return _merge(buffer)


def _merge(
    runs: Sequence[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*runs))
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(counts[order], starts, dtype=np.int64)
