"""Score texts with an n-gram model whose counts are stored in a log-frequency Bloom filter.

The filter takes about 1.5 bytes per distinct n-gram and is broadcast, so scoring needs one scan.
It is never pruned and grows with the corpus. Above a size threshold it remains a sharded table,
and the distinct n-grams of each batch are shuffled to the shards. Both paths give the same scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, monotonically_increasing_id

from inclina.llm.batches import (
    KeepColumns,
    lengths_to_offsets,
    map_texts,
    pack_lists,
    result_schema,
    run_starts,
    slice_batches,
    unpack_lists,
    select_with_clean_text,
)
from inclina.llm.bloom import CELLS, TYPICAL_COUNTS
from inclina.llm.ngram_counts import (
    ShardCounts,
    Ngrams,
    split_by_shard,
    count_ngrams,
    repartition_by_shard,
    iter_shards,
    is_unigram,
)
from inclina.llm.tables import DOC_ID
from inclina.session import checkpoint, get_num_shuffle_partitions

_SCORES_SCHEMA = "n_tokens long, n_known long, base_score double, score double"
_PACKED_COLUMNS = ("cell_sizes", "bits", "token_keys", "token_counts")

CountLookup = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Smoothing:
    """Converts counts to probabilities, given the training token count and vocabulary size.

    The unigram probability is ``(count + 0.5) / (tokens + 0.5 * (vocabulary + 1))``. Each higher
    order uses the next lower order's estimate as a prior with a weight of ``prior_weight``
    observations (MacKay and Peto, 1995).
    """

    order: int
    prior_weight: float
    tokens: int
    vocabulary: int

    def score(self, texts: pa.Array, lookup_counts: CountLookup) -> list[np.ndarray]:
        """Compute the four score columns. ``lookup_counts`` receives sorted, distinct n-grams."""
        ngrams = Ngrams.of(texts, self.order)
        keys, inverse = np.unique(ngrams.flat(), return_inverse=True)
        levels, token_counts = lookup_counts(keys)
        exact_counts = np.zeros(len(keys), np.int64)
        exact_counts[is_unigram(keys)] = token_counts
        exact_counts = exact_counts[inverse[: len(ngrams.depths)]]

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(
                np.where(ngrams.depths > 0, values, 0), ngrams.bounds[:-1]
            )

        return [
            np.diff(ngrams.bounds) - 1,
            sum_per_text(exact_counts > 0),
            sum_per_text(np.log10(self._without_context(exact_counts))),
            sum_per_text(np.log10(self._in_context(levels[inverse], ngrams.depths))),
        ]

    def _without_context(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 0.5) / (self.tokens + 0.5 * (self.vocabulary + 1))

    def _in_context(self, flat_levels: np.ndarray, depths: np.ndarray) -> np.ndarray:
        levels, flat_levels = np.split(flat_levels, [len(depths)])
        probs = self._without_context(TYPICAL_COUNTS[levels])
        for context_length in range(1, self.order):
            idx = np.flatnonzero(depths >= context_length)
            ngram_levels, flat_levels = np.split(flat_levels, [len(idx)])
            context_levels = levels[idx - 1]
            # An n-gram cannot outnumber its sub-n-grams, so capping removes many false positives.
            levels[idx] = np.minimum(
                ngram_levels, np.minimum(context_levels, levels[idx])
            )
            probs[idx] = (
                TYPICAL_COUNTS[levels[idx]] + self.prior_weight * probs[idx]
            ) / (TYPICAL_COUNTS[context_levels] + self.prior_weight)
        return np.minimum(probs, 1)


@dataclass(frozen=True)
class BloomLanguageModel:
    """A fitted model with its ``shards``, shard count and total size in bytes."""

    smoothing: Smoothing
    shards: DataFrame
    shard_count: int
    size: int

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = 2, prior_weight: float = 1000
    ) -> BloomLanguageModel:
        """Count the n-grams of 1 to ``order`` tokens in every ``text``, including duplicate rows.

        Texts are split on ASCII whitespace, with A to Z lowercased and an end-of-text token added.
        Tokens are identified by 64-bit hashes. Null is treated as empty text. If ``docs`` is empty,
        every token maps to the unknown token and has probability 1.
        """
        num_tasks = max(
            get_num_shuffle_partitions(docs.sparkSession), docs.rdd.getNumPartitions()
        )
        shard_count = min(num_tasks, CELLS)
        shards = checkpoint(count_ngrams(docs, order, shard_count))
        size = F.sum(sum(length(name).cast("long") for name in _PACKED_COLUMNS))
        num_tokens, vocab_size, size = shards.agg(
            F.sum("tokens"), F.sum("vocabulary"), size
        ).first()
        return cls(
            Smoothing(order, prior_weight, num_tokens, vocab_size),
            shards,
            shard_count,
            size,
        )

    def score(
        self,
        docs: DataFrame,
        keep: KeepColumns = (DOC_ID,),
        max_broadcast_bytes: int = 128 << 20,
    ) -> DataFrame:
        """Return ``keep``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every row.

        ``score`` is the model's log10 probability of the whole text. ``base_score`` is its unigram
        baseline, computed from exact token counts. ``n_known`` counts the tokens seen in training.
        A null or empty text has only the end-of-text token. The ``keep`` columns pass through
        unchanged, including nulls and duplicates. Other columns are ignored.
        """
        if self.size > max_broadcast_bytes:
            return self._score_at_shards(docs, keep)
        smoothing = self.smoothing
        counts_bc = docs.sparkSession.sparkContext.broadcast(self._whole())

        def score_texts(texts: pa.Array) -> list[np.ndarray]:
            return smoothing.score(texts, ShardCounts.unpack(counts_bc.value).look_up)

        return map_texts(docs, score_texts, _SCORES_SCHEMA, keep)

    def _whole(self) -> dict:
        rows = sorted(self.shards.toLocalIterator(True), key=lambda row: row.shard)
        return {"first_cell": 0} | {
            name: b"".join(row[name] for row in rows) for name in _PACKED_COLUMNS
        }

    def _score_at_shards(self, docs: DataFrame, keep: KeepColumns) -> DataFrame:
        """Score texts by shuffling n-gram lookups to the shards instead of broadcasting.

        Rows are checkpointed as compressed batches, keyed by ``parcel``. N-grams are deduplicated
        within each batch, which spreads lookups about evenly across shards. Requests are streamed
        through each shard's task, so the filter is never replicated.
        """
        smoothing = self.smoothing
        shard_count = self.shard_count
        schema = result_schema(docs, keep, _SCORES_SCHEMA)

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch_id, payload in (
                row for batch in batches for row in zip(*batch.columns)
            ):
                keys = np.sort(
                    Ngrams.of(
                        _deserialize_batch(payload).columns[-1], smoothing.order
                    ).flat()
                )
                keys = keys[run_starts(keys)]
                shard_ids, bounds = split_by_shard(keys, shard_count)
                columns = [
                    pa.repeat(batch_id, len(shard_ids)),
                    shard_ids,
                    pack_lists(keys, bounds),
                ]
                yield pa.record_batch(columns, ["parcel", "shard", "keys"])

        def score_batch(serialized_batch: pa.Table, responses: pa.Table) -> pa.Table:
            *keep_columns, texts = _deserialize_batch(
                serialized_batch["rows"][0]
            ).columns
            responses = responses.sort_by("shard")
            levels, _ = unpack_lists(responses["levels"].combine_chunks(), np.uint8)
            counts, _ = unpack_lists(responses["counts"].combine_chunks(), np.int64)
            scores = smoothing.score(texts, lambda _: (levels, counts))
            return pa.table([*keep_columns, *scores], schema.names)

        serialized = select_with_clean_text(docs, keep).mapInArrow(
            _serialize_batches, "rows binary"
        )
        batch_id_col = monotonically_increasing_id().alias("parcel")
        keyed_batches = checkpoint(serialized.select(batch_id_col, "rows"))
        requests = keyed_batches.mapInArrow(
            build_requests, "parcel long, shard long, keys binary"
        )
        shards_and_requests = self.shards.unionByName(
            requests, allowMissingColumns=True
        )
        responses = repartition_by_shard(
            shards_and_requests, shard_count, "parcel"
        ).mapInArrow(
            _lookup_shard_counts,
            "parcel long, shard long, levels binary, counts binary",
        )
        cogrouped = keyed_batches.groupBy("parcel").cogroup(responses.groupBy("parcel"))
        return cogrouped.applyInArrow(score_batch, schema)


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({"rows": [sink.getvalue().to_pybytes()]})


def _deserialize_batch(payload: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(payload.as_py()).read_next_batch()


def _lookup_shard_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look up the requested n-gram counts in each shard.

    A shard's data row has a null ``parcel``, so it sorts before that shard's requests.
    """
    for _, shard_batches in iter_shards(batches):
        first_batch = next(shard_batches)
        shard = ShardCounts.unpack(first_batch[:1].to_pylist()[0])
        for requests in slice_batches(chain([first_batch[1:]], shard_batches)):
            keys, bounds = unpack_lists(requests["keys"], np.uint64)
            levels, counts = shard.look_up(keys)
            yield (
                requests.select(["parcel", "shard"])
                .append_column("levels", pack_lists(levels, bounds))
                .append_column(
                    "counts",
                    pack_lists(counts, lengths_to_offsets(is_unigram(keys))[bounds]),
                )
            )
