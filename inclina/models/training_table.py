"""Distributed boosting on all labelled users, with one Spark aggregation per histogram request."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from inclina.functions.arrow import from_matrix, pack_rows, to_matrix, unpack_rows
from inclina.models.binning import Binning
from inclina.models.forest import Tree
from inclina.models.growth import ExactSumsMixin
from inclina.models.training_block import TrainingBlock
from inclina.models.trees import BoostedTrees
from inclina.operators.roc import roc_auc
from inclina.sources import files

# Checkpoint interval, in trees. Each pass reapplies the trees added since the last checkpoint.
_MAX_RECENT_TREES = 32


class TrainingTable(ExactSumsMixin):
    """Spark-backed :class:`~inclina.models.growth.TrainingData`, with one byte per row and feature.

    Each task streams its partition through one accumulator, so a pass shuffles one histogram per
    partition and leaf. Rows are checkpointed to the shared directory and cached, so losing an
    executor only requires rereading its partitions, never recomputing earlier rounds. Each
    checkpoint deletes the previous one.
    """

    def __init__(self, users: DataFrame, start: BoostedTrees, binning: Binning):
        self._recipe = start.recipe
        self._categorical = start.inputs.categorical
        self._round_no = 0
        self._splits = []
        self._recent = []
        self._held = ExitStack()

        @arrow_udf("struct<bins binary, margin double>")
        def bin_and_score(source_values: pa.Array) -> pa.Array:
            rows = to_matrix(source_values)
            columns = {
                "bins": pack_rows(binning.encode(rows).T),
                "margin": start.margins(rows),
            }
            return pa.record_batch(columns).to_struct_array()

        passthrough_cols = users.drop("parents").columns
        self._store(
            users.withColumn("own", bin_and_score("parents")).select(
                *passthrough_cols, "own.*"
            )
        )

    def close(self) -> None:
        """Unpersist the cached rows and delete the checkpoint."""
        self._held.close()

    def start_tree(self, round_no: int) -> None:
        self._round_no, self._splits = round_no, []

    def split(self, leaf: int, feature_idx: int, split_value: int) -> int:
        self._splits.append((leaf, feature_idx, split_value))
        return len(self._splits)

    def sums(self, leaves: Sequence[int]) -> Sequence[np.ndarray]:
        if not leaves:
            return []
        read_block = self._block_reader()
        round_no = self._round_no
        splits = self._splits
        shape = (len(leaves), 2, self._recipe.bins, len(self._categorical))

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for block in map(read_block, batches):
                block.start_tree(round_no)
                for split in splits:
                    block.split(*split)
                total += block.sums(leaves)
            hist_rows = total.reshape(-1, shape[-1])
            yield pa.record_batch(
                {"line": np.arange(len(hist_rows)), "sums": from_matrix(hist_rows)}
            )

        partial_sums_df = self._rows.filter("learns").mapInArrow(
            aggregate_partition, "line long, sums array<double>"
        )
        total = vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")
        hist_rows = partial_sums_df.groupBy("line").agg(total).toArrow().sort_by("line")
        return to_matrix(hist_rows["sums"]).reshape(shape).copy()

    def add_tree(self, tree: Tree) -> None:
        self._recent.append(tree)
        if len(self._recent) >= _MAX_RECENT_TREES:
            self._store(self._with_current_margins(self._rows))
            self._recent = []

    def stopping_area(self) -> float | None:
        validation_df = self._with_current_margins(self._rows.filter("NOT learns"))
        return roc_auc(validation_df, score="margin").first().auc

    def _block_reader(self) -> Callable[[pa.RecordBatch], TrainingBlock]:
        recipe = self._recipe
        categorical = self._categorical
        recent_trees = self._recent

        def read_block(batch: pa.RecordBatch) -> TrainingBlock:
            bins = unpack_rows(batch["bins"], np.uint8).T
            block = TrainingBlock(
                batch, bins, batch["margin"].to_numpy(), recipe, categorical
            )
            block.add_tree(*recent_trees)
            return block

        return read_block

    def _with_current_margins(self, df: DataFrame) -> DataFrame:
        read_block = self._block_reader()

        def update_margins(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.drop_columns("margin").append_column(
                    "margin", read_block(batch).margins
                )

        return df.mapInArrow(update_margins, df.schema)

    def _store(self, df: DataFrame) -> None:
        with ExitStack() as stack:
            path = f"{stack.enter_context(files.scratch(df.sparkSession))}/rows"
            df.write.parquet(path)
            self._rows = df.sparkSession.read.schema(df.schema).parquet(path).persist()
            stack.callback(self._rows.unpersist)
            self._held.close()
            self._held = stack.pop_all()
