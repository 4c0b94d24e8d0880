"""Helpers for materializing intermediate results that are used more than once."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from inclina.session import broadcast_if_small, checkpoint
from inclina.sources import files

_MAX_BROADCAST_IDS = 1_000_000


def materialize(df: DataFrame, min_tasks: int | None = None) -> DataFrame:
    """Checkpoint ``df`` in the shared directory and coalesce it according to its size on disk.

    A checkpoint has one file per writing task, however little data that task produced. Small files
    are combined as in a Parquet scan, but into no fewer than ``min_tasks`` partitions, by default
    one per core.
    """
    spark = df.sparkSession
    checkpointed = checkpoint(df)
    size_bytes = files.size(
        spark, checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    bytes_per_partition = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes() / 4
    )
    min_partitions = min_tasks or spark.sparkContext.defaultParallelism
    return checkpointed.coalesce(
        max(math.ceil(size_bytes / bytes_per_partition), min_partitions)
    )


def id_list(ids: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame of document keys for a join to the document texts.

    Up to a million rows are broadcast to avoid shuffling the texts. Larger inputs are shuffled.
    """
    return broadcast_if_small(materialize(ids), _MAX_BROADCAST_IDS)
