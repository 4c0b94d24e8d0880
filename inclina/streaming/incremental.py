"""Incrementally updated per-user tables that stay exact with late or out-of-order event batches.

Each batch is reduced to mergeable aggregates, which are appended to the state tables. Rows for the
affected users are then recomputed from that state and upserted. Historical events are never
reprocessed. Only the affected users' buckets are scanned, and no other users' rows are updated.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from inclina.operators import log_features
from inclina.schema import USER_ID_COL
from inclina.session import broadcast_if_small, checkpoint
from inclina.sources.bucketed import BucketedTable
from inclina.sources.store import MergeFn, Output, keep_latest_by

# Broadcast up to this many user IDs to filter state during the scan and avoid a shuffle.
_MAX_BROADCAST_USERS = 5_000_000


class MergeableAggregate(NamedTuple):
    """An event aggregation whose partial results can be merged across batches."""

    name: str
    of_events: Callable[[DataFrame], DataFrame]
    merge: MergeFn


LABEL_COUNTS = MergeableAggregate(
    "label_counts", log_features.label_counts, log_features.merge_label_counts
)
ACTIVE_MINUTES = MergeableAggregate(
    "active_minutes", log_features.active_minutes, log_features.merge_active_minutes
)


class UserTable:
    """A table with one row per user, backed by aggregate state tables."""

    def __init__(
        self,
        output: Output,
        name: str,
        aggregates: Sequence[MergeableAggregate],
        merge_fn: MergeFn | None = None,
    ):
        self.rows = BucketedTable(
            output.spark, output.path(name), merge_fn or keep_latest_by(USER_ID_COL)
        )
        self._stores = {
            aggregate: BucketedTable(
                output.spark,
                output.path(f"{name}_state/{aggregate.name}"),
                aggregate.merge,
            )
            for aggregate in aggregates
        }

    def apply(
        self,
        batch: str,
        events_df: DataFrame,
        derive_fn: Callable[..., DataFrame],
        *static_dfs: DataFrame,
    ) -> None:
        """Apply a batch exactly once.

        ``derive_fn`` receives the affected users' aggregates, followed by their rows from each
        per-user table in ``static_dfs``, and returns their updated rows.

        Each table tracks its committed batches, so retries are idempotent: a partially applied
        batch performs only the missing writes, and a completed batch is a no-op.
        """
        if self.rows.has_batch(batch):
            return
        for aggregate, state_table in self._stores.items():
            state_table.add(batch, aggregate.of_events(events_df))
        users_df = broadcast_if_small(
            checkpoint(events_df.select(USER_ID_COL).distinct()), _MAX_BROADCAST_USERS
        )
        state_dfs = [
            state_table.read(among=users_df) for state_table in self._stores.values()
        ]
        self.rows.add(
            batch,
            derive_fn(
                *state_dfs,
                *(df.join(users_df, USER_ID_COL, "semi") for df in static_dfs),
            ),
        )
