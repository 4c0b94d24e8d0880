"""Connected components by iterative graph contraction.

Each task finds the components within its partition of the edges and picks their roots by random
rank. A node assigned different roots in different partitions adds edges between those roots,
forming the next, smaller graph. Random ranks shrink even a long chain by a constant factor per
iteration (Bögeholz et al., 2020).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, min_by

from inclina.llm.intermediates import materialize
from inclina.llm.words import extended
from inclina.operators.joins import salted_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every endpoint of the ``(left, right)`` edges.

    A component is identified by one of its nodes, not necessarily the smallest. Each task holds
    about a quarter of an input split of edges, and iteration stops once the graph fits in one task.
    """
    mappings = []
    for step_no in count():
        edges = materialize(edges.select("left", "right"), min_tasks=1)
        merge = partial(_merge_locally, step_no)
        roots = edges.mapInArrow(merge, "node long, root long, rank long")
        if edges.rdd.getNumPartitions() <= 1 or edges.isEmpty():
            break
        roots = materialize(roots)
        mappings.append(
            roots.groupBy("node").agg(min_by("root", "rank").alias("component"))
        )
        edges = (
            roots.join(mappings[-1], "node")
            .filter(F.col("root") != F.col("component"))
            .select(F.col("component").alias("left"), F.col("root").alias("right"))
            .distinct()
            .hint("rebalance", "left")
        )
    components = roots.select("node", F.col("root").alias("component"))
    while mappings:
        components = relabel_components(mappings.pop(), components)
    return components


def relabel_components(members: DataFrame, components: DataFrame) -> DataFrame:
    """Remap each ``component`` of ``members`` that appears as a node in ``components``."""
    mapping = components.select(
        F.col("node").alias("component"), F.col("component").alias("_into")
    )
    joined = salted_join(members, mapping, "component", how="left")
    return joined.withColumn("component", coalesce("_into", "component")).select(
        *members.columns
    )


def _merge_locally(
    step_no: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if batch_list := list(batches):
        ids = np.concatenate(
            [col.to_numpy() for col in pa.Table.from_batches(batch_list).columns]
        )
        hashes = extended(ids.view(np.uint64), np.uint64(step_no)).view(np.int64)
        ranks, first_idx, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = ids[first_idx]
        roots = _min_reachable_nodes(len(ranks), *inverse.reshape(2, -1))
        yield pa.record_batch(
            {"node": nodes, "root": nodes[roots], "rank": ranks[roots]}
        )


def _min_reachable_nodes(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    parents = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        roots_differ = parents[left] != parents[right]
        left = parents[left[roots_differ]]
        right = parents[right[roots_differ]]
    return parents
