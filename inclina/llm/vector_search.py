"""Exact top-k inner product search over M-trees stored as a table of pages.

Vectors are hash-partitioned by id into shards of bounded size, so duplicate vectors cannot cause
skew, and one tree is built per shard. Queries are partitioned into blocks of bounded size. Each
task searches one tree for one block, and a window function merges the per-tree top-k results.
Nothing is broadcast or collected.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from inclina.llm.batches import run_starts
from inclina.llm.mtree import MTree, Page

VEC_ID = "vec_id"
VECTOR = "vector"

_PAGE_SCHEMA = (
    "shard long, page_no long, longest double, leaf boolean, "
    "targets binary, vectors binary, radii binary, parent_distances binary"
)


def quantize_embeddings(
    embeddings: DataFrame, scale: int = 1024, column: str = "embedding"
) -> DataFrame:
    """Return ``(vec_id, vector)`` with each component x quantized to ``floor(scale * x)``.

    Vectors that are null or contain a null, NaN or infinite component are dropped.
    """
    is_finite = forall(column, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    vector = transform(column, lambda x: floor(x.cast("double") * scale))
    return embeddings.filter(is_finite).select(VEC_ID, vector.alias(VECTOR))


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    page_size: int = 128,
    numbers_per_task: int = 2_000_000,
) -> DataFrame:
    """Return up to ``k`` top matches per query as ``(query_id, rank, vec_id, score)``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. A query never
    matches the row with its own id. Ties go to the smaller id. Shorter vectors are zero-padded, and
    scores are clamped to the 64-bit range. Rows with a null id, vector or component are dropped,
    and rows are deduplicated by id, keeping the lexicographically smallest vector. If either input
    is empty, the result is empty.
    """
    if k < 1 or page_size < 3:
        raise ValueError("k must be at least 1 and page_size at least 3")
    vectors = _drop_incomplete_vectors(vectors)
    queries = _drop_incomplete_vectors(queries)
    num_blocks = _estimate_num_partitions(queries, numbers_per_task)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        _estimate_num_partitions(vectors, numbers_per_task), parallelism // num_blocks
    )

    def build_index(shard: pa.Table) -> pa.Table:
        return _to_pages(
            shard["shard"][0].as_py(), MTree.load(*_to_padded_matrix(shard), page_size)
        )

    def search(pages: pa.Table, block: pa.Table) -> pa.Table:
        matches = [np.empty(0, np.int64)] * 3
        if len(pages) and len(block):
            matches = list(_from_pages(pages).search(*_to_padded_matrix(block), k)[:3])
        return pa.table(matches, ["query_id", VEC_ID, "score"])

    sharded_df = vectors.withColumn("shard", _hash_partition_id(num_shards))
    index_df = sharded_df.groupBy("shard").applyInArrow(build_index, _PAGE_SCHEMA)
    grouped_pages = index_df.withColumn(
        "block", _explode_partition_ids(num_blocks)
    ).groupBy("shard", "block")
    query_blocks_df = queries.withColumn(
        "shard", _explode_partition_ids(num_shards)
    ).withColumn("block", _hash_partition_id(num_blocks))
    matches_df = grouped_pages.cogroup(
        query_blocks_df.groupBy("shard", "block")
    ).applyInArrow(search, f"query_id long, {VEC_ID} long, score long")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), VEC_ID)
    )
    return matches_df.select("query_id", rank.alias("rank"), VEC_ID, "score").filter(
        col("rank") <= k
    )


def _drop_incomplete_vectors(vectors: DataFrame) -> DataFrame:
    valid_df = vectors.filter(
        isnotnull(VEC_ID) & forall(VECTOR, lambda x: x.isNotNull())
    )
    return valid_df.select(col(VEC_ID).cast("long"), col(VECTOR).cast("array<long>"))


def _estimate_num_partitions(vectors: DataFrame, values_per_partition: int) -> int:
    num_rows, max_dim = vectors.agg(count("*"), F.max(size(VECTOR))).first()
    return max(1, math.ceil(num_rows * (1 + (max_dim or 0)) / values_per_partition))


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64(VEC_ID), num_partitions)


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(num_partitions - 1)))


def _to_padded_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order and their vectors as a zero-padded matrix."""
    ids = table[VEC_ID].to_numpy()
    lengths = pc.list_value_length(table[VECTOR]).to_numpy()
    matrix = np.zeros((len(ids), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = pc.list_flatten(
        table[VECTOR]
    ).to_numpy()
    order = np.lexsort((*matrix.T[::-1], ids))
    order = order[run_starts(ids[order])]
    return ids[order], matrix[order]


def _to_pages(shard: int, tree: MTree) -> pa.Table:
    rows = [
        {"shard": shard, "page_no": page_no, "longest": tree.longest, "leaf": page.leaf}
        | {name: getattr(page, name).tobytes() for name in Page._fields[1:]}
        for page_no, page in enumerate(tree.pages)
    ]
    return pa.Table.from_pylist(rows)


def _from_pages(table: pa.Table) -> MTree:
    pages = []
    for row in table.sort_by("page_no").to_pylist():
        targets, vectors = (
            np.frombuffer(row[name], np.int64) for name in ("targets", "vectors")
        )
        vectors = vectors.reshape(len(targets), len(vectors) // len(targets))
        distances = (np.frombuffer(row[name]) for name in ("radii", "parent_distances"))
        pages.append(Page(row["leaf"], targets, vectors, *distances))
    return MTree(pages, table["longest"][0].as_py())
