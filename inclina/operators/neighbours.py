"""Exact and approximate k-nearest-neighbour search by Euclidean distance.

Identical profiles are deduplicated so that each is queried once. Profiles are assigned to cells
around k-means centroids, forming an inverted file (IVF) index. Exact search probes the query's own
cell first, then every other cell that the triangle inequality cannot prune. Approximate search
probes only the nearest cells, with the number of probes calibrated on a sample of profiles.

There are about 2 * sqrt(n) cells for n profiles, so the index gets finer as the class grows.
Adjacent cells are grouped into shards (the ``district`` column) of about one task's worth of
candidates. Each query is sent once to every shard it needs, with a bitmask of the cells to probe.
Shards with many candidates or queries are split into tiles, and each tile emits only the top
matches per query rather than all pairs.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from inclina.functions.arrow import pack_rows, to_matrix, unpack_rows
from inclina.functions.literals import constant_array
from inclina.operators.joins import salted_join
from inclina.operators.ordering import get_top_n_rows
from inclina.schema import USER_ID_COL
from inclina.session import checkpoint, get_num_shuffle_partitions, spread

log = logging.getLogger(__name__)

POINT_COL = "point"
NEIGHBOUR_ID_COL = "neighbour_usrid"

_PROBE_SCHEMA = pa.schema(
    {
        "profile": pa.int64(),
        "query": pa.list_(pa.float64()),
        "reach": pa.float64(),
        "district": pa.int64(),
        "first_cell": pa.int64(),
        "cells": pa.binary(),
        "pairs": pa.int64(),
    }
)
_MIN_CELLS = 16
_RECALL_SAMPLE_SIZE = 512
_BLOCK_ROWS = 128
_BLOCK_PAIRS = 2**15
_PREFILTER_PAIRS = 2**17
# Relative tolerance for rounding error when pruning by distance.
_DISTANCE_TOLERANCE = 1e-12
# Squared values between this limit and its reciprocal are considered safe in float32.
_FLOAT32_SAFE_MAX = 1e30

# Maps query points and their search radii to a boolean mask of the cells to probe for each.
_CellSelector = Callable[[np.ndarray, np.ndarray], np.ndarray]


def find_nearest_neighbours(
    points: DataFrame,
    k: int = 5,
    exact: bool = True,
    recall: float = 0.9,
    tile_rows: int = 65536,
) -> DataFrame:
    """Find each user's ``k`` nearest other users in ``(usrid, point)``; ties go to the smaller id.

    Returns ``(usrid, neighbour_no, neighbour_usrid, distance)``. If ``exact`` is false, the search
    is approximate and targets the given ``recall``. Reported distances are exact in both modes.
    """
    users = checkpoint(
        points.select(
            USER_ID_COL, transform(POINT_COL, lambda x: x + 0.0).alias(POINT_COL)
        )
    )
    # A user's neighbours are its profile's top k + 1 matches, excluding itself. Ties go to the
    # smaller id, so only the first k + 1 users with identical profiles need to be indexed.
    num_matches = k + 1
    index = _CellIndex.build(
        get_top_n_rows(users, num_matches, [USER_ID_COL], within=[POINT_COL]),
        num_matches,
        tile_rows,
    )
    profiles = index.residents.where("row_no = 1").select(
        col(USER_ID_COL).alias("profile"), POINT_COL
    )
    if exact:
        matches = _find_exact_neighbours(index, profiles)
    else:
        matches = index.search(
            profiles, index.nearest(_estimate_num_probes(index, profiles, recall))
        )

    ranked = sort_array(collect_list(struct("distance", NEIGHBOUR_ID_COL))).alias(
        "matches"
    )
    profile_matches = matches.groupBy("profile").agg(ranked).join(profiles, "profile")
    neighbours = F.slice(
        F.filter("matches", lambda match: match[NEIGHBOUR_ID_COL] != col(USER_ID_COL)),
        1,
        k,
    )
    return (
        salted_join(users, profile_matches, POINT_COL)
        .select(USER_ID_COL, posexplode(neighbours).alias("place", "match"))
        .select(
            USER_ID_COL,
            (col("place") + 1).alias("neighbour_no"),
            f"match.{NEIGHBOUR_ID_COL}",
            "match.distance",
        )
    )


def _find_exact_neighbours(index: _CellIndex, profiles: DataFrame) -> DataFrame:
    select_nearest = index.nearest(1)
    select_in_radius = index.within_reach()
    matches = checkpoint(index.search(profiles, select_nearest))
    queries = profiles.join(
        matches.groupBy("profile").agg(F.max("distance").alias("reach")), "profile"
    )
    extra_matches = index.search(
        queries,
        lambda *args: select_in_radius(*args) & ~select_nearest(*args),
        col("reach"),
    )
    return matches.union(extra_matches)


def _estimate_num_probes(index: _CellIndex, profiles: DataFrame, recall: float) -> int:
    """Estimate how many cells to probe for ``recall``, using an exhaustive search on a sample."""
    sample = checkpoint(
        profiles.orderBy(xxhash64("profile")).limit(_RECALL_SAMPLE_SIZE)
    )
    ground_truth = index.search(sample, index.nearest(len(index.centres)))
    ground_truth = ground_truth.where(col(NEIGHBOUR_ID_COL) != col("profile"))
    matches = ground_truth.join(sample, "profile").select(POINT_COL, "cell").toArrow()
    if not len(matches):
        return 1
    order = _argsort_by_distance(to_matrix(matches[POINT_COL]), index.centres)
    cell_ranks = (order == matches["cell"].to_numpy()[:, None]).argmax(axis=1)
    return 1 + int(np.quantile(cell_ranks, recall, method="higher"))


class _CellIndex(NamedTuple):
    """An IVF index that assigns each candidate neighbour to the ``cell`` of its nearest centroid.

    ``residents`` holds the indexed candidates. ``centres``, ``sizes`` and ``districts`` hold each
    cell's centroid, candidate count and shard id. ``wanted`` is the number of matches per query.
    """

    residents: DataFrame
    centres: np.ndarray
    sizes: np.ndarray
    districts: np.ndarray
    wanted: int
    tile_rows: int

    @classmethod
    def build(
        cls, candidates: DataFrame, num_matches: int, tile_rows: int
    ) -> _CellIndex:
        candidates = checkpoint(spread(candidates))
        centroids = _fit_centroids(candidates.where("row_no = 1").select(POINT_COL))
        centroids = centroids[_order_by_locality(centroids)]

        @arrow_udf("bigint")
        def assign_cell(points: pa.Array) -> pa.Array:
            blocks = np.split(
                to_matrix(points), range(_BLOCK_ROWS, len(points), _BLOCK_ROWS)
            )
            nearest = [
                _squared_distance_bounds(block, centroids)[1].argmin(axis=1)
                for block in blocks
            ]
            return pa.array(np.concatenate(nearest))

        indexed = checkpoint(candidates.withColumn("cell", assign_cell(POINT_COL)))
        sizes = _counts_to_array(
            indexed.groupBy("cell").count().collect(), len(centroids)
        )
        shard_ids = (np.cumsum(sizes) - sizes) // tile_rows
        indexed = indexed.withColumn("district", _lookup_by_index(shard_ids, "cell"))
        return cls(indexed, centroids, sizes, shard_ids, num_matches, tile_rows)

    def nearest(self, num_probes: int) -> _CellSelector:
        """Return a selector for the ``num_probes`` nearest cells, or more if they hold too few rows."""
        centroids = self.centres
        sizes = self.sizes
        num_matches = self.wanted

        def select_cells(points: np.ndarray, _: np.ndarray) -> np.ndarray:
            order = _argsort_by_distance(points, centroids)
            preceding_counts = sizes[order].cumsum(axis=1) - sizes[order]
            probe_mask = (np.arange(len(centroids)) < num_probes) | (
                preceding_counts < num_matches
            )
            return np.take_along_axis(probe_mask, order.argsort(axis=1), axis=1)

        return select_cells

    def within_reach(self) -> _CellSelector:
        """Return a selector for the cells that may hold a candidate within a point's search radius.

        Each cell lies beyond the hyperplane that bisects its centroid and the point's nearest
        centroid, so the distance to that hyperplane is a lower bound.
        """
        centroids = self.centres

        def select_cells(points: np.ndarray, radii: np.ndarray) -> np.ndarray:
            lower, upper = _squared_distance_bounds(points, centroids)
            centroid_distances = np.sqrt(
                _squared_distance_bounds(centroids[upper.argmin(axis=1)], centroids)[1]
            )
            margin = lower - upper.min(axis=1, keepdims=True) - (upper - lower)
            return ~(margin > 2 * centroid_distances * radii[:, None])

        return select_cells

    def search(
        self,
        profiles: DataFrame,
        select_cells: _CellSelector,
        radius: Column | None = None,
    ) -> DataFrame:
        """Find each profile's top matches in its selected cells; any beyond ``radius`` may be pruned."""
        probes = self._visits(
            profiles, select_cells, lit(math.inf) if radius is None else radius
        )
        probe_stats = (
            probes.groupBy("district").agg(count("*"), F.sum("pairs")).collect()
        )
        log.info(
            "Comparing %d pairs among %d users",
            sum(row[2] for row in probe_stats),
            self.sizes.sum(),
        )
        shard_sizes = np.bincount(self.districts, self.sizes)
        x_strips = self._strips(shard_sizes)
        y_strips = self._strips(_counts_to_array(probe_stats, len(shard_sizes)))
        probe_tiles = _group_by_tile(
            probes,
            x=_explode_strip_ids(x_strips),
            y=pmod(xxhash64("profile"), y_strips),
        )
        candidate_tiles = _group_by_tile(
            self.residents,
            x=pmod(xxhash64(USER_ID_COL), x_strips),
            y=_explode_strip_ids(y_strips),
        )
        num_matches = self.wanted
        matches = probe_tiles.cogroup(candidate_tiles).applyInArrow(
            lambda left, right: _search_tile(left, right, num_matches),
            f"profile bigint, {NEIGHBOUR_ID_COL} bigint, distance double, cell bigint",
        )
        return get_top_n_rows(
            matches, num_matches, ["distance", NEIGHBOUR_ID_COL], within=["profile"]
        )

    def _visits(
        self, profiles: DataFrame, select_cells: _CellSelector, radius: Column
    ) -> DataFrame:
        """Build one probe row per profile and shard, with a ``cells`` bitmask and candidate count."""
        sizes, (shard_ids, first_cells) = self.sizes, np.unique(
            self.districts, return_index=True
        )
        shard_ranges = list(zip(shard_ids, first_cells, [*first_cells[1:], len(sizes)]))

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (
                b.slice(offset, _BLOCK_ROWS)
                for b in batches
                for offset in range(0, len(b), _BLOCK_ROWS)
            ):
                probe_mask = select_cells(
                    to_matrix(block["query"]), block["reach"].to_numpy()
                ) & (sizes > 0)
                for shard_id, start, end in shard_ranges:
                    rows = np.flatnonzero(probe_mask[:, start:end].any(axis=1))
                    if not len(rows):
                        continue
                    cell_mask = probe_mask[rows, start:end]
                    shard_cols = np.full(len(rows), shard_id), np.full(len(rows), start)
                    probe_cols = (
                        *shard_cols,
                        pack_rows(np.packbits(cell_mask, axis=1)),
                        cell_mask @ sizes[start:end],
                    )
                    yield pa.record_batch(
                        [*block.take(rows).columns, *probe_cols], _PROBE_SCHEMA.names
                    )

        queries = profiles.select(
            "profile", col(POINT_COL).alias("query"), radius.alias("reach")
        )
        return checkpoint(
            queries.mapInArrow(route_queries, from_arrow_schema(_PROBE_SCHEMA))
        )

    def _strips(self, rows_per_shard: np.ndarray) -> Column:
        return _lookup_by_index(
            np.maximum(np.ceil(rows_per_shard / self.tile_rows), 1), "district"
        )


def _fit_centroids(distinct_points: DataFrame) -> np.ndarray:
    """Fit k-means centroids. MLlib fails if it samples fewer than k distinct initial points."""
    num_points = distinct_points.count()
    if num_points <= _MIN_CELLS:
        return np.array(
            [row[POINT_COL] for row in distinct_points.collect()] or [[0.0]]
        )
    num_cells = max(2 * math.isqrt(num_points), _MIN_CELLS)
    k_means = KMeans(
        featuresCol=POINT_COL, k=num_cells, initMode="random", maxIter=5, seed=0
    )
    vectors = distinct_points.withColumn(POINT_COL, array_to_vector(POINT_COL))
    return np.array(k_means.fit(vectors).clusterCenters())


def _order_by_locality(centroids: np.ndarray) -> np.ndarray:
    """Return a locality-preserving order by recursively bisecting on the highest-variance axis."""
    order = np.argsort(centroids[:, centroids.std(axis=0).argmax()])
    if len(order) <= 2:
        return order
    return np.concatenate(
        [half[_order_by_locality(centroids[half])] for half in np.array_split(order, 2)]
    )


def _explode_strip_ids(num_strips: Column) -> Column:
    return explode(sequence(lit(0), num_strips - 1))


def _group_by_tile(df: DataFrame, x: Column, y: Column) -> GroupedData:
    tiled = df.withColumn("x", x).withColumn("y", y)
    tile_cols = ("district", "x", "y")
    return tiled.repartition(
        get_num_shuffle_partitions(df.sparkSession), *tile_cols
    ).groupBy(*tile_cols)


def _counts_to_array(counts: list, length: int) -> np.ndarray:
    """Convert ``(index, count, ...)`` rows to a dense array, with 0 for missing indices."""
    count_by_index = {row[0]: row[1] for row in counts}
    return np.array([count_by_index.get(i, 0) for i in range(length)])


def _lookup_by_index(values: np.ndarray, index_col: str) -> Column:
    return get(constant_array(values.astype(int).tolist(), "bigint"), index_col)


def _search_tile(probes: pa.Table, candidates: pa.Table, num_matches: int) -> pa.Table:
    """Shortlist each cell's candidates with a matrix product, then re-rank by exact distance."""
    candidates = candidates.sort_by(USER_ID_COL)
    queries = to_matrix(probes["query"])
    points = to_matrix(candidates[POINT_COL])
    radii = probes["reach"].to_numpy()
    nearest = np.full((len(queries), num_matches), len(points))
    distances = np.full((len(queries), num_matches), np.inf)
    prefilter = _DistancePrefilter.of(queries, points)

    def filter_queries(query_idx: np.ndarray, point_idx: np.ndarray) -> np.ndarray:
        return query_idx[
            prefilter.may_reach(
                query_idx, point_idx, np.fmin(radii, distances[:, -1])[query_idx]
            )
        ]

    for block, point_idx in _iter_candidate_blocks(
        probes, candidates["cell"].to_numpy(), filter_queries
    ):
        lower, upper = _squared_distance_bounds(queries[block], points[point_idx])
        limits = np.fmin(radii[block], distances[block, -1]) ** 2 * (
            1 + _DISTANCE_TOLERANCE
        )
        if not np.isfinite(limits).all() or (
            lower <= limits[:, None]
        ).sum() > num_matches * len(block):
            merged_upper = np.hstack(
                [upper, distances[block] ** 2 * (1 + _DISTANCE_TOLERANCE)]
            )
            limits = np.fmin(
                limits, np.partition(merged_upper, num_matches - 1)[:, num_matches - 1]
            )
        rows, columns = np.divmod(
            np.flatnonzero(~(lower > limits[:, None])), len(point_idx)
        )
        matched_rows, rows = np.unique(rows, return_inverse=True)
        block = block[matched_rows]
        sum_squares = np.cumsum(
            (queries[block[rows]] - points[point_idx[columns]]) ** 2, axis=1
        )
        rows = np.append(rows, np.repeat(np.arange(len(block)), num_matches))
        merged_idx = np.append(point_idx[columns], nearest[block])
        merged_distances = np.append(np.sqrt(sum_squares[:, -1]), distances[block])
        order = np.lexsort((merged_idx, merged_distances, rows))
        best = order[
            np.searchsorted(rows[order], np.arange(len(block)))[:, None]
            + range(num_matches)
        ]
        nearest[block], distances[block] = merged_idx[best], merged_distances[best]
    rows, ranks = np.nonzero(nearest < len(points))
    columns = nearest[rows, ranks]
    return pa.table(
        {
            "profile": probes["profile"].take(rows),
            NEIGHBOUR_ID_COL: candidates[USER_ID_COL].take(columns),
            "distance": distances[rows, ranks],
            "cell": candidates["cell"].take(columns),
        }
    )


class _DistancePrefilter(NamedTuple):
    """Lower bounds on squared distances, computed in float32 as ``points @ queries.T + norms``.

    Most queries have no match in a given cell. One matrix product and one minimum identify them,
    allowing for all rounding error. Vectors too large for float32 get a NaN norm, which disables
    pruning for them.
    """

    queries: np.ndarray
    points: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, queries: np.ndarray, points: np.ndarray) -> _DistancePrefilter:
        tolerance = 2 * (queries.shape[1] + 4) * float(np.finfo(np.float32).eps)

        def squared_norm_bounds(vectors: np.ndarray) -> np.ndarray:
            squared_norms = np.einsum("ij,ij->i", vectors, vectors)
            return np.where(
                squared_norms < _FLOAT32_SAFE_MAX,
                squared_norms * (1 - tolerance),
                np.nan,
            )

        with np.errstate(over="ignore"):
            left = np.hstack([queries, np.ones((len(queries), 1))], dtype=np.float32)
            right = np.hstack(
                [points, squared_norm_bounds(points)[:, None]], dtype=np.float32
            )
            right[:, :-1] *= -2
            return cls(
                left, right, squared_norm_bounds(queries) - 1 / _FLOAT32_SAFE_MAX
            )

    def may_reach(
        self, query_idx: np.ndarray, point_idx: np.ndarray, radii: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the given queries whose radius may contain a point in ``point_idx``."""
        points = self.points[point_idx]
        lower_bounds = self.norms[query_idx]
        batch_size = max(_PREFILTER_PAIRS // len(point_idx), 16)
        with np.errstate(over="ignore", invalid="ignore"):
            for start in range(0, len(query_idx), batch_size):
                batch = slice(start, start + batch_size)
                lower_bounds[batch] += (
                    points @ self.queries.take(query_idx[batch], axis=0).T
                ).min(axis=0)
        return ~(lower_bounds > radii**2 * (1 + _DISTANCE_TOLERANCE))


def _iter_candidate_blocks(
    probes: pa.Table,
    cell_ids: np.ndarray,
    filter_queries: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of query indices for each cell, paired with all of its candidate indices.

    Only queries that probe the cell and pass ``filter_queries`` are included.
    """
    if not len(probes):
        return
    masks = unpack_rows(probes["cells"], np.uint8)
    first_cell = probes["first_cell"][0].as_py()
    for cell in np.unique(cell_ids).tolist():
        byte, bit = divmod(cell - first_cell, 8)
        query_idx = np.flatnonzero(masks[:, byte] & (0x80 >> bit))
        point_idx = np.flatnonzero(cell_ids == cell)
        query_idx = filter_queries(query_idx, point_idx)
        batch_size = max(_BLOCK_PAIRS // len(point_idx), 16)
        for start in range(0, len(query_idx), batch_size):
            yield query_idx[start : start + batch_size], point_idx


def _squared_distance_bounds(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the squared distances between rows of ``a`` and ``b``."""
    norms = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)
    cross_term = (2 * a) @ b.T
    return (
        norms * (1 - _DISTANCE_TOLERANCE) - cross_term,
        norms * (1 + _DISTANCE_TOLERANCE) - cross_term,
    )


def _argsort_by_distance(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return _squared_distance_bounds(points, centroids)[1].argsort(axis=1)
