"""An M-tree (Ciaccia, Patella and Zezula, 1997) over one shard of integer vectors.

The inner product is not a metric, so maximum inner product search is reduced to nearest-neighbour
search (Bachrach et al., 2014). Each row gets an extra coordinate that raises its norm to the
maximum norm M, and a query q gets a zero there. Their squared distance is then
``|q|^2 + M^2 - 2 * score``, so the nearest rows have the highest scores. Distances are used only
for pruning. Ranking uses exact integer scores.
"""

from __future__ import annotations

import heapq
import math
from typing import NamedTuple

import numpy as np

_LONG = np.iinfo(np.int64)
# Added to every search radius, scaled by the vector norms, to absorb rounding error in distances.
_TOLERANCE = 1e-5
_QUERY_BATCH_SIZE = 256


class Page(NamedTuple):
    """A tree node. Each entry stores a vector and its distance to the node's routing vector.

    ``targets`` are row ids in a leaf and child page numbers in an internal node. Every row in an
    entry's subtree lies within its covering radius. Page 0 is the root.
    """

    leaf: bool
    targets: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


class SearchResult(NamedTuple):
    """The top-k rows for each query and the number of scores computed to find them."""

    query_ids: np.ndarray
    row_ids: np.ndarray
    scores: np.ndarray
    computed: int


class MTree(NamedTuple):
    """The tree's pages and the maximum norm of its vectors."""

    pages: list[Page]
    longest: float

    @classmethod
    def load(cls, ids: np.ndarray, vectors: np.ndarray, page_size: int) -> MTree:
        """Bulk-load top down, assigning each row to the nearest of a few sampled routing rows."""
        squared_norms = _squared_norms(vectors)
        points = np.column_stack(
            [vectors, np.sqrt(squared_norms.max() - squared_norms)]
        )
        rng = np.random.default_rng(0)
        pages, queue = [], [(np.arange(len(ids)), None)]
        for rows, parent in queue:
            if is_leaf := len(rows) <= page_size:
                entries = rows
                targets = ids[rows]
                radii = np.zeros(len(rows))
            else:
                fan_out = min(page_size - 1, math.ceil(2 * len(rows) / page_size))
                groups, entries, radii = _partition_rows(
                    points, rows, rng.choice(rows, fan_out, False)
                )
                targets = len(queue) + np.arange(len(groups))
                queue.extend(zip(groups, entries))
            parent_distances = np.zeros(len(entries))
            if parent is not None:
                parent_distances = np.linalg.norm(
                    points[entries] - points[parent], axis=1
                )
            pages.append(
                Page(is_leaf, targets, vectors[entries], radii, parent_distances)
            )
        return cls(pages, math.sqrt(squared_norms.max()))

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> SearchResult:
        """Return the top ``k`` rows per query in rank order, excluding the row with the query's id.

        Queries are batched by their highest-scoring root branch, so that a page is scored for the
        whole batch in one matrix product.
        """
        branches = inner_products(queries, self.pages[0].vectors).argmax(axis=1)
        batches = np.array_split(
            np.argsort(branches), math.ceil(len(queries) / _QUERY_BATCH_SIZE)
        )
        results = (
            _Search(self, query_ids[batch], queries[batch], k).run()
            for batch in batches
        )
        *columns, num_computed = zip(*results)
        return SearchResult(*map(np.concatenate, columns), sum(num_computed))


class _Search:
    """Best-first search. ``reach`` is each query's search radius, its k-th best distance so far."""

    def __init__(self, tree: MTree, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.pages = tree.pages
        self.query_ids = query_ids
        self.queries = queries
        self.k = k
        self.squares = _squared_norms(queries) + tree.longest**2
        self.scores = np.full((len(queries), k), _LONG.min)
        self.row_ids = np.full((len(queries), k), _LONG.max)
        self.reach = np.full(len(queries), np.inf)
        self.computed = 0
        # Heap entries: (distance lower bound, page number, radius, query indices, query distances).
        self.queue = [(0.0, 0, np.inf, np.arange(len(queries)), np.zeros(len(queries)))]

    def run(self) -> SearchResult:
        while self.queue:
            _, page_no, radius, query_idx, page_dists = heapq.heappop(self.queue)
            in_range = page_dists - radius <= self.reach[query_idx]
            if in_range.any():
                self._visit(
                    self.pages[page_no], query_idx[in_range], page_dists[in_range]
                )
        is_filled = self.scores > _LONG.min
        query_ids = np.repeat(self.query_ids, is_filled.sum(axis=1))
        return SearchResult(
            query_ids, self.row_ids[is_filled], self.scores[is_filled], self.computed
        )

    def _visit(self, page: Page, query_idx: np.ndarray, page_dists: np.ndarray) -> None:
        lower_bounds = np.abs(page_dists[:, None] - page.parent_distances) - page.radii
        is_candidate = lower_bounds <= self.reach[query_idx, None]
        query_idx = query_idx[is_candidate.any(axis=1)]
        entry_mask = is_candidate.any(axis=0)
        scores = inner_products(self.queries[query_idx], page.vectors[entry_mask])
        self.computed += scores.size
        if page.leaf:
            self._keep_best(query_idx, page.targets[entry_mask], scores)
            return
        distances = self._distances(query_idx, scores.T)
        for child, radius, child_dists in zip(
            page.targets[entry_mask], page.radii[entry_mask], distances
        ):
            in_range = child_dists - radius <= self.reach[query_idx]
            if in_range.any():
                priority = child_dists[in_range].min() - radius
                heapq.heappush(
                    self.queue,
                    (
                        priority,
                        child,
                        radius,
                        query_idx[in_range],
                        child_dists[in_range],
                    ),
                )

    def _keep_best(
        self, query_idx: np.ndarray, row_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        scores[self.query_ids[query_idx, None] == row_ids] = _LONG.min
        needs_update = (scores >= self.scores[query_idx, -1:]).any(axis=1)
        query_idx = query_idx[needs_update]
        scores = scores[needs_update]
        row_ids = np.hstack(
            [self.row_ids[query_idx], np.broadcast_to(row_ids, scores.shape)]
        )
        scores = np.hstack([self.scores[query_idx], scores])
        top_k = np.lexsort((row_ids, ~scores))[:, : self.k]
        self.scores[query_idx] = np.take_along_axis(scores, top_k, axis=1)
        self.row_ids[query_idx] = np.take_along_axis(row_ids, top_k, axis=1)
        filled_idx = query_idx[self.scores[query_idx, -1] > -_LONG.max]
        tolerance = _TOLERANCE * np.sqrt(self.squares[filled_idx])
        self.reach[filled_idx] = (
            self._distances(filled_idx, self.scores[filled_idx, -1]) + tolerance
        )

    def _distances(self, query_idx: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.squares[query_idx] - 2.0 * scores, 0))


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return the exact query-by-vector score matrix, clipped to plus or minus the int64 maximum."""
    dim = min(queries.shape[1], vectors.shape[1])
    left = queries[:, :dim].astype(float)
    right = vectors[:, :dim].astype(float)
    if dim * np.abs(left).max(initial=0) * np.abs(right).max(initial=0) < 2**53:
        return (left @ right.T).astype(np.int64)
    exact_scores = queries[:, :dim].astype(object) @ vectors[:, :dim].astype(object).T
    return np.clip(exact_scores, -_LONG.max, _LONG.max).astype(np.int64)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=float).sum(axis=1)


def _partition_rows(
    points: np.ndarray, rows: np.ndarray, routing_rows: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Group rows by nearest routing row. Return the groups, routing rows and covering radii.

    A group with more than half of the rows, such as duplicates of one vector, is split in two to
    bound the tree depth.
    """
    nearest = (points[rows] @ points[routing_rows].T).argmax(axis=1)
    distances = np.linalg.norm(points[rows] - points[routing_rows[nearest]], axis=1)
    order = np.lexsort((distances, nearest))
    groups = []
    for group in np.split(order, np.flatnonzero(np.diff(nearest[order])) + 1):
        groups += np.array_split(group, 2 if 2 * len(group) > len(rows) else 1)
    farthest = np.array([group[-1] for group in groups])
    return (
        [rows[group] for group in groups],
        routing_rows[nearest[farthest]],
        distances[farthest],
    )
