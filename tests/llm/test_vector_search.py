"""Test M-tree search against brute-force search."""

import math

import numpy as np
import pytest

from inclina.llm.mtree import MTree
from inclina.llm.vector_search import quantize_embeddings, top_inner_products
from tests.llm.support import table, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(rows, queries, k):
    matches = []
    for query_id, query in sorted(queries):
        scores = [
            (-sum(a * b for a, b in zip(query, v)), vec_id)
            for vec_id, v in rows
            if vec_id != query_id
        ]
        matches += [
            (query_id, rank, vec_id, -s)
            for rank, (s, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return matches


@pytest.mark.parametrize(
    ("spread", "width"), [(2, 3), (1000, 2), (1000, 40), (10**9, 4)]
)
def test_search_is_exact_with_ties_duplicates_and_varying_norms(spread, width):
    rng = np.random.default_rng(width)
    vectors = rng.integers(-spread, spread, (900, width)) // rng.integers(
        1, 9, (900, 1)
    )
    vectors[::3], vectors[1] = vectors[0], 0
    ids = rng.permutation(900) - 5
    actual = MTree.load(ids, vectors, page_size=8).search(ids[:40], vectors[:40], 7)
    rows = list(zip(ids.tolist(), vectors.tolist()))
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(rows, rows[:40], 7)
    ]
    assert sorted(zip(*actual[:3]), key=lambda match: match[0]) == expected


def test_bounds_prune_most_candidates_on_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-1000, 1000, (50, 16)).repeat(200, 0) + rng.integers(
        -9, 9, (10000, 16)
    )
    ids = np.arange(10000)
    assert (
        MTree.load(ids, vectors, 64).search(ids[::100], vectors[::100], 10).computed
        < 200_000
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_search_across_shards_and_blocks_matches_brute_force(spark):
    rows = list(enumerate(np.random.default_rng(2).integers(-3, 4, (300, 4)).tolist()))
    df = table(spark, rows, VECTOR_SCHEMA)
    actual = top_inner_products(
        df, df.filter("vec_id % 2 = 0"), 5, 4, numbers_per_task=400
    )
    assert sorted(actual.collect()) == brute_force_top_k(rows, rows[::2], 5)


def test_handles_edge_case_rows_and_empty_inputs(spark):
    valid_rows = [(0, [1, 2]), (1, []), (2, [5]), (3, [1, 1, 9]), (4, [0] * 5000)]
    invalid_rows = [(0, [1, 2]), (2, [6]), (None, [7, 7]), (5, None), (6, [9, None])]
    df = with_conflicting_columns(
        table(spark, valid_rows + invalid_rows, VECTOR_SCHEMA), "score", "shard", "rank"
    )
    assert sorted(top_inner_products(df, df).collect()) == brute_force_top_k(
        valid_rows, valid_rows, 10
    )
    assert top_inner_products(df.limit(0), df).isEmpty()
    assert top_inner_products(df, df.limit(0)).isEmpty()


def test_scores_saturate_on_int64_overflow():
    ids = np.arange(3)
    vectors = np.array([[2**62], [2**61], [-(2**61)]])
    actual = MTree.load(ids, vectors, 4).search(ids[:1], vectors[:1], 2)
    assert actual.scores.tolist() == [2**63 - 1, 1 - 2**63]


def test_quantization_rounds_down_and_drops_null_or_non_finite_embeddings(spark):
    embeddings = [[0.5, -0.0001], None, [None, 1.0], [math.nan], [-math.inf]]
    df = table(spark, enumerate(embeddings), "vec_id long, embedding array<float>")
    assert quantize_embeddings(df).collect() == [(0, [512, -1])]
