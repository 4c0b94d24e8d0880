"""Tests for nearest neighbour search and SMOTE oversampling."""

import logging

import numpy as np
import pytest
from pyspark.sql.functions import lit

from inclina.operators.neighbours import _CellIndex, find_nearest_neighbours
from inclina.operators.oversampling import smote
from inclina.plans import datasets, preparation
from inclina.schema import PROFILE_COLUMNS
from tests.support import assert_same_rows

PROFILE = list(PROFILE_COLUMNS)


def brute_force_neighbours(points: dict, k=5):
    user_ids = np.array(list(points))
    matrix = np.array(list(points.values()))
    rows = []
    for user_id, point in sorted(points.items()):
        distances = np.sqrt(((matrix - point) ** 2).cumsum(axis=1)[:, -1])
        top_k = [
            i
            for i in np.lexsort((user_ids, distances))[: k + 1]
            if user_ids[i] != user_id
        ][:k]
        rows += [
            (user_id, rank, user_ids[i], distances[i])
            for rank, i in enumerate(top_k, 1)
        ]
    return rows


def make_points_df(spark, points: dict):
    rows = [(user_id, [float(x) for x in point]) for user_id, point in points.items()]
    return spark.createDataFrame(rows, "usrid long, point array<double>")


def hit_rate(actual, points):
    expected = brute_force_neighbours(points)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    for user_id, _, neighbour_id, distance in actual:
        assert neighbour_id != user_id
        assert distance == pytest.approx(
            np.linalg.norm(points[user_id] - points[neighbour_id])
        )
    kth_distances = {user_id: distance for user_id, _, _, distance in expected}
    return np.mean([row.distance <= kth_distances[row.usrid] for row in actual])


@pytest.fixture(scope="module")
def population(spark, medium_dir):
    return datasets.load_population(spark, medium_dir).toPandas()


@pytest.fixture(scope="module")
def minority(population):
    positives = population[population.flag == 1]
    return dict(zip(positives.usrid, positives[PROFILE].to_numpy()))


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("shape", ["lattice", "wide", "far_from_origin"])
def test_exact_search_handles_duplicates_ties_and_many_tiles(spark, shape):
    rng = np.random.default_rng(3)
    matrix = {
        "lattice": rng.integers(-9, 9, (900, 2)) * 1.0,
        "wide": rng.standard_t(2, (900, 30)),
        "far_from_origin": 1e8 + rng.normal(size=(900, 3)),
    }[shape]
    matrix[::3] = matrix[0]
    points = dict(zip(rng.permutation(900).tolist(), matrix))
    neighbours_df = find_nearest_neighbours(make_points_df(spark, points), tile_rows=40)
    assert sorted(neighbours_df.collect()) == brute_force_neighbours(points)


@pytest.mark.parametrize(
    "values", [[], [1.0], [0.0, -0.0, 0.0], [1.0, 2.0, 4.0]], ids=str
)
def test_search_handles_classes_smaller_than_k(spark, values):
    points = {user_id: np.array([value]) for user_id, value in enumerate(values)}
    neighbours_df = find_nearest_neighbours(make_points_df(spark, points))
    assert sorted(neighbours_df.collect()) == brute_force_neighbours(points)


@pytest.mark.parametrize("exact", [True, False])
@pytest.mark.parametrize("distinct", [10, 17])
def test_search_handles_few_distinct_profiles_with_many_duplicates(
    spark, distinct, exact
):
    profiles = np.random.default_rng(8).normal(size=(distinct, 30))
    points = dict(enumerate(np.tile(profiles, (7, 1))))
    neighbours_df = find_nearest_neighbours(make_points_df(spark, points), exact=exact)
    assert sorted(neighbours_df.collect()) == brute_force_neighbours(points)


def test_probed_cells_are_encoded_as_bitmap(spark):
    centroids = np.random.default_rng(9).normal(size=(800, 3))
    cell_index = _CellIndex(
        None, centroids, np.ones(800, int), np.arange(800) // 400, 6, 400
    )
    profiles_df = make_points_df(spark, dict(enumerate(centroids[:50]))).toDF(
        "profile", "point"
    )
    probes = cell_index._visits(
        profiles_df, cell_index.nearest(800), lit(1.0)
    ).toArrow()
    assert probes["pairs"].to_pylist() == [400] * 100
    assert probes["cells"].nbytes < 60 * len(probes)


def test_approximate_search_recall_on_unclustered_data(spark):
    points = dict(enumerate(np.random.default_rng(4).normal(size=(3000, 30))))
    actual = sorted(
        find_nearest_neighbours(make_points_df(spark, points), exact=False).collect()
    )
    assert hit_rate(actual, points) >= 0.8


def test_approximate_search_comparisons_grow_subquadratically(spark, caplog):
    compared_fractions = []
    for size in (500, 4000):
        points = dict(enumerate(np.random.default_rng(4).standard_t(3, (size, 12))))
        with caplog.at_level(logging.INFO, "inclina"):
            neighbours_df = find_nearest_neighbours(
                make_points_df(spark, points), exact=False
            )
        assert hit_rate(sorted(neighbours_df.collect()), points) >= 0.8
        compared_fractions.append(caplog.records[-1].args[0] / size**2)
    assert compared_fractions[1] < 0.7 * compared_fractions[0]


def test_neighbour_jobs_against_brute_force(spark, medium_dir, minority):
    exact_df = preparation.minority_neighbours(spark, medium_dir)
    assert sorted(exact_df.collect()) == brute_force_neighbours(minority)
    approx_df = preparation.approx_minority_neighbours(spark, medium_dir)
    assert hit_rate(sorted(approx_df.collect()), minority) >= 0.8


def test_balanced_population_adds_smote_samples(
    spark, medium_dir, population, minority
):
    balanced = preparation.balanced_population(spark, medium_dir).toPandas()
    real = balanced[~balanced.synthetic]
    synthetic = balanced[balanced.synthetic]
    assert sorted(real[population.columns].values.tolist()) == sorted(
        population.values.tolist()
    )
    assert real[["base_usrid", "neighbour_usrid", "mix"]].isna().all(axis=None)
    assert (balanced.flag == 0).sum() == (balanced.flag == 1).sum()
    assert synthetic.usrid.isna().all() and (synthetic.flag == 1).all()

    ranks = {
        (user_id, other): rank
        for user_id, rank, other, _ in brute_force_neighbours(minority)
    }
    sampled_ranks = [
        ranks[pair] for pair in zip(synthetic.base_usrid, synthetic.neighbour_usrid)
    ]
    assert np.bincount(sampled_ranks)[1:] / len(sampled_ranks) == pytest.approx(
        [0.2] * 5, abs=0.04
    )
    assert synthetic.base_usrid.nunique() > 0.98 * len(minority)
    assert np.quantile(synthetic.mix, [0, 0.5, 1]) == pytest.approx(
        [0, 0.5, 1], abs=0.04
    )
    base, other = (
        np.stack(ids.map(minority))
        for ids in (synthetic.base_usrid, synthetic.neighbour_usrid)
    )
    np.testing.assert_array_equal(
        synthetic[PROFILE], base + synthetic[["mix"]].values * (other - base)
    )


def test_smote_is_deterministic_and_oversamples_either_class(spark):
    rows = [(user_id, int(user_id > 2), float(user_id**2)) for user_id in range(12)]
    users_df = spark.createDataFrame(rows, "usrid long, flag int, v1 double")
    balanced_df = smote(users_df, ["v1"])
    assert dict(balanced_df.groupBy("flag").count().collect()) == {0: 9, 1: 9}
    assert_same_rows(smote(users_df.repartition(3), ["v1"]), balanced_df)
    assert smote(users_df.where("usrid > 1"), ["v1"]).where("synthetic").isEmpty()
