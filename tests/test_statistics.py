"""Tests for correlations, feature pruning, quartiles, cardinalities, data splits and ROC AUC."""

import numpy as np
import pandas as pd
import pytest

from inclina.operators.correlation import (
    correlation_matrix,
    pairwise_complete_correlations,
    label_correlation,
)
from inclina.operators.quantiles import describe_by_class
from inclina.operators.roc import approx_roc_auc, roc_auc
from inclina.operators.selection import prune_crosses
from inclina.operators.splits import with_folds, with_holdout
from inclina.plans import exploration, preparation, score_history
from inclina.plans.datasets_sql import CROSSES, LABELLED_PROFILES, unpivot_sql
from inclina.plans.exploration_sql import PRODUCT_VALUES
from inclina.schema import PROFILE_COLUMNS
from tests.support import pairwise_auc, run_sql

NAN = float("nan")


@pytest.mark.usefixtures("like_a_cluster")
def test_correlations_of_ill_conditioned_columns(spark):
    noise = np.random.default_rng(0).normal(size=(3, 700))
    pdf = pd.DataFrame(
        {
            "flag": (noise[0] > 1).astype(int),
            "far": 1e9 + noise[0] + noise[1],
            "tiny": 1e-20 * (noise[2] - noise[0]),
            "constant": 0.1,
        }
    )
    expected = (pdf - pdf.iloc[0]).corr()
    df = spark.createDataFrame(pdf)
    columns = list(pdf)
    for pairs_df in (
        correlation_matrix(df, columns).pairs(),
        pairwise_complete_correlations(df, columns),
    ):
        actual = {(row.col_a, row.col_b): row.correlation for row in pairs_df.collect()}
        assert len(actual) == 16 and actual["far", "far"] == 1
        for (a, b), value in actual.items():
            assert value == actual[b, a]
            assert value == (
                None if "constant" in (a, b) else pytest.approx(expected[a][b])
            )


def test_correlations_skip_rows_with_null_or_nan(spark):
    rows = [(1.0, 1), (2.0, 5), (4.0, 2), (None, 9), (NAN, 3), (7.0, None)]
    df = spark.createDataFrame(rows, "x double, flag int")
    pair = (
        pairwise_complete_correlations(df, ["x", "flag"]).where("col_a < col_b").first()
    )
    assert (pair.users, pair.correlation) == (3, pytest.approx(0.052414, abs=1e-6))
    assert label_correlation(df, ["x"]).first().corr_flag == pytest.approx(
        pair.correlation
    )


def test_prune_crosses_at_threshold_boundaries(spark):
    rows = [
        ("repeats", 0.9, 0.2, 0.3),
        ("on_the_limit", 0.85, -0.95, 0.11),
        ("weak", 0.1, 0.1, 0.1),
        ("both", None, 0.99, -0.6),
        ("undefined", None, None, None),
    ]
    schema = "cross_name string, corr_left double, corr_right double, corr_flag double"

    def get_flagged_crosses(**options):
        results = prune_crosses(
            spark.createDataFrame(rows, schema), **options
        ).collect()
        return [
            {row.cross_name for row in results if row[col]}
            for col in ("redundant", "weak")
        ]

    assert get_flagged_crosses() == [{"repeats", "both"}, {"weak", "both"}]
    assert get_flagged_crosses(absolute=True) == [
        {"repeats", "on_the_limit", "both"},
        {"weak"},
    ]
    assert get_flagged_crosses(redundant_above=0.95, weak_up_to=0.0) == [
        {"both"},
        {"both"},
    ]


@pytest.mark.usefixtures("like_a_cluster")
def test_quartiles_are_exact_for_any_class_size_and_distribution(spark):
    rng = np.random.default_rng(1)
    flags = np.repeat(np.arange(14), [*range(1, 12), 333, 2001, 9000])
    pdf = pd.DataFrame(
        {
            "flag": flags,
            "long_tail": rng.standard_cauchy(len(flags)),
            "ties": rng.choice([0.0, -0.0, 1.0, 2.0], len(flags)),
            "crowded": -5 + 1e-9 * rng.random(len(flags)),
            "all_sizes": rng.choice([-1, 1], len(flags))
            * 10 ** rng.uniform(-323, 99, len(flags)),
        }
    )
    rows = describe_by_class(spark.createDataFrame(pdf), list(pdf)[1:]).collect()
    assert len(rows) == 14 * 4
    for row in rows:
        expected = pdf[pdf.flag == row.flag][row.feature].quantile([0.25, 0.5, 0.75])
        assert [row.q25, row.q50, row.q75] == pytest.approx(
            expected.tolist(), rel=1e-12, abs=0
        )


def test_approx_quartiles_are_within_rank_error_bound(spark, medium_dir):
    sql = f"SELECT flag, feature, list(x ORDER BY x) AS xs FROM ({PRODUCT_VALUES}) GROUP BY ALL"
    sorted_values = (
        run_sql(sql, medium_dir).to_pandas().set_index(["flag", "feature"]).loc[:, "xs"]
    )
    rows = exploration.approx_class_quartiles(spark, medium_dir).collect()
    assert len(rows) == 2 * 471
    for row in rows:
        values = sorted_values[row.flag, row.feature]
        n = len(values)
        assert (row.users, row.min_value, row.max_value) == (n, values[0], values[-1])
        for p, estimate in zip((0.25, 0.5, 0.75), (row.q25, row.q50, row.q75)):
            ranks = np.clip(
                [np.floor((p - 0.001) * n), np.ceil((p + 0.001) * n) + 1], 1, n
            )
            low, high = values[ranks.astype(int) - 1]
            assert low <= estimate <= high


@pytest.mark.parametrize("inputs", ["medium_dir", "awkward_dir"])
def test_approx_cardinality_is_within_tolerance_and_detects_categoricals(
    spark, inputs, request
):
    input_dir = request.getfixturevalue(inputs)
    values_sql = unpivot_sql(
        LABELLED_PROFILES, "flag", {**{n: n for n in PROFILE_COLUMNS}, **CROSSES}
    )
    expected = run_sql(
        f"SELECT feature, count(DISTINCT x) AS d FROM ({values_sql}) GROUP BY 1",
        input_dir,
    )
    merged = (
        exploration.approx_column_cardinality(spark, input_dir)
        .toPandas()
        .merge(expected.to_pandas())
    )
    errors = (merged.distinct_estimate - merged.d).abs()
    assert len(merged) == 1335
    assert (errors <= np.maximum(0.05 * merged.d, 2)).mean() >= 0.99
    assert (errors <= np.maximum(0.15 * merged.d, 4)).all()
    assert (merged.categorical == (merged.d < 10)).all()


@pytest.mark.usefixtures("like_a_cluster")
def test_roc_auc_matches_pairwise_reference(spark):
    rng = np.random.default_rng(2)
    flags = (rng.random(12_000) < 0.3).astype(int)
    signal = flags + rng.normal(size=len(flags))
    runs = {
        "smooth": signal,
        "coarse": signal.round(),
        "crowded": 0.5 + 1e-12 * signal,
        "reversed": -signal,
        None: np.full(len(flags), 0.3),
    }
    rows = [
        (run, int(f), float(s))
        for run, scores in runs.items()
        for f, s in zip(flags, scores)
    ]
    rows += [("one_class", 1, 0.2), ("one_class", 0, None)]
    scored_df = spark.createDataFrame(rows, "run string, flag int, target double")
    expected = {
        "one_class": None,
        **{run: pairwise_auc(flags, s) for run, s in runs.items()},
    }
    exact = roc_auc(scored_df, ["run"]).collect()
    approx = approx_roc_auc(scored_df, ["run"]).collect()
    assert {row.run: row.auc for row in exact} == pytest.approx(expected, abs=1e-12)
    assert {row.run: row.auc_estimate for row in approx} == pytest.approx(
        expected, abs=0.001
    )
    assert {row[:3] for row in exact} == {row[:3] for row in approx}


def test_approx_run_auc_is_within_tolerance(spark, medium_dir):
    exact = sorted(score_history.run_auc(spark, medium_dir).collect())
    approx = sorted(score_history.approx_run_auc(spark, medium_dir).collect())
    assert [tuple(row) for row in approx] == [
        pytest.approx(tuple(r), abs=0.001) for r in exact
    ]


def test_holdout_is_unbiased_and_deterministic(spark, medium_dir):
    split_df = preparation.holdout_split(spark, medium_dir)
    pdf = split_df.toPandas()
    users_df = split_df.drop("held_out")
    for group in (pdf, pdf[pdf.flag == 1], pdf[pdf.usrid > 2**32]):
        assert (
            abs(group.held_out.sum() - 0.2 * len(group)) <= 1 + 1.6 * len(group) ** 0.5
        )
    assert set(with_holdout(users_df.repartition(5)).collect()) == set(
        split_df.collect()
    )
    assert set(with_holdout(users_df, seed=100).collect()) != set(split_df.collect())


@pytest.mark.usefixtures("like_a_cluster")
def test_folds_are_balanced_shuffled_and_deterministic(spark, medium_dir):
    folds_df = preparation.stratified_folds(spark, medium_dir)
    pdf = folds_df.toPandas()
    users_df = folds_df.drop("fold")
    baseline = set(folds_df.collect())
    sizes = pd.crosstab(pdf.fold, pdf.flag)
    assert (
        list(sizes.index) == [0, 1, 2, 3, 4] and (sizes.max() - sizes.min() <= 1).all()
    )
    fold_diffs = pdf[pdf.flag == 0].sort_values("usrid").fold.diff() % 5
    assert fold_diffs.value_counts(normalize=True).max() < 0.25
    assert set(with_folds(users_df, seed=1).collect()) != baseline

    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert set(with_folds(users_df.repartition(5)).collect()) == baseline
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
