"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from inclina.llm.components import connected_components
from inclina.llm.minhash import MinHash
from inclina.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    table,
    with_conflicting_columns,
)
from tests.support import CLUSTER_LIKE_CONF


def brute_force_duplicate_groups(texts, shingle_size):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
        return {tuple(words[start : start + shingle_size]) for start in starts}

    shingle_sets, groups = list(map(get_shingles, texts)), list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            groups[i] != groups[j]
            and left
            and 100 * len(left & right) >= 80 * len(left | right)
        ):
            low, high = sorted((groups[i], groups[j]))
            groups = [low if group == high else group for group in groups]
    return [
        (i, len(shingle_sets[i]), group, i == group) for i, group in enumerate(groups)
    ]


def make_edge_case_corpus():
    """Build texts with exact and near duplicates, a long chain, shared text and threshold cases."""
    rng = random.Random(5)
    base = random_words(0, 100)
    chain = random_words(1, 400)
    variants = [
        [f"e{rng.random()}" if rng.random() < 0.04 else w for w in base]
        for _ in range(150)
    ]
    windows = [chain[start : start + 100] for start in range(0, 300, 8)]
    shared_prefix = [
        random_words(2, 60) + random_words(100 + i, rng.randrange(9, 60))
        for i in range(150)
    ]
    borderline = [
        random_words(3, 101),
        random_words(3, 81),
        random_words(4, 101),
        random_words(4, 80),
    ]
    long_docs = [
        random_words(6, 60_000),
        random_words(6, 55_000),
        random_words(6, 40_000),
    ]
    texts = [
        " ".join(words)
        for words in variants + windows + shared_prefix + borderline + long_docs
    ]
    texts += ["the same short text"] * 600 + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return texts


@pytest.mark.usefixtures("like_a_cluster")
def test_groups_match_brute_force(spark):
    texts = make_edge_case_corpus()
    docs = with_conflicting_columns(
        documents(spark, texts), "kept", "node", "digest", "count"
    )
    assert sorted(
        near_duplicate_groups(docs, MinHash(2)).collect()
    ) == brute_force_duplicate_groups(texts, 2)


def test_finds_all_duplicates_in_single_oversized_bucket(spark, monkeypatch):
    """With a constant signature, nearly every matching pair must come from the prefix filter."""
    texts = make_edge_case_corpus()
    constant_signature = np.zeros(1, np.uint32)
    monkeypatch.setattr(MinHash, "signature", lambda self, shingles: constant_signature)
    actual = near_duplicate_groups(
        documents(spark, texts), MinHash(5, bands=1, band_width=1)
    )
    assert sorted(actual.collect()) == brute_force_duplicate_groups(texts, 5)


def test_signature_match_rate_approximates_jaccard_similarity():
    minhash = MinHash(shingle_words=1)
    matches = []
    for seed in range(300):
        words = random_words(seed, 100)
        shingle_sets = minhash.shingle_sets(
            pa.array([" ".join(words[:90]), " ".join(words[10:])])
        )
        matches.append(np.equal(*map(minhash.signature, shingle_sets)))
    assert np.mean(matches) == pytest.approx(0.8, abs=0.01)
    assert np.reshape(matches, (-1, 5)).all(axis=1).mean() == pytest.approx(
        0.8**5, abs=0.02
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  b"),
        (3, None),
        (3, None),
        (4, ""),
        (None, "a b"),
    ]
    long_text, shorter_text = (" ".join(random_words(7, count)) for count in (50, 48))
    rows += [(5, long_text), (6, shorter_text)] * 30
    docs = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string"), "kept", "row"
    )
    expected = [(1, "a b"), (3, None), (4, ""), (5, long_text), (None, "a b")]
    actual = sorted(drop_near_duplicates(docs).collect(), key=str)
    assert actual == [(*row, "clash", "clash") for row in expected]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_connected_components_handles_chains_too_large_for_one_task(spark):
    spark = spark.newSession()
    for key, value in {
        **CLUSTER_LIKE_CONF,
        "spark.sql.files.maxPartitionBytes": "8000",
    }.items():
        spark.conf.set(key, value)
    edges = [*pairwise(range(-200, 0)), *pairwise(range(200))]
    actual = connected_components(
        table(spark, edges, "left long, right long")
    ).collect()
    assert (
        len(actual) == 400
        and len({(node < 0, component) for node, component in actual}) == 2
    )
    assert all((node < 0) == (component < 0) for node, component in actual)
