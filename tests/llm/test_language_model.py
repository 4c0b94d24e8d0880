"""Test the Bloom filter language model against a dictionary-based reference implementation."""

import math
from collections import Counter

import numpy as np
import pytest

from inclina.llm.bloom import CELLS, LogFrequencyFilter
from inclina.llm.language_model import BloomLanguageModel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_conflicting_columns,
)


def chained(seed):
    """Generate text in which every second word is determined by the previous word."""
    return " ".join(f"{word} after{word}" for word in random_words(seed, 100, 40))


TRAINING_TEXTS = [*EDGE_CASE_TEXTS, *map(chained, range(30)), "again " * 400_000]
SCORING_TEXTS = [*TRAINING_TEXTS, chained(99), "never seen"]


def tokens(text):
    return ["start", *(text or "").encode().lower().split(), "end"]


def brute_force_scores(order, prior_weight):
    counts = Counter(
        ngram
        for doc_tokens in map(tokens, TRAINING_TEXTS)
        for n in range(1, order + 1)
        for ngram in zip(*(doc_tokens[offset:] for offset in range(n)))
    )
    unigram_counts = [
        count
        for ngram, count in counts.items()
        if len(ngram) == 1 and ngram != ("start",)
    ]
    smoothed_total = sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)
    quantized_counts = Counter(
        {ngram: (3 * 2 ** (c.bit_length() - 1) - 1) / 2 for ngram, c in counts.items()}
    )
    for doc_tokens in map(tokens, SCORING_TEXTS):
        in_vocab_count = unigram_log_prob = log_prob = 0
        doc_ngrams = Counter(
            tuple(doc_tokens[max(i + 1 - order, 0) : i + 1])
            for i in range(1, len(doc_tokens))
        )
        for ngram, frequency in doc_ngrams.items():
            prob = (quantized_counts[ngram[-1:]] + 0.5) / smoothed_total
            for n in range(2, len(ngram) + 1):
                prob = (quantized_counts[ngram[-n:]] + prior_weight * prob) / (
                    quantized_counts[ngram[-n:-1]] + prior_weight
                )
            in_vocab_count += frequency * (ngram[-1:] in counts)
            unigram_log_prob += frequency * math.log10(
                (counts[ngram[-1:]] + 0.5) / smoothed_total
            )
            log_prob += frequency * math.log10(min(prob, 1))
        yield len(doc_tokens) - 1, in_vocab_count, unigram_log_prob, log_prob


@pytest.fixture(scope="module")
def model(spark):
    return BloomLanguageModel.fit(
        documents(spark, TRAINING_TEXTS), order=3, prior_weight=5
    )


def test_scores_match_reference_within_false_positive_tolerance(spark, model):
    docs = with_conflicting_columns(
        documents(spark, SCORING_TEXTS), "score", "shard", "parcel"
    )
    rows = sorted(model.score(docs).collect())
    assert sorted(model.score(docs, max_broadcast_bytes=0).collect()) == rows
    actual = np.array(rows)[:, 1:]
    expected = np.array(list(brute_force_scores(3, 5)))
    np.testing.assert_allclose(actual[:, :3], expected[:, :3], rtol=1e-9)
    np.testing.assert_allclose(actual[:, 3], expected[:, 3], rtol=0.01)
    _, _, unigram_log_prob, log_prob = actual[-2]
    assert log_prob > 0.6 * unigram_log_prob


def test_scores_are_independent_of_shard_count(spark, model, like_a_cluster):
    sharded_model = BloomLanguageModel.fit(
        documents(spark, TRAINING_TEXTS).repartition(37), 3, 5
    )
    assert sharded_model.shard_count == 37 != model.shard_count
    docs = documents(spark, SCORING_TEXTS).repartition(12)
    sharded_scores = sharded_model.score(docs, max_broadcast_bytes=0)
    assert sorted(sharded_scores.collect()) == sorted(model.score(docs).collect())


def test_filter_never_underestimates_and_rarely_overestimates_levels():
    rng = np.random.default_rng(3)
    stored_keys, absent_keys = np.split(
        rng.integers(0, 2**50, 200_000, dtype=np.uint64), 2
    )
    counts = rng.zipf(2, len(stored_keys))
    bloom = LogFrequencyFilter.build(range(CELLS >> 14), stored_keys, counts)
    level_errors = bloom.levels(stored_keys) - (1 + np.floor(np.log2(counts)))
    assert level_errors.min() == 0 and (level_errors > 0).mean() < 0.015
    assert 0 < (bloom.levels(absent_keys) > 0).mean() < 0.015 and len(
        bloom.bits
    ) < 2.3 * len(stored_keys)


def test_handles_duplicates_null_ids_and_empty_input(spark, model):
    docs = documents(spark, ["a b"] * 2).selectExpr("bigint(NULL) AS doc_id", "text")
    first, second = model.score(docs).collect()
    assert first == second and first[:2] == (None, 3)
    assert model.score(docs.limit(0)).isEmpty()
    assert model.score(docs.limit(0), max_broadcast_bytes=0).isEmpty()
    assert BloomLanguageModel.fit(docs.limit(0)).score(docs).first() == (
        None,
        3,
        0,
        0.0,
        0.0,
    )
