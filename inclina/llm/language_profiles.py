"""Per-language text likelihoods using naive Bayes over hashed UTF-8 byte trigrams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from inclina.functions.arrow import from_matrix
from inclina.llm.batches import (
    KeepColumns,
    map_texts,
    slice_batches,
    wrap_texts,
    to_utf8,
    select_with_clean_text,
)

# Code for an undetermined language. Its uniform profile scores highest when no known language fits.
UNDETERMINED = "und"

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).isalpha() else 0 for code in range(256)
)


@dataclass(frozen=True)
class LanguageProfiles:
    """Log probabilities of every trigram bucket for each of the ``languages``."""

    languages: list[str]
    log_chances: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, label_col: str = "lang", max_languages: int = 256
    ) -> LanguageProfiles:
        """Count the trigrams of every ``text`` whose ``label_col`` is neither null nor 'und'.

        Each profile takes 256 KB. Raises ``ValueError`` for more than ``max_languages`` labels.
        """
        labelled_docs = docs.filter(col(label_col) != UNDETERMINED)
        labels = (
            labelled_docs.select(label_col)
            .distinct()
            .limit(max_languages + 1)
            .collect()
        )
        if len(labels) > max_languages:
            raise ValueError(f"{label_col} has more than {max_languages} values")
        languages = [UNDETERMINED, *sorted(language for (language,) in labels)]

        partial_counts = select_with_clean_text(labelled_docs, [label_col]).mapInArrow(
            _count_trigrams, "language string, bucket long, trigrams long"
        )
        names, buckets, totals = (
            partial_counts.groupBy("language", "bucket").sum("trigrams").toArrow()
        )
        counts = np.zeros((len(languages), 1 + _BUCKETS))
        language_idx = pc.index_in(names, pa.array(languages)).to_numpy()
        counts[language_idx, buckets.to_numpy()] = totals.to_numpy()
        # Witten-Bell smoothing: estimate unseen trigrams from the rate of new ones in training.
        counts += (1 + np.count_nonzero(counts, axis=1, keepdims=True)) / _BUCKETS
        log_probs = np.log(counts / counts[:, 1:].sum(axis=1, keepdims=True))
        log_probs[:, 0] = 0
        return cls(languages, log_probs.astype(np.float32))

    def likelihoods(self, docs: DataFrame, keep: KeepColumns) -> DataFrame:
        """Return ``keep``, ``letters`` and ``log_likelihoods`` for every row.

        ``letters`` is the number of letter bytes in the whole text. Every letter is part of three
        trigrams, so each trigram is weighted by one third.
        """
        log_probs_bc = docs.sparkSession.sparkContext.broadcast(self.log_chances)

        def score_texts(texts: pa.Array) -> list:
            buckets, bounds = _trigram_buckets(texts)
            log_prob_sums = [
                np.add.reduceat(profile.astype(float)[buckets], bounds[:-1])
                for profile in log_probs_bc.value
            ]
            letter_counts = np.add.reduceat(buckets > 0, bounds[:-1], dtype=np.int64)
            return [letter_counts, from_matrix(np.column_stack(log_prob_sums) / 3)]

        return map_texts(
            docs, score_texts, "letters long, log_likelihoods array<double>", keep
        )


def _trigram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the trigram centred on each letter byte to a bucket. Other bytes get bucket 0."""
    data, bounds = to_utf8(wrap_texts(pc.utf8_lower(texts), " ", ""))
    data = data.translate(_LETTERS_ONLY) + bytes(3)
    codes = np.ndarray(len(data) - 3, "<u4", data, strides=(1,)) & 0xFFFFFF
    codes *= 0x9E3779B1
    codes >>= 32 - _BUCKET_BITS
    codes += 1
    codes *= np.frombuffer(data, np.uint8)[1:-2] > 0
    return codes.astype(np.intp), bounds


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(int)
    for batch in slice_batches(batches):
        labels, texts = batch.columns
        for language in labels.unique().to_pylist():
            buckets, _ = _trigram_buckets(texts.filter(pc.equal(labels, language)))
            counts[language] += np.bincount(buckets, minlength=1 + _BUCKETS)
    for language, bucket_counts in counts.items():
        seen = np.flatnonzero(bucket_counts)
        columns = {
            "language": pa.repeat(language, len(seen)),
            "bucket": seen,
            "trigrams": bucket_counts[seen],
        }
        yield pa.record_batch(columns)
