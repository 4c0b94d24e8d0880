"""Detect licences using a positional index of the rarest words in each template.

The first scan computes the document frequency of each template word. Each key phrase is then
indexed by its words with the highest inverse document frequency (IDF), along with their offsets.
The second scan looks up only those words. When a phrase's postings imply the same start position,
it is verified word by word. A template matches when all its phrases occur at the expected spacing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from inclina.llm.batches import (
    KeepColumns,
    to_list_array,
    map_texts,
    run_starts,
    slice_batches,
    select_with_clean_text,
)
from inclina.llm.licence_templates import TEMPLATES, Template
from inclina.llm.tables import DOC_ID
from inclina.llm.words import NON_ALPHANUMERIC, hash_words

_MATCHES_SCHEMA = (
    "n_words long, "
    "matches array<struct<label string, kind string, first_word long, words long, score double>>"
)
_POSTINGS_PER_PHRASE = 2
_OOV_WORD_ID = -1


class _Phrase(NamedTuple):
    """A key phrase's offset in its template, its word ids, and the offsets of its indexed words."""

    offset: int
    words: np.ndarray
    posted: np.ndarray


class _EncodedTexts:
    """Concatenated texts, with each word encoded as its id in the licence vocabulary."""

    def __init__(self, texts: pa.Array, vocabulary: np.ndarray):
        hashes, self.bounds = hash_words(texts, NON_ALPHANUMERIC)
        self.words = (
            pc.index_in(hashes, pa.array(vocabulary)).fill_null(_OOV_WORD_ID).to_numpy()
        )

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def agree(
        self, text_idx: np.ndarray, starts: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """For each start, return a mask of the ``word_ids`` that match within the given text."""
        positions = starts[:, None] + np.arange(len(word_ids))
        text_starts = self.bounds[text_idx, None]
        text_stops = self.bounds[text_idx + 1, None]
        in_bounds = (text_starts <= positions) & (positions < text_stops)
        return in_bounds & (self.words.take(positions, mode="clip") == word_ids)


class LicenceIndex:
    """A positional index of licence templates. Its size depends only on the templates."""

    def __init__(
        self, templates: Sequence[Template], vocabulary: np.ndarray, idf: np.ndarray
    ):
        self.templates = templates
        self._vocabulary = vocabulary
        self._idf = idf
        self._wordings, self._phrases = [], []
        # The last entry is reserved for out-of-vocabulary words.
        self._is_posted = np.zeros(len(vocabulary) + 1, bool)
        for template in templates:
            segments = _EncodedTexts(
                pa.array(re.split(r"[][]", template.wording)), vocabulary
            )
            phrases = []
            for start, stop in zip(segments.bounds[1::2], segments.bounds[2::2]):
                word_ids = segments.words[start:stop]
                indexed_offsets = np.argsort(-idf[word_ids], kind="stable")[
                    :_POSTINGS_PER_PHRASE
                ]
                self._is_posted[word_ids[indexed_offsets]] = True
                phrases.append(_Phrase(start, word_ids, indexed_offsets))
            if not phrases or not all(len(phrase.words) for phrase in phrases):
                raise ValueError(f"A template of {template.label} lacks a key phrase")
            self._wordings.append(segments.words)
            self._phrases.append(phrases)

    @classmethod
    def fit(
        cls, docs: DataFrame, templates: Sequence[Template] = TEMPLATES
    ) -> LicenceIndex:
        """Build the index, weighting template words by their IDF in ``docs``."""
        template_texts = pa.array([template.wording for template in templates])
        vocabulary = np.unique(hash_words(template_texts, NON_ALPHANUMERIC).hashes)
        vocab_size = len(vocabulary)

        def count_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            """Count the documents containing each word. The last entry counts all documents."""
            counts = np.zeros(vocab_size + 1, np.int64)
            for batch in slice_batches(batches):
                texts = _EncodedTexts(batch.columns[-1], vocabulary)
                positions = np.flatnonzero(texts.words != _OOV_WORD_ID)
                pairs = np.sort(
                    texts.text_at(positions) * vocab_size + texts.words[positions]
                )
                counts[:vocab_size] += np.bincount(
                    pairs[run_starts(pairs)] % vocab_size, minlength=vocab_size
                )
                counts[vocab_size] += len(batch)
            yield pa.record_batch({"word": np.arange(vocab_size + 1), "docs": counts})

        partial_counts = select_with_clean_text(docs, ()).mapInArrow(
            count_documents, "word long, docs long"
        )
        counts = np.zeros(vocab_size + 1)
        for word_id, count in partial_counts.groupBy("word").sum("docs").collect():
            counts[word_id] = count
        return cls(
            templates,
            vocabulary,
            1 + np.log((counts[vocab_size] + 1) / (counts[:vocab_size] + 1)),
        )

    def scan(
        self,
        docs: DataFrame,
        keep: KeepColumns = (DOC_ID,),
        slop: int = 8,
        min_coverage: float = 0.5,
    ) -> DataFrame:
        """Return ``keep``, ``n_words`` and ``matches`` (ordered by position) for every row.

        Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A
        match has the template's ``label`` and ``kind``, and spans its first through last key
        phrase: ``words`` words from the zero-based ``first_word``. Later phrases may be up to
        ``slop`` words from their expected position. ``score`` is the template's certainty times
        the coverage, which is the IDF-weighted fraction of template words that are present.

        All matches are returned, even if they overlap. Those with the same start are in template
        order. A null or empty text has no words and no matches. The ``keep`` columns pass through
        unchanged, including nulls and duplicates. Other columns are ignored.
        """
        return map_texts(
            docs,
            lambda texts: self._scan(texts, slop, min_coverage),
            _MATCHES_SCHEMA,
            keep,
        )

    def _scan(self, raw_texts: pa.Array, slop: int, min_coverage: float) -> list:
        texts = _EncodedTexts(raw_texts, self._vocabulary)
        positions = np.flatnonzero(self._is_posted[texts.words])
        positions = positions[np.argsort(texts.words[positions], kind="stable")]
        split_points = np.searchsorted(
            texts.words[positions], np.arange(1, len(self._vocabulary))
        )
        postings = np.split(positions, split_points)

        results = [
            self._match(i, texts, postings, slop) for i in range(len(self.templates))
        ]
        template_ids, starts, stops, coverage = map(np.concatenate, zip(*results))
        order = np.argsort(starts, kind="stable")
        order = order[coverage[order] >= min_coverage]
        labels, _, kinds, certainties = (
            np.array(values) for values in zip(*self.templates)
        )
        template_ids = template_ids[order]
        starts = starts[order]
        matches = pa.record_batch(
            {
                "label": labels[template_ids],
                "kind": kinds[template_ids],
                "first_word": starts - texts.bounds[texts.text_at(starts)],
                "words": stops[order] - starts,
                "score": coverage[order] * certainties[template_ids],
            }
        )
        match_bounds = np.searchsorted(starts, texts.bounds)
        return [
            np.diff(texts.bounds),
            to_list_array(matches.to_struct_array(), match_bounds),
        ]

    def _match(
        self,
        template_id: int,
        texts: _EncodedTexts,
        postings: list[np.ndarray],
        slop: int,
    ) -> tuple[np.ndarray, ...]:
        """Return the template id, start, stop and coverage for each match of one template."""
        word_ids, (first_phrase, *later_phrases) = (
            self._wordings[template_id],
            self._phrases[template_id],
        )
        starts = _find_phrase_starts(first_phrase, texts, postings)
        stops = starts + len(first_phrase.words)
        text_idx = texts.text_at(starts)
        is_present = texts.agree(text_idx, starts - first_phrase.offset, word_ids)
        is_match = np.ones(len(starts), bool)
        for phrase in later_phrases:
            expected = starts + phrase.offset - first_phrase.offset
            candidates = np.append(
                _find_phrase_starts(phrase, texts, postings), texts.bounds[-1]
            )
            earliest_idx = np.searchsorted(
                candidates, np.maximum(expected - slop, stops)
            )
            actual = candidates.take(earliest_idx, mode="clip")
            is_match &= (actual <= expected + slop) & (
                actual < texts.bounds[text_idx + 1]
            )
            is_present |= texts.agree(text_idx, actual - phrase.offset, word_ids)
            stops = actual + len(phrase.words)
        weights = self._idf[word_ids]
        coverage = 1 - (~is_present[is_match] * weights).sum(axis=1) / weights.sum()
        return (
            np.full(len(coverage), template_id),
            starts[is_match],
            stops[is_match],
            coverage,
        )


def _find_phrase_starts(
    phrase: _Phrase, texts: _EncodedTexts, postings: list[np.ndarray]
) -> np.ndarray:
    """Intersect the postings by relative position, then verify the whole phrase."""
    candidates = (postings[phrase.words[offset]] - offset for offset in phrase.posted)
    starts = reduce(
        lambda left, right: np.intersect1d(left, right, assume_unique=True), candidates
    )
    starts = starts[starts >= 0]
    return starts[texts.agree(texts.text_at(starts), starts, phrase.words).all(axis=1)]
