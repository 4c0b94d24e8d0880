"""Test licence scanning against a brute-force search and hand-computed cases."""

import random
import re

import pytest

from inclina.llm.licence_templates import MENTION, MENTIONS, TEMPLATES, Template
from inclina.llm.licences import LicenceIndex
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns


def scan(spark, texts, templates=TEMPLATES):
    docs = with_conflicting_columns(
        documents(spark, texts), "matches", "n_words", "word"
    )
    return sorted(LicenceIndex.fit(docs, templates).scan(docs).collect())


def words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def test_mentions_match_brute_force_search(spark):
    rng = random.Random(4)
    fragments = [
        "GNU general",
        "public",
        "LICENSE",
        "cc",
        "by",
        "mit",
        "Apache",
        "licenseé",
        "x",
    ]
    texts = [
        rng.choice("-_ \n").join(rng.choices(fragments, k=rng.randrange(40)))
        for _ in range(400)
    ]
    texts += [*EDGE_CASE_TEXTS, "cc by", "cc by", "filler " * 500_000 + "MIT license"]
    phrases = [(template.label, words(template.wording)) for template in MENTIONS]
    for row, doc_words in zip(scan(spark, texts), map(words, texts), strict=True):
        expected = [
            (label, i)
            for i in range(len(doc_words))
            for label, phrase in phrases
            if doc_words[i : i + len(phrase)] == phrase
        ]
        assert [
            (m.label, m.first_word) for m in row.matches if m.kind == MENTION
        ] == expected
        assert row.n_words == len(doc_words)


def test_each_template_fully_matches_its_own_text(spark):
    rows = scan(spark, [f"/* {template.wording} */" for template in TEMPLATES])
    for row, template in zip(rows, TEMPLATES):
        assert (template.label, template.certainty) in [
            (m.label, m.score) for m in row.matches
        ]
        assert {m.label for m in row.matches if m.kind != MENTION} <= {template.label}


def test_key_phrases_are_required_and_tolerate_small_offsets(spark):
    template = Template("made-up", "you [may copy] this work but [never sell] it")
    texts = [
        "Note: you may copy this work, but never sell it.",
        "you may copy this very fine old painting but never sell it",
        "you may copy this work but never give it",
        "you may copy this work but " + "far " * 9 + "never sell it",
        "never sell it but you may copy this work",
        "you may copy this work but",
        "never sell it",
    ]
    exact_matches, fuzzy_matches, *other_matches = (
        row.matches for row in scan(spark, texts, [template])
    )
    assert exact_matches == [("made-up", "notice", 2, 7, 1.0)]
    assert (
        fuzzy_matches[0].words == 10
        and 0.8 < fuzzy_matches[0].score < 1
        and not any(other_matches)
    )


def test_handles_empty_input_null_ids_and_missing_key_phrase(spark):
    assert scan(spark, []) == []
    docs = documents(spark, ["CC BY"] * 2).selectExpr("bigint(NULL) AS doc_id", "text")
    expected = (None, 2, [("cc-by", MENTION, 0, 2, 0.5)])
    assert LicenceIndex.fit(docs).scan(docs).collect() == [expected] * 2
    with pytest.raises(ValueError, match="key phrase"):
        LicenceIndex.fit(docs, [Template("none", "no brackets here")])
