"""Tests for language identification: held-out accuracy and each evidence type in isolation."""

import numpy as np
import pytest

from inclina.llm.language_id import (
    extract_document_evidence,
    identify_languages,
    filter_identified_documents,
    extract_page_evidence,
)
from inclina.llm.language_profiles import LanguageProfiles
from inclina.llm.tables import read_corpus_table
from tests.llm.support import collect_by_id, table, with_conflicting_columns

# Two symmetric synthetic languages, and a word that is equally likely in both.
GERMAN = "kkk kkz hotel " * 50
FRENCH = "qqq qqy hotel " * 50
EITHER = "hotel"


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [("de", GERMAN), ("fr", FRENCH), (None, "unlabelled"), ("fr", None)]
    return LanguageProfiles.fit(table(spark, rows, "lang string, text string"))


def test_accuracy_on_held_out_documents(spark, medium_dir):
    docs = read_corpus_table(spark, medium_dir, "documents")
    profiles = LanguageProfiles.fit(docs.where("doc_id % 2 = 0"))
    held_out = extract_document_evidence(docs.where("doc_id % 2 = 1"))
    predictions = identify_languages(held_out, profiles, ["lang"]).toPandas()
    assert (
        len(predictions) == held_out.count()
        and (predictions.lang == predictions.language).mean() > 0.98
    )


def test_each_evidence_type_has_expected_weight(spark, profiles):
    cases = {
        "nothing": (EITHER, None, None),
        "declared": (EITHER, "FR", None),
        "unknown declaration": (EITHER, "xx", None),
        "suffix": (EITHER, None, "https://user@alone.example.FR:80/de"),
        "host": (EITHER, None, "http://a.french.co.uk/1"),
        "domain": (EITHER, None, "b.french.co.uk"),
        "against all hints": (GERMAN, "fr", "http://wrong.fr"),
    }
    background_rows = [(FRENCH, None, "http://a.french.co.uk/2")] * 10 + [
        (GERMAN, None, "other")
    ] * 9
    rows = [
        (name, *case) for name, case in (*cases.items(), *enumerate(background_rows))
    ]
    evidence = table(
        spark, rows, "name string, text string, declared string, address string"
    )
    predictions = collect_by_id(identify_languages(evidence, profiles, ["name"]))
    assert [predictions[name].language for name in cases] == [
        "de",
        "fr",
        "de",
        "fr",
        "fr",
        "fr",
        "de",
    ]
    expected = [1 / 2, 20 / 21, 1 / 2, 4 / 5, (10 + 2.5) / 15, (10.5 + 2.5) / 16, 1]
    np.testing.assert_allclose(
        [predictions[name].confidence for name in cases], expected, atol=0.01
    )


def test_extracts_evidence_from_html(spark):
    html_samples = [
        '<HTML xml:lang="de-AT"><script>a="</p>"</script><nav>x</nav><p>eins<!-- <b> -->&amp;zwei',
        "<meta http-equiv='Content-Language' content='fr'>1 < 2 <style>never closed",
        None,
    ]
    pages = table(
        spark,
        [(i, "u", html) for i, html in enumerate(html_samples)],
        "id int, url string, html string",
    )
    actual = sorted(extract_page_evidence(pages).collect())
    assert [row.declared for row in actual] == ["de", "fr", None]
    assert [row.text.split() for row in actual[:2]] == [
        ["eins", "zwei"],
        ["1", "<", "2"],
    ]


def test_handles_edge_case_rows(spark, profiles):
    accepted_rows = [
        (1, GERMAN, "de", "s"),
        (2, FRENCH, "de", None),
        (2, FRENCH, "de", None),
    ]
    accepted_rows += [
        (None, FRENCH, None, "s"),
        (3, GERMAN * 9 + FRENCH * 5000, "fr", ""),
    ]
    rejected_rows = [
        (4, None),
        (5, ""),
        (6, "12 + 34"),
        (1, "совсем другой язык"),
        (None, None),
    ]
    rows = accepted_rows + [(*row, "de", "s") for row in rejected_rows]
    docs = table(spark, rows, "doc_id long, text string, lang string, source string")
    docs = with_conflicting_columns(
        docs, "row", "doc", "kept", "language", "host", "declared"
    )
    identified_docs = filter_identified_documents(docs, profiles)
    assert identified_docs.columns == docs.columns
    languages = sorted(
        ((row.doc_id, row.lang) for row in identified_docs.collect()), key=str
    )
    assert languages == [(1, "de"), (2, "fr"), (2, "fr"), (3, "fr"), (None, "fr")]


def test_handles_empty_input_no_labels_and_too_many_labels(spark):
    docs = table(
        spark,
        [(1, "a", "x", "s")],
        "doc_id long, text string, lang string, source string",
    )
    empty_profiles = LanguageProfiles.fit(docs.limit(0))
    assert filter_identified_documents(docs.limit(0), empty_profiles).collect() == []
    assert identify_languages(
        extract_document_evidence(docs), empty_profiles
    ).first() == (1, "und", 1, False)
    with pytest.raises(ValueError, match="more than 0"):
        LanguageProfiles.fit(docs, max_languages=0)
