"""Test the corpus jobs on generated tables against SQL, other libraries and brute-force search."""

import hashlib
import os
import re
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece

from inclina.llm import jobs, jobs_sql
from inclina.llm.__main__ import main
from inclina.llm.tables import SCHEMAS
from inclina.llm.tokenization import DEFAULT_MODEL
from inclina.sources.store import Output
from tests.llm.support import collect_by_id
from tests.support import assert_same_table


@pytest.fixture(scope="module")
def texts(medium_dir):
    rows = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.top_vectors, jobs_sql.TOP_VECTORS),
        (jobs.language_model_scores, jobs_sql.LANGUAGE_MODEL_SCORES),
        (jobs.licence_report, jobs_sql.LICENCE_REPORT),
        (jobs.near_duplicates, jobs_sql.NEAR_DUPLICATES),
        (jobs.archived_pages, jobs_sql.ARCHIVED_PAGES),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_result_matches_reference_sql(spark, medium_dir, job, sql):
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda t: zlib.crc32(t.encode()), ["VARCHAR"], "BIGINT"
        )
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{medium_dir}/{name}.parquet'"
            )
        expected = pa.table(connection.sql(sql))
    assert_same_table(
        job(spark, medium_dir).toArrow().select(expected.column_names), expected
    )


def test_token_digests_match_sentencepiece(spark, medium_dir, texts):
    tokenizer = sentencepiece.SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
    )

    def compute_digests(token_ids):
        hash_inputs = (",".join(map(str, token_ids)), tokenizer.decode(token_ids))
        return len(token_ids), *(
            hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs
        )

    expected = {
        doc_id: (doc_id, *compute_digests(tokenizer.encode(text)))
        for doc_id, text in texts.items()
    }
    assert collect_by_id(jobs.token_digests(spark, medium_dir)) == expected


def test_contamination_flags_match_substring_search(spark, medium_dir, texts):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(t)
        for t in pq.read_table(f"{medium_dir}/benchmark.parquet")["text"].to_pylist()
    ]
    normalized_texts = {doc_id: normalize(text) for doc_id, text in texts.items()}
    expected = {
        doc_id: any(item in text for item in items)
        for doc_id, text in normalized_texts.items()
    }
    actual = collect_by_id(jobs.benchmark_contamination(spark, medium_dir))
    assert (
        any(expected.values())
        and {doc_id: row.contaminated for doc_id, row in actual.items()} == expected
    )


def test_replaces_pii_and_leaves_clean_documents_unchanged(spark, medium_dir, texts):
    pii_pattern = r"\S+@\S+|\d+\.\d+\.\d+\.\d+|\d{3}\) \d{3}-\d{4}|\d{16}|AKIA\w+|(?i:[0-9a-f]{40})"
    rewritten = collect_by_id(jobs.surrogate_texts(spark, medium_dir))
    for doc_id, text in texts.items():
        pii_values = re.findall(pii_pattern, text)
        assert rewritten[doc_id].n_replaced == len(pii_values)
        assert not any(value in rewritten[doc_id].text for value in pii_values)
        assert pii_values or rewritten[doc_id].text == text


def test_identifies_document_and_page_languages(spark, medium_dir):
    predictions = jobs.identified_languages(spark, medium_dir).toPandas()
    docs = (
        pq.read_table(f"{medium_dir}/documents.parquet").to_pandas().merge(predictions)
    )
    pages = pq.read_table(f"{medium_dir}/pages.parquet").to_pandas().merge(predictions)
    assert (
        len(docs) + len(pages) == len(predictions) and predictions.kept.mean() > 0.995
    )
    assert (docs.language == docs.lang).mean() > 0.98
    assert (pages.language == pages.html.str.extract('lang="(..)')[0]).mean() > 0.98


def test_cli_writes_result_table(spark, small_dir, tmp_path):
    main(["top_vectors", small_dir, str(tmp_path), "--k", "3"])
    result = Output(spark, str(tmp_path)).table("results/top_vectors").read()
    assert {row.rank for row in result.collect()} == {1, 2, 3}
