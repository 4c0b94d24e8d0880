"""Test the pipeline on a synthetic corpus with one case for each stage."""

import pytest

import corpus_pipeline
from inclina.llm.tables import DOCUMENT_COLUMNS, SCHEMAS
from inclina.llm.tokenization import decode_ids, load_piece_model
from tests.llm.support import (
    collect_by_id,
    random_words,
    table,
    with_conflicting_columns,
)


def random_text(seed, num_words=200):
    return " ".join(random_words(seed, num_words))


BENCHMARK_ITEM = random_text(0, 30)
TEXTS = {
    1: random_text(1),
    2: random_text(1),
    3: random_text(1, 195),
    4: f"{random_text(2)} {BENCHMARK_ITEM}",
    5: f"{random_text(3)} write to someone@example.org",
    6: None,
    7: "",
    8: "12345 ###",
    9: random_text(4, 100_000),
    None: random_text(5),
}


def write_inputs(spark, input_dir, texts):
    rows = [
        (doc_id, text, "en" if doc_id != 5 else None, None, None)
        for doc_id, text in texts
    ]
    table(spark, rows, SCHEMAS["documents"]).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    table(spark, [(1, BENCHMARK_ITEM)], SCHEMAS["benchmark"]).write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    return str(input_dir)


def test_applies_every_stage_and_resumes_after_failure(spark, tmp_path, monkeypatch):
    input_path = write_inputs(spark, tmp_path, [*TEXTS.items(), (1, TEXTS[1])])
    output_path = tmp_path / "out"
    conflicting_columns = ("kept", "language", "replacements", "ids", "digest")
    stage_calls = []

    def wrap_stage(name, stage):
        def run(spark, docs, input_dir):
            stage_calls.append(name)
            if len(stage_calls) == 3:
                raise OSError("stopped for the test")
            return stage(
                spark, with_conflicting_columns(docs, *conflicting_columns), input_dir
            )

        return name, run

    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [wrap_stage(*s) for s in corpus_pipeline.STAGES]
    )
    with pytest.raises(OSError, match="stopped for the test"):
        corpus_pipeline.run(spark, input_path, str(output_path))
    result = corpus_pipeline.run(spark, input_path, str(output_path))
    assert stage_calls == stage_names[:3] + stage_names[2:]

    stage_dfs = [
        spark.read.parquet(f"{output_path}/{name}.parquet") for name in stage_names
    ]
    assert all(tuple(docs.columns) == DOCUMENT_COLUMNS for docs in stage_dfs[:-1])
    ids = [
        sorted(row.doc_id or 0 for row in docs.select("doc_id").collect())
        for docs in stage_dfs
    ]
    assert ids == [[0, 1, 1, 2, 3, 4, 5, 9], [0, 1, 4, 5, 9], *[[0, 1, 5, 9]] * 3]
    assert {(row.lang, row.lossless) for row in result.collect()} == {("en", True)}
    texts = {
        doc_id: row.text
        for doc_id, row in collect_by_id(
            decode_ids(result, load_piece_model(spark))
        ).items()
    }
    assert "someone" not in texts.pop(5) and texts == {
        doc_id: TEXTS[doc_id] for doc_id in (1, 9, None)
    }


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [])).collect() == []
