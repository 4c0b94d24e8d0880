"""Convert raw documents to token ids: ``python corpus_pipeline.py INPUT_DIR OUTPUT_DIR``.

Each stage reads the previous stage's output from Parquet, so losing an executor only recomputes
part of one stage. Columns outside the ``documents`` schema are dropped, and empty input produces
empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, sha2, size, when

from inclina.llm.decontamination import drop_contaminated
from inclina.llm.language_id import filter_identified_documents
from inclina.llm.language_profiles import LanguageProfiles
from inclina.llm.near_duplicates import drop_near_duplicates
from inclina.llm.surrogates import replace_personal_data, get_session_key
from inclina.llm.tables import DOC_ID, DOCUMENT_COLUMNS, TEXT, read_corpus_table
from inclina.llm.tokenization import encode_texts, load_piece_model
from inclina.session import get_session, new_shared_path
from inclina.sources import files


def identify_language(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Set ``lang`` to the detected language and drop documents that cannot be identified.

    Profiles are fitted on rows that have a ``lang``. Null, empty and letterless texts are dropped.
    """
    return filter_identified_documents(
        docs.select(*DOCUMENT_COLUMNS), LanguageProfiles.fit(docs)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Keep the first of each group of documents that share 80% of their five-word shingles.

    Identical rows are deduplicated. Rows with no words or no id are never grouped and are kept.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item, and any rows that share their id.

    Null and empty texts are kept.
    """
    benchmark = read_corpus_table(spark, input_dir, "benchmark")
    return drop_contaminated(docs.select(*DOCUMENT_COLUMNS), benchmark)


def pseudonymize(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Replace PII with surrogates and recompute ``n_chars`` for changed texts, keeping all rows."""
    metadata_cols = [name for name in DOCUMENT_COLUMNS if name != TEXT]
    replaced = replace_personal_data(docs, get_session_key(docs), metadata_cols)
    n_chars = when(size("replacements") > 0, length(TEXT)).otherwise(col("n_chars"))
    return replaced.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Encode each text as token ``ids`` and flag whether decoding them is ``lossless``.

    A null or empty text has no ids.
    """
    digest = sha2(coalesce(TEXT, lit("")), 256).alias("digest")
    keep_cols = [DOC_ID, "lang", "source"]
    encoded = encode_texts(
        docs, load_piece_model(spark), [*keep_cols, digest], round_trip=True
    )
    lossless = (sha2("decoded", 256) == col("digest")).alias("lossless")
    return encoded.select(
        *keep_cols, size("ids").cast("long").alias("n_tokens"), "ids", lossless
    )


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", pseudonymize),
    ("tokenization", tokenize),
]


def run(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on ``documents`` and return the final stage's output.

    Each stage writes its table under ``output_dir``, which defaults to a new folder in the shared
    directory. An interrupted run resumes after the last stage completed in ``output_dir``.
    """
    output_dir = output_dir or new_shared_path(spark, "corpus")
    docs = read_corpus_table(spark, input_dir, "documents")
    for name, stage in STAGES:
        table_path = f"{output_dir}/{name}.parquet"
        if not files.exists(spark, table_path):
            with files.staged(spark, table_path) as staging_path:
                stage(spark, docs, input_dir).write.parquet(staging_path)
        docs = spark.read.parquet(table_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("input_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(get_session(), arguments.input_dir, arguments.output_dir)
