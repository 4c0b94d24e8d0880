"""Column names and schemas for the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOC_ID = "doc_id"
TEXT = "text"
DOCUMENT_COLUMNS = (DOC_ID, TEXT, "lang", "source", "n_chars")

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` and select the required columns listed in :data:`SCHEMAS`."""
    columns = [field.split()[0] for field in SCHEMAS[name].split(", ")]
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet").select(*columns)
