"""Corpus jobs. Each applies one operator to a whole table in an input directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
)

from inclina.llm.chat import format_conversations, text_parts
from inclina.llm.decontamination import summarize_contamination
from inclina.llm.language_id import (
    extract_document_evidence,
    identify_languages,
    extract_page_evidence,
)
from inclina.llm.language_model import BloomLanguageModel
from inclina.llm.language_profiles import LanguageProfiles
from inclina.llm.licence_templates import MENTION
from inclina.llm.licences import LicenceIndex
from inclina.llm.minhash import MinHash
from inclina.llm.near_duplicates import near_duplicate_groups
from inclina.llm.surrogates import replace_personal_data, get_session_key
from inclina.llm.tables import DOC_ID, TEXT, read_corpus_table
from inclina.llm.tokenization import encode_texts, load_piece_model
from inclina.llm.vector_search import VEC_ID, quantize_embeddings, top_inner_products
from inclina.llm.warc import PAGE_ID, read_warc, write_warc
from inclina.session import new_shared_path


def top_vectors(
    spark: SparkSession, input_dir: str, *, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Run an exact top-k inner product search, by default for every hundredth embedding."""
    vectors = quantize_embeddings(read_corpus_table(spark, input_dir, "embeddings"))
    return top_inner_products(
        vectors, vectors.filter(col(VEC_ID) % query_every == 0), k
    )


def language_model_scores(
    spark: SparkSession, input_dir: str, *, order: int = 2
) -> DataFrame:
    """Score every document with an n-gram model trained on 80% of the documents.

    The ``held_out`` 20% shows how the model performs on unseen text.
    """
    docs = read_corpus_table(spark, input_dir, "documents")
    is_held_out = (crc32(col(DOC_ID).cast("string").cast("binary")) % 5).eqNullSafe(1)
    model = BloomLanguageModel.fit(docs.filter(~is_held_out), order)
    return model.score(docs, [DOC_ID, is_held_out.alias("held_out")]).select(
        DOC_ID,
        "held_out",
        "n_tokens",
        "n_known",
        lit(model.smoothing.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def licence_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the licences that each document mentions or declares.

    The base columns summarize plain mentions of a licence family. ``labels`` also includes
    recognized notices, and ``score`` is the highest match score.
    """
    docs = read_corpus_table(spark, input_dir, "documents")
    scanned = LicenceIndex.fit(docs).scan(docs)

    def format_labels(matches_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{matches_col}.label")), ",")

    return scanned.withColumn(
        "base", F.filter("matches", lambda m: m["kind"] == MENTION)
    ).select(
        DOC_ID,
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def near_duplicates(
    spark: SparkSession,
    input_dir: str,
    *,
    shingle_words: int = 2,
    min_percent: int = 80,
) -> DataFrame:
    """Group near-duplicate documents by word shingle overlap, and flag the first of each group."""
    docs = read_corpus_table(spark, input_dir, "documents")
    return near_duplicate_groups(docs, MinHash(shingle_words), min_percent)


def surrogate_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replace the personal data and secrets in every document with surrogate values."""
    docs = read_corpus_table(spark, input_dir, "documents")
    replaced = replace_personal_data(docs, get_session_key(docs))
    return replaced.withColumn("n_replaced", size("replacements").cast("long"))


def formatted_conversations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format conversations as training texts, with a loss mask that selects the assistant's text."""
    turns = read_corpus_table(spark, input_dir, "conversations")
    return format_conversations(turns.withColumn("parts", text_parts(TEXT)))


def archived_pages(
    spark: SparkSession, input_dir: str, *, archive_dir: str = ""
) -> DataFrame:
    """Write the pages to WARC files, then read them back and return the records.

    Files are written to ``archive_dir``, which must be new, or by default under the shared directory.
    """
    archive_dir = archive_dir or new_shared_path(spark, "archives")
    write_warc(read_corpus_table(spark, input_dir, "pages"), archive_dir)
    records = read_warc(spark, archive_dir)
    return records.select(
        PAGE_ID, "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def identified_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Identify the language of every document and web page, using profiles fitted on the documents.

    Each row has a ``doc_id`` or a ``page_id``. Only pages provide markup and a top-level domain.
    """
    docs, pages = (
        read_corpus_table(spark, input_dir, name) for name in ("documents", "pages")
    )
    evidence = extract_document_evidence(docs).unionByName(
        extract_page_evidence(pages), allowMissingColumns=True
    )
    return identify_languages(evidence, LanguageProfiles.fit(docs), [DOC_ID, PAGE_ID])


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, verbatim or with different values."""
    docs, items = (
        read_corpus_table(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    return summarize_contamination(docs, items)


def token_digests(
    spark: SparkSession, input_dir: str, *, model_file: str = ""
) -> DataFrame:
    """Encode and decode every document, and report its token count and digests of both results."""
    docs = read_corpus_table(spark, input_dir, "documents")
    return encode_texts(
        docs, load_piece_model(spark, model_file), round_trip=True
    ).select(
        DOC_ID,
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
