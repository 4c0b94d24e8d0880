"""Jobs that process character-tagged text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from inclina.functions.text import drop_blank, split_sentences, strip_each
from inclina.sources.inputs import read_input


def tagged_sentences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split each text at tagged punctuation and return the trimmed, numbered sentences."""
    sentences = strip_each(drop_blank(split_sentences("tagged")))
    return (
        read_input(spark, input_dir, "tagged_text")
        .select("text_id", posexplode(sentences).alias("position", "sentence"))
        .select("text_id", (col("position") + 1).alias("sentence_no"), "sentence")
    )
