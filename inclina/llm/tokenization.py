"""Encode and decode DataFrames with a SentencePiece model, without a shuffle."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from inclina.llm.batches import KeepColumns, map_texts, result_schema
from inclina.llm.piece_codec import PieceDecoder, PieceEncoder
from inclina.llm.piece_model import PieceModel
from inclina.llm.tables import DOC_ID, TEXT
from inclina.sources import files

DEFAULT_MODEL = "piece_bpe_32k.model"

_LIST_BATCH_SIZE = 512


def load_piece_model(spark: SparkSession, path: str = "") -> PieceModel:
    """Load the model at ``path``, or the default model in the local ``TOKENIZER_DIR`` directory."""
    path = (
        path or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_MODEL}"
    )
    return PieceModel.parse(files.read_bytes(spark, path))


def encode_texts(
    docs: DataFrame,
    model: PieceModel,
    keep: KeepColumns = (DOC_ID,),
    round_trip: bool = False,
) -> DataFrame:
    """Return the ``keep`` columns and each full text's ``ids``, matching the sentencepiece library.

    No BOS or EOS ids are added, and control strings in the input are treated as plain text. Merge
    ties go to the leftmost pair. If ``round_trip`` is set, a ``decoded`` column is computed from
    the ids in the same pass.

    Null or empty texts produce no ids, and invalid UTF-8 bytes are treated as U+FFFD. The ``keep``
    columns pass through unchanged, including nulls and duplicates; other columns are ignored.
    """
    encoder = PieceEncoder(model)
    decoder = PieceDecoder(model) if round_trip else None

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids = encoder.encode(texts)
        return [ids, decoder.decode(ids)] if round_trip else [ids]

    return map_texts(
        docs, encode, "ids array<int>" + ", decoded string" * round_trip, keep
    )


def decode_ids(
    encoded_df: DataFrame, model: PieceModel, keep: KeepColumns = (DOC_ID,)
) -> DataFrame:
    """Return the ``keep`` columns and the ``text`` decoded from ``ids``, matching sentencepiece.

    A null list decodes to an empty string, and a null or out-of-range id to the unknown token text.
    """
    decoder = PieceDecoder(model)
    schema = result_schema(encoded_df, keep, f"{TEXT} string")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _LIST_BATCH_SIZE):
                *passthrough_cols, ids = batch.slice(start, _LIST_BATCH_SIZE).columns
                yield pa.record_batch(
                    [*passthrough_cols, decoder.decode(ids)], schema.names
                )

    return encoded_df.select(*keep, col("ids")).mapInArrow(decode, schema)
