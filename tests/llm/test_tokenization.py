"""Test encoding and decoding against the sentencepiece library."""

import base64
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from inclina.llm.piece_codec import PieceDecoder, PieceEncoder
from inclina.llm.piece_model import PieceModel
from inclina.llm.tokenization import (
    DEFAULT_MODEL,
    decode_ids,
    encode_texts,
    load_piece_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    table,
    with_conflicting_columns,
)

MODEL_BYTES = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(model_proto=MODEL_BYTES)
MODEL = PieceModel.parse(MODEL_BYTES)
ENCODER = PieceEncoder(MODEL)
DECODER = PieceDecoder(MODEL)

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [" ", " " * 15, "▁", "\n", "<s>", "<0x41>", "aaa", "\ufffd", *MODEL.pieces[::40]]
)
TEXTS = st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=5)).map("".join)
TOKEN_IDS = st.lists(
    st.integers(0, 270)
    | st.integers(0, len(MODEL.pieces) - 1)
    | st.sampled_from([1, 28705])
)


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1))
def test_encoding_matches_sentencepiece(texts):
    assert ENCODER.encode(pa.array(texts)).to_pylist() == REFERENCE_TOKENIZER.encode(
        texts
    )


@settings(deadline=None, max_examples=500)
@given(st.lists(TOKEN_IDS, min_size=1))
def test_decoding_arbitrary_ids_matches_sentencepiece(id_lists):
    actual = DECODER.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert actual.to_pylist() == [
        REFERENCE_TOKENIZER.decode(ids) if ids else "" for ids in id_lists
    ]


def test_encodes_words_above_and_below_heap_threshold():
    rng = random.Random(10)
    texts = [
        pattern * length
        for pattern in (" ", "a", "=-")
        for length in (127, 128, 255, 256, 20_000)
    ]
    texts += [
        "".join(rng.choices("etaoins日本語🧿", k=length))
        for length in (255, 256, 30_000)
    ]
    assert ENCODER.encode(pa.array(texts)).to_pylist() == REFERENCE_TOKENIZER.encode(
        texts
    )


def test_text_without_spaces_does_not_use_heap_merge(monkeypatch):
    monkeypatch.delattr(PieceEncoder, "_merge_by_heap")
    blob = base64.b64encode(random.Random(1).randbytes(30_000)).decode()
    texts = [
        blob,
        "没有空格的句子。" * 3000,
        "f(x){return[x,1]};" * 2000,
        "line\n" * 5000,
    ]
    assert ENCODER.encode(pa.array(texts)).to_pylist() == REFERENCE_TOKENIZER.encode(
        texts
    )


def test_edge_case_texts_round_trip(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "many words " * 300_000]
    model = load_piece_model(spark)
    docs = with_conflicting_columns(documents(spark, texts), "ids", "decoded")
    encoded_df = encode_texts(docs, model)
    expected_texts = [text or "" for text in texts]
    assert [
        row.ids for row in sorted(encoded_df.collect())
    ] == REFERENCE_TOKENIZER.encode(expected_texts)
    assert [
        row.text for row in sorted(decode_ids(encoded_df, model).collect())
    ] == expected_texts
    assert decode_ids(encode_texts(docs.limit(0), model), model).collect() == []


def test_handles_invalid_utf8_and_invalid_token_ids(spark):
    # Deliberately include a byte that is not valid UTF-8.
    malformed_df = spark.sql("SELECT bigint(NULL) AS doc_id, string(X'61FF') AS text")
    assert encode_texts(malformed_df, MODEL).collect() == [
        (None, REFERENCE_TOKENIZER.encode(b"a\xff"))
    ]
    ids_df = table(
        spark, enumerate([None, [None], [-1], [10**6]]), "doc_id long, ids array<int>"
    )
    assert [row.text for row in sorted(decode_ids(ids_df, MODEL).collect())] == [
        "",
        *[" ⁇ "] * 3,
    ]


def test_rejects_non_bpe_models():
    # Append a synthetic trainer spec that declares a unigram model.
    with pytest.raises(ValueError, match="is not BPE"):
        PieceModel.parse(MODEL_BYTES + b"\x12\x02\x18\x01")
