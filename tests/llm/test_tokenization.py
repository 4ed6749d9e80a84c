import hashlib
import os
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from nightrate.llm.jobs import TOKENIZER_MODEL_FILE, token_round_trip
from nightrate.llm.piece_model import load_piece_model
from nightrate.llm.tokenization import Decoder, Encoder, decode_ids, encode_texts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import explain_plan

MODEL_FILE = Path(os.environ["TOKENIZER_DIR"], TOKENIZER_MODEL_FILE)
REFERENCE_TOKENIZER = SentencePieceProcessor(
    model_file=str(MODEL_FILE), add_bos=True, add_eos=True
)
MODEL = load_piece_model(TOKENIZER_MODEL_FILE)
ENCODER, DECODER = Encoder(MODEL), Decoder(MODEL)

FRAGMENTS = st.one_of(
    st.sampled_from([piece.text for piece in MODEL.pieces]),
    st.text(max_size=3),
    st.builds(str.__mul__, st.sampled_from(" -=.a▁\n"), st.integers(1, 90)),
)


@settings(max_examples=1_500, deadline=None, database=None)
@given(st.lists(st.lists(FRAGMENTS, max_size=12).map("".join), max_size=3))
def test_encode_matches_sentencepiece(texts):
    assert ENCODER.encode([text.encode() for text in texts]).to_pylist() == list(
        map(REFERENCE_TOKENIZER.encode, texts)
    )


@settings(max_examples=1_500, deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 3)
        | st.integers(0, 270)
        | st.integers(0, 31_999)
        | st.just(28_705),
        max_size=8,
    )
)
def test_decode_matches_sentencepiece(ids):
    sliced = pa.array([[5], ids, None], pa.list_(pa.int32()))[1:]
    assert DECODER.decode(sliced).to_pylist() == [REFERENCE_TOKENIZER.decode(ids), None]


def test_edge_cases_and_texts_without_word_breaks_round_trip(spark):
    long_rows = [(9, "thereisnospace" * 20_000), (10, " " * 50_001)]
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, *long_rows]), "token_ids"
    )
    rows = (
        encode_texts(docs_df, MODEL)
        .withColumn("decoded", decode_ids("token_ids", MODEL))
        .collect()
    )
    assert len(rows) == len(EDGE_CASE_ROWS) + 2
    assert all(
        row.token_ids == REFERENCE_TOKENIZER.encode(row.text or "")
        and row.decoded == (row.text or "")
        for row in rows
    )
    assert_conflicting_columns_preserved(rows)


def test_invalid_utf8_encoding_matches_sentencepiece(spark):
    # Synthetic, deliberately malformed UTF-8.
    raw = b"ab\xe2\x96 c\xff\xed\xa0\x80"
    docs_df = spark.range(1).select(lit(raw).cast("string").alias("text"))
    assert (
        encode_texts(docs_df, MODEL, with_ends=False).select("token_ids").first()[0]
        == REFERENCE_TOKENIZER.encode(raw)[1:-1]
    )


def test_token_round_trip_digests_match_sentencepiece(spark, tiny_dir):
    def build_expected_row(doc_id, text, **_):
        ids = REFERENCE_TOKENIZER.encode(text)
        payloads = [
            struct.pack(f"<{len(ids)}I", *ids),
            REFERENCE_TOKENIZER.decode(ids).encode(),
        ]
        return (
            doc_id,
            len(ids),
            *[hashlib.sha256(payload).hexdigest() for payload in payloads],
        )

    result_df = token_round_trip(spark, tiny_dir)
    assert explain_plan(result_df).count("apply(") == 1
    assert sorted(map(tuple, result_df.collect())) == sorted(
        build_expected_row(**row) for row in read_table_rows(tiny_dir)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        encode_texts(documents(spark, []), MODEL)
        .select(decode_ids("token_ids", MODEL))
        .collect()
        == []
    )


def test_rejects_unsupported_model_type(tmp_path):
    # Append a fake trainer spec that declares a unigram model. The last spec takes precedence.
    (tmp_path / "unigram.model").write_bytes(
        MODEL_FILE.read_bytes() + b"\x12\x02\x18\x01"
    )
    with pytest.raises(ValueError, match="merge type"):
        load_piece_model("unigram.model", str(tmp_path))
