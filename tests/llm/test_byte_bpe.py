"""Tests for the backtracking BPE encoder: parity with tiktoken and encode/decode round trips."""

import hashlib
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cloakfeed.llm import queries
from cloakfeed.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    decode_documents,
    encode_documents,
    read_ranks,
    find_unclassified_characters,
)
from cloakfeed.llm.vocabularies import resolve_tokenizer_path
from tests.support.tables import assert_same_rows, collect_rows


def make_reference_encoder(ranks: dict[bytes, int]):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: b"".join(
        struct.pack("<I", token) for token in encoding.encode_ordinary(text)
    )


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_path(queries.BYTE_RANKS))


@pytest.fixture(scope="module")
def encoders(ranks):
    return ByteBpe(
        ranks, unclassed=find_unclassified_characters()
    ), make_reference_encoder(ranks)


def test_query_matches_tiktoken(spark, corpus, ranks):
    (data_dir, rows), reference_encode = corpus, make_reference_encoder(ranks)
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(reference_encode(text)) // 4,
            "ids_sha256": hashlib.sha256(reference_encode(text)).hexdigest(),
            "decoded_sha256": hashlib.sha256(text.encode()).hexdigest(),
        }
        for doc_id, text in rows
    ]
    assert_same_rows(queries.byte_bpe_round_trip(spark, data_dir), expected)


@settings(deadline=None, max_examples=100, database=None)
@given(st.lists(st.text() | st.text("ab \n'st1.é世"), min_size=1, max_size=8))
def test_arbitrary_text_matches_tiktoken_and_round_trips(encoders, texts):
    codec, reference_encode = encoders
    token_ids = codec.encode(pa.array(texts))
    assert token_ids.to_pylist() == list(map(reference_encode, texts))
    assert codec.decode(token_ids).to_pylist() == [text.encode() for text in texts]


def test_pretokenization_matches_tiktoken_across_code_points(encoders):
    codec, reference_encode = encoders
    text = "".join(
        f"{chr(code_point)}'s"
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    )
    assert codec.encode(pa.array([text])).to_pylist() == [reference_encode(text)]


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), max_size=30, unique=True),
    st.text("abc", max_size=40),
)
def test_handles_unreachable_tokens_and_arbitrary_rank_order(tokens, text):
    vocabulary = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    custom_ranks = {token: rank for rank, token in enumerate(vocabulary)}
    assert ByteBpe(custom_ranks).encode(pa.array([text])).to_pylist() == [
        make_reference_encoder(custom_ranks)(text)
    ]


def test_very_long_pretoken_matches_tiktoken(encoders):
    codec, reference_encode = encoders
    text = "a" * 30_001 + "thethat" * 5000
    assert codec.encode(pa.array([text])).to_pylist() == [reference_encode(text)]


def test_decodes_stored_ids_and_returns_null_for_unknown_ids(spark, odd_docs):
    path = resolve_tokenizer_path(queries.BYTE_RANKS)
    invalid_df = spark.createDataFrame(
        [("?", struct.pack("<2I", 5, 10**6)), ("", None)], "text string, ids binary"
    )
    encoded_df = (
        encode_documents(odd_docs, path)
        .select("text", "ids")
        .union(invalid_df.coalesce(1))
    )
    for row in collect_rows(decode_documents(encoded_df, path)):
        assert row["decoded"] == (
            None if row["text"] == "?" else (row["text"] or "").encode()
        )
