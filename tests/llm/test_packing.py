"""Tests for lossless sequence packing and the adjacency property of the Hilbert curve."""

import zlib
from collections import Counter
from itertools import groupby, product

import numpy as np
import pytest
from tokenizers import Tokenizer

from cloakfeed.llm import queries
from cloakfeed.llm.corpus import read_documents
from cloakfeed.llm.packing import assemble_sequences, hilbert_keys, pack_documents
from cloakfeed.llm.vocabularies import ID_TYPE, resolve_tokenizer_path
from tests.llm.corpora import (
    documents,
    replace_random_words,
    with_doc_ids,
    generate_text,
)
from tests.support.tables import collect_rows


def expected_ids(tokenizer_name: str, rows: list[tuple]) -> Counter:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    encoded = (
        (doc_id, [*tokenizer.encode(text, add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    )
    return Counter(
        (doc_id, np.array(token_ids, ID_TYPE).tobytes())
        for doc_id, token_ids in encoded
    )


def reassemble_documents(pieces: list[dict], sequence_tokens: int) -> Counter:
    """Reassemble documents from their pieces, asserting that the pieces fill the sequences contiguously."""
    doc_counts, buffer, position = Counter(), b"", 0
    for piece in sorted(
        pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])
    ):
        assert (piece["sequence_id"], piece["offset"]) == divmod(
            position, sequence_tokens
        )
        assert (
            0
            < piece["length"]
            == len(piece["ids"]) // 4
            <= sequence_tokens - piece["offset"]
        )
        assert piece["start"] == len(buffer) // 4
        buffer = buffer + piece["ids"]
        position = position + piece["length"]
        if len(buffer) // 4 == piece["doc_tokens"]:
            doc_counts[piece["doc_id"], buffer] += 1
            buffer = b""
    return doc_counts


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_every_token_is_packed_exactly_once(spark, corpus):
    data_dir, rows = corpus
    pieces = collect_rows(queries.build_packed_pieces(read_documents(spark, data_dir)))
    assert reassemble_documents(pieces, 2048) == expected_ids(
        queries.WORD_TOKENIZER, rows
    )
    assert all(piece["ids_crc32"] == zlib.crc32(piece["ids"]) for piece in pieces)


def test_packs_similar_documents_together_with_whitespace_preserving_tokenizer(spark):
    topics = [
        " ".join(
            f"{word}{'xyzwq'[topic]}" for word in generate_text(topic, 300).split()
        )
        for topic in range(5)
    ]
    rows = with_doc_ids(
        replace_random_words(topics[doc_id % 5], 2, doc_id) for doc_id in range(60)
    )
    pieces = collect_rows(
        pack_documents(
            documents(spark, rows),
            resolve_tokenizer_path("byte_bpe_50k.json"),
            sequence_tokens=100,
        )
    )
    assert reassemble_documents(pieces, 100) == expected_ids("byte_bpe_50k.json", rows)
    pieces.sort(key=lambda piece: (piece["sequence_id"], piece["offset"]))
    assert [piece["hilbert_key"] for piece in pieces] == sorted(
        piece["hilbert_key"] for piece in pieces
    )
    assert len(list(groupby(piece["doc_id"] % 5 for piece in pieces))) <= 12


@pytest.mark.parametrize(
    ("texts", "last"), [(11, [1, 1, 1, 9, 9, 9, 9, 9]), (12, [1, 1, 1, 1])]
)
def test_pads_short_sequence_unless_length_is_power_of_two(spark, texts, last):
    pieces_df = pack_documents(
        documents(spark, with_doc_ids([None] * texts)),
        resolve_tokenizer_path(queries.WORD_TOKENIZER),
        8,
    )
    sequences = collect_rows(
        assemble_sequences(pieces_df, 8, padding_id=9).orderBy("sequence_id")
    )
    assert [np.frombuffer(row["ids"], ID_TYPE).tolist() for row in sequences] == [
        [1] * 8,
        last,
    ]
    assert sequences[0]["doc_ids"] == sequences[0]["offsets"] == list(range(8))
