"""Tests for SentencePiece encoding: exact round trips and agreement with a reference Viterbi search and the library decoder."""

import math
import os
from pathlib import Path

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from helpsift.llm import queries
from helpsift.llm.pieces import (
    DEFAULT_MODEL,
    FALLBACK_PENALTY,
    Piece,
    PieceCodec,
    encode_documents,
    load_codec,
    read_pieces,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    edge_case_rows,
    read_table_rows,
)
from tests.support import evaluate_expression, physical_plan

BYTE_PIECES = [Piece(f"<0x{byte:02X}>", kind="byte") for byte in range(256)]
TEXTS = [
    "Hello world",
    "  two  spaces   ",
    "tab\tand\nline",
    "naïve 東京 𓀀 👩‍🔬",
    "<s> <0x41> </s>",
    "internationalisation" * 9,
]


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


@pytest.fixture(scope="module")
def codec():
    return load_codec()


def test_sample_round_trips_with_codec_and_library_decoder(spark, sample, model):
    texts = dict(read_table_rows(sample.folder, "documents", "doc_id", "text"))
    results = queries.piece_round_trip(spark, sample.folder).collect()
    assert {row.doc_id: model.decode(row.token_ids) for row in results} == texts
    assert all(
        row.round_trip_ok and row.n_tokens == len(row.token_ids) for row in results
    )
    assert sum(row.n_tokens for row in results) < 1.02 * sum(
        map(len, model.encode(list(texts.values())))
    )


def test_encoding_finds_highest_scoring_segmentation(spark, model, codec):
    pieces = read_pieces(model)
    scores = {piece.text: piece.log_score for piece in pieces if piece.kind == "text"}
    fallback_score = min(scores.values()) - FALLBACK_PENALTY
    assert sum(map(math.exp, scores.values())) == pytest.approx(1)

    for text, token_ids in zip(
        TEXTS,
        evaluate_expression(spark, codec.encode(col("value")), TEXTS),
        strict=True,
    ):
        escaped, best_scores = f" {text}".replace(" ", "▁"), [0.0]
        for end in range(1, len(escaped) + 1):
            candidate_scores = [
                best_scores[start] + scores.get(escaped[start:end], -math.inf)
                for start in range(end)
            ]
            best_scores.append(max(best_scores[-1] + fallback_score, *candidate_scores))
        fallback_bytes = bytes(
            int(pieces[token_id].text[1:-1], 16)
            for token_id in token_ids
            if pieces[token_id].kind == "byte"
        )
        actual_score = sum(
            pieces[token_id].log_score for token_id in token_ids
        ) + fallback_score * len(fallback_bytes.decode())
        assert actual_score == pytest.approx(best_scores[-1])


def test_edge_case_texts_round_trip(spark, codec):
    texts = [*TEXTS, *EDGE_CASE_TEXTS, "a ▁literal▁ marker", " ", "word " * 300_000]
    assert evaluate_expression(
        spark, codec.decode(codec.encode(col("value"))), texts
    ) == [text or "" for text in texts]


def test_decodes_edge_case_token_ids(spark, model, codec):
    hello_id = model.piece_to_id("▁Hello")
    lead_byte_id = model.piece_to_id("<0xC3>")
    sequences = [
        None,
        [],
        [1, hello_id, None, -5, 10**6, hello_id, 2],
        [hello_id, lead_byte_id],
    ]
    assert evaluate_expression(
        spark, codec.decode(col("value")), sequences, "array<int>"
    ) == ["", "", "Hello Hello", "Hello\ufffd"]


def test_segmentation_is_not_greedy_and_pieces_may_span_words(spark):
    pieces = [
        Piece("abc", -9),
        Piece("ab", -1),
        Piece("cd", -1),
        Piece("d", -1),
        Piece("cd▁ab", -1),
        Piece("▁", -1),
    ]
    small_codec = PieceCodec(pieces + BYTE_PIECES, leading_space=False)
    encoded = evaluate_expression(
        spark, small_codec.encode(col("value")), ["abcd", "abcd ab", "dé"]
    )
    assert encoded == [[1, 2], [1, 4], [3, 6 + 0xC3, 6 + 0xA9]]


def test_every_row_is_encoded_without_a_shuffle(spark, codec):
    rows = edge_case_rows("Hello world")
    encoded_df = encode_documents(documents(spark, rows), codec)
    has_tokens = [(row.doc_id, row.n_tokens > 0) for row in encoded_df.collect()]
    assert has_tokens == [(doc_id, bool(text)) for doc_id, text in rows]
    assert "Exchange" not in physical_plan(encoded_df)
    assert encode_documents(documents(spark, []), codec).count() == 0
