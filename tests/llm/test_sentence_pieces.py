"""Tests for the encoder: parity with the sentencepiece library, optimal segmentation and round trips."""

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from spokehouse.llm import queries
from spokehouse.llm.piece_model import (
    SPACE_MARK,
    PieceType,
    Piece,
    PieceModel,
    read_piece_model,
)
from spokehouse.llm.sentence_pieces import PieceAutomaton, PieceCodec, decode_pieces
from spokehouse.llm.tables import vocabulary_path
from tests.helpers import sort_rows
from tests.llm.corpus import read_document_texts

UNKNOWN = Piece("<unk>", 0, PieceType.UNKNOWN)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=vocabulary_path(queries.PIECE_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(queries.default_piece_model())


@settings(max_examples=400, deadline=None)
@given(
    st.text()
    | st.text(" \n\r\t.,;=-_()*/aeinst01éя中😀", max_size=80)
    | st.text(" a=", min_size=20, max_size=90)
)
def test_encoding_matches_sentencepiece_and_round_trips(codec, library, text):
    ids = codec.encode(text)
    assert codec.decode(ids) == text
    assert SPACE_MARK in text or ids.tolist() == library.encode(text)


def test_encoding_of_concatenated_vocabulary_matches_sentencepiece(codec, library):
    texts = [
        piece.text
        for piece in queries.default_piece_model().pieces
        if piece.kind is PieceType.NORMAL
    ]
    joined = ["".join(texts[start : start + 50]) for start in range(0, len(texts), 50)]
    assert [codec.encode(text).tolist() for text in joined] == library.encode(joined)


def test_output_links_list_all_pieces_ending_at_state():
    automaton = PieceAutomaton({"she": 0, "he": 1, "e": 2, "hers": 3})
    state = 0
    matches = []
    for character in "she":
        state = automaton.moves[state][character]
    link = automaton.output[state]
    while link:
        *piece, link = link
        matches.append(piece)
    assert matches == [[0, 3], [1, 2], [2, 1]]


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(st.text("ab .", min_size=2, max_size=4), st.integers(-30, -1)),
    st.text("ab .", max_size=11),
)
def test_unigram_model_finds_optimal_segmentation(scores, text):
    scores |= dict.fromkeys("ab .", -9)
    pieces = [UNKNOWN, *(Piece(*entry) for entry in scores.items())]

    def find_best_score(suffix: str) -> float:
        return max(
            (
                scores[token] + find_best_score(suffix[len(token) :])
                for token in scores
                if suffix.startswith(token)
            ),
            default=0,
        )

    segmentation = [
        pieces[piece_id]
        for piece_id in PieceCodec(PieceModel(pieces, adds_space=False)).encode(text)
    ]
    assert "".join(piece.text for piece in segmentation) == text and sum(
        piece.score for piece in segmentation
    ) == find_best_score(text)


def test_breaks_ties_by_longer_last_piece_and_merges_consecutive_unknowns():
    pieces = [UNKNOWN, Piece("a", -1), Piece("aa", -2), Piece("ab", -1)]
    assert PieceCodec(PieceModel(pieces, adds_space=False)).encode(
        "aaa?x abb"
    ).tolist() == [1, 2, 0, 3, 0]


def test_rejects_model_with_lossy_normalizer(tmp_path):
    (tmp_path / "defaults.model").write_bytes(b"")
    with pytest.raises(ValueError, match="normalizer that loses text"):
        read_piece_model(str(tmp_path / "defaults.model"))


def test_document_encoding_matches_sentencepiece_and_round_trips(
    spark, corpus_dir, library
):
    rows = decode_pieces(
        queries.document_pieces(spark, corpus_dir), queries.default_piece_model()
    ).collect()
    assert sort_rows((row.doc_id, row.text) for row in rows) == sort_rows(
        read_document_texts(corpus_dir)
    )
    for row in rows:
        assert row.round_trips and row.n_pieces == len(row.piece_ids or [])
        assert (
            row.text is None
            or SPACE_MARK in row.text
            or row.piece_ids == library.encode(row.text)
        )


def test_decoding_handles_special_and_invalid_ids(table, library):
    hello_ids = library.encode("hello")
    lead_byte_id = library.piece_to_id("<0xC3>")
    encoded_df = table(
        "piece_ids array<bigint>",
        ([1, *hello_ids, 2],),
        ([*hello_ids, lead_byte_id],),
        ([*hello_ids, None, -1, 10**10],),
    )
    decoded_df = decode_pieces(encoded_df, queries.default_piece_model())
    assert [row.text for row in decoded_df.collect()] == [
        "hello",
        "hello�",
        "hello" + " ⁇ " * 3,
    ]
