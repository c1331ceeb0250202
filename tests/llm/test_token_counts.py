"""Tests that the automaton's token counts match quadratic-time greedy tokenization."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from casemart.llm.queries import VOCABULARY_FILES, token_counts
from casemart.llm.token_counts import PieceAutomaton
from casemart.llm.vocabularies import load_vocabulary
from tests.llm.documents import index_by_doc_id, words_of

PIECES = st.sets(st.text("abé", min_size=1, max_size=5), max_size=14)


def tokenize_greedily(word, initial_pieces, continuation_pieces, max_piece_length):
    piece_count, start = 0, 0
    while start < len(word):
        candidates = continuation_pieces if start else initial_pieces
        ends = range(min(len(word), start + max_piece_length), start, -1)
        if (
            start := next((end for end in ends if word[start:end] in candidates), None)
        ) is None:
            return 0
        piece_count += 1
    return piece_count


@settings(deadline=None, database=None, max_examples=300)
@given(
    PIECES,
    PIECES,
    st.lists(st.text("abé", min_size=1, max_size=14), min_size=10, max_size=10),
)
def test_automaton_matches_wordpiece_tokenizer(
    initial_pieces, continuation_pieces, words
):
    pieces = [*initial_pieces, *(f"##{piece}" for piece in continuation_pieces | {"a"})]
    tokenizer = WordPiece(
        {piece: i for i, piece in enumerate(["[UNK]", *pieces])}, unk_token="[UNK]"
    )
    automaton = PieceAutomaton.from_word_pieces(pieces)
    for word in words:
        assert automaton.count(word.encode()) == sum(
            token.id > 0 for token in tokenizer.tokenize(word)
        )


def test_failure_transition_can_emit_multiple_pieces():
    automaton = PieceAutomaton.from_word_pieces(
        ["a", "abcdx", "##b", "##c", "##cdy", "##dz"]
    )
    assert [automaton.count(word) for word in (b"abcdz", b"abcdx", b"abcd", b"b")] == [
        4,
        1,
        0,
        0,
    ]


@pytest.mark.parametrize("file", VOCABULARY_FILES.values())
def test_counts_match_greedy_tokenization_with_public_vocabulary(
    spark, mixed_corpus, mixed_texts, file
):
    pieces = load_vocabulary(file).pieces
    continuation_pieces = {piece for piece in pieces if not piece.startswith(b" ")}
    initial_pieces = {piece[1:] for piece in set(pieces) - continuation_pieces} | {
        p for p in continuation_pieces if len(p.decode(errors="replace")) == 1
    }
    max_piece_length = max(map(len, pieces))
    expected = {}
    for doc_id, text in mixed_texts.items():
        counts = [
            tokenize_greedily(
                word.encode(), initial_pieces, continuation_pieces, max_piece_length
            )
            for word in words_of(text)
        ]
        expected[doc_id] = (
            doc_id,
            len(counts),
            sum(counts) + counts.count(0),
            counts.count(0),
        )
    assert index_by_doc_id(token_counts(spark, mixed_corpus, file)) == expected


def test_rejects_unknown_vocabulary_format():
    with pytest.raises(ValueError, match="neither"):
        load_vocabulary("pieces.csv")
