"""Greedy WordPiece token counting in linear time, without materializing the tokens.

Implements the LinMaxMatch automaton of Song et al., "Fast WordPiece Tokenization" (2021). When the trie has no
edge for the next byte, a failure link leads to the node for the suffix left after popping the longest matching
pieces. Only the number of popped pieces is stored.
"""

from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from casemart.llm.texts import Texts, measure_texts, segment_sums
from casemart.llm.vocabularies import Vocabulary

# The trie roots for word-initial and continuation pieces, and the dead state from which nothing matches.
_FIRST, _LATER, _DEAD = 0, 1, 2


class PieceAutomaton:
    """Counts a word's pieces by greedy longest match: one from ``first``, then any number from ``continuations``."""

    def __init__(self, first: Iterable[bytes], continuations: Iterable[bytes]) -> None:
        self._edges: list[dict[int, int]] = [{}, {}, {}]
        terminal_nodes = {self._insert(_FIRST, piece) for piece in first} | {
            self._insert(_LATER, piece) for piece in continuations
        }
        self._failure = [_DEAD] * len(self._edges)
        self._popped = [0] * len(self._edges)
        queue = deque([_FIRST, _LATER])
        while queue:
            parent = queue.popleft()
            for byte, node in self._edges[parent].items():
                link = (
                    (_LATER, 1) if node in terminal_nodes else self._link(parent, byte)
                )
                self._failure[node], self._popped[node] = link
                queue.append(node)

    @classmethod
    def from_word_pieces(
        cls, pieces: Iterable[str], prefix: str = "##"
    ) -> "PieceAutomaton":
        """Build an automaton from a WordPiece list in which continuation pieces start with ``prefix``."""
        pieces = list(pieces)
        continuations = [
            piece.removeprefix(prefix).encode()
            for piece in pieces
            if piece.startswith(prefix)
        ]
        return cls(
            [piece.encode() for piece in pieces if not piece.startswith(prefix)],
            continuations,
        )

    @classmethod
    def from_vocabulary(cls, vocabulary: Vocabulary) -> "PieceAutomaton":
        """Build an automaton from a vocabulary whose word-initial pieces start with a space.

        As in WordPiece lists, any single-character piece may also start a word.
        """
        first = [piece[1:] for piece in vocabulary.pieces if piece.startswith(b" ")]
        continuations = [
            piece for piece in vocabulary.pieces if not piece.startswith(b" ")
        ]
        return cls(
            first
            + [
                piece
                for piece in continuations
                if len(piece.decode(errors="replace")) == 1
            ],
            continuations,
        )

    def count(self, word: bytes) -> int:
        """Return the number of pieces in ``word``, or 0 if greedy matching cannot tokenize it."""
        edges = self._edges
        failure = self._failure
        popped = self._popped
        node, n_pieces = _FIRST, 0
        for byte in word:
            while byte not in edges[node]:
                if node == _DEAD:
                    return 0
                node, n_pieces = failure[node], n_pieces + popped[node]
            node = edges[node][byte]
        while node > _DEAD:
            node, n_pieces = failure[node], n_pieces + popped[node]
        return n_pieces if node == _LATER else 0

    def _insert(self, node: int, piece: bytes) -> int:
        for byte in piece:
            if byte not in self._edges[node]:
                self._edges[node][byte] = len(self._edges)
                self._edges.append({})
            node = self._edges[node][byte]
        return node

    def _link(self, parent: int, byte: int) -> tuple[int, int]:
        """Return the failure link and number of popped pieces for a non-terminal child node."""
        node = self._failure[parent]
        n_pieces = self._popped[parent]
        while node != _DEAD and byte not in self._edges[node]:
            node, n_pieces = self._failure[node], n_pieces + self._popped[node]
        return self._edges[node].get(byte, _DEAD), n_pieces


def count_tokens(docs: DataFrame, automaton: PieceAutomaton) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` per row, without a shuffle.

    Words are split on ASCII whitespace, and a word that cannot be tokenized counts as a single unknown token.
    Null or empty text has zero counts. Words and texts of any length are counted in full, in linear time.
    Null ids and duplicate rows are preserved. Other columns are ignored, and empty input produces empty output.
    """

    def compute_counts(texts: pa.Array) -> dict[str, np.ndarray]:
        words = Texts.of(texts).runs()
        unique_words, indices = words.distinct()
        n_pieces = np.fromiter(
            map(automaton.count, unique_words), np.int64, len(unique_words)
        )[indices]
        n_unknown = segment_sums(n_pieces == 0, words.bounds)
        return {
            "n_words": words.counts(),
            "n_tokens": segment_sums(n_pieces, words.bounds) + n_unknown,
            "n_unknown": n_unknown,
        }

    counts = measure_texts(
        "text", compute_counts, "n_words bigint, n_tokens bigint, n_unknown bigint"
    )
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")
