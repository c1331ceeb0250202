"""Licence detection using a positional inverted index of each notice's rarest words.

The first pass weights notice words by their inverse document frequency (IDF) over the full corpus. In the second,
each indexed word in a text votes for the start position of its notice. Positions with at least two votes are
verified by checking the notice's key phrases and the fraction of its IDF weight that matches in order.
"""

import string
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from casemart.llm.license_notices import FAMILY_PHRASES, Notice, standard_notices
from casemart.llm.texts import (
    Spans,
    Texts,
    group_offsets,
    byte_set,
    count_keys,
    expand_groups,
    measure_texts,
)

_WORD_BYTES = byte_set(
    (string.ascii_lowercase + string.digits).encode() + bytes(range(128, 256))
)
# Id shared by all out-of-vocabulary words, i.e. those not in any notice or phrase.
_OOV_ID = 0
_RESULT_SCHEMA = """
    n_words bigint,
    mentions array<struct<label: string, first_word: bigint>>,
    notices array<struct<label: string, first_word: bigint, last_word: bigint, score: double>>
"""


class _Lexicon:
    """Maps the words in the given phrases to integer ids starting at 1."""

    def __init__(self, phrases: Sequence[str]) -> None:
        self._words = _split_words(pa.array(["", *phrases])).strings().unique()
        self.size = len(self._words) + 1

    def read(self, texts: pa.Array) -> tuple[np.ndarray, Spans]:
        words = _split_words(texts)
        return (
            pc.index_in(words.strings(), self._words)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
            + 1,
            words,
        )

    def spell(self, phrase: str) -> np.ndarray:
        return self.read(pa.array([phrase]))[0]


class _NoticeIndex:
    """Inverted index with ``word -> (notice, position)`` postings for each notice's rarest words."""

    def __init__(
        self,
        notices: Sequence[Notice],
        lexicon: _Lexicon,
        idf: np.ndarray,
        min_score: float,
        slack: int,
    ):
        self._labels = [notice.label for notice in notices]
        self._templates = [lexicon.spell(notice.text) for notice in notices]
        if any(len(template) < 2 for template in self._templates):
            raise ValueError("a notice needs two words or more")
        self._key_phrases = [
            list(map(lexicon.spell, notice.key_phrases)) for notice in notices
        ]
        self._idf = idf
        self._min_score = min_score
        self._slack = slack
        postings = [
            (template[pos], i, pos)
            for i, template in enumerate(self._templates)
            for pos in self._rarest(template)
        ]
        word_ids, self._notice, self._position = (
            np.array(sorted(postings), np.int64).reshape(-1, 3).T
        )
        self._postings = np.bincount(word_ids, minlength=lexicon.size)

    def _rarest(self, template: np.ndarray) -> np.ndarray:
        """Return the fewest highest-IDF positions such that a text must match at least two to reach ``min_score``."""
        order = np.argsort(-self._idf[template], kind="stable")
        weights = self._idf[template][order] / self._idf[template].sum()
        max_single_hit_scores = weights[0] + 1 - np.cumsum(weights)
        return order[
            : max(2, np.count_nonzero(max_single_hit_scores >= self._min_score) + 1)
        ]

    def find(self, word_ids: np.ndarray, words: Spans) -> list[list[tuple]]:
        """Return each text's notice matches in order, dropping any contained in a longer or higher-scoring match."""
        verified = []
        for row, notice_id, start in self._candidates(word_ids, words).tolist():
            if match := self._verify(
                word_ids[words.bounds[row] : words.bounds[row + 1]], notice_id, start
            ):
                verified.append((row, self._labels[notice_id], *match))
        matches = [[] for _ in words.counts()]
        for row, label, first, last, score in sorted(
            verified, key=lambda m: (m[0], m[2], -m[3], -m[4], m[1])
        ):
            if not matches[row] or last > matches[row][-1][2]:
                matches[row].append((label, first, last, score))
        return matches

    def _candidates(self, word_ids: np.ndarray, words: Spans) -> np.ndarray:
        """Return the distinct (text, notice, start) votes that are supported by a second vote within ``slack`` words."""
        indexed_positions = np.flatnonzero(self._postings[word_ids])
        hit_idx, posting_offsets = expand_groups(
            self._postings[word_ids[indexed_positions]]
        )
        positions = indexed_positions[hit_idx]
        posting_idx = (
            group_offsets(self._postings)[word_ids[positions]] + posting_offsets
        )
        rows = np.searchsorted(words.bounds, positions, side="right") - 1
        votes = np.column_stack(
            [
                rows,
                self._notice[posting_idx],
                positions - words.bounds[rows] - self._position[posting_idx],
            ]
        )
        votes = votes[np.lexsort(votes.T[::-1])]
        deltas = np.diff(votes, axis=0)
        pair_idx = np.flatnonzero(
            ~deltas[:, :2].any(axis=1) & (deltas[:, 2] <= self._slack)
        )
        return np.unique(votes[np.concatenate([pair_idx, pair_idx + 1])], axis=0)

    def _verify(
        self, word_ids: np.ndarray, notice_id: int, start: int
    ) -> tuple[int, int, float] | None:
        template = self._templates[notice_id]
        slack = self._slack
        positions = np.arange(start - slack, start + len(template) + slack)
        region = np.where(
            (positions >= 0) & (positions < len(word_ids)),
            word_ids.take(positions, mode="clip"),
            _OOV_ID,
        )
        if not all(
            len(_find_phrase_starts(region, phrase))
            for phrase in self._key_phrases[notice_id]
        ):
            return None
        is_match = sliding_window_view(region, 2 * slack + 1) == template[:, None]
        matched_idx = np.flatnonzero(is_match.any(axis=1))
        score = min(
            self._idf[template[matched_idx]].sum() / self._idf[template].sum(), 1.0
        )
        shifts = np.arange(-slack, slack + 1)
        match_positions = (
            start
            + matched_idx
            + shifts[
                np.where(is_match[matched_idx], np.abs(shifts), slack + 1).argmin(
                    axis=1
                )
            ]
        )
        return (
            (int(match_positions.min()), int(match_positions.max()), float(score))
            if score >= self._min_score
            else None
        )


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[Notice] | None = None,
    phrases: Mapping[str, str] = FAMILY_PHRASES,
    min_score: float = 0.7,
    slack: int = 3,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``mentions`` of any of ``phrases``, and the matched ``notices`` for each row.

    Words are runs of ASCII letters, digits and non-ASCII characters, lowercased and indexed from 0. A notice matches
    when all its key phrases are present and words totalling at least ``min_score`` of its IDF weight occur within
    ``slack`` words of their expected positions. All overlapping mentions are reported; ties between notices for the
    same span are broken by label name.
    Null text is treated as empty, and there is no limit on text length or number of matches. Null ids and duplicate
    rows are preserved, other columns are ignored, and empty input yields empty output.
    """
    notices = standard_notices() if notices is None else notices
    lexicon = _Lexicon(
        [
            *phrases,
            *(
                text
                for notice in notices
                for text in (notice.text, *notice.key_phrases)
            ),
        ]
    )
    index = _NoticeIndex(
        notices, lexicon, _inverse_document_frequencies(docs, lexicon), min_score, slack
    )
    encoded_phrases = [
        (lexicon.spell(phrase), label) for phrase, label in phrases.items()
    ]

    def scan_batch(texts: pa.Array) -> dict[str, object]:
        word_ids, words = lexicon.read(texts)
        mentions = [[] for _ in range(len(texts))]
        rows = words.rows()
        for start, length, label in sorted(
            (start, len(p), label)
            for p, label in encoded_phrases
            for start in _find_phrase_starts(word_ids, p)
        ):
            if rows[start] == rows[start + length - 1]:
                mentions[rows[start]].append((label, start - words.bounds[rows[start]]))
        return {
            "n_words": words.counts(),
            "mentions": mentions,
            "notices": index.find(word_ids, words),
        }

    return docs.select(
        "doc_id", measure_texts("text", scan_batch, _RESULT_SCHEMA).alias("found")
    ).select("doc_id", "found.*")


def _inverse_document_frequencies(docs: DataFrame, lexicon: _Lexicon) -> np.ndarray:
    """Compute smoothed IDF over all documents. Each emits ``_OOV_ID`` once, so its count is the document total."""

    def extract_distinct_word_ids(batch: pa.RecordBatch) -> np.ndarray:
        word_ids, words = lexicon.read(batch["text"])
        doc_word_keys = np.unique(
            (words.rows() * lexicon.size + word_ids)[word_ids != _OOV_ID]
        )
        return np.concatenate(
            [doc_word_keys % lexicon.size, np.full(len(batch), _OOV_ID)]
        )

    doc_counts = np.zeros(lexicon.size)
    for word_id, count in count_keys(
        docs.select("text"), extract_distinct_word_ids
    ).collect():
        doc_counts[word_id] = count
    return 1 + np.log((doc_counts[_OOV_ID] + 1) / (doc_counts + 1))


def _split_words(texts: pa.Array) -> Spans:
    return Texts.of(pc.ascii_lower(texts)).runs(_WORD_BYTES)


def _find_phrase_starts(word_ids: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(
        word_ids[: max(len(word_ids) - len(phrase) + 1, 0)] == phrase[0]
    )
    for offset in range(1, len(phrase)):
        starts = starts[word_ids[starts + offset] == phrase[offset]]
    return starts
