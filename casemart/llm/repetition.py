"""Within-document repetition metrics. Words and lines are compared by their 64-bit hashes."""

import numpy as np

from casemart.llm.texts import Spans, Texts, byte_set, mix64, segment_sums

_NOT_LINE_FEED = ~byte_set(b"\n")


def count_repeated_lines(texts: Texts, words: Spans) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    lines = texts.runs(_NOT_LINE_FEED)
    has_word = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    is_duplicate = np.ones(len(has_word), bool)
    is_duplicate[
        np.unique(_salt_by_text(lines.hashes(), lines), return_index=True)[1]
    ] = False
    return segment_sums(has_word & is_duplicate, lines.bounds)


def count_repeated_words(words: Spans, ngram_size: int) -> np.ndarray:
    """Count the words in each text that are covered by a repeated n-gram, including its first occurrence."""
    hashes, words_remaining = words.windows(ngram_size)
    starts = np.flatnonzero(words_remaining >= ngram_size)
    keys = _salt_by_text(hashes, words)[starts]
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    duplicate_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_covered = np.zeros(len(hashes), bool)
    for offset in range(ngram_size):
        is_covered[duplicate_starts + offset] = True
    return segment_sums(is_covered, words.bounds)


def _salt_by_text(hashes: np.ndarray, spans: Spans) -> np.ndarray:
    return hashes + mix64(spans.rows().astype(np.uint64))
