"""Tests that the NumPy text kernels match plain Python string operations."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from casemart.llm import texts as kernels
from casemart.llm.texts import Texts, chunk_slices, count_keys
from tests.llm.documents import make_documents, table, words_of

TEXTS = st.lists(
    st.none() | st.text("aab \n\t\x00é\U0001f30b", max_size=40), min_size=1, max_size=8
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_and_hashes_match_python_tokenization(texts):
    words = Texts.of(pa.array(["skipped", *texts], pa.string())[1:]).runs()
    expected = [word.encode() for text in texts for word in words_of(text)]
    assert words.strings().to_pylist() == expected
    assert words.counts().tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_window_hashes_uniquely_identify_ngrams_within_text_boundaries(
    texts, window_size
):
    hashes, _ = Texts.of(pa.array(texts, pa.string())).runs().windows(window_size)
    expected = [
        tuple(words[i : i + window_size])
        for words in map(words_of, texts)
        for i in range(len(words))
    ]
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_chunks_cover_every_text_once_without_splitting_long_texts():
    lengths = np.array(
        [0, 10, 5 * kernels.CHUNK_BYTES, 3, *[kernels.CHUNK_BYTES // 3] * 7]
    )
    chunks = [lengths[chunk_slice] for chunk_slice in chunk_slices(lengths)]
    assert np.concatenate(chunks).tolist() == lengths.tolist()
    assert all(chunk[:-1].sum() < kernels.CHUNK_BYTES for chunk in chunks)


def test_key_counts_are_exact_with_frequent_flushes(spark, monkeypatch):
    monkeypatch.setattr(kernels, "_TALLY_ROWS", 8)
    monkeypatch.setattr(kernels, "CHUNK_BYTES", 256)
    texts = ["x" * (i * i % 37) for i in range(500)]
    counts = count_keys(
        table(spark, make_documents(texts)),
        lambda batch: kernels.byte_lengths(batch["text"]).astype(np.int64),
    )
    assert dict(counts.collect()) == Counter(map(len, texts))
