"""Test counts and tokeniser metrics against a Python reference, and quality bands against synthetic outliers."""

import math
import os
from collections import Counter

import pytest
import sentencepiece

from casemart.llm.queries import VOCABULARY_FILES, quality_verdicts
from tests.lakes import read_rows
from tests.llm.documents import (
    index_by_doc_id,
    make_document,
    generate_text,
    words_of,
    write_corpus,
)


@pytest.fixture(scope="module")
def verdicts(spark, mixed_corpus):
    return index_by_doc_id(quality_verdicts(spark, mixed_corpus))


def test_counts_and_base_rules_match_python_reference(verdicts, mixed_texts):
    for doc_id, text in mixed_texts.items():
        words = words_of(text)
        lines = [line for line in (text or "").split("\n") if words_of(line)]
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        n_repeated = len(
            {
                i + offset
                for i, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for offset in range(3)
            }
        )
        failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
        n_symbols = sum(character in "#*$%&|<>" for character in text or "")
        row = verdicts[doc_id]
        assert row[1:7] == (
            len(words),
            len("".join(words)),
            n_symbols,
            len(lines) - len(set(lines)),
            n_repeated,
            failed,
        )
        assert not (failed and row.kept)


def test_metrics_match_full_text_tokenisation(verdicts, mixed_texts):
    model = sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILES["piece"])
    )
    for doc_id, words in zip(mixed_texts, map(words_of, mixed_texts.values())):
        if words and max(map(len, words)) <= 256:
            tokens, row = model.encode(" ".join(words)), verdicts[doc_id]
            entropy = -sum(
                n / len(tokens) * math.log2(n / len(tokens))
                for n in Counter(tokens).values()
            )
            assert row.piece_chars_per_token == pytest.approx(
                len("".join(words)) / len(tokens)
            )
            assert row.piece_fallback_share == pytest.approx(
                sum(map(model.is_byte, tokens)) / len(tokens)
            )
            assert row.piece_token_entropy == pytest.approx(
                entropy / math.log2(min(max(len(tokens), 2), 256))
            )
            pairs = math.comb(len(tokens), 2)
            equal_pairs = sum(math.comb(n, 2) for n in Counter(tokens).values())
            assert row.piece_collision_entropy == pytest.approx(
                math.log2(max(pairs, 1) / max(equal_pairs, 1))
            )


def test_keeps_high_quality_documents_that_pass_base_rules(verdicts, mixed_corpus):
    high_quality = [
        verdicts[label["doc_id"]]
        for label in read_rows(mixed_corpus, "labels")
        if label["quality"]
    ]
    assert all(row.kept or row.base_failed for row in high_quality)


def test_rejects_low_quality_documents_that_pass_base_rules(spark, medium_lake):
    rows = index_by_doc_id(quality_verdicts(spark, medium_lake))
    low_quality = [
        rows[label["doc_id"]]
        for label in read_rows(medium_lake, "labels")
        if label["quality"] == 0
    ]
    assert sum(row.kept for row in low_quality) < 0.1 * sum(
        not row.base_failed for row in low_quality
    )


def test_uses_per_language_bands_with_wide_defaults_for_rare_languages(spark, tmp_path):
    def generate_fragmented_text(seed):
        return " ".join(
            generate_text(400, seed).replace(" ", "")[i : i + 2] + "qxzj"[i % 4]
            for i in range(0, 600, 3)
        )

    baseline = [make_document(i, generate_text(200, i)) for i in range(30)]
    baseline += [
        make_document(30 + i, generate_fragmented_text(i), "xx") for i in range(30)
    ]
    # All but the last of these texts are intentionally corrupted.
    outliers = [
        make_document(60, generate_fragmented_text(60)),
        make_document(61, generate_text(200, 61).replace(" ", " \U0001fae0 ", 30)),
        make_document(
            62, " ".join(f"{word} the the" for word in generate_text(100, 62).split())
        ),
        make_document(63, " ".join(chr(0x13000 + i) for i in range(100))),
        make_document(64, " / ".join(generate_text(200, 64).split())),
        make_document(65, generate_text(200, 65, "ru"), "ru"),
    ]
    rows = index_by_doc_id(
        quality_verdicts(spark, write_corpus(tmp_path, documents=baseline + outliers))
    )
    assert sorted(i for i, row in rows.items() if not row.kept) == [60, 61, 62, 63, 64]
    assert "collision_entropy" in rows[64].out_of_band
    for doc_id, metric in {
        60: "chars_per_token",
        61: "fallback",
        62: "entropy",
        63: "fallback",
    }.items():
        assert metric in rows[doc_id].out_of_band
    assert [rows[i].script for i in (0, 63, 65)] == ["latin", None, "cyrillic"]
