"""Test language identification on held-out texts and the correction for Bloom filter false positives."""

import random
import zlib

import numpy as np
import pytest

from casemart.llm import language_id
from casemart.llm.language_id import (
    LanguageFilters,
    fit_language_filters,
    identify_languages,
    filter_by_language_score,
)
from casemart.llm.queries import document_languages
from tests.comparing import assert_same_rows
from tests.lakes import read_rows
from tests.llm.documents import (
    index_by_doc_id,
    make_document,
    make_documents,
    generate_text,
    table,
    write_corpus,
)


def is_held_out(doc):
    return zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        make_document(i, generate_text(300, i, lang), lang)
        for i, lang in enumerate(["en", "en", "de"] * 5)
    ]
    return fit_language_filters(table(spark, rows))


def test_predicts_held_out_languages_without_label_leakage(
    spark, medium_lake, tmp_path
):
    docs = read_rows(medium_lake, "documents")
    predictions = document_languages(spark, medium_lake)
    rows = index_by_doc_id(predictions)
    assert all(
        rows[doc["doc_id"]].held_out == is_held_out(doc)
        and 0 <= rows[doc["doc_id"]].score <= 1
        for doc in docs
    )
    assert (
        np.mean(
            [
                rows[doc["doc_id"]].lang_pred == doc["lang"]
                for doc in docs
                if is_held_out(doc)
            ]
        )
        > 0.98
    )
    mislabelled = [{**doc, "lang": "xx"} if is_held_out(doc) else doc for doc in docs]
    assert_same_rows(
        document_languages(spark, write_corpus(tmp_path, documents=mislabelled)),
        predictions,
    )


def test_handles_short_uppercase_unknown_script_and_non_alphabetic_texts(
    spark, filters
):
    texts = [
        generate_text(3, 99, "de"),
        generate_text(20, 99).upper(),
        "北京",
        None,
        "",
        "12 € \U0001f30b",
    ]
    docs = table(spark, make_documents(texts))
    rows = index_by_doc_id(identify_languages(docs, filters))
    assert [rows[i].lang_pred for i in range(6)] == [
        "de",
        "en",
        "en",
        "und",
        "und",
        "und",
    ]
    assert min(rows[0].score, rows[1].score) > 0.7 and {
        rows[i].score for i in range(2, 6)
    } == {0}
    assert sorted(index_by_doc_id(filter_by_language_score(docs, filters))) == [0, 1]


def test_corrects_for_false_positives_in_saturated_filter(spark, filters):
    noise = (np.random.default_rng(0).random(filters.cells.shape) < 0.9).astype(
        np.uint8
    )
    saturated = LanguageFilters(
        [*filters.languages, "noise"], filters.cells | noise << 2
    )
    assert saturated.false_positive_rates()[2] == pytest.approx(0.9**3, rel=0.01)
    row = identify_languages(
        table(
            spark,
            make_documents(
                [f"{generate_text(400, 99)} {generate_text(300, 99, 'ru')}"]
            ),
        ),
        saturated,
    ).first()
    assert row.lang_pred == "en" and row.score < 0.9**3


def test_supports_more_than_eight_languages(spark):
    rng = random.Random(0)
    alphabets = {
        f"l{i}": [chr(0x4E00 + 64 * i + letter) for letter in range(6)] + [" "]
        for i in range(19)
    }
    rows = [
        make_document(i, "".join(rng.choices(alphabets[lang], k=500)), lang)
        for i, lang in enumerate([*alphabets] * 2)
    ]
    predictions = identify_languages(
        table(spark, rows[19:]), fit_language_filters(table(spark, rows[:19]))
    )
    assert [row.lang_pred for row in predictions.orderBy("doc_id").collect()] == list(
        alphabets
    )


def test_untrained_filters_predict_und_and_drop_only_non_alphabetic_texts(spark):
    docs = table(
        spark, [make_document(0, generate_text(9), None), make_document(1, "123", "en")]
    )
    untrained_filters = fit_language_filters(docs)
    assert (
        identify_languages(docs, untrained_filters).drop("doc_id").collect()
        == [("und", 0)] * 2
    )
    assert list(index_by_doc_id(filter_by_language_score(docs, untrained_filters))) == [
        0
    ]


def test_raises_on_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_filters(
            table(spark, [make_document(0, "a", lang) for lang in "xyz"])
        )
