"""End-to-end test of the corpus pipeline. The email address in the corpus is fictitious."""

import corpus_pipeline
from tests.llm.documents import (
    LEAKED_ITEM,
    make_document,
    generate_text,
    words_of,
    write_corpus,
)


def test_drops_bad_documents_redacts_pii_and_mixes_output(spark, tmp_path):
    clean_docs = [
        make_document(i, generate_text(50 + i, i, lang), lang)
        for i, lang in enumerate(["en", "de"] * 15)
    ]
    dirty_docs = [
        make_document(100, "12345 !!!"),
        make_document(101, generate_text(50, 101, "ru"), None),
        make_document(102, clean_docs[0]["text"]),
        make_document(103, clean_docs[1]["text"] + " ende", "de"),
        make_document(104, f"{generate_text(40, 104)} {LEAKED_ITEM}"),
        make_document(105, f"{generate_text(40, 105)} kim@example.org"),
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=clean_docs + dirty_docs,
        benchmark=[{"item_id": 0, "text": LEAKED_ITEM}],
    )
    mixed = corpus_pipeline.run(spark, data_dir)
    rows = mixed.collect()

    expected = {doc["doc_id"]: doc["text"] for doc in clean_docs} | {
        105: f"{generate_text(40, 105)} [EMAIL]"
    }
    assert mixed.columns == ["doc_id", "text", "lang", "source", "n_chars", "copy"]
    assert {(row.doc_id, row.text, row.n_chars) for row in rows} == {
        (i, text, len(text)) for i, text in expected.items()
    }
    assert sum(len(words_of(row.text)) for row in rows) == round(
        1.5 * sum(map(len, map(words_of, expected.values())))
    )
    assert {row["copy"] for row in rows} == {1, 2}
