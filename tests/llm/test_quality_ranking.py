"""Tests that quality ranking generalises to held-out documents without data leakage."""

import zlib

import numpy as np
import pytest

from casemart.llm.logistic_loss import fit_logistic, sigmoid
from casemart.llm.quality_ranking import fit_labels, fit_preferences, rank_documents
from casemart.llm.queries import quality_scores
from tests.comparing import assert_same_rows
from tests.lakes import read_rows
from tests.llm.documents import (
    index_by_doc_id,
    make_documents,
    generate_text,
    table,
    write_corpus,
)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_predicts_held_out_labels_and_thresholds_at_exact_quantile(spark, medium_lake):
    rows = index_by_doc_id(quality_scores(spark, medium_lake))
    assert all(
        row.held_out == is_held_out(i) and row.predicted == (row.score >= 0.3)
        for i, row in rows.items()
    )
    labels = [
        label
        for label in read_rows(medium_lake, "labels")
        if is_held_out(label["doc_id"])
    ]
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    rows[row["doc_id"]].predicted == quality
                    for row in labels
                    if row["quality"] == quality
                ]
            )
            > 0.85
        )
    threshold = np.quantile([row.strength for row in rows.values()], 0.1)
    assert all(
        row.kept == (row.strength >= threshold) and 0 <= row.score <= 1
        for row in rows.values()
    )


def test_scores_ignore_held_out_labels_language_and_source(spark, small_lake, tmp_path):
    labels = read_rows(small_lake, "labels")
    labels = [
        {**row, "quality": row["quality"] ^ is_held_out(row["doc_id"])}
        for row in labels
    ]
    documents = [
        {**row, "lang": None, "source": None}
        for row in read_rows(small_lake, "documents")
    ]
    modified_lake = write_corpus(tmp_path, documents=documents, labels=labels)
    assert_same_rows(
        quality_scores(spark, modified_lake), quality_scores(spark, small_lake)
    )


def test_preferences_between_adjacent_grades_rank_unseen_documents(spark):
    # The texts are deliberately corrupted; higher grades get more noise.
    docs = table(
        spark,
        make_documents(
            generate_text(100, i).replace(" ", " ## ", 20 * (i % 5)) for i in range(100)
        ),
    )
    pairs = [(i, i + 1) for i in range(80) if i % 5 < 4] + [(None, 1), (1, 777)]
    ranker = fit_preferences(
        docs, spark.createDataFrame(pairs, "winner bigint, loser bigint")
    )
    rows = index_by_doc_id(rank_documents(docs, ranker, drop_share=0.2))
    assert [
        i % 5 for i in sorted(range(80, 100), key=lambda i: -rows[i].strength)
    ] == sorted([*range(5)] * 4)
    assert {i % 5 for i, row in rows.items() if not row.kept} == {4}


def test_single_class_labels_give_equal_scores_and_keep_all_documents(spark):
    docs = table(spark, make_documents([generate_text(50), "!!!", None]))
    ranker = fit_labels(
        docs, table(spark, [{"doc_id": 0, "quality": 1}, {"doc_id": 1}], "labels")
    )
    (row,) = rank_documents(docs, ranker).drop("doc_id").distinct().collect()
    assert row.strength == 0 and row.score > 0.5 and row.kept


def test_logistic_fit_recovers_known_weights():
    features = np.random.default_rng(0).normal(size=(200, 3))
    weights = np.array([2.0, -1.0, 0.0])
    assert fit_logistic(
        features, sigmoid(features @ weights), counts=1e6
    ) == pytest.approx(weights, abs=1e-3)
