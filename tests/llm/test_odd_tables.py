"""Test that every operator handles nulls in any column, duplicate rows, column name collisions and empty input."""

import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from casemart import llm
from casemart.llm.decontamination import flag_contaminated
from casemart.llm.fertility import apply_quality_rules
from casemart.llm.language_id import fit_language_filters, identify_languages
from casemart.llm.language_model import score_texts, train_language_model
from casemart.llm.licenses import scan_licenses
from casemart.llm.mixing import cycled_weights, plan_mix
from casemart.llm.near_duplicates import group_near_duplicates
from casemart.llm.pii import find_personal_data, fit_span_classifier
from casemart.llm.quality_ranking import fit_labels, rank_documents
from casemart.llm.queries import VOCABULARY_FILES
from casemart.llm.token_counts import PieceAutomaton, count_tokens
from casemart.llm.vocabularies import load_vocabulary
from casemart.workspace import materialize
from corpus_pipeline import STAGES
from tests.llm.documents import (
    LEAKED_ITEM,
    make_document,
    make_edge_case_documents,
    generate_text,
    table,
    write_corpus,
)

ITEMS = [{"item_id": None, "text": LEAKED_ITEM}, {"item_id": 1, "text": None}]
LABELS = [
    {"doc_id": doc_id, "quality": quality}
    for doc_id, quality in [(1, 1), (1, 1), (-4, 0), (2, None), (None, 0)]
]
ROWS = [
    *make_edge_case_documents(),
    *[make_document(77, generate_text(60, 77))] * 3,
    make_document(None, generate_text(60, 78)),
    make_document(None, LEAKED_ITEM),
    dict.fromkeys(make_document(0, "")),
]
OPERATORS = {
    "decontamination": lambda docs: flag_contaminated(
        docs, table(docs.sparkSession, ITEMS, "benchmark")
    ),
    "token counts": lambda docs: count_tokens(
        docs, PieceAutomaton.from_word_pieces(["x", "##x"])
    ),
    "quality": lambda docs: rank_documents(
        docs, fit_labels(docs, table(docs.sparkSession, LABELS, "labels"))
    ),
    "licences": scan_licenses,
    "fertility": lambda docs: apply_quality_rules(
        docs, {"piece": load_vocabulary(VOCABULARY_FILES["piece"])}
    ),
    "near duplicates": group_near_duplicates,
    "personal data": lambda docs: find_personal_data(docs, fit_span_classifier(docs)),
    "mixing": lambda docs: plan_mix(docs, cycled_weights(docs, [2, 1]), 1.5),
    "language model": lambda docs: score_texts(
        docs, train_language_model(docs, table_bits=12)
    ),
    "languages": lambda docs: identify_languages(docs, fit_language_filters(docs)),
}


@pytest.fixture(scope="module")
def plain(spark):
    return materialize(table(spark, ROWS).coalesce(2))


@pytest.fixture(scope="module")
def crowded(plain):
    """Return ``plain`` with extra columns whose names collide with every column the operators create."""
    code = "".join(file.read_text() for file in Path(llm.__file__).parent.glob("*.py"))
    names = {*re.findall(r'(?:alias|withColumn)\("(\w+)"', code), "count"} - {
        *plain.columns
    }
    return materialize(
        plain.withColumns({name: F.lit("extra") for name in sorted(names)})
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_one_row_per_input_row_and_ignores_extra_columns(
    plain, crowded, name
):
    rows = OPERATORS[name](plain).collect()
    assert Counter(row["doc_id"] for row in rows) == Counter(
        row["doc_id"] for row in ROWS
    )
    assert sorted(map(repr, OPERATORS[name](crowded).collect())) == sorted(
        map(repr, rows)
    )
    empty_result = OPERATORS[name](materialize(plain.limit(0)))
    assert empty_result.collect() == [] and empty_result.columns == list(
        rows[0].asDict()
    )


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("language_id", [-1, -2, -3, -4, None]),
        ("near_dedup", [-5, 77, 77]),
        ("decontamination", [-10, None]),
        ("pii", []),
        ("mixing", [-1, -2, -3]),
    ],
)
def test_stage_drops_expected_rows_and_preserves_extra_columns(
    spark, crowded, tmp_path, stage, dropped
):
    data_dir = write_corpus(tmp_path, benchmark=ITEMS)
    run_stage = dict(STAGES)[stage]
    rows = run_stage(spark, crowded, data_dir).toArrow()
    assert Counter(row["doc_id"] for row in ROWS) - Counter(
        rows["doc_id"].to_pylist()
    ) == Counter(dropped)
    extra_columns = set(crowded.columns[5:]) - (
        {"copy"} if stage == "mixing" else set()
    )
    assert (
        set(rows.column_names) == set(crowded.columns)
        and rows.column_names[:5] == crowded.columns[:5]
    )
    assert {value for name in extra_columns for value in rows[name].to_pylist()} == {
        "extra"
    }
    assert run_stage(spark, materialize(crowded.limit(0)), data_dir).collect() == []


@pytest.mark.parametrize(
    "name",
    ["fertility", "near duplicates", "personal data", "language model", "languages"],
)
def test_operator_handles_invalid_utf8(spark, name):
    # Intentionally corrupt the texts by prepending invalid UTF-8 bytes.
    docs = table(
        spark,
        [
            make_document(i, f"{generate_text(80)} kim@example.org {i}")
            for i in range(2)
        ],
    )
    corrupted_docs = docs.withColumn(
        "text", F.concat(F.unhex(F.lit("C328FF20")).cast("string"), "text")
    )
    assert len(OPERATORS[name](corrupted_docs).collect()) == 2
