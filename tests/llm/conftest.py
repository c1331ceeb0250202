"""Shared corpus fixtures for the LLM operator tests."""

import pytest

from tests.lakes import read_rows
from tests.llm.documents import LEAKED_ITEM, make_edge_case_documents, write_corpus


@pytest.fixture(scope="session")
def mixed_corpus(tmp_path_factory, small_lake) -> str:
    """Combine the smallest sample corpus with the edge-case documents."""
    edge_case_docs = [
        {**row, "doc_id": 10**12 + row["doc_id"]} for row in make_edge_case_documents()
    ]
    return write_corpus(
        tmp_path_factory.mktemp("mixed"),
        documents=read_rows(small_lake, "documents") + edge_case_docs,
        labels=read_rows(small_lake, "labels"),
        benchmark=[
            *read_rows(small_lake, "benchmark"),
            {"item_id": -1, "text": LEAKED_ITEM},
        ],
    )


@pytest.fixture(scope="session")
def mixed_texts(mixed_corpus) -> dict[int, str | None]:
    return {row["doc_id"]: row["text"] for row in read_rows(mixed_corpus, "documents")}
