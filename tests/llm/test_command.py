"""Tests for the corpus query CLI."""

import pytest

from casemart.llm.__main__ import QUERIES, main
from tests.lakes import read_rows
from tests.llm.documents import write_corpus


@pytest.mark.parametrize("query", QUERIES)
def test_query_on_an_empty_corpus_writes_an_empty_table(spark, tmp_path, query):
    main(
        [
            query,
            "--lake",
            write_corpus(tmp_path),
            "--output",
            f"{tmp_path}/result.parquet",
        ]
    )
    assert read_rows(tmp_path, "result") == []
