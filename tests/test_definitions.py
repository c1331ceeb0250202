"""Tests that every query with reference SQL returns exactly the same rows as that SQL."""

import re
from functools import partial
from pathlib import Path

import pytest

import casemart
from casemart.definitions import sql_file_path
from casemart.queries import all_queries
from casemart.workspace import run_concurrently
from tests.comparing import assert_same_rows, run_reference_sql
from tests.plans import get_physical_plan

QUERIES_WITH_REFERENCE_SQL = {
    name: query
    for name, query in all_queries().items()
    if sql_file_path(query).exists()
}


@pytest.fixture(scope="module", params=list(QUERIES_WITH_REFERENCE_SQL))
def query(request):
    return QUERIES_WITH_REFERENCE_SQL[request.param]


@pytest.fixture(scope="module")
def results(spark, query, small_lake, awkward_lake, empty_lake):
    """Return the query's physical plan and rows for each lake, running all three concurrently in one session."""

    def run_query(data_dir):
        result = query(spark, data_dir)
        return data_dir, (get_physical_plan(result), result.toArrow())

    return dict(
        run_concurrently(
            spark,
            [
                partial(run_query, lake)
                for lake in (small_lake, awkward_lake, empty_lake)
            ],
        )
    )


@pytest.mark.parametrize("lake", ["small_lake", "awkward_lake", "empty_lake"])
def test_query_matches_reference_sql(request, query, results, lake):
    data_dir = request.getfixturevalue(lake)
    _, rows = results[data_dir]
    assert_same_rows(rows, run_reference_sql(query, data_dir))


def test_query_returns_rows_for_edge_case_data(results, awkward_lake):
    _, rows = results[awkward_lake]
    assert rows.num_rows > 0


def test_plan_has_no_cross_join_or_row_at_a_time_python_udf(results, small_lake):
    plan, _ = results[small_lake]
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )


def test_every_sql_file_belongs_to_a_query():
    package_root = Path(casemart.__file__).parent
    sql_files = {
        file
        for package in ("plans", "streaming")
        for file in package_root.glob(f"{package}/**/*.sql")
    }
    assert sql_files == {
        sql_file_path(query) for query in QUERIES_WITH_REFERENCE_SQL.values()
    }
