"""Helpers for comparing Spark results with DuckDB reference queries over the same lake."""

from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from casemart.definitions import sql_for, with_shared_ctes
from casemart.operators.star import DIMENSIONS, FACT_COLUMNS, FACT_TABLE
from casemart.schemas import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB with the lake's tables registered as views."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def select(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement that references the shared CTEs."""
    return run_sql(with_shared_ctes(statement), data_dir)


def run_reference_sql(query: Callable, data_dir: str) -> pa.Table:
    """Run the reference SQL for ``query`` and return its result."""
    return run_sql(sql_for(query), data_dir)


def as_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas with the same dtypes as ``select(...).to_pandas()``."""
    return df.toArrow().to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    actual, expected = (_sort_rows(table) for table in (actual, expected))
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        np.testing.assert_array_equal(
            actual_col.is_null(), expected_col.is_null(), err_msg=f"nulls of {name}"
        )
        if pa.types.is_float64(actual_col.type):
            np.testing.assert_allclose(
                actual_col.drop_null(),
                expected_col.drop_null(),
                rtol=1e-9,
                atol=1e-8,
                err_msg=name,
            )
        else:
            np.testing.assert_array_equal(
                actual_col.drop_null(), expected_col.drop_null(), err_msg=name
            )


def assert_star_matches_full_build(
    read_table: Callable[[str], DataFrame], data_dir: str, facts: str = "facts"
) -> None:
    """Assert that the five tables returned by ``read_table`` match a full build from the SQL relation ``facts``."""
    table_columns = {FACT_TABLE: FACT_COLUMNS} | {
        dimension.name: dimension.columns for dimension in DIMENSIONS
    }
    for name, columns in table_columns.items():
        assert_same_rows(
            read_table(name),
            select(f"SELECT DISTINCT {', '.join(columns)} FROM {facts}", data_dir),
        )


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_keys = [
        (field.name, "ascending")
        for field in table.schema
        if not pa.types.is_float64(field.type)
    ]
    return table.take(pc.sort_indices(table, sort_keys))
