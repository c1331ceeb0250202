"""Tests for range-based numbering and exact quantiles against pandas, with a skewed group spanning most partitions."""

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from casemart.operators import ordering
from casemart.operators.profiling import describe_numbers
from casemart.operators.relational import drop_columns
from casemart.workspace import materialize
from tests.comparing import as_pandas

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture(scope="module")
def rows(spark):
    """Return rows with non-contiguous keys: group 0 holds two thirds, one group is null, and most scores tie."""
    group = F.when(F.col("id") % 3 > 0, 0).when(F.col("id") % 7 > 0, F.col("id") % 40)
    score = F.greatest(F.pmod(F.xxhash64("id"), 50) - 30, F.lit(-1))
    key = F.col("id") * 11
    return spark.range(-500, 2500, 1, 5).select(
        key.alias("key"), group.alias("team"), score.alias("score")
    )


def collect_sorted_by_key(df):
    return as_pandas(df).sort_values("key", ignore_index=True)


def test_number_rows_has_no_gaps(rows):
    assert collect_sorted_by_key(ordering.number_rows(rows, ["key"], "n"))[
        "n"
    ].to_list() == list(range(1, 3001))


def test_number_rows_is_deterministic_across_task_retries(rows):
    def fail_on_first_attempt(batches):
        yield from batches
        task_context = TaskContext.get()
        if task_context.attemptNumber() == 0 and task_context.partitionId() % 2:
            raise RuntimeError("executor lost")

    flaky_df = rows.mapInArrow(fail_on_first_attempt, rows.schema)
    assert collect_sorted_by_key(ordering.number_rows(flaky_df, ["key"], "n"))[
        "n"
    ].to_list() == list(range(1, 3001))
    assert materialize(flaky_df).count() == 3000


def test_number_rows_restarts_in_each_group(rows):
    result = collect_sorted_by_key(
        ordering.number_rows(rows, [F.desc("key")], "n", within=["team"])
    )
    assert (
        result["n"]
        == result.groupby("team", dropna=False).cumcount(ascending=False) + 1
    ).all()


def test_running_sums_accumulate_across_range_partitions(rows):
    overall = collect_sorted_by_key(
        ordering.running_sums(rows, ["key"], {"sum": F.col("score")})
    )
    assert (overall["sum"] == overall["score"].cumsum()).all()
    grouped = collect_sorted_by_key(
        ordering.running_sums(rows, ["key"], {"sum": F.col("score")}, within=["team"])
    )
    assert (
        grouped["sum"] == grouped.groupby("team", dropna=False)["score"].cumsum()
    ).all()


@pytest.mark.parametrize(
    ("places", "method"),
    [(ordering.shared_places, "min"), (ordering.average_places, "average")],
)
def test_ranking_handles_ties_across_range_partitions(rows, places, method):
    result = collect_sorted_by_key(places(rows, "score", key="key", within=["team"]))
    assert (
        result["place"]
        == result.groupby("team", dropna=False)["score"].rank(method, ascending=False)
    ).all()


@pytest.mark.parametrize(
    ("start", "stop"), [(0, 5), (50, 100), (2990, 3010), (7, 7), (9, 3), (2500, 10**9)]
)
def test_paginate_matches_python_slicing(rows, start, stop):
    result = collect_sorted_by_key(
        ordering.paginate(rows, ["key"], start, stop, "position")
    )
    assert (
        list(zip(result["position"], result["key"]))
        == list(enumerate(range(-5500, 27500, 11)))[start:stop]
    )


def test_paginate_rejects_negative_positions(rows):
    with pytest.raises(ValueError, match="negative"):
        ordering.paginate(rows, ["key"], -1, 5, "position")


def test_dropping_an_unknown_column_fails(rows):
    with pytest.raises(ValueError, match="province"):
        drop_columns(rows, "team", "province")


def test_quartiles_interpolate(spark):
    summary = describe_numbers(
        spark.createDataFrame([(1,), (2,), (3,), (10,)], "x int")
    ).first()
    assert tuple(summary)[1:] == pytest.approx((4, 4, 4.082483, 1, 1.75, 2.5, 4.75, 10))


def test_quartiles_are_exact_for_clustered_values_at_any_scale(spark):
    rng = np.random.default_rng(1)
    input_pdf = pd.DataFrame(
        {
            "dense_ids": 10**15 + rng.permutation(4002),
            "tiny": rng.normal(size=4002) * 10.0 ** rng.integers(-30, 0, 4002),
            "hot_value": np.where(
                rng.random(4002) < 0.4, 7, rng.integers(-(2**31), 2**31, 4002)
            ),
            "half_missing": np.where(
                rng.random(4002) < 0.5, np.nan, rng.normal(size=4002)
            ),
        }
    )
    summary = as_pandas(describe_numbers(spark.createDataFrame(input_pdf))).set_index(
        "column_name"
    )
    expected = input_pdf.quantile([0.25, 0.5, 0.75]).T
    np.testing.assert_allclose(
        summary.loc[expected.index, ["p25", "p50", "p75"]], expected, rtol=4e-16
    )
