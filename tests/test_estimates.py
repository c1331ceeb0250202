"""Tests that sketches stay within their error bounds and samples are exact in size, unbiased and reproducible."""

import math

import numpy as np
import pytest

from casemart.plans.exploration.charts import explore_cleaned_files
from casemart.plans.exploration.profiles import approx_quartiles, approx_reporting_sites
from casemart.plans.exploration.sampling import stratified_site_sample
from casemart.schemas import COUNT_COLUMNS, SITE_KEY
from casemart.sources.lake import read_observations
from tests.comparing import as_pandas, assert_same_rows, select
from tests.lakes import read_rows, report, write_lake

LAKES = ["large_lake", "awkward_lake", "empty_lake"]


@pytest.mark.parametrize("lake", LAKES)
def test_approx_quartiles_are_within_rank_error_bound(spark, request, lake):
    data_dir = request.getfixturevalue(lake)
    unpivoted = f"observations UNPIVOT (x FOR measure IN ({', '.join(COUNT_COLUMNS)}))"
    groups = select(
        f"SELECT who_region, measure, list(x ORDER BY x) AS xs FROM {unpivoted} GROUP BY ALL",
        data_dir,
    )
    exact = {
        (row["who_region"], row["measure"]): np.array(row["xs"])
        for row in groups.to_pylist()
    }
    actual = approx_quartiles(spark, data_dir).collect()
    assert len(actual) == len(exact)
    for row in actual:
        values = exact[row.who_region, row.measure]
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for quantile, value in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            ranks = np.flatnonzero(values == value) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= len(values) / 1000 + 1
            )


@pytest.mark.parametrize("lake", LAKES)
def test_estimated_site_counts_are_within_five_percent(spark, request, lake):
    data_dir = request.getfixturevalue(lake)
    counts_sql = """
        SELECT who_region, date_trunc('month', report_day)::DATE AS month_start, count(*) AS reports,
               count(DISTINCT row(country, lat_, long_)) AS sites
        FROM sited WHERE who_region IS NOT NULL AND report_day IS NOT NULL
        GROUP BY CUBE (who_region, month_start) HAVING reports > 0
    """
    exact = {
        (row["who_region"], row["month_start"]): row
        for row in select(counts_sql, data_dir).to_pylist()
    }
    actual = approx_reporting_sites(spark, data_dir).collect()
    assert len(actual) == len(exact)
    for row in actual:
        expected = exact[row.who_region, row.month_start]
        assert row.reports == expected["reports"]
        assert row.sites == pytest.approx(expected["sites"], rel=0.05)


@pytest.mark.parametrize("lake", ["medium_lake", "awkward_lake", "empty_lake"])
def test_samples_ten_percent_of_sites_per_country_with_complete_series(
    spark, request, tmp_path, lake
):
    data_dir = request.getfixturevalue(lake)
    sample = stratified_site_sample(spark, data_dir, out_dir=str(tmp_path))
    all_sites = select(
        "SELECT country, lat_, long_, count(*) AS reports FROM sited GROUP BY ALL",
        data_dir,
    )
    assert_same_rows(sample.select(*SITE_KEY, "reports"), all_sites)
    for _, sites in as_pandas(sample).groupby("country"):
        assert sites["chosen"].sum() == math.ceil(len(sites) / 10)
        assert (sites["weight"] == len(sites) / sites["chosen"].sum()).all()
    written = (
        read_observations(spark, str(tmp_path))
        .groupBy(*SITE_KEY)
        .count()
        .toDF(*SITE_KEY, "reports")
    )
    assert_same_rows(written, sample.where("chosen").select(*SITE_KEY, "reports"))


def test_sample_depends_on_seed_but_not_row_order_or_location(
    spark, tmp_path, like_a_cluster
):
    rows = [report(site, lat_=float(site)) for site in range(2000)]

    def sample_latitudes(name, observations, seed):
        sample = stratified_site_sample(
            spark, write_lake(tmp_path / name, observations=observations), seed=seed
        )
        return {row.lat_ for row in sample.where("chosen").collect()}

    baseline = sample_latitudes("first", rows, seed=1)
    assert sample_latitudes("reversed", rows[::-1], seed=1) == baseline
    assert len(sample_latitudes("reseeded", rows, seed=2) & baseline) < 40
    assert np.histogram(list(baseline), bins=4, range=(0, 2000))[0] == pytest.approx(
        [50] * 4, abs=20
    )


def test_explore_cleaned_files_writes_profile(spark, awkward_lake, tmp_path):
    explore_cleaned_files(spark, awkward_lake, out_dir=str(tmp_path))
    source_pdf = select(
        "SELECT * EXCLUDE (file_name, line_id, report_date) FROM load_rows",
        awkward_lake,
    ).to_pandas()
    non_null_counts = {
        row["column_name"]: row["non_null"]
        for row in read_rows(tmp_path, "column_profile")
    }
    assert (
        len(non_null_counts) == 10
        and source_pdf.count().to_dict().items() <= non_null_counts.items()
    )
    summaries = read_rows(tmp_path, "numeric_summary")
    assert len(summaries) == 7
    for name, *stats in map(dict.values, summaries):
        assert stats == pytest.approx(
            source_pdf[name].astype(float).describe().to_list()
        )
