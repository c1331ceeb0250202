"""Validate the queries and their reference SQL against hand-calculated results for 13 reports."""

import datetime as dt

import pytest

from casemart.plans.countries.correlations import population_correlation
from casemart.plans.exploration.charts import country_monthly_trend
from casemart.plans.exploration.rankings import country_totals_ranked, top_countries
from casemart.plans.warehouse import modelling
from casemart.plans.warehouse.keys import star_join_checked
from casemart.schemas import COUNT_COLUMNS, SITE_KEY
from tests.lakes import country, write_lake

REGIONS = {
    "Aurum": "Western Sea",
    "Vidra": "Western Sea",
    "Ecla": "Amber Coast",
    "UL": "Amber Coast",
}
REPORTS = {
    1: (("Aurum", -33.9, 151.2), "2020-01-22", (0, 0, 0, 0)),
    2: (("Aurum", -33.9, 151.2), "2020-02-28", (10, 1, 2, 7)),
    3: (("Aurum", -33.9, 151.2), "2020-02-29", (8, 1, 3, 4)),
    4: (("Aurum", -33.1, 151.8), "2020-02-29", (5, 0, 0, 5)),
    5: (("Vidra", 14.1, 108.3), "2020-01-23", (2, 0, 0, 2)),
    6: (("Vidra", 14.1, 108.3), "2020-02-29", (16, 0, 16, 0)),
    7: (("Vidra", 14.1, 108.3), "2021-01-05", (40, 3, 30, 7)),
    8: (("Ecla", -0.7, -78.2), "2020-02-29", (3, 0, 0, 3)),
    9: (("Ecla", -0.7, -78.2), "2020-03-01", (0, 0, 4, 0)),
    10: (("UL", 40.0, -100.0), "2020-02-29", (70, 1, 7, 62)),
    11: (("Vidra", None, None), "2020-02-29", (9, 0, 0, 9)),
    12: (("Ecla", -0.7, -78.2), "2020-03-02", (None, 0, 0, 0)),
    13: (("Ecla", -0.7, -78.2), "2020-03-03", (None, 0, 0, -1)),
}


@pytest.fixture(scope="module")
def lake(tmp_path_factory):
    observations = [
        {
            "uuid": uuid,
            "report_date": dt.datetime.fromisoformat(report_date),
            "who_region": REGIONS[site[0]],
        }
        | dict(zip((*SITE_KEY, *COUNT_COLUMNS), (*site, *counts)))
        for uuid, (site, report_date, counts) in REPORTS.items()
    ]
    countries = [country(name, 1000) for name in ("Aurum", "Ecla", "Ulmark", "Vidra")]
    return write_lake(
        tmp_path_factory.mktemp("worked"),
        observations=observations,
        countries=countries,
    )


def test_drops_reports_without_cases_but_keeps_negative_counts(spark, lake):
    retained_uuids = {
        row.uuid for row in modelling.reports_with_cases(spark, lake).collect()
    }
    assert REPORTS.keys() - retained_uuids == {1, 9, 12}


def test_facts_exclude_unmatched_country_and_share_location_keys(spark, lake):
    uuids_by_location_key = {
        "au-33151": (2, 3, 4),
        "vi14108": (5, 6, 7),
        "ec0-78": (8, 13),
        None: (11,),
    }
    actual = dict(
        modelling.fact_table(spark, lake).select("uuid", "pop_loc_id").collect()
    )
    assert actual == {
        uuid: key for key, uuids in uuids_by_location_key.items() for uuid in uuids
    }


def test_dimensions_contain_only_members_with_facts(spark, lake):
    date_ids = sorted(row.date_id for row in modelling.dim_date(spark, lake).collect())
    assert date_ids == ["20200123", "20200228", "20200229", "20200303", "20210105"]
    assert sorted(modelling.dim_who_region(spark, lake).collect()) == [
        ("amb", "Amber Coast"),
        ("wes", "Western Sea"),
    ]
    assert (
        modelling.dim_location(spark, lake).count(),
        modelling.dim_population(spark, lake).count(),
    ) == (5, 4)


def test_plain_join_would_duplicate_three_facts_and_drop_one(spark, lake):
    joined_rows = dict(
        star_join_checked(spark, lake).select("uuid", "joined_rows").collect()
    )
    assert joined_rows == {2: 2, 3: 2, 4: 2, 5: 1, 6: 1, 7: 1, 8: 1, 11: 0, 13: 1}


def test_totals_sum_peaks_and_not_latest_counts(spark, lake):
    expected = [(1, "UL", 70), (2, "Vidra", 40), (3, "Aurum", 15), (4, "Ecla", 3)]
    assert top_countries(spark, lake).collect() == expected
    assert (
        country_totals_ranked(spark, lake)
        .select("place", "country", "confirmed")
        .collect()
        == expected
    )


def test_monthly_trend_groups_same_month_across_years(spark, lake):
    assert country_monthly_trend(spark, lake, "Vidra").collect() == [
        ("01", 40, 3, 30),
        ("02", 16, 0, 16),
    ]


def test_correlation_is_null_for_constant_population(spark, lake):
    assert population_correlation(spark, lake).collect() == [(3, None)]
