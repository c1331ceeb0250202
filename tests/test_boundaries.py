"""Query boundary tests, with expected results calculated by hand independently of the reference SQL."""

import pytest

from casemart.plans.changes.audit import country_totals_as_known
from casemart.plans.countries.comparison import continent_rollup
from casemart.plans.geography.spread import map_grid_frames
from casemart.plans.quality.coordinates import misplaced_sites
from casemart.plans.quality.faults import frozen_counts, reporting_gaps
from casemart.plans.series.correlations import death_lag_correlation
from casemart.plans.series.incidence import country_rolling_incidence, epidemic_waves
from casemart.plans.series.totals import doubling_times, outbreak_milestones
from casemart.schemas import SITE_KEY
from tests.lakes import change, country, day, report, write_lake


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that assigns reports sequential uuids starting at 0 and runs a query on them."""

    def run_query(query, reports, **tables):
        observations = [{**row, "uuid": uuid} for uuid, row in enumerate(reports)]
        return query(spark, write_lake(tmp_path, observations=observations, **tables))

    return run_query


def series(counts_by_day, **columns):
    return [
        report(0, offset, count, **columns)
        for offset, count in dict(counts_by_day).items()
    ]


def date(offset):
    return day(offset).date()


def test_wave_requires_quarter_of_peak_and_ends_at_missing_week(run):
    # New cases by week: 100, 25, 24, 100, 100, missing, 30.
    waves = run(
        epidemic_waves,
        series({0: 0, 6: 100, 7: 125, 14: 149, 21: 249, 28: 349, 42: 379}),
    )
    assert sorted(waves.drop("country").collect()) == [
        (1, date(0), date(7), 125, date(0), 100),
        (2, date(21), date(28), 200, date(21), 100),
        (3, date(42), date(42), 30, date(42), 30),
    ]


def test_death_correlation_is_one_at_true_lag_and_null_without_two_varying_pairs(run):
    cases = [0, 10, 30, 70, 70]
    deaths = [0, 0, 0, 1, 3]
    reports = [
        report(0, offset, cases[offset], deaths=deaths[offset]) for offset in range(5)
    ]
    lags = {
        row.lag_days: (row.pairs, row.pearson_r)
        for row in run(death_lag_correlation, reports).collect()
    }
    assert sorted(lags) == list(range(29))
    assert lags[0] == (5, pytest.approx(136 / (4320 * 6.8) ** 0.5))
    assert lags[2] == (3, pytest.approx(1))
    assert (lags[4], lags[5], lags[28]) == ((1, None), (0, None), (0, None))


def test_seven_day_rolling_sum_drops_cases_on_eighth_day(run):
    reports = (
        series({0: 5, 1: 15, 8: 45})
        + series({0: 1}, country="Ulm")
        + series({0: 1}, country="ulm")
    )
    actual = run(
        country_rolling_incidence,
        reports,
        countries=[country(population=1000), country("Ulm", "1,200")],
    )
    assert sorted(actual.collect()) == [
        ("Ulm", date(0), 0, None, None),
        ("Velmorra", date(0), 0, 0.0, None),
        *[("Velmorra", date(offset), 10, 1000.0, None) for offset in range(1, 8)],
        ("Velmorra", date(8), 30, 3000.0, 3.0),
    ]


def test_milestone_threshold_is_inclusive_and_reported_once(run):
    actual = run(outbreak_milestones, series({0: 0, 1: 10, 2: 9, 3: 99, 6: 100})).drop(
        "country"
    )
    assert sorted(actual.collect()) == [
        (1, date(1), 10, None),
        (10, date(1), 10, 0),
        (100, date(6), 100, 5),
    ]


def test_gap_requires_seven_days_without_reports(run):
    sites = {1.0: (0, 7, 15, 22), 2.0: (15,), 3.0: (16,)}
    gaps = run(
        reporting_gaps,
        [
            report(0, offset, None, lat_=lat)
            for lat, days in sites.items()
            for offset in days
        ],
    )
    assert sorted(gaps.drop("country", "long_").collect()) == [
        (1.0, date(7), date(15), 7),
        (2.0, date(15), None, 7),
    ]


def test_grid_floors_coordinates_and_forward_fills_counts(run):
    reports = series({0: 1, 6: 4}, deaths=None) + series(
        {7: 10}, lat_=-5.0, long_=-80.0, deaths=2
    )
    reports += series({14: 3}, lat_=0.0, long_=-75.0) + series({0: 99}, lat_=90.5)
    assert sorted(run(map_grid_frames, reports).collect()) == [
        (-5, -80, date(6), 1, 4, 0),
        (-5, -80, date(13), 2, 14, 2),
        (-5, -80, date(20), 2, 14, 2),
        (0, -75, date(20), 1, 3, 0),
    ]


def test_as_of_total_decreases_when_peak_is_deleted_and_ignores_superseded_change(run):
    deletion = change(9, "delete", {"uuid": 1}, at=10.99)
    change_log = [deletion, deletion, change(5, "update", report(1, 1, 80), at=11)]
    change_log.append(change(12, "insert", report(7, lat_=3.0), at=13))
    actual = run(
        country_totals_as_known, series({0: 20, 1: 50}), observation_changes=change_log
    )
    assert sorted(actual.drop("country").collect()) == [
        (date(10), 1, 20),
        (date(11), 1, 20),
        (date(13), 2, 21),
    ]


def test_rollup_counts_population_once_and_rates_exclude_countries_without_population(
    run,
):
    reports = (
        series({0: 30, 1: 20}, deaths=2)
        + series({0: 10}, lat_=1.0)
        + series({0: 7}, country="Ulm")
    )
    countries = [
        country(population=1000),
        country("Ulm", "unknown"),
        country("Zed", 0, continent=None),
    ]
    assert set(
        run(
            continent_rollup,
            reports + series({0: 1}, country="Zed"),
            countries=countries,
        ).collect()
    ) == {
        ("country", "Aurendia", "Velmorra", 40, 2, 1000, 40_000.0),
        ("country", "Aurendia", "Ulm", 7, 0, None, None),
        ("country", None, "Zed", 1, 0, 0, None),
        ("continent", "Aurendia", None, 47, 2, 1000, 40_000.0),
        ("continent", None, None, 1, 0, 0, None),
        ("world", None, None, 48, 2, 1000, 40_000.0),
    }


def test_frozen_counts_require_four_equal_positive_values_then_jump_of_twenty(run):
    sites = [
        [5, 5, 5, 5, 25],
        [5, 5, 5, 25],
        [5, 5, 5, 5, 24],
        [0, 0, 0, 0, 25],
        [5, 5, 5, 5, 5],
    ]
    reports = [
        row
        for lat, counts in enumerate(sites)
        for row in series(enumerate(counts), lat_=float(lat))
    ]
    assert run(frozen_counts, reports).drop("country", "long_").collect() == [
        (0.0, 5, date(0), date(3), 4, 20)
    ]


def test_doubling_time_recovers_after_single_outlier(run):
    # The count on day 7 is a deliberate outlier that simulates a data entry error.
    counts = {
        offset: 100 * 2 ** (offset // 5) + offset % 5 * 20 * 2 ** (offset // 5)
        for offset in range(31)
    } | {7: 2**31 - 1}
    actual = {
        row.report_day: row[2:] for row in run(doubling_times, series(counts)).collect()
    }
    expected = {
        4: (180, None),
        5: (200, 5),
        7: (2**31 - 1, 1),
        8: (320, 5),
        12: (560, 6),
        30: (6400, 5),
    }
    assert {offset: actual[date(offset)] for offset in expected} == expected


def test_doubling_time_uses_only_earlier_days(run):
    actual = run(doubling_times, series({0: 400, 1: 150, 2: 299, 3: 300})).drop(
        "country", "report_day"
    )
    assert set(actual.collect()) == {(400, None), (150, None), (299, None), (300, 2)}


def test_detects_swapped_coordinates_using_nearest_site_in_same_country(run):
    sites = {
        "Small": [
            (48.0, 11.0),
            (48.5, 11.5),
            (47.5, 10.5),
            (11.25, 48.25),
            (0.0, 0.0),
            (95.0, 95.0),
            (-21.0, 55.5),
        ],
        "Wide": [
            (33.75, 106.5),
            (52.25, 91.5),
            (60.0, 30.0),
            (45.0, 170.0),
            (106.75, 33.75),
            (120.0, -40.0),
        ],
        "Twins": [(18.75, -12.25), (17.0, -11.0), (-12.25, 18.5)],
        "Alone": [(11.0, 48.0)],
        "Diagonal": [(30.0, 31.0), (31.0, 30.0)],
    }
    reports = [
        report(0, country=name, lat_=lat, long_=long)
        for name, coords in sites.items()
        for lat, long in coords
    ]
    assert sorted(
        run(misplaced_sites, reports).select(*SITE_KEY, "fault").collect()
    ) == [
        ("Small", 0.0, 0.0, "placeholder"),
        ("Small", 11.25, 48.25, "swapped"),
        ("Small", 95.0, 95.0, "out_of_range"),
        ("Twins", -12.25, 18.5, "swapped"),
        ("Wide", 106.75, 33.75, "swapped"),
        ("Wide", 120.0, -40.0, "out_of_range"),
    ]
