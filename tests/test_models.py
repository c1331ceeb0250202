"""Tests for model fits against grid search and ground truth, and for forecasts against held-out data."""

import datetime as dt

import numpy as np
import pytest

from casemart.operators import kmeans
from casemart.operators import logistic as logistic_fitting
from casemart.plans.models.curves import curve_shape_clusters, growth_curve_fit
from casemart.plans.models.expectations import population_regression
from casemart.plans.models.forecast import weekly_case_forecast
from casemart.plans.models.nowcast import nowcast_recent_totals
from casemart.plans.models.reproduction import (
    reproduction_number,
    serial_interval_weights,
)
from casemart.schemas import SITE_KEY
from tests.comparing import as_pandas, assert_same_rows, select
from tests.lakes import change, country, day, read_rows, report, write_lake

MODELS = [
    growth_curve_fit,
    curve_shape_clusters,
    population_regression,
    weekly_case_forecast,
    reproduction_number,
    nowcast_recent_totals,
]
LAKES = ["medium_lake", "awkward_lake"]


def write_series_lake(lake_dir, **sites):
    """Write a lake with one site per keyword argument, using its value as the daily cumulative counts."""
    readings = [
        (name, offset, int(count))
        for name, counts in sites.items()
        for offset, count in enumerate(counts)
    ]
    return write_lake(
        lake_dir,
        observations=[
            report(i, offset, n, country=name)
            for i, (name, offset, n) in enumerate(readings)
        ],
    )


@pytest.mark.parametrize("model", MODELS, ids=lambda model: model.__name__)
def test_empty_input_returns_no_rows_with_same_schema(
    spark, empty_lake, small_lake, model
):
    empty_df = model(spark, empty_lake)
    assert empty_df.collect() == []
    assert empty_df.dtypes == model(spark, small_lake).dtypes


def logistic(t, rate, midpoint):
    return 1 / (1 + np.exp(-np.clip(rate * (t - midpoint), -300, 300)))


def grid_search_min_rmse(t, y):
    min_mse = np.inf
    for rate in np.geomspace(0.001, 1, 40):
        curves = logistic(
            t, rate, np.arange(-365, t[-1] + 365, min(10, 0.3 / rate))[:, None]
        )
        final_sizes = np.clip(curves @ y / (curves**2).sum(axis=1), 0, 10 * y.max())
        min_mse = min(
            min_mse, ((final_sizes[:, None] * curves - y) ** 2).mean(axis=1).min()
        )
    return np.sqrt(min_mse)


@pytest.fixture(scope="module")
def jagged_lake(tmp_path_factory):
    """Write a lake of synthetic counts with jumps, drops and spikes, reported at irregular intervals over years."""
    rng = np.random.default_rng(6)
    rows = []
    for site in range(60):
        days = np.cumsum(rng.choice([1, 1, 7, 200], 30))
        counts = np.cumsum(rng.exponential(size=30) ** 3 * 50)[
            :: rng.choice([1, 1, -1])
        ]
        counts[rng.integers(30, size=site % 3)] *= 30
        rows += [
            {"on": int(offset), "confirmed": int(n), "lat_": float(site)}
            for offset, n in zip(days, counts)
        ]
    return write_lake(
        tmp_path_factory.mktemp("jagged"),
        observations=[report(i, **row) for i, row in enumerate(rows)],
    )


@pytest.mark.parametrize("lake", ["small_lake", "awkward_lake", "jagged_lake"])
def test_growth_curve_rmse_is_no_worse_than_grid_search(spark, request, lake):
    data_dir = request.getfixturevalue(lake)
    series_sql = """
        SELECT country, lat_, long_, list(report_day - DATE '2020-01-01' ORDER BY report_day) AS t,
               list(confirmed::DOUBLE ORDER BY report_day) AS y
        FROM readings GROUP BY ALL HAVING count(*) >= 10 AND max(confirmed) >= 100
    """
    expected = select(series_sql, data_dir).to_pandas()
    fits = as_pandas(growth_curve_fit(spark, data_dir))
    sites = fits.merge(expected, on=list(SITE_KEY))
    assert len(sites) == len(fits) == len(expected) > 0
    for site in sites.itertuples():
        t, y = site.t - site.t[0], site.y
        assert (site.readings, site.peak_confirmed) == (len(y), y.max())
        assert (
            0 <= site.final_size <= 10 * y.max()
            and 0.001 <= site.rate <= 1
            and -365 <= site.midpoint <= t[-1] + 365
        )
        residuals = site.final_size * logistic(t, site.rate, site.midpoint) - y
        assert site.rmse == pytest.approx(np.sqrt((residuals**2).mean()))
        assert site.rmse <= grid_search_min_rmse(t, y) + 0.001 * y.max()


def test_growth_curve_recovers_known_parameters(spark, tmp_path):
    fit = growth_curve_fit(
        spark,
        write_series_lake(tmp_path, Ulm=1e6 * logistic(np.arange(70), 0.11, 55.5)),
    ).first()
    assert (fit.final_size, fit.rate, fit.midpoint) == pytest.approx(
        (1e6, 0.11, 55.5), rel=1e-3
    )


@pytest.mark.parametrize(
    ("lake", "seed"), [("medium_lake", 0), ("medium_lake", 12), ("awkward_lake", 0)]
)
def test_sites_are_assigned_to_nearest_centroid(spark, request, lake, seed):
    data_dir = request.getfixturevalue(lake)
    increments_sql = "SELECT country, lat_, long_, strftime(report_day, '%Y%m') AS m, new_confirmed FROM increments"
    increments = select(
        f"{increments_sql} WHERE new_confirmed > 0", data_dir
    ).to_pandas()
    monthly_cases = increments.pivot_table(
        "new_confirmed", list(SITE_KEY), "m", "sum", fill_value=0
    )
    result = as_pandas(curve_shape_clusters(spark, data_dir, seed=seed)).set_index(
        list(SITE_KEY)
    )
    assert len(result) == len(monthly_cases)
    result = result.loc[monthly_cases.index]
    assert (result["cases"] == monthly_cases.sum(axis=1)).all() and set(
        result["cluster_no"]
    ) == set(range(6))

    monthly_shares = monthly_cases.div(result["cases"], axis=0)
    centroids = monthly_shares.groupby(result["cluster_no"]).mean().to_numpy()
    distances = np.linalg.norm(monthly_shares.to_numpy()[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        result["distance"],
        distances[np.arange(len(result)), result["cluster_no"]],
        atol=1e-12,
    )
    assert (distances.argmin(axis=1) == result["cluster_no"]).mean() >= 0.99


def test_clusters_do_not_depend_on_partitioning(spark, medium_lake, request):
    baseline = curve_shape_clusters(spark, medium_lake).toArrow()
    request.getfixturevalue("like_a_cluster")
    assert_same_rows(curve_shape_clusters(spark, medium_lake), baseline)


def test_empty_cluster_is_reinitialized(spark, monkeypatch):
    # The middle cluster starts with 0 and 10; after the centroid update, both are closer to other centroids.
    monkeypatch.setattr(
        kmeans, "_seed_centres", lambda *_: np.array([[-6.0], [5.0], [16.0]])
    )
    points_df = spark.createDataFrame(
        [([x],) for x in (-1.0, 0.0, 10.0, 11.0)], "v array<double>"
    )
    assert {
        row.cluster_no for row in kmeans.cluster_vectors(points_df, "v", 3).collect()
    } == {0, 1, 2}


def test_centroid_seeding_selects_single_outlier(spark):
    points_df = spark.range(20_000).selectExpr(
        "array(double(if(id = 12345, 1e6, id / 20000))) AS v"
    )
    assert [1e6] in kmeans._seed_centres(points_df, "v", 2, seed=0).tolist()


def test_reaching_iteration_limit_is_logged(spark, monkeypatch, caplog):
    monkeypatch.setattr(kmeans, "_MAX_PASSES", 1)
    monkeypatch.setattr(kmeans, "_seed_centres", lambda *_: np.array([[0.0], [1.0]]))
    kmeans.cluster_vectors(
        spark.range(100).selectExpr("array(double(id)) AS v"), "v", 2
    )
    monkeypatch.setattr(logistic_fitting, "_MAX_BURSTS", 1)
    logistic_fitting._fit_in_groups(
        [np.arange(70)], [1e6 * logistic(np.arange(70), 0.11, 55.5)]
    )
    assert (
        "k-means ended after 1 passes" in caplog.text
        and "1 growth curves were still improving" in caplog.text
    )


def assert_least_squares(spark, data_dir, out_dir):
    valid_filter = (
        "confirmed > 0 AND population > 0 AND density > 0 AND isfinite(density)"
    )
    rows = select(
        f"FROM reported_totals JOIN country_figures USING (country) WHERE {valid_filter}",
        data_dir,
    )
    log_columns = [
        np.log(rows[name].to_numpy().astype(float))
        for name in ("population", "density", "confirmed")
    ]
    design_matrix = np.column_stack([np.ones(rows.num_rows), *log_columns[:2]])
    fitted = np.exp(design_matrix @ np.linalg.lstsq(design_matrix, log_columns[2])[0])
    expected = rows.select(["country", "population", "confirmed"]).append_column(
        "expected", [fitted]
    )
    expected = expected.append_column(
        "excess_ratio", [rows["confirmed"].to_numpy() / fitted]
    )
    assert_same_rows(population_regression(spark, data_dir, str(out_dir)), expected)
    (coefficients_row,) = read_rows(out_dir, "regression_coefficients")
    np.testing.assert_allclose(
        np.exp(design_matrix @ list(coefficients_row.values())[1:]), fitted
    )


@pytest.mark.parametrize("lake", LAKES)
def test_regression_matches_numpy(spark, request, tmp_path, lake):
    assert_least_squares(spark, request.getfixturevalue(lake), tmp_path)


@pytest.mark.parametrize(
    "densities", [[3], [7] * 5, [1, 2, 3, 4, 5]], ids=["lone", "constant", "collinear"]
)
def test_regression_handles_rank_deficient_input(spark, tmp_path, densities):
    countries = [
        country(f"Land {i}", 1000 * (i + 1), density=density)
        for i, density in enumerate(densities)
    ]
    reports = [
        report(i, confirmed=n, country=f"Land {i}")
        for i, n in enumerate([5, 80, 20, 300, 170])
    ]
    assert_least_squares(
        spark,
        write_lake(tmp_path, observations=reports, countries=countries),
        tmp_path / "out",
    )


@pytest.mark.parametrize("lake", [*LAKES, "large_lake"])
def test_forecast_covers_holdout_weeks_and_beats_naive_baseline(spark, request, lake):
    data_dir = request.getfixturevalue(lake)
    holdout_sql = """
        WITH weeks AS (
            SELECT country, lat_, long_, week_start, greatest(sum(new_confirmed), 0)::BIGINT AS actual
            FROM increments WHERE new_confirmed IS NOT NULL GROUP BY ALL
        )
        SELECT country, lat_, long_, week_start, earlier.actual AS previous_actual, weeks.actual
        FROM weeks JOIN (SELECT * REPLACE (week_start + 7 AS week_start) FROM weeks) earlier
            USING (country, lat_, long_, week_start)
        WHERE week_start > (SELECT max(week_start) - 28 FROM weeks)
    """
    forecasts = weekly_case_forecast(spark, data_dir).toArrow()
    assert_same_rows(forecasts.drop_columns("forecast"), select(holdout_sql, data_dir))
    actual, previous, forecast = (
        np.log1p(forecasts[name]) for name in ("actual", "previous_actual", "forecast")
    )
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    if lake != "awkward_lake":
        assert np.linalg.norm(forecast - actual) < 0.95 * np.linalg.norm(
            previous - actual
        )


def test_forecast_does_not_leak_future_data(spark, tmp_path):
    counts = np.random.default_rng(0).poisson(20, (12, 140)).cumsum(axis=1)
    surge_counts = counts + (np.arange(140) >= 119) * 5000

    def run_forecast(name, site_counts):
        data_dir = write_series_lake(
            tmp_path / name,
            **{f"Land {i}": series for i, series in enumerate(site_counts)},
        )
        forecast_df = weekly_case_forecast(spark, data_dir).drop("actual")
        return forecast_df.where(forecast_df.week_start <= day(119).date()).toArrow()

    baseline = run_forecast("calm", counts)
    assert baseline.num_rows == 24
    assert_same_rows(run_forecast("surged", surge_counts), baseline)


def simulate_outbreak(r, num_days, rng):
    weights = serial_interval_weights(4.7, 2.9)[1:]
    cases = [300] * 21
    for _ in range(num_days):
        cases.append(rng.poisson(r * weights @ cases[:-22:-1]))
    return np.cumsum(cases[21:])


def test_reproduction_number_recovers_true_r_of_simulated_outbreak(spark, tmp_path):
    rng = np.random.default_rng(4)
    true_r_by_country = {f"Land {i}": r for i, r in enumerate([0.85, 1.0, 1.3] * 10)}
    series = {
        name: simulate_outbreak(r, 77, rng) for name, r in true_r_by_country.items()
    }
    # Inject a synthetic data entry error.
    series["Land 0"][38] = 2**31 - 1
    result = as_pandas(
        reproduction_number(spark, write_series_lake(tmp_path, **series))
    ).query("scope == 'site'")
    assert list(result["reason"].dropna()) == ["too_early"] * 30 * 3
    result = result[result["reason"].isna()]
    true_r = result["country"].map(true_r_by_country)
    assert len(result) == 30 * 8
    assert (result["r_mean"] - true_r).abs().max() < 0.25
    assert 0.9 <= true_r.between(result["r_low"], result["r_high"]).mean() <= 0.99
    assert set(result["trend"][true_r > 1]) == {"growing"} and "growing" not in set(
        result["trend"][true_r < 1]
    )


def test_data_errors_in_steady_series_are_not_classified_as_growth(spark, tmp_path):
    # The data errors are synthetic. The last week is partial, with five days of data.
    steady = 45 * np.arange(1, 76)
    corrupted = {
        name: steady.copy()
        for name in ("frozen", "overflowed", "transposed", "backlog")
    }
    corrupted["frozen"][40:56] = steady[39]
    corrupted["overflowed"][-1] = 2**31 - 1
    corrupted["transposed"][-1] = 3735
    corrupted["backlog"][45:] += 5000
    result = as_pandas(
        reproduction_number(spark, write_series_lake(tmp_path, **corrupted))
    ).query("reason != 'too_early'")
    assert len(result) == 2 * 4 * 8 and result["week_start"].max() == day(70).date()
    assert set(result["trend"]) == {"uncertain"}
    assert ((result["r_low"] < 1) & (1 < result["r_high"])).all()
    assert result.query("country != 'backlog'")["r_mean"].to_numpy() == pytest.approx(
        1, abs=0.01
    )


def test_week_without_estimate_has_reason_code(spark, tmp_path):
    stuck = [min(offset, 27) * 50 for offset in range(35)]
    sparse = [offset // 34 for offset in range(35)]
    result_df = reproduction_number(
        spark, write_series_lake(tmp_path, once=[7], stuck=stuck, sparse=sparse)
    )
    reasons = (
        as_pandas(result_df.where("scope = 'site'"))
        .sort_values("week_start")
        .groupby("country")["reason"]
    )
    assert reasons.agg(list).to_dict() == {
        "once": ["too_early"],
        "stuck": ["too_early"] * 3 + [None, "no_news"],
        "sparse": ["too_early"] * 3 + ["too_few_cases"] * 2,
    }


@pytest.mark.parametrize("lake", LAKES)
def test_reproduction_number_has_ordered_bounds_and_aggregates_sites_by_country(
    spark, request, lake
):
    result = as_pandas(reproduction_number(spark, request.getfixturevalue(lake)))
    assert not result.duplicated([*SITE_KEY, "week_start"]).any()
    site_weeks_sql = "SELECT DISTINCT country, lat_, long_, week_start FROM readings"
    site_weeks = select(site_weeks_sql, request.getfixturevalue(lake)).to_pandas()
    assert len(site_weeks.merge(result)) == len(site_weeks)
    assert (result["reason"].isna() == result["r_mean"].notna()).all()
    result = result[result["reason"].isna()]
    assert (
        (0 <= result["r_low"])
        & (result["r_low"] < result["r_mean"])
        & (result["r_mean"] < result["r_high"])
    ).all()
    cases = result.pivot_table(
        "cases", ["country", "week_start"], "scope", "sum", fill_value=0
    )
    assert (cases["country"] >= cases["site"] * (1 - 1e-12)).all()


def test_nowcast_adjusts_for_late_arriving_updates(spark, tmp_path):
    change_log = []
    for offset in range(14):
        change_log.append(
            change(
                2 * offset,
                "insert",
                report(offset, offset, 200 * (offset + 1)),
                at=offset,
            )
        )
        change_log.append(
            change(
                2 * offset + 1,
                "update",
                report(offset, offset, 300 * (offset + 1)),
                at=offset + 2,
            )
        )
    data_dir = write_lake(tmp_path, observation_changes=change_log)
    nowcast_df = nowcast_recent_totals(
        spark, data_dir, recent_days=3, settle_days=3, as_of=day(11).date()
    )
    assert sorted(
        nowcast_df.select("reported", "nowcast").collect(), key=lambda row: row.nowcast
    ) == [
        (3000, 3000),
        (2200, 3300),
        (2400, 3600),
    ]
    no_history_df = nowcast_recent_totals(spark, data_dir, as_of=day(0).date())
    assert no_history_df.select(
        "reported", "nowcast", "nowcast_high", "precedents"
    ).collect() == [(200, 200, None, 0)]


@pytest.mark.parametrize("lake", LAKES)
def test_nowcast_starts_from_latest_known_totals(spark, request, lake):
    data_dir = request.getfixturevalue(lake)
    totals_sql = """
        SELECT country, day AS report_day, sum(confirmed)::BIGINT AS reported
        FROM (
            SELECT country, day, confirmed
            FROM merged
            JOIN (SELECT max(changed_at)::DATE - unnest(range(7))::INT AS day FROM observation_changes)
                ON report_date::DATE <= day
            WHERE country IS NOT NULL AND NOT isnan(lat_) AND NOT isnan(long_) AND confirmed IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY country, lat_, long_, day
                                       ORDER BY report_date::DATE DESC, uuid DESC) = 1
        )
        GROUP BY ALL
    """
    reported_df = nowcast_recent_totals(spark, data_dir).select(
        "country", "report_day", "reported"
    )
    assert_same_rows(reported_df, select(totals_sql, data_dir))


def test_nowcast_extrapolates_overdue_reports_and_uses_full_change_log(spark, tmp_path):
    change_log = [
        change(i, "insert", report(i, i, 10 * i), at=i + 2) for i in range(1, 61)
    ]
    nowcast_df = nowcast_recent_totals(
        spark,
        write_lake(tmp_path, observation_changes=change_log),
        recent_days=3,
        settle_days=3,
    )
    rows = (
        nowcast_df.orderBy("report_day")
        .select("reported", "nowcast", "precedents")
        .collect()
    )
    assert rows == [(600, 600, 57), (600, 610, 57), (600, 620, 57)]


@pytest.mark.parametrize(
    ("lake", "error_ratio"), [("medium_lake", 1.0), ("large_lake", 0.95)]
)
def test_nowcast_has_lower_backtest_error_than_reported_totals(
    spark, request, lake, error_ratio
):
    data_dir = request.getfixturevalue(lake)
    last_day = select(
        "SELECT max(changed_at)::DATE FROM observation_changes", data_dir
    )[0][0].as_py()
    for eval_date in (last_day, last_day - dt.timedelta(days=2)):
        later_totals = as_pandas(
            nowcast_recent_totals(
                spark, data_dir, recent_days=12, settle_days=1, as_of=eval_date
            )
        )
        result = nowcast_recent_totals(
            spark, data_dir, settle_days=5, as_of=eval_date - dt.timedelta(days=5)
        )
        result = as_pandas(result).merge(
            later_totals, on=["country", "report_day"], suffixes=("", "_later")
        )
        actuals = result["reported_later"]
        assert (result["nowcast"] - actuals).abs().mean() < error_ratio * (
            result["reported"] - actuals
        ).abs().mean()
        assert (
            actuals.between(result["nowcast_low"], result["nowcast_high"]).mean() > 0.8
        )


def test_nowcast_has_lower_backtest_error_on_long_change_log(
    spark, medium_lake, tmp_path
):
    change_log = read_rows(medium_lake, "report_log")
    data_dir = write_lake(tmp_path, observation_changes=change_log)
    last_day = max(row["changed_at"] for row in change_log).date()
    later_totals = as_pandas(
        nowcast_recent_totals(spark, data_dir, recent_days=21, settle_days=1)
    )
    result = as_pandas(
        nowcast_recent_totals(
            spark, data_dir, settle_days=14, as_of=last_day - dt.timedelta(days=14)
        )
    )
    result = result.merge(
        later_totals, on=["country", "report_day"], suffixes=("", "_later")
    )
    actuals = result["reported_later"]
    assert (result["nowcast"] - actuals).abs().mean() < (
        result["reported"] - actuals
    ).abs().mean()
    assert actuals.between(result["nowcast_low"], result["nowcast_high"]).mean() > 0.8
