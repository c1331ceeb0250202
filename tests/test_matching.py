"""Tests for name matching and curve matching against brute-force pairwise comparison."""

import random
import unicodedata
from collections import Counter

import pytest

from casemart.operators.correlation import correlated_series
from casemart.operators.fuzzy import join_by_edit_distance
from casemart.plans.quality.names import country_name_matches, name_repair_gains
from casemart.plans.series.correlations import similar_country_curves
from casemart.plans.series.incidence import weekly_country_cases
from casemart.sources.lake import read_observations
from tests.comparing import assert_same_rows, select, run_reference_sql
from tests.lakes import read_rows, write_lake


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def fold(text):
    return unicodedata.normalize("NFC", text).lower().strip(" *")


def find_best_match(name, countries):
    candidates = []
    for row in countries:
        distance = edit_distance(fold(name), fold(row["country"]))
        is_code = row["cca3"] is not None and fold(row["cca3"]) == fold(name)
        rules = [("folded", distance == 0), ("code", is_code), ("close", distance <= 2)]
        candidates += [
            (rank, distance, row["country"], rule)
            for rank, (rule, matched) in enumerate(rules)
            if matched
        ]
    _, distance, country, rule = min(candidates, default=[None] * 4)
    return country, rule, distance


@pytest.mark.parametrize("lake", ["medium_lake", "awkward_lake", "empty_lake"])
def test_name_matching_selects_best_country(spark, request, lake):
    data_dir = request.getfixturevalue(lake)
    countries = read_rows(data_dir, "countries")
    report_counts = Counter(
        row["country"] for row in read_rows(data_dir, "observations")
    )
    unmatched_names = report_counts.keys() - {
        None,
        *[row["country"] for row in countries],
    }
    expected = [
        (name, report_counts[name], *find_best_match(name, countries))
        for name in sorted(unmatched_names)
    ]
    assert sorted(country_name_matches(spark, data_dir).collect()) == expected


@pytest.mark.parametrize("lake", ["small_lake", "awkward_lake", "empty_lake"])
def test_repair_gains_match_lake_with_corrected_names(spark, request, tmp_path, lake):
    data_dir = request.getfixturevalue(lake)
    countries = read_rows(data_dir, "countries")
    observations = read_rows(data_dir, "observations")
    unmatched_names = {row["country"] for row in observations} - {
        None,
        *[row["country"] for row in countries],
    }
    corrections = {
        name: find_best_match(name, countries)[0] for name in unmatched_names
    }
    corrected_rows = [
        {**row, "country": corrections.get(row["country"], row["country"])}
        for row in observations
    ]
    corrected_dir = write_lake(
        tmp_path, observations=corrected_rows, countries=countries
    )

    totals_sql = """
        SELECT country, count(*) AS facts, coalesce(max(t.confirmed), 0) AS confirmed
        FROM facts LEFT JOIN fact_totals t USING (country) GROUP BY country
    """
    gains_df = name_repair_gains(spark, data_dir)
    columns = ["country", "facts", "confirmed"]
    assert_same_rows(
        gains_df.filter("facts > 0").select(*columns), select(totals_sql, data_dir)
    )
    assert_same_rows(
        gains_df.drop("facts", "confirmed").toDF(*columns),
        select(totals_sql, corrected_dir),
    )


@pytest.mark.parametrize("max_edits", [1, 2])
def test_edit_distance_join_finds_all_pairs_within_max_edits(spark, max_edits):
    rng = random.Random(max_edits)
    texts, names = (
        {"".join(rng.choices("ab𝒞", k=rng.randrange(9))) for _ in range(120)}
        for _ in range(2)
    )
    dfs = [
        spark.createDataFrame([(word,) for word in words], "word string")
        for words in (texts, names)
    ]
    joined_df = join_by_edit_distance(
        dfs[0].toDF("text"), "text", dfs[1].toDF("name"), "name", max_edits
    )
    assert sorted(joined_df.collect()) == sorted(
        (t, n) for t in texts for n in names if edit_distance(t, n) <= max_edits
    )


def test_similar_curves_are_found_once_across_many_blocks(spark, medium_lake):
    weekly_df = weekly_country_cases(read_observations(spark, medium_lake)).toDF(
        "key", "period", "value"
    )
    expected = run_reference_sql(similar_country_curves, medium_lake)
    assert expected.num_rows > 0
    assert_same_rows(
        correlated_series(weekly_df, 12, 0.8, block_size=16).toDF(
            *expected.column_names
        ),
        expected,
    )
