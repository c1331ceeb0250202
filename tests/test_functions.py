"""Tests for column expressions using hand-picked inputs."""

import datetime as dt
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from casemart.functions import dates, geo, keys, numbers
from casemart.functions.text import fold_name

SITE_SCHEMA = "country string, lat_ float, long_ float"


def apply(spark, function, schema, rows):
    df = spark.createDataFrame(rows, schema)
    return [row[0] for row in df.select(function(*df.columns)).collect()]


def test_location_key_truncates_toward_zero_and_is_null_for_invalid_coordinates(spark):
    cases = {
        ("Velmorra", -0.7, -78.2): "ve0-78",
        ("Éskarel", -33.9, 151.2): "és-33151",
        ("U", 1.0, 23.0): "u123",
        ("U", 12.0, 3.0): "u123",
        **{("Ulm", lat, 1.0): None for lat in (None, nan, inf, 3e9)},
    }
    assert apply(spark, keys.location_key, SITE_SCHEMA, list(cases)) == list(
        cases.values()
    )


def test_exact_location_key_is_unique_per_site_and_normalises_negative_zero(spark):
    sites = [
        ("U", 1.0, 23.0),
        ("U", 12.0, 3.0),
        ("U", None, 1.0),
        ("U", 1.0, None),
        ("U", nan, 1.0),
        ("u", 1.0, 23.0),
    ]
    *site_keys, zero_key, negative_zero_key = apply(
        spark,
        keys.exact_location_key,
        SITE_SCHEMA,
        [*sites, ("U", 0.0, 0.0), ("U", -0.0, 0.0)],
    )
    assert len({*site_keys, zero_key} - {None}) == len(sites) + 1
    assert zero_key == negative_zero_key


def test_region_key_is_neither_trimmed_nor_padded(spark):
    regions = [("Northern Reach",), (" Amber",), ("AB",), ("",), (None,)]
    assert apply(spark, keys.region_key, "region string", regions) == [
        "nor",
        " am",
        "ab",
        "",
        None,
    ]


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (keys.date_key, ["20210103", "09991231"]),
        (dates.month_label, ["01", "12"]),
        (dates.year_month, ["2021-01", "0999-12"]),
        (dates.week_start, [dt.date(2020, 12, 28), dt.date(999, 12, 30)]),
        (dates.week_end, [dt.date(2021, 1, 3), dt.date(1000, 1, 5)]),
    ],
)
def test_date_functions_handle_valid_and_invalid_strings(spark, function, expected):
    rows = [("2021-01-03 23:59:59",), ("0999-12-31",), ("2021-02-29",)]
    assert apply(
        spark, lambda col: function(dates.to_calendar_date(col)), "text string", rows
    ) == [*expected, None]


def test_whole_number_accepts_only_ascii_digits(spark):
    cases = {
        "007": 7,
        "9" * 18: 10**18 - 1,
        **dict.fromkeys(["1" * 19, "1,200", "-1", " 1", "1\n", "٣", "", None]),
    }
    assert apply(
        spark, numbers.whole_number, "text string", [(text,) for text in cases]
    ) == list(cases.values())


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1.0, 2.0), (2.0, 0.0), (3.0, None), (None, 9.0)], pytest.approx(-1)),
        ([(0.1, float(y)) for y in range(50)], None),
        ([(1.0, 1.0)], None),
        ([], None),
    ],
)
def test_pearson_is_null_where_undefined(spark, pairs, expected):
    assert apply(spark, numbers.pearson, "x double, y double", pairs) == [expected]


def test_fold_name_strips_only_leading_and_trailing_characters(spark):
    names = [(" *Éskarel* ",), ("A * B",), ("\tA",), (None,)]
    assert apply(spark, fold_name, "name string", names) == [
        "éskarel",
        "a * b",
        "\ta",
        None,
    ]


def test_great_circle_handles_antimeridian_and_antipodal_points(spark):
    point_pairs = [
        (0.0, 179.5, 0.0, -179.5),
        (10.0, 20.0, -10.0, -160.0),
        (90.0, 0.0, 90.0, 77.0),
    ]
    distances = apply(
        spark, geo.great_circle_km, "a float, b float, c float, d float", point_pairs
    )
    assert distances == pytest.approx([111.194927, 20015.086796, 0.0])


def test_interleave_bits(spark):
    def encode_z_order(a, b):
        return geo.interleave_bits([F.col(a), F.col(b)])

    pairs = [(0b11, 0b00), (0b01, 0b10), (2**31 - 1, 2**31 - 1)]
    assert apply(spark, encode_z_order, "a bigint, b bigint", pairs) == [
        0b0101,
        0b1001,
        2**62 - 1,
    ]
