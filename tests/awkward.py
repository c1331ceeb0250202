"""Edge-case data for a small test lake. All rows, including the malformed CSV lines, are synthetic."""

import datetime as dt
import random
from math import inf, nan

from casemart.schemas import COUNT_COLUMNS
from tests.lakes import change, country, day, make_file_lines, report

INT_MAX, INT_MIN = 2**31 - 1, -(2**31)

COUNTRIES = [
    country(
        "Velmorra", 5_000_000, cca3="VEL", area=100.0, density=50.0, growth_rate=1.01
    ),
    country("Verdania", 70_000, cca3="VRD", area=100.0, density=2.5, growth_rate=1.01),
    country(
        "Ostrevane",
        10**18 - 1,
        cca3="OST",
        continent="Calmerra",
        area=9e6,
        density=140.0,
        growth_rate=1.01,
    ),
    country("Éskarel", "007", cca3="ESK", continent="Calmerra", area=nan, density=7.0),
    country('Tarn "Free", Cantons', 0, continent=None, area=inf, density=0.0),
    country("Ulm", "1,200", cca3="", continent=None, area=3.0, density=nan),
    country("\U0001f3dd Isles", "9" * 19, continent="", density=inf),
    country("Ｚenith", "12\n", cca3="ZEN", continent="Borea"),
    country("", None, continent="Borea"),
    country("Unreported", "unknown", cca3="VEL"),
]
UNMATCHED_NAMES = [
    None,
    "velmorra",
    " Velmorra* ",
    "VEL",
    "Velmora",
    "Éskarel",
    "  ",
    "Ul",
    "MV Heron",
    "ostrvan",
]
COORDINATES = [
    (-0.7, -78.2),
    (-0.2, -78.9),
    (-0.7, -78.0),
    (-0.7, -78.4),
    (1.5, 23.5),
    (12.5, 3.5),
    (0.0, 0.0),
    (-0.0, 0.0),
    (10.0, 180.0),
    (10.0, -180.0),
    (10.1, -179.9),
    (10.1, 179.9),
    (90.0, 10.0),
    (90.0, -120.0),
    (89.9, 0.0),
    (-90.0, 0.0),
    (-5.0, 5.0),
    (1e-40, -1e-40),
    (120.0, 30.0),
    (3e9, 1.0),
    (inf, 1.0),
    (1.0, -inf),
    (nan, 2.0),
    (2.0, nan),
    (None, 4.0),
    (None, None),
]
REGIONS = [
    "Northern Reach",
    "Northwest Sound",
    "NORTHERN REACH",
    "Amber Coast",
    " Amber",
    "Ab",
    "",
    None,
]
EDGE_CASE_COUNTS = [None, None, 0, -1, INT_MAX, INT_MIN]
# Null, in the DST gap, in the DST overlap, and just before a year boundary.
EDGE_CASE_TIMESTAMPS = [
    None,
    dt.datetime(2020, 3, 8, 2, 30),
    dt.datetime(2020, 11, 1, 1, 30),
    dt.datetime(2019, 12, 31, 23, 59, 59, 999999),
]

REPORT_FIELD_VALUES = [
    [
        "Velmorra",
        '"Velmorra"',
        '"Tarn ""Free"", Cantons"',
        "",
        '""',
        '""""',
        " Ulm ",
        "a\\",
        '"a\\"',
        "#x",
        "a\rb",
        "nul\0l",
        'a"b',
        '"a"b',
        ' "a"',
        '"open',
        '"' + 'long, ""text"" ' * 400 + '"',
        "﻿x",
        " ",
        "\t",
    ],
    [
        "-0.7",
        "12",
        "-0",
        "",
        "1.",
        ".5",
        "1e3",
        "NaN",
        "+1.0",
        " 1.0",
        "9" * 40,
        "0." + "0" * 60 + "1",
        '"3.25"',
    ],
    ["-78.2", "179.99999999", "", "1.0f"],
    [
        "2020-03-02",
        "2021-03-02 23:59:59",
        "2020-03-08 02:30:00",
        "2020-02-29",
        "",
        "2021-02-29",
        "2020-3-2",
        "2020-03-02 24:00:00",
        "2020-03-02T01:00:00",
        "0000-01-01",
        "1500-01-01",
        "2020-03-02 10:00:60",
    ],
    [
        "5",
        "0",
        "007",
        "-3",
        "",
        str(INT_MAX),
        str(INT_MAX + 1),
        str(INT_MIN),
        "1.0",
        "+5",
        "five",
        "٣",
        "5 ",
        "-",
    ],
    ["0", "1", "", "0" * 30 + "2"],
    ["0", "4", ""],
    ["0", "2", "", "9" * 19],
    ["Amber Coast", "Northern Reach", "", '"A,B"', "tail\r"],
]
UUID_FIELD_VALUES = [
    "1",
    "01",
    '"2"',
    "2",
    "3",
    "-4",
    "",
    "x",
    str(2**63 - 1),
    str(2**63),
    "5\r",
]


def generate_edge_case_tables() -> dict[str, list[dict]]:
    """Generate all six tables deterministically."""
    rng = random.Random(7)
    observations = _generate_observations(rng)
    return {
        "observations": observations,
        "countries": COUNTRIES,
        "observation_changes": _generate_changes(rng, observations),
        "raw_report_lines": _generate_report_files(
            rng, [["", "北省", '"A, B"'], *REPORT_FIELD_VALUES]
        ),
        "load_file_lines": _generate_report_files(rng, [*REPORT_FIELD_VALUES, None]),
        "country_file_lines": _generate_country_files(),
    }


def _generate_observations(rng: random.Random) -> list[dict]:
    names = [row["country"] for row in COUNTRIES[:-1]]
    sites = [(name, *position) for name in names[:2] for position in COORDINATES]
    sites += [
        (name, *rng.choice(COORDINATES[:17])) for name in names * 2 + UNMATCHED_NAMES
    ]
    rows = [row for site in sites for row in _generate_site_series(rng, *site)]
    rows += [
        report(0, day_offset, None, country="Ulm", lat_=40.0, long_=40.0, deaths=2)
        for day_offset in (3, 4)
    ]
    # Two correlated series whose names sort differently by code point and in UTF-16, plus one with constant growth.
    for name, power in (("\U0001f30b", 2), ("Ｖ", 3), ("Steady", 1)):
        rows += [report(0, 7 * week, week**power, country=name) for week in range(15)]
    rng.shuffle(rows)
    return [{**row, "uuid": 3 * i - 100} for i, row in enumerate(rows)]


def _generate_site_series(
    rng: random.Random, name: str | None, lat: float | None, long: float | None
) -> list[dict]:
    site = {
        "country": name,
        "lat_": lat,
        "long_": long,
        "who_region": rng.choice(REGIONS),
    }
    rows = []
    day_offset = rng.randrange(12)
    cases = 0
    fault_rate = rng.choice([0, 0, 0.1])
    for _ in range(rng.choice([1, 12, 40, 40])):
        cases += rng.choice([0, 1, 1, 1, 12]) * (day_offset % 60)
        row = report(
            0,
            day_offset + rng.choice([0, 0, 0.9]),
            cases,
            deaths=cases // 50,
            recovered=cases // 3,
            **site,
        )
        row |= {
            column: rng.choice(EDGE_CASE_COUNTS)
            for column in COUNT_COLUMNS
            if rng.random() < fault_rate
        }
        if rng.random() < fault_rate:
            row["report_date"] = rng.choice(EDGE_CASE_TIMESTAMPS)
        rows += [row] * rng.choice([1, 1, 1, 2])
        day_offset += rng.choice([0, 1, 1, 1, 2, 7, 7, 8, 9])
    return rows


def _generate_changes(rng: random.Random, observations: list[dict]) -> list[dict]:
    targets = rng.sample(observations, 40) + [report(10**12 + i) for i in range(15)]
    changes = []
    for change_id in range(-5, 900, 3):
        target = targets[0] if rng.random() < 1 / 3 else rng.choice(targets)
        zeroed_row = {**target, **dict.fromkeys(COUNT_COLUMNS, 0)}
        moved_row = {
            **target,
            "report_date": day(700),
            "lat_": 33.0,
            "who_region": "New",
        }
        row = rng.choice(
            [
                target,
                zeroed_row,
                moved_row,
                {},
                rng.choice(observations),
                rng.choice(observations),
            ]
        )
        kind = rng.choice(["insert", "update", "update", "delete", "DELETE"])
        commit_day = 240 + rng.choice([0, 0, 0.25, 1, 2, 2.25, 2 + 1e-9, 4.0625, 9])
        changes += [
            change(change_id, kind, {**row, "uuid": target["uuid"]}, commit_day)
        ] * rng.choice([1, 1, 3])
    prior_year_rows = [
        row
        for row in observations
        if row["report_date"] and row["report_date"].year == 2019
    ]
    changes += [
        change(1000 + i, "delete", {"uuid": row["uuid"]}, 249)
        for i, row in enumerate(prior_year_rows)
    ]
    rng.shuffle(changes)
    return changes


def _generate_report_files(
    rng: random.Random, field_choices: list[list[str] | None]
) -> list[dict]:
    def generate_field(choices: list[str] | None) -> str:
        if choices is None:
            return (
                rng.choice(UUID_FIELD_VALUES)
                if rng.random() < 0.3
                else str(rng.randrange(10, 10**6))
            )
        return rng.choice(choices) if rng.random() < 0.25 else choices[0]

    def generate_line() -> str:
        text = ",".join(map(generate_field, field_choices))
        return rng.choice(
            [text] * 20
            + [text + "\r", text + "\r", text + ",", text[:20], "", "\r", " ", "," * 9]
        )

    files = {
        "b.csv": ["header"],
        "B.csv": [""],
        "a b+%.csv": [],
        "\U0001f4c4.csv": ["h"],
        "Ａ.csv": ["h"],
    }
    files = {
        name: header + [generate_line() for _ in range(120)]
        for name, header in files.items()
    }
    return make_file_lines({**files, "header only.csv": [generate_line()]})


def _generate_country_files() -> list[dict]:
    def make_line(
        name: str,
        continent: str = "Aurendia",
        population: str = "5000000",
        rank: str = "1",
    ) -> str:
        return f"{rank},ABC,{name},Capital,{continent},1,{population},3,4,5,6,7,8,100,2.5,1.01,0\r"

    later_lines = [
        make_line("Velmorra", population="1"),
        make_line("Ulm", "", '"1,200"'),
        make_line("Ostrevane", rank="first"),
        make_line(""),
    ]
    earlier_lines = [
        make_line("Velmorra"),
        make_line("Verdania", "Borea"),
        make_line("Verdania"),
        make_line("velmorra"),
        "",
        "1,2,3",
    ]
    earlier_lines += [
        make_line('"Tarn ""Free"", Cantons"', "", ""),
        make_line("Ulm", rank="1.5"),
        make_line("Trailing") + "\r",
    ]
    return make_file_lines(
        {
            "z.csv": ["header", *later_lines],
            "y.csv": [make_line("Header"), *earlier_lines],
        }
    )
