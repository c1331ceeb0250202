"""Table schemas, CSV file schemas and shared column groups."""

from pyspark.sql.types import (
    DataType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SITE_KEY = ("country", "lat_", "long_")
COUNT_COLUMNS = ("confirmed", "deaths", "recovered", "active")
CENSUS_YEARS = (2022, 2020, 2015, 2010, 2000, 1990, 1980, 1970)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_REPORT_FIELDS = {
    "country": StringType(),
    "lat_": FloatType(),
    "long_": FloatType(),
    "report_date": TimestampNTZType(),
    **dict.fromkeys(COUNT_COLUMNS, IntegerType()),
    "who_region": StringType(),
}
_COUNTRY_ATTRIBUTE_FIELDS = {
    "capital": StringType(),
    "continent": StringType(),
    **{f"population_{year}": StringType() for year in CENSUS_YEARS},
    **dict.fromkeys(
        ("area", "density", "growth_rate", "world_population_percentage"), FloatType()
    ),
}

OBSERVATIONS_SCHEMA = _build_schema(uuid=LongType(), **_REPORT_FIELDS)
COUNTRIES_SCHEMA = _build_schema(
    country=StringType(),
    pop_rank=IntegerType(),
    cca3=StringType(),
    **_COUNTRY_ATTRIBUTE_FIELDS,
)
CHANGES_SCHEMA = _build_schema(
    change_id=LongType(),
    changed_at=TimestampNTZType(),
    change_kind=StringType(),
    uuid=LongType(),
    **_REPORT_FIELDS,
)
FILE_LINES_SCHEMA = _build_schema(
    line_id=LongType(), file_name=StringType(), line_text=StringType()
)

TABLE_SCHEMAS = {
    "observations": OBSERVATIONS_SCHEMA,
    "countries": COUNTRIES_SCHEMA,
    "observation_changes": CHANGES_SCHEMA,
    "raw_report_lines": FILE_LINES_SCHEMA,
    "load_file_lines": FILE_LINES_SCHEMA,
    "country_file_lines": FILE_LINES_SCHEMA,
}

# CSV fields are mapped by position, regardless of the file's header.
RAW_REPORT_FILE_SCHEMA = _build_schema(province=StringType(), **_REPORT_FIELDS)
CLEANED_REPORT_FILE_SCHEMA = _build_schema(**_REPORT_FIELDS, uuid=LongType())
COUNTRY_FILE_SCHEMA = _build_schema(
    pop_rank=IntegerType(),
    cca3=StringType(),
    country=StringType(),
    **_COUNTRY_ATTRIBUTE_FIELDS,
)

FILE_SCHEMAS = {
    "raw_report_lines": RAW_REPORT_FILE_SCHEMA,
    "load_file_lines": CLEANED_REPORT_FILE_SCHEMA,
    "country_file_lines": COUNTRY_FILE_SCHEMA,
}

# Maps alternative column names in source databases to the declared column names.
SOURCE_COLUMN_ALIASES = {
    "date": "report_date",
    "rank": "pop_rank",
    **{f"{year}_population": f"population_{year}" for year in CENSUS_YEARS},
}
