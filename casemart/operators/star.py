"""The star schema: selects the observations that qualify as facts and builds the fact table and four dimensions."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.functions import keys
from casemart.functions.dates import date_parts, report_day
from casemart.functions.numbers import any_nonzero
from casemart.operators.relational import union_all
from casemart.schemas import COUNT_COLUMNS, SITE_KEY
from casemart.workspace import broadcast_if_small


@dataclass(frozen=True)
class Dimension:
    """A dimension table of distinct rows derived from the facts. Its short ``key`` is not necessarily unique.

    ``source`` lists the matched report columns from which each row is derived.
    """

    name: str
    key: str
    attributes: tuple[str, ...]
    source: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        """The table's columns, key first."""
        return (self.key, *self.attributes)


DIM_DATE = Dimension(
    "dim_date", "date_id", ("year", "month", "day"), source=("report_day",)
)
DIM_REGION = Dimension(
    "dim_who_region", "who_id", ("who_region",), source=("who_region",)
)
DIM_LOCATION = Dimension(
    "dim_location",
    "pop_loc_id",
    ("country", "continent", "lat_", "long_"),
    source=(*SITE_KEY, "continent"),
)
DIM_POPULATION = Dimension(
    "dim_population",
    "pop_loc_id",
    ("population_2020",),
    source=(*SITE_KEY, "population_2020"),
)
DIMENSIONS = (DIM_DATE, DIM_REGION, DIM_LOCATION, DIM_POPULATION)

FACT_TABLE = "fact_cases"
FACT_COLUMNS = ("uuid", "date_id", "who_id", "pop_loc_id", *COUNT_COLUMNS)

# The matched report columns from which every dimension except the date is derived.
LOCATION_COLUMNS = (*SITE_KEY, "who_region", "continent", "population_2020")


class DimensionKeyError(ValueError):
    """Raised when a dimension's key does not uniquely identify its rows."""


def has_cases() -> Column:
    """Return whether confirmed, deaths or active is nonzero. Recoveries alone do not count."""
    return any_nonzero("confirmed", "deaths", "active")


def join_countries(observations: DataFrame, countries: DataFrame) -> DataFrame:
    """Add continent and population by exact name, dropping observations that match no stored country."""
    return observations.join(
        broadcast_if_small(countries).select("country", "continent", "population_2020"),
        "country",
    )


def get_matched_reports(observations: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the observations that qualify as facts, enriched with ``report_day``, continent and population."""
    return join_countries(observations.filter(has_cases()), countries).select(
        "*", report_day()
    )


class StarSchemaBuilder:
    """Derives warehouse tables from ``get_matched_reports``. ``location_key`` builds ``pop_loc_id`` from a site."""

    def __init__(
        self, location_key: Callable[[str, str, str], Column] = keys.location_key
    ):
        self._location_key = location_key

    @cached_property
    def _derived(self) -> dict[str, Column]:
        return {
            "date_id": keys.date_key("report_day"),
            **date_parts("report_day"),
            "who_id": keys.region_key("who_region"),
            "pop_loc_id": self._location_key(*SITE_KEY),
        }

    def project(self, reports: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Select ``columns``, computing those that are keys or date parts."""
        return reports.select(
            *[self._derived[c].alias(c) if c in self._derived else c for c in columns]
        )

    def facts(self, reports: DataFrame) -> DataFrame:
        """Build the fact table, one row per report, without a shuffle."""
        return self.project(reports, FACT_COLUMNS)

    def dimension(self, reports: DataFrame, dimension: Dimension) -> DataFrame:
        """Build a single dimension table."""
        member_counts = reports.groupBy(*dimension.source).agg(
            F.count("*").alias("facts")
        )
        return self._counted_rows(member_counts, dimension).drop("facts")

    def dimensions(self, member_counts: DataFrame) -> dict[Dimension, DataFrame]:
        """Build all four dimension tables from the materialized output of ``count_facts_by_member``."""
        return {
            dimension: df.drop("facts")
            for dimension, df in self.counted_dimensions(member_counts).items()
        }

    def counted_dimensions(
        self, member_counts: DataFrame
    ) -> dict[Dimension, DataFrame]:
        """Build all four dimension tables, with each row's fact count in ``facts``."""
        return {
            d: self._counted_rows(
                member_counts.filter(F.col("is_day") == (d == DIM_DATE)), d
            )
            for d in DIMENSIONS
        }

    def _counted_rows(
        self, member_counts: DataFrame, dimension: Dimension
    ) -> DataFrame:
        keyed = self.project(
            member_counts.filter(F.col("facts") > 0), [*dimension.columns, "facts"]
        )
        return keyed.groupBy(*dimension.columns).agg(F.sum("facts").alias("facts"))


def count_facts_by_member(reports: DataFrame) -> DataFrame:
    """Count ``facts`` per day and per location; ``is_day`` distinguishes the two grouping sets.

    This single pass feeds all four dimensions, so their keys are computed only for the aggregated rows.
    """
    by_day_or_location = reports.groupingSets(
        [["report_day"], list(LOCATION_COLUMNS)], "report_day", *LOCATION_COLUMNS
    )
    return by_day_or_location.agg(
        (F.grouping("report_day") == 0).alias("is_day"), F.count("*").alias("facts")
    )


def find_duplicate_keys(counted_dimensions: Mapping[Dimension, DataFrame]) -> DataFrame:
    """Return each duplicated non-null ``key_value`` per ``dimension``, with ``dimension_rows`` and ``facts`` counts."""
    dimension_keys = union_all(
        df.select(
            F.lit(dimension.name).alias("dimension"),
            F.col(dimension.key).alias("key_value"),
            "facts",
        )
        for dimension, df in counted_dimensions.items()
    )
    return (
        dimension_keys.filter(F.col("key_value").isNotNull())
        .groupBy("dimension", "key_value")
        .agg(F.count("*").alias("dimension_rows"), F.sum("facts").alias("facts"))
        .filter(F.col("dimension_rows") > 1)
    )


def require_unique_key(df: DataFrame, key: str) -> None:
    """Raise ``DimensionKeyError`` if ``key`` is null or duplicated in ``df``."""
    violation = (
        df.groupBy(key)
        .count()
        .filter(F.col(key).isNull() | (F.col("count") > 1))
        .first()
    )
    if violation:
        raise DimensionKeyError(
            f"{key} = {violation[key]!r} stands for {violation['count']} dimension row(s)"
        )


def join_dimensions(
    facts: DataFrame,
    dimensions: Mapping[Dimension, DataFrame],
    allow_duplicates: bool = False,
) -> DataFrame:
    """Inner-join facts to stored dimensions. Duplicate keys would fan out facts, so they raise unless allowed."""
    for dimension, df in dimensions.items():
        if not allow_duplicates:
            require_unique_key(
                df.filter(F.col(dimension.key).isNotNull()), dimension.key
            )
        facts = facts.join(broadcast_if_small(df), dimension.key)
    return facts


def deduplicate_dimension(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per non-null key, with a ``<dimension>_rows`` count. Attributes are null for duplicate keys."""
    row_count = F.count("*")
    attributes = [
        F.when(row_count == 1, F.first(name)).alias(name)
        for name in dimension.attributes
    ]
    keyed = df.filter(F.col(dimension.key).isNotNull())
    return keyed.groupBy(dimension.key).agg(
        row_count.alias(f"{dimension.name}_rows"), *attributes
    )
