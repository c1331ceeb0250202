"""Compare countries by total and per capita case counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.functions.numbers import rate, whole_number
from casemart.operators.ordering import shared_places
from casemart.operators.sites import country_totals
from casemart.operators.star import has_cases
from casemart.sources.lake import Lake


def join_country_attributes(totals: DataFrame, countries: DataFrame) -> DataFrame:
    """Join per-country rows to the country table by exact name, adding a numeric ``population`` column."""
    return totals.join(countries, "country").withColumn(
        "population", whole_number("population_2020")
    )


def fact_totals(lake: Lake) -> DataFrame:
    """Return fact totals and attributes per known country. Aggregating first leaves one row per join key."""
    totals = country_totals(lake.read("observations").filter(has_cases()))
    return join_country_attributes(totals, lake.read("countries"))


def country_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the known countries by confirmed cases, and compute their cases per 100,000 inhabitants."""
    per_100k = rate("confirmed", "population", per=100_000).alias("per_100k")
    countries = fact_totals(Lake(spark, data_dir)).select(
        "country", "continent", "population", "confirmed", per_100k
    )
    return shared_places(countries, "confirmed", key="country")


def continent_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up cases, deaths and population to country, continent and world level.

    The rate includes only cases from countries with a population, so numerator and denominator are consistent.
    """
    scope = F.when(F.grouping("continent") == 1, "world").when(
        F.grouping("country") == 1, "continent"
    )
    population = F.try_sum("population")
    cases_with_population = F.sum(F.when(F.col("population") > 0, F.col("confirmed")))
    rollup_totals = (
        fact_totals(Lake(spark, data_dir))
        .rollup("continent", "country")
        .agg(
            scope.otherwise("country").alias("scope"),
            F.sum("confirmed").alias("confirmed"),
            F.sum("deaths").alias("deaths"),
            population.alias("population"),
            rate(cases_with_population, population, per=1_000_000).alias(
                "cases_per_million"
            ),
        )
    )
    return rollup_totals.select(
        "scope",
        "continent",
        "country",
        "confirmed",
        "deaths",
        "population",
        "cases_per_million",
    )
