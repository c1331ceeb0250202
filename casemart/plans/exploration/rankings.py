"""Peaks and totals by site and country. Country names are used as reported, without normalisation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.functions.dates import to_calendar_date
from casemart.functions.numbers import wide
from casemart.operators.ordering import top_n_per_group, top_n, running_sums
from casemart.operators.sites import filter_with_site, country_totals, site_peaks
from casemart.schemas import SITE_KEY
from casemart.sources.lake import read_observations

# Exceeds any timestamp's distance in days from the Unix epoch, so a count and a date can be packed into one sort key.
_DAY_RANGE = 2**28


def get_top_countries(observations: DataFrame, num_countries: int) -> DataFrame:
    """Return the top ``num_countries`` by confirmed cases, with their rank in ``place``; ties are broken by name."""
    totals = country_totals(observations).select("country", "confirmed")
    return top_n(totals, [F.desc("confirmed"), "country"], num_countries, "place")


def top_countries(
    spark: SparkSession, data_dir: str, num_countries: int = 5
) -> DataFrame:
    """Find the countries with the most confirmed cases."""
    return get_top_countries(read_observations(spark, data_dir), num_countries)


def country_totals_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all countries by confirmed cases, with their cumulative share of the global total."""
    totals = country_totals(read_observations(spark, data_dir)).select(
        "country", "sites", "confirmed"
    )
    ranked = running_sums(
        totals,
        [F.desc("confirmed"), "country"],
        {"place": F.lit(1), "so_far": F.col("confirmed")},
    )
    running_share = F.try_divide(
        "so_far", ranked.select(F.max_by("so_far", "place")).scalar()
    )
    return ranked.select(
        "place", *totals.columns, running_share.alias("running_share")
    ).orderBy("place")


def location_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's highest confirmed count and the first day it was reported."""
    report_day = to_calendar_date("report_date")
    # Prefer higher counts, then earlier dates, nulls last. A numeric sort key keeps this a hash aggregation.
    sort_key = wide("confirmed") * (2 * _DAY_RANGE) - F.coalesce(
        F.unix_date(report_day), F.lit(_DAY_RANGE)
    )
    grouped = filter_with_site(read_observations(spark, data_dir)).groupBy(*SITE_KEY)
    return grouped.agg(
        F.max("confirmed").alias("peak_confirmed"),
        F.max_by(report_day, sort_key).alias("peak_day"),
    )


def top_sites_per_country(
    spark: SparkSession, data_dir: str, num_sites: int = 3
) -> DataFrame:
    """Find each country's top sites by peak confirmed cases, with their share of the country total."""
    with_cases = read_observations(spark, data_dir).filter(F.col("confirmed") > 0)
    peaks = site_peaks(with_cases).select(
        *SITE_KEY, F.col("confirmed").alias("peak_confirmed")
    )
    top_sites = top_n_per_group(
        peaks, ["country"], [F.desc("peak_confirmed"), "lat_", "long_"], num_sites
    )
    national_totals = peaks.groupBy("country").agg(
        F.sum("peak_confirmed").alias("national")
    )
    case_share = (F.col("peak_confirmed") / F.col("national")).alias("case_share")
    return top_sites.join(national_totals, "country").select(
        "country", "place", "lat_", "long_", "peak_confirmed", case_share
    )
