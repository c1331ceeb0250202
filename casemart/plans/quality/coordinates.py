"""Coordinate checks for sites that would be plotted incorrectly on the spread map."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.functions import geo
from casemart.operators.neighbours import nearest_neighbours
from casemart.operators.sites import filter_with_site
from casemart.schemas import SITE_KEY
from casemart.sources.lake import read_observations
from casemart.workspace import materialize


def misplaced_sites(
    spark: SparkSession, data_dir: str, near_km: float = 1000.0, ratio: float = 5.0
) -> DataFrame:
    """Return sites with suspect coordinates, with the ``fault`` type and the number of affected reports.

    ``placeholder`` is (0, 0). A site is ``swapped`` if swapping latitude and longitude puts it within ``near_km``
    of another site in its country, and its original position is out of range or an outlier: over ``ratio`` times as
    far from its nearest neighbour in the country, and over half of ``near_km``. If a country has only two such sites,
    the result is ambiguous and both are returned. Other sites with invalid coordinates are ``out_of_range``.
    """
    reports = filter_with_site(read_observations(spark, data_dir)).groupBy(*SITE_KEY)
    sites = materialize(
        reports.agg(F.min("uuid").alias("site_id"), F.count("*").alias("reports"))
    )
    is_placeholder = (F.col("lat_") == 0) & (F.col("long_") == 0)
    in_range = geo.is_valid_coordinate("lat_", "long_")

    def get_positions(lat_col: str, long_col: str, is_original: bool) -> DataFrame:
        positions = (
            sites.filter(~is_placeholder)
            .select("country", lat_col, long_col, "site_id")
            .toDF(*SITE_KEY, "site_id")
        )
        return positions.filter(in_range).withColumn("as_given", F.lit(is_original))

    is_original = F.col("as_given")
    candidates = get_positions("lat_", "long_", True).union(
        get_positions("long_", "lat_", False)
    )
    with_neighbours = nearest_neighbours(
        candidates, 2, among=is_original, same=F.col("country")
    )
    other_sites = F.filter(
        "neighbours", lambda neighbour: neighbour["site_id"] != F.col("site_id")
    )
    nearest_km = F.array_min(other_sites["distance_km"])
    distances = with_neighbours.groupBy("site_id").agg(
        F.min(F.when(is_original, nearest_km)).alias("given_km"),
        F.min(F.when(~is_original, nearest_km)).alias("swapped_km"),
    )
    is_outlier = ~in_range | (
        F.col("given_km") > F.greatest(ratio * F.col("swapped_km"), F.lit(near_km / 2))
    )
    fault = (
        F.when(is_placeholder, "placeholder")
        .when(is_outlier & (F.col("swapped_km") <= near_km), "swapped")
        .when(~in_range, "out_of_range")
    )
    classified = sites.join(distances, "site_id", "left").select(
        *SITE_KEY, fault.alias("fault"), "reports"
    )
    return classified.filter(F.col("fault").isNotNull())
