"""Proximity analysis of sites. Distances are great-circle and ignore borders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.operators.graphs import find_roots
from casemart.operators.neighbours import nearest_neighbours
from casemart.operators.proximity import with_linked_area
from casemart.operators.sites import mapped_sites
from casemart.sources.lake import read_observations
from casemart.workspace import broadcast_if_small, lookup_table, materialize


def nearest_sites(spark: SparkSession, data_dir: str, neighbours: int = 3) -> DataFrame:
    """Find each site's nearest neighbours and their peak confirmed cases, with no distance limit."""
    sites = mapped_sites(read_observations(spark, data_dir)).select(
        "site_id", "lat_", "long_", "peak"
    )
    with_neighbours = nearest_neighbours(sites, neighbours + 1, carry=["peak"])
    other_sites = F.slice(
        F.filter(
            "neighbours", lambda neighbour: neighbour["site_id"] != F.col("site_id")
        ),
        1,
        neighbours,
    )
    return with_neighbours.select(
        "site_id", F.posexplode(other_sites).alias("index", "other")
    ).select(
        "site_id",
        (F.col("index") + 1).alias("place"),
        F.col("other.site_id").alias("neighbour_id"),
        "other.distance_km",
        F.col("other.peak").alias("neighbour_peak"),
    )


def outbreak_clusters(
    spark: SparkSession, data_dir: str, link_km: float = 25.0
) -> DataFrame:
    """Cluster infected sites into connected components, linking sites at most ``link_km`` apart."""
    infected_sites = mapped_sites(read_observations(spark, data_dir)).filter(
        F.col("peak") > 0
    )
    clustered_sites = with_linked_area(
        infected_sites.select("site_id", "lat_", "long_", "peak"), link_km
    )
    sites = materialize(clustered_sites.select("site_id", "peak", "area"))
    clusters = sites.groupBy("area").agg(
        F.min("site_id").alias("cluster_id"),
        F.count("*").alias("cluster_sites"),
        F.sum("peak").alias("cluster_confirmed"),
    )
    return sites.join(lookup_table(clusters), "area").drop("area", "peak")


def spread_chains(
    spark: SparkSession, data_dir: str, within_km: float = 50.0
) -> DataFrame:
    """Link each site to the nearest site with earlier cases, and trace these parent links to the chain's origin."""
    infected_sites = mapped_sites(read_observations(spark, data_dir)).filter(
        F.col("first_day").isNotNull()
    )
    sites = infected_sites.select("site_id", "lat_", "long_", "first_day")
    with_neighbours = nearest_neighbours(
        sites, 1, earlier=F.unix_date("first_day"), within_km=within_km
    )
    edges = materialize(
        with_neighbours.select(
            "site_id", "first_day", F.get("neighbours.site_id", 0).alias("parent_id")
        )
    )
    roots = find_roots(
        edges.select(F.col("site_id").alias("node"), F.col("parent_id").alias("parent"))
    )
    origins = (
        broadcast_if_small(edges)
        .select("site_id", "first_day")
        .toDF("origin_id", "origin_day")
    )
    chains = edges.join(roots.toDF("site_id", "origin_id", "hops"), "site_id").join(
        origins, "origin_id"
    )
    days_from_origin = F.datediff("first_day", "origin_day").alias("days_from_origin")
    return chains.select(*edges.columns, "origin_id", "hops", days_from_origin)
