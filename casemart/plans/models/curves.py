"""Growth curve fitting and shape clustering of each site's epidemic curve."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.functions.dates import month_start
from casemart.operators.kmeans import cluster_vectors
from casemart.operators.logistic import logistic_fit
from casemart.operators.series import daily_increments, daily_readings
from casemart.operators.sites import GROUPED_SITE
from casemart.schemas import SITE_KEY
from casemart.sources.lake import read_observations
from casemart.workspace import materialize


def growth_curve_fit(
    spark: SparkSession, data_dir: str, min_readings: int = 10, min_peak: int = 100
) -> DataFrame:
    """Fit a logistic curve to each site's cases; ``midpoint`` is in days since the site's first reading."""
    site_series = (
        daily_readings(read_observations(spark, data_dir))
        .groupBy(*GROUPED_SITE)
        .agg(
            F.count("*").alias("readings"),
            F.max("confirmed").alias("peak_confirmed"),
            F.sort_array(
                F.collect_list(
                    F.struct(F.unix_date("report_day").alias("day"), "confirmed")
                )
            ).alias("series"),
        )
    )
    eligible = site_series.filter(
        (F.col("readings") >= min_readings)
        & (F.col("peak_confirmed") >= max(min_peak, 1))
    )
    fitted = eligible.withColumn("fit", logistic_fit("series.day", "series.confirmed"))
    return fitted.select(*SITE_KEY, "readings", "peak_confirmed", "fit.*")


def curve_shape_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster sites with k-means on the share of their new cases in each calendar month."""
    positive_increments = daily_increments(read_observations(spark, data_dir)).filter(
        F.col("new_confirmed") > 0
    )
    grouped = positive_increments.groupBy(
        *GROUPED_SITE, month_start("report_day").alias("month")
    )
    monthly_cases = grouped.agg(F.sum("new_confirmed").alias("cases"))
    by_month = F.map_from_entries(F.collect_list(F.struct("month", "cases")))
    sites = materialize(
        monthly_cases.groupBy(*SITE_KEY).agg(
            F.sum("cases").alias("cases"), by_month.alias("by_month")
        )
    )

    months = sites.select(F.explode(F.map_keys("by_month")).alias("month"))
    sorted_months = months.select(F.sort_array(F.collect_set("month"))).scalar()
    monthly_shares = F.transform(
        "calendar",
        lambda month: F.zeroifnull(F.col("by_month")[month]) / F.col("cases"),
    )
    features = materialize(
        sites.withColumn("calendar", sorted_months).select(
            *SITE_KEY, "cases", monthly_shares.alias("shape")
        )
    )
    return cluster_vectors(features, "shape", clusters, seed).drop("shape")
