"""Geographic spread over time, aggregated for visualisation."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casemart.functions.dates import week_end, week_start
from casemart.functions.geo import weighted_centroid
from casemart.operators.series import (
    forward_fill,
    daily_increments,
    daily_readings,
    dated_reports,
    last_reading_day,
    as_of_totals,
)
from casemart.operators.sites import GROUPED_SITE, filter_valid_coordinates
from casemart.schemas import SITE_KEY
from casemart.sources.lake import read_countries, read_observations


def spread_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sites and countries reporting their first case, per continent and day."""
    with_cases = dated_reports(read_observations(spark, data_dir)).filter(
        F.col("confirmed") > 0
    )
    first_case_days = with_cases.groupBy(*SITE_KEY).agg(
        F.min("report_day").alias("report_day")
    )
    is_first = F.col("report_day") == F.min("report_day").over(
        Window.partitionBy("country")
    )
    new_sites_by_country = (
        first_case_days.groupBy("country", "report_day")
        .count()
        .withColumn("is_first", is_first)
    )
    daily_counts = (
        new_sites_by_country.join(read_countries(spark, data_dir), "country")
        .groupBy("continent", "report_day")
        .agg(
            F.sum("count").alias("new_sites"),
            F.count_if("is_first").alias("new_countries"),
        )
    )
    cumulative_window = Window.partitionBy("continent").orderBy("report_day")
    return daily_counts.withColumns(
        {
            f"total_{metric}": F.sum(f"new_{metric}").over(cumulative_window)
            for metric in ("sites", "countries")
        }
    )


def map_grid_frames(
    spark: SparkSession, data_dir: str, cell_degrees: int = 5
) -> DataFrame:
    """Sum the sites' latest readings per grid cell at the end of each week, producing one map frame per week."""

    def floor_to_grid(coordinate: str) -> Column:
        return (F.floor(F.col(coordinate) / cell_degrees) * cell_degrees).cast("int")

    observations = filter_valid_coordinates(read_observations(spark, data_dir))
    cell_columns = {
        "cell_lat": floor_to_grid("lat_"),
        "cell_long": floor_to_grid("long_"),
    }
    readings = daily_readings(observations).withColumns(
        {**cell_columns, "week_end": week_end("report_day")}
    )
    totals = as_of_totals(readings, list(cell_columns), "week_end")
    frames = forward_fill(
        totals,
        list(cell_columns),
        "week_end",
        week_end(last_reading_day(observations)),
        step_days=7,
    )
    return frames.select(*cell_columns, "week_end", "sites", "confirmed", "deaths")


def case_centre_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly centroid of new cases. Coordinates are averaged as vectors to handle the antimeridian."""
    new_cases = F.col("new_confirmed")
    positive_increments = daily_increments(
        filter_valid_coordinates(read_observations(spark, data_dir))
    ).filter(new_cases > 0)
    week = week_start("report_day").alias("week_start")
    weekly_site_cases = positive_increments.groupBy(*GROUPED_SITE, week).agg(
        F.sum(new_cases).alias("weight")
    )
    weekly_centroids = weekly_site_cases.groupBy("week_start").agg(
        F.sum("weight").alias("new_cases"),
        weighted_centroid("lat_", "long_", F.col("weight")).alias("centre"),
    )
    return weekly_centroids.withColumns(
        {f"centre_{axis}": F.col("centre")[axis] for axis in ("lat", "long")}
    ).drop("centre")
