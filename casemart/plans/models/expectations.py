"""Predict a country's case count from its attributes, and a site's continent from its coordinates."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.functions.numbers import is_finite
from casemart.operators.neighbours import nearest_neighbours
from casemart.operators.regression import least_squares
from casemart.operators.sites import country_totals, mapped_sites
from casemart.plans.countries.comparison import join_country_attributes
from casemart.sources.lake import get_output_lake, read_countries, read_observations
from casemart.sources.literals import create_single_row_df
from casemart.workspace import broadcast_if_small, materialize

logger = logging.getLogger(__name__)

_COEFFICIENTS_SCHEMA = (
    "countries bigint, intercept double, ln_population double, ln_density double"
)
_TEST_SPLIT_MODULUS = 5


def population_regression(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Regress log cases on log population and log density, and compare actual to expected cases per country.

    The coefficients are logged and written to ``out_dir`` as ``regression_coefficients``.
    """
    totals = join_country_attributes(
        country_totals(read_observations(spark, data_dir)),
        read_countries(spark, data_dir),
    )
    # F.log returns null for non-positive values, so dropna removes those rows.
    log_columns = [
        F.log(column).alias(f"ln_{column}")
        for column in ("confirmed", "population", "density")
    ]
    valid_totals = (
        totals.filter(is_finite("density"))
        .select("country", "population", "confirmed", *log_columns)
        .dropna()
    )
    countries = materialize(valid_totals)

    model = least_squares(countries, "ln_confirmed", ["ln_population", "ln_density"])
    logger.info("fitted %s", model)
    model_summary = {
        "countries": model.rows,
        "intercept": model.intercept,
        **model.slopes,
    }
    output_lake = get_output_lake(spark, data_dir, out_dir)
    output_lake.replace(
        "regression_coefficients",
        create_single_row_df(spark, _COEFFICIENTS_SCHEMA, **model_summary),
    )

    expected = F.exp(model.predict())
    excess_ratio = (F.col("confirmed") / expected).alias("excess_ratio")
    return countries.select(
        "country", "population", "confirmed", expected.alias("expected"), excess_ratio
    )


def continent_from_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each site's continent from the nearest training site, including sites with unmatched country names.

    A fifth of the sites with a known continent are held out as the ``test`` split for evaluation.
    """
    continents = broadcast_if_small(read_countries(spark, data_dir)).select(
        "country", "continent"
    )
    labelled_sites = mapped_sites(read_observations(spark, data_dir)).join(
        continents, "country", "left"
    )
    split = (
        F.when(F.col("continent").isNull(), "unknown")
        .when(F.col("site_id") % _TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    sites = labelled_sites.select(
        "site_id", "lat_", "long_", "continent", split.alias("split")
    )
    with_neighbours = nearest_neighbours(
        sites, 1, among=F.col("split") == "train", carry=["continent"]
    )
    return with_neighbours.select(
        "site_id",
        "continent",
        "split",
        F.get("neighbours.continent", 0).alias("predicted"),
    )
