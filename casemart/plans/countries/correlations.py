"""Correlations between case counts and country attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.functions.numbers import is_finite, pearson
from casemart.operators.ordering import average_places
from casemart.plans.countries.comparison import fact_totals
from casemart.sources.lake import Lake

_FACTORS = ("population", "area", "density", "growth_rate")


def population_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation between country population and confirmed cases."""
    return fact_totals(Lake(spark, data_dir)).agg(
        F.count("population").alias("country_count"),
        pearson("population", "confirmed").alias("pearson_r"),
    )


def country_factor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations of confirmed cases with population, area, density and growth rate."""
    factor_columns = [F.col(factor).cast("double").alias(factor) for factor in _FACTORS]
    unpivoted = fact_totals(Lake(spark, data_dir)).unpivot(
        ["country", "confirmed"], factor_columns, "factor", "value"
    )
    ranked = unpivoted.filter(is_finite("value"))
    for column in ("value", "confirmed"):
        ranked = average_places(
            ranked, column, key="country", name=f"{column}_place", within=["factor"]
        )
    correlations = ranked.groupBy("factor").agg(
        F.count("*").alias("country_count"),
        pearson("value", "confirmed").alias("pearson_r"),
        pearson("value_place", "confirmed_place").alias("spearman_r"),
    )
    all_factors = spark.tvf.explode(F.lit(list(_FACTORS))).toDF("factor")
    return all_factors.join(correlations, "factor", "left").fillna({"country_count": 0})
