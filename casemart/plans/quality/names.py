"""Fuzzy matching of reported country names that fail the exact join, and the impact of correcting them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.functions.numbers import is_number, total
from casemart.functions.text import fold_name
from casemart.operators.fuzzy import join_by_edit_distance
from casemart.operators.star import has_cases
from casemart.schemas import SITE_KEY
from casemart.sources.lake import read_countries, read_observations
from casemart.workspace import lookup_table, materialize, run_concurrently

_MAX_EDIT_DISTANCE = 2
_MATCH_RULES = ("folded", "code", "close")


def suggest_country_matches(names: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the unmatched ``reported_name`` rows with a suggested ``country``, ``match_rule`` and ``distance``.

    Expects distinct names. Match priority: same normalised name, three-letter country code, edit distance up to two.
    """
    name = F.col("reported_name")
    unmatched = names.filter(name.isNotNull()).join(
        countries, name == F.col("country"), "left_anti"
    )
    folded_countries = countries.select(
        "country", fold_name("country").alias("name"), fold_name("cca3").alias("code")
    )
    source, reference = run_concurrently(
        names.sparkSession,
        [
            lambda: materialize(unmatched.withColumn("folded", fold_name(name))),
            lambda: materialize(folded_countries),
        ],
    )

    distinct_names = source.select("folded").distinct()
    name_matches = join_by_edit_distance(
        distinct_names, "folded", reference, "name", _MAX_EDIT_DISTANCE
    ).join(reference, "name")
    code_matches = distinct_names.join(reference, F.col("folded") == F.col("code"))
    distance = F.levenshtein("folded", "name")
    priority = (
        F.when(distance == 0, 0).when(F.col("folded") == F.col("code"), 1).otherwise(2)
    )
    sort_key = F.struct(
        priority.alias("rule_no"), distance.alias("distance"), "country"
    )
    best_matches = (
        name_matches.unionByName(code_matches)
        .groupBy("folded")
        .agg(F.min(sort_key).alias("best"))
    )
    match_rule = F.get(F.lit(list(_MATCH_RULES)), "best.rule_no").alias("match_rule")
    return source.join(best_matches, "folded", "left").select(
        *names.columns, "best.country", match_rule, "best.distance"
    )


def country_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the best-matching country for each unmatched reported name."""
    names = (
        read_observations(spark, data_dir)
        .groupBy("country")
        .count()
        .toDF("reported_name", "reports")
    )
    return suggest_country_matches(names, read_countries(spark, data_dir))


def name_repair_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's fact count and confirmed total before and after correcting names.

    A misspelt report at the coordinates of a known site is merged into that site to avoid double counting its cases.
    """
    countries = read_countries(spark, data_dir)
    reported = read_observations(spark, data_dir).filter(has_cases()).groupBy(*SITE_KEY)
    raw_sites = materialize(
        reported.agg(F.count("*").alias("facts"), F.max("confirmed").alias("peak"))
    )
    raw_sites = raw_sites.withColumnRenamed("country", "reported_name")

    matches = suggest_country_matches(
        raw_sites.select("reported_name").distinct(), countries
    )
    name_mapping = (
        matches.select("reported_name", "country")
        .dropna()
        .union(countries.select("country", "country"))
    )
    is_exact = F.col("reported_name") == F.col("country")
    peak = F.when(is_number("lat_") & is_number("long_"), F.col("peak"))
    corrected = raw_sites.join(lookup_table(name_mapping), "reported_name").groupBy(
        *SITE_KEY
    )
    measures = {
        "facts": F.sum(F.when(is_exact, F.col("facts"))),
        "mended_facts": F.sum("facts"),
        "confirmed": F.max(F.when(is_exact, peak)),
        "mended_confirmed": F.max(peak),
    }
    sites = corrected.agg(*[measure.alias(name) for name, measure in measures.items()])
    return sites.groupBy("country").agg(*[total(name).alias(name) for name in measures])
