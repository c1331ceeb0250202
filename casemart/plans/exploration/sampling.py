"""A stratified sample that fits on one machine, keeps complete time series and covers every country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.operators.ordering import number_rows
from casemart.operators.sites import filter_with_site
from casemart.schemas import SITE_KEY
from casemart.sources.lake import get_output_lake, read_observations
from casemart.workspace import broadcast_if_small, lookup_table, materialize


def stratified_site_sample(
    spark: SparkSession,
    data_dir: str,
    downsample_factor: int = 10,
    seed: int = 0,
    out_dir: str | None = None,
) -> DataFrame:
    """Sample one in ``downsample_factor`` sites per country, rounded up; return all sites with a flag and weight.

    Sites are selected in seeded hash order, so the sample does not depend on row order or partitioning.
    The sampled sites' observations are written to ``out_dir``, which can then be read as a lake.
    """
    observations = read_observations(spark, data_dir)
    sites = (
        filter_with_site(observations)
        .groupBy(*SITE_KEY)
        .agg(F.count("*").alias("reports"))
    )
    ranked_sites = number_rows(
        sites,
        [F.xxhash64(F.lit(seed), *SITE_KEY), "lat_", "long_"],
        "draw",
        within=["country"],
    )
    stratum_sizes = lookup_table(
        ranked_sites.groupBy("country").agg(F.count("*").alias("sites"))
    )
    sample_size = F.ceil(F.col("sites") / downsample_factor)
    sampling_columns = [
        (F.col("draw") <= sample_size).alias("chosen"),
        (F.col("sites") / sample_size).alias("weight"),
    ]
    flagged_sites = materialize(
        ranked_sites.join(stratum_sizes, "country").select(
            *SITE_KEY, "reports", *sampling_columns
        )
    )

    sampled_sites = broadcast_if_small(flagged_sites).filter("chosen")
    sampled_observations = observations.join(
        sampled_sites, list(SITE_KEY), "left_semi"
    ).select(*observations.columns)
    get_output_lake(spark, data_dir, out_dir).replace(
        "observations", sampled_observations
    )
    return flagged_sites
