"""Preview the observations in load order (ascending uuid)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.operators.ordering import top_n, number_rows, paginate, tail
from casemart.sources.lake import read_observations

_LOAD_ORDER = ("uuid",)


def country_reports(
    spark: SparkSession, data_dir: str, country: str = "Velmorra"
) -> DataFrame:
    """Filter the observations by exact country name."""
    return read_observations(spark, data_dir).filter(F.col("country") == country)


def head_rows(spark: SparkSession, data_dir: str, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows in load order."""
    return top_n(read_observations(spark, data_dir), _LOAD_ORDER, num_rows, "row_no")


def tail_rows(
    spark: SparkSession, data_dir: str, country: str = "Ostrevane", num_rows: int = 5
) -> DataFrame:
    """Return the last ``num_rows`` rows for one country, in load order."""
    return tail(
        country_reports(spark, data_dir, country), _LOAD_ORDER, num_rows, "row_no"
    )


def slice_rows(
    spark: SparkSession, data_dir: str, start: int = 50, stop: int = 100
) -> DataFrame:
    """Return the rows at zero-based positions from ``start`` (inclusive) to ``stop`` (exclusive)."""
    return paginate(
        read_observations(spark, data_dir), _LOAD_ORDER, start, stop, "row_index"
    )


def numbered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a consecutive ``row_no``, starting at 1, to all observations."""
    return number_rows(read_observations(spark, data_dir), _LOAD_ORDER, "row_no")
