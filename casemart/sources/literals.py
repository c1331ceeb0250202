"""Literal and empty DataFrames, built without starting Python workers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_single_row_df(
    spark: SparkSession, schema: StructType | str, **values: object
) -> DataFrame:
    """Create a single-row DataFrame with ``schema``. Columns missing from ``values`` are null."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = [
        F.lit(values.get(field.name)).cast(field.dataType).alias(field.name)
        for field in fields
    ]
    return spark.range(1, numPartitions=1).select(*columns)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with ``schema``."""
    return create_single_row_df(spark, schema).limit(0)
