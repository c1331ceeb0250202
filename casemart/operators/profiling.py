"""Data profiling: column metadata and summary statistics for numeric columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructField

from casemart.operators.quantiles import exact_quantiles

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, name, type and non-null count, plus the total row count, in a single pass."""
    column_stats = [
        F.struct(
            F.lit(column_no).alias("column_no"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count(_nan_to_null(field)).alias("non_null"),
            F.count("*").alias("row_count"),
        )
        for column_no, field in enumerate(df.schema)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def describe_numbers(df: DataFrame) -> DataFrame:
    """Return one row per numeric column: count, mean, sample standard deviation, min, max and exact quartiles."""
    fields = [field for field in df.schema if isinstance(field.dataType, NumericType)]
    if not fields:
        raise ValueError("the table has no numeric column")
    numeric_columns = [_nan_to_null(field).cast("double") for field in fields]
    column_stats = [
        F.struct(
            F.lit(column_no).alias("column_no"),
            F.lit(field.name).alias("column_name"),
            F.count(column).alias("value_count"),
            F.avg(column).alias("mean"),
            F.stddev_samp(column).alias("std"),
            F.min(column).alias("min_value"),
            F.max(column).alias("max_value"),
        )
        for column_no, (field, column) in enumerate(zip(fields, numeric_columns))
    ]
    summary = df.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )
    quartiles = exact_quantiles(df, numeric_columns, QUARTILES)
    return summary.join(quartiles, "column_no", "left").select(
        "column_name",
        "value_count",
        "mean",
        "std",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def _nan_to_null(field: StructField) -> Column:
    """Return the field's column with NaN replaced by null."""
    column = F.col(f"`{field.name}`")
    return (
        F.when(~F.isnan(column), column)
        if isinstance(field.dataType, FloatType | DoubleType)
        else column
    )
