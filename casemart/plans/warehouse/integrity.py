"""Referential integrity checks for stored facts and dimensions, which a partial load leaves inconsistent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.functions.numbers import total
from casemart.operators.relational import union_all
from casemart.operators.star import DIMENSIONS, FACT_TABLE, Dimension
from casemart.plans.warehouse.refresh import load_warehouse, warehouse_in
from casemart.sources.lake import Lake
from casemart.sources.warehouse import Warehouse


def check_integrity(warehouse: Warehouse) -> DataFrame:
    """Return one row of referential integrity metrics per dimension, using only the stored tables.

    Counts facts that match one, multiple or no dimension rows, facts with a null key, and dimension keys
    that no fact references. A dimension is ``consistent`` if it has neither orphan facts nor unused keys.
    """
    return union_all(_check_dimension(warehouse, dimension) for dimension in DIMENSIONS)


def warehouse_integrity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check the referential integrity of the warehouse previously loaded into ``out_dir``.

    That warehouse is not modified. Without ``out_dir``, a temporary warehouse is first built from the lake.
    """
    warehouse = warehouse_in(spark, out_dir)
    if out_dir is None:
        load_warehouse(Lake(spark, data_dir), warehouse)
    return check_integrity(warehouse)


def _check_dimension(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    fact_key_counts, dimension_key_counts = (
        warehouse.read(table)
        .groupBy(dimension.key)
        .agg(F.count("*").alias(count_column))
        for table, count_column in ((FACT_TABLE, "facts"), (dimension.name, "rows"))
    )
    fact_count = F.col("facts")
    dimension_row_count = F.col("rows")
    has_key = F.col(dimension.key).isNotNull()
    orphan_facts = total(F.when(has_key & dimension_row_count.isNull(), fact_count))
    unused_keys = F.count_if(has_key & fact_count.isNull())
    return fact_key_counts.join(dimension_key_counts, dimension.key, "full").agg(
        F.lit(dimension.name).alias("dimension"),
        total(F.when(dimension_row_count == 1, fact_count)).alias("matched_facts"),
        total(F.when(dimension_row_count > 1, fact_count)).alias("ambiguous_facts"),
        orphan_facts.alias("orphan_facts"),
        total(F.when(~has_key, fact_count)).alias("keyless_facts"),
        unused_keys.alias("unused_keys"),
        (orphan_facts + unused_keys == 0).alias("consistent"),
    )
