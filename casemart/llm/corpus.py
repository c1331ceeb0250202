"""Readers for a lake's corpus tables, and fold assignment for holding documents out of training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.sources.lake import Lake

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
BENCHMARK_SCHEMA = "item_id bigint, text string"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from the lake at ``data_dir``."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        Lake(spark, data_dir).path("documents")
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality and toxicity labels, which cover a subset of the documents."""
    return spark.read.schema(LABELS_SCHEMA).parquet(
        Lake(spark, data_dir).path("labels")
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training."""
    return spark.read.schema(BENCHMARK_SCHEMA).parquet(
        Lake(spark, data_dir).path("benchmark")
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
