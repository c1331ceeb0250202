"""CSV I/O: comma-separated UTF-8 with a header, quotes escaped by doubling, and whitespace preserved."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casemart.workspace import lookup_table, materialize

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def write_csv(df: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a folder of CSV files, each with a header and LF line endings."""
    df.write.options(**_CSV_OPTIONS).mode(mode).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read files written by ``write_csv``. External files should be read with ``read_lines`` and then validated."""
    return (
        spark.read.schema(schema).options(**_CSV_OPTIONS, mode="FAILFAST").csv(folder)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path`` as rows of ``line_id`` (1-based per file), ``file_name`` and ``line_text``."""
    return number_lines(
        _with_file_metadata(
            spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
        )
    )


def stream_lines(spark: SparkSession, folder: str, **options: object) -> DataFrame:
    """Stream lines from files as they arrive in ``folder``. Pass each micro-batch to ``number_lines``."""
    reader = spark.readStream.options(**options)
    return _with_file_metadata(
        reader.text(folder, lineSep="\n", recursiveFileLookup=True)
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return text_df.select(
        path.alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
    )


def number_lines(scanned_df: DataFrame) -> DataFrame:
    """Assign per-file line numbers to the direct output of a file scan, regardless of the number of input splits.

    Lines within a split get consecutive IDs at scan time. They are materialized immediately, because a rescan
    might split the files differently, and then offset by the number of lines in the file's preceding splits.
    """
    split_key = ["file_name", "split_start"]
    lines = materialize(
        scanned_df.withColumn("scan_id", F.monotonically_increasing_id())
    )
    split_sizes = lines.groupBy(*split_key).agg(
        F.count("*").alias("size"), F.max("scan_id").alias("last_id")
    )
    last_line_number = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets = lookup_table(
        split_sizes.select(
            *split_key, (last_line_number - F.col("last_id")).alias("shift")
        )
    )
    line_id = (F.col("scan_id") + F.col("shift")).alias("line_id")
    return lines.join(offsets, split_key).select(line_id, "file_name", "line_text")
