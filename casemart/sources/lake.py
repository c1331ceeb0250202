"""The Parquet lake: one ``<name>.parquet`` file or folder per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from casemart.schemas import TABLE_SCHEMAS
from casemart.sources import filesystem
from casemart.sources.replacing import replacing
from casemart.workspace import resolve_output_folder


class IncompleteTableError(OSError):
    """Raised when a table's folder exists but has no committed write."""


@dataclass(frozen=True)
class Lake:
    """A folder of Parquet tables. Reads use the schema in ``TABLE_SCHEMAS`` if declared, and otherwise infer it."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        """Return the path of table ``name``."""
        return f"{self.root}/{name}.parquet"

    def has(self, name: str) -> bool:
        """Return whether the table exists and its initial write has completed."""
        path = self.path(name)
        return filesystem.exists(
            self.spark, path
        ) and not filesystem.is_incomplete_write(self.spark, path)

    def read(self, name: str) -> DataFrame:
        """Read a table. A missing or incomplete table raises an error instead of returning an empty DataFrame."""
        if filesystem.is_incomplete_write(self.spark, self.path(name)):
            raise IncompleteTableError(f"no write to {self.path(name)} has finished")
        if name not in TABLE_SCHEMAS:
            return self.spark.read.parquet(self.path(name))
        return (
            self.spark.read.schema(TABLE_SCHEMAS[name])
            .parquet(self.path(name))
            .selectExpr(*TABLE_SCHEMAS[name].names)
        )

    def stream(self, name: str, **options: object) -> DataFrame:
        """Stream the existing and newly added files of a table declared in ``TABLE_SCHEMAS``."""
        path = self.path(name)
        if filesystem.is_file(self.spark, path):
            # The file stream source accepts only folders and globs, so match a single file with a glob.
            path = f"{self.root}/{{{name}.parquet}}"
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name]).options(**options)
        return reader.parquet(path).selectExpr(*TABLE_SCHEMAS[name].names)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Stage an unpartitioned snapshot of ``df``, swap it in once complete, and return the stored table."""
        with replacing(self.spark, self.root, f"{name}.parquet") as staging_path:
            df.write.parquet(staging_path)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to the table, creating it if it does not exist."""
        df.write.mode("append").parquet(self.path(name))


def get_output_lake(spark: SparkSession, data_dir: str, out_dir: str | None) -> Lake:
    """Return a job's output lake. It must differ from the input lake to avoid overwriting tables being read."""
    if out_dir and filesystem.qualify_path(spark, out_dir) == filesystem.qualify_path(
        spark, data_dir
    ):
        raise ValueError("out_dir must differ from the lake that the job reads")
    return Lake(spark, resolve_output_folder(spark, out_dir))


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the case reports from the lake at ``data_dir``."""
    return Lake(spark, data_dir).read("observations")


def read_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the country table from the lake at ``data_dir``."""
    return Lake(spark, data_dir).read("countries")


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the observation change log from the lake at ``data_dir``."""
    return Lake(spark, data_dir).read("observation_changes")
