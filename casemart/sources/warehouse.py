"""The warehouse: a database of catalog tables that analysts query by name."""

import hashlib
import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from casemart.sources import filesystem
from casemart.sources.literals import create_empty_df
from casemart.sources.replacing import replacing
from casemart.workspace import generate_unique_name

# The current database is session-wide state, so only one thread at a time may switch it.
_CURRENT_DATABASE_LOCK = threading.Lock()
# The limit on concurrent output file writers per task is also session-wide.
_CONCURRENT_WRITERS_LOCK = threading.Lock()
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES_PER_TASK = 32


@dataclass(frozen=True)
class Warehouse:
    """A catalog database.

    Without a ``location``, tables are managed by the catalog. ``file_format`` may be ``hive`` in a session
    with Hive support. Setting ``files_per_table`` triggers a shuffle; otherwise each task writes its own file.
    """

    spark: SparkSession
    database: str
    location: str | None = None
    file_format: str = "parquet"
    files_per_table: int | None = None

    @classmethod
    def at(cls, spark: SparkSession, location: str, **settings) -> "Warehouse":
        """Return the warehouse at ``location``, with a unique database name derived from a hash of the path."""
        digest = hashlib.sha256(
            filesystem.qualify_path(spark, location).encode()
        ).hexdigest()
        return cls(spark, f"casemart_{digest[:16]}", location, **settings)

    def create(self) -> None:
        """Create the database if it does not exist."""
        location_clause = (
            f" LOCATION {_quote_string_literal(self._folder())}"
            if self.location
            else ""
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)}{location_clause}"
        )

    def has(self, name: str) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self._qualified(name))

    def read(self, name: str) -> DataFrame:
        """Read a table, falling back to its folder if it is not in the catalog (e.g. no persistent metastore)."""
        if self.location and not self.has(name):
            return self.spark.read.format(self.file_format).load(
                f"{self._folder()}/{name}"
            )
        return self.spark.table(self._qualified(name))

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Replace a table's data and schema. The existing table is untouched until the new one is fully written."""
        if self.files_per_table:
            df = df.repartition(self.files_per_table)
        writer = df.write.format(self.file_format)
        table = self._qualified(name)
        staging_table = self._qualified(generate_unique_name("incoming"))
        write_context = (
            _unsorted_partition_writes(self.spark) if partition_by else nullcontext()
        )
        if not self.location:
            with write_context:
                writer.saveAsTable(staging_table, partitionBy=partition_by)
            self.drop(name)
            self.spark.sql(f"ALTER TABLE {staging_table} RENAME TO {table}")
        else:
            with replacing(
                self.spark, self._folder(), name
            ) as staging_path, write_context:
                writer.saveAsTable(
                    staging_table, partitionBy=partition_by, path=staging_path
                )
                self.drop(name)
            self.spark.sql(
                f"CREATE TABLE {table} LIKE {staging_table} LOCATION {_quote_string_literal(f'{self._folder()}/{name}')}"
            )
            self.spark.sql(f"DROP TABLE {staging_table}")
        if partition_by:
            self.spark.sql(f"REPAIR TABLE {table} SYNC PARTITIONS")

    def replace_partitions(self, name: str, df: DataFrame) -> None:
        """Dynamically overwrite only the partitions present in ``df``. They are swapped in once all are written."""
        table = self._qualified(name)
        self.spark.sql(
            f"ALTER TABLE {table} SET SERDEPROPERTIES ('partitionOverwriteMode' = 'dynamic')"
        )
        with _unsorted_partition_writes(self.spark):
            df.select(*self.read(name).columns).write.insertInto(table, overwrite=True)

    def empty_partition(self, name: str, column: str, value: str) -> None:
        """Truncate one partition by overwriting it with an empty DataFrame."""
        partition = f"{self._qualified(name)} PARTITION ({_quote_identifier(column)} = {_quote_string_literal(value)})"
        empty_df = create_empty_df(self.spark, self.read(name).drop(column).schema)
        self.spark.sql(
            f"INSERT OVERWRITE {partition} SELECT * FROM {{nothing}}", nothing=empty_df
        )

    def drop(self, name: str) -> None:
        """Drop a table if it exists."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self._qualified(name)}")

    def recreate(self, name: str, schema: StructType) -> None:
        """Drop a table if it exists and recreate it empty with ``schema``."""
        self.create()
        self.drop(name)
        self.replace(name, create_empty_df(self.spark, schema))

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to an existing table, matching columns by name."""
        df.select(*self.read(name).columns).write.insertInto(self._qualified(name))

    def expose(self, view: str, table: str, columns: Sequence[str]) -> None:
        """Create or replace a view over the given columns of a table."""
        query = f"SELECT {', '.join(map(_quote_identifier, columns))} FROM {self._qualified(table)}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._qualified(view)} AS {query}")

    def sql(self, query: str, args: Mapping[str, object] | None = None) -> DataFrame:
        """Run SQL with unqualified table names resolved in this warehouse. ``args`` binds ``:name`` parameters."""
        catalog = self.spark.catalog
        with _CURRENT_DATABASE_LOCK:
            previous_database = catalog.currentDatabase()
            catalog.setCurrentDatabase(self.database)
            try:
                return self.spark.sql(query, args=dict(args or {}))
            finally:
                catalog.setCurrentDatabase(previous_database)

    def _folder(self) -> str:
        """Return the fully qualified location, since the catalog resolves relative paths against its own folder."""
        return filesystem.qualify_path(self.spark, self.location)

    def _qualified(self, name: str) -> str:
        return f"{_quote_identifier(self.database)}.{_quote_identifier(name)}"


@contextmanager
def _unsorted_partition_writes(spark: SparkSession) -> Iterator[None]:
    """Enable one concurrent file writer per partition. A task sorts, and may spill, only at the open-file limit."""
    with _CONCURRENT_WRITERS_LOCK:
        previous_limit = spark.conf.get(_OPEN_FILES_SETTING)
        spark.conf.set(_OPEN_FILES_SETTING, int(previous_limit) or _OPEN_FILES_PER_TASK)
        try:
            yield
        finally:
            spark.conf.set(_OPEN_FILES_SETTING, previous_limit)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
