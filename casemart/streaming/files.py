"""Incremental ingestion of cleaned CSV files from a landing directory."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casemart.functions.dates import to_calendar_date
from casemart.operators.csv_records import parse_keyed_records
from casemart.schemas import CLEANED_REPORT_FILE_SCHEMA, FILE_LINES_SCHEMA
from casemart.sources.csv_files import number_lines, stream_lines
from casemart.sources.numbered import NumberedTable
from casemart.streaming.runner import DEFAULT_TRIGGER, Pace
from casemart.workspace import run_concurrently

_LEDGER_SCHEMA = "file_name string, accepted bigint, quarantined bigint, first_day date, last_day date"
_QUARANTINE_SCHEMA = "line_id bigint, file_name string, line_text string, reason string"


def _base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


class FileLoader:
    """Appends valid lines to ``reports`` and invalid lines to ``quarantine``. Files must arrive atomically.

    ``name_of`` maps a file's path to the file name stored with its lines. Line numbers start at 1.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        name_of: Callable[[Column], Column] = _base_name,
    ):
        self._spark = spark
        self._out_dir = out_dir
        self._name_of = name_of
        report_schema = StructType(
            [FILE_LINES_SCHEMA["file_name"], *CLEANED_REPORT_FILE_SCHEMA]
        )
        self.reports = NumberedTable(
            spark, f"{out_dir}/observations.parquet", report_schema
        )
        self.quarantine = NumberedTable(
            spark, f"{out_dir}/quarantine", _QUARANTINE_SCHEMA
        )
        self._ledger = NumberedTable(spark, f"{out_dir}/ledger", _LEDGER_SCHEMA)

    def load(self, landing_dir: str, pace: Pace = DEFAULT_TRIGGER) -> None:
        """Load unprocessed files from ``landing_dir`` and its subdirectories."""
        pace.run(
            stream_lines(self._spark, landing_dir, **pace.source_options()),
            self._store,
            self._out_dir,
        )

    def ledger(self) -> DataFrame:
        """Return accepted and quarantined line counts per file name, with the date range of the accepted lines."""
        return (
            self._ledger.read_all()
            .groupBy("file_name")
            .agg(
                F.sum("accepted").alias("accepted"),
                F.sum("quarantined").alias("quarantined"),
                F.min("first_day").alias("first_day"),
                F.max("last_day").alias("last_day"),
            )
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        lines = number_lines(batch_df).withColumn(
            "file_name", self._name_of(F.col("file_name"))
        )
        records = parse_keyed_records(lines, CLEANED_REPORT_FILE_SCHEMA, "uuid")
        is_accepted = F.col("reason").isNull()
        accepted_day = F.when(is_accepted, to_calendar_date("report_date"))
        file_stats = records.rows.groupBy("file_name").agg(
            F.count_if(is_accepted).alias("accepted"),
            F.count("reason").alias("quarantined"),
            F.min(accepted_day).alias("first_day"),
            F.max(accepted_day).alias("last_day"),
        )
        writes = [
            lambda: self.reports.write(batch_id, records.accepted("file_name")),
            lambda: self.quarantine.write(batch_id, records.rejected()),
        ]
        run_concurrently(batch_df.sparkSession, writes)
        self._ledger.fold(before=batch_id)
        self._ledger.write(batch_id, file_stats)
