"""Parse CSV files with unknown schemas, reading columns from each file's header and inferring types from its values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from casemart.functions.csv_fields import (
    cast_field,
    is_well_formed,
    split_fields,
    strip_trailing_cr,
)
from casemart.operators.csv_records import LINE_COLUMNS, count_field_types
from casemart.workspace import broadcast_if_small, lookup_table, materialize

# Inferred types in widening order: each can hold the values of the preceding types.
_WIDENING = ("bigint", "double", "string")
# Column names are collected to the driver, so tables with more columns than this are rejected.
_MAX_COLUMNS = 10_000


class HeadedFiles:
    """Parses a DataFrame of CSV lines once and validates each data line against its file's header.

    A line is valid if it is well-formed and has as many fields as the header. If a header is empty or
    malformed, all data lines in that file are rejected.
    """

    def __init__(self, lines: DataFrame):
        first_lines = lines.groupBy("file_name").agg(
            F.min(F.struct("line_id", "line_text")).alias("first")
        )
        header_id = F.col("first.line_id").alias("header_id")
        names = _parse_fields(F.col("first.line_text")).alias("names")
        headers = materialize(first_lines.select("file_name", header_id, names))
        widths = broadcast_if_small(headers).select(
            "file_name", "header_id", F.array_size("names").alias("width")
        )
        non_empty = lines.filter(~F.col("line_text").isin("", "\r")).join(
            widths, "file_name"
        )
        parsed = non_empty.filter(F.col("line_id") != F.col("header_id")).withColumn(
            "fields", _parse_fields(F.col("line_text"))
        )
        is_valid = (F.array_size("fields") == F.col("width")).eqNullSafe(True)
        fields_or_raw = {
            "fields": F.when(is_valid, F.col("fields")),
            "line_text": F.when(~is_valid, F.col("line_text")),
        }
        self._lines = materialize(
            parsed.withColumns(fields_or_raw).select(*LINE_COLUMNS, "fields")
        )

        header_fields = headers.select(
            "file_name", F.posexplode("names").alias("index", "name")
        ).select(
            "file_name",
            (F.col("index") + 1).alias("field_no"),
            _as_string(F.col("name")).alias("column_name"),
        )
        typed = header_fields.join(
            count_field_types(self._lines, "file_name"),
            ["file_name", "field_no"],
            "left",
        )
        column_type = F.coalesce("inferred_type", F.lit("string")).alias("column_type")
        self._columns = materialize(
            typed.select(*header_fields.columns, column_type, "filled")
        )

    def rejected(self) -> DataFrame:
        """Return the rejected data lines with their raw text."""
        return self._lines.filter(F.col("line_text").isNotNull()).select(*LINE_COLUMNS)

    def line_counts(self) -> DataFrame:
        """Return the ``kept`` and ``quarantined`` line counts for each file that has data lines."""
        rejected_count = F.count("line_text")
        counts = (F.count("*") - rejected_count).alias("kept"), rejected_count.alias(
            "quarantined"
        )
        return self._lines.groupBy("file_name").agg(*counts)

    def cells(self) -> DataFrame:
        """Return one row per field of each valid line, with its value and its column name and type in that file."""
        fields = self._lines.select(
            "file_name", "line_id", F.posexplode("fields").alias("index", "field")
        )
        numbered = fields.withColumn("field_no", F.col("index") + 1)
        return numbered.join(
            broadcast_if_small(self._columns), ["file_name", "field_no"]
        ).select(
            "file_name",
            "line_id",
            "field_no",
            "column_name",
            "column_type",
            _as_string(F.col("field")).alias("text_value"),
            F.when(
                F.col("column_type") != "string", F.col("field").try_cast("double")
            ).alias("number_value"),
        )

    def table(self) -> DataFrame:
        """Return valid lines as ``line_id`` plus typed columns, merging file schemas by case-insensitive name.

        Each column gets the narrowest type that fits all files, and is null for files that lack it. Unnamed
        columns are called ``field``. A name's second occurrence, or a column named ``line_id``, is suffixed ``#2``.
        """
        name = F.coalesce("column_name", F.lit("field"))
        name_window = Window.partitionBy("file_name", F.lower(name)).orderBy("field_no")
        occurrence = F.row_number().over(name_window) + (
            F.lower(name) == "line_id"
        ).cast("int")
        label = F.when(occurrence > 1, F.concat_ws("#", name, occurrence)).otherwise(
            name
        )
        columns = self._columns.withColumn("label", label).withColumn(
            "key", F.lower("label")
        )
        type_rank = F.when(
            F.col("filled") > 0,
            F.array_position(F.lit(list(_WIDENING)), F.col("column_type")),
        )
        merged_columns = columns.groupBy("key").agg(
            F.min("field_no"), F.min("label"), F.zeroifnull(F.max(type_rank))
        )
        column_specs = sorted(
            merged_columns.take(_MAX_COLUMNS + 1), key=lambda column: column[1:]
        )
        if len(column_specs) > _MAX_COLUMNS:
            raise ValueError(f"the headers name more than {_MAX_COLUMNS} columns")

        indices = [
            F.min(F.when(F.col("key") == key, F.col("field_no") - 1))
            for key, *_ in column_specs
        ]
        positions = lookup_table(
            columns.groupBy("file_name").agg(
                F.array(*indices).cast("array<int>").alias("places")
            )
        )
        values = [
            cast_field(
                F.get("fields", F.col("places")[i]),
                DataType.fromDDL(_WIDENING[max_rank - 1]),
            ).alias(label)
            for i, (_, _, label, max_rank) in enumerate(column_specs)
        ]
        return (
            self._lines.filter(F.col("line_text").isNull())
            .join(positions, "file_name")
            .select("line_id", *values)
        )


def _parse_fields(line: Column) -> Column:
    body = strip_trailing_cr(line)
    return F.when((body != "") & is_well_formed(body), split_fields(body))


def _as_string(field: Column) -> Column:
    return cast_field(field, StringType())
