"""Parse CSV lines into typed records. Every data line is either accepted or rejected with a reason.

The input is any DataFrame with ``line_id``, ``file_name`` and ``line_text``: a raw line table in the lake, or the
output of ``sources.csv_files.read_lines``. Files are ordered by name and lines by ``line_id``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from casemart.functions.columns import any_of
from casemart.functions.csv_fields import (
    NUMBER_PATTERN,
    cast_field,
    has_field_count,
    is_out_of_range,
    matches_type_patterns,
    is_full_match,
    split_fields,
    strip_trailing_cr,
)
from casemart.workspace import lookup_table, materialize

LINE_ORDER = ("file_name", "line_id")
LINE_COLUMNS = ("line_id", "file_name", "line_text")

_SAFE_INTEGER = r"-?[0-9]{1,18}"


@dataclass(frozen=True)
class Records:
    """One row per data line: the raw line, the fields of the ``layout`` schema, and a ``reason`` if it is rejected."""

    rows: DataFrame
    layout: StructType

    def accepted(self, *extra_cols: str) -> DataFrame:
        """Return the valid records, selecting ``extra_cols`` followed by the parsed fields."""
        return self.rows.filter(F.col("reason").isNull()).select(
            *extra_cols, *self.layout.names
        )

    def rejected(self) -> DataFrame:
        """Return the rejected lines with their raw text and rejection reason."""
        return self.rows.filter(F.col("reason").isNotNull()).drop(*self.layout.names)

    def reject(self, condition: Column, reason: str) -> "Records":
        """Reject lines matching ``condition`` with ``reason``, preserving any earlier rejection reason."""
        first_reason = F.coalesce("reason", F.when(condition, reason))
        return Records(self.rows.withColumn("reason", first_reason), self.layout)

    def stored(self) -> "Records":
        """Materialize the records so that downstream consumers do not parse them again."""
        return Records(materialize(self.rows), self.layout)


def data_lines(lines: DataFrame) -> DataFrame:
    """Drop empty lines and each file's header line."""
    headers = lookup_table(
        lines.groupBy("file_name").agg(F.min("line_id").alias("line_id"))
    )
    non_empty = lines.filter(~F.col("line_text").isin("", "\r"))
    return non_empty.join(headers, list(LINE_ORDER), "left_anti")


def matches_layout(schema: StructType) -> Column:
    """Check that a line is well-formed and has as many fields as ``schema``."""
    return has_field_count(_line_body(), len(schema))


def with_text_fields(valid_lines: DataFrame, schema: StructType) -> DataFrame:
    """Replace ``line_text`` with one string column per field, for lines that already match ``schema``."""
    string_cols = {
        name: cast_field(F.col("fields")[i], StringType())
        for i, name in enumerate(schema.names)
    }
    split = valid_lines.withColumn("fields", split_fields(_line_body()))
    return split.withColumns(string_cols).drop("fields", "line_text")


def parse_typed_records(lines: DataFrame, schema: StructType) -> Records:
    """Parse data lines into typed fields, rejecting malformed lines (``bad_shape``), then values (``bad_value``)."""
    fields = F.col("fields")
    split = data_lines(lines).withColumn(
        "fields", F.when(matches_layout(schema), split_fields(_line_body()))
    )
    parsed = split.withColumns(
        {
            field.name: cast_field(fields[i], field.dataType)
            for i, field in enumerate(schema)
        }
    )

    reason = F.when(fields.isNull(), "bad_shape")
    non_string_fields = [
        (i, field)
        for i, field in enumerate(schema)
        if not isinstance(field.dataType, StringType)
    ]
    if non_string_fields:
        invalid_format = ~matches_type_patterns(
            _line_body(), [field.dataType for field in schema]
        )
        out_of_range = [
            is_out_of_range(fields[i], F.col(field.name), field.dataType)
            for i, field in non_string_fields
        ]
        reason = reason.when(any_of(invalid_format, *out_of_range), "bad_value")
    # The generator blocks predicate pushdown. Without it, a filter would re-split the line for every field.
    record = F.inline(F.array(F.struct(reason.alias("reason"), *schema.names)))
    return Records(parsed.select(*LINE_COLUMNS, record), schema)


def parse_keyed_records(lines: DataFrame, schema: StructType, key: str) -> Records:
    """Parse and materialize typed records, rejecting those with a null ``key`` as ``missing_key``."""
    return (
        parse_typed_records(lines, schema)
        .reject(F.col(key).isNull(), "missing_key")
        .stored()
    )


def parse_unique_records(lines: DataFrame, schema: StructType, key: str) -> Records:
    """Parse records and deduplicate them by primary key, keeping the first valid record for each key.

    Duplicates are rejected as ``repeated_key``, with ``winner_line_id`` pointing to the retained line. Only
    duplicated keys are joined back, which avoids shuffling the lines as long as there are few duplicates.
    """
    records = parse_keyed_records(lines, schema, key)
    position = F.struct(*LINE_ORDER)
    by_key = records.accepted(*LINE_ORDER).groupBy(key)
    key_stats = by_key.agg(
        F.min(position).alias("winner"), F.count("*").alias("claims")
    )
    duplicate_keys = lookup_table(
        key_stats.filter(F.col("claims") > 1).select(key, "winner")
    )
    is_duplicate = F.col("reason").isNull() & (position != F.col("winner"))
    rows = records.rows.join(duplicate_keys, key, "left")
    rows = rows.withColumn(
        "winner_line_id", F.when(is_duplicate, F.col("winner.line_id"))
    ).drop("winner")
    return Records(rows, schema).reject(
        F.col("winner_line_id").isNotNull(), "repeated_key"
    )


def infer_field_types(lines: DataFrame, field_count: int) -> DataFrame:
    """Apply ``count_field_types`` to the well-formed data lines that have ``field_count`` fields."""
    well_formed = data_lines(lines).filter(has_field_count(_line_body(), field_count))
    return count_field_types(
        well_formed.select(split_fields(_line_body()).alias("fields"))
    )


def count_field_types(split_lines: DataFrame, *group_cols: str) -> DataFrame:
    """Count the non-empty, integer and numeric values in the ``fields`` arrays and infer each field's type.

    Results are grouped by ``group_cols`` and ``field_no``. There is no sampling, so a single non-numeric value
    makes a field a string. Dates are inferred as strings.
    """
    fields = split_lines.select(
        *group_cols, F.posexplode("fields").alias("index", "field")
    )
    type_counts = fields.groupBy(
        *group_cols, (F.col("index") + 1).alias("field_no")
    ).agg(
        F.count_if(F.col("field") != "").alias("filled"),
        F.count_if(is_full_match(F.col("field"), _SAFE_INTEGER)).alias("integers"),
        F.count_if(is_full_match(F.col("field"), NUMBER_PATTERN)).alias("numbers"),
    )
    non_empty_count = F.col("filled")
    inferred_type = (
        F.when((non_empty_count == 0) | (non_empty_count > F.col("numbers")), "string")
        .when(non_empty_count == F.col("integers"), "bigint")
        .otherwise("double")
    )
    return type_counts.withColumn("inferred_type", inferred_type)


def _line_body() -> Column:
    return strip_trailing_cr(F.col("line_text"))
