"""Strict parsing of CSV lines.

Spark's CSV reader repairs stray quotes and accepts values such as ``+5`` or ``1e3``. A load that must
account for every line needs to detect those cases, so these expressions enforce the format: a field either
contains no double quotes, or is fully quoted with inner quotes escaped by doubling. Nothing is trimmed.

Validation runs on whole lines rather than per field. That keeps the generated code under the JVM's method size
limit for JIT compilation; exceeding it would make a load several times slower.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, StringType

from casemart.functions.numbers import is_finite

# Possessive quantifiers keep the regex engine from recursing once per character of a long field.
_ENCLOSED_TEXT = r'(?:[^"]++|"")*+'
_BARE_TEXT = r'[^",]*+'
_FIELD_PATTERN = f'(?:"{_ENCLOSED_TEXT}"|{_BARE_TEXT})'

INTEGER_PATTERN = r"-?[0-9]++"
NUMBER_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?"
TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
_TYPE_PATTERNS = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "float": NUMBER_PATTERN,
    "double": NUMBER_PATTERN,
    "timestamp_ntz": TIMESTAMP_PATTERN,
}


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the regular expression."""
    return text.rlike(rf"\A{pattern}\z")


def strip_trailing_cr(line: Column) -> Column:
    """Remove the single trailing carriage return left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def has_field_count(line: Column, count: int) -> Column:
    """Check whether the line is well-formed with exactly ``count`` fields."""
    return is_full_match(line, ",".join([_FIELD_PATTERN] * count))


def is_well_formed(line: Column) -> Column:
    """Check whether the line is well-formed, with any number of fields."""
    return is_full_match(line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+")


def split_fields(line: Column) -> Column:
    """Split a well-formed line into fields, removing their enclosing quotes."""
    field_pattern = f'"?+((?<="){_ENCLOSED_TEXT}|{_BARE_TEXT})"?,'
    extracted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(field_pattern), 1
    )
    return F.when(line.contains('"'), extracted_fields).otherwise(F.split(line, ","))


def matches_type_patterns(line: Column, types: Iterable[DataType]) -> Column:
    """Check whether each field of the line is empty or matches the pattern for its data type."""
    patterns = [
        (
            None
            if isinstance(data_type, StringType)
            else _TYPE_PATTERNS[data_type.simpleString()]
        )
        for data_type in types
    ]
    return is_full_match(
        line,
        ",".join(f'(?:{p}|"(?:{p})?"|)' if p else _FIELD_PATTERN for p in patterns),
    )


def cast_field(field: Column, data_type: DataType) -> Column:
    """Cast a field from ``split_fields`` to ``data_type``; null if it is empty or cannot be cast."""
    if isinstance(data_type, StringType):
        return F.when(field != "", F.replace(field, F.lit('""'), F.lit('"')))
    return F.when(field != "", field.try_cast(data_type))


def is_out_of_range(field: Column, value: Column, data_type: DataType) -> Column:
    """Check whether a non-empty field produced no valid ``value``, due to numeric overflow or an invalid date."""
    return (
        ~is_finite(value)
        if isinstance(data_type, FractionalType)
        else value.isNull() & (field != "")
    )
