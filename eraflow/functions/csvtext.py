"""Column expressions for delivered CSV text: unquoted, comma-separated lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field counts of the two delivered clinical file kinds, and their name prefixes.
CONDITION_FILE_PREFIX = "CDM_CONDITION_OCCURRENCE"
EXPOSURE_FILE_PREFIX = "CDM_DRUG_EXPOSURE"
CONDITION_FIELDS = 11
EXPOSURE_FIELDS = 18

# Whole-field patterns a value must match to be typed on load.
INTEGER_PATTERN = "^-?[0-9]+$"
DECIMAL_PATTERN = "^-?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def strip_line_break(line: Column) -> Column:
    """Drop a trailing carriage return, which belongs to the line break."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(line: Column) -> Column:
    """Split an unquoted line on commas, keeping empty trailing fields; a
    double quote is plain text."""
    return F.split(strip_line_break(line), ",", -1)


def file_kind(file_name: Column) -> Column:
    """'condition' or 'exposure' from the delivered file's name, else NULL."""
    return F.when(file_name.startswith(CONDITION_FILE_PREFIX), F.lit("condition")).when(
        file_name.startswith(EXPOSURE_FILE_PREFIX), F.lit("exposure")
    )


def expected_fields(file_name: Column) -> Column:
    """Number of fields a data line of the file must have."""
    return F.when(file_name.startswith(CONDITION_FILE_PREFIX), F.lit(CONDITION_FIELDS)).when(
        file_name.startswith(EXPOSURE_FILE_PREFIX), F.lit(EXPOSURE_FIELDS)
    )


def field_or_null(fields: Column, position: int) -> Column:
    """The field at ``position`` (0-based), an empty field as NULL."""
    v = fields.getItem(position)
    return F.when(v != F.lit(""), v)


def typed_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Text that is a decimal integer, cast; NULL for NULL or anything else
    (including values out of range for ``sql_type``)."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(sql_type))


def typed_decimal(text: Column) -> Column:
    """Text that is a decimal number, as double; NULL otherwise."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
