"""Expressions for parsing delimited text fields into typed values.

Spark's casts accept more than the file formats do (``NaN``, ``1d``, hexadecimal), so each field
is validated against a regex before casting. Padding is any character up to U+0020.
"""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, when

PADDING_CHARACTERS = "".join(map(chr, range(0x21)))

# Regex patterns for numeric fields in rating files and personal lists.
PADDING = r"[\x00-\x20]*+"
INTEGER = r"[+-]?[0-9]++"
DECIMAL = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def trim_padding(field: Column) -> Column:
    """Trim leading and trailing padding. Non-breaking spaces are preserved."""
    return btrim(field, lit(PADDING_CHARACTERS))


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only padding."""
    return text.rlike(rf"\A{PADDING}\z")


def parse_integer(field: Column) -> Column:
    """Parse the field as a 64-bit integer, returning null if it is invalid."""
    return _validate_numeric_field(field, INTEGER).try_cast("bigint")


def parse_decimal(field: Column) -> Column:
    """Parse the field as a double, returning null if it is not a decimal number."""
    return _validate_numeric_field(field, DECIMAL).try_cast("double")


def _validate_numeric_field(field: Column, pattern: str) -> Column:
    # No trim is needed because the casts ignore padding.
    return when(field.rlike(rf"\A{PADDING}{pattern}{PADDING}\z"), field)
