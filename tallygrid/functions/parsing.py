"""Strict numeric parsing for string columns.

Spark's casts also accept ``nan``, hexadecimal floats, type suffixes and control characters, so
values are validated with a regex first. In these patterns ``\\s`` matches ASCII whitespace.
"""

from pyspark.sql import Column
from pyspark.sql.functions import when

_BLANK_PATTERN = r"\A\s*+\z"
_INTEGER_PATTERN = r"\A\s*+[+-]?[0-9]++\s*+\z"
_DECIMAL_PATTERN = (
    r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null, empty or only whitespace."""
    return text.isNull() | text.rlike(_BLANK_PATTERN)


def integer_value(text: Column) -> Column:
    """Parse ``text`` as a 64-bit integer, e.g. ``' +07'`` as 7. Return null if invalid."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def decimal_value(text: Column) -> Column:
    """Parse ``text`` as the nearest double. Return infinity on overflow and null if invalid."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def numeric_order(text: Column) -> list[Column]:
    """Return numeric sort keys (9 before 10), with non-integers last and ties by code point."""
    return [integer_value(text).asc_nulls_last(), text.asc()]
