"""Strict parsing of string fields.

Spark's casts accept tabs, partial dates and similar malformed input. An export that contains them
is corrupt, so these helpers validate the format first and return null if it does not match.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|\z)"


def parse_strict_integer(text: Column, data_type: str) -> Column:
    """Parse an optionally signed string of ASCII digits that fits `data_type`."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_strict_date(text: Column) -> Column:
    """Parse a valid yyyy-MM-dd date, ignoring any suffix that starts with a space or a T."""
    return F.when(
        text.rlike(_DATE_PATTERN),
        F.substring(text, 1, len("yyyy-MM-dd")).try_cast("date"),
    )
