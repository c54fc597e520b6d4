"""Text cleaning that does not depend on locale or Unicode version."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def clip(column: str, max_length: int) -> Column:
    """Truncate a string column to `max_length` code points. Casting to VARCHAR would not truncate it."""
    return F.substring(column, 1, max_length).alias(column)


def normalize_label(column: Column | str) -> Column:
    """Trim spaces and lowercase A-Z so that manually entered variants of a label compare equal."""
    return F.translate(F.trim(column), ascii_uppercase, ascii_lowercase)
