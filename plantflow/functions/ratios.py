"""Ratio expressions that are safe in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide using the reporting convention: 0 when the denominator is 0, null when it is null."""
    denominator = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.when(denominator == 0, 0.0).otherwise(F.try_divide(numerator, denominator))
