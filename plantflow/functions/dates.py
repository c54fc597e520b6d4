"""Date and time expressions whose results do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def hour_start(column: str) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour. `date_trunc` would convert through the session time zone."""
    return F.expr(
        f"timestampadd(HOUR, hour({column}), cast(to_date({column}) AS timestamp_ntz))"
    )


def explode_date_range(start_date: Column | str, end_date: Column | str) -> Column:
    """Generate one row per day in the inclusive range. `end_date` must not precede `start_date`."""
    return F.explode(F.sequence(start_date, end_date))
