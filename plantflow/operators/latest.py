"""Deduplicate rows, keeping the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the row with the highest `order_by` values for each key, breaking ties on the remaining columns.

    Nulls sort lowest. Using an aggregate instead of a window lets each task reduce a hot key to
    one row before the shuffle. If set, `count_as` names an extra column with the key's row count.
    """
    sort_cols = ", ".join(
        [*order_by, *(name for name in df.columns if name not in (*keys, *order_by))]
    )
    latest = df.groupBy(*keys).agg(
        F.expr(f"max(struct({sort_cols})) AS _winner"), F.expr("count(*) AS _rows")
    )
    columns = [name if name in keys else f"_winner.{name}" for name in df.columns]
    if count_as:
        columns.append(f"_rows AS {count_as}")
    return latest.selectExpr(*columns)
