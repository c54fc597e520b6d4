"""Build SCD Type 2 history with validity periods from a change feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantflow.functions.dates import hour_start


def validity_periods(
    changes: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Return one row per state change for each key, with `valid_from` and `valid_to`.

    `changes` must have at most one row per key and `time_col`, a timestamp without time zone.
    Its other columns are the state. `valid_to` is null for the current version.

    Changes are first compared within hourly buckets. Only the first and last change of each hour
    depend on other hours, so only those enter a window over the whole key. That window's size
    is bounded by the number of hours, even for a hot key.
    """
    state = F.struct(
        *(name for name in changes.columns if name not in (*keys, time_col))
    )
    slice_window = Window.partitionBy(*keys, "slice").orderBy("valid_from")
    hourly_changes = (
        changes.select(
            *keys,
            state.alias("state"),
            F.col(time_col).alias("valid_from"),
            hour_start(time_col).alias("slice")
        )
        .withColumn("state_before", F.lag("state").over(slice_window))
        .filter("state IS DISTINCT FROM state_before")
        .withColumn("valid_to", F.lead("valid_from").over(slice_window))
    )

    # Move each hour's first and last change into a shared null slice. The rows in between are already final.
    shared_slice = F.expr("if(state_before IS NULL OR valid_to IS NULL, NULL, slice)")
    later_changes_window = slice_window.orderBy(F.desc("valid_from")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # If an hour's first row repeats the previous state, that state stays valid until the hour's next change.
    changed_at = F.expr("if(alters, valid_from, valid_to)")
    return (
        hourly_changes.withColumn("slice", shared_slice)
        .withColumn(
            "alters",
            ~F.equal_null(
                "state", F.coalesce("state_before", F.lag("state").over(slice_window))
            ),
        )
        .withColumn(
            "valid_to",
            F.coalesce("valid_to", F.min(changed_at).over(later_changes_window)),
        )
        .filter("alters")
        .select(*keys, "state.*", "valid_from", "valid_to")
    )
