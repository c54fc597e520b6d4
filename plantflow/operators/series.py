"""Operators on daily time series. A series has at most one row per key and day, so the size of
a per-key window is bounded by the number of calendar days."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantflow.functions.dates import explode_date_range
from plantflow.operators.frames import union_all
from plantflow.operators.joins import lookup_join
from plantflow.operators.sums import sum_by


def fill_missing_days(
    daily_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    first: Column | None = None,
    last: Column | None = None,
) -> DataFrame:
    """Fill date gaps in each key's series with rows whose measures are zero.

    A key's series runs from `first` through `last`, which default to its earliest and latest dates.
    This range must cover all dates in `daily_df`.
    """
    date_window = Window.partitionBy(*keys).orderBy(date_col)
    row_date = F.col(date_col)
    fill_start = (
        row_date
        if first is None
        else F.nvl2(F.lag(date_col).over(date_window), row_date, first)
    )
    fill_end = F.coalesce(
        F.date_sub(F.lead(date_col).over(date_window), 1),
        row_date if last is None else last,
    )
    is_original_row = F.col("_day") == row_date
    measures = [name for name in daily_df.columns if name not in (*keys, date_col)]
    return (
        daily_df.withColumns({"_since": fill_start, "_until": fill_end})
        .withColumn("_day", explode_date_range("_since", "_until"))
        .select(
            *keys,
            F.col("_day").alias(date_col),
            *(
                F.when(is_original_row, F.col(name)).otherwise(0).alias(name)
                for name in measures
            ),
        )
    )


def daily_balances(
    movements: DataFrame, keys: Sequence[str], date_col: str, last: Column
) -> DataFrame:
    """Compute each key's daily running balance through `last` from dated increases and decreases.

    Movements are summed per day before date gaps are filled, so the cost does not depend on
    how long each movement stays in effect.
    """
    measures = [name for name in movements.columns if name not in (*keys, date_col)]
    net_movements = sum_by(movements, [*keys, date_col])
    running_window = Window.partitionBy(*keys).orderBy(date_col)
    return fill_missing_days(
        net_movements.filter(F.col(date_col) <= last), keys, date_col, last=last
    ).withColumns({name: F.sum(name).over(running_window) for name in measures})


def as_of_join(
    df: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    date_col: str,
    series_date_col: str,
) -> DataFrame:
    """Join each row to its key's latest series entry on or before the row's date, or nulls if there is none.

    Each distinct key and date pair is resolved once and joined back, so the rows of a hot key
    in `df` are never sorted in a single task.
    """
    series_cols = [name for name in series.columns if name not in keys]
    timeline = union_all(
        [
            df.select(*keys, date_col).dropna().distinct(),
            series.dropna(subset=series_date_col).select(
                *keys,
                F.col(series_date_col).alias(date_col),
                F.struct(*series_cols).alias("_entry"),
            ),
        ]
    )
    running_window = Window.partitionBy(*keys).orderBy(date_col)
    matches = (
        timeline.withColumn(
            "_answer", F.last("_entry", ignorenulls=True).over(running_window)
        )
        .filter("_entry IS NULL AND _answer IS NOT NULL")
        .select(*keys, date_col, "_answer.*")
    )
    return lookup_join(df, matches, [*keys, date_col], "left").select(
        *df.columns, *series_cols
    )
