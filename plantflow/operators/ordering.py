"""Row numbers and running totals over groups too large for one task.

An ordered window sends a whole group to a single task. These operators range-partition the rows,
process each partition independently, and combine only the per-partition summaries.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantflow.operators.sums import sum_by
from plantflow.storage.scratch import materialize

_RANGE = "_range"
_ORIGIN = "_origin"


def sort_evenly(
    df: DataFrame, order_by: Sequence[Column | str], num_partitions: int | None = None
) -> DataFrame:
    """Sort `df` globally. Unlike a plain sort, tied rows can span partitions, which reduces skew."""
    salted = df.withColumn(_ORIGIN, F.spark_partition_id())
    partitioned = salted.repartitionByRange(
        *([num_partitions] if num_partitions else []), *order_by, _ORIGIN
    )
    return partitioned.drop(_ORIGIN).sortWithinPartitions(*order_by)


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add `output_col` with consecutive row numbers, starting at 1 and sorted by `order_by`."""
    partitioned = materialize(
        _range_partition(df, order_by).withColumn(
            "_serial", F.monotonically_increasing_id()
        )
    )
    # Collects one row per shuffle partition, regardless of table size.
    summaries = sorted(
        partitioned.groupBy(_RANGE).agg(F.count("*"), F.min("_serial")).collect()
    )
    starts = accumulate((size for _, size, _ in summaries), initial=1)
    offsets = {
        index: start - first_id
        for (index, _, first_id), start in zip(summaries, starts)
    }
    offset_literals = ", ".join(
        f"{offsets.get(index, 0)}L" for index in range(max(offsets, default=0) + 1)
    )
    return partitioned.select(
        *df.columns,
        F.expr(f"_serial + array({offset_literals})[{_RANGE}]").alias(output_col),
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add a running total and a group total per key for each of `measures`. Null keys form their own group.

    `<name>_so_far` is the running total including the current row, and `<name>_in_all` is the group total.
    """
    partitioned = materialize(_range_partition(df, [*keys, *order_by])).withColumns(
        {"_key": F.struct(*keys), **measures}
    )
    key_window = Window.partitionBy("_key")
    prior_ranges_window = key_window.orderBy(_RANGE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_window = (
        Window.partitionBy("_key", _RANGE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    summary_cols, total_cols = [], []
    for name in measures:
        summary_cols += [
            F.zeroifnull(F.sum(name).over(prior_ranges_window)).alias(f"{name}_before"),
            F.sum(name).over(key_window).alias(f"{name}_in_all"),
        ]
        total_cols += [
            (F.col(f"{name}_before") + F.sum(name).over(running_window)).alias(
                f"{name}_so_far"
            ),
            f"{name}_in_all",
        ]
    summaries = sum_by(
        partitioned.select("_key", _RANGE, *measures), ["_key", _RANGE]
    ).select("_key", _RANGE, *summary_cols)
    return partitioned.join(summaries, ["_key", _RANGE]).select(
        *df.columns, *total_cols
    )


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort into numbered range partitions. Their bounds are sampled, so materialize the result before reusing it."""
    return sort_evenly(df, order_by).withColumn(_RANGE, F.spark_partition_id())
