"""Aggregate daily sums, join their labels and partition the output by day using a single shuffle.

Days are assigned round-robin to a few buckets (lanes), each hash-partitioned into slices by the join key. A task
handles one slice of one lane, so each day produces one file per slice and labels are replicated per lane, not per row.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.jvm import scanned_bytes
from plantflow.operators.joins import fits_broadcast, get_shuffle_partitions
from plantflow.operators.sums import join_labels_to_sums, sum_by

_LANES = 8
_SCANNED_BYTES_PER_TASK = 2**23
_TASK_COLUMN = "_task"


def estimate_slice_count(detail_df: DataFrame) -> int:
    """Estimate the slices per lane from the scan size, limited by the session's shuffle partition count."""
    num_partitions = min(
        scanned_bytes(detail_df) // _SCANNED_BYTES_PER_TASK + 1,
        get_shuffle_partitions(detail_df.sparkSession),
    )
    return ceil(num_partitions / _LANES)


def labelled_daily_sums(
    partial_sums: DataFrame,
    day: str,
    labels: DataFrame,
    key: str,
    measures: Sequence[str],
    num_slices: int,
) -> DataFrame:
    """Sum `measures` by all other columns and join `labels` on an integer `key`, as `join_labels_to_sums` does.

    Each `day` in the result, including null, spans at most `num_slices` partitions.
    """

    def repartition_by_grid(df: DataFrame, lane_expr: str) -> DataFrame:
        partition_id = F.expr(
            f"int({lane_expr} * {num_slices} + pmod(xxhash64(bigint({key})), {num_slices}))"
        )
        return df.withColumn(_TASK_COLUMN, partition_id).repartitionById(
            _LANES * num_slices, _TASK_COLUMN
        )

    grain = [name for name in partial_sums.columns if name not in measures]
    sums = sum_by(
        repartition_by_grid(
            partial_sums, f"pmod(coalesce(unix_date({day}), 0), {_LANES})"
        ),
        [_TASK_COLUMN, *grain],
    )
    if fits_broadcast(labels):
        return join_labels_to_sums(sums, F.broadcast(labels), key, measures).drop(
            _TASK_COLUMN
        )
    replicated_labels = labels.withColumn(
        "_lane", F.expr(f"explode(sequence(0, {_LANES - 1}))")
    )
    return join_labels_to_sums(
        sums,
        repartition_by_grid(replicated_labels, "_lane").drop("_lane"),
        [_TASK_COLUMN, key],
        measures,
    ).drop(_TASK_COLUMN)
