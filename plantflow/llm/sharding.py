"""Size-balanced sharding that never splits a group (minimax contiguous partitioning).

Groups are sorted by key. A binary search finds the minimum capacity at which greedy packing fits them
into the requested number of shards. When several split points satisfy that capacity, the most balanced
one is chosen, so that the unused capacity does not all end up in the last shard.

Cumulative group sizes stay in a DataFrame. The search starts from a coarse sample of group boundaries, treats
the unsampled ranges as splittable anywhere, and collects more boundaries around split points in those ranges.
Driver memory therefore scales with the number of shards, not with the corpus size.
This relaxation can only lower the capacity, so the split points are optimal once all lie on real group boundaries.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable
from math import isqrt
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantflow.llm.columns import pack_row, unpack_row
from plantflow.operators.ordering import number_rows, running_totals
from plantflow.storage.scratch import materialize

_BOUNDARIES_PER_PASS = 20_000


class _GroupBoundary(NamedTuple):
    """Cumulative group, byte and row counts at the end of a group."""

    groups: int
    size: int
    rows: int


class _CumulativeSizeIndex:
    """A sparse index of cumulative sizes at the known group boundaries.

    Every position between two non-adjacent boundaries is treated as a valid split point.
    """

    def __init__(self, boundaries: Iterable[_GroupBoundary]):
        self._ends = sorted(boundaries)
        self._sizes = [boundary.size for boundary in self._ends]
        self.total = self._sizes[-1]

    def around(self, position: int) -> tuple[_GroupBoundary, _GroupBoundary]:
        """Return the nearest known boundary on each side of `position`, or the same one twice on an exact match."""
        return (
            self._ends[bisect_right(self._sizes, position) - 1],
            self._ends[bisect_left(self._sizes, position)],
        )

    def cuts_around(self, position: int) -> tuple[int, int]:
        """Return the nearest split point on each side of `position`."""
        position = min(max(position, 0), self.total)
        lower, upper = self.around(position)
        return (
            (lower.size, upper.size)
            if upper.groups - lower.groups == 1
            else (position, position)
        )

    def latest_end(self, start: int, capacity: int) -> int:
        """Return the end of a shard filled greedily from `start`, taking at least one group."""
        return max(
            self.cuts_around(start + capacity)[0], self.cuts_around(start + 1)[1]
        )

    def earliest_start(self, end: int, capacity: int) -> int:
        """Return the start of a shard filled greedily backwards from `end`, taking at least one group."""
        return min(self.cuts_around(end - capacity)[1], self.cuts_around(end - 1)[0])


def assign_shards(
    rows: DataFrame,
    num_shards: int,
    group: Column,
    size: Column,
    order: Column,
    ends_per_pass: int = _BOUNDARIES_PER_PASS,
) -> DataFrame:
    """Add a zero-based `shard` ID and `slot`, the row's consecutive zero-based index within its shard.

    Rows with the same `group` key, including null, share a shard, and the largest shard is as small as any
    contiguous partition of the sorted groups allows. An oversized group gets its own shard, and the other
    groups are balanced across the remaining shards. A shard is empty only if there are fewer groups than
    shards. Slots are ordered by `group`, then `order`; ties get consecutive slots. A `size` that is null
    or below 1 is treated as 1. Other columns are preserved unless named `shard` or `slot`. Empty input
    returns no rows.

    All columns of `rows` are sorted and materialized once, so drop large unused columns first.
    `ends_per_pass` sets the initial boundary sample size. It trades passes for memory and never affects
    the maximum shard size.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed_df = pack_row(
        rows, group=group, size=F.greatest(size.cast("long"), F.lit(1)), order=order
    )
    numbered_df = number_rows(keyed_df, ["group", "order"], "place")
    start_offsets = [
        boundary.rows
        for boundary in _find_shard_starts(
            _compute_group_boundaries(numbered_df), num_shards, ends_per_pass
        )
    ]

    splits = [float("-inf"), *(offset + 0.5 for offset in start_offsets), float("inf")]
    bucketed_df = Bucketizer(
        splits=splits, inputCol="place", outputCol="bucket"
    ).transform(numbered_df)
    shard = F.col("bucket").cast("int") - 1
    shard_start = F.expr(
        f"array({', '.join(f'{offset}L' for offset in start_offsets)})"
    )[shard]
    return unpack_row(bucketed_df, shard=shard, slot=F.col("place") - 1 - shard_start)


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write rows with `shard` and `slot` columns to a new folder as Parquet, partitioned by shard.

    A large shard is written by several tasks. Reading its files in part-number order yields rows in slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)


def _compute_group_boundaries(numbered_df: DataFrame) -> DataFrame:
    groups_df = numbered_df.groupBy("group").agg(
        F.sum("size").alias("own_size"), F.count("*").alias("own_rows")
    )
    measures = {
        "groups": F.lit(1),
        "size": F.col("own_size"),
        "rows": F.col("own_rows"),
    }
    cumulative_df = running_totals(
        groups_df.withColumn("corpus", F.lit(0)), ["corpus"], ["group"], measures
    )
    return materialize(
        cumulative_df.select(
            "own_size", *(F.col(f"{name}_so_far").alias(name) for name in measures)
        )
    )


def _find_shard_starts(
    boundaries_df: DataFrame, num_shards: int, ends_per_pass: int
) -> list[_GroupBoundary]:
    """Return the group boundary at which each non-empty shard starts."""
    boundaries = {0: _GroupBoundary(0, 0, 0)}
    num_groups, total_size = boundaries_df.agg(F.max("groups"), F.max("size")).first()
    if num_groups is None:
        return [boundaries[0]]

    # At most `ends_per_pass` groups can be this large. Collecting them up front saves passes.
    large_groups = [
        row.groups
        for row in boundaries_df.filter(F.col("own_size") * ends_per_pass > total_size)
        .select("groups")
        .collect()
    ]
    to_fetch = {
        *large_groups,
        *(group_number - 1 for group_number in large_groups),
        *range(max(num_groups - num_shards, 0), num_groups + 1),
    }
    to_fetch.update(range(0, num_groups, num_groups // ends_per_pass + 1))
    search_radius = max(ends_per_pass // (3 * num_shards), isqrt(num_shards) + 1)
    while to_fetch:
        boundaries |= {
            boundary.groups: boundary
            for boundary in _collect_boundaries(
                boundaries_df, to_fetch - boundaries.keys()
            )
        }
        size_index = _CumulativeSizeIndex(boundaries.values())
        cut_bounds = [
            size_index.around(cut)
            for cut in _find_balanced_cuts(
                size_index, _find_min_capacity(size_index, num_shards), num_shards
            )
        ]
        to_fetch = set()
        for lower, upper in (
            (lower.groups, upper.groups)
            for lower, upper in cut_bounds
            if lower != upper
        ):
            to_fetch.update(
                range(max(lower - search_radius, 0), lower),
                range(upper, min(upper + search_radius, num_groups)),
            )
            to_fetch.update(
                range(lower, upper, (upper - lower - 1) // search_radius + 1)
            )
        # Widen the search: resolving one split point shifts the later ones, and the shift grows with the shard count.
        search_radius *= 2

    # Move the last split points earlier if needed to leave at least one group per shard.
    group_numbers = [boundary.groups for boundary, _ in cut_bounds]
    num_nonempty = min(num_shards, num_groups)
    return [
        boundaries[0],
        *(
            boundaries[min(group_numbers[shard - 1], num_groups - num_nonempty + shard)]
            for shard in range(1, num_nonempty)
        ),
    ]


def _collect_boundaries(
    boundaries_df: DataFrame, group_numbers: set[int]
) -> list[_GroupBoundary]:
    keys_df = boundaries_df.sparkSession.createDataFrame(
        pa.table({"groups": pa.array(sorted(group_numbers), pa.int64())})
    )
    matched_df = boundaries_df.join(keys_df, "groups", "left_semi").select(
        "groups", "size", "rows"
    )
    return [_GroupBoundary(*row) for row in matched_df.collect()]


def _find_min_capacity(size_index: _CumulativeSizeIndex, num_shards: int) -> int:
    def is_feasible(capacity: int) -> bool:
        position = 0
        for _ in range(num_shards):
            position = size_index.latest_end(position, capacity)
        return position == size_index.total

    low, high = 1, size_index.total
    while low < high:
        mid = (low + high) // 2
        low, high = (low, mid) if is_feasible(mid) else (mid + 1, high)
    return low


def _find_balanced_cuts(
    size_index: _CumulativeSizeIndex, capacity: int, num_shards: int
) -> list[int]:
    """Return each shard's end position, as close to an even split as `capacity` allows for it and later shards."""
    earliest_ends = [size_index.total]
    for _ in range(num_shards - 1):
        earliest_ends.append(size_index.earliest_start(earliest_ends[-1], capacity))
    cuts = [0]
    for remaining_shards in range(num_shards, 0, -1):
        target = cuts[-1] + (size_index.total - cuts[-1]) // remaining_shards
        nearest_cut = min(
            size_index.cuts_around(target), key=lambda cut: abs(cut - target)
        )
        lower_bound = max(
            earliest_ends[remaining_shards - 1], size_index.latest_end(cuts[-1], 0)
        )
        cuts.append(
            min(
                max(nearest_cut, lower_bound), size_index.latest_end(cuts[-1], capacity)
            )
        )
    return cuts[1:]
