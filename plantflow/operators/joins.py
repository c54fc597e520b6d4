"""Skew-resistant joins between a large table and a lookup table.

A standing work order or a continuous run can account for a third of its child table. Adaptive query
execution (AQE) splits a skewed partition only when both join inputs come directly from a shuffle.
A deduplicated lookup does not, so hot keys are salted explicitly here.
"""

from collections.abc import Sequence
from itertools import pairwise
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.jvm import broadcast_threshold, estimated_bytes, scanned_bytes
from plantflow.operators.frames import union_all

_SALT = "_salt"
# Larger tables need a smaller sample fraction to detect hot keys. The minimum covers sources of unknown size.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_FRACTION = 0.0001
_MAX_SAMPLE_BYTES = 2**28
_TINY_BYTES = 2**20
_IDS_PER_BUCKET = 4096
_MAX_PUSHDOWN_RANGES = 16
# Hot keys are cached for the lifetime of the sampled DataFrame, so other joins can reuse them.
_hot_keys: WeakKeyDictionary[DataFrame, dict[tuple, list[int]]] = WeakKeyDictionary()


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Compute `rows.join(lookup, keys, how)` with skew handling, for a lookup with few rows per key.

    If either side is under the session's broadcast threshold, skew cannot overload a task and a
    plain join is used. Otherwise hot keys are salted across many tasks, and only their lookup
    rows are replicated. Each side is still shuffled just once.

    Hot key detection eagerly reads the key columns, once per DataFrame, so pass the source table
    of the keys in `rows` as `sample_from`. `how` must be inner, left, left_semi or left_anti.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a lookup join cannot keep unmatched lookup rows, as {how!r} would"
        )
    keys = list(keys)
    sample_from = rows if sample_from is None else sample_from
    if fits_broadcast(lookup) or fits_broadcast(sample_from):
        return rows.join(lookup, keys, how)

    tasks = get_shuffle_partitions(rows.sparkSession)
    hot_key_cache = _hot_keys.setdefault(sample_from, {})
    if (tasks, *keys) not in hot_key_cache:
        hot_key_cache[tasks, *keys] = _hot_key_hashes(sample_from, keys, tasks)
    if not (hot_hashes := hot_key_cache[tasks, *keys]):
        return rows.join(lookup, keys, how)

    # The input partition id is a better salt than a hash or a random number: it separates exact
    # duplicates, and a retried task assigns its rows the same salt.
    is_hot = F.xxhash64(*keys).isin(hot_hashes)
    salted = rows.withColumn(
        _SALT, F.when(is_hot, F.spark_partition_id() % tasks).otherwise(0)
    )
    salts = F.when(is_hot, F.expr(f"sequence(0, {tasks - 1})")).otherwise(
        F.expr("array(0)")
    )
    return salted.join(
        lookup.withColumn(_SALT, F.explode(salts)), [*keys, _SALT], how
    ).drop(_SALT)


def has_hot_key(key: str, *tables: DataFrame) -> Column | None:
    """Return a non-null predicate matching the values of `key` that would skew a shuffle of the tables.

    The key columns are sampled eagerly. Returns None without reading any data if one of the tables is
    small enough to broadcast.
    """
    key_dfs = [table.select(key) for table in tables]
    if any(map(fits_broadcast, key_dfs)):
        return None
    hot_hashes = _hot_key_hashes(
        union_all(key_dfs), [key], get_shuffle_partitions(tables[0].sparkSession)
    )
    return F.xxhash64(key).isin(hot_hashes) if hot_hashes else F.lit(False)


def semi_join_parent(
    rows: DataFrame, parent: DataFrame, key: str, sample_from: DataFrame | None = None
) -> DataFrame:
    """Return the rows whose `key` exists in `parent`. Duplicate parent keys do not duplicate rows."""
    parent_keys = parent.select(key)
    if fits_broadcast(parent_keys):
        return rows.join(parent_keys, key, "left_semi").select(rows.columns)
    return lookup_join(
        rows, parent_keys.distinct(), [key], "left_semi", sample_from
    ).select(rows.columns)


def narrow_parent(parent: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Filter a large parent to the keys of a small child table, so that unmatched rows are never shuffled.

    Range predicates on the integer key are pushed down to the scan to enable file skipping.
    If the parent is small or the child table is large, there is no benefit and the parent is returned unchanged.
    """
    child_keys = children.select(key)
    if fits_broadcast(parent.select(key)) or not fits_broadcast(child_keys):
        return parent
    return parent.filter(_key_range_filter(child_keys, key)).join(
        child_keys, key, "left_semi"
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for `rows` is within the session's broadcast threshold."""
    return estimated_bytes(rows) <= broadcast_threshold(rows.sparkSession)


def broadcast_if_tiny(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a low-cardinality table if its estimated size is at most one megabyte.

    A shuffle on so few keys would leave most of the cluster idle. Larger tables are returned unchanged.
    """
    return F.broadcast(rows) if estimated_bytes(rows) <= _TINY_BYTES else rows


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _key_range_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a predicate of a few ranges covering all keys in `keys_df`, which must be small enough to broadcast."""
    bucket_bounds = (
        keys_df.dropna()
        .groupBy(F.expr(f"{key} div {_IDS_PER_BUCKET}"))
        .agg(F.min(key), F.max(key))
    )
    bounds = sorted((low, high) for _, low, high in bucket_bounds.collect())
    widest_gaps = sorted(
        range(1, len(bounds)), key=lambda index: bounds[index - 1][1] - bounds[index][0]
    )
    split_points = sorted({0, len(bounds), *widest_gaps[: _MAX_PUSHDOWN_RANGES - 1]})
    predicates = (
        f"{key} BETWEEN {bounds[start][0]} AND {bounds[end - 1][1]}"
        for start, end in pairwise(split_points)
    )
    return F.expr(" OR ".join(predicates) or "false")


def _hot_key_hashes(rows: DataFrame, keys: list[str], tasks: int) -> list[int]:
    """Return hashes of the keys that would each fill at least half an average partition, based on a sample.

    Sampling affects only partitioning, not results. A hot key that the sample misses is joined without salting.
    """
    fraction = min(
        _SAMPLE_FRACTION,
        max(_MAX_SAMPLE_BYTES / (scanned_bytes(rows) + 1), _MIN_SAMPLE_FRACTION),
    )
    sample = (
        rows.select(keys)
        .sample(fraction, seed=0)
        .select(F.xxhash64(*keys).alias("key_hash"))
    )
    # At most 2 * tasks keys can reach the threshold. The extra row is the rollup's grand total.
    key_counts = dict(
        sample.rollup("key_hash").count().orderBy(F.desc("count")).take(2 * tasks + 1)
    )
    total = key_counts.pop(None, 0)
    return [
        key_hash
        for key_hash, count in key_counts.items()
        if count > 1 and 2 * tasks * count >= total
    ]
