import hashlib
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet
import pytest
from pyspark.sql import functions as F

from plantflow.llm.queries import document_shards
from plantflow.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import stored_rows, with_clashing_columns
from tests.support import assert_same_rows, create_dataframe


def sharded(spark, rows, num_shards, **options):
    df = with_clashing_columns(
        create_dataframe(spark, "id long, key long, bytes long", rows),
        "group",
        "place",
        "shard",
    )
    return assign_shards(
        df, num_shards, F.col("key"), F.col("bytes"), F.col("id"), **options
    )


def optimal_max_shard_size(sizes: list[int], num_shards: int) -> int:
    """Minimize the maximum shard size over all contiguous partitions using dynamic programming."""
    prefix_sums = np.cumsum([0, *sizes])
    range_sums = np.where(
        prefix_sums[:, None] >= prefix_sums,
        prefix_sums[:, None] - prefix_sums,
        prefix_sums[-1],
    )
    best = prefix_sums
    for _ in range(num_shards - 1):
        best = np.maximum(range_sums, best).min(axis=1)
    return int(best[-1])


def validated_shard_sizes(assignments: list[tuple]) -> list[int]:
    """Return the total size of each shard from (group, size, shard, slot) rows.

    Asserts that groups are in order, no group spans shards, and shard and slot numbers have no gaps.
    """
    sorted_rows = sorted(assignments, key=lambda row: row[2:])
    assert [row[0] for row in sorted_rows] == sorted(row[0] for row in assignments)
    assert len({(group, shard) for group, _, shard, _ in assignments}) == len(
        {row[0] for row in assignments}
    )
    sizes_by_shard = defaultdict(list)
    for _, size, shard, slot in sorted_rows:
        assert slot == len(sizes_by_shard[shard])
        sizes_by_shard[shard].append(size)
    assert list(sizes_by_shard) == list(range(len(sizes_by_shard)))
    return [sum(sizes) for sizes in sizes_by_shard.values()]


@pytest.mark.parametrize(
    ("shards", "ends_per_pass"), [(1, 20_000), (7, 20_000), (7, 12), (40, 200)]
)
def test_minimizes_max_shard_size(spark, shards, ends_per_pass):
    rng = random.Random(shards + ends_per_pass)
    rows = [
        (i, rng.randrange(900), int(rng.paretovariate(1.5) * 20)) for i in range(2000)
    ]
    group_sizes = Counter()
    for _, key, size in rows:
        group_sizes[key] += size
    sharded_df = sharded(spark, rows, shards, ends_per_pass=ends_per_pass).select(
        "key", "bytes", "shard", "slot"
    )
    shard_sizes = validated_shard_sizes(sharded_df.collect())
    assert len(shard_sizes) == shards
    assert max(shard_sizes) == optimal_max_shard_size(
        [group_sizes[key] for key in sorted(group_sizes)], shards
    )


def test_isolates_skewed_group_and_balances_remaining_shards(spark, large_tables):
    rows = [(i, i, 10) for i in range(900)] + [(i, 299, 10) for i in range(900, 3000)]
    sharded_df = sharded(spark, [(-1, -1, 10), *rows], 4, ends_per_pass=30).select(
        "key", "bytes", "shard", "slot"
    )
    assert validated_shard_sizes(sharded_df.collect()) == [3000, 21010, 3000, 3000]


@pytest.mark.parametrize(
    ("sizes", "loads"), [([5] * 5, [5, 5, 5, 10]), ([5] * 13, [15, 15, 15, 20])]
)
def test_shards_are_balanced_and_non_empty(spark, sizes, loads):
    sharded_df = sharded(spark, [(i, i, size) for i, size in enumerate(sizes)], 4)
    assert (
        validated_shard_sizes(
            sharded_df.select("key", "bytes", "shard", "slot").collect()
        )
        == loads
    )


def test_handles_nulls_duplicate_rows_column_collisions_and_fewer_groups_than_shards(
    spark,
):
    sharded_df = sharded(
        spark, [(2, None, None), (None, None, -4), (1, 8, 0), (1, 8, 0)], 40
    )
    assert_same_rows(
        sharded_df.select("id", "group", "shard", "slot"),
        [(None, "mine", 0, 0), (2, "mine", 0, 1), (1, "mine", 1, 0), (1, "mine", 1, 1)],
    )


def test_shard_files_are_written_in_slot_order(spark, tmp_path, large_tables):
    write_shards(
        sharded(spark, [(i, -i, 1) for i in range(100)], 2), str(tmp_path / "shards")
    )
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    stored_ids = [
        row_id
        for file in files
        for row_id in pyarrow.parquet.ParquetFile(file).read()["id"].to_pylist()
    ]
    assert len(files) > 1 and stored_ids == list(range(49, -1, -1))


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    assert sharded(spark, [], 3).collect() == []
    with pytest.raises(ValueError, match="one shard"):
        sharded(spark, [], 0)


def test_sample_corpus_is_sharded_optimally_with_duplicates_colocated(
    spark, medium_folder
):
    texts = {row["doc_id"]: row["text"].encode() for row in stored_rows(medium_folder)}
    results = document_shards(spark, medium_folder).collect()
    assert_same_rows(
        [
            (row.doc_id, row.size, row.text_crc32, row.law, row.grown_shard)
            for row in results
        ],
        [
            (doc_id, len(text) + 16, zlib.crc32(text), "bytes", None)
            for doc_id, text in texts.items()
        ],
    )
    digests = {doc_id: hashlib.sha256(text).digest() for doc_id, text in texts.items()}
    shard_sizes = validated_shard_sizes(
        [(digests[row.doc_id], row.size, row.shard, row.slot) for row in results]
    )
    text_counts = sorted(
        Counter(texts.values()).items(),
        key=lambda item: hashlib.sha256(item[0]).digest(),
    )
    assert len(shard_sizes) == 40
    assert max(shard_sizes) == optimal_max_shard_size(
        [count * (len(text) + 16) for text, count in text_counts], 40
    )
