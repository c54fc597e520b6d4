from unittest.mock import patch

import pytest

from plantflow.session import session_settings
from plantflow.storage.compaction import compact_files
from plantflow.storage.tables import Table
from tests.support import (
    InjectedFailure,
    assert_same_rows,
    data_files,
    drop_catalog_metadata,
    outage,
    create_dataframe,
    values,
)

SCHEMA = "amount int, month int"
BATCHES = [[(1, 1), (2, 2), (3, None)], [(1, 1), (4, None)], [(5, 1)]]


@pytest.fixture
def table(spark, lake):
    partitioned_table = lake.table("appended", ["month"], SCHEMA)
    for rows in BATCHES:
        partitioned_table.append(create_dataframe(spark, SCHEMA, rows))
    return partitioned_table


def test_compaction_rewrites_only_partitions_with_multiple_small_files_and_is_idempotent(
    table,
):
    files_before = data_files(table)
    assert_same_rows(compact_files(table), [(1, 3, 1), (2, 1, 1), (None, 2, 1)])
    assert_same_rows(table.read(), sum(BATCHES, []))
    files_after = data_files(table)
    assert files_before & files_after == {
        path for path in files_before if "month=2" in path
    }
    compact_files(table)
    assert data_files(table) == files_after


def test_large_partition_is_compacted_to_approximate_target_file_size(spark, lake):
    table = lake.table("large", ["month"])
    table.replace_partitions(
        spark.range(0, 120_000, 1, 12).selectExpr(
            "xxhash64(id) AS noise", "1 AS month"
        ),
        False,
    )
    assert_same_rows(compact_files(table, target_bytes=400_000), [(1, 12, 3)])
    assert table.read().distinct().count() == 120_000


def test_failed_compaction_preserves_existing_rows_and_later_appends(
    spark, lake, table
):
    with outage("apply_staged", table.name), pytest.raises(InjectedFailure):
        compact_files(table)
    drop_catalog_metadata(lake)
    table.append(create_dataframe(spark, SCHEMA, [(6, 1)]))
    assert values(compact_files(table), "files_after") == [1, 1, 1]
    assert_same_rows(table.read(), sum(BATCHES, [(6, 1)]))


def test_compaction_writes_without_sorting(spark, table):
    original_insert, plans = Table._insert, []

    def capture_plan_and_insert(target, df, overwrite):
        plans.append(
            spark.sql(
                f"EXPLAIN INSERT INTO {target.qualified_name} TABLE {{rows}}", rows=df
            )
            .first()
            .plan
        )
        original_insert(target, df, overwrite)

    with session_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "0"}):
        with patch.object(Table, "_insert", capture_plan_and_insert):
            compact_files(table)
        assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    (plan,) = plans
    assert "WriteFiles" in plan and "Sort" not in plan
