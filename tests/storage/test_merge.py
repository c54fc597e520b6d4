from unittest.mock import patch

import pytest

from plantflow.storage.merge import MergedTable
from plantflow.storage.staging import MarkerFiles
from tests.support import (
    InjectedFailure,
    assert_same_rows,
    data_files,
    drop_catalog_metadata,
    create_dataframe,
    values,
)

SUMS_SCHEMA = "shelf int, item string, amount bigint"


@pytest.fixture
def add(spark, lake):
    table = MergedTable.of_sums(
        lake,
        "sums",
        SUMS_SCHEMA,
        ["shelf", "item"],
        "SELECT *, amount * 2 AS doubled FROM {rows}",
    )

    def merge_batch(batch_id, *rows):
        table.merge(create_dataframe(spark, SUMS_SCHEMA, rows), batch_id)
        return table

    return merge_batch


def test_merged_sums_are_queryable_by_table_name_without_rewriting_files(
    spark, lake, add
):
    files_before = data_files(add(0, (1, "a", 1), (2, "b", 2), (None, None, 3)).batches)
    table = add(1, (1, "a", 10), (1, "c", 20), (None, None, 30))
    expected = [
        (1, "a", 11, 22),
        (1, "c", 20, 40),
        (2, "b", 2, 4),
        (None, None, 33, 66),
    ]
    assert_same_rows(spark.table(f"{lake.name}.sums"), expected)
    assert files_before < data_files(table.batches)


def test_batch_merge_is_idempotent_even_after_compaction(lake, add):
    add(0, (1, "a", 1))
    add(1, (1, "a", 10))
    add(1, (1, "a", 10)).compact()
    drop_catalog_metadata(lake)
    table = add(0, (1, "a", 1))
    assert (
        values(table.read(), "amount") == values(table.batches.read(), "amount") == [11]
    )


def test_retry_replaces_interrupted_batch_even_after_compaction(add):
    table = add(0, (1, "a", 1))
    with patch.object(MarkerFiles, "add", side_effect=InjectedFailure), pytest.raises(
        InjectedFailure
    ):
        add(1, (1, "a", 10))
    table.compact()
    assert values(add(1, (1, "a", 10)).read(), "amount") == [11]


def test_late_row_does_not_overwrite_newer_version(spark, lake):
    table = MergedTable.of_latest(
        lake,
        "newest",
        "id bigint, version int",
        ["id"],
        ["version"],
        "SELECT * FROM {rows}",
    )
    for batch_id, rows in enumerate(
        [[(1, 5), (-5000, 1)], [(1, 4), (-5000, 2), (9000, 1)]]
    ):
        table.merge(create_dataframe(spark, "id bigint, version int", rows), batch_id)
    assert_same_rows(table.read(), [(1, 5), (-5000, 2), (9000, 1)])


def test_rows_written_scale_with_batch_size_not_table_size(spark, lake):
    table = MergedTable.of_latest(
        lake,
        "newest",
        "id bigint, version int",
        ["id"],
        ["version"],
        "SELECT * FROM {rows}",
    )
    table.merge(spark.range(100_000).selectExpr("id", "1 AS version"), "all")
    files_before = data_files(table.batches)
    table.merge(
        spark.range(0, 100_000, 250).selectExpr(
            "id", "explode(array(2, 3)) AS version"
        ),
        "scattered",
    )
    assert files_before < data_files(table.batches)
    assert spark.read.parquet(*data_files(table.batches) - files_before).count() == 400
    assert_same_rows(table.read().groupBy("version").count(), [(1, 99_600), (3, 400)])
