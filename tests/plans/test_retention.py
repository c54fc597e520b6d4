from unittest.mock import patch

import pytest
from plantflow.entities import INSPECTIONS, Entity
from plantflow.plans.retention import (
    ArchiveIncomplete,
    RetainedBronze,
    bronze_retention_archive,
)
from plantflow.storage.tables import Table
from tests.factory import (
    InMemorySource,
    timestamp_at,
    day,
    to_dataframe,
    inspection,
    run,
)
from tests.support import (
    InjectedFailure,
    assert_same_rows,
    data_files,
    drop_catalog_metadata,
    outage,
    values,
)

POLICY = {"run_date": day(40), "retention_days": 30}


def ids(lake, entity: Entity = INSPECTIONS) -> tuple[list[int], list[int]]:
    bronze = RetainedBronze(lake, entity)
    return values(bronze.live.read(), entity.key), values(
        bronze.archive.read(), entity.key
    )


@pytest.fixture
def bronze(spark, lake):
    unexpired_records = [
        inspection(2, on=day(10)),
        inspection(3, on=None),
        inspection(4, on=day(35)),
    ]
    retained_bronze = RetainedBronze(lake, INSPECTIONS)
    retained_bronze.load_missing(
        to_dataframe(
            spark,
            inspection(0, on=day(-5)),
            *[inspection(1, on=day(9))] * 2,
            *unexpired_records
        )
    )
    return retained_bronze


def test_archiving_moves_only_expired_days_and_is_idempotent(lake, bronze):
    february_files = {path for path in data_files(bronze.live) if "2024-02" in path}
    for _ in range(2):
        bronze.archive_expired(**POLICY)
        assert ids(lake) == ([2, 3, 4], [0, 1, 1])
    assert february_files and february_files < data_files(bronze.live)
    assert_same_rows(
        lake.archive_log.read().select("move_no", "day", "row_count"),
        [(1, day(-5), 1), (1, day(9), 2)],
    )


@pytest.mark.parametrize(
    "step",
    [
        ("replace_partition", "ops_archive_log"),
        ("apply_staged", INSPECTIONS.bronze_table),
    ],
)
def test_failure_after_archive_copy_creates_no_duplicates_on_retry(lake, bronze, step):
    with outage(*step), pytest.raises(InjectedFailure):
        bronze.archive_expired(**POLICY)
    drop_catalog_metadata(lake)
    RetainedBronze(lake, INSPECTIONS).archive_expired(**POLICY)
    assert ids(lake) == ([2, 3, 4], [0, 1, 1])


def test_live_rows_are_not_deleted_when_archive_is_incomplete(lake, bronze):
    original_replace = Table.replace_partition
    partial_write_patch = patch.object(
        Table,
        "replace_partition",
        lambda table, df, **partition_spec: original_replace(
            table, df.limit(2), **partition_spec
        ),
    )
    with partial_write_patch, pytest.raises(ArchiveIncomplete):
        bronze.archive_expired(**POLICY)
    bronze.archive_expired(day(40), retention_days=365)
    assert ids(lake) == ([0, 1, 1, 2, 3, 4], [])


def test_late_row_is_appended_to_archived_day_purged_from_source(spark, lake):
    bronze_retention_archive(
        spark, InMemorySource(spark, *[inspection(1, on=day(9))] * 3), lake, **POLICY
    )
    drop_catalog_metadata(lake)
    for _ in range(2):
        summary_df = bronze_retention_archive(
            spark, InMemorySource(spark, inspection(4, on=day(9))), lake, **POLICY
        )
        assert_same_rows(summary_df, [("archive", day(9), 4, 8)])


def test_longer_retention_keeps_new_duplicate_live_without_restoring_archived_row(
    spark, lake
):
    bronze_retention_archive(
        spark, InMemorySource(spark, inspection(on=day(9))), lake, **POLICY
    )
    source = InMemorySource(spark, *[inspection(on=day(9))] * 2)
    summary_df = bronze_retention_archive(
        spark, source, lake, run_date=day(40), retention_days=120
    )
    assert_same_rows(summary_df, [("archive", day(9), 1, 2), ("live", day(9), 1, 2)])
