import pytest

from plantflow.entities import RUNS
from plantflow.plans.incremental import append_batch, latest_versions, load_increment
from tests.factory import InMemorySource, timestamp_at, to_dataframe, run
from tests.support import (
    InjectedFailure,
    assert_same_rows,
    data_files,
    drop_catalog_metadata,
    outage,
    values,
)


def read_load_history(lake):
    return lake.watermarks.read().select(
        "load_no", "rows_loaded", "bronze_rows", "watermark"
    )


def test_loads_only_rows_after_watermark(spark, lake):
    early = run(1, recorded=timestamp_at(1))
    late = run(2, recorded=timestamp_at(1, 1e-6))
    for records in ([], [early, early], [early, early, late], [early, early, late]):
        (bronze,) = load_increment(InMemorySource(spark, *records), lake, [RUNS])
    assert values(bronze.read(), "production_run_id") == [1, 1, 2]
    assert_same_rows(
        read_load_history(lake),
        [
            (1, 0, 0, None),
            (2, 2, 2, timestamp_at(1)),
            (3, 1, 3, timestamp_at(1, 1e-6)),
            (4, 0, 3, timestamp_at(1, 1e-6)),
        ],
    )


def test_late_commits_and_future_timestamps_do_not_cause_data_loss(spark, lake):
    committed_runs = [
        run(1, recorded=timestamp_at(1)),
        run(3, recorded=timestamp_at(3)),
        run(9, recorded=timestamp_at(9000)),
    ]
    (bronze,) = load_increment(
        InMemorySource(spark, *committed_runs), lake, [RUNS], until=timestamp_at(1)
    )
    assert values(bronze.read(), "production_run_id") == [1]
    load_increment(
        InMemorySource(spark, *committed_runs, run(2, recorded=timestamp_at(2))),
        lake,
        [RUNS],
        until=timestamp_at(4),
    )
    assert values(bronze.read(), "production_run_id") == [1, 2, 3]


def test_retry_after_failed_watermark_write_loads_rows_exactly_once(spark, lake):
    with outage("append", lake.watermarks.name), pytest.raises(InjectedFailure):
        load_increment(
            InMemorySource(spark, run(1, recorded=timestamp_at(1))), lake, [RUNS]
        )
    drop_catalog_metadata(lake)
    (bronze,) = load_increment(
        InMemorySource(
            spark, run(1, recorded=timestamp_at(1)), run(2, recorded=timestamp_at(2))
        ),
        lake,
        [RUNS],
    )
    assert values(bronze.read(), "production_run_id") == [1, 2]
    assert_same_rows(read_load_history(lake), [(1, 2, 2, timestamp_at(2))])


def test_redelivered_batch_overwrites_only_its_own_rows(spark, lake):
    bronze = lake.table(RUNS.bronze_table)
    append_batch(
        lake,
        RUNS,
        to_dataframe(spark, run(1, scrap=1, recorded=timestamp_at(1)), run(2, scrap=2)),
        "january",
    )
    january_files = data_files(bronze)
    for _ in range(2):
        append_batch(
            lake,
            RUNS,
            to_dataframe(spark, run(1, scrap=None, recorded=timestamp_at(40))),
            "february",
        )

    assert january_files < data_files(bronze)
    latest_df = latest_versions(bronze.read(), RUNS)
    assert_same_rows(
        latest_df.select(
            "production_run_id", "scrap_quantity", "batch_id", "stored_versions"
        ),
        [(1, None, "february", 2), (2, 2, "january", 1)],
    )
