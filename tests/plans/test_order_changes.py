import pytest

from plantflow.layers import Layers
from plantflow.measures import daily_output
from plantflow.plans.daily_totals import DailyTotals, production_totals_merge
from plantflow.plans.order_changes import (
    OrderBook,
    order_versions,
    quarantine_replay,
    runs_on_deleted_orders,
    with_changes_applied,
)
from plantflow.plans.silver import silver_build
from tests.factory import (
    InMemorySource,
    timestamp_at,
    change,
    day,
    to_dataframe,
    inspection,
    order,
    run,
)
from tests.support import InjectedFailure, assert_same_rows, data_files, outage, values


def test_late_change_does_not_overwrite_newer_version_or_restore_deleted_order(
    spark, lake
):
    order_book = OrderBook(lake)
    order_book.seed(
        to_dataframe(
            spark,
            order(1),
            order(2),
            order(3, quantity=30),
            order(3, quantity=3, recorded=timestamp_at(2)),
        )
    )
    order_book.merge(
        to_dataframe(
            spark,
            change(1, 1, made=timestamp_at(9), quantity=0),
            change(2, 2, deleted=True, made=timestamp_at(9)),
        ),
        "new",
    )
    order_book.merge(
        to_dataframe(
            spark,
            change(3, 1, made=timestamp_at(8)),
            change(4, 2, made=timestamp_at(8)),
            change(5, 4, quantity=4),
        ),
        "late",
    )
    assert_same_rows(
        order_book.current().select("work_order_id", "planned_quantity", "dq_reason"),
        [(1, 0, "PlannedQuantity <= 0"), (3, 3, None), (4, 4, None)],
    )
    with pytest.raises(ValueError, match="seeding"):
        order_book.seed(to_dataframe(spark, order(1)))


def test_delete_closes_version_but_noop_change_does_not(spark):
    changes_df = to_dataframe(
        spark,
        change(2, made=timestamp_at(1), quantity=10),
        change(1, made=timestamp_at(1), quantity=99),
        change(3, made=timestamp_at(2), quantity=10),
        change(4, made=timestamp_at(3), deleted=True),
        change(5, made=timestamp_at(4), quantity=10),
    )
    versions_df = order_versions(changes_df).select(
        "planned_quantity", "valid_from", "valid_to"
    )
    assert_same_rows(
        versions_df,
        [(10, timestamp_at(1), timestamp_at(3)), (10, timestamp_at(4), None)],
    )


def test_replay_cascades_order_corrections_and_deletes_to_child_rows(spark, lake):
    corrected_records = [
        order(1, quantity=None),
        run(1, 1),
        inspection(1, 1),
        change(1, 1),
    ]
    source = InMemorySource(
        spark,
        *corrected_records,
        order(2),
        run(2, 2),
        run(2, 2),
        change(2, 2, deleted=True)
    )
    assert_same_rows(
        quarantine_replay(spark, source, lake),
        [
            ("workorders", 1, "admitted", 1),
            ("productionruns", 1, "admitted", 1),
            ("qualityinspections", 1, "admitted", 1),
            ("workorders", 2, "withdrawn", 1),
            ("productionruns", 2, "withdrawn", 2),
        ],
    )
    assert values(lake.table("silver_qualityinspections").read(), "inspection_id") == [
        1
    ]
    assert values(
        lake.table("silver_productionruns_quarantine").read(), "production_run_id"
    ) == [2, 2]
    assert quarantine_replay(spark, source, lake).isEmpty()


def test_retry_after_failed_replay_reports_all_movements(spark, lake):
    source = InMemorySource(spark, order(quantity=None), run(), inspection(), change())
    silver_build(spark, source, lake)
    with outage("publish", "silver_qualityinspections"), pytest.raises(InjectedFailure):
        quarantine_replay(spark, source, lake)
    assert (
        values(quarantine_replay(spark, source, lake), "movement") == ["admitted"] * 3
    )
    assert lake.table("dq_replay_log").read().count() == 3


def test_runs_on_deleted_orders_are_reported_regardless_of_quantities(spark):
    runs = [
        run(1, on=day(4)),
        run(2, scrap=-1, on=day(5)),
        run(3, actual=None, on=day(6)),
        run(4, on=day(7)),
    ]
    source = InMemorySource(
        spark,
        *runs,
        change(1, deleted=True, made=timestamp_at(4)),
        change(2, made=timestamp_at(6, 12))
    )
    assert values(runs_on_deleted_orders(spark, source), "production_run_id") == [2, 3]


def test_refresh_rewrites_only_partitions_with_new_valid_runs(spark, lake):
    totals = DailyTotals(lake)
    existing_records = [order(), run(1, on=day(1)), run(2, on=day(2))]
    totals.build(Layers(InMemorySource(spark, *existing_records)), "first")
    files_before = data_files(totals.table)
    new_runs = [run(3, on=day(2)), run(4, on=None), run(5, actual=-1, on=day(1))]
    totals.refresh(
        Layers(InMemorySource(spark, *existing_records, *new_runs)),
        to_dataframe(spark, *new_runs),
        "second",
    )

    assert_same_rows(
        totals.table.read().select("date", "total_actual_qty", "written_by"),
        [(day(1), 50, "first"), (day(2), 100, "second"), (None, 50, "second")],
    )
    assert files_before & data_files(totals.table) == {
        path for path in files_before if str(day(1)) in path
    }


def test_incremental_totals_merge_matches_full_rebuild(spark, lake):
    runs = [run(1, 1, on=day(1)), run(2, 2, on=day(1)), run(3, 3, on=None)]
    changes = [change(1, 2, plant_id=None), change(2, 3, deleted=True)]
    source = InMemorySource(spark, order(1), order(2), order(3), *runs, *changes)
    totals = DailyTotals(lake)

    diff_df = production_totals_merge(spark, source, lake)
    assert_same_rows(
        diff_df.select("date", "plant_id", "action", "total_actual_qty"),
        [
            (day(1), 1, "update", 50),
            (day(1), None, "insert", 50),
            (None, 1, "delete", None),
        ],
    )
    totals.merge(diff_df, "again")
    assert_same_rows(
        totals.table.read().drop("written_by"),
        daily_output(with_changes_applied(Layers(source))),
    )
    assert production_totals_merge(spark, source, lake).isEmpty()
