"""Test that the monitoring reports detect injected data quality issues without false positives."""

from plantflow.monitoring.batches import dq_drift, volume_anomaly
from plantflow.monitoring.keys import duplicate_key_report, star_schema_validation
from plantflow.monitoring.totals import layer_reconciliation, table_metrics
from plantflow.monitoring.violations import dq_root_cause, dq_undecided_quarantine
from tests.factory import (
    InMemorySource,
    timestamp_at,
    day,
    inspection,
    order,
    plant,
    product,
    run,
)
from tests.support import assert_same_rows, values


def test_root_cause_identifies_missing_or_rejected_parent_records(spark):
    runs = [run(2, 1, scrap=None), run(3, 9), run(4, 2), run(4, 9), run(5, 1)]
    inspections = [inspection(i, i, count=i) for i in (1, 2, 3, 4, 5)]
    causes = dq_root_cause(
        spark,
        InMemorySource(spark, order(1), order(2, quantity=0), *runs, *inspections),
    )
    assert_same_rows(
        causes.select("defects_excluded", "root_cause"),
        [
            (1, "run_missing"),
            (2, "run_rejected"),
            (3, "order_missing"),
            (4, "order_rejected"),
        ],
    )


def test_undecided_quarantine_stores_full_row(spark, lake):
    report_df = dq_undecided_quarantine(
        spark, InMemorySource(spark, order(7, start=None, end=None), order(8)), lake
    )
    assert_same_rows(
        report_df, [("workorders", 7, "planned_start_date,planned_end_date", "Unknown")]
    )
    quarantined_df = (
        lake.table("silver_workorders_quarantine_undecided")
        .read()
        .dropna(subset="quarantined_at")
    )
    assert values(quarantined_df, "planned_quantity") == [100]


def test_drift_requires_two_prior_batches_and_change_above_tolerance(spark):
    violation_counts = {1: 0, 2: 0, 3: 1, 4: 2}
    orders = [
        order(quantity=int(i >= violation_counts[batch]), recorded=timestamp_at(batch))
        for batch in violation_counts
        for i in range(20)
    ]
    drift_df = dq_drift(spark, InMemorySource(spark, *orders)).filter(
        "rule_name = 'PlannedQuantity_positive'"
    )
    assert_same_rows(
        drift_df.select("batch_date", "drifted"),
        [(day(1), None), (day(2), None), (day(3), False), (day(4), True)],
    )


def test_flags_zero_volume_day_after_constant_volume(spark):
    volume_df = volume_anomaly(
        spark,
        InMemorySource(
            spark, *(run(recorded=timestamp_at(batch)) for batch in (1, 2, 3, 5))
        ),
    )
    assert_same_rows(
        volume_df.filter("is_anomaly"), [("productionruns", day(4), 0, 1.0, None, True)]
    )


def test_duplicate_keys_are_classified_as_copy_or_conflict(spark):
    records = [
        order(1, end=None),
        order(1, end=None, recorded=timestamp_at(9)),
        order(2),
        plant(1, "North"),
        plant(1, "north"),
    ]
    assert_same_rows(
        duplicate_key_report(spark, InMemorySource(spark, *records)),
        [("workorders", 1, 2, 1, "copy"), ("plants", 1, 2, 2, "conflict")],
    )


def test_reconciliation_reflects_rejected_rows_and_join_fanout(spark):
    totals = layer_reconciliation(
        spark,
        InMemorySource(spark, order(), order(), run(1, scrap=5), run(2, scrap=-1)),
    )
    assert_same_rows(
        totals.filter("measure = 'scrap_quantity'"), [("scrap_quantity", 4, 5, 10, 5)]
    )


def test_conflicting_plant_names_violate_dimension_key_and_fact_grain(spark):
    source = InMemorySource(
        spark, plant(1, "North"), plant(1, "Nord"), product(2), order(), run()
    )
    assert_same_rows(
        star_schema_validation(spark, source).filter("violations > 0"),
        [
            ("dim_plant", "duplicate_key", 1),
            ("fact_production_daily", "duplicate_grain", 1),
            ("fact_production_daily", "missing_product", 2),
        ],
    )


def test_table_metrics_are_appended_on_each_run(spark, lake):
    table_metrics(spark, InMemorySource(spark, plant(9)), lake)
    table_metrics(spark, InMemorySource(spark, plant(9), plant(10)), lake)
    metrics_df = lake.metrics.read().filter(
        "table_name = 'plants' AND column_name = 'plant_id'"
    )
    assert_same_rows(
        metrics_df.select("row_count", "min_value", "max_value"),
        [(1, "9", "9"), (2, "9", "10")],
    )
