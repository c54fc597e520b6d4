"""Tests for jobs that append rows with new IDs: opening stock and synthetic activity."""

from plantflow.entities import (
    TRANSACTION_TABLES,
    INSPECTIONS,
    INVENTORY,
    RUNS,
    WORK_ORDERS,
)
from plantflow.layers import Layers
from plantflow.monitoring.violations import dq_rule_overlap
from plantflow.plans.opening_stock import inventory_append_snapshot
from plantflow.plans.synthetic import ActivityGenerator, synthetic_activity
from plantflow.sources.base import FrameSource
from tests.factory import (
    InMemorySource,
    timestamp_at,
    day,
    order,
    plant,
    product,
    reading,
)
from tests.support import assert_same_rows, query_duckdb, values

MASTER_RECORDS = [plant(1), plant(1), plant(2), product(7), product(8)]


def test_opening_stock_ids_continue_from_max_id_including_invalid_readings(spark, lake):
    readings = [
        reading(1, 8, quantity=5),
        reading(2, 8, quantity=3, taken=timestamp_at(4, 6)),
        reading(3, 7),
        reading(90, 99),
    ]
    appended_df = inventory_append_snapshot(
        spark, InMemorySource(spark, *MASTER_RECORDS, *readings), lake
    )
    assert_same_rows(
        appended_df, [(91, 7, 1, 10, timestamp_at(5)), (92, 8, 1, 3, timestamp_at(5))]
    )
    assert values(
        lake.table("inventory_with_opening_stock").read(), "inventory_id"
    ) == [1, 2, 3, 90, 91, 92]


def test_synthetic_rows_without_faults_pass_all_rules(spark):
    master_source = InMemorySource(spark, *MASTER_RECORDS)
    generator = ActivityGenerator(day(30), days=10, fault_share=0)
    generated_dfs = generator.generate(
        spark,
        Layers(master_source),
        {entity: range(100, 400) for entity in TRANSACTION_TABLES},
    )
    assert all(
        dict(df.dtypes) == entity.source_columns for entity, df in generated_dfs.items()
    )
    assert values(generated_dfs[INSPECTIONS], "inspection_id") == list(range(100, 400))
    assert set(values(generated_dfs[RUNS], "run_date")) == {
        day(number) for number in range(21, 31)
    }
    assert dq_rule_overlap(spark, FrameSource(generated_dfs, master_source)).isEmpty()


def test_parent_and_fault_sampling_is_uniform_and_reproducible(spark):
    def generate_readings(seed):
        generator = ActivityGenerator(day(30), fault_share=0.1, seed=seed)
        generated_dfs = generator.generate(
            spark,
            Layers(InMemorySource(spark, *MASTER_RECORDS)),
            {INVENTORY: range(4000)},
        )
        return sorted(generated_dfs[INVENTORY].collect())

    rows = generate_readings(seed=1)
    assert 900 < sum((row.plant_id, row.product_id) == (1, 7) for row in rows) < 1100
    assert 330 < sum(row.quantity_on_hand < 0 for row in rows) < 470
    assert rows == generate_readings(seed=1) != generate_readings(seed=2)


def test_synthetic_child_rows_reference_only_existing_parents(spark):
    new_ids = {WORK_ORDERS: range(10, 20), RUNS: range(30)}
    generated_dfs = ActivityGenerator(day(30)).generate(
        spark, Layers(InMemorySource(spark, order(5))), new_ids
    )
    assert generated_dfs[WORK_ORDERS].isEmpty()
    assert values(generated_dfs[RUNS], "work_order_id") == [5] * 30


def test_synthetic_tables_scale_with_source_and_continue_id_sequence(
    spark, awkward_folder
):
    expected_sql = " UNION ALL ".join(
        f"SELECT 'synthetic_{entity.name}', 2 * count(*), max({entity.key}) + 1, max({entity.key}) + 2 * count(*) "
        f"FROM {entity.name}"
        for entity in TRANSACTION_TABLES
    )
    report_df = synthetic_activity(spark, awkward_folder, growth=2).drop("faulty_rows")
    assert_same_rows(report_df, query_duckdb(awkward_folder, expected_sql))


def test_empty_tables_are_seeded_and_rerun_appends_with_new_ids(spark, lake):
    master_source = InMemorySource(spark, *MASTER_RECORDS)
    assert values(synthetic_activity(spark, master_source, lake), "row_count") == [
        1200,
        1200,
        1800,
        2500,
    ]
    report_df = synthetic_activity(
        spark, master_source, lake, orders=0, runs=5, inspections=6, readings=7
    )
    assert values(report_df, "row_count") == [0, 5, 6, 7]
    runs_df = lake.table("synthetic_productionruns").read()
    assert values(runs_df, "production_run_id") == list(range(5001, 6806))
    assert set(values(runs_df, "work_order_id")) <= set(range(1001, 2201))
