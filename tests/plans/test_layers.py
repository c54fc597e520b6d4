"""Tests for bronze, silver, gold and warehouse outputs, using datasets small enough to verify by hand."""

import re

from pyspark.sql import functions as F

from plantflow.entities import PLANTS, PRODUCTS, RUNS, WORK_ORDERS
from plantflow.layers import Layers
from plantflow.plans.gold import gold_build, gold_production_daily, gold_quality_daily
from plantflow.plans.silver import (
    build_silver,
    dq_issues_log,
    recent_rule_counts,
    silver_build,
    store_clean,
)
from plantflow.plans.warehouse import (
    KPI_VIEW,
    dim_date,
    production_kpi_daily,
    production_kpi_latest,
    warehouse_load,
)
from plantflow.sources.base import FrameSource
from plantflow.storage.tables import Database
from tests.factory import (
    InMemorySource,
    day,
    to_dataframe,
    inspection,
    order,
    plant,
    product,
    reading,
    run,
)
from tests.support import assert_same_rows, physical_plan, values


def test_quarantine_cascades_from_invalid_order_to_runs_and_inspections(spark, lake):
    valid_records = [order(1), run(1, 1), inspection(1, 1)]
    silver_build(
        spark,
        InMemorySource(
            spark,
            *valid_records,
            order(2, quantity=0),
            run(2, 2),
            inspection(2, 2),
            run(3, 1, None),
        ),
        lake,
    )

    assert values(lake.table("silver_productionruns").read(), "production_run_id") == [
        1
    ]
    assert values(lake.table("silver_qualityinspections").read(), "inspection_id") == [
        1
    ]
    assert lake.table("silver_productionruns").read().columns == [
        *RUNS.columns,
        "ingestion_ts",
    ]
    quarantine_df = lake.table("silver_productionruns_quarantine").read()
    assert quarantine_df.columns == [
        *RUNS.columns,
        "ingestion_ts",
        "dq_reason",
        "quarantined_at",
    ]
    assert values(quarantine_df.dropna(), "dq_reason") == [
        "WorkOrderID not found in silver_workorders"
    ]
    assert values(
        lake.table("silver_qualityinspections_quarantine").read(), "inspection_id"
    ) == [2]
    assert_same_rows(
        lake.rule_log.read()
        .filter("issue_count > 0")
        .select("rule_name", "issue_count"),
        [
            ("PlannedQuantity_positive", 1),
            ("WorkOrderID_exists", 1),
            ("ProductionRunID_exists", 1),
        ],
    )


def test_undecided_rows_can_be_quarantined_instead_of_dropped(spark, lake):
    build_silver(
        Layers(InMemorySource(spark, order(1, end=None))),
        lake,
        "run",
        quarantine_undecided=True,
    )
    assert values(lake.table(WORK_ORDERS.quarantine_table).read(), "dq_reason") == [
        "Unknown"
    ]


def test_silver_quarantine_and_rule_counts_use_single_source_read(spark, lake):
    # Quantities change on every query to simulate a source database with concurrent writes.
    volatile_quantity = F.expr("int(pmod(xxhash64(work_order_id, now()), 2))")
    orders_df = to_dataframe(spark, *map(order, range(200))).withColumn(
        "planned_quantity", volatile_quantity
    )
    silver_build(
        spark, FrameSource({WORK_ORDERS: orders_df}, InMemorySource(spark)), lake
    )
    clean_ids, quarantined_ids = (
        values(lake.table(table_name).read(), "work_order_id")
        for table_name in (WORK_ORDERS.silver_table, WORK_ORDERS.quarantine_table)
    )
    assert sorted(clean_ids + quarantined_ids) == list(range(200)) and sum(
        values(lake.rule_log.read(), "issue_count")
    ) == len(quarantined_ids)


def test_rule_log_retains_previous_runs(spark, lake):
    dq_issues_log(
        spark, InMemorySource(spark, plant(), product(), reading(quantity=-1)), lake
    )
    dq_issues_log(
        spark,
        InMemorySource(
            spark, product(), reading(1, quantity=-1), reading(2, quantity=-1)
        ),
        lake,
    )
    assert lake.rule_log.read().count() == 24
    assert_same_rows(
        recent_rule_counts(lake, entries=3),
        [
            ("silver_inventory", "PlantID_exists", 2, 0, 2),
            ("silver_inventory", "ProductID_exists", 0, 0, 2),
            ("silver_inventory", "QuantityOnHand_nonnegative", 2, 1, 2),
        ],
    )


def test_duplicate_parents_fan_out_in_gold_and_unmatched_ids_have_null_names(spark):
    master_records = [plant(1, "North"), plant(1, "Nord"), product(1), product(1)]
    source = InMemorySource(
        spark,
        *master_records,
        order(1),
        order(1),
        order(2, 9, None),
        run(1, 1, 10, 1),
        run(2, 2, 7, 0, None),
    )
    assert_same_rows(
        gold_production_daily(spark, source),
        [
            (day(2), 1, "North", 1, "Hinge", "Fittings", 40, 4),
            (day(2), 1, "Nord", 1, "Hinge", "Fittings", 40, 4),
            (None, None, None, 9, None, None, 7, 0),
        ],
    )


def test_heavily_duplicated_rows_are_summed_without_join_explosion(spark):
    single_row_dfs = {
        record[0]: to_dataframe(spark, record)
        for record in (order(), run(), inspection(count=1))
    }
    duplicated_dfs = {
        entity: df.selectExpr("*", "explode(sequence(1, 100000))").drop("col")
        for entity, df in single_row_dfs.items()
    }
    assert values(
        gold_quality_daily(spark, FrameSource(duplicated_dfs, InMemorySource(spark))),
        "total_defects",
    ) == [10**15]


def test_gold_build_overwrites_tables_and_appends_run_summary(spark, lake):
    gold_build(
        spark,
        InMemorySource(spark, order(), run(1, on=day(1)), run(2, on=day(2))),
        lake,
    )
    assert_same_rows(
        gold_build(spark, InMemorySource(spark, order(), run(), inspection()), lake),
        [(1, 1, 0)],
    )
    assert values(lake.run_summary.read(), "gold_production_rows") == [1, 2]


def test_dim_date_starts_week_on_sunday_and_deduplicates_null_dates(spark):
    source = InMemorySource(
        spark,
        order(),
        run(1, on=day(7)),
        run(2, on=None),
        inspection(on=None),
        run(3, 9, on=day(8)),
    )
    assert_same_rows(
        dim_date(spark, source),
        [(day(7), 2024, 1, 7, 1), (None, None, None, None, None)],
    )


def test_kpi_view_is_queryable_by_name_and_reflects_reload(spark):
    warehouse = Database.scratch(spark)
    warehouse_load(spark, InMemorySource(spark, order(), run()), warehouse)
    runs = [run(1, actual=10, scrap=25), run(2, actual=0, on=day(40))]
    warehouse_load(
        spark, InMemorySource(spark, plant(name="N" * 150), order(), *runs), warehouse
    )
    assert_same_rows(
        spark.sql(
            f"SELECT month, plant_name, scrap_rate FROM {warehouse.name}.{KPI_VIEW}"
        ),
        [(1, "N" * 100, 2.5), (2, "N" * 100, 0.0)],
    )


def test_daily_and_latest_kpi_queries_prune_date_partitions(spark, lake):
    source = InMemorySource(
        spark,
        order(),
        *(run(number, on=day(number)) for number in (1, 2, 3)),
        run(4, on=None),
    )
    gold_production_daily(spark, source, lake)
    store_clean(Layers(source), lake, PLANTS, PRODUCTS)
    assert values(production_kpi_latest(spark, lake), "date") == [
        None,
        day(1),
        day(2),
        day(3),
    ]

    single_day_df = production_kpi_daily(spark, lake).filter(F.col("date") == day(2))
    for df, expected_dates in (
        (single_day_df, [day(2)]),
        (production_kpi_latest(spark, lake, rows=2), [day(2), day(3)]),
    ):
        (partition_filters,) = re.findall("PartitionFilters: (.*)", physical_plan(df))
        assert values(df, "date") == expected_dates and sorted(
            re.findall(r"2024-\d\d-\d\d", partition_filters)
        ) == list(map(str, expected_dates))
