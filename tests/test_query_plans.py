"""Test physical plan properties that query results on small tables cannot reveal."""

import re
from collections import Counter

import pytest

from plantflow.jobs import REPORTS
from plantflow.layers import open_layers
from plantflow.plans.gold import GOLD_TABLES, PRODUCTION, read_gold
from tests.support import physical_plan

LAZY_REPORTS = [
    name
    for name, report in REPORTS.items()
    if not report.__module__.startswith("plantflow.models")
]


@pytest.mark.parametrize("name", LAZY_REPORTS)
def test_reports_avoid_cross_joins_python_udfs_and_unpartitioned_windows(
    spark, small_folder, name
):
    plan = physical_plan(REPORTS[name](spark, small_folder))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas", plan
    )
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|[^,]+ (ASC|DESC))", plan
    )


def test_rule_filters_are_pushed_down_and_unused_columns_are_pruned(
    spark, small_folder, large_tables
):
    plan = physical_plan(read_gold(open_layers(spark, small_folder), PRODUCTION))
    pushed_filters, read_schemas = (
        " ".join(re.findall(f"{label}: (.*)", plan))
        for label in ("PushedFilters", "ReadSchema")
    )
    assert (
        "GreaterThan(planned_quantity,0)" in pushed_filters
        and "GreaterThanOrEqual(scrap_quantity,0)" in pushed_filters
    )
    assert not re.search("recorded_at|production_run_id|plant_location", read_schemas)


@pytest.mark.parametrize("name", GOLD_TABLES)
def test_gold_broadcasts_only_plants_at_scale(spark, small_folder, large_tables, name):
    plan = physical_plan(read_gold(open_layers(spark, small_folder), name))
    assert set(re.findall(r"BroadcastHashJoin\nLeft keys \[1\]: \[(\w+)#", plan)) == {
        "plant_id"
    }


def test_reconciliation_scans_only_the_runs_twice(spark, small_folder, large_tables):
    plan = physical_plan(REPORTS["layer_reconciliation"](spark, small_folder))
    scanned_tables = sorted(re.findall(r"Location: .*/(\w+)\.parquet", plan))
    assert scanned_tables == [
        "inventory",
        "plants",
        "productionruns",
        "productionruns",
        "products",
        "qualityinspections",
    ]


@pytest.mark.parametrize("name", ["dq_trend", "dq_row_accounting", "dq_rule_overlap"])
def test_dq_report_scans_parent_tables_once_for_rules_and_once_for_keys(
    spark, medium_folder, large_tables, name
):
    report_df = REPORTS[name](spark, medium_folder)
    report_df.collect()
    plan = physical_plan(report_df)
    executed_scan_ids = re.findall(
        r"Scan parquet +(\(\d+\))", plan.partition("== Initial Plan ==")[0]
    )
    tables_by_scan_id = dict(
        re.findall(r"(?s)\n(\(\d+\)) Scan parquet.*?/(\w+)\.parquet", plan)
    )
    scan_counts = Counter(tables_by_scan_id[scan_id] for scan_id in executed_scan_ids)
    assert {table: count for table, count in scan_counts.items() if count > 1} == {
        "workorders": 2,
        "productionruns": 2,
    }
