"""Registries of the reports, jobs and streams that the CLI can run, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from plantflow.analytics import closes, defects, estimates, orders, production, stock
from plantflow.entities import TRANSACTION_TABLES
from plantflow.models import (
    control_limits,
    defect_clusters,
    defect_risk,
    expected_scrap,
    forecast,
    plant_effects,
    rate_changes,
)
from plantflow.monitoring import batches, keys, totals, violations
from plantflow.plans import (
    daily_totals,
    exports,
    gold,
    opening_stock,
    order_changes,
    silver,
    synthetic,
    warehouse,
)
from plantflow.streaming import ingest, matching, upserts

Job = Callable[..., DataFrame]


def _index_by_name(*jobs: Job) -> dict[str, Job]:
    return {job.__name__: job for job in jobs}


# Called as report(spark, data). They do not modify any table.
REPORTS = _index_by_name(
    warehouse.production_kpi_latest,
    production.production_rollup,
    production.plant_scorecard,
    production.production_to_date,
    production.top_scrap_products,
    production.product_abc_classes,
    closes.production_as_reported,
    orders.workorder_attainment,
    orders.schedule_adherence,
    orders.plant_open_orders_daily,
    order_changes.runs_on_deleted_orders,
    defects.defect_rate_daily,
    defects.defect_pareto,
    defects.defect_type_matrix,
    defects.inspection_coverage,
    defects.inspection_lead_times,
    stock.inventory_availability,
    stock.inventory_daily_balance,
    stock.stockout_spells,
    stock.stock_at_order_start,
    estimates.approx_key_counts,
    estimates.approx_scrap_quantiles,
    estimates.audit_run_pick,
    control_limits.scrap_control_limits,
    plant_effects.plant_scrap_effects,
    expected_scrap.scrap_quantity_model,
    rate_changes.scrap_change_drivers,
    defect_risk.defect_risk_model,
    defect_clusters.product_defect_clusters,
    forecast.production_outlook,
    forecast.production_forecast,
    totals.source_row_counts,
    totals.layer_reconciliation,
    violations.dq_row_accounting,
    violations.dq_reason_breakdown,
    violations.dq_category_scores,
    violations.dq_rule_overlap,
    violations.dq_root_cause,
    batches.dq_trend,
    batches.dq_drift,
    batches.volume_anomaly,
    batches.late_arrival_report,
    keys.duplicate_key_report,
    keys.unknown_master_keys,
    keys.approx_hot_keys,
)

# Called as job(spark, data, lake). They write to the lakehouse.
LAKEHOUSE_JOBS = _index_by_name(
    exports.bronze_file_ingest,
    silver.silver_build,
    silver.silver_reference_tables,
    silver.silver_workorders,
    silver.silver_workorders_quarantine,
    silver.silver_productionruns,
    silver.silver_productionruns_quarantine,
    silver.silver_qualityinspections,
    silver.silver_qualityinspections_quarantine,
    silver.silver_inventory,
    silver.silver_inventory_quarantine,
    silver.dq_issues_log,
    violations.dq_undecided_quarantine,
    totals.table_metrics,
    gold.gold_build,
    gold.gold_production_daily,
    gold.gold_quality_daily,
    gold.gold_inventory_snapshot,
    order_changes.workorder_history,
    order_changes.quarantine_replay,
    daily_totals.production_totals_merge,
    opening_stock.inventory_append_snapshot,
    synthetic.synthetic_activity,
)

# Called as job(spark, data, warehouse). They load or validate the warehouse.
WAREHOUSE_JOBS = _index_by_name(
    warehouse.warehouse_load,
    warehouse.dim_plant,
    warehouse.dim_product,
    warehouse.dim_date,
    warehouse.fact_production_daily,
    warehouse.fact_quality_daily,
    warehouse.fact_inventory_snapshot,
    warehouse.production_kpi_daily,
    keys.star_schema_validation,
)

# Called as stream(lake, layers). They return an object with start(landing) and read().
STREAMS = {
    **{
        entity.bronze_table: lambda lake, _, entity=entity: ingest.BronzeStream(
            lake, entity
        )
        for entity in TRANSACTION_TABLES
    },
    "silver_inspections": ingest.InspectionStream,
    "production_totals": upserts.ProductionTotalsStream,
    "latest_stock": upserts.LatestStockStream,
    "quality_alerts": upserts.QualityAlertStream,
    "order_changes": lambda lake, _: upserts.OrderChangeStream(
        order_changes.OrderBook(lake)
    ),
    "inspection_matches": lambda lake, _: matching.InspectionMatchStream(lake),
}
