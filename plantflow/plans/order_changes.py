"""Change data capture (CDC) jobs for work orders: current state, history and silver reprocessing."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.entities import (
    INSPECTIONS,
    ORDER_CHANGES,
    PRODUCTION_CHAIN,
    RUNS,
    WORK_ORDERS,
    Entity,
)
from plantflow.jvm import create_file, path_exists, read_file
from plantflow.layers import DataInput, Layers, open_layers
from plantflow.operators.frames import union_all
from plantflow.operators.history import validity_periods
from plantflow.operators.latest import latest_per_key
from plantflow.operators.membership import flag_key_exists
from plantflow.operators.series import as_of_join
from plantflow.operators.validation import flag_violations
from plantflow.plans.incremental import latest_versions
from plantflow.plans.silver import clean_rows, validate_table
from plantflow.sources.base import FrameSource
from plantflow.storage.lakehouse import (
    Lakehouse,
    read_run_entries,
    new_run_id,
    write_log,
)
from plantflow.storage.merge import MergedTable
from plantflow.storage.scratch import materialize
from plantflow.storage.staging import MarkerFiles

_CHANGE_ORDER = ("changed_at", "change_id")


class OrderBook:
    """A table holding the current state and data quality result of every work order.

    Each row tracks the change that produced it, and deleted orders are kept as tombstones. A late-arriving
    change therefore cannot overwrite a newer state or restore a deleted order.
    """

    def __init__(self, lake: Lakehouse):
        self.table = MergedTable.of_latest(
            lake,
            "workorders_current",
            f"{ORDER_CHANGES.silver_schema}, dq_reason string",
            ["work_order_id"],
            _CHANGE_ORDER,
            f"SELECT {', '.join(WORK_ORDERS.columns)}, change_id, dq_reason FROM {{rows}} WHERE NOT is_deleted",
        )

    def seed(self, orders: DataFrame) -> None:
        """Seed a new table with the latest record per order. Any change supersedes a seeded row."""
        if self.table.batches.staging.applied.starting_with():
            raise ValueError(
                f"{self.table.name} has rows already; seeding is for a new book"
            )
        cdc_defaults = {
            "change_id": F.lit(None),
            "changed_at": F.lit(None),
            "is_deleted": F.lit(False),
        }
        latest_orders = latest_versions(
            orders.select(*WORK_ORDERS.source_columns), WORK_ORDERS
        )
        self.merge(latest_orders.withColumns(cdc_defaults), "seed")

    def merge(self, changes: DataFrame, batch_id: int | str) -> None:
        """Apply a batch of inserts, updates and deletes."""
        self.table.merge(flag_violations(changes, WORK_ORDERS.rules), batch_id)

    def current(self) -> DataFrame:
        """Return the non-deleted orders with their latest `change_id` and `dq_reason`."""
        return self.table.read()


def apply_order_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert each order's latest change into the bronze orders, dropping the order if that change is a delete."""
    latest_changes = materialize(
        latest_per_key(changes, ["work_order_id"], _CHANGE_ORDER)
    )
    unchanged_orders = flag_key_exists(
        orders, latest_changes, "work_order_id", "_changed", stored=True
    ).filter("_changed IS NULL")
    columns = [*WORK_ORDERS.source_columns, "ingestion_ts"]
    return unchanged_orders.select(columns).unionByName(
        latest_changes.filter("NOT is_deleted").select(columns)
    )


def with_changes_applied(layers: Layers) -> Layers:
    """Return layers over the production tables, with the orders updated by `apply_order_changes`."""
    orders = apply_order_changes(layers.raw(WORK_ORDERS), layers.raw(ORDER_CHANGES))
    child_dfs = {entity: layers.bronze(entity) for entity in (RUNS, INSPECTIONS)}
    return Layers(FrameSource({WORK_ORDERS: orders, **child_dfs}))


def order_versions(changes: DataFrame) -> DataFrame:
    """Return every version of each order with its validity period (SCD Type 2).

    Ties on `changed_at` go to the highest `change_id`. A delete closes a period without opening a new one.
    """
    deduplicated_df = latest_per_key(
        changes.select(*ORDER_CHANGES.columns),
        ["work_order_id", "changed_at"],
        ["change_id"],
    )
    periods = validity_periods(
        deduplicated_df.drop("change_id"), ["work_order_id"], "changed_at"
    )
    return periods.filter("NOT is_deleted").drop("is_deleted")


def workorder_history(
    spark: SparkSession, data: DataInput, lake: Lakehouse | None = None
) -> DataFrame:
    """Write and return the order version history for point-in-time audits."""
    versions = order_versions(open_layers(spark, data).raw(ORDER_CHANGES))
    return (
        (lake or Lakehouse.scratch(spark))
        .table("workorder_history")
        .overwrite(versions)
    )


def runs_on_deleted_orders(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return unplanned production: runs whose order was in a deleted state at the start of the run date.

    No data quality rules are applied. `deleted_on` is the date of the order's last change before the run date.
    """
    layers = open_layers(spark, data)
    changes = layers.raw(ORDER_CHANGES).selectExpr(
        "work_order_id",
        "date_add(to_date(changed_at), 1) AS in_force_from",
        *_CHANGE_ORDER,
        "is_deleted",
    )
    start_of_day_states = latest_per_key(
        changes, ["work_order_id", "in_force_from"], _CHANGE_ORDER
    ).drop(*_CHANGE_ORDER)
    runs = layers.typed(RUNS).select(*RUNS.columns)
    return (
        as_of_join(
            runs, start_of_day_states, ["work_order_id"], "run_date", "in_force_from"
        )
        .filter("is_deleted")
        .selectExpr(*RUNS.columns, "date_sub(in_force_from, 1) AS deleted_on")
    )


def quarantine_replay(
    spark: SparkSession,
    data: DataInput,
    lake: Lakehouse | None = None,
    quarantine_undecided: bool = False,
) -> DataFrame:
    """Reprocess silver with the change feed applied and return the records added or removed.

    Fixing an order releases its runs and their inspections from quarantine; invalidating or deleting it
    removes them from silver. If `lake` has no silver table yet, the baseline comes from the unchanged source.
    Rows are revalidated from bronze, because undecided rows are stored in neither silver nor quarantine.

    An interrupted replay resumes under the same run id and is compared with the silver versions from before
    its first attempt, so the result is complete.
    """
    layers, lake = open_layers(spark, data), lake or Lakehouse.scratch(spark)
    completed_replays = MarkerFiles(spark, f"{lake.location}/replays")
    checkpoint_path = (
        f"{completed_replays.folder}/{len(completed_replays.starting_with())}.json"
    )
    if not path_exists(spark, checkpoint_path):
        versions = {
            entity.name: lake.table(entity.silver_table).versions.latest()
            for entity in PRODUCTION_CHAIN
        }
        create_file(spark, checkpoint_path, json.dumps([new_run_id(), versions]))
    run_id, versions = json.loads(read_file(spark, checkpoint_path))

    updated_layers = with_changes_applied(layers)
    replay_log = lake.table("dq_replay_log", partition_by=["run_id", "table_name"])
    for entity in PRODUCTION_CHAIN:
        version = versions[entity.name] and lake.table(
            entity.silver_table
        ).versions.get(versions[entity.name])
        before_df = (
            lake.read_folder(version.folder, version.schema)
            if version
            else layers.silver(entity)
        )
        after_df = clean_rows(
            validate_table(updated_layers, lake, entity, quarantine_undecided), entity
        )
        write_log(
            replay_log,
            _movements(before_df, after_df, entity),
            run_id,
            table_name=entity.name,
        )
    completed_replays.add(run_id)
    return read_run_entries(replay_log, run_id).select(
        "table_name", "record_id", "movement", "row_count"
    )


def _movements(before_df: DataFrame, after_df: DataFrame, entity: Entity) -> DataFrame:
    tagged_keys = union_all(
        df.select(
            F.col(entity.key).alias("record_id"), F.lit(is_after).alias("is_after")
        )
        for df, is_after in ((before_df, False), (after_df, True))
    )
    return (
        tagged_keys.groupBy("record_id")
        .agg(
            F.count("*").alias("row_count"), F.count_if("is_after").alias("rows_after")
        )
        .filter("rows_after IN (0, row_count)")
        .selectExpr(
            "record_id",
            "if(rows_after > 0, 'admitted', 'withdrawn') AS movement",
            "row_count",
        )
    )
