"""Silver layer: validated and typed tables, quarantine tables for invalid rows, and the data quality rule log."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantflow.entities import (
    TRANSACTION_TABLES,
    INSPECTIONS,
    INVENTORY,
    MASTER_DATA,
    RUNS,
    SOURCE_TABLES,
    WORK_ORDERS,
    Entity,
)
from plantflow.layers import DataInput, Layers, StoredLayers, open_layers
from plantflow.operators.frames import map_in_parallel, union_with_label, union_all
from plantflow.operators.validation import (
    CLEAN,
    QUARANTINED,
    UNDECIDED,
    count_violations,
    flag_violations,
    has_status,
)
from plantflow.session import UNSORTED_WRITES, session_settings
from plantflow.storage.lakehouse import (
    Lakehouse,
    read_run_entries,
    new_run_id,
    with_write_timestamp,
)
from plantflow.storage.tables import Table, overwrite_all, stored_row_counts

# Tables within a level are built in parallel. Every parent table is in an earlier level.
_DEPENDENCY_LEVELS = ((WORK_ORDERS, *MASTER_DATA), (RUNS,), (INSPECTIONS, INVENTORY))


def build_silver(
    layers: Layers, lake: Lakehouse, run_id: str, quarantine_undecided: bool = False
) -> list[Table]:
    """Rebuild all silver and quarantine tables from bronze and log the violation count for each rule.

    Foreign keys are validated against the parent's stored silver table, so quarantining an order
    cascades to its runs and their inspections. Undecided rows are excluded from both tables unless
    `quarantine_undecided` is set.
    """

    def build_table(entity: Entity, logged_at: datetime) -> None:
        if not entity.rules:
            store_clean(layers, lake, entity)
            return
        violation_counts = count_violations(
            validate_table(layers, lake, entity, quarantine_undecided), entity.rules
        )
        entries = violation_counts.withColumn("logged_at", F.lit(logged_at))
        lake.rule_log.replace_partition(
            entries, run_id=run_id, table_name=entity.silver_table
        )

    with session_settings(lake.spark, UNSORTED_WRITES):
        for level in _DEPENDENCY_LEVELS:
            map_in_parallel(
                lake.spark,
                lambda args: build_table(*args),
                _assign_log_timestamps(level).items(),
            )
    quarantine_names = [
        entity.quarantine_table for entity in SOURCE_TABLES if entity.rules
    ]
    return [
        lake.table(name)
        for name in [entity.silver_table for entity in SOURCE_TABLES] + quarantine_names
    ]


def validate_table(
    layers: Layers, lake: Lakehouse, entity: Entity, quarantine_undecided: bool = False
) -> DataFrame:
    """Overwrite an entity's silver and quarantine tables and return all rows with their violation flags.

    Bronze is read once, validated against the parent tables in `lake`, and written once, partitioned by
    `dq_status`. Each table then points to its partition, keeping both consistent with the returned flags.
    """
    flagged_df = flag_violations(
        _select_silver_columns(layers.typed(entity), entity),
        entity.rules,
        StoredLayers(lake).parent,
        stored=True,
    )
    if quarantine_undecided:
        flagged_df = flagged_df.replace(UNDECIDED, QUARANTINED, "dq_status")
    silver_table = lake.table(entity.silver_table)
    quarantine_table = lake.table(entity.quarantine_table)
    output_path = silver_table.write_unpublished(
        with_write_timestamp(flagged_df, "quarantined_at"), ["dq_status"]
    )
    quarantine_table.publish(
        f"{output_path}/dq_status={QUARANTINED}",
        quarantine_rows(flagged_df, entity, QUARANTINED).schema,
    )
    silver_table.publish(
        f"{output_path}/dq_status={CLEAN}", clean_rows(flagged_df, entity).schema
    )
    return lake.read_folder(output_path, flagged_df.schema)


def store_clean(layers: Layers, lake: Lakehouse, *entities: Entity) -> list[Table]:
    """Overwrite only the silver tables for the given entities."""
    return overwrite_all(
        {
            lake.table(entity.silver_table): _select_silver_columns(
                layers.cleaned(entity), entity
            )
            for entity in entities
        }
    )


def clean_rows(flagged_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the rows that passed validation, projected to the silver schema."""
    return _select_silver_columns(flagged_df.filter(has_status(CLEAN)), entity)


def quarantine_rows(flagged_df: DataFrame, entity: Entity, *statuses: str) -> DataFrame:
    """Return the rows matching any of `statuses`, projected to the quarantine schema."""
    rejected_df = flagged_df.filter(has_status(*statuses)).select(
        *entity.columns, "ingestion_ts", "dq_reason"
    )
    return with_write_timestamp(rejected_df, "quarantined_at")


def recent_rule_counts(lake: Lakehouse, entries: int = 10) -> DataFrame:
    """Return the latest rule log entries, each with the rule's violation count from the previous run."""
    log_df = lake.rule_log.read()
    rule_window = Window.partitionBy("table_name", "rule_name").orderBy("logged_at")
    runs_logged = log_df.agg(F.count_distinct("run_id")).scalar()
    return (
        log_df.withColumn("previous_count", F.lag("issue_count").over(rule_window))
        .orderBy(F.desc("logged_at"), "rule_name")
        .limit(entries)
        .select(
            "table_name",
            "rule_name",
            "issue_count",
            "previous_count",
            runs_logged.alias("runs_logged"),
        )
    )


def silver_build(
    spark: SparkSession,
    data: DataInput,
    lake: Lakehouse | None = None,
    quarantine_undecided: bool = False,
) -> DataFrame:
    """Build the full silver layer under a new run ID and return the row count of each table."""
    layers = open_layers(spark, data)
    lake = lake or Lakehouse.scratch(spark)
    return stored_row_counts(
        build_silver(layers, lake, new_run_id(), quarantine_undecided)
    )


def dq_issues_log(
    spark: SparkSession, data: DataInput, lake: Lakehouse | None = None
) -> DataFrame:
    """Count violations per rule and log them under a new run ID, without modifying silver."""
    layers = open_layers(spark, data)
    lake = lake or Lakehouse.scratch(spark)
    run_id = new_run_id()
    entries = {}
    for entity, logged_at in _assign_log_timestamps(TRANSACTION_TABLES).items():
        audit_columns = {"run_id": F.lit(run_id), "logged_at": F.lit(logged_at)}
        entries[entity.silver_table] = count_violations(
            layers.flagged(entity), entity.rules
        ).withColumns(audit_columns)
    lake.rule_log.append(union_with_label(entries))
    return read_run_entries(lake.rule_log, run_id).select(
        "table_name", "rule_name", "issue_count"
    )


def silver_workorders(
    spark: SparkSession, data: DataInput, lake: Lakehouse | None = None
) -> DataFrame:
    """Write and return work orders with a positive quantity and a valid planned date range."""
    return _materialize_silver_table(spark, data, lake, WORK_ORDERS)


def silver_workorders_quarantine(
    spark: SparkSession,
    data: DataInput,
    lake: Lakehouse | None = None,
    quarantine_undecided: bool = False,
) -> DataFrame:
    """Write and return work orders that lack a positive planned quantity or end before they start."""
    return _materialize_quarantine_table(
        spark, data, lake, WORK_ORDERS, quarantine_undecided
    )


def silver_productionruns(
    spark: SparkSession, data: DataInput, lake: Lakehouse | None = None
) -> DataFrame:
    """Write and return runs with a valid work order and non-null, non-negative output and scrap."""
    return _materialize_silver_table(spark, data, lake, RUNS)


def silver_productionruns_quarantine(
    spark: SparkSession,
    data: DataInput,
    lake: Lakehouse | None = None,
    quarantine_undecided: bool = False,
) -> DataFrame:
    """Write and return runs with a negative quantity or no valid work order."""
    return _materialize_quarantine_table(spark, data, lake, RUNS, quarantine_undecided)


def silver_qualityinspections(
    spark: SparkSession, data: DataInput, lake: Lakehouse | None = None
) -> DataFrame:
    """Write and return inspections with a valid run and a non-null, non-negative defect count."""
    return _materialize_silver_table(spark, data, lake, INSPECTIONS)


def silver_qualityinspections_quarantine(
    spark: SparkSession,
    data: DataInput,
    lake: Lakehouse | None = None,
    quarantine_undecided: bool = False,
) -> DataFrame:
    """Write and return inspections with a missing or invalid defect count, or no valid run."""
    return _materialize_quarantine_table(
        spark, data, lake, INSPECTIONS, quarantine_undecided
    )


def silver_inventory(
    spark: SparkSession, data: DataInput, lake: Lakehouse | None = None
) -> DataFrame:
    """Write and return inventory readings with a non-negative quantity and a known product and plant."""
    return _materialize_silver_table(spark, data, lake, INVENTORY)


def silver_inventory_quarantine(
    spark: SparkSession,
    data: DataInput,
    lake: Lakehouse | None = None,
    quarantine_undecided: bool = False,
) -> DataFrame:
    """Write and return inventory readings with a negative quantity or an unknown product or plant."""
    return _materialize_quarantine_table(
        spark, data, lake, INVENTORY, quarantine_undecided
    )


def silver_reference_tables(
    spark: SparkSession, data: DataInput, lake: Lakehouse | None = None
) -> DataFrame:
    """Write the typed, unfiltered plant, product and supplier tables and return their union."""
    tables = store_clean(
        open_layers(spark, data), lake or Lakehouse.scratch(spark), *MASTER_DATA
    )
    return union_all(
        table.read()
        .select(F.lit(table.name), *entity.columns)
        .toDF("table_name", "entity_id", "entity_name", "attribute")
        for entity, table in zip(MASTER_DATA, tables)
    )


def _materialize_silver_table(
    spark: SparkSession, data: DataInput, lake: Lakehouse | None, entity: Entity
) -> DataFrame:
    (table,) = store_clean(
        open_layers(spark, data), lake or Lakehouse.scratch(spark), entity
    )
    return table.read().select(*entity.columns)


def _materialize_quarantine_table(
    spark: SparkSession,
    data: DataInput,
    lake: Lakehouse | None,
    entity: Entity,
    quarantine_undecided: bool,
) -> DataFrame:
    table = (lake or Lakehouse.scratch(spark)).table(entity.quarantine_table)
    rejected_df = quarantine_rows(
        open_layers(spark, data).flagged(entity),
        entity,
        *_quarantine_statuses(quarantine_undecided),
    )
    return table.overwrite(rejected_df).select(*entity.columns, "dq_reason")


def _assign_log_timestamps(entities: tuple[Entity, ...]) -> dict[Entity, datetime]:
    """Assign each entity a distinct timestamp, starting from now, so log entries sort deterministically."""
    now = datetime.now(UTC)
    return {
        entity: now + timedelta(microseconds=index)
        for index, entity in enumerate(entities)
    }


def _quarantine_statuses(quarantine_undecided: bool) -> tuple[str, ...]:
    return (QUARANTINED, UNDECIDED) if quarantine_undecided else (QUARANTINED,)


def _select_silver_columns(df: DataFrame, entity: Entity) -> DataFrame:
    return df.selectExpr(*entity.columns, "ingestion_ts")
