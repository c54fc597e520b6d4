"""Data quality reports on validation outcomes and their causes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantflow.entities import (
    TRANSACTION_TABLES,
    INSPECTIONS,
    INVENTORY,
    RUNS,
    WORK_ORDERS,
)
from plantflow.functions.dates import month_start
from plantflow.layers import DataInput, open_layers
from plantflow.operators.frames import union_with_label
from plantflow.operators.joins import lookup_join
from plantflow.operators.validation import (
    CLEAN,
    QUARANTINED,
    UNDECIDED,
    count_by_category,
    has_status,
    passes_row_rules,
)
from plantflow.plans.silver import quarantine_rows
from plantflow.storage.lakehouse import Lakehouse
from plantflow.storage.tables import overwrite_all

# Columns that are used in rule comparisons but have no not-null rule.
_UNVALIDATED_COLUMNS = {
    WORK_ORDERS: ("planned_start_date", "planned_end_date"),
    RUNS: ("actual_quantity", "scrap_quantity"),
    INVENTORY: ("quantity_on_hand",),
}

# Ordered by where the inspection -> run -> order foreign key chain fails, earliest first.
_ROOT_CAUSES = ("run_missing", "run_rejected", "order_missing", "order_rejected")


def dq_row_accounting(spark: SparkSession, data: DataInput) -> DataFrame:
    """Break down each table's bronze row count into clean, quarantined and silently dropped rows.

    `vanished_rows` counts rows left undecided by a null, which reach neither silver nor quarantine.
    No other count reveals this data loss.
    """
    layers = open_layers(spark, data)
    status_by_column = {
        "clean_rows": CLEAN,
        "quarantined_rows": QUARANTINED,
        "vanished_rows": UNDECIDED,
    }
    counts = [
        F.count_if(has_status(status)).alias(name)
        for name, status in status_by_column.items()
    ]
    return union_with_label(
        {
            entity.name: layers.flagged(entity).agg(
                F.count("*").alias("bronze_rows"), *counts
            )
            for entity in TRANSACTION_TABLES
        }
    )


def dq_undecided_quarantine(
    spark: SparkSession, data: DataInput, lake: Lakehouse | None = None
) -> DataFrame:
    """Write undecided rows to separate quarantine tables so they are not lost, and list their null columns."""
    layers, lake = open_layers(spark, data), lake or Lakehouse.scratch(spark)
    tables = overwrite_all(
        {
            lake.table(f"{entity.quarantine_table}_undecided"): quarantine_rows(
                layers.flagged(entity), entity, UNDECIDED
            )
            for entity in _UNVALIDATED_COLUMNS
        }
    )
    return union_with_label(
        {
            entity.name: table.read().select(
                F.col(entity.key).alias("record_id"),
                F.concat_ws(
                    ",", *(F.when(F.isnull(name), name) for name in columns)
                ).alias("null_columns"),
                "dq_reason",
            )
            for (entity, columns), table in zip(_UNVALIDATED_COLUMNS.items(), tables)
        }
    )


def dq_reason_breakdown(spark: SparkSession, data: DataInput) -> DataFrame:
    """Count quarantined rows by table and reason, with the first and last dates they were recorded."""
    layers = open_layers(spark, data)
    quarantined = {
        entity.quarantine_table: layers.flagged(entity)
        .filter(has_status(QUARANTINED))
        .selectExpr("dq_reason", "to_date(recorded_at) AS day")
        for entity in TRANSACTION_TABLES
    }
    return (
        union_with_label(quarantined)
        .groupBy("table_name", "dq_reason")
        .agg(
            F.count("*").alias("row_count"),
            F.min("day").alias("first_seen"),
            F.max("day").alias("last_seen"),
        )
        .withColumn(
            "table_share",
            F.col("row_count")
            / F.sum("row_count").over(Window.partitionBy("table_name")),
        )
    )


def dq_category_scores(spark: SparkSession, data: DataInput) -> DataFrame:
    """Score each table's completeness, validity and integrity by the month its rows were recorded in.

    A score is the fraction of rows that violate no rule in the category.
    """
    layers = open_layers(spark, data)
    month = month_start(F.to_date("recorded_at"))
    counts = {
        entity.silver_table: count_by_category(
            layers.flagged(entity).withColumn("month", month), entity.rules, ["month"]
        )
        for entity in TRANSACTION_TABLES
    }
    return union_with_label(counts).withColumn(
        "score", F.expr("1 - failing_rows / rows_checked")
    )


def dq_rule_overlap(spark: SparkSession, data: DataInput) -> DataFrame:
    """Count quarantined rows by the combination of rules they violate.

    This reconciles the rule log, which counts a row once per violated rule, with the quarantine, which counts it once.
    """
    layers = open_layers(spark, data)
    overlaps = {}
    for entity in TRANSACTION_TABLES:
        violated_rules = F.concat_ws(
            ",", *(F.when(F.col(rule.name), rule.name) for rule in entity.rules)
        )
        quarantined = layers.flagged(entity).filter(has_status(QUARANTINED))
        by_combination = quarantined.groupBy(violated_rules.alias("broken_rules"))
        overlaps[entity.silver_table] = by_combination.agg(
            F.count("*").alias("row_count")
        )
    return union_with_label(overlaps)


def dq_root_cause(spark: SparkSession, data: DataInput) -> DataFrame:
    """Count otherwise valid inspections quarantined for lack of a clean run, by day and root cause.

    The root cause is the first failed upstream check: the run is missing or rejected, or its order
    is missing or rejected. For duplicate run ids, the row that passes the most checks is used.
    """
    layers = open_layers(spark, data)
    orders = (
        layers.typed(WORK_ORDERS)
        .groupBy("work_order_id")
        .agg(
            F.bool_or(passes_row_rules(WORK_ORDERS.rules).eqNullSafe(True)).alias(
                "order_is_clean"
            )
        )
    )
    checks_passed = (
        F.when(
            ~passes_row_rules(RUNS.rules).eqNullSafe(True),
            _ROOT_CAUSES.index("run_rejected"),
        )
        .when(F.isnull("order_is_clean"), _ROOT_CAUSES.index("order_missing"))
        .when(~F.col("order_is_clean"), _ROOT_CAUSES.index("order_rejected"))
        .otherwise(len(_ROOT_CAUSES))
    )
    runs = (
        lookup_join(layers.typed(RUNS), orders, ["work_order_id"], "left")
        .groupBy("production_run_id")
        .agg(F.max(checks_passed).alias("intact_links"))
    )
    root_cause = F.get(F.lit(list(_ROOT_CAUSES)), F.zeroifnull("intact_links"))
    valid_inspections = layers.typed(INSPECTIONS).filter(
        passes_row_rules(INSPECTIONS.rules)
    )
    return (
        lookup_join(valid_inspections, runs, ["production_run_id"], "left")
        .withColumn("root_cause", root_cause)
        .dropna(subset="root_cause")
        .groupBy("inspection_date", "root_cause")
        .agg(
            F.count("*").alias("inspections"),
            F.sum("defect_count").alias("defects_excluded"),
        )
    )
