"""Checks for duplicate, orphaned and skewed keys. The source does not enforce key constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.entities import (
    INSPECTIONS,
    INVENTORY,
    PLANTS,
    PRODUCTS,
    RUNS,
    SOURCE_TABLES,
    WORK_ORDERS,
)
from plantflow.layers import DataInput, open_layers
from plantflow.measures import DAILY_GRAIN, PLANT_PRODUCT
from plantflow.operators.frames import union_with_label
from plantflow.operators.joins import lookup_join
from plantflow.operators.sketches import frequent_values
from plantflow.operators.sums import count_copies, sum_by
from plantflow.operators.validation import (
    ForeignKeyRule,
    count_violations,
    flag_violations,
)
from plantflow.plans.warehouse import STAR_TABLES, stored_star_inputs
from plantflow.storage.tables import Database

_FOREIGN_KEYS = {
    WORK_ORDERS: "product_id",
    RUNS: "work_order_id",
    INSPECTIONS: "production_run_id",
    INVENTORY: "product_id",
}

_DIMENSION_FK_RULES = (
    ForeignKeyRule(
        "missing_date", "date is not in dim_date", column="date", parent="dim_date"
    ),
    ForeignKeyRule(
        "missing_plant",
        "plant is not in dim_plant",
        column="plant_id",
        parent="dim_plant",
    ),
    ForeignKeyRule(
        "missing_product",
        "product is not in dim_product",
        column="product_id",
        parent="dim_product",
    ),
)
_FACT_GRAINS = {
    "fact_production_daily": DAILY_GRAIN,
    "fact_quality_daily": (*DAILY_GRAIN, "defect_type"),
    "fact_inventory_snapshot": DAILY_GRAIN,
}


def duplicate_key_report(spark: SparkSession, data: DataInput) -> DataFrame:
    """List duplicate ids in each source table, since they inflate gold totals.

    A `copy` is an exact duplicate that was resent and can be dropped. A `conflict` has differing
    values and must be resolved.
    """
    layers = open_layers(spark, data)
    versions = {
        entity.name: count_copies(layers.raw(entity), list(entity.columns)).selectExpr(
            f"{entity.key} AS record_id", "copies"
        )
        for entity in SOURCE_TABLES
    }
    return (
        union_with_label(versions)
        .groupBy("table_name", "record_id")
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("versions"))
        .filter("row_count > 1")
        .withColumn("kind", F.expr("if(versions = 1, 'copy', 'conflict')"))
    )


def unknown_master_keys(spark: SparkSession, data: DataInput) -> DataFrame:
    """List product and plant ids, including null, that appear in clean work orders but not in master data.

    No validation rule covers these ids, so they reach gold without a name. The order count and
    output per id help prioritize which to add.
    """
    layers = open_layers(spark, data)
    master_entities = {"product": PRODUCTS, "plant": PLANTS}
    orders = layers.silver(WORK_ORDERS).select("work_order_id", *PLANT_PRODUCT)
    orphans = {
        dimension: lookup_join(
            orders,
            layers.silver(entity).select(entity.key).distinct(),
            [entity.key],
            "left_anti",
        ).select(F.col(entity.key).alias("missing_id"), "work_order_id")
        for dimension, entity in master_entities.items()
    }
    order_output = sum_by(
        layers.screened(RUNS).select("work_order_id", "actual_quantity"),
        ["work_order_id"],
    )
    return (
        lookup_join(
            union_with_label(orphans, "dimension"),
            order_output,
            ["work_order_id"],
            "left",
            sample_from=orders,
        )
        .groupBy("dimension", "missing_id")
        .agg(
            F.count("*").alias("order_rows"),
            F.zeroifnull(F.sum("actual_quantity")).alias("total_actual_qty"),
        )
    )


def approx_hot_keys(
    spark: SparkSession, data: DataInput, min_share: float = 0.01
) -> DataFrame:
    """Find foreign key values that account for at least `min_share` of a table's rows and cause join skew."""
    layers = open_layers(spark, data)
    return union_with_label(
        {
            entity.name: frequent_values(
                layers.raw(entity), column, min_share
            ).selectExpr(
                f"'{column}' AS column_name",
                "value AS key_value",
                "value_rows AS estimated_rows",
                "total_rows",
            )
            for entity, column in _FOREIGN_KEYS.items()
        }
    )


def validate_star_schema(tables: dict[str, DataFrame]) -> DataFrame:
    """Count key violations in a star schema, given its three dimension and three fact tables by name."""

    def count_duplicate_keys(
        table_name: str, key_cols: tuple[str, ...], check_name: str
    ) -> DataFrame:
        return count_copies(tables[table_name], key_cols).selectExpr(
            f"'{check_name}' AS check_name", "count_if(copies > 1) AS violations"
        )

    checks = {
        rule.parent: count_duplicate_keys(rule.parent, (rule.column,), "duplicate_key")
        for rule in _DIMENSION_FK_RULES
    }
    for fact, grain in _FACT_GRAINS.items():
        fk_violations = count_violations(
            flag_violations(tables[fact], _DIMENSION_FK_RULES, tables.get),
            _DIMENSION_FK_RULES,
        )
        checks[fact] = count_duplicate_keys(fact, grain, "duplicate_grain").union(
            fk_violations.select("rule_name", "issue_count")
        )
    return union_with_label(checks)


def star_schema_validation(
    spark: SparkSession, data: DataInput, warehouse: Database | None = None
) -> DataFrame:
    """Validate BI model assumptions: unique dimension keys, referential integrity and a unique fact grain.

    Checks the tables in `warehouse` if given, otherwise the tables that a load from `data` would write.
    """
    if warehouse:
        return validate_star_schema(
            {name: warehouse.table(name).read() for name in STAR_TABLES}
        )
    layers = stored_star_inputs(spark, data)
    return validate_star_schema(
        {name: build_table(layers) for name, build_table in STAR_TABLES.items()}
    )
