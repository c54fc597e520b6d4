"""Table-level control totals: row counts, column profiles and cross-layer reconciliation."""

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
    Entity,
)
from plantflow.layers import DataInput, Layers, StoredLayers, open_layers
from plantflow.measures import PLANT_PRODUCT
from plantflow.operators.frames import row_counts, union_with_label, union_all
from plantflow.operators.joins import broadcast_if_tiny
from plantflow.operators.sums import count_copies, sum_by
from plantflow.operators.validation import passes_row_rules
from plantflow.plans.gold import (
    PRODUCTION,
    QUALITY,
    STOCK,
    GOLD_SOURCE_ENTITIES,
    read_gold,
    with_dimension_names,
)
from plantflow.storage.lakehouse import (
    Lakehouse,
    read_run_entries,
    new_run_id,
    write_log,
)
from plantflow.storage.scratch import materialize

# For each gold table, maps source measures to their gold columns.
_CONTROL_TOTALS = {
    PRODUCTION: {
        "actual_quantity": "total_actual_qty",
        "scrap_quantity": "total_scrap_qty",
    },
    QUALITY: {"defect_count": "total_defects"},
    STOCK: {"quantity_on_hand": "qty_on_hand"},
}


def source_row_counts(spark: SparkSession, data: DataInput) -> DataFrame:
    """Count the rows of every source table, to compare with the source system after a load."""
    layers = open_layers(spark, data)
    counts = row_counts(
        {entity.label: layers.bronze(entity) for entity in SOURCE_TABLES}
    )
    return counts.withColumnRenamed("row_count", "total_rows")


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute the row count, null count, minimum and maximum of every column in one pass.

    Min and max are computed in the column's native type, then cast to string. Timestamps are truncated to seconds.
    """

    def build_profile_expr(name: str, data_type: str) -> str:
        cast_template = (
            "substring_index(string({}), '.', 1)"
            if data_type.startswith("timestamp")
            else "string({})"
        )
        return f"""struct(
            '{name}' AS column_name, count(*) AS row_count, count(*) - count(`{name}`) AS null_count,
            {cast_template.format(f"min(`{name}`)")} AS min_value, {cast_template.format(f"max(`{name}`)")} AS max_value)"""

    profile_exprs = ", ".join(
        build_profile_expr(name, data_type) for name, data_type in df.dtypes
    )
    return df.selectExpr(f"array({profile_exprs}) AS profiles").select(
        F.inline("profiles")
    )


def table_metrics(
    spark: SparkSession, data: DataInput, lake: Lakehouse | None = None
) -> DataFrame:
    """Profile the source tables, append the result to the metrics log as a new run, and return it."""
    layers = open_layers(spark, data)
    lake = lake or Lakehouse.scratch(spark)
    run_id = new_run_id()
    profiles = union_with_label(
        {
            entity.name: profile_columns(layers.raw(entity).drop("ingestion_ts"))
            for entity in SOURCE_TABLES
        }
    )
    write_log(lake.metrics, profiles, run_id)
    return read_run_entries(lake.metrics, run_id).select(profiles.columns)


def layer_reconciliation(spark: SparkSession, data: DataInput) -> DataFrame:
    """Sum every measure in bronze, silver and gold.

    Bronze and silver differ by the rows that validation removed. Gold should equal silver;
    `inflation` is the excess caused by join fan-out on duplicate keys.
    """
    layers = open_layers(spark, data)
    totals = (
        _stored_totals(layers)
        if isinstance(layers, StoredLayers)
        else _expected_totals(layers)
    )
    return totals.withColumn("inflation", F.expr("gold_total - silver_total"))


def _stored_totals(layers: StoredLayers) -> DataFrame:
    """Compute the actual totals of the stored tables, scanning each once."""

    def sum_measures(
        df: DataFrame, columns: dict[str, str], total_col: str
    ) -> DataFrame:
        sums = df.selectExpr(
            *(
                f"zeroifnull(sum({column})) AS {measure}"
                for measure, column in columns.items()
            )
        )
        return sums.unpivot([], None, "measure", total_col)

    layer_totals = []
    for gold_table, gold_columns in _CONTROL_TOTALS.items():
        entity = GOLD_SOURCE_ENTITIES[gold_table]
        source_columns = {measure: measure for measure in gold_columns}
        layer_totals += [
            sum_measures(layers.typed(entity), source_columns, "bronze_total"),
            sum_measures(layers.silver(entity), source_columns, "silver_total"),
            sum_measures(read_gold(layers, gold_table), gold_columns, "gold_total"),
        ]
    return sum_by(union_all(layer_totals), ["measure"])


def _expected_totals(layers: Layers) -> DataFrame:
    """Compute the totals a pipeline run would store, without building the layers.

    A parent's `weight` is the fan-out factor that the gold joins apply to its children, or null if it is not clean.
    Using these weights, one aggregation per table gives its totals in all three layers.
    """
    orders = layers.silver(WORK_ORDERS).selectExpr(
        "work_order_id", *PLANT_PRODUCT, "1L AS weight"
    )
    weighted_orders = with_dimension_names(layers, orders, ("weight",)).select(
        "work_order_id", "weight"
    )
    order_weights = materialize(sum_by(weighted_orders, ["work_order_id"]))
    weighted_runs = (
        layers.screened(RUNS)
        .join(order_weights, "work_order_id")
        .select("production_run_id", "weight")
    )
    products, plants = (
        count_copies(layers.silver(entity), [entity.key]).withColumnRenamed(
            "copies", entity.name
        )
        for entity in (PRODUCTS, PLANTS)
    )

    def compute_totals(
        entity: Entity, measures: dict[str, str], weight_expr: str, *parents: DataFrame
    ) -> DataFrame:
        keys = [rule.column for rule in entity.parent_rules]
        df = layers.typed(entity).select(
            *keys, passes_row_rules(entity.rules).alias("passes"), *measures
        )
        df = sum_by(df, [*keys, "passes"])
        for key, parent in zip(keys, parents):
            df = df.join(parent, key, "left")
        sum_exprs = ", ".join(
            f"""struct('{name}' AS measure, zeroifnull(sum({name})) AS bronze_total,
                       zeroifnull(sum({name}) FILTER (WHERE passes AND {weight_expr} > 0)) AS silver_total,
                       zeroifnull(sum({name} * {weight_expr}) FILTER (WHERE passes)) AS gold_total)"""
            for name in measures
        )
        return df.selectExpr(f"array({sum_exprs}) AS sums").select(F.inline("sums"))

    return union_all(
        [
            compute_totals(RUNS, _CONTROL_TOTALS[PRODUCTION], "weight", order_weights),
            compute_totals(
                INSPECTIONS,
                _CONTROL_TOTALS[QUALITY],
                "weight",
                sum_by(weighted_runs, ["production_run_id"]),
            ),
            compute_totals(
                INVENTORY,
                _CONTROL_TOTALS[STOCK],
                "products * plants",
                products,
                broadcast_if_tiny(plants),
            ),
        ]
    )
