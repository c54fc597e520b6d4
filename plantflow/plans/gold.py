"""Gold layer: daily production, defect and inventory totals with plant and product names.

Facts are aggregated by id before dimension names are joined, to avoid shuffling long strings with detail rows.
The tables are partitioned by `date`, so reports benefit from partition pruning.
"""

from pyspark.sql import DataFrame, SparkSession

from plantflow.entities import (
    INSPECTIONS,
    INVENTORY,
    PLANTS,
    PRODUCTS,
    RUNS,
    WORK_ORDERS,
    Entity,
)
from plantflow.layers import DataInput, Layers, open_layers
from plantflow.measures import (
    OUTPUT_MEASURES,
    partial_defect_totals,
    partial_output_totals,
    stock_readings,
)
from plantflow.operators.day_grid import labelled_daily_sums, estimate_slice_count
from plantflow.operators.frames import map_in_parallel
from plantflow.operators.joins import broadcast_if_tiny, has_hot_key
from plantflow.operators.sums import (
    count_copies,
    join_labels_to_sums,
    preaggregate_hot_rows,
)
from plantflow.storage.lakehouse import (
    Lakehouse,
    read_run_entries,
    new_run_id,
    write_log,
)
from plantflow.storage.tables import Table, stored_row_counts

PRODUCTION = "gold_production_daily"
QUALITY = "gold_quality_daily"
STOCK = "gold_inventory_snapshot"
GOLD_SOURCE_ENTITIES = {PRODUCTION: RUNS, QUALITY: INSPECTIONS, STOCK: INVENTORY}
BY_DATE = ("date",)

_NAMED_GRAIN = ("date", "plant_id", "plant_name", "product_id", "product_name")
_SUMMARY_COLUMNS = {
    PRODUCTION: "gold_production_rows",
    QUALITY: "gold_quality_rows",
    STOCK: "gold_inventory_rows",
}


def with_dimension_names(
    layers: Layers, totals: DataFrame, measures: tuple[str, ...], *product_columns: str
) -> DataFrame:
    """Join `plant_name` and `product_columns` onto the totals. Unmatched ids are kept, with null names."""
    plants = broadcast_if_tiny(
        count_copies(layers.silver(PLANTS), ["plant_id", "plant_name"])
    )
    products = count_copies(layers.silver(PRODUCTS), ["product_id", *product_columns])
    return join_labels_to_sums(
        join_labels_to_sums(totals, products, "product_id", measures),
        plants,
        "plant_id",
        measures,
    )


def _aggregate_daily_with_names(
    layers: Layers,
    entity: Entity,
    partial_df: DataFrame,
    measures: tuple[str, ...],
    *product_columns: str
) -> DataFrame:
    """Finalize the entity's partial sums and join names as in `with_dimension_names`, clustering output by date."""
    is_skewed = has_hot_key(
        "product_id", layers.screened(INVENTORY if entity is INVENTORY else WORK_ORDERS)
    )
    partial_df = preaggregate_hot_rows(
        partial_df,
        [name for name in partial_df.columns if name not in measures],
        is_skewed,
    )
    products = count_copies(layers.silver(PRODUCTS), ["product_id", *product_columns])
    totals = labelled_daily_sums(
        partial_df,
        "date",
        products,
        "product_id",
        measures,
        estimate_slice_count(layers.screened(entity)),
    )
    plants = count_copies(layers.silver(PLANTS), ["plant_id", "plant_name"])
    hinted_plants = broadcast_if_tiny(plants)
    enriched_df = join_labels_to_sums(totals, hinted_plants, "plant_id", measures)
    # If plants is too large to broadcast, the shuffle join loses the date clustering, so rebalance.
    return (
        enriched_df.hint("rebalance", "date")
        if hinted_plants is plants
        else enriched_df
    )


def _build_production_daily(layers: Layers) -> DataFrame:
    output = partial_output_totals(layers, {"date": "run_date"})
    enriched_df = _aggregate_daily_with_names(
        layers, RUNS, output, OUTPUT_MEASURES, "product_name", "category"
    )
    return enriched_df.select(*_NAMED_GRAIN, "category", *OUTPUT_MEASURES)


def _build_quality_daily(layers: Layers) -> DataFrame:
    defects = partial_defect_totals(
        layers, {"date": "inspection_date", "defect_type": "defect_type"}
    )
    enriched_df = _aggregate_daily_with_names(
        layers, INSPECTIONS, defects, ("total_defects",), "product_name"
    )
    return enriched_df.select(*_NAMED_GRAIN, "defect_type", "total_defects")


def _build_inventory_snapshot(layers: Layers) -> DataFrame:
    enriched_df = _aggregate_daily_with_names(
        layers,
        INVENTORY,
        stock_readings(layers),
        ("qty_on_hand",),
        "product_name",
        "category",
    )
    return enriched_df.select(*_NAMED_GRAIN, "category", "qty_on_hand")


GOLD_TABLES = {
    PRODUCTION: _build_production_daily,
    QUALITY: _build_quality_daily,
    STOCK: _build_inventory_snapshot,
}


def read_gold(layers: Layers, table_name: str) -> DataFrame:
    """Read a gold table from storage if the layers are stored; otherwise derive it from silver."""
    return layers.gold(table_name, GOLD_TABLES[table_name])


def gold_days(layers: Layers, table_name: str) -> DataFrame:
    """Return a gold table's `date` values. Every valid row reaches gold, so no aggregation is needed."""
    entity = GOLD_SOURCE_ENTITIES[table_name]
    return layers.gold(
        table_name,
        lambda source_layers: source_layers.silver(entity)
        .select(entity.day)
        .toDF("date"),
    ).select("date")


def store_gold(
    layers: Layers, lake: Lakehouse, partition_by: tuple[str, ...] = BY_DATE
) -> list[Table]:
    """Rebuild the three gold tables from silver in parallel."""
    tables = [lake.table(name, partition_by) for name in GOLD_TABLES]
    map_in_parallel(lake.spark, lambda table: _write_gold_table(layers, table), tables)
    return tables


def build_gold(layers: Layers, lake: Lakehouse, run_id: str) -> list[Table]:
    """Overwrite the gold tables and log their row counts to the run summary."""
    tables = store_gold(layers, lake)
    summary = (
        stored_row_counts(tables)
        .groupBy()
        .pivot("table_name", list(GOLD_TABLES))
        .sum("row_count")
    )
    write_log(lake.run_summary, summary.withColumnsRenamed(_SUMMARY_COLUMNS), run_id)
    return tables


def gold_build(
    spark: SparkSession, data: DataInput, lake: Lakehouse | None = None
) -> DataFrame:
    """Build the full gold layer under a new run id and return that run's summary row."""
    lake = lake or Lakehouse.scratch(spark)
    run_id = new_run_id()
    build_gold(open_layers(spark, data), lake, run_id)
    return read_run_entries(lake.run_summary, run_id).select(*_SUMMARY_COLUMNS.values())


def gold_production_daily(
    spark: SparkSession, data: DataInput, lake: Lakehouse | None = None
) -> DataFrame:
    """Write and return daily output and scrap totals by plant and product."""
    return _materialize_gold_table(spark, data, lake, PRODUCTION)


def gold_quality_daily(
    spark: SparkSession, data: DataInput, lake: Lakehouse | None = None
) -> DataFrame:
    """Write and return daily defect totals by plant, product and defect type."""
    return _materialize_gold_table(spark, data, lake, QUALITY)


def gold_inventory_snapshot(
    spark: SparkSession, data: DataInput, lake: Lakehouse | None = None
) -> DataFrame:
    """Write and return daily reported inventory by plant and product."""
    return _materialize_gold_table(spark, data, lake, STOCK)


def _materialize_gold_table(
    spark: SparkSession, data: DataInput, lake: Lakehouse | None, table_name: str
) -> DataFrame:
    table = (lake or Lakehouse.scratch(spark)).table(table_name, BY_DATE)
    return _write_gold_table(open_layers(spark, data), table)


def _write_gold_table(layers: Layers, table: Table) -> DataFrame:
    """Overwrite a gold table. The write already sorts by date; also sorting by product improves compression."""
    sorted_df = GOLD_TABLES[table.name](layers).sortWithinPartitions(
        "date", "product_id", "plant_id"
    )
    return table.overwrite(sorted_df, shuffle=False)
