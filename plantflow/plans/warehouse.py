"""Warehouse layer: a star schema built from silver and gold, plus the reporting view for business users.

Fact tables are partitioned by `date`, so date filters on the view benefit from partition pruning.
Gold is already clustered by date, whether stored or derived, so facts are written without a shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.entities import PLANTS, PRODUCTS, Entity
from plantflow.functions.text import clip
from plantflow.layers import DataInput, Layers, StoredLayers, open_layers
from plantflow.measures import (
    DAILY_GRAIN,
    OUTPUT_MEASURES,
    PLANT_PRODUCT,
    SCRAP_RATE_SQL,
)
from plantflow.operators.frames import row_counts, run_in_parallel, union_all
from plantflow.plans.gold import (
    BY_DATE,
    GOLD_TABLES,
    PRODUCTION,
    QUALITY,
    STOCK,
    gold_days,
    read_gold,
    store_gold,
)
from plantflow.plans.silver import store_clean
from plantflow.storage.lakehouse import Lakehouse
from plantflow.storage.tables import Database, Table, in_partitions, overwrite_all

KPI_VIEW = "vw_production_kpi_daily"
TEXT_LENGTH = 100

# The date dimension has exactly one row per fact date, so year and month can be derived without joining it.
_KPI_QUERY = f"""
SELECT date, year(date) AS year, month(date) AS month,
       plant_id, plant_name, product_id, product_name, category,
       total_actual_qty, total_scrap_qty, {SCRAP_RATE_SQL} AS scrap_rate
FROM {{fact_production_daily}}
LEFT JOIN {{dim_plant}} USING (plant_id)
LEFT JOIN {{dim_product}} USING (product_id)
"""
_KPI_INPUTS = ("fact_production_daily", "dim_plant", "dim_product")


def _master_dimension(layers: Layers, entity: Entity) -> DataFrame:
    truncated_columns = [
        clip(name, TEXT_LENGTH) for name in entity.columns if name != entity.key
    ]
    return layers.silver(entity).select(entity.key, *truncated_columns).distinct()


def _date_dimension(layers: Layers) -> DataFrame:
    dates_df = union_all(gold_days(layers, name) for name in GOLD_TABLES).distinct()
    return dates_df.selectExpr(
        "date",
        "year(date) AS year",
        "month(date) AS month",
        "day(date) AS day",
        "dayofweek(date) AS weekday_num",
    )


def _quality_fact(layers: Layers) -> DataFrame:
    return read_gold(layers, QUALITY).select(
        *DAILY_GRAIN, clip("defect_type", TEXT_LENGTH), "total_defects"
    )


# Facts drop gold's name columns without re-aggregating, so an ID with two names yields duplicate fact rows.
STAR_TABLES = {
    "dim_plant": lambda layers: _master_dimension(layers, PLANTS),
    "dim_product": lambda layers: _master_dimension(layers, PRODUCTS),
    "dim_date": _date_dimension,
    "fact_production_daily": lambda layers: read_gold(layers, PRODUCTION).select(
        *DAILY_GRAIN, *OUTPUT_MEASURES
    ),
    "fact_quality_daily": _quality_fact,
    "fact_inventory_snapshot": lambda layers: read_gold(layers, STOCK).select(
        *DAILY_GRAIN, "qty_on_hand"
    ),
}


def load_warehouse(layers: Layers, warehouse: Database) -> list[Table]:
    """Overwrite the dimension and fact tables and replace the reporting view."""
    dfs_by_table = {
        _get_warehouse_table(warehouse, name): build(layers)
        for name, build in STAR_TABLES.items()
    }
    tables = overwrite_all(dfs_by_table, shuffle=False)
    _publish_kpi_view(warehouse)
    return tables


def stored_star_inputs(spark: SparkSession, data: DataInput) -> StoredLayers:
    """Return stored layers for the star schema's inputs, materializing them in scratch space if needed.

    Each gold table feeds both a fact and the date dimension and should be computed only once.
    """
    layers = open_layers(spark, data)
    if isinstance(layers, StoredLayers):
        return layers
    lake = Lakehouse.scratch(spark)
    # These tables are always scanned in full, so they are left unpartitioned.
    run_in_parallel(
        spark,
        lambda: store_gold(layers, lake, ()),
        lambda: store_clean(layers, lake, PLANTS, PRODUCTS),
    )
    return StoredLayers(lake)


def warehouse_load(
    spark: SparkSession, data: DataInput, warehouse: Database | None = None
) -> DataFrame:
    """Load the full warehouse and return row counts for each table and the reporting view."""
    warehouse = warehouse or Database.scratch(spark)
    dfs_by_name = {
        table.name: table.read()
        for table in load_warehouse(stored_star_inputs(spark, data), warehouse)
    }
    dfs_by_name[KPI_VIEW] = warehouse.table(KPI_VIEW).read()
    return row_counts(dfs_by_name).selectExpr(
        "table_name AS object_name",
        f"if(table_name = '{KPI_VIEW}', 'view', 'table') AS object_type",
        "row_count",
    )


def dim_plant(
    spark: SparkSession, data: DataInput, warehouse: Database | None = None
) -> DataFrame:
    """Write and return the distinct plant rows, with text truncated to `TEXT_LENGTH`."""
    return _materialize_star_table(spark, data, warehouse, "dim_plant")


def dim_product(
    spark: SparkSession, data: DataInput, warehouse: Database | None = None
) -> DataFrame:
    """Write and return the distinct product rows, with text truncated to `TEXT_LENGTH`."""
    return _materialize_star_table(spark, data, warehouse, "dim_product")


def dim_date(
    spark: SparkSession, data: DataInput, warehouse: Database | None = None
) -> DataFrame:
    """Write and return the distinct dates in gold with their calendar attributes; Sunday is weekday 1."""
    return _materialize_star_table(spark, data, warehouse, "dim_date")


def fact_production_daily(
    spark: SparkSession, data: DataInput, warehouse: Database | None = None
) -> DataFrame:
    """Write and return daily output and scrap from gold, keeping only dimension keys and measures."""
    return _materialize_star_table(spark, data, warehouse, "fact_production_daily")


def fact_quality_daily(
    spark: SparkSession, data: DataInput, warehouse: Database | None = None
) -> DataFrame:
    """Write and return daily defect totals from gold, with dimension keys and a truncated defect type."""
    return _materialize_star_table(spark, data, warehouse, "fact_quality_daily")


def fact_inventory_snapshot(
    spark: SparkSession, data: DataInput, warehouse: Database | None = None
) -> DataFrame:
    """Write and return daily inventory from gold, keeping only dimension keys and quantity on hand."""
    return _materialize_star_table(spark, data, warehouse, "fact_inventory_snapshot")


def production_kpi_daily(
    spark: SparkSession, data: DataInput, warehouse: Database | None = None
) -> DataFrame:
    """Publish and return the view of daily output, scrap and scrap rate, writing its base tables first."""
    layers, warehouse = open_layers(spark, data), warehouse or Database.scratch(spark)
    overwrite_all(
        {
            _get_warehouse_table(warehouse, name): STAR_TABLES[name](layers)
            for name in _KPI_INPUTS
        },
        shuffle=False,
    )
    return _publish_kpi_view(warehouse)


def production_kpi_latest(
    spark: SparkSession, data: DataInput, rows: int = 10
) -> DataFrame:
    """Return the latest rows of the reporting view in deterministic order, as a post-load spot check."""
    layers = open_layers(spark, data)
    # Every date in gold has at least one row in the view, so the latest `rows` dates are sufficient.
    latest_dates = (
        gold_days(layers, PRODUCTION)
        .distinct()
        .orderBy(F.desc_nulls_last("date"))
        .take(rows)
    )
    kpi_df = spark.sql(
        _KPI_QUERY, **{name: STAR_TABLES[name](layers) for name in _KPI_INPUTS}
    )
    kpi_df = kpi_df.filter(in_partitions("date", [day for (day,) in latest_dates]))
    tiebreakers = (
        *PLANT_PRODUCT,
        "plant_name",
        "product_name",
        "category",
        *OUTPUT_MEASURES,
    )
    return kpi_df.orderBy(
        F.desc_nulls_last("date"), *map(F.asc_nulls_last, tiebreakers)
    ).limit(rows)


def _get_warehouse_table(warehouse: Database, name: str) -> Table:
    return warehouse.table(name, BY_DATE if name.startswith("fact_") else ())


def _publish_kpi_view(warehouse: Database) -> DataFrame:
    qualified_names = {
        name: warehouse.table(name).qualified_name for name in _KPI_INPUTS
    }
    return warehouse.replace_view(KPI_VIEW, _KPI_QUERY.format(**qualified_names))


def _materialize_star_table(
    spark: SparkSession, data: DataInput, warehouse: Database | None, name: str
) -> DataFrame:
    table = _get_warehouse_table(warehouse or Database.scratch(spark), name)
    return table.overwrite(STAR_TABLES[name](open_layers(spark, data)), shuffle=False)
