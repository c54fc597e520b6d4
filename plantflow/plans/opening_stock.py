"""Open a new inventory period by carrying forward the latest reading per plant and product."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.entities import INVENTORY
from plantflow.layers import DataInput, Layers, open_layers
from plantflow.measures import PLANT_PRODUCT
from plantflow.operators.latest import latest_per_key
from plantflow.operators.ordering import number_rows
from plantflow.operators.validation import filter_clean_rows
from plantflow.storage.lakehouse import Lakehouse


def opening_readings(layers: Layers, last_id: int) -> DataFrame:
    """Return one opening reading per plant and product, with consecutive ids after `last_id`.

    All rows are timestamped at the midnight following the latest valid reading.
    """
    valid_df = filter_clean_rows(layers.raw(INVENTORY), INVENTORY.rules, layers.parent)
    dated_df = valid_df.select(
        *PLANT_PRODUCT, "last_updated", "quantity_on_hand"
    ).dropna(subset="last_updated")
    latest_df = number_rows(
        latest_per_key(dated_df, PLANT_PRODUCT, ["last_updated"]),
        PLANT_PRODUCT,
        "position",
    )
    opening_date = latest_df.agg(
        F.date_add(F.max("last_updated").cast("date"), 1)
    ).scalar()
    return latest_df.select(
        (F.col("position") + last_id).alias("inventory_id"),
        "product_id",
        "plant_id",
        "quantity_on_hand",
        opening_date.cast("timestamp_ntz").alias("last_updated"),
        F.localtimestamp().alias("recorded_at"),
    )


def inventory_append_snapshot(
    spark: SparkSession, data: DataInput, lake: Lakehouse | None = None
) -> DataFrame:
    """Append the opening readings to a stored copy of the inventory and return the new rows."""
    layers = open_layers(spark, data)
    table = (lake or Lakehouse.scratch(spark)).table("inventory_with_opening_stock")
    inventory_df = table.overwrite(
        layers.raw(INVENTORY).select(*INVENTORY.source_columns)
    )
    last_id = inventory_df.agg(F.max("inventory_id")).first()[0] or 0
    table.append(opening_readings(layers, last_id))
    return (
        table.read().filter(F.col("inventory_id") > last_id).select(*INVENTORY.columns)
    )
