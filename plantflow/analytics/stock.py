"""Inventory time series reports for planners.

A product's *stock level* at a plant is the sum of one day's clean readings, carried forward until
the next day with a reading. There is at most one level per plant, product and day, so window
partitions by plant and product are bounded by the number of calendar days.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantflow.entities import WORK_ORDERS
from plantflow.layers import DataInput, open_layers
from plantflow.measures import PLANT_PRODUCT, stock_levels
from plantflow.operators.series import as_of_join, daily_balances
from plantflow.operators.sums import sum_by
from plantflow.storage.scratch import materialize


def inventory_availability(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return each product's latest stock level per plant and the share of its plants where it is in stock."""
    latest_df = (
        stock_levels(open_layers(spark, data))
        .groupBy(*PLANT_PRODUCT)
        .agg(
            F.max("date").alias("date"),
            F.max_by("qty_on_hand", "date").alias("qty_on_hand"),
        )
        .withColumn("in_stock", F.expr("qty_on_hand > 0"))
    )
    product_window = Window.partitionBy("product_id")
    return latest_df.select(
        "*",
        F.count("*").over(product_window).alias("plants_seen"),
        F.avg(F.col("in_stock").cast("int")).over(product_window).alias("availability"),
    )


def inventory_daily_balance(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return daily total stock per plant, with counts of tracked and out-of-stock products.

    Only the delta from each product's previous level is aggregated by plant, which avoids generating
    a row per product per calendar day.
    """
    levels_df = stock_levels(open_layers(spark, data))
    previous_qty = F.lag("qty_on_hand").over(
        Window.partitionBy(*PLANT_PRODUCT).orderBy("date")
    )
    deltas_df = levels_df.withColumn("previous", previous_qty).selectExpr(
        "plant_id",
        "date",
        "int(previous IS NULL) AS products_tracked",
        "int(qty_on_hand = 0) - int(previous <=> 0) AS products_out",
        "qty_on_hand - zeroifnull(previous) AS qty_on_hand",
    )
    daily_deltas_df = materialize(sum_by(deltas_df, ["plant_id", "date"]))
    return daily_balances(
        daily_deltas_df,
        ["plant_id"],
        "date",
        daily_deltas_df.agg(F.max("date")).scalar(),
    )


def stockout_spells(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return each continuous stockout period per plant and product, with its restock date."""
    levels_df = stock_levels(open_layers(spark, data))
    date_desc_window = Window.partitionBy(*PLANT_PRODUCT).orderBy(F.desc("date"))
    # Zero-stock rows with the same next restock date belong to one stockout period.
    next_restock_date = F.min(F.expr("if(qty_on_hand > 0, date, NULL)")).over(
        date_desc_window
    )
    return (
        levels_df.withColumn("restocked_date", next_restock_date)
        .filter("qty_on_hand = 0")
        .groupBy(*PLANT_PRODUCT, "restocked_date")
        .agg(F.min("date").alias("start_date"), F.count("*").alias("zero_levels"))
        .selectExpr(
            *PLANT_PRODUCT,
            "start_date",
            "zero_levels",
            "restocked_date",
            "datediff(restocked_date, start_date) AS days_out",
        )
    )


def stock_at_order_start(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return the stock level as of each clean order's planned start and whether it covers the planned quantity."""
    layers = open_layers(spark, data)
    orders_df = layers.silver(WORK_ORDERS).select(
        "work_order_id", *PLANT_PRODUCT, "planned_start_date", "planned_quantity"
    )
    levels_df = stock_levels(layers).withColumnRenamed("date", "stock_date")
    joined_df = as_of_join(
        orders_df, levels_df, PLANT_PRODUCT, "planned_start_date", "stock_date"
    )
    return joined_df.withColumn("covered", F.expr("qty_on_hand >= planned_quantity"))
