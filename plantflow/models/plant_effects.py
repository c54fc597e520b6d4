"""Scrap comparison across plants, adjusted for product mix."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantflow.functions.ratios import safe_divide
from plantflow.layers import DataInput, open_layers
from plantflow.measures import output_totals, productive_runs
from plantflow.operators.frames import cached
from plantflow.operators.joins import broadcast_if_tiny
from plantflow.storage.scratch import materialize


def plant_scrap_effects(
    spark: SparkSession, data: DataInput, passes: int = 20
) -> DataFrame:
    """Return each plant's unadjusted scrap rate and `plant_factor`: actual over expected scrap for its product mix.

    Scrap is modelled as output x product rate x plant factor and fitted by iterative proportional
    fitting. The totals per plant and product are repartitioned by product once. Each pass then computes
    product rates within partitions and shuffles only one partial sum per plant and task.
    """
    layers = open_layers(spark, data)
    totals = output_totals(layers, {}, runs=productive_runs(layers)).dropna()
    product_window = Window.partitionBy("product_id")
    scrap = F.sum("total_scrap_qty")
    output = F.col("total_actual_qty")
    product_rate = safe_divide(
        scrap.over(product_window),
        F.sum(output * F.col("plant_factor")).over(product_window),
    )
    scrap_rate = safe_divide(scrap, F.sum(output)).alias("scrap_rate")
    plant_factor = safe_divide(scrap, F.sum(output * F.col("product_rate"))).alias(
        "plant_factor"
    )
    with cached(
        totals.repartition("product_id").sortWithinPartitions("product_id")
    ) as cached_totals:
        plant_effects = materialize(
            cached_totals.groupBy("plant_id").agg(
                scrap_rate, F.lit(1.0).alias("plant_factor")
            )
        )
        for _ in range(passes):
            totals_with_rates = cached_totals.join(
                broadcast_if_tiny(plant_effects), "plant_id"
            ).withColumn("product_rate", product_rate)
            plant_effects = materialize(
                totals_with_rates.groupBy("plant_id").agg(scrap_rate, plant_factor)
            )
    return plant_effects
