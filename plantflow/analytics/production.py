"""Output and scrap reports for managers. Every rate is a ratio of sums, never a mean of ratios."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantflow.functions.dates import month_start
from plantflow.functions.ratios import safe_divide
from plantflow.layers import DataInput, Layers, open_layers
from plantflow.measures import (
    OUTPUT_MEASURES,
    OUTPUT_TOTALS,
    PLANT_PRODUCT,
    output_totals,
    runs_with_defects,
)
from plantflow.operators.ordering import running_totals
from plantflow.operators.series import fill_missing_days
from plantflow.plans.gold import with_dimension_names
from plantflow.storage.scratch import materialize


def daily_plant_output(layers: Layers) -> DataFrame:
    """Return output totals per non-null plant and `date`, materialized for cheap min/max date lookups."""
    return materialize(
        output_totals(layers, {"date": "run_date"}, ["plant_id"]).dropna()
    )


def production_rollup(spark: SparkSession, data: DataInput) -> DataFrame:
    """Roll up output and scrap by plant name, category and month, with subtotals at every level.

    `rollup_level` is the number of rolled-up columns, which distinguishes subtotals from nulls in the data.
    """
    layers = open_layers(spark, data)
    monthly_df = output_totals(layers, {"month": month_start("run_date")})
    hierarchy = ("plant_name", "category", "month")
    return (
        with_dimension_names(layers, monthly_df, OUTPUT_MEASURES, "category")
        .rollup(*hierarchy)
        .agg(
            F.bit_count(F.grouping_id()).alias("rollup_level"),
            *(F.sum(name).alias(name) for name in OUTPUT_MEASURES),
        )
        .select("rollup_level", *hierarchy, *OUTPUT_MEASURES)
        .withColumn("scrap_rate", safe_divide("total_scrap_qty", "total_actual_qty"))
    )


def plant_scorecard(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return monthly output, scrap rate, defect rate, scrap rank and prior-month output per plant.

    Defects are attributed to the month of their production run.
    """
    layers = open_layers(spark, data)
    measures = {**OUTPUT_TOTALS, "total_defects": F.zeroifnull("run_defects")}
    monthly_df = output_totals(
        layers,
        {"month": month_start("run_date")},
        ["plant_id"],
        runs_with_defects(layers),
        measures,
    )
    rank_window = Window.partitionBy("month").orderBy("scrap_rate")
    plant_window = Window.partitionBy("plant_id").orderBy("month")
    is_consecutive = F.lag("month").over(plant_window) == F.add_months("month", -1)
    return (
        monthly_df.dropna()
        .select(
            "plant_id",
            "month",
            "total_actual_qty",
            safe_divide("total_scrap_qty", "total_actual_qty").alias("scrap_rate"),
            safe_divide("total_defects", "total_actual_qty").alias("defect_rate"),
        )
        .withColumn("scrap_rank", F.rank().over(rank_window))
        .withColumn(
            "previous_actual_qty",
            F.when(is_consecutive, F.lag("total_actual_qty").over(plant_window)),
        )
    )


def production_to_date(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return daily, MTD and YTD output and the rolling 7-day scrap rate per plant, on a shared date spine."""
    daily_df = daily_plant_output(open_layers(spark, data))
    min_date = daily_df.agg(F.min("date")).scalar()
    max_date = daily_df.agg(F.max("date")).scalar()
    mtd_window = Window.partitionBy("plant_id", month_start("date")).orderBy("date")
    ytd_window = Window.partitionBy("plant_id", F.year("date")).orderBy("date")
    rolling_window = (
        Window.partitionBy("plant_id")
        .orderBy("date")
        .rowsBetween(-6, Window.currentRow)
    )
    output_sum = F.sum("total_actual_qty")
    scrap_sum = F.sum("total_scrap_qty")
    return fill_missing_days(daily_df, ["plant_id"], "date", min_date, max_date).select(
        "plant_id",
        "date",
        F.col("total_actual_qty").alias("actual_qty"),
        output_sum.over(mtd_window).alias("month_to_date_qty"),
        output_sum.over(ytd_window).alias("year_to_date_qty"),
        safe_divide(
            scrap_sum.over(rolling_window), output_sum.over(rolling_window)
        ).alias("scrap_rate_7d"),
    )


def top_scrap_products(
    spark: SparkSession, data: DataInput, products: int = 5
) -> DataFrame:
    """Return each plant's top products by scrap quantity, with their share of the plant's total scrap."""
    scrap_df = output_totals(open_layers(spark, data), {}).dropna(subset=PLANT_PRODUCT)
    plant_scrap_df = scrap_df.groupBy("plant_id").agg(
        F.sum("total_scrap_qty").alias("plant_scrap")
    )
    # Spark also applies the row_number limit before the shuffle, so no task sorts all of a plant's rows.
    rank_window = Window.partitionBy("plant_id").orderBy(
        F.desc("total_scrap_qty"), "product_id"
    )
    top_df = scrap_df.withColumn("scrap_rank", F.row_number().over(rank_window)).filter(
        F.col("scrap_rank") <= products
    )
    return top_df.join(plant_scrap_df, "plant_id").select(
        "plant_id",
        "scrap_rank",
        "product_id",
        "total_scrap_qty",
        safe_divide("total_scrap_qty", "plant_scrap").alias("plant_share"),
    )


def product_abc_classes(
    spark: SparkSession, data: DataInput, a_share: float = 0.8, b_share: float = 0.95
) -> DataFrame:
    """Assign ABC classes to each plant's products by output, so planners can focus on the top contributors.

    Class A contains the highest-volume products that together reach `a_share` of output, class B those
    that bring the cumulative share to `b_share`, and class C the rest.
    """
    output_df = (
        output_totals(open_layers(spark, data), {})
        .drop("total_scrap_qty")
        .dropna()
        .filter("total_actual_qty > 0")
    )
    ranked_df = running_totals(
        output_df,
        ["plant_id"],
        [F.desc("total_actual_qty"), "product_id"],
        {"output": F.col("total_actual_qty")},
    )
    preceding_share = F.expr("(output_so_far - total_actual_qty) / output_in_all")
    return ranked_df.select(
        *output_df.columns,
        F.expr("output_so_far / output_in_all AS cumulative_share"),
        F.when(preceding_share < a_share, "A")
        .when(preceding_share < b_share, "B")
        .otherwise("C")
        .alias("abc_class"),
    )
