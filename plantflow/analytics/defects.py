"""Defect and inspection reports for quality engineers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantflow.entities import DEFECT_TYPES, INSPECTIONS, RUNS
from plantflow.functions.ratios import safe_divide
from plantflow.functions.text import normalize_label
from plantflow.layers import DataInput, Layers, open_layers
from plantflow.measures import (
    PLANT_PRODUCT,
    join_runs_to_orders,
    aggregate_by_order_attributes,
    defect_totals,
    defects_per_run,
    order_defects,
)
from plantflow.operators.frames import union_all
from plantflow.operators.ordering import running_totals
from plantflow.operators.sums import sum_by

DEFECT_KINDS = tuple(name.lower() for name in DEFECT_TYPES)


def sum_defects_per_kind(layers: Layers, group_col: str) -> DataFrame:
    """Sum defects by the work order column `group_col` and raw defect type.

    `defect_kind` is the trimmed, lowercased defect type. Labels are normalized after aggregation,
    when few rows remain, so two spellings of the same kind still produce two rows.
    """
    totals_df = defect_totals(layers, {"defect_type": "defect_type"}, [group_col])
    kind = F.coalesce(
        F.nullif(normalize_label("defect_type"), F.lit("")), F.lit("unknown")
    )
    return totals_df.select(group_col, kind.alias("defect_kind"), "total_defects")


def defects_by_kind(layers: Layers) -> DataFrame:
    """Pivot defect totals per `product_id` into one column per standard kind, plus `other_types`."""
    kind = F.col("defect_kind")
    conditions = {name: kind == name for name in DEFECT_KINDS} | {
        "other_types": ~kind.isin(*DEFECT_KINDS)
    }
    agg_exprs = [
        F.sum(F.when(cond, F.col("total_defects")).otherwise(0)).alias(name)
        for name, cond in conditions.items()
    ]
    return (
        sum_defects_per_kind(layers, "product_id").groupBy("product_id").agg(*agg_exprs)
    )


def defect_type_matrix(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return a crosstab of defects by product and normalized standard defect type."""
    return defects_by_kind(open_layers(spark, data))


def defect_rate_daily(spark: SparkSession, data: DataInput) -> DataFrame:
    """Compute the daily ratio of defects found to units produced, per plant and product.

    The rate is null on days with inspections but no runs.
    """
    layers = open_layers(spark, data)
    output_df = layers.screened(RUNS).selectExpr(
        "work_order_id",
        "run_date AS date",
        "actual_quantity AS total_actual_qty",
        "0 AS total_defects",
    )
    defects_df = order_defects(layers, {"date": "inspection_date"})
    totals_df = aggregate_by_order_attributes(
        layers, union_all([output_df, defects_df]), ["date"], PLANT_PRODUCT
    )
    return totals_df.withColumn(
        "defect_rate", safe_divide("total_defects", "total_actual_qty")
    )


def defect_pareto(
    spark: SparkSession, data: DataInput, vital_share: float = 0.8
) -> DataFrame:
    """Rank defect kinds per plant and flag as `vital` those needed to reach `vital_share` of its defects.

    The defect type is free text entered by inspectors, so it is not assumed to have low cardinality.
    """
    totals_df = sum_by(
        sum_defects_per_kind(open_layers(spark, data), "plant_id"),
        ["plant_id", "defect_kind"],
    )
    ranked_df = running_totals(
        totals_df.filter("total_defects > 0"),
        ["plant_id"],
        [F.desc("total_defects"), "defect_kind"],
        {"kinds": F.lit(1), "defects": F.col("total_defects")},
    )
    return ranked_df.select(
        "plant_id",
        "defect_kind",
        "total_defects",
        F.expr("int(kinds_so_far) AS defect_rank"),
        F.expr("defects_so_far / defects_in_all AS cumulative_share"),
        (
            F.expr("(defects_so_far - total_defects) / defects_in_all") < vital_share
        ).alias("vital"),
    )


def inspection_lead_times(spark: SparkSession, data: DataInput) -> DataFrame:
    """Compute each plant's distribution of days from run to first inspection, while faults go undetected.

    Lead time ends at the first inspection on or after the run date. `inspected_share` is the cumulative share
    of the plant's dated runs inspected within `lead_days`. Both are null unless `status` is 'inspected'.
    The other statuses are 'never_inspected', 'undated' (an inspection has a null date) and 'only_before_run'.
    """
    layers = open_layers(spark, data)
    run_starts_df = (
        join_runs_to_orders(layers, ["plant_id"])
        .dropna(subset=["plant_id", "run_date"])
        .groupBy("plant_id", "production_run_id")
        .agg(F.min("run_date").alias("started"))
    )
    # collect_set is bounded by the number of calendar days, even for a frequently inspected run.
    inspections_df = (
        layers.screened(INSPECTIONS)
        .groupBy("production_run_id")
        .agg(
            F.collect_set("inspection_date").alias("days"),
            F.bool_or(F.isnull("inspection_date")).alias("has_undated"),
        )
    )
    status_sql = """CASE WHEN lead_days IS NOT NULL THEN 'inspected' WHEN days IS NULL THEN 'never_inspected'
                     WHEN has_undated THEN 'undated' ELSE 'only_before_run' END"""
    plant_window = Window.partitionBy("plant_id")
    cumulative_share = F.sum("runs").over(
        plant_window.orderBy(F.asc_nulls_last("lead_days"))
    ) / F.sum("runs").over(plant_window)
    return (
        run_starts_df.join(inspections_df, "production_run_id", "left")
        .withColumn(
            "lead_days",
            F.expr("datediff(array_min(filter(days, day -> day >= started)), started)"),
        )
        .groupBy("plant_id", F.expr(status_sql).alias("status"), "lead_days")
        .agg(F.count("*").alias("runs"))
        .withColumn(
            "inspected_share", F.when(F.isnotnull("lead_days"), cumulative_share)
        )
    )


def inspection_coverage(spark: SparkSession, data: DataInput) -> DataFrame:
    """Compute the share of runs inspected and their pass rate, per plant and product."""
    layers = open_layers(spark, data)
    return (
        join_runs_to_orders(layers)
        .select(*PLANT_PRODUCT, "production_run_id")
        .distinct()
        .join(defects_per_run(layers), "production_run_id", "left")
        .groupBy(*PLANT_PRODUCT)
        .agg(
            F.count("*").alias("runs"),
            F.count("run_defects").alias("inspected_runs"),
            F.expr("count_if(run_defects = 0) AS defect_free_runs"),
        )
        .selectExpr(
            "*",
            "inspected_runs / runs AS coverage",
            "try_divide(defect_free_runs, inspected_runs) AS pass_rate",
        )
    )
