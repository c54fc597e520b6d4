"""Plan-versus-actual reports for work orders."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantflow.entities import RUNS, WORK_ORDERS
from plantflow.functions.dates import month_start
from plantflow.layers import DataInput, open_layers
from plantflow.measures import output_totals
from plantflow.operators.series import daily_balances
from plantflow.operators.sums import sum_by


def workorder_attainment(spark: SparkSession, data: DataInput) -> DataFrame:
    """Compute the attainment, completion date and on-time status of each clean work order.

    If an order has conflicting duplicates, the maximum planned quantity and end date are used. Undated
    runs count as output but cannot complete an order. Runs are pre-aggregated by day, so even a
    standing order contributes only one row per day to the running total.
    """
    layers = open_layers(spark, data)
    plan_cols = ("planned_quantity", "planned_end_date")
    orders_df = (
        layers.silver(WORK_ORDERS)
        .groupBy("work_order_id")
        .agg(*(F.max(name).alias(name) for name in plan_cols))
    )
    group_cols = ["work_order_id", "run_date"]
    order_window = Window.partitionBy("work_order_id").orderBy(
        F.asc_nulls_last("run_date")
    )
    progress_df = sum_by(
        layers.screened(RUNS).select(*group_cols, "actual_quantity"), group_cols
    ).withColumn("made_so_far", F.sum("actual_quantity").over(order_window))
    return (
        orders_df.join(progress_df, "work_order_id", "left")
        .groupBy("work_order_id", *plan_cols)
        .agg(
            F.sum("actual_quantity").alias("made"),
            F.expr(
                "min(run_date) FILTER (WHERE made_so_far >= planned_quantity) AS completed_date"
            ),
        )
        .selectExpr(
            "work_order_id",
            *plan_cols,
            "zeroifnull(made) AS total_actual_qty",
            "zeroifnull(made) / planned_quantity AS attainment",
            "completed_date",
            """CASE WHEN made IS NULL THEN 'not_started'
                    WHEN completed_date IS NULL THEN 'open'
                    WHEN completed_date <= planned_end_date THEN 'on_time'
                    ELSE 'late'
               END AS status""",
        )
    )


def schedule_adherence(spark: SparkSession, data: DataInput) -> DataFrame:
    """Split each plant's monthly output into quantities produced before, during and after the planned period."""
    order_cols = ["plant_id", "planned_start_date", "planned_end_date"]
    daily_df = output_totals(
        open_layers(spark, data), {"run_date": "run_date"}, order_cols
    )
    conditions = {
        "early_qty": "run_date < planned_start_date",
        "on_plan_qty": "run_date BETWEEN planned_start_date AND planned_end_date",
        "late_qty": "run_date > planned_end_date",
    }
    return (
        daily_df.dropna(subset=["plant_id", "run_date"])
        .groupBy("plant_id", month_start("run_date").alias("month"))
        .agg(
            *(
                F.expr(f"sum(if({cond}, total_actual_qty, 0)) AS {name}")
                for name, cond in conditions.items()
            )
        )
        .withColumn(
            "adherence",
            F.expr("try_divide(on_plan_qty, early_qty + on_plan_qty + late_qty)"),
        )
    )


def plant_open_orders_daily(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return the daily count and planned quantity of clean open orders per plant.

    The date range ends at the latest planned start, because open-ended orders extend decades ahead.
    Each order contributes one opening and one closing delta, regardless of its duration.
    """
    orders_df = open_layers(spark, data).silver(WORK_ORDERS)
    deltas_df = orders_df.selectExpr(
        "plant_id",
        """stack(2, planned_start_date, 1, planned_quantity,
                    date_add(planned_end_date, 1), -1, -planned_quantity)
           AS (date, open_orders, open_planned_qty)""",
    )
    max_start_date = orders_df.agg(F.max("planned_start_date")).scalar()
    return daily_balances(deltas_df, ["plant_id"], "date", max_start_date).filter(
        "open_orders > 0"
    )
