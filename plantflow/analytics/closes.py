"""Point-in-time production figures as of each month-end close, for auditors."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantflow.entities import ORDER_CHANGES, RUNS, WORK_ORDERS
from plantflow.layers import DataInput, Layers, open_layers
from plantflow.measures import OUTPUT_MEASURES, OUTPUT_TOTALS
from plantflow.operators.frames import union_all
from plantflow.operators.joins import lookup_join
from plantflow.operators.sums import roll_up_to_parent, sum_by
from plantflow.operators.validation import passes_row_rules
from plantflow.storage.scratch import materialize
from plantflow.storage.tables import partition_values

# The earliest close date at which a row is visible.
_KNOWN_FROM_SQL = "add_months(trunc(to_date(recorded_at), 'month'), 1)"
_GRAIN = ["close_date", "plant_id", "month"]


def production_as_reported(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return monthly output per plant as of each month-end close, with the previous close's value.

    Each close includes the runs, orders and order changes recorded before it, so late-arriving rows and
    corrections appear as differences between closes. Runs are joined to orders once, tracking the period in
    which both were visible; only the plant-month aggregates are then exploded across close dates.
    """
    layers = open_layers(spark, data)
    runs_df = layers.typed(RUNS).withColumn("run_known_from", F.expr(_KNOWN_FROM_SQL))
    close_dates = sorted(
        partition_values(runs_df.dropna(subset="run_known_from"), "run_known_from")
    )
    quantities_df = runs_df.filter(passes_row_rules(RUNS.rules)).selectExpr(
        "work_order_id",
        "run_known_from",
        "trunc(run_date, 'month') AS month",
        *(f"{quantity} AS {measure}" for measure, quantity in OUTPUT_TOTALS.items()),
    )
    run_cols = ["run_known_from", "month"]
    order_cols = ["plant_id", "known_from", "known_until"]
    joined_df = roll_up_to_parent(
        quantities_df,
        _clean_order_validity_periods(layers),
        "work_order_id",
        run_cols,
        order_cols,
    )
    as_of_df = (
        sum_by(joined_df, [*run_cols, *order_cols])
        .withColumn("close_date", F.explode(_date_array_literal(close_dates)))
        .filter(
            "close_date >= greatest(run_known_from, known_from) AND (close_date < known_until) IS NOT FALSE"
        )
    )
    reported_df = materialize(
        sum_by(as_of_df.select(*_GRAIN, *OUTPUT_MEASURES), _GRAIN)
    )

    next_close = F.get(
        _date_array_literal(close_dates),
        F.array_position(_date_array_literal(close_dates), F.col("close_date")).cast(
            "int"
        ),
    )
    previous_df = reported_df.select(
        next_close, "plant_id", "month", "total_actual_qty"
    ).toDF(*_GRAIN, "previous_actual_qty")
    return sum_by(
        union_all([reported_df, previous_df.dropna(subset="close_date")]), _GRAIN
    ).fillna(0, list(OUTPUT_MEASURES))


def _clean_order_validity_periods(layers: Layers) -> DataFrame:
    """Return each clean order version with its validity period in close dates; `known_until` is exclusive."""
    is_clean = passes_row_rules(WORK_ORDERS.rules)
    known_from = F.expr(_KNOWN_FROM_SQL).alias("known_from")
    change = F.struct(
        "changed_at",
        "change_id",
        "plant_id",
        (is_clean & ~F.col("is_deleted")).alias("is_clean"),
    )
    # Each window partition has at most one row per month, however often the order changes.
    order_window = Window.partitionBy("work_order_id").orderBy("known_from")
    versions_df = materialize(
        layers.raw(ORDER_CHANGES)
        .groupBy("work_order_id", known_from)
        .agg(F.max(change).alias("change"))
        .withColumns(
            {
                "change": F.max("change").over(order_window),
                "known_until": F.lead("known_from").over(order_window),
            }
        )
    )
    first_changes_df = versions_df.groupBy("work_order_id").agg(
        F.min("known_from").alias("known_until")
    )
    original_df = (
        layers.typed(WORK_ORDERS)
        .filter(is_clean)
        .select("work_order_id", "plant_id", known_from)
    )
    updated_df = versions_df.filter("change.is_clean").select(
        "work_order_id", "change.plant_id", "known_from", "known_until"
    )
    return lookup_join(
        original_df, first_changes_df, ["work_order_id"], "left"
    ).unionByName(updated_df)


def _date_array_literal(dates: list[date]) -> Column:
    return F.lit(dates).cast("array<date>")
