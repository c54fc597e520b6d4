"""Attribution of month-over-month changes in the overall scrap and defect rates.

Monthly output is segmented along several dimensions. `loss` is the scrap quantity or defect count,
and a rate is always loss divided by output.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantflow.entities import PLANTS, PRODUCTS
from plantflow.functions.dates import month_start
from plantflow.layers import DataInput, Layers, open_layers
from plantflow.measures import output_totals, product_categories, runs_with_defects
from plantflow.operators.frames import union_with_label, union_all
from plantflow.operators.sums import sum_by
from plantflow.storage.scratch import materialize

# Maps each dimension to the SQL expression for a run's segment. Every dimension covers all runs.
_SEGMENT_EXPRS = {
    "plant": "nvl(string(plant_id), '?')",
    "category": "nvl(category, '?')",
    "product": "nvl(string(product_id), '?')",
    "plant_category": "concat(nvl(string(plant_id), '?'), ' / ', nvl(category, '?'))",
    "week": "string(week)",
}
_LOSS_EXPRS = {"scrap_rate": "scrap_quantity", "defect_rate": "nvl(run_defects, 0)"}
# Terms summed over runs for each measure: the sufficient statistics for a rate and its variance.
_LOSS_SUMS = {
    "loss": "{}",
    "loss_squared": "pow({}, 2)",
    "loss_by_output": "double(actual_quantity) * {}",
}
_OUTPUT_SUMS = {
    "output": "actual_quantity",
    "output_squared": "pow(actual_quantity, 2)",
}

_MONTH_KEYS = ["measure", "month"]
_SEGMENT_MONTH_KEYS = [*_MONTH_KEYS, "dimension", "segment"]


def scrap_change_drivers(
    spark: SparkSession, data: DataInput, top: int = 5, min_z_score: float = 3.0
) -> DataFrame:
    """Return the plants, categories, products and weeks that increased each month's rates the most.

    `contribution` is a segment's part of the overall rate change; contributions within a dimension
    sum to the total change. It decomposes into `rate_effect`, from changes in the segment's own
    rate, and `mix_effect`, from output shifting between segments with different rates.
    `z_score` is the segment's rate change in standard errors. `is_driver` is true when the overall rate
    increased, the segment's contribution is positive, and its `z_score` exceeds `min_z_score`.
    `worst_week` is the week with the segment's largest excess loss relative to its previous rate.
    """
    layers = open_layers(spark, data)
    weekly_totals = materialize(_weekly_segment_totals(layers))
    rank_window = Window.partitionBy(*_MONTH_KEYS, "dimension").orderBy(
        F.round("contribution", 12).desc(), "segment"
    )
    is_driver = F.expr("overall_rate > previous_overall_rate AND contribution > 0") & (
        F.col("z_score") > min_z_score
    )
    top_segments = (
        _compute_contributions(weekly_totals)
        .withColumn("is_driver", F.coalesce(is_driver, F.lit(False)))
        .withColumn("segment_rank", F.row_number().over(rank_window))
        .filter(F.col("segment_rank") <= top)
    )
    excess_loss = F.expr("loss - nvl(previous_rate, previous_overall_rate) * output")
    return (
        top_segments.join(weekly_totals, _SEGMENT_MONTH_KEYS, "left")
        .groupBy(top_segments.columns)
        .agg(F.max_by("week", F.struct(excess_loss, "week")).alias("worst_week"))
        .join(_segment_names(layers), ["dimension", "segment"], "left")
        .select(*top_segments.columns, "worst_week", "segment_name")
        .orderBy(
            F.desc("is_driver"), F.desc("month"), "measure", F.desc("contribution")
        )
    )


def _weekly_segment_totals(layers: Layers) -> DataFrame:
    """Aggregate runs by measure, dimension, segment and `week`. Weeks are split at month boundaries."""
    week = F.greatest(month_start("run_date"), F.trunc("run_date", "week"))
    sum_exprs = _OUTPUT_SUMS | {
        f"{measure}_{name}": template.format(loss_expr)
        for measure, loss_expr in _LOSS_EXPRS.items()
        for name, template in _LOSS_SUMS.items()
    }
    runs = runs_with_defects(layers).filter("run_date IS NOT NULL")
    totals = output_totals(
        layers,
        {"week": week},
        runs=runs,
        totals={name: F.expr(sum_exprs[name]) for name in sum_exprs},
    )

    stack_args = ", ".join(
        f"'{dimension}', {segment_expr}"
        for dimension, segment_expr in _SEGMENT_EXPRS.items()
    )
    segments = totals.join(product_categories(layers), "product_id", "left").selectExpr(
        "week",
        f"stack({len(_SEGMENT_EXPRS)}, {stack_args}) AS (dimension, segment)",
        *sum_exprs,
    )
    measure_structs = [
        F.struct(
            F.lit(measure).alias("measure"),
            *(F.col(f"{measure}_{name}").alias(name) for name in _LOSS_SUMS),
        )
        for measure in _LOSS_EXPRS
    ]
    keys = ["week", "dimension", "segment"]
    return sum_by(segments, keys).select(
        month_start("week").alias("month"),
        *keys,
        *_OUTPUT_SUMS,
        F.inline(F.array(measure_structs)),
    )


def _compute_contributions(weekly_totals: DataFrame) -> DataFrame:
    """Compute each segment's contribution to the month-over-month rate change.

    Segments with no output in the previous month, including all weeks, use that month's overall rate as the baseline.
    """
    overall_totals = sum_by(
        weekly_totals.filter("dimension = 'week'").select(
            *_MONTH_KEYS, "output", "loss"
        ),
        _MONTH_KEYS,
    )
    overall_rates = (
        _with_previous_month(overall_totals, _MONTH_KEYS)
        .filter("output > 0 AND output_before > 0")
        .selectExpr(
            *_MONTH_KEYS,
            "output AS all_output",
            "output_before AS all_output_before",
            "loss_before / output_before AS previous_overall_rate",
            "loss / output AS overall_rate",
        )
    )

    # Residual sum of squares of the runs around their segment's rate, floored at the Poisson variance.
    rss = "greatest(loss_squared - 2 * rate * loss_by_output + rate * rate * output_squared, loss)"
    monthly_totals = (
        sum_by(weekly_totals.drop("week"), _SEGMENT_MONTH_KEYS)
        .withColumn("rate", F.try_divide("loss", "output"))
        .selectExpr(
            *_SEGMENT_MONTH_KEYS,
            "output",
            "loss",
            f"try_divide({rss}, pow(output, 2)) AS variance",
        )
    )

    # The segment's excess loss relative to the previous overall rate, per unit of overall output.
    excess = "(loss - previous_overall_rate * output) / all_output"
    previous_excess = (
        "(loss_before - previous_overall_rate * output_before) / all_output_before"
    )
    baseline_rate = "nvl(previous_rate, previous_overall_rate)"
    return (
        _with_previous_month(monthly_totals, _SEGMENT_MONTH_KEYS)
        .filter("dimension != 'week' OR output > 0 OR loss > 0")
        # One row per measure and month, so it is safe to broadcast.
        .join(F.broadcast(overall_rates), _MONTH_KEYS)
        .selectExpr(
            *_MONTH_KEYS,
            "previous_overall_rate",
            "overall_rate",
            "dimension",
            "segment",
            "output AS actual_qty",
            "try_divide(loss_before, output_before) AS previous_rate",
            "try_divide(loss, output) AS rate",
            f"{excess} - {previous_excess} AS contribution",
            f"(loss - {baseline_rate} * output) / all_output AS rate_effect",
            "contribution - rate_effect AS mix_effect",
            f"try_divide(rate - {baseline_rate}, sqrt(variance + variance_before)) AS z_score",
        )
    )


def _with_previous_month(monthly_totals: DataFrame, keys: list[str]) -> DataFrame:
    rename_map = {
        name: f"{name}_before" for name in monthly_totals.columns if name not in keys
    }
    previous_totals = monthly_totals.withColumn(
        "month", F.add_months("month", 1)
    ).withColumnsRenamed(rename_map)
    return sum_by(union_all([monthly_totals, previous_totals]), keys).fillna(0)


def _segment_names(layers: Layers) -> DataFrame:
    names = {
        "plant": layers.silver(PLANTS).selectExpr(
            "string(plant_id) AS segment", "plant_name AS name"
        ),
        "product": layers.silver(PRODUCTS).selectExpr(
            "string(product_id) AS segment", "product_name AS name"
        ),
    }
    return (
        union_with_label(names, "dimension")
        .groupBy("dimension", "segment")
        .agg(F.min("name").alias("segment_name"))
    )
