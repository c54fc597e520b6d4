"""Scrap rate control limits, estimated from history that includes out-of-control runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.layers import DataInput, open_layers
from plantflow.measures import scrap_rates
from plantflow.operators.joins import broadcast_if_tiny
from plantflow.operators.sums import sum_by
from plantflow.storage.scratch import materialize

# Prevents floating-point error from dropping a rate that lies exactly on a limit.
_TOLERANCE_FACTOR = 1 + 1e-12


def scrap_control_limits(
    spark: SparkSession, data: DataInput, deviations: float = 3.0, max_passes: int = 10
) -> DataFrame:
    """Estimate the center line and upper control limit of each plant's scrap rate.

    Outliers inflate the limits, so they are removed by iterative sigma clipping. Each pass drops
    runs more than `deviations` standard deviations from their plant's mean, until none are dropped
    or `max_passes` is reached. The remaining rates always form an interval, so only its bounds
    need to be carried between passes.
    """
    rates = materialize(
        sum_by(scrap_rates(open_layers(spark, data)).dropna(), ["plant_id", "rate"])
    )
    limits = materialize(
        _compute_plant_stats(
            rates.withColumns({"low": F.lit(0.0), "run_rows": F.lit(None)}), deviations
        )
    )
    for _ in range(max_passes):
        if limits.filter("has_outliers").isEmpty():
            break
        inliers = rates.join(broadcast_if_tiny(limits), "plant_id").filter(
            "rate BETWEEN low AND high"
        )
        limits = materialize(_compute_plant_stats(inliers, deviations))
    upper_limit = F.col("center") + deviations * F.col("deviation")
    return limits.select(
        "plant_id", "run_rows", "kept_rows", "center", upper_limit.alias("upper_limit")
    )


def _compute_plant_stats(rates: DataFrame, deviations: float) -> DataFrame:
    """Compute each plant's weighted mean, standard deviation and clipping bounds.

    Moments are computed around the previous lower bound for numerical stability.
    """
    moments = rates.groupBy("plant_id").agg(
        F.expr("coalesce(max(run_rows), sum(copies)) AS run_rows"),
        F.expr("sum(copies) AS kept_rows"),
        F.expr("min(rate) AS lowest"),
        F.expr("max(rate) AS highest"),
        F.expr("max(low) AS origin"),
        F.expr("sum(copies * (rate - low)) / sum(copies) AS shift"),
        F.expr("sum(copies * (rate - low) * (rate - low)) / sum(copies) AS square"),
    )
    half_width = deviations * _TOLERANCE_FACTOR * F.col("deviation")
    return (
        moments.withColumn(
            "center", F.expr("if(lowest = highest, lowest, origin + shift)")
        )
        .withColumn(
            "deviation",
            F.expr(
                "if(lowest = highest, 0, sqrt(greatest(square - shift * shift, 0)))"
            ),
        )
        .withColumn("low", F.greatest("lowest", F.col("center") - half_width))
        .withColumn("high", F.least("highest", F.col("center") + half_width))
        .withColumn("has_outliers", F.expr("lowest < low OR high < highest"))
        .drop("lowest", "highest", "origin", "shift", "square")
    )
