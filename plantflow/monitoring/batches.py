"""Data quality, volume and timeliness trends. A batch is the rows recorded in a table on one day.

All window functions here run over daily aggregates, so their partitions stay small.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantflow.entities import TRANSACTION_TABLES
from plantflow.layers import DataInput, Layers, open_layers
from plantflow.operators.frames import union_with_label
from plantflow.operators.series import fill_missing_days
from plantflow.operators.validation import count_violations

_MIN_BASELINE_SIZE = 2
# Round scores to this precision before comparing, so floating-point error cannot trigger an alert.
_ALARM_DECIMALS = 9


def _daily_violations(layers: Layers) -> DataFrame:
    counts = {
        entity.silver_table: count_violations(
            layers.flagged(entity).withColumn("batch_date", F.to_date("recorded_at")),
            entity.rules,
            ["batch_date"],
        )
        for entity in TRANSACTION_TABLES
    }
    return union_with_label(counts).selectExpr(
        "table_name",
        "rule_name",
        "batch_date",
        "rows_checked AS batch_rows",
        "issue_count",
        "issue_count / rows_checked AS issue_rate",
    )


def dq_trend(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return each rule's violation rate per daily batch, along with its rate in the previous batch."""
    rule_window = Window.partitionBy("table_name", "rule_name").orderBy("batch_date")
    rates = _daily_violations(open_layers(spark, data))
    return rates.withColumn("previous_rate", F.lag("issue_rate").over(rule_window))


def dq_drift(
    spark: SparkSession,
    data: DataInput,
    baseline_batches: int = 7,
    tolerance: float = 0.05,
) -> DataFrame:
    """Flag batches where a rule's violation rate exceeds its trailing mean by more than `tolerance`.

    A rule's first two batches have no baseline, so `drifted` is null.
    """
    baseline_window = (
        Window.partitionBy("table_name", "rule_name")
        .orderBy("batch_date")
        .rowsBetween(-baseline_batches, -1)
    )
    baseline_rate = F.when(
        F.count("*").over(baseline_window) >= _MIN_BASELINE_SIZE,
        F.avg("issue_rate").over(baseline_window),
    )
    return (
        _daily_violations(open_layers(spark, data))
        .select(
            "table_name",
            "rule_name",
            "batch_date",
            "issue_rate",
            baseline_rate.alias("baseline_rate"),
        )
        .withColumn(
            "drifted",
            F.round(F.expr("issue_rate - baseline_rate"), _ALARM_DECIMALS) > tolerance,
        )
    )


def volume_anomaly(
    spark: SparkSession, data: DataInput, baseline_days: int = 7, z_limit: float = 3.0
) -> DataFrame:
    """Score each table's daily row count against a trailing baseline, including days with no rows.

    If the baseline has zero variance, the z-score is null and any deviation from it is an anomaly.
    """
    layers = open_layers(spark, data)
    batch_dates = union_with_label(
        {
            entity.name: layers.raw(entity).selectExpr(
                "to_date(recorded_at) AS batch_date"
            )
            for entity in TRANSACTION_TABLES
        }
    )
    counts = batch_dates.groupBy("table_name", "batch_date").agg(
        F.count("*").alias("row_count")
    )

    baseline_window = (
        Window.partitionBy("table_name")
        .orderBy("batch_date")
        .rowsBetween(-baseline_days, -1)
    )
    baseline_mean = F.when(
        F.count("*").over(baseline_window) >= _MIN_BASELINE_SIZE,
        F.avg("row_count").over(baseline_window),
    )
    deviation = F.col("row_count") - F.col("baseline_mean")
    return (
        fill_missing_days(counts, ["table_name"], "batch_date")
        .withColumn("baseline_mean", baseline_mean)
        .withColumn(
            "z_score",
            F.try_divide(deviation, F.stddev_samp("row_count").over(baseline_window)),
        )
        .withColumn(
            "is_anomaly",
            F.coalesce(
                F.round(F.abs("z_score"), _ALARM_DECIMALS) > z_limit, deviation != 0
            ),
        )
    )


def late_arrival_report(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return each table's distribution of the delay in days from event date to `recorded_at`.

    `arrived_share` is the cumulative share of rows recorded within that delay, which indicates the
    lookback window a refresh needs.
    """
    layers = open_layers(spark, data)
    delays = union_with_label(
        {
            entity.name: layers.typed(entity).selectExpr(
                f"datediff(to_date(recorded_at), {entity.day}) AS delay_days"
            )
            for entity in TRANSACTION_TABLES
            if entity.day
        }
    )
    has_dates = F.isnotnull("delay_days")
    dated_row_count = F.sum(F.when(has_dates, F.col("row_count")))
    table_window = Window.partitionBy("table_name")
    cumulative_share = dated_row_count.over(
        table_window.orderBy("delay_days")
    ) / dated_row_count.over(table_window)
    return (
        delays.groupBy("table_name", "delay_days")
        .agg(F.count("*").alias("row_count"))
        .withColumn("arrived_share", F.when(has_dates, cumulative_share))
    )
