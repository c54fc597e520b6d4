"""Run-level reports that use sketches or random sampling to avoid an expensive sort."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.functions.dates import month_start
from plantflow.layers import DataInput, open_layers
from plantflow.measures import join_runs_to_orders, scrap_rates
from plantflow.operators.sketches import weighted_quantiles

_DISTINCT_COUNT_KEYS = {
    "runs": "production_run_id",
    "orders": "work_order_id",
    "products": "product_id",
}
# 2^14 registers give a standard error of about 0.8%.
_SKETCH_BITS = 14


def approx_key_counts(spark: SparkSession, data: DataInput) -> DataFrame:
    """Estimate distinct runs, orders and products per plant and month, with plant and grand totals.

    HyperLogLog sketches are built once from the rows, then merged to compute the subtotals.
    """
    runs_df = join_runs_to_orders(open_layers(spark, data)).dropna(
        subset=["plant_id", "run_date"]
    )
    sketches_df = runs_df.groupBy(
        "plant_id", month_start("run_date").alias("month")
    ).agg(
        F.sum("copies").alias("row_count"),
        *(
            F.hll_sketch_agg(key, _SKETCH_BITS).alias(name)
            for name, key in _DISTINCT_COUNT_KEYS.items()
        ),
    )
    return sketches_df.rollup("plant_id", "month").agg(
        F.sum("row_count").alias("row_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in _DISTINCT_COUNT_KEYS
        ),
    )


def approx_scrap_quantiles(spark: SparkSession, data: DataInput) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of run scrap rates per plant."""
    rates_df = scrap_rates(open_layers(spark, data))
    quantiles_df = weighted_quantiles(
        rates_df, ["plant_id"], "rate", "copies", {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )
    return quantiles_df.withColumnRenamed("total_weight", "run_rows")


def audit_run_pick(spark: SparkSession, data: DataInput, seed: int = 0) -> DataFrame:
    """Sample one run per plant and day for auditing, uniformly over distinct run IDs.

    The run with the lowest seeded hash is selected, so the sample is independent of row order and retries.
    """
    group_cols = ("plant_id", "run_date")
    runs_df = join_runs_to_orders(open_layers(spark, data), ["plant_id"]).select(
        *group_cols, "production_run_id"
    )
    sample_hash = F.xxhash64(F.lit(seed), *group_cols, "production_run_id")
    return (
        runs_df.dropna()
        .distinct()
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("candidates"),
            F.min_by("production_run_id", sample_hash).alias("production_run_id"),
        )
    )
