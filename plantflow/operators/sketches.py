"""Sketch-based aggregations whose memory use does not grow with the number of rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return every `value` that occurs in at least `min_share` of a column's non-null rows.

    The result includes the exact `value_rows` and the column's `total_rows`. A Misra-Gries pass yields
    at most 2 / `min_share` candidates, including all frequent values, and a second pass counts only
    those. Neither pass shuffles the long tail of rare values.
    """
    values = df.select(F.col(column).alias("value")).dropna()
    summary = values.stat.freqItems(["value"], min_share / 2)
    candidates = summary.select(F.explode(summary[0]).alias("candidate"))
    counts = (
        values.join(
            F.broadcast(candidates), F.col("value") == F.col("candidate"), "left"
        )
        .groupBy("candidate")
        .agg(F.count("*").alias("value_rows"))
    )
    return (
        counts.agg(
            F.collect_list(
                F.struct(F.col("candidate").alias("value"), "value_rows")
            ).alias("counted"),
            F.sum("value_rows").alias("total_rows"),
        )
        .select(F.inline("counted"), "total_rows")
        .filter(
            F.isnotnull("value")
            & (F.col("value_rows") / F.col("total_rows") >= min_share)
        )
    )


def weighted_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    quantiles: Mapping[str, float],
    resolution: int = 1000,
) -> DataFrame:
    """Estimate the named quantiles of `value_col` per key, weighted by `weight_col`, and add `total_weight`.

    Spark's quantile sketch does not support weights, so rows are sketched separately for each integer
    weight and reduced to `resolution` evenly ranked points, which are then merged exactly. The rank
    error stays below 2 / `resolution`.
    """
    ranks = (
        "array("
        + ", ".join(f"{step / resolution}D" for step in range(1, resolution + 1))
        + ")"
    )
    points = (
        df.groupBy(*keys, weight_col)
        .agg(
            F.percentile_approx(value_col, F.expr(ranks), 10 * resolution).alias(
                "points"
            ),
            F.sum(weight_col).alias("point_weight"),
        )
        .select(*keys, F.explode("points").alias("point"), "point_weight")
    )
    merged = points.groupBy(*keys).agg(
        F.expr(f"sum(point_weight) div {resolution} AS total_weight"),
        F.percentile("point", list(quantiles.values()), F.col("point_weight")).alias(
            "found"
        ),
    )
    return merged.select(
        *keys,
        "total_weight",
        *(F.col("found")[index].alias(name) for index, name in enumerate(quantiles)),
    )
