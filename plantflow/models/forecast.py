"""Daily output forecast per plant, modelled as recent level times weekly seasonality."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantflow.analytics.production import daily_plant_output
from plantflow.functions.dates import explode_date_range
from plantflow.functions.ratios import safe_divide
from plantflow.layers import DataInput, open_layers
from plantflow.operators.series import fill_missing_days


def forecast_output(
    history: DataFrame,
    cutoff_date: Column,
    horizon_days: int,
    half_life_days: float = 21.0,
) -> DataFrame:
    """Return `forecast_qty` per plant for the `horizon_days` days after `cutoff_date`.

    `history` holds `output` per plant and `date`; missing days count as zero. A single plant has too
    few observations per weekday, so seasonality is pooled across all plants. A plant's level is the
    ratio of its output to the seasonal average, with weights that decay exponentially with age.
    """
    daily_series = fill_missing_days(
        history, ["plant_id"], "date", last=cutoff_date
    ).withColumn("weekday", F.dayofweek("date"))
    # One row per weekday, so it is safe to broadcast.
    seasonality = daily_series.groupBy("weekday").agg(
        F.avg("output").alias("usual_output")
    )
    weight = F.pow(0.5, F.datediff("last_day", "date") / half_life_days)
    levels = (
        daily_series.withColumn(
            "last_day", F.max("date").over(Window.partitionBy("plant_id"))
        )
        .join(F.broadcast(seasonality), "weekday")
        .groupBy("plant_id", "last_day")
        .agg(
            safe_divide(
                F.sum(weight * F.col("output")), F.sum(weight * F.col("usual_output"))
            ).alias("level")
        )
    )
    seasonal_output = F.coalesce(
        "usual_output", seasonality.agg(F.avg("usual_output")).scalar()
    )
    return (
        levels.withColumn(
            "date",
            explode_date_range(
                F.date_add("last_day", 1), F.date_add("last_day", horizon_days)
            ),
        )
        .withColumn("weekday", F.dayofweek("date"))
        .join(F.broadcast(seasonality), "weekday", "left")
        .select(
            "plant_id", "date", (F.col("level") * seasonal_output).alias("forecast_qty")
        )
    )


def production_outlook(
    spark: SparkSession, data: DataInput, horizon_days: int = 14
) -> DataFrame:
    """Forecast each plant's output for the `horizon_days` days after the latest run."""
    history = _load_output_history(spark, data)
    return forecast_output(history, history.agg(F.max("date")).scalar(), horizon_days)


def production_forecast(
    spark: SparkSession, data: DataInput, horizon_days: int = 14
) -> DataFrame:
    """Backtest the forecast by holding out the last `horizon_days` days and comparing it with actual output."""
    history = _load_output_history(spark, data)
    cutoff_date = history.agg(F.date_sub(F.max("date"), horizon_days)).scalar()
    return (
        forecast_output(
            history.filter(F.col("date") <= cutoff_date), cutoff_date, horizon_days
        )
        .join(history, ["plant_id", "date"], "left")
        .selectExpr(
            "plant_id", "date", "zeroifnull(output) AS actual_qty", "forecast_qty"
        )
    )


def _load_output_history(spark: SparkSession, data: DataInput) -> DataFrame:
    return daily_plant_output(open_layers(spark, data)).selectExpr(
        "plant_id", "date", "total_actual_qty AS output"
    )
