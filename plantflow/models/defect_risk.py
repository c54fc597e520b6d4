"""Defect risk scoring to prioritize production runs for inspection."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.entities import RUNS, WORK_ORDERS
from plantflow.layers import DataInput, Layers, open_layers
from plantflow.measures import defects_per_run
from plantflow.operators.joins import lookup_join
from plantflow.storage.scratch import materialize

# Scrap above output indicates an aborted run or a data entry error, so the scrap rate is unreliable.
_FEATURES = (
    "if(scrap < output, ln((scrap + 1) / (output + 50)), ln(0.02))",
    "double(scrap >= output)",
    "ln(output + 1)",
    "double(dayofweek(run_date) IN (1, 7))",
    "ln(planned)",
    "least(output / planned, 2)",
)
# Number of hash buckets for plant ids. With feature hashing, unseen plants need no special handling.
_PLANT_COLUMNS = 1024
_COLD_START_RISK = 0.5


def labelled_runs(layers: Layers) -> DataFrame:
    """Return `plant_id`, `measures` and the `has_defect` label (null if uninspected) per dated clean run id."""
    orders = (
        layers.silver(WORK_ORDERS)
        .groupBy("work_order_id")
        .agg(
            F.min("plant_id").alias("plant_id"),
            F.avg("planned_quantity").alias("planned"),
        )
    )
    runs = (
        lookup_join(layers.screened(RUNS), orders, ["work_order_id"])
        .groupBy("production_run_id")
        .agg(
            F.max("run_date").alias("run_date"),
            F.avg("actual_quantity").alias("output"),
            F.avg("scrap_quantity").alias("scrap"),
            F.avg("planned").alias("planned"),
            F.min("plant_id").alias("plant_id"),
        )
        .dropna(subset="run_date")
    )
    measures_expr = f"array({', '.join(_FEATURES)}) AS measures"
    labelled = runs.join(defects_per_run(layers), "production_run_id", "left")
    return labelled.selectExpr(
        "production_run_id",
        "run_date",
        "run_defects > 0 AS has_defect",
        "plant_id",
        measures_expr,
    )


def defect_risk_model(
    spark: SparkSession, data: DataInput, predict_from: date = date(2024, 3, 1)
) -> DataFrame:
    """Predict the probability that an inspection finds a defect for each run on or after `predict_from`.

    Trains a logistic regression on earlier inspected runs, using scrap rate, size, weekend, plant and planned
    quantity as features. `has_defect` is returned for evaluation only and does not affect the scores.
    """
    runs = materialize(labelled_runs(open_layers(spark, data))).withColumn(
        "measures", array_to_vector("measures")
    )
    hasher = FeatureHasher(
        numFeatures=_PLANT_COLUMNS, inputCols=["plant_id"], categoricalCols=["plant_id"]
    )
    assembler = VectorAssembler(
        inputCols=["measures", hasher.getOutputCol()], outputCol="features"
    )
    runs = PipelineModel(
        [VectorSizeHint(inputCol="measures", size=len(_FEATURES)), hasher, assembler]
    ).transform(runs)
    is_train = F.col("run_date") < predict_from
    train_df = runs.filter(is_train & F.isnotnull("has_defect")).selectExpr(
        "features", "double(has_defect) AS label"
    )
    scoring_df = runs.filter(~is_train)
    risk = F.lit(_COLD_START_RISK)
    if not train_df.isEmpty():
        scoring_df = (
            LogisticRegression(regParam=1e-3, tol=1e-4)
            .fit(train_df)
            .transform(scoring_df)
        )
        risk = vector_to_array("probability")[1]
    return scoring_df.select(
        "production_run_id", "run_date", "has_defect", risk.alias("risk")
    )
