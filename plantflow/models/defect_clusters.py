"""K-means clustering of products by defect profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.analytics.defects import DEFECT_KINDS, defects_by_kind
from plantflow.layers import DataInput, open_layers
from plantflow.operators.frames import map_in_parallel
from plantflow.storage.scratch import materialize


def product_defect_clusters(
    spark: SparkSession,
    data: DataInput,
    clusters: int = 4,
    min_defects: int = 20,
    restarts: int = 3,
) -> DataFrame:
    """Cluster products by each standard defect type's share of their defects.

    Products with fewer than `min_defects` defects have no reliable profile and get a null cluster. K-means
    can converge to a poor local optimum, so it is fitted with several seeds and the lowest-cost model is used.
    """
    shares = F.expr(
        f"array({', '.join(f'{kind} / total_defects' for kind in DEFECT_KINDS)})"
    )
    products = materialize(
        defects_by_kind(open_layers(spark, data))
        .withColumn("total_defects", F.expr(" + ".join(DEFECT_KINDS)))
        .filter("product_id IS NOT NULL AND total_defects > 0")
        .select("product_id", "total_defects", shares.alias("shares"))
    ).withColumn("features", array_to_vector("shares"))

    has_min_defects = F.col("total_defects") >= min_defects
    train_df = products.filter(has_min_defects)
    if train_df.isEmpty():
        return products.selectExpr(
            "product_id", "total_defects", "int(NULL) AS cluster"
        )

    # The default solver fails when there are fewer distinct profiles than clusters.
    estimators = [
        KMeans(k=clusters, seed=seed, solver="row") for seed in range(restarts)
    ]
    models = map_in_parallel(
        spark, lambda estimator: estimator.fit(train_df), estimators
    )
    predictions = min(models, key=lambda model: model.summary.trainingCost).transform(
        products
    )
    return predictions.select(
        "product_id",
        "total_defects",
        F.when(has_min_defects, F.col("prediction")).alias("cluster"),
    )
