"""Expected scrap per production run, used as a baseline for actual scrap."""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.layers import DataInput, open_layers
from plantflow.measures import (
    PLANT_PRODUCT,
    join_runs_to_orders,
    output_totals,
    product_categories,
    productive_runs,
)
from plantflow.operators.joins import lookup_join
from plantflow.operators.sums import expand_copies
from plantflow.storage.scratch import materialize

_QUANTITIES = ("actual_quantity", "scrap_quantity")


@dataclass(frozen=True)
class ScrapModel:
    """Multiplicative model: expected scrap = output x `base_rate` x one factor per feature.

    Factors are stored as DataFrames because there is one per product. Unseen values get a factor of 1.
    """

    base_rate: float
    factors: dict[str, DataFrame]

    @classmethod
    def fit(
        cls, train_df: DataFrame, categories: DataFrame, prior_scrap: float = 50.0
    ) -> Self:
        """Fit category, plant, weekday and product factors in sequence, each on the remaining residuals.

        `train_df` holds actual and scrap quantities per plant, product and `weekday`. Each factor is the
        Poisson-gamma estimate: observed over expected scrap, with `prior_scrap` units added to both. This
        shrinks factors with little data towards 1, and therefore new products towards their category.
        """
        totals = materialize(train_df.join(categories, "product_id", "left"))
        (base_rate,) = totals.selectExpr(
            "nvl(try_divide(sum(scrap_quantity), sum(actual_quantity)), 0)"
        ).first()
        smoothed_factor = (F.sum("scrap_quantity") + prior_scrap) / (
            F.sum("expected_scrap") + prior_scrap
        )
        factors = {}

        def estimate_factors(feature: str) -> DataFrame:
            return (
                cls(base_rate, factors)
                .predict(totals)
                .groupBy(feature)
                .agg(smoothed_factor.alias("factor"))
            )

        for feature in ("category", "plant_id", "weekday"):
            factors[feature] = materialize(estimate_factors(feature))
        product_factors = estimate_factors("product_id")

        # Merge category factors into product factors so that prediction needs only one large join.
        category_factors = categories.join(factors.pop("category"), "category").select(
            product_factors.columns
        )
        combined_factors = (
            product_factors.union(category_factors)
            .groupBy("product_id")
            .agg(F.product("factor").alias("factor"))
        )
        return cls(base_rate, {**factors, "product_id": materialize(combined_factors)})

    def predict(self, runs: DataFrame) -> DataFrame:
        """Add `expected_scrap` to `runs`, which must contain `actual_quantity` and the feature columns."""
        predictions = runs.withColumn(
            "expected_scrap", F.col("actual_quantity") * self.base_rate
        )
        for feature, factors in self.factors.items():
            joined = lookup_join(
                predictions, factors, [feature], "left", sample_from=runs
            )
            predictions = joined.withColumn(
                "expected_scrap", F.expr("expected_scrap * nvl(factor, 1)")
            ).drop("factor")
        return predictions


def scrap_quantity_model(
    spark: SparkSession, data: DataInput, predict_from: date = date(2024, 3, 1)
) -> DataFrame:
    """Train on runs before `predict_from` and predict expected scrap for runs on or after it."""
    layers = open_layers(spark, data)
    runs = productive_runs(layers).withColumn("weekday", F.dayofweek("run_date"))
    is_train = F.col("run_date") < predict_from
    train_df = output_totals(
        layers,
        {"weekday": "weekday"},
        runs=runs.filter(is_train),
        totals={name: name for name in _QUANTITIES},
    )
    model = ScrapModel.fit(train_df, product_categories(layers))
    scoring_df = materialize(
        join_runs_to_orders(layers, runs=runs.filter(~is_train)).drop(
            "recorded_at", "ingestion_ts"
        )
    )
    predictions = model.predict(expand_copies(scoring_df))
    return predictions.select(
        "production_run_id", *PLANT_PRODUCT, "run_date", *_QUANTITIES, "expected_scrap"
    )
