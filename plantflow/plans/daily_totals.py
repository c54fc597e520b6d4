"""Incrementally maintained daily production totals, partitioned by date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.entities import RUNS
from plantflow.layers import BatchLayers, DataInput, Layers, open_layers
from plantflow.measures import DAILY_GRAIN, OUTPUT_MEASURES, daily_output
from plantflow.operators.frames import union_all
from plantflow.operators.latest import latest_per_key
from plantflow.operators.sums import sum_by
from plantflow.plans.order_changes import with_changes_applied
from plantflow.storage.lakehouse import Lakehouse, new_run_id
from plantflow.storage.scratch import materialize, unique_name
from plantflow.storage.tables import TOMBSTONE, in_partitions, partition_values


class DailyTotals:
    """Output and scrap totals per day, plant and product, partitioned by date.

    `written_by` holds the id of the pipeline run that last computed the row.
    """

    def __init__(self, lake: Lakehouse):
        self.table = lake.table(
            "gold_production_totals",
            partition_by=["date"],
            schema="date date, plant_id bigint, product_id bigint, total_actual_qty bigint, "
            "total_scrap_qty bigint, written_by string",
        )

    def build(self, layers: Layers, run_id: str) -> None:
        """Compute and write the totals for every date with production."""
        self._replace_days(daily_output(layers), run_id)

    def refresh(self, layers: Layers, new_runs: DataFrame, run_id: str) -> None:
        """Recompute the date partitions affected by `new_runs`, which must already be in `layers`.

        Each partition is recomputed in full rather than incremented, so the refresh is idempotent.
        """
        valid_runs = BatchLayers(layers, RUNS, new_runs).silver(RUNS)
        date_filter = in_partitions(
            "run_date", partition_values(valid_runs, "run_date")
        )
        self._replace_days(
            daily_output(layers, layers.screened(RUNS).filter(date_filter)), run_id
        )

    def differences(self, layers: Layers) -> DataFrame:
        """Return the inserts, updates and deletes (`action`) needed to match a full rebuild from `layers`."""
        self.table.finish_rewrite()
        stored_df = self.table.read().selectExpr(
            *DAILY_GRAIN,
            "total_actual_qty AS stored_actual",
            "total_scrap_qty AS stored_scrap"
        )
        action = F.expr("""CASE WHEN stored_actual IS NULL THEN 'insert'
                    WHEN total_actual_qty IS NULL THEN 'delete'
                    WHEN stored_actual != total_actual_qty OR stored_scrap != total_scrap_qty THEN 'update'
               END""")
        comparison_df = sum_by(
            union_all([stored_df, daily_output(layers)]), DAILY_GRAIN
        )
        return comparison_df.select(
            *DAILY_GRAIN, action.alias("action"), *OUTPUT_MEASURES
        ).dropna(subset="action")

    def merge(self, diff_df: DataFrame, run_id: str) -> None:
        """Merge a materialized diff into its date partitions. Idempotent, as it holds full totals, not deltas."""
        self.table.finish_rewrite()
        stored_df = self.table.read().filter(
            in_partitions("date", partition_values(diff_df, "date"))
        )
        changes_df = diff_df.withColumn("written_by", F.lit(run_id))
        latest_df = latest_per_key(
            union_all([stored_df, changes_df]), DAILY_GRAIN, ["action"]
        )
        merged_df = latest_df.withColumn(TOMBSTONE, F.expr("action <=> 'delete'")).drop(
            "action"
        )
        self.table.rewrite_partitions(merged_df, unique_name("differences"))

    def _replace_days(self, totals: DataFrame, run_id: str) -> None:
        self.table.replace_partitions(totals.withColumn("written_by", F.lit(run_id)))


def production_totals_merge(
    spark: SparkSession, data: DataInput, lake: Lakehouse | None = None
) -> DataFrame:
    """Restate the stored daily totals to reflect the change feed and return the applied diff.

    An order change can reassign its runs to another plant or product, or add or remove them from the totals.
    If `lake` has no totals yet, they are first built from the original orders.
    """
    layers = open_layers(spark, data)
    totals = DailyTotals(lake or Lakehouse.scratch(spark))
    if not totals.table.exists():
        totals.build(layers, new_run_id())
    diff_df = materialize(totals.differences(with_changes_applied(layers)))
    totals.merge(diff_df, new_run_id())
    return diff_df
