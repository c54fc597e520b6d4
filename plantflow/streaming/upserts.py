"""Streaming upserts into keyed tables.

The target table is the only state, so no watermark is needed and late rows are never dropped. Each
micro-batch is reduced to one row per key and appended without reading the table.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantflow.entities import INVENTORY, ORDER_CHANGES, RUNS, Entity
from plantflow.functions.dates import hour_start
from plantflow.layers import BatchLayers, Layers
from plantflow.measures import DAILY_GRAIN, PLANT_PRODUCT, SCRAP_RATE_SQL, daily_output
from plantflow.operators.validation import QUARANTINED, has_status, filter_clean_rows
from plantflow.plans.order_changes import OrderBook
from plantflow.storage.lakehouse import Lakehouse
from plantflow.storage.merge import MergedTable
from plantflow.streaming.landing import Landing


class UpsertStream(ABC):
    """Upserts the incoming rows of one entity into `table`."""

    def __init__(self, entity: Entity, table: MergedTable):
        self._entity = entity
        self.table = table

    def start(self, landing: Landing) -> StreamingQuery:
        target = self.table.batches
        return landing.start(
            landing.read(target.spark, self._entity), target, self.apply
        )

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch."""

    def read(self) -> DataFrame:
        """Return the current state of the merged table."""
        return self.table.read()


class ProductionTotalsStream(UpsertStream):
    """Aggregates incoming runs into daily output, scrap and scrap rate per plant and product."""

    def __init__(self, lake: Lakehouse, layers: Layers):
        schema = "date date, plant_id bigint, product_id bigint, total_actual_qty bigint, total_scrap_qty bigint"
        view_sql = f"SELECT *, {SCRAP_RATE_SQL} AS scrap_rate FROM {{rows}}"
        super().__init__(
            RUNS,
            MergedTable.of_sums(
                lake, "gold_production_live", schema, DAILY_GRAIN, view_sql
            ),
        )
        self._layers = layers

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add a micro-batch's valid runs to the totals for their run dates."""
        self.table.merge(
            daily_output(BatchLayers(self._layers, RUNS, batch_df)), batch_id
        )


class QualityAlertStream(UpsertStream):
    """Counts total and quarantined runs in sliding windows that start on every hour.

    A window's `alert` is set when it has at least `min_bad_rows` bad runs and their rate exceeds `max_bad_rate`.
    """

    def __init__(
        self,
        lake: Lakehouse,
        layers: Layers,
        period_hours: int = 6,
        min_bad_rows: int = 5,
        max_bad_rate: float = 0.15,
    ):
        schema = "window_start timestamp_ntz, row_count bigint, bad_rows bigint"
        alert_condition = (
            f"bad_rows >= {min_bad_rows} AND bad_rows / row_count > {max_bad_rate}D"
        )
        view_sql = f"SELECT *, bad_rows / row_count AS bad_rate, {alert_condition} AS alert FROM {{rows}}"
        super().__init__(
            RUNS,
            MergedTable.of_sums(
                lake, "ops_dq_alerts", schema, ["window_start"], view_sql
            ),
        )
        self._layers = layers
        self._period_hours = period_hours

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add a micro-batch's run counts to their sliding windows."""
        hourly_df = (
            BatchLayers(self._layers, RUNS, batch_df)
            .flagged(RUNS)
            .groupBy(hour_start("recorded_at").alias("hour"))
            .agg(
                F.count("*").alias("row_count"),
                F.count_if(has_status(QUARANTINED)).alias("bad_rows"),
            )
        )
        # Explode hourly aggregates, rather than individual runs, into the overlapping windows.
        windows_df = hourly_df.withColumn(
            "hours_in", F.expr(f"explode(sequence(0, {self._period_hours - 1}))")
        )
        self.table.merge(
            windows_df.withColumn(
                "window_start", F.expr("timestampadd(HOUR, -hours_in, hour)")
            ),
            batch_id,
        )


class LatestStockStream(UpsertStream):
    """Maintains the latest valid inventory reading per plant and product."""

    def __init__(self, lake: Lakehouse, layers: Layers):
        table = MergedTable.of_latest(
            lake,
            "gold_stock_live",
            INVENTORY.source_schema,
            PLANT_PRODUCT,
            order=["last_updated", "recorded_at", "inventory_id", "quantity_on_hand"],
            present="SELECT plant_id, product_id, inventory_id, quantity_on_hand, last_updated, "
            "quantity_on_hand > 0 AS in_stock FROM {rows}",
        )
        super().__init__(INVENTORY, table)
        self._layers = layers

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch's valid readings, keeping the latest per key."""
        # Validate the raw readings, because casting to the silver schema would drop the time of day.
        get_parent = BatchLayers(self._layers, INVENTORY, batch_df).parent
        self.table.merge(
            filter_clean_rows(
                batch_df.dropna(subset="last_updated"), INVENTORY.rules, get_parent
            ),
            batch_id,
        )


class OrderChangeStream(UpsertStream):
    """Merges the work order change feed into an order book as it arrives."""

    def __init__(self, order_book: OrderBook):
        super().__init__(ORDER_CHANGES, order_book.table)
        self._book = order_book

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch, prefixing its ID to avoid collisions with batches from other writers."""
        self._book.merge(batch_df, f"stream-{batch_id}")
