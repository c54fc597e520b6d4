"""Append-only ingestion streams: raw rows to bronze, and inspections to silver or quarantine."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantflow.entities import INSPECTIONS, Entity
from plantflow.layers import BatchLayers, Layers
from plantflow.operators.frames import cached, map_in_parallel, union_all
from plantflow.operators.validation import QUARANTINED
from plantflow.plans.silver import clean_rows, quarantine_rows
from plantflow.session import session_settings
from plantflow.storage.lakehouse import Lakehouse, with_write_timestamp
from plantflow.storage.tables import Table
from plantflow.streaming.landing import Landing

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class BronzeStream:
    """Ingests one source table into bronze with exactly-once semantics.

    Spark's file sink records each committed micro-batch's files in a metadata log that readers use, so
    partial output from an interrupted batch is never visible.
    """

    lake: Lakehouse
    entity: Entity

    @property
    def table(self) -> Table:
        schema = f"{self.entity.source_schema}, ingestion_ts timestamp"
        return self.lake.table(f"{self.entity.bronze_table}_stream", schema=schema)

    def start(self, landing: Landing) -> StreamingQuery:
        stream_df = with_write_timestamp(
            landing.read(self.lake.spark, self.entity), "ingestion_ts"
        )
        self.table.register()
        writer = (
            landing.writer(stream_df, self.table)
            .format(self.lake.table_format)
            .options(**self.lake.write_options)
        )
        return writer.toTable(self.table.qualified_name)

    def read(self) -> DataFrame:
        """Return the rows ingested so far."""
        self.table.refresh()
        return self.table.read()


class InspectionStream:
    """Deduplicates inspections and routes each new one to silver or quarantine.

    Duplicates can arrive arbitrarily late, so a watermark cannot evict the deduplication state. The
    state is kept on disk in RocksDB across `state_partitions` partitions. That count defaults to the
    session's shuffle partitions and is fixed at the first start. Each inspection is validated against
    the runs available in `layers` when it arrives.
    """

    def __init__(
        self, lake: Lakehouse, layers: Layers, state_partitions: int | None = None
    ):
        self._layers = layers
        self._settings = dict(_ROCKSDB_STATE_SETTINGS)
        if state_partitions:
            self._settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        schema = f"{INSPECTIONS.silver_schema}, ingestion_ts timestamp, batch_id bigint"
        self.silver = lake.table(
            f"{INSPECTIONS.silver_table}_stream", ["batch_id"], schema
        )
        self.quarantine = lake.table(
            f"{INSPECTIONS.quarantine_table}_stream",
            ["batch_id"],
            f"{schema}, dq_reason string, quarantined_at timestamp",
        )

    def start(self, landing: Landing) -> StreamingQuery:
        spark = self.silver.spark
        # Unlike dropDuplicates, an aggregate combines duplicates before the shuffle. `seen_at` is the
        # micro-batch timestamp, which is stable across replays, so a row is new in exactly one batch.
        deduplicated_df = (
            with_write_timestamp(landing.read(spark, INSPECTIONS), "seen_at")
            .groupBy(*INSPECTIONS.columns)
            .agg(
                F.min("seen_at").alias("ingestion_ts"),
                F.max("seen_at").alias("last_seen_at"),
            )
            .filter("ingestion_ts = last_seen_at")
        )
        with session_settings(spark, self._settings):
            return (
                landing.writer(deduplicated_df, self.silver)
                .outputMode("update")
                .foreachBatch(self.apply)
                .start()
            )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's new inspections to its partition of the silver and quarantine tables."""
        # Cache the batch so that each action does not go through the state store again.
        with cached(batch_df), cached(self._judge(batch_df)) as flagged_df:
            outputs = {
                self.silver: clean_rows(flagged_df, INSPECTIONS),
                self.quarantine: quarantine_rows(flagged_df, INSPECTIONS, QUARANTINED),
            }
            spark = batch_df.sparkSession
            map_in_parallel(
                spark,
                lambda table: table.replace_partition(
                    outputs[table], batch_id=batch_id
                ),
                outputs,
            )

    def read(self) -> DataFrame:
        """Return the union of silver and quarantine; `dq_reason` is null for silver rows."""
        return union_all([self.silver.read(), self.quarantine.read()]).select(
            *INSPECTIONS.columns, "dq_reason"
        )

    def _judge(self, batch_df: DataFrame) -> DataFrame:
        return BatchLayers(self._layers, INSPECTIONS, batch_df).flagged(INSPECTIONS)
