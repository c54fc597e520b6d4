"""Feeds that supplement the source tables: streams, terminal exports and order changes.

Each feed writes its raw rows to a separate bronze table. Silver reads these together with the source
tables, so a pipeline run never drops or reverts feed data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.config import Feeds
from plantflow.entities import (
    ENTITIES_BY_NAME,
    EXPORT_LINES,
    ORDER_CHANGES,
    RUNS,
    WORK_ORDERS,
    Entity,
)
from plantflow.jvm import create_folder, glob_file_names
from plantflow.layers import StoredLayers
from plantflow.operators.frames import union_all
from plantflow.plans.exports import RunExports
from plantflow.plans.incremental import load_increment, incremental_bronze_table
from plantflow.plans.order_changes import apply_order_changes
from plantflow.sources.base import Source
from plantflow.sources.exports import read_export_files
from plantflow.storage.lakehouse import Lakehouse
from plantflow.storage.tables import Table
from plantflow.streaming.ingest import BronzeStream
from plantflow.streaming.landing import Landing


def load_feeds(feeds: Feeds, source: Source, lake: Lakehouse) -> list[Table]:
    """Incrementally load the configured feeds into bronze and return their tables."""
    spark, tables = lake.spark, []
    for name in feeds.streamed_tables:
        stream = BronzeStream(lake, ENTITIES_BY_NAME[name])
        landing = Landing(feeds.landing)
        create_folder(spark, landing.folder(stream.entity))
        stream.start(landing).awaitTermination()
        stream.table.refresh()
        tables.append(stream.table)
    if feeds.run_exports:
        exports = RunExports(lake)
        if not feeds.export_files:
            exports.load(EXPORT_LINES.with_source_types(source.read(EXPORT_LINES)))
        elif glob_file_names(spark, feeds.export_files):
            exports.load(read_export_files(spark, feeds.export_files))
        tables += [exports.loaded, exports.rejected]
    if feeds.order_changes:
        tables += load_increment(source, lake, [ORDER_CHANGES])
    return tables


class FedLayers(StoredLayers):
    """Stored layers whose bronze includes streamed and exported rows, with order changes applied."""

    def __init__(self, lake: Lakehouse, source: Source, feeds: Feeds):
        super().__init__(lake, source)
        self._feeds = feeds

    def bronze(self, entity: Entity) -> DataFrame:
        if entity is ORDER_CHANGES and self._feeds.order_changes:
            return incremental_bronze_table(self._lake, entity).read()
        bronze_df, feed_dfs = super().bronze(entity), []
        if entity.name in self._feeds.streamed_tables:
            feed_dfs.append(BronzeStream(self._lake, entity).read())
        if entity is RUNS and self._feeds.run_exports:
            # Terminal exports have no `recorded_at`, so fall back to the ingestion timestamp.
            exports_df = RunExports(self._lake).loaded.read()
            exports_df = exports_df.withColumn(
                "recorded_at", F.to_timestamp_ntz("ingestion_ts")
            )
            feed_dfs.append(exports_df.select(*RUNS.source_columns, "ingestion_ts"))
        if feed_dfs:
            bronze_df = union_all([entity.with_source_types(bronze_df), *feed_dfs])
        if entity is WORK_ORDERS and self._feeds.order_changes:
            bronze_df = apply_order_changes(
                entity.with_source_types(bronze_df), self.raw(ORDER_CHANGES)
            )
        return bronze_df
