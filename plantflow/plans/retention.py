"""Data retention: archive expired rows from the bronze tables that feed silver."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.entities import INSPECTIONS, INVENTORY, PRODUCTION_CHAIN, Entity
from plantflow.layers import DataInput, Layers, open_layers
from plantflow.operators.frames import union_with_label, run_in_parallel
from plantflow.operators.joins import lookup_join
from plantflow.plans.incremental import incremental_bronze_table, store_load
from plantflow.storage.lakehouse import Lakehouse, with_write_timestamp
from plantflow.storage.scratch import materialize
from plantflow.storage.tables import TOMBSTONE, in_partitions, partition_values

_ARCHIVE_BATCH_PREFIX = "archive-"


class ArchiveIncomplete(RuntimeError):
    """The archive is missing rows that were about to be deleted from the live table."""


class RetainedBronze:
    """An activity table's raw rows, split between its live bronze table and an archive.

    Each archive batch has its own `move_no` partition, so late-arriving rows never overwrite earlier rows
    for the same date. The number advances only after the copy is verified, so the next batch overwrites an
    interrupted batch but never a verified one.
    """

    def __init__(self, lake: Lakehouse, entity: Entity):
        self._lake = lake
        self._entity = entity
        self.live = incremental_bronze_table(lake, entity)
        self.archive = lake.table(f"{entity.bronze_table}_archive", ["move_no"])

    def load_missing(self, snapshot: DataFrame) -> None:
        """Append the rows of a full source snapshot that are in neither table yet, preserving duplicates.

        Intended for sources without a usable watermark. Unlike `load_increment`, this compares all rows.
        """
        missing_df = snapshot.drop("ingestion_ts")
        last_load_no = 0
        if self.live.exists():
            self.live.finish_rewrite()
            stored_df = self.read()
            missing_df = materialize(
                missing_df.exceptAll(stored_df.select(missing_df.columns))
            )
            last_load_no = stored_df.agg(F.max("load_no")).first()[0] or 0
        store_load(self._lake, self._entity, missing_df, last_load_no + 1)

    def archive_expired(
        self, run_date: date, retention_days: int, child_df: DataFrame | None = None
    ) -> None:
        """Archive rows older than the retention period, rewriting only the affected month partitions.

        Rows with a null date or an id referenced by `child_df` never expire. Rows are deleted from the live
        table only after the archived row count is verified.
        """
        self.live.finish_rewrite()
        cutoff_date = run_date - timedelta(days=retention_days)
        key = self._entity.key
        candidates_df = self.live.read().filter(F.col("age_month") < cutoff_date)
        flagged_df = candidates_df.withColumn(
            TOMBSTONE, self._entity.age_day(candidates_df) < cutoff_date
        )
        if child_df is not None:
            referenced_ids = child_df.select(
                F.col(key).alias("_id"), F.lit(True).alias("_is_named")
            ).distinct()
            joined_df = lookup_join(
                flagged_df.withColumn(
                    "_id", self._entity.source_column(candidates_df, key)
                ),
                referenced_ids,
                ["_id"],
                "left",
            )
            flagged_df = materialize(
                joined_df.withColumn(
                    TOMBSTONE, F.col(TOMBSTONE) & F.isnull("_is_named")
                ).drop(*referenced_ids.columns)
            )

        move_no = self._verified_moves() + 1
        if months := partition_values(flagged_df.filter(TOMBSTONE), "age_month"):
            affected_df = flagged_df.filter(in_partitions("age_month", months))
            self.live.rewrite_partitions(
                affected_df,
                f"{_ARCHIVE_BATCH_PREFIX}{move_no}",
                lambda staged_df: self._copy(staged_df, move_no),
            )
        else:
            self._copy(flagged_df.limit(0), move_no)

    def read(self) -> DataFrame:
        """Return the union of live and archived rows, with a `store` column identifying their table."""
        live_df = self.live.read()
        self.archive.register(live_df.withColumn("move_no", F.lit(0)).schema)
        archived_df = (
            self.archive.read()
            .filter(F.col("move_no") <= self._verified_moves())
            .drop("move_no")
        )
        return union_with_label({"live": live_df, "archive": archived_df}, "store")

    def _verified_moves(self) -> int:
        return len(self.live.staging.applied.starting_with(_ARCHIVE_BATCH_PREFIX))

    def _copy(self, staged_df: DataFrame, move_no: int) -> None:
        expired_df = staged_df.filter(TOMBSTONE).drop(TOMBSTONE)
        self.archive.replace_partition(expired_df, move_no=move_no)
        archived_df = self.archive.read().filter(F.col("move_no") == move_no)
        expected_count, actual_count = run_in_parallel(
            self._lake.spark, expired_df.count, archived_df.count
        )
        if actual_count != expected_count:
            raise ArchiveIncomplete(
                f"{self.archive.name} has {actual_count} of the {expected_count} expired rows"
            )
        daily_counts = archived_df.groupBy(
            self._entity.age_day(archived_df).alias("day")
        ).agg(F.count("*").alias("row_count"))
        self._lake.archive_log.replace_partition(
            with_write_timestamp(daily_counts, "logged_at"),
            table_name=self.live.name,
            move_no=move_no,
        )


def archive_activity(
    layers: Layers, lake: Lakehouse, run_date: date, retention_days: int
) -> None:
    """Archive expired rows from all four activity tables. `layers` must read its bronze from `lake`.

    Child tables are archived first, and parent rows still referenced by a live child are retained, so
    silver does not quarantine the child as an orphan.
    """

    def archive_production_chain() -> None:
        child_entity = None
        for entity in reversed(PRODUCTION_CHAIN):
            child_df = child_entity and layers.raw(child_entity)
            RetainedBronze(lake, entity).archive_expired(
                run_date, retention_days, child_df
            )
            child_entity = entity

    inventory = RetainedBronze(lake, INVENTORY)
    run_in_parallel(
        lake.spark,
        archive_production_chain,
        lambda: inventory.archive_expired(run_date, retention_days),
    )


def bronze_retention_archive(
    spark: SparkSession,
    data: DataInput,
    lake: Lakehouse | None = None,
    *,
    run_date: date,
    retention_days: int = 90,
) -> DataFrame:
    """Load new inspections, archive expired ones, and return daily totals for the live and archive tables."""
    bronze = RetainedBronze(lake or Lakehouse.scratch(spark), INSPECTIONS)
    bronze.load_missing(open_layers(spark, data).raw(INSPECTIONS))
    bronze.archive_expired(run_date, retention_days)
    daily_groups = bronze.read().groupBy("store", "inspection_date")
    return daily_groups.agg(
        F.count("*").alias("row_count"),
        F.zeroifnull(F.sum("defect_count")).alias("defect_sum"),
    )
