"""A common interface for reading the medallion layers, whether stored or derived from a source."""

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from plantflow.entities import ENTITIES_BY_NAME, SOURCE_TABLES, Entity
from plantflow.operators.joins import narrow_parent
from plantflow.operators.validation import (
    flag_violations,
    filter_clean_rows,
    passes_row_rules,
)
from plantflow.sources.base import FrameSource, Source
from plantflow.sources.folder import FolderSource
from plantflow.storage.lakehouse import Lakehouse, with_write_timestamp
from plantflow.storage.scratch import materialize


class Layers:
    """Medallion layers defined as lazy queries over a source. No layer is persisted.

    Each source table is opened once, so all parts of a job see the same files.
    """

    def __init__(self, source: Source):
        self._source = source
        self._opened: dict[Entity, DataFrame] = {}
        self._typed: dict[Entity, DataFrame] = {}
        self._clean: dict[Entity, DataFrame] = {}

    def bronze(self, entity: Entity) -> DataFrame:
        """Return the source rows as delivered, adding `ingestion_ts` if it is missing."""
        if entity not in self._opened:
            df = self._source.read(entity)
            self._opened.setdefault(
                entity,
                (
                    df
                    if "ingestion_ts" in df.columns
                    else with_write_timestamp(df, "ingestion_ts")
                ),
            )
        return self._opened[entity]

    def raw(self, entity: Entity) -> DataFrame:
        """Return all bronze rows with the declared source column names and types."""
        return entity.with_source_types(self.bronze(entity))

    def typed(self, entity: Entity) -> DataFrame:
        """Return all bronze rows with the silver column names and types."""
        if entity not in self._typed:
            self._typed.setdefault(
                entity, entity.with_silver_types(self.bronze(entity))
            )
        return self._typed[entity]

    def flagged(self, entity: Entity) -> DataFrame:
        """Return all typed rows, flagged with any violations of the entity's rules."""
        return flag_violations(self.typed(entity), entity.rules, self.parent)

    def screened(self, entity: Entity) -> DataFrame:
        """Return rows that pass the row-level rules. They may still violate foreign key rules.

        Queries that later inner-join the clean parent tables read this instead of `silver` to avoid
        joining them twice.
        """
        return self.typed(entity).filter(passes_row_rules(entity.rules))

    def cleaned(self, entity: Entity) -> DataFrame:
        """Return the typed rows that pass every rule, always revalidating from bronze."""
        return filter_clean_rows(self.typed(entity), entity.rules, self.parent)

    def silver(self, entity: Entity) -> DataFrame:
        """Return the entity's clean rows."""
        if entity not in self._clean:
            self._clean.setdefault(entity, self.cleaned(entity))
        return self._clean[entity]

    def parent(self, name: str) -> DataFrame:
        """Return the rows of the named table that foreign keys may reference."""
        return self.silver(ENTITIES_BY_NAME[name])

    def parents_of(self, child_df: DataFrame, entity: Entity) -> dict[str, DataFrame]:
        """Return enough clean parent rows to validate the entity's batch `child_df`, keyed by table name."""
        return {
            rule.parent: self._named_by(child_df, ENTITIES_BY_NAME[rule.parent])
            for rule in entity.parent_rules
        }

    def gold(
        self, name: str, build_table: Callable[["Layers"], DataFrame]
    ) -> DataFrame:
        """Return the gold table `name`, as defined by `build_table`."""
        return build_table(self)

    def refresh(self) -> None:
        """Invalidate cached file listings so that a long-running job sees data from other writers."""
        self._opened.clear()
        self._typed.clear()
        self._clean.clear()

    def _named_by(self, child_df: DataFrame, parent: Entity) -> DataFrame:
        """Prune the parent to the keys in `child_df` before validating it, so its own parents can be pruned too."""
        screened_df = self.screened(parent)
        referenced_df = narrow_parent(screened_df, child_df, parent.key)
        if referenced_df is screened_df:
            return self.silver(parent)
        referenced_df = materialize(referenced_df)
        return filter_clean_rows(
            referenced_df, parent.rules, self.parents_of(referenced_df, parent).get
        )


class StoredLayers(Layers):
    """Layers read from the lakehouse tables written by a pipeline run.

    Jobs that need the change feed or the terminal exports read them from `feed_source`.
    """

    def __init__(self, lake: Lakehouse, feed_source: Source | None = None):
        super().__init__(feed_source)
        self._lake = lake

    def bronze(self, entity: Entity) -> DataFrame:
        if self._source is not None and entity not in SOURCE_TABLES:
            return super().bronze(entity)
        return self._lake.table(entity.bronze_table).read()

    def typed(self, entity: Entity) -> DataFrame:
        return entity.with_silver_types(self.bronze(entity))

    def screened(self, entity: Entity) -> DataFrame:
        return self.silver(entity)

    def silver(self, entity: Entity) -> DataFrame:
        return self._lake.table(entity.silver_table).read()

    def gold(self, name: str, build_table: Callable[[Layers], DataFrame]) -> DataFrame:
        return self._lake.table(name).read()

    def refresh(self) -> None:
        super().refresh()
        for entity in SOURCE_TABLES:
            self._lake.table(entity.bronze_table).refresh()
            self._lake.table(entity.silver_table).refresh()

    def _named_by(self, child_df: DataFrame, parent: Entity) -> DataFrame:
        return narrow_parent(self.silver(parent), child_df, parent.key)


class BatchLayers(Layers):
    """Layers for one batch of an entity's rows, validated against the current parent rows in `base_layers`."""

    def __init__(self, base_layers: Layers, entity: Entity, batch: DataFrame):
        super().__init__(FrameSource({entity: batch}))
        base_layers.refresh()
        self._parents = base_layers.parents_of(self.typed(entity), entity)

    def silver(self, entity: Entity) -> DataFrame:
        return (
            self._parents[entity.name]
            if entity.name in self._parents
            else super().silver(entity)
        )


DataInput = str | os.PathLike | Source | Lakehouse | Layers


def open_layers(spark: SparkSession, data: DataInput) -> Layers:
    """Open a job's input: a source, a lakehouse, or the path to a folder of Parquet tables.

    A path is read with the declared schema, without schema inference. For files with a different
    schema, pass a `FolderSource`.
    """
    if isinstance(data, Layers):
        return data
    if isinstance(data, Lakehouse):
        return StoredLayers(data)
    if isinstance(data, (str, os.PathLike)):
        return Layers(FolderSource(spark, os.fspath(data), declared_schema=True))
    return Layers(data)
