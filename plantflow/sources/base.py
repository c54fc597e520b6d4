"""Common interfaces and helpers for raw data sources."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol, runtime_checkable

from pyspark.sql import DataFrame

from plantflow.entities import Entity
from plantflow.functions.literals import sql_literal, sql_name


class Source(Protocol):
    def read(self, entity: Entity) -> DataFrame:
        """Read all rows of an operational table without transforming them."""


@runtime_checkable
class PartitionedSource(Protocol):
    def read_divided_for(self, entity: Entity, watermark: datetime) -> DataFrame:
        """Read the full table, partitioned so that rows recorded after `watermark` are evenly distributed."""


@dataclass(frozen=True)
class FrameSource:
    """A source backed by DataFrames. Tables missing from `frames` are read from `fallback`."""

    frames: Mapping[Entity, DataFrame]
    fallback: Source | None = None

    def read(self, entity: Entity) -> DataFrame:
        if entity in self.frames:
            return self.frames[entity]
        if self.fallback is None:
            raise KeyError(f"no rows were given for {entity.name}")
        return self.fallback.read(entity)


def read_after_watermark(
    source: Source, entity: Entity, watermark: datetime | None
) -> DataFrame:
    """Read rows with `recorded_at` after `watermark`, or all rows if it is None. The filter is pushed down."""
    if watermark is None:
        return source.read(entity)
    df = (
        source.read_divided_for(entity, watermark)
        if isinstance(source, PartitionedSource)
        else source.read(entity)
    )
    return df.filter(
        f"{sql_name(entity.name_in(df, 'recorded_at'))} > {sql_literal(watermark)}"
    )
