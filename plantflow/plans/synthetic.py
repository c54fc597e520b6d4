"""Synthetic factory activity consistent with an existing source, for load tests and new environments.

Every value is derived from a hash of the seed, the column and the row ID. The output is therefore
deterministic across clusters and retries, and each row is generated independently.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date
from math import ceil
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.entities import (
    TRANSACTION_TABLES,
    DEFECT_TYPES,
    INSPECTIONS,
    INVENTORY,
    PLANTS,
    PRODUCTS,
    RUNS,
    WORK_ORDERS,
    Entity,
)
from plantflow.layers import DataInput, Layers, open_layers
from plantflow.operators.frames import map_in_parallel, union_with_label
from plantflow.operators.joins import broadcast_if_tiny
from plantflow.operators.ordering import number_rows
from plantflow.operators.validation import passes_row_rules
from plantflow.sources.base import FrameSource
from plantflow.storage.lakehouse import Lakehouse

_PARENTS = {
    WORK_ORDERS: (PRODUCTS, PLANTS),
    RUNS: (WORK_ORDERS,),
    INSPECTIONS: (RUNS,),
    INVENTORY: (PRODUCTS, PLANTS),
}

# Defaults for empty tables: the base ID (new IDs start at base + 1) and the number of rows to generate.
_ID_BASES = {WORK_ORDERS: 1000, RUNS: 5000, INSPECTIONS: 9000, INVENTORY: 7000}
_INITIAL_ROW_COUNTS = {
    WORK_ORDERS: 1200,
    RUNS: 1800,
    INSPECTIONS: 2500,
    INVENTORY: 1200,
}

# Value ranges for each quantity column. Invalid rows get a null or a negative value instead.
_VALID_VALUES = {
    "planned_quantity": range(500, 3000),
    "actual_quantity": range(400, 3000),
    "scrap_quantity": range(60),
    "defect_count": range(12),
    "quantity_on_hand": range(5000),
}
_INVALID_VALUES = {
    "planned_quantity": None,
    "scrap_quantity": range(-10, 0),
    "defect_count": None,
    "quantity_on_hand": range(-50, 0),
}
_PLANNED_DAYS = range(1, 8)


@dataclass(frozen=True)
class _IdPool:
    """Parent IDs to sample foreign keys from, indexed by `position` from 1 to `size`."""

    ids: DataFrame
    size: int

    @classmethod
    def of(cls, layers: Layers, entity: Entity) -> Self:
        ids_df = number_rows(
            layers.typed(entity).select(entity.key).dropna().distinct(),
            [entity.key],
            "position",
        )
        return cls(ids_df, ids_df.count())

    def extended(self, new_ids: range) -> Self:
        new_ids_df = self.ids.sparkSession.range(len(new_ids)).selectExpr(
            f"id + {new_ids.start}", f"id + {self.size + 1}"
        )
        return replace(
            self, ids=self.ids.union(new_ids_df), size=self.size + len(new_ids)
        )


@dataclass(frozen=True)
class ActivityGenerator:
    """Generates rows over `days` days ending on `last_day`; `fault_share` is the fraction that violate a rule."""

    last_day: date
    days: int = 90
    fault_share: float = 0.01
    seed: int = 0

    def generate(
        self, spark: SparkSession, layers: Layers, new_ids: Mapping[Entity, range]
    ) -> dict[Entity, DataFrame]:
        """Generate one row per new ID, using the source schema.

        Foreign keys are sampled uniformly from the IDs in `layers` and those generated for earlier
        tables. No rows are generated for a table if any of its parents has no IDs.
        """
        parents = {parent for entity in new_ids for parent in _PARENTS[entity]}
        id_pools = dict(
            zip(
                parents,
                map_in_parallel(
                    spark, lambda parent: _IdPool.of(layers, parent), parents
                ),
            )
        )

        generated_dfs = {}
        for entity, requested_ids in new_ids.items():
            ids = (
                requested_ids
                if all(id_pools[parent].size for parent in _PARENTS[entity])
                else range(0)
            )
            if entity in id_pools:
                id_pools[entity] = id_pools[entity].extended(ids)
            df = spark.range(ids.start, ids.stop)
            for parent in _PARENTS[entity]:
                position = self._draw(
                    f"{entity.name}.{parent.key}", range(1, id_pools[parent].size + 1)
                )
                df = df.withColumn("position", position).join(
                    broadcast_if_tiny(id_pools[parent].ids), "position"
                )
            populated_df = df.withColumns(self._values(entity))
            generated_dfs[entity] = entity.with_source_types(
                populated_df.select(*entity.source_columns)
            )
        return generated_dfs

    def _values(self, entity: Entity) -> dict[str, Column]:
        event_date = F.date_sub(
            F.lit(self.last_day),
            self._draw(f"{entity.name}.day", range(self.days)).cast("int"),
        )
        column_exprs = {
            entity.key: F.col("id"),
            entity.day or "planned_start_date": event_date,
            "planned_end_date": F.date_add(
                event_date, self._draw("planned_days", _PLANNED_DAYS).cast("int")
            ),
            "defect_type": F.lit(list(DEFECT_TYPES))[
                self._draw("defect_type", range(len(DEFECT_TYPES)))
            ],
            "recorded_at": event_date,
        }
        return column_exprs | {
            name: self._quantity(name)
            for name in entity.columns
            if name in _VALID_VALUES
        }

    def _quantity(self, column: str) -> Column:
        valid_value = self._draw(column, _VALID_VALUES[column])
        if column not in _INVALID_VALUES:
            return valid_value
        is_invalid = (
            self._draw(f"{column}.fault", range(10**6)) < self.fault_share * 10**6
        )
        return F.when(
            is_invalid, self._draw(column, _INVALID_VALUES[column])
        ).otherwise(valid_value)

    def _draw(self, salt: str, values: range | None) -> Column:
        """Sample one of `values` per row, or null if there are none. Different salts give independent samples."""
        if not values:
            return F.lit(None)
        return F.expr(
            f"{values.start} + pmod(xxhash64({self.seed}L, '{salt}', id), {len(values)})"
        )


def synthetic_activity(
    spark: SparkSession,
    data: DataInput,
    lake: Lakehouse | None = None,
    growth: float = 0.1,
    seed: int = 0,
    orders: int = -1,
    runs: int = -1,
    inspections: int = -1,
    readings: int = -1,
) -> DataFrame:
    """Append generated rows to the four `synthetic_` tables and return a summary of the new rows.

    `orders`, `runs`, `inspections` and `readings` set the number of rows to add per table. A negative value
    means `growth` times the existing row count, or the default initial count if there are no rows. New IDs
    continue from the maximum ID across the source and earlier calls, and foreign keys are sampled from both.
    """
    source_layers, lake = open_layers(spark, data), lake or Lakehouse.scratch(spark)
    tables = {
        entity: lake.table(f"synthetic_{entity.name}", schema=entity.source_schema)
        for entity in TRANSACTION_TABLES
    }
    existing_dfs = {
        entity: table.read().union(
            source_layers.raw(entity).select(*entity.source_columns)
        )
        for entity, table in tables.items()
    }
    layers = Layers(
        FrameSource(
            existing_dfs
            | {entity: source_layers.bronze(entity) for entity in (PLANTS, PRODUCTS)}
        )
    )
    stats_dfs = {
        entity.name: layers.raw(entity).selectExpr(
            "count(*) AS size",
            f"nvl(max({entity.key}), {base_id}) AS last_id",
            "to_date(max(recorded_at)) AS last_day",
        )
        for entity, base_id in _ID_BASES.items()
    }
    table_stats = {row.table_name: row for row in union_with_label(stats_dfs).collect()}
    last_day = max(
        (row.last_day for row in table_stats.values() if row.last_day),
        default=date.today(),
    )
    new_ids = {}
    for entity, new_count in zip(
        TRANSACTION_TABLES, (orders, runs, inspections, readings)
    ):
        existing_count = table_stats[entity.name].size
        first_id = table_stats[entity.name].last_id + 1
        if new_count < 0:
            new_count = (
                ceil(growth * existing_count)
                if existing_count
                else _INITIAL_ROW_COUNTS[entity]
            )
        new_ids[entity] = range(first_id, first_id + new_count)

    generated_dfs = ActivityGenerator(last_day, seed=seed).generate(
        spark, layers, new_ids
    )
    map_in_parallel(
        spark, lambda entity: tables[entity].append(generated_dfs[entity]), tables
    )
    return union_with_label(
        {
            table.name: table.read()
            .filter(F.col(entity.key) >= new_ids[entity].start)
            .agg(
                F.count("*").alias("row_count"),
                F.min(entity.key).alias("first_id"),
                F.max(entity.key).alias("last_id"),
                F.count_if(~passes_row_rules(entity.rules)).alias("faulty_rows"),
            )
            for entity, table in tables.items()
        }
    )
