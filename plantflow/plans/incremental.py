"""Append-only bronze ingestion: watermark-based incremental loads and replayable named batches.

Each load or batch writes to its own partitions, so a replay overwrites only its own rows.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from plantflow.entities import TRANSACTION_TABLES, Entity
from plantflow.functions.literals import sql_literal, sql_name
from plantflow.operators.frames import map_in_parallel, union_all
from plantflow.operators.latest import latest_per_key
from plantflow.sources.base import Source, read_after_watermark
from plantflow.storage.lakehouse import Lakehouse, with_write_timestamp
from plantflow.storage.tables import Table

_INITIAL_LOAD_STATE = Row(load_no=0, bronze_rows=0, watermark=None)


def incremental_bronze_table(lake: Lakehouse, entity: Entity) -> Table:
    """Return the entity's bronze table, partitioned by load number and by the month used for retention."""
    return lake.table(entity.bronze_table, partition_by=["load_no", "age_month"])


def store_load(
    lake: Lakehouse, entity: Entity, raw_df: DataFrame, load_no: int
) -> DataFrame:
    """Write a load to `incremental_bronze_table`, overwriting any earlier attempt, and return the stored rows."""
    table = incremental_bronze_table(lake, entity)
    partition_columns = {
        "load_no": F.lit(load_no),
        "age_month": F.trunc(entity.age_day(raw_df), "month"),
    }
    table.replace_partitions(
        with_write_timestamp(raw_df, "ingestion_ts").withColumns(partition_columns),
        shuffle=False,
    )
    return table.read().filter(F.col("load_no") == load_no)


def load_increment(
    source: Source,
    lake: Lakehouse,
    entities: Sequence[Entity] = TRANSACTION_TABLES,
    until: datetime | None = None,
) -> list[Table]:
    """Append the source rows whose `recorded_at` is later than each table's watermark.

    Watermarks advance only after the rows are written. Retrying a load that failed between the two steps
    reuses its load number and overwrites its earlier output.

    Rows recorded after `until` are deferred to a later load. This prevents the watermark from advancing past
    an uncommitted transaction or jumping to an erroneous future timestamp.
    """
    latest_watermarks = latest_per_key(
        lake.watermarks.read(), ["table_name"], ["load_no"]
    )
    last_loads = {row.table_name: row for row in latest_watermarks.collect()}

    def load_entity(entity: Entity) -> DataFrame:
        last_load = last_loads.get(entity.name, _INITIAL_LOAD_STATE)
        load_no = last_load.load_no + 1
        increment_df = read_after_watermark(source, entity, last_load.watermark)
        recorded_at = sql_name(entity.name_in(increment_df, "recorded_at"))
        if until is not None:
            increment_df = increment_df.filter(
                f"{recorded_at} <= {sql_literal(until)} OR {recorded_at} IS NULL"
            )
        return store_load(lake, entity, increment_df, load_no).selectExpr(
            f"'{entity.name}' AS table_name",
            f"{load_no} AS load_no",
            "count(*) AS rows_loaded",
            f"count(*) + {last_load.bronze_rows} AS bronze_rows",
            f"coalesce(max({recorded_at}), {sql_literal(last_load.watermark)}) AS watermark",
        )

    new_watermarks = union_all(map_in_parallel(lake.spark, load_entity, entities))
    lake.watermarks.append(
        with_write_timestamp(new_watermarks, "logged_at").coalesce(1)
    )
    return [incremental_bronze_table(lake, entity) for entity in entities]


def append_batch(
    lake: Lakehouse, entity: Entity, batch_df: DataFrame, batch_id: str
) -> None:
    """Append a batch to the entity's bronze table, overwriting any earlier batch with the same id."""
    table = lake.table(entity.bronze_table, partition_by=["batch_id"])
    table.replace_partition(
        with_write_timestamp(batch_df, "ingestion_ts"), batch_id=batch_id
    )


def latest_versions(bronze_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the most recently recorded row per key, with its version count in `stored_versions`."""
    order_by = ["recorded_at", *(name for name in entity.columns if name != entity.key)]
    return latest_per_key(bronze_df, [entity.key], order_by, count_as="stored_versions")
