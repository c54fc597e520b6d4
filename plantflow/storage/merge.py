"""Keyed merge-on-read tables whose write cost scales with batch size rather than table size.

Each batch is reduced to one row per key and written to its own partition. A catalog view with the
table's name merges the batches into one row per key, and `compact` consolidates them on demand.
"""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantflow.storage.tables import Database, in_partitions, partition_values

_COMPACTED = "compacted"


class MergedTable:
    """A merge-on-read view `name` backed by the table `<name>_batches`.

    `reduce_sql` aggregates `{rows}` to one row per key and must give the same result whether applied once or
    incrementally. `present` is the query that builds the view's output from the reduced `{rows}`.
    """

    def __init__(
        self, database: Database, name: str, schema: str, reduce_sql: str, present: str
    ):
        self.name = name
        self.batches = database.table(
            f"{name}_batches", ["batch"], f"{schema}, batch string"
        )
        self._reduce = reduce_sql
        self._present = present

    @classmethod
    def of_latest(
        cls,
        database: Database,
        name: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str],
        present: str,
    ) -> Self:
        """Create a table that keeps the latest row per key by `order`, so stale and duplicate rows have no effect."""
        columns = StructType.fromDDL(schema).names
        group_by = ", ".join(keys)
        sort_fields = ", ".join(
            [*order, *(column for column in columns if column not in (*keys, *order))]
        )
        select_list = ", ".join(
            column if column in keys else f"winner.{column}" for column in columns
        )
        latest_sql = f"SELECT {group_by}, max(struct({sort_fields})) AS winner FROM {{rows}} GROUP BY {group_by}"
        return cls(
            database, name, schema, f"SELECT {select_list} FROM ({latest_sql})", present
        )

    @classmethod
    def of_sums(
        cls,
        database: Database,
        name: str,
        schema: str,
        keys: Sequence[str],
        present: str,
    ) -> Self:
        """Create a table that sums the non-key columns per key. Null keys are grouped like any other value."""
        columns = StructType.fromDDL(schema).names
        select_list = ", ".join(
            column if column in keys else f"sum({column}) AS {column}"
            for column in columns
        )
        return cls(
            database,
            name,
            schema,
            f"SELECT {select_list} FROM {{rows}} GROUP BY {', '.join(keys)}",
            present,
        )

    def merge(self, batch_df: DataFrame, batch_id: int | str) -> None:
        """Merge a batch idempotently by `batch_id`, without reading or rewriting existing rows."""
        partition = f"batch-{batch_id}"
        applied_batches = self.batches.staging.applied
        if partition not in applied_batches:
            self.batches.replace_partition(self._reduced(batch_df), batch=partition)
            applied_batches.add(partition)
        self._publish_view()

    def read(self) -> DataFrame:
        """Refresh the backing table and return the merged view."""
        self.batches.refresh()
        return self._publish_view()

    def compact(self) -> None:
        """Compact committed batches into one partition to speed up reads without changing the view's results.

        Uncommitted batches keep their own partitions so that a retry can still overwrite them.
        """
        self.batches.finish_rewrite()
        batches_df = self.batches.read()
        committed_batches = {_COMPACTED, *self.batches.staging.applied.starting_with()}
        is_uncommitted = in_partitions(
            "batch",
            list(set(partition_values(batches_df, "batch")) - committed_batches),
        )
        compacted_df = self._reduced(batches_df.filter(~is_uncommitted)).withColumn(
            "batch", F.lit(_COMPACTED)
        )
        self.batches.overwrite(
            compacted_df.unionByName(batches_df.filter(is_uncommitted))
        )

    def _reduced(self, df: DataFrame) -> DataFrame:
        return df.sparkSession.sql(self._reduce, rows=df)

    def _publish_view(self) -> DataFrame:
        self.batches.register()
        reduce_sql = self._reduce.format(rows=self.batches.qualified_name)
        return self.batches.database.replace_view(
            self.name, self._present.format(rows=f"({reduce_sql})")
        )
