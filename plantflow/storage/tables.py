"""Named tables in the Spark catalog, each stored in directories under its database's location.

Storage is the source of truth. If a table or its latest version is missing from the catalog, e.g. after a
restart without a metastore, it is re-registered on first use.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from threading import RLock
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantflow.functions.literals import SqlValue, sql_literal, sql_name
from plantflow.jvm import absolute_path, create_folder, glob_file_names, path_exists
from plantflow.operators.frames import map_in_parallel, row_counts
from plantflow.session import UNSORTED_WRITES, session_settings
from plantflow.storage.encoding import write_options
from plantflow.storage.scratch import scratch_folder, unique_name
from plantflow.storage.staging import Staging
from plantflow.storage.versions import Version, Versions

# Optional control columns for a partition rewrite: the row's delete marker and its output file number.
TOMBSTONE = "_gone"
FILE_NUMBER = "_file_number"

_VERSION_PROPERTY = "'plantflow.version'"


class Database:
    """A catalog namespace, created if it is missing. Its tables are external, so dropping one leaves its files."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        table_format: str = "parquet",
    ):
        self.spark = spark
        self.name = name
        self.location = absolute_path(spark, location)
        self.table_format = table_format
        self.write_options = write_options(table_format)
        self.catalog_locks: dict[str, RLock] = defaultdict(RLock)
        # Cache each table's last known catalog version to avoid repeated lookups.
        self.seen_versions: dict[str, int] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {sql_literal(self.location)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty database in shared scratch space, for jobs with no configured destination."""
        label = cls.__name__.lower()
        return cls(spark, unique_name(f"scratch_{label}"), scratch_folder(spark, label))

    def table(
        self, name: str, partition_by: Sequence[str] = (), schema: str | None = None
    ) -> "Table":
        """Return a handle to a table, which need not exist yet."""
        return Table(self, name, tuple(partition_by), schema)

    def replace_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a view from `query` and return it as a DataFrame."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name}.{name} AS {query}")
        return self.spark.table(f"{self.name}.{name}")

    def read_folder(self, folder: str, schema: StructType | str) -> DataFrame:
        """Read a directory under this database's location, whether or not a table points to it."""
        return (
            self.spark.read.format(self.table_format)
            .schema(schema)
            .load(f"{self.location}/{folder}")
        )


@dataclass(frozen=True)
class Table:
    """A handle to a table. With a declared `schema`, the table reads as empty until the first write.

    Concurrent inserts would share a temporary directory, so a lock serializes writes through the same handle.
    """

    database: Database
    name: str
    partition_by: tuple[str, ...] = ()
    schema: str | None = None
    _turn: RLock = field(default_factory=RLock, init=False, repr=False, compare=False)

    @property
    def spark(self) -> SparkSession:
        return self.database.spark

    @property
    def qualified_name(self) -> str:
        return f"{self.database.name}.{self.name}"

    @property
    def versions(self) -> Versions:
        return Versions(self.spark, self.database.location, self.name)

    @property
    def staging(self) -> Staging:
        return Staging(self.spark, f"{self.database.location}/merges/{self.name}")

    def exists(self) -> bool:
        """Return whether the table exists in the catalog or in storage."""
        return (
            self._is_registered()
            or self.versions.latest() > 0
            or path_exists(self.spark, self._first_folder)
        )

    def read(self) -> DataFrame:
        """Read the table. Call again after a write, as existing DataFrames keep a stale file listing."""
        self.register()
        df = self.spark.table(self.qualified_name)
        return (
            df.selectExpr(*StructType.fromDDL(self.schema).names) if self.schema else df
        )

    def refresh(self) -> None:
        """Invalidate the session's cached file listing, which goes stale after an external write."""
        if self._is_registered():
            self.spark.catalog.refreshTable(self.qualified_name)

    def register(self, schema: StructType | None = None) -> None:
        """Register the table in the catalog using its stored state, its declared schema, or `schema`."""
        with self.database.catalog_locks[self.name]:
            if version_number := self.versions.latest():
                if not self._is_registered_as(version_number):
                    self._point_to(version_number)
                self.database.seen_versions[self.name] = version_number
            elif not self._is_registered():
                self._register_first_folder(schema)

    def overwrite(self, rows: DataFrame, shuffle: bool = True) -> DataFrame:
        """Atomically overwrite the table's data and schema, and return the stored rows.

        Disable `shuffle` if each table partition is already concentrated in a few tasks.
        """
        if not set(self.partition_by) <= set(rows.columns):
            raise ValueError(
                f"{self.name} is partitioned by {self.partition_by}, which the rows lack"
            )
        self.publish(
            self.write_unpublished(
                self._gathered(rows) if shuffle else rows, self.partition_by
            ),
            rows.schema,
        )
        return self.spark.table(self.qualified_name).selectExpr(
            *map(sql_name, rows.columns)
        )

    def write_unpublished(self, rows: DataFrame, partition_by: Sequence[str]) -> str:
        """Write `rows` to a new directory under the database's location, invisible to readers until published."""
        folder = self.versions.new_folder()
        writer = rows.write.format(self.database.table_format).partitionBy(
            *partition_by
        )
        writer.options(**self.database.write_options).save(
            f"{self.database.location}/{folder}"
        )
        return folder

    def publish(self, folder: str, schema: StructType) -> None:
        """Commit an already written directory as the table's new version, with the given `schema`.

        Any interrupted rewrite is completed on the old version first, or the next write would apply it to the new one.
        """
        with self._writing():
            self._put_in_force(folder, schema)

    def append(self, rows: DataFrame) -> None:
        """Append rows, resolving columns by name."""
        with self._writing():
            self._insert(self._gathered(rows), overwrite=False)

    def replace_partitions(self, rows: DataFrame, shuffle: bool = True) -> None:
        """Overwrite only the partitions present in `rows` (dynamic partition overwrite).

        Disable `shuffle` if each task already holds only a few table partitions.
        """
        with self._writing():
            self._insert(self._gathered(rows) if shuffle else rows, overwrite=True)

    def replace_partition(self, rows: DataFrame, **partition_spec: SqlValue) -> None:
        """Overwrite a single partition with `rows`, so that retries are idempotent."""
        with self._writing():
            self._fill_partition(rows, partition_spec)

    def rewrite_partitions(
        self,
        rows: DataFrame,
        name: str,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite partitions with `rows` derived from them, staging the rows first so a crash loses no data.

        Rows flagged with `TOMBSTONE` are deleted. `validate` receives all staged rows and may raise to abort the
        rewrite. If the rewrite is interrupted after validation, the next write to the table completes it.
        """
        with self._writing():
            staged_df = self.staging.write(rows)
            if validate:
                validate(staged_df)
            self.staging.complete.add(name)
            self.apply_staged(name, staged_df)

    def finish_rewrite(self) -> None:
        """Complete an interrupted rewrite. Call this before computing the next one from the table."""
        for name, staged_df in self.staging.pending().items():
            self.apply_staged(name, staged_df)

    def apply_staged(self, name: str, staged_df: DataFrame) -> None:
        """Overwrite the stored partitions with the staged ones. This operation is idempotent."""
        retained_df = (
            staged_df.filter(f"NOT {TOMBSTONE}")
            if TOMBSTONE in staged_df.columns
            else staged_df
        )
        if FILE_NUMBER in staged_df.columns:
            output_df = retained_df.repartitionById(
                retained_df.agg(F.max(FILE_NUMBER)).first()[0] + 1, FILE_NUMBER
            )
            # Each task writes a single file, and sorting by partition would buffer all of its rows in memory.
            with session_settings(staged_df.sparkSession, UNSORTED_WRITES):
                self._insert(output_df.drop(TOMBSTONE, FILE_NUMBER), overwrite=True)
        else:
            self._insert(self._gathered(retained_df).drop(TOMBSTONE), overwrite=True)
        if TOMBSTONE in staged_df.columns:
            empty_partitions_df = (
                staged_df.groupBy(*self.partition_by)
                .agg(F.every(TOMBSTONE).alias(TOMBSTONE))
                .filter(TOMBSTONE)
                .drop(TOMBSTONE)
            )
            for partition in empty_partitions_df.collect():
                self._fill_partition(staged_df.limit(0), partition.asDict())
        self.staging.applied.add(name)

    @contextmanager
    def _writing(self) -> Iterator[None]:
        with self._turn:
            self.finish_rewrite()
            yield

    def _put_in_force(self, folder: str, schema: StructType) -> None:
        create_folder(self.spark, f"{self.database.location}/{folder}")
        self.versions.publish(
            Version(folder, schema.toNullable().toDDL(), list(self.partition_by))
        )
        self.register()

    def _insert(self, rows: DataFrame, overwrite: bool) -> None:
        rows.selectExpr(*self._stored_columns(rows)).write.insertInto(
            self.qualified_name, overwrite
        )
        # A micro-batch writes through its own session, which leaves this session's file listing stale.
        self.spark.catalog.refreshTable(self.qualified_name)

    def _fill_partition(
        self, rows: DataFrame, partition_spec: Mapping[str, SqlValue]
    ) -> None:
        columns = self._stored_columns(
            rows.withColumns(
                {name: F.lit(value) for name, value in partition_spec.items()}
            )
        )
        partition_clause = ", ".join(
            f"{name} = {sql_literal(value)}" for name, value in partition_spec.items()
        )
        session = rows.sparkSession
        view = unique_name("rows")
        rows.selectExpr(*columns[: -len(partition_spec)]).createTempView(view)
        try:
            session.sql(
                f"INSERT OVERWRITE {self.qualified_name} PARTITION ({partition_clause}) TABLE {view}"
            )
        finally:
            session.catalog.dropTempView(view)
        self.spark.catalog.refreshTable(self.qualified_name)

    def _stored_columns(self, rows: DataFrame) -> list[str]:
        """Return the quoted column names, partition columns last. A new table takes its schema from `rows`."""
        self.register(rows.schema)
        columns = self.spark.table(self.qualified_name).columns
        # Without this check, a partition overwrite could overwrite the whole table.
        self._require_partitions(columns[len(columns) - len(self.partition_by) :])
        return [sql_name(name) for name in columns]

    def _require_partitions(self, partition_columns: Sequence[str]) -> None:
        if self.partition_by not in ((), tuple(partition_columns)):
            raise ValueError(
                f"{self.name} is not partitioned by {', '.join(self.partition_by)}"
            )

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to avoid small files and split skewed partitions across tasks."""
        return rows.hint("rebalance", *self.partition_by) if self.partition_by else rows

    @property
    def _first_folder(self) -> str:
        """The table's data directory until its first full overwrite."""
        return f"{self.database.location}/{self.name}"

    def _register_first_folder(self, schema: StructType | None) -> None:
        catalog = self.spark.catalog
        has_partitions = self._has_stored_partitions()
        if self.schema:
            # Spark logs a stack trace each time it reads an external table whose directory does not exist.
            create_folder(self.spark, self._first_folder)
            self._create(
                self.qualified_name,
                Version(self.name, self.schema, list(self.partition_by)),
                0,
            )
            if has_partitions:
                catalog.recoverPartitions(self.qualified_name)
        elif schema:
            # Persist an undeclared schema, because an empty table has no files to infer it from.
            self._put_in_force(self.name, schema)
        elif path_exists(self.spark, self._first_folder):
            catalog.createTable(
                self.qualified_name,
                self._first_folder,
                self.database.table_format,
                partitionOverwriteMode="dynamic",
            )
            if any(
                column.isPartition
                for column in catalog.listColumns(self.qualified_name)
            ):
                catalog.recoverPartitions(self.qualified_name)

    def _point_to(self, version_number: int) -> None:
        version = self.versions.get(version_number)
        self._require_partitions(version.partition_by)
        drop_sql = f"DROP TABLE IF EXISTS {self.qualified_name}"
        if not version.partition_by:
            self.spark.sql(drop_sql)
            self._create(self.qualified_name, version, version_number)
            return
        # The table reads as empty until its partitions are recovered, so use a temporary name until then.
        temp_table = f"{self.database.name}.{unique_name('incoming')}"
        self._create(temp_table, version, version_number)
        self.spark.catalog.recoverPartitions(temp_table)
        self.spark.sql(drop_sql)
        self.spark.sql(f"ALTER TABLE {temp_table} RENAME TO {self.qualified_name}")

    def _create(
        self, qualified_name: str, version: Version, version_number: int
    ) -> None:
        partition_clause = (
            f"PARTITIONED BY ({', '.join(version.partition_by)})"
            if version.partition_by
            else ""
        )
        options = {"partitionOverwriteMode": "dynamic", **self.database.write_options}
        options_sql = ", ".join(
            f"{sql_literal(name)} = {sql_literal(value)}"
            for name, value in options.items()
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified_name} ({version.schema}) USING {self.database.table_format} "
            f"OPTIONS ({options_sql}) {partition_clause} "
            f"LOCATION {sql_literal(f'{self.database.location}/{version.folder}')} "
            f"TBLPROPERTIES ({_VERSION_PROPERTY} = '{version_number}')"
        )

    def _has_stored_partitions(self) -> bool:
        """Return whether partition directories exist. Raise on a mismatched layout, which would read as empty."""
        entries = []
        for depth, column in enumerate(self.partition_by, start=1):
            entries = glob_file_names(
                self.spark, self._first_folder + "/[!_.]*" * depth
            )
            if not all(entry.startswith(f"{column}=") for entry in entries):
                raise ValueError(
                    f"{self._first_folder} holds a table that is not partitioned by {column}"
                )
        return bool(entries)

    def _is_registered_as(self, version_number: int) -> bool:
        if not self._is_registered():
            return False
        if self.database.seen_versions.get(self.name) == version_number:
            return True
        (property_row,) = self.spark.sql(
            f"SHOW TBLPROPERTIES {self.qualified_name} ({_VERSION_PROPERTY})"
        ).collect()
        return property_row.value == str(version_number)

    def _is_registered(self) -> bool:
        return self.spark.catalog.tableExists(self.qualified_name)


def overwrite_all(
    dfs_by_table: Mapping[Table, DataFrame], shuffle: bool = True
) -> list[Table]:
    """Overwrite several tables in parallel."""
    tables = list(dfs_by_table)
    map_in_parallel(
        tables[0].spark,
        lambda table: table.overwrite(dfs_by_table[table], shuffle),
        tables,
    )
    return tables


def stored_row_counts(tables: Sequence[Table]) -> DataFrame:
    """Return the `table_name` and `row_count` of each stored table."""
    return row_counts({table.name: table.read() for table in tables})


def partition_values(rows: DataFrame, column: str) -> list[SqlValue]:
    """Collect the distinct values of a partition column. There is at most one per partition directory."""
    return [value for (value,) in rows.select(column).distinct().collect()]


def in_partitions(column: str, values: Sequence[SqlValue]) -> Column:
    """Build a null-safe filter on partition values that allows partition pruning."""
    values_sql = ", ".join(sql_literal(value) for value in values if value is not None)
    predicates = [f"{column} IN ({values_sql})"] if values_sql else []
    if None in values:
        predicates.append(f"{column} IS NULL")
    return F.expr(" OR ".join(predicates) or "false")
