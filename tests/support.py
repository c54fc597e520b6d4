"""Shared test helpers."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from unittest.mock import patch

import duckdb
import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plantflow.entities import ENTITIES_BY_NAME
from plantflow.operators import joins
from plantflow.session import session_settings
from plantflow.sql import with_shared_ctes
from plantflow.storage.tables import Database, Table

_DUCKDB_TYPES = {"int": "INTEGER", "string": "VARCHAR", "timestamp_ntz": "TIMESTAMP"}


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table in the folder."""
    connection = duckdb.connect()
    for name in ENTITIES_BY_NAME:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and floating-point rounding error."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, folder: str) -> None:
    """Assert that the result has the same schema and rows as the DuckDB query run on the same folder."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        columns = [
            (name, _DUCKDB_TYPES.get(dtype, dtype.upper()))
            for name, dtype in result_df.dtypes
        ]
        assert columns == list(zip(expected.columns, map(str, expected.types)))
        assert_same_rows(result_df, expected.fetchall())


def query_duckdb(folder: str, query: str) -> list[tuple]:
    """Run a DuckDB query that may reference the shared CTEs, such as `production_rows`."""
    with connect_duckdb(folder) as connection:
        return connection.sql(with_shared_ctes(query)).fetchall()


def values(rows: DataFrame, column: str) -> list:
    """Collect a column's values in ascending order, nulls first."""
    collected = [value for (value,) in rows.select(column).collect()]
    return sorted(collected, key=lambda value: (value is not None, value))


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a JVM-backed DataFrame via Arrow, so reading it does not start a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def physical_plan(rows: DataFrame) -> str:
    """Return the formatted physical plan printed by `explain`."""
    with redirect_stdout(StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


@contextmanager
def as_large_tables(spark: SparkSession) -> Iterator[None]:
    """Simulate large tables: disable automatic broadcast joins and sample every row so hot keys are detected."""
    with patch.object(joins, "_SAMPLE_FRACTION", 1.0):
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            yield


def data_files(table: Table) -> set[str]:
    """Return the table's current data files. Rewriting a partition changes its file names."""
    return set(table.read().inputFiles())


def drop_catalog_metadata(database: Database) -> None:
    """Drop the database's catalog entries but keep its files, simulating a restart without a metastore."""
    for table in database.spark.catalog.listTables(database.name):
        if not table.isTemporary:
            database.spark.sql(
                f"DROP {'VIEW' if table.tableType == 'VIEW' else 'TABLE'} {database.name}.{table.name}"
            )


class InjectedFailure(Exception):
    """Raised by tests to simulate a failure."""


@contextmanager
def outage(method: str, table_name: str) -> Iterator[None]:
    """Temporarily patch a `Table` write method to raise `InjectedFailure` for the named table."""
    original_method = getattr(Table, method)

    def inject_failure(table: Table, *args, **kwargs):
        if table.name == table_name:
            raise InjectedFailure(table_name)
        return original_method(table, *args, **kwargs)

    with patch.object(Table, method, inject_failure):
        yield


def _sorted_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        non_floats = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return [
            repr(non_floats),
            [round(value, 6) for value in row if isinstance(value, float)],
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _same_value(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
