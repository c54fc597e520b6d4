"""Helpers for combining and caching DataFrames and running Spark actions in parallel."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.functions.literals import sql_literal
from plantflow.session import session_settings

Item = TypeVar("Item")
Result = TypeVar("Result")

# Without this, a cached result keeps all its shuffle partitions, however little data it holds.
_CACHE_COALESCE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}
_SETTINGS_LOCK = Lock()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def single_row(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single row of literals in the JVM, so that writing it starts no Python worker."""
    return (
        spark.sql("SELECT 1")
        .select()
        .withColumns({name: F.lit(value) for name, value in values.items()})
    )


def union_with_label(
    dfs: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union DataFrames, prepending a `label_col` column that identifies each row's source."""
    return union_all(
        df.selectExpr(f"{sql_literal(name)} AS {label_col}", "*")
        for name, df in dfs.items()
    )


def row_counts(dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return `table_name` and `row_count` for every DataFrame, including empty ones.

    All DataFrames are counted in one stage, without reading any of their columns.
    """
    source_ids = union_all(
        df.selectExpr(f"{index} AS origin") for index, df in enumerate(dfs.values())
    )
    count_exprs = ", ".join(
        f"{sql_literal(name)}, count_if(origin = {index})"
        for index, name in enumerate(dfs)
    )
    return source_ids.selectExpr(f"map({count_exprs}) AS counts").selectExpr(
        "explode(counts) AS (table_name, row_count)"
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within the `with` block. Lineage is kept, so a lost executor only costs a recompute."""
    with _SETTINGS_LOCK, session_settings(rows.sparkSession, _CACHE_COALESCE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def map_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle.

    Waits for all actions to finish before raising the first failure, if any.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run different steps in parallel and return their results in the order given."""
    return map_in_parallel(spark, lambda step: step(), steps)
