"""Compact the small files that repeated appends leave in a table's partitions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantflow.operators.joins import broadcast_if_tiny
from plantflow.storage.scratch import materialize, unique_name
from plantflow.storage.tables import FILE_NUMBER, Table, in_partitions, partition_values


def compact_files(table: Table, target_bytes: int = 128 * 2**20) -> DataFrame:
    """Compact partitions with multiple files smaller than half of `target_bytes`, leaving the data unchanged.

    Returns `files_before` and `files_after` for each partition. Better compression can leave the compacted
    files below the threshold again, so compaction repeats until no partition is eligible.
    """
    if not table.partition_by:
        raise ValueError(f"{table.name} has no partitions; overwrite it instead")
    table.finish_rewrite()
    before_df = after_df = _file_counts(table, target_bytes)
    while not (
        candidates_df := after_df.filter("small_files > 1 AND files > wanted_files")
    ).isEmpty():
        table.rewrite_partitions(
            _assign_file_numbers(table, candidates_df), unique_name("compaction")
        )
        after_df = _file_counts(table, target_bytes)
    counts_df = before_df.selectExpr("_partition", "files AS files_before").join(
        after_df, "_partition"
    )
    return counts_df.selectExpr("_partition.*", "files_before", "files AS files_after")


def _file_counts(table: Table, target_bytes: int) -> DataFrame:
    """Return the total, small and target file counts per partition, without reading any data columns."""
    table.register()
    partition_key = F.struct(*table.partition_by).alias("_partition")
    files_df = table.spark.table(table.qualified_name).select(
        partition_key, "_metadata.file_path", "_metadata.file_size"
    )
    counts_df = (
        files_df.distinct()
        .groupBy("_partition")
        .agg(
            F.count("*").alias("files"),
            F.count_if(2 * F.col("file_size") < target_bytes).alias("small_files"),
            F.ceil(F.sum("file_size") / target_bytes).alias("wanted_files"),
        )
    )
    return materialize(counts_df)


def _assign_file_numbers(table: Table, candidates_df: DataFrame) -> DataFrame:
    """Read the candidate partitions and assign their rows to output file numbers round-robin."""
    df = table.read()
    for column in table.partition_by:
        df = df.filter(
            in_partitions(
                column, partition_values(candidates_df, f"_partition.{column}")
            )
        )
    last_file_number = F.sum("wanted_files").over(Window.orderBy("_partition")) - 1
    plan_df = materialize(
        candidates_df.select(
            "_partition",
            F.col("wanted_files").alias("_files"),
            last_file_number.alias("_last_file"),
        )
    )
    numbered_df = df.withColumn("_serial", F.monotonically_increasing_id())
    joined_df = numbered_df.withColumn(
        "_partition", F.struct(*table.partition_by)
    ).join(broadcast_if_tiny(plan_df), "_partition")
    return joined_df.withColumn(
        FILE_NUMBER, F.expr("int(_last_file - _serial % _files)")
    ).drop(*plan_df.columns, "_serial")
