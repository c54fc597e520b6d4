"""File-level bronze ingestion of the production runs exported by offline terminals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.entities import EXPORT_LINES, RUNS
from plantflow.layers import DataInput, open_layers
from plantflow.operators.frames import map_in_parallel, union_all
from plantflow.operators.joins import lookup_join
from plantflow.operators.latest import latest_per_key
from plantflow.sources.exports import OK, parse_export_lines
from plantflow.storage.lakehouse import Lakehouse, with_write_timestamp
from plantflow.storage.scratch import materialize, unique_name
from plantflow.storage.tables import TOMBSTONE, Table, in_partitions, partition_values


class RunExports:
    """Bronze tables for parsed and rejected export lines. Rejected lines keep their raw text for repair."""

    def __init__(self, lake: Lakehouse):
        loaded_schema = f"line_id bigint, file_name string, {RUNS.silver_schema}, ingestion_ts timestamp, load_no int"
        self.loaded = lake.table("bronze_run_exports", ["load_no"], loaded_schema)
        rejected_schema = f"{loaded_schema}, raw_line string, status string"
        self.rejected = lake.table(
            "bronze_run_exports_rejected", ["load_no"], rejected_schema
        )
        self._files = lake.table(
            "ops_export_files",
            schema="file_name string, checksum decimal(38, 0), load_no int",
        )

    def load(self, lines: DataFrame) -> None:
        """Ingest new files and replace the rows of files whose checksum has changed.

        Other files are left untouched, whether or not they are redelivered. The file manifest is updated
        last, so retrying an interrupted load reuses its load number and overwrites its partial output.
        """
        known_files = latest_per_key(self._files.read(), ["file_name"], ["load_no"])
        checksum = F.sum(F.xxhash64("raw_line").cast("decimal(38, 0)")).alias(
            "checksum"
        )
        incoming_files = lines.groupBy("file_name").agg(checksum)
        changed_files = materialize(
            incoming_files.join(known_files, ["file_name", "checksum"], "left_anti")
        )
        if changed_files.isEmpty():
            return
        load_no = (known_files.agg(F.max("load_no")).first()[0] or 0) + 1
        outdated_loads = partition_values(
            known_files.join(changed_files, "file_name", "left_semi"), "load_no"
        )
        new_lines = lookup_join(lines, changed_files, ["file_name"], "left_semi")
        parsed_df = materialize(
            with_write_timestamp(parse_export_lines(new_lines), "ingestion_ts")
        )

        def write_table(table: Table) -> None:
            table.replace_partition(
                parsed_df.filter((F.col("status") == OK) == (table is self.loaded)),
                load_no=load_no,
            )
            if outdated_loads:
                stored_df = table.read().filter(
                    in_partitions("load_no", outdated_loads)
                )
                flagged_df = lookup_join(
                    stored_df, changed_files, ["file_name"], "left"
                ).withColumn(TOMBSTONE, F.isnotnull("checksum"))
                table.rewrite_partitions(
                    flagged_df.drop("checksum"), unique_name("redelivery")
                )

        map_in_parallel(lines.sparkSession, write_table, [self.loaded, self.rejected])
        self._files.append(
            changed_files.withColumn("load_no", F.lit(load_no)).coalesce(1)
        )


def bronze_file_ingest(
    spark: SparkSession, data: DataInput, lake: Lakehouse | None = None
) -> DataFrame:
    """Ingest the terminals' run exports and return every stored data line with its parsed values and status."""
    exports = RunExports(lake or Lakehouse.scratch(spark))
    exports.load(open_layers(spark, data).raw(EXPORT_LINES))
    all_lines = union_all(
        [exports.loaded.read().withColumn("status", F.lit(OK)), exports.rejected.read()]
    )
    return all_lines.select("line_id", "file_name", *RUNS.columns, "status")
