"""The lakehouse database: bronze, silver and gold tables plus the operational logs."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.storage.tables import Database, Table


@dataclass(frozen=True)
class LogNames:
    """Table names for the operational logs."""

    run_log: str = "ops_run_log"
    stage_starts: str = "ops_stage_starts"
    rule_log: str = "dq_issues_log"
    run_summary: str = "pipeline_run_summary"
    watermarks: str = "ops_watermark"
    metrics: str = "ops_table_metrics"
    archive_log: str = "ops_archive_log"


class Lakehouse(Database):
    """A database with log tables. Logs are append-only, except that a retry overwrites its own entries."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        table_format: str = "parquet",
        log_names: LogNames = LogNames(),
    ):
        super().__init__(spark, name, location, table_format)
        self.run_log = self.table(
            log_names.run_log,
            schema="run_id string, environment string, attempt int, stage_no int, stage string, "
            "status string, tables_written int, rows_written bigint, rule_log_rows bigint, "
            "started_at timestamp, ended_at timestamp, error string",
        )
        self.stage_starts = self.table(
            log_names.stage_starts,
            schema="run_id string, environment string, attempt int, stage_no int, stage string, started_at timestamp",
        )
        self.rule_log = self.table(
            log_names.rule_log,
            partition_by=["run_id", "table_name"],
            schema="run_id string, table_name string, rule_name string, issue_count bigint, "
            "logged_at timestamp",
        )
        self.run_summary = self.table(
            log_names.run_summary,
            partition_by=["run_id"],
            schema="run_id string, gold_production_rows bigint, gold_quality_rows bigint, "
            "gold_inventory_rows bigint, logged_at timestamp",
        )
        self.watermarks = self.table(
            log_names.watermarks,
            schema="table_name string, load_no int, rows_loaded bigint, bronze_rows bigint, "
            "watermark timestamp_ntz, logged_at timestamp",
        )
        self.metrics = self.table(
            log_names.metrics,
            partition_by=["run_id"],
            schema="run_id string, table_name string, column_name string, row_count bigint, "
            "null_count bigint, min_value string, max_value string, logged_at timestamp",
        )
        self.archive_log = self.table(
            log_names.archive_log,
            partition_by=["table_name", "move_no"],
            schema="table_name string, move_no int, day date, row_count bigint, logged_at timestamp",
        )


def new_run_id() -> str:
    return str(uuid.uuid4())


def with_write_timestamp(df: DataFrame, column: str) -> DataFrame:
    """Add the write timestamp as `column`, with the same value in every row."""
    return df.withColumn(column, F.current_timestamp())


def write_log(
    log_table: Table, entries_df: DataFrame, run_id: str, **partition_spec: str
) -> None:
    """Write a run's log entries, overwriting any from a previous attempt."""
    log_table.replace_partition(
        with_write_timestamp(entries_df, "logged_at"), run_id=run_id, **partition_spec
    )


def read_run_entries(log_table: Table, run_id: str) -> DataFrame:
    return log_table.read().filter(F.col("run_id") == run_id)
