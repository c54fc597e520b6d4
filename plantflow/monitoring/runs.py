"""Pipeline run status and history, derived only from the stored logs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantflow.storage.lakehouse import Lakehouse

SUCCEEDED = "succeeded"
FAILED = "failed"
UNFINISHED = "unfinished"


def stage_attempts(lakehouse: Lakehouse) -> DataFrame:
    """Return the run log, with an `unfinished` entry for each stage that is still running or was killed."""
    stage_starts = lakehouse.stage_starts.read()
    return stage_starts.join(
        lakehouse.run_log.read(), stage_starts.columns, "full"
    ).fillna({"status": UNFINISHED})


def run_history(lakehouse: Lakehouse) -> DataFrame:
    """Return one row per pipeline run, newest first, with its status, rows written and rule violations.

    `run_no` numbers runs by start time. A run is `succeeded` once the gold stage and every stage started after
    it have succeeded. For other runs, `last_stage` and `last_status` show the latest stage and its status.
    """
    has_succeeded = F.col("status") == SUCCEEDED
    stage_order = F.struct("attempt", "stage_no")
    runs = (
        stage_attempts(lakehouse)
        .groupBy("run_id")
        .agg(
            F.max("environment").alias("environment"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.when(
                F.bool_or(has_succeeded & (F.col("stage") == "gold"))
                & F.max_by(has_succeeded, stage_order),
                SUCCEEDED,
            )
            .otherwise(FAILED)
            .alias("status"),
            F.max("attempt").alias("attempts"),
            F.max_by("stage", stage_order).alias("last_stage"),
            F.max_by("status", stage_order).alias("last_status"),
            *(
                F.max(
                    F.when(
                        has_succeeded & (F.col("stage") == stage), F.col("rows_written")
                    )
                ).alias(f"{stage}_rows")
                for stage in ("bronze", "silver")
            ),
        )
    )
    rule_totals = (
        lakehouse.rule_log.read()
        .groupBy("run_id")
        .agg(
            F.count("*").alias("rules_logged"),
            F.sum("issue_count").alias("total_issues"),
        )
    )
    return (
        runs.join(rule_totals, "run_id", "left")
        .fillna(0, ["rules_logged", "total_issues"])
        .join(lakehouse.run_summary.read().drop("logged_at"), "run_id", "left")
        .select(
            F.row_number().over(Window.orderBy("started_at", "run_id")).alias("run_no"),
            "*",
        )
        .orderBy(F.desc("run_no"))
    )
