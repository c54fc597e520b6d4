"""End-to-end pipeline orchestration: bronze, silver, gold and an optional warehouse load."""

import logging
import os
from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.config import EXAMPLES, PipelineConfig, load_config
from plantflow.entities import MASTER_DATA
from plantflow.monitoring.runs import FAILED, SUCCEEDED, stage_attempts
from plantflow.operators.frames import single_row
from plantflow.plans.bronze import ingest
from plantflow.plans.feeds import FedLayers, load_feeds
from plantflow.plans.gold import build_gold
from plantflow.plans.incremental import load_increment
from plantflow.plans.retention import archive_activity
from plantflow.plans.silver import build_silver
from plantflow.plans.warehouse import load_warehouse
from plantflow.sources.base import Source
from plantflow.storage.lakehouse import read_run_entries, new_run_id
from plantflow.storage.scratch import scratch_folder, unique_name
from plantflow.storage.tables import Table, stored_row_counts

_logger = logging.getLogger(__name__)


class StageFailed(RuntimeError):
    """A stage failed and downstream stages did not start. Rerun with `run_id` to resume."""

    def __init__(self, run_id: str, stage: str):
        super().__init__(f"stage {stage} of run {run_id} failed")
        self.run_id = run_id
        self.stage = stage


class RunSuperseded(RuntimeError):
    """A run cannot resume because a newer run has overwritten its tables."""


class Medallion:
    """Runs the stages in order under one run id, each reading the tables written by the previous stage.

    All progress is persisted in the log tables, so a new process can resume a run even if the original
    process was killed. If provided, `source` overrides the configured source.
    """

    def __init__(
        self, spark: SparkSession, config: PipelineConfig, source: Source | None = None
    ):
        self.spark = spark
        self.config = config
        self.source = source or config.open_source(spark)
        self.lake = config.open_lakehouse(spark)
        self.layers = FedLayers(self.lake, self.source, config.feeds)

    def run(self, run_id: str | None = None, run_date: date | None = None) -> str:
        """Start a new run, or resume the incomplete stages of `run_id`, and return the run id.

        The retention cutoff is relative to `run_date`, which defaults to today.
        """
        history = (
            stage_attempts(self.lake).filter(F.col("run_id") == run_id).collect()
            if run_id
            else []
        )
        run_id = run_id or new_run_id()
        attempt = 1 + max((entry.attempt for entry in history), default=0)
        completed_stages = {
            entry.stage for entry in history if entry.status == SUCCEEDED
        }
        stages = self._stages(run_id, run_date or date.today())
        if completed_stages and stages.keys() - completed_stages:
            self._require_latest(run_id)
        for stage_no, (stage, stage_fn) in enumerate(stages.items(), start=1):
            if stage not in completed_stages:
                self._run_stage(stage_fn, run_id, attempt, stage_no, stage)
        return run_id

    def log(self, run_id: str) -> DataFrame:
        """Return the run's log entries, one per stage attempt."""
        return read_run_entries(self.lake.run_log, run_id)

    def load_bronze(self, run_date: date) -> list[Table]:
        """Run only the bronze stage: ingest the source and feeds, then archive rows expired as of `run_date`."""
        if self.config.incremental_bronze:
            lag = self.config.commit_lag_minutes
            until = (
                None
                if lag is None
                else datetime.now(UTC).replace(tzinfo=None) - timedelta(minutes=lag)
            )
            tables = ingest(self.source, self.lake, MASTER_DATA) + load_increment(
                self.source, self.lake, until=until
            )
        else:
            tables = ingest(self.source, self.lake)
        tables += load_feeds(self.config.feeds, self.source, self.lake)
        if self.config.retention_days is not None:
            archive_activity(
                self.layers, self.lake, run_date, self.config.retention_days
            )
        return tables

    def _stages(
        self, run_id: str, run_date: date
    ) -> dict[str, Callable[[], list[Table]]]:
        stages = {
            "bronze": lambda: self.load_bronze(run_date),
            "silver": lambda: build_silver(
                self.layers, self.lake, run_id, self.config.quarantine_undecided
            ),
            "gold": lambda: build_gold(self.layers, self.lake, run_id),
        }
        if self.config.warehouse:
            stages["warehouse"] = lambda: load_warehouse(
                self.layers, self.config.open_warehouse(self.spark)
            )
        return stages

    def _require_latest(self, run_id: str) -> None:
        (latest_run_id,) = (
            stage_attempts(self.lake).agg(F.max_by("run_id", "started_at")).first()
        )
        if latest_run_id != run_id:
            raise RunSuperseded(
                f"run {latest_run_id} has written since run {run_id}; start a new run"
            )

    def _run_stage(
        self,
        stage_fn: Callable[[], list[Table]],
        run_id: str,
        attempt: int,
        stage_no: int,
        stage: str,
    ) -> None:
        start_fields = {
            "run_id": run_id,
            "environment": self.config.environment,
            "attempt": attempt,
            "stage_no": stage_no,
            "stage": stage,
            "started_at": datetime.now(UTC),
        }

        def log_result(
            status: str, tables: list[Table] | None = None, error: str | None = None
        ) -> None:
            entry = single_row(
                self.spark,
                **start_fields,
                status=status,
                tables_written=tables and len(tables),
                rows_written=tables
                and stored_row_counts(tables).agg(F.sum("row_count")).scalar(),
                rule_log_rows=read_run_entries(self.lake.rule_log, run_id)
                .agg(F.count("*"))
                .scalar(),
                ended_at=datetime.now(UTC),
                error=error,
            )
            self.lake.run_log.append(entry)
            _logger.info("run %s: %s %s", run_id, stage, status)

        self.lake.stage_starts.append(single_row(self.spark, **start_fields))
        _logger.info("run %s: %s starts, attempt %d", run_id, stage, attempt)
        try:
            tables = stage_fn()
        except Exception as error:
            # Log only the exception type: the message may contain a connection string.
            log_result(FAILED, error=type(error).__name__)
            raise StageFailed(run_id, stage) from error
        log_result(SUCCEEDED, tables)


def scratch_config(
    spark: SparkSession, source_dir: str | os.PathLike
) -> PipelineConfig:
    """Load the bundled folder pipeline config, pointing it at `source_dir` and a new scratch lakehouse."""
    variables = {
        "SOURCE_DIR": os.fspath(source_dir),
        "LAKEHOUSE_NAME": unique_name("scratch_lakehouse"),
        "LAKEHOUSE_DIR": scratch_folder(spark, "lakehouse"),
    }
    return load_config(EXAMPLES / "folder_pipeline.json", variables)


def run_medallion(spark: SparkSession, source_dir: str | os.PathLike) -> DataFrame:
    """Run the bronze, silver and gold stages on a source folder and return the run log."""
    medallion = Medallion(spark, scratch_config(spark, source_dir))
    return medallion.log(medallion.run()).select(
        "stage_no", "stage", "status", "tables_written", "rows_written"
    )
