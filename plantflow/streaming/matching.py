"""Join the production run stream with the inspection stream.

A stream-stream join would drop rows that arrive after the watermark and would hold all the
inspections of a continuous run in one task's state. Instead, previously seen rows are stored in a
table partitioned by day, and each micro-batch reads only the partitions within its join window.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantflow.entities import INSPECTIONS, RUNS
from plantflow.functions.dates import explode_date_range
from plantflow.operators.frames import cached, union_all
from plantflow.operators.joins import lookup_join, narrow_parent
from plantflow.operators.sums import count_copies, expand_copies
from plantflow.storage.lakehouse import Lakehouse
from plantflow.storage.tables import TOMBSTONE, in_partitions, partition_values
from plantflow.streaming.landing import Landing

_RUN = ["production_run_id", "run_recorded_at"]
_INSPECTION = ["inspection_id", "defect_count", "inspection_recorded_at"]


class InspectionMatchStream:
    """Matches each run to its inspections recorded within `deadline_hours`.

    Matched pairs and unmatched runs are stored in separate tables. A run is removed from the latter as soon as
    a match arrives, however late. The `run_inspection_matches` view is the union of both.
    """

    def __init__(self, lake: Lakehouse, deadline_hours: int = 48):
        self._deadline = F.expr(
            f"timestampadd(HOUR, {deadline_hours}, run_recorded_at)"
        )
        self._reach_days = -(-deadline_hours // 24)
        self.arrivals = lake.table(
            "run_inspection_arrivals",
            partition_by=["day", "batch_id"],
            schema="is_run boolean, production_run_id bigint, inspection_id bigint, defect_count int, "
            "recorded_at timestamp_ntz, day date, batch_id bigint",
        )
        self.waiting = lake.table(
            "runs_awaiting_inspection",
            partition_by=["day"],
            schema="production_run_id bigint, run_recorded_at timestamp_ntz, day date",
        )
        self.pairs = lake.table(
            "run_inspection_pairs",
            partition_by=["batch_id"],
            schema="production_run_id bigint, run_recorded_at timestamp_ntz, inspection_id bigint, "
            "defect_count int, inspection_recorded_at timestamp_ntz, batch_id bigint",
        )

    def start(self, landing: Landing) -> StreamingQuery:
        spark = self.pairs.spark
        self._publish_view()
        events_df = self.as_arrivals(
            landing.read(spark, RUNS), landing.read(spark, INSPECTIONS)
        )
        return landing.start(events_df, self.pairs, self.apply)

    @staticmethod
    def as_arrivals(runs_df: DataFrame, inspections_df: DataFrame) -> DataFrame:
        """Union runs and inspections so that a single checkpoint tracks both sources."""
        common_columns = (
            "production_run_id",
            "recorded_at",
            "to_date(recorded_at) AS day",
        )
        return union_all(
            [
                runs_df.selectExpr("true AS is_run", *common_columns),
                inspections_df.selectExpr(
                    "false AS is_run", *common_columns, "inspection_id", "defect_count"
                ),
            ]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's matches and unmatched runs, and store its rows for later batches to join with."""
        batch_df = batch_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        day_offsets = [
            timedelta(days=offset)
            for offset in range(-self._reach_days, self._reach_days + 1)
        ]
        window_days = sorted(
            {
                day + offset
                for day in partition_values(batch_df, "day")
                for offset in day_offsets
            }
        )
        is_new = F.col("batch_id") == batch_id
        history_df = self.arrivals.read().filter(
            in_partitions("day", window_days) & (F.col("batch_id") < batch_id)
        )
        candidates_df = narrow_parent(history_df, batch_df, "production_run_id")

        with cached(
            self._pairs(
                candidates_df.unionByName(batch_df).withColumn("is_new", is_new)
            )
        ) as pairs_df:
            # Update the waiting table first so readers never see a run as both matched and unmatched.
            self._update_waiting(
                batch_df.filter("is_run"), pairs_df, f"batch-{batch_id}"
            )
            self.pairs.replace_partition(pairs_df, batch_id=batch_id)
        self.arrivals.replace_partitions(batch_df)

    def read(self) -> DataFrame:
        """Return all matched pairs so far, plus unmatched runs with null inspection columns."""
        return self._publish_view()

    def overdue(self, now: datetime) -> DataFrame:
        """Return unmatched runs whose deadline is before `now`, given in the source's local time."""
        return (
            self.waiting.read()
            .filter(self._deadline < F.lit(now.isoformat()).cast("timestamp_ntz"))
            .select(_RUN)
        )

    def _publish_view(self) -> DataFrame:
        self.pairs.register()
        self.waiting.register()
        return self.pairs.database.replace_view(
            "run_inspection_matches",
            f"SELECT {', '.join(_RUN + _INSPECTION)} FROM {self.pairs.qualified_name} UNION ALL "
            f"SELECT {', '.join(_RUN + ['NULL'] * len(_INSPECTION))} FROM {self.waiting.qualified_name}",
        )

    def _update_waiting(
        self, new_runs_df: DataFrame, pairs_df: DataFrame, batch_name: str
    ) -> None:
        """Insert new runs and delete matched ones, rewriting only the affected day partitions."""
        self.waiting.finish_rewrite()
        if batch_name in self.waiting.staging.applied:
            return
        inserts_df = new_runs_df.selectExpr(
            "production_run_id", "recorded_at AS run_recorded_at", "day"
        )
        deletes_df = pairs_df.selectExpr(
            *_RUN, "to_date(run_recorded_at) AS day", f"true AS {TOMBSTONE}"
        ).distinct()
        affected_days = partition_values(union_all([inserts_df, deletes_df]), "day")
        runs_df = inserts_df.unionByName(
            self.waiting.read().filter(in_partitions("day", affected_days))
        )
        flagged_df = lookup_join(runs_df, deletes_df.drop("day"), _RUN, "left").fillna(
            {TOMBSTONE: False}
        )
        self.waiting.rewrite_partitions(flagged_df, batch_name)

    def _pairs(self, events_df: DataFrame) -> DataFrame:
        """Return the matched pairs in which the run, the inspection or both are new.

        The day is part of the join key, so a repeatedly recorded run is never joined to its
        inspections from days outside the join window.
        """
        runs_df = events_df.filter("is_run").selectExpr(
            "production_run_id",
            "recorded_at AS run_recorded_at",
            "is_new AS run_is_new",
        )
        run_days_df = count_copies(runs_df, runs_df.columns).withColumn(
            "day",
            explode_date_range(F.to_date("run_recorded_at"), F.to_date(self._deadline)),
        )
        inspections_df = events_df.filter("NOT is_run").withColumnRenamed(
            "recorded_at", "inspection_recorded_at"
        )
        within_deadline = F.col("inspection_recorded_at").between(
            F.col("run_recorded_at"), self._deadline
        )
        matched_df = lookup_join(
            inspections_df, run_days_df, ["production_run_id", "day"]
        ).filter(within_deadline)
        return expand_copies(matched_df.filter("is_new OR run_is_new")).select(
            *_RUN, *_INSPECTION
        )
