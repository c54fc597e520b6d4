"""Streaming file sources for the landing zone, with trigger and checkpoint setup."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from plantflow.entities import Entity
from plantflow.storage.scratch import unique_name
from plantflow.storage.staging import MarkerFiles
from plantflow.storage.tables import Table


class CheckpointLost(RuntimeError):
    """Raised when the checkpoint of the stream that populated a table is missing.

    A new query would restart its batch IDs at zero, and the table would treat those batches as replays.
    """


@dataclass(frozen=True)
class Landing:
    """A directory of incoming Parquet files, with one subdirectory per table.

    Each micro-batch reads at most `max_batch_bytes`, so a backlog is processed incrementally. With a
    trigger `interval` such as "1 minute", the query keeps running. Without one, it processes the
    available files and stops, and the next start resumes from the checkpoint.
    """

    location: str
    interval: str | None = None
    max_batch_bytes: int = 64 * 2**30

    def folder(self, entity: Entity) -> str:
        return f"{self.location.rstrip('/')}/{entity.name}"

    def read(self, spark: SparkSession, entity: Entity) -> DataFrame:
        reader = spark.readStream.schema(entity.source_schema)
        return reader.option("maxBytesPerTrigger", self.max_batch_bytes).parquet(
            self.folder(entity)
        )

    def writer(self, stream_df: DataFrame, target: Table) -> DataStreamWriter:
        """Return a writer that checkpoints under the target's database, keeping table and checkpoint together."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint = f"{target.database.location}/checkpoints/{target.name}"
        _bind_checkpoint(target, checkpoint)
        return stream_df.writeStream.trigger(**trigger).option(
            "checkpointLocation", checkpoint
        )

    def start(
        self,
        stream_df: DataFrame,
        target: Table,
        batch_fn: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Run `batch_fn` on every micro-batch. After a restart, the last batch may be replayed with the same ID."""
        return self.writer(stream_df, target).foreachBatch(batch_fn).start()


def _bind_checkpoint(target: Table, checkpoint: str) -> None:
    """Write a shared stream ID marker for the table and checkpoint on first start, and verify it on later starts."""
    checkpoint_markers = MarkerFiles(target.spark, checkpoint)
    table_markers = MarkerFiles(
        target.spark, f"{target.database.location}/streams/{target.name}"
    )
    stream_ids = table_markers.starting_with()
    if not stream_ids:
        stream_id = unique_name("stream")
        checkpoint_markers.add(stream_id)
        table_markers.add(stream_id)
    elif stream_ids[0] not in checkpoint_markers:
        raise CheckpointLost(
            f"restore {checkpoint}, or stream into another table than {target.qualified_name}"
        )
