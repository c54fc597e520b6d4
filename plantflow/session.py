"""Spark session configuration tuned for these jobs. Results do not depend on these settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Concurrent writers let a task skip the pre-write sort when it writes to only a few partitions.
UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "4"}
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Preserve parallelism for small writes with many partitions, where file creation dominates the cost.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    **UNSORTED_WRITES,
    # Prefer shuffled hash join over sort-merge join when runtime statistics show the partitions fit in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Above 2000 partitions Spark averages block sizes, which would hide skew from adaptive execution.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A pipeline run overflows the default 100-entry codegen cache and would recompile most classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The jobs run unattended, so the Spark UI is disabled by default.
    "spark.ui.enabled": "false",
}
# In local mode, listing partitions on the driver is faster than launching a listing job.
_LOCAL_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.sql.hive.gatherFastStats": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `settings` override the recommended defaults."""
    local_settings = (
        _LOCAL_SETTINGS if master and master.partition("[")[0] == "local" else {}
    )
    builder = SparkSession.builder.appName("plantflow").config(
        map=RECOMMENDED_SETTINGS | local_settings | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings. Streaming queries started inside the block retain the overrides."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
