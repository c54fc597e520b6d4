"""Staging area for crash-safe rewrites of partitions that are derived from their own existing data.

A failure while Spark replaces a partition's files could lose that partition. The new rows are therefore
staged and marked complete first, so the overwrite can be retried from the staged copy until it succeeds.
"""

from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from plantflow.jvm import create_marker, glob_file_names, path_exists
from plantflow.storage.encoding import PARQUET_OPTIONS


@dataclass(frozen=True)
class MarkerFiles:
    """A set of names persisted as empty marker files in one directory."""

    spark: SparkSession
    folder: str

    def add(self, name: str) -> None:
        create_marker(self.spark, self._path(name))

    def __contains__(self, name: str) -> bool:
        return path_exists(self.spark, self._path(name))

    def starting_with(self, prefix: str = "") -> list[str]:
        return [
            unquote(file.removeprefix("_mark_"))
            for file in glob_file_names(self.spark, f"{self._path(prefix)}*")
        ]

    def _path(self, name: str) -> str:
        return f"{self.folder}/_mark_{quote(name, safe='')}"


class Staging:
    """A table's staging area, with markers for fully staged (`complete`) and committed (`applied`) writes."""

    def __init__(self, spark: SparkSession, staging_dir: str):
        self._spark = spark
        self._rows = f"{staging_dir}/staged"
        self.complete = MarkerFiles(spark, self._rows)
        self.applied = MarkerFiles(spark, f"{staging_dir}/applied")

    def write(self, df: DataFrame) -> DataFrame:
        """Overwrite the staged data with `df`, clearing the completion marker, and return the staged copy."""
        df.write.mode("overwrite").options(**PARQUET_OPTIONS).parquet(self._rows)
        return self._spark.read.schema(df.schema).parquet(self._rows)

    def pending(self) -> dict[str, DataFrame]:
        """Return staged data that is complete but not yet applied, keyed by marker name."""
        pending_names = [
            name for name in self.complete.starting_with() if name not in self.applied
        ]
        return {name: self._spark.read.parquet(self._rows) for name in pending_names}
