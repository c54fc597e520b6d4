"""Table versioning for atomic full overwrites.

Each overwrite is written to its own directory and committed by a small numbered manifest file that points to
it, so a failed write leaves the previous version current.
"""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from plantflow.jvm import create_file, glob_file_names, read_file
from plantflow.storage.scratch import unique_name


@dataclass(frozen=True)
class Version:
    """A version's directory, relative to the database's location, and the columns it exposes from its files."""

    folder: str
    schema: str
    partition_by: list[str]


@dataclass(frozen=True)
class Versions:
    """The version history of one table, numbered from 1."""

    spark: SparkSession
    database_location: str
    table_name: str

    def new_folder(self) -> str:
        """Return a unique directory path for a new write, relative to the database's location."""
        return f"versions/{self.table_name}/{unique_name('rows')}"

    def latest(self) -> int:
        """Return the current version number, or 0 if no version has been published."""
        file_names = glob_file_names(self.spark, self._file("[0-9]*"))
        return max((int(name.removesuffix(".json")) for name in file_names), default=0)

    def get(self, version_number: int) -> Version:
        return Version(**json.loads(read_file(self.spark, self._file(version_number))))

    def publish(self, version: Version) -> None:
        """Commit a fully written version as the current one."""
        create_file(
            self.spark, self._file(self.latest() + 1), json.dumps(asdict(version))
        )

    def _file(self, version_number: int | str) -> str:
        return (
            f"{self.database_location}/versions/{self.table_name}/{version_number}.json"
        )


def unused_folders(spark: SparkSession, database_location: str) -> list[str]:
    """List the directories of superseded versions and of failed or unfinished writes, without deleting them."""
    all_folders, active_folders = [], set()
    for table_name in glob_file_names(spark, f"{database_location}/versions/*"):
        folders = glob_file_names(
            spark, f"{database_location}/versions/{table_name}/rows_*"
        )
        all_folders += [f"versions/{table_name}/{folder}" for folder in folders]
        versions = Versions(spark, database_location, table_name)
        if version_number := versions.latest():
            active_folders.add(
                "/".join(versions.get(version_number).folder.split("/")[:3])
            )
            # Rows appended before the first full overwrite are in a directory named after the table.
            all_folders += glob_file_names(spark, f"{database_location}/{table_name}")
    return [
        f"{database_location}/{folder}"
        for folder in sorted(all_folders)
        if folder not in active_folders
    ]
