"""File-based source for extracts of operational tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from plantflow.entities import Entity


@dataclass(frozen=True)
class FolderSource:
    """Reads from a folder with one file or directory per table, such as `workorders.parquet`.

    If `declared_schema` is set, the entity's source schema is applied on read, which avoids a
    schema inference job. Otherwise the schema is inferred from the files.
    """

    spark: SparkSession
    location: str
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    declared_schema: bool = False

    def read(self, entity: Entity) -> DataFrame:
        reader = self.spark.read.format(self.file_format).options(**self.options)
        if self.declared_schema:
            reader = reader.schema(entity.source_schema)
        return reader.load(
            f"{self.location.rstrip('/')}/{entity.name}.{self.file_format}"
        )
