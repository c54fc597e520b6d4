"""Read and parse the CSV exports of production runs from offline terminals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.entities import RUNS
from plantflow.functions.parsing import parse_strict_date, parse_strict_integer

OK = "ok"
BAD_VALUE = "bad_value"
MALFORMED = "malformed"

_HEADER = ",".join(RUNS.columns)


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under `path` as one row per line, with the file name and a unique ID."""
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("raw_line"),
    )


def parse_export_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each `raw_line` into typed run columns and a `status`, dropping headers and blank lines.

    Terminals never quote fields, so every comma is a delimiter. A line with the wrong field count is
    marked `MALFORMED` and all its run columns are null. A field that fails to parse becomes null and
    marks the line `BAD_VALUE`. An empty field becomes null without affecting the status.
    """
    fields = F.split("raw_line", ",")
    split_df = lines_df.filter(
        f"trim(raw_line) != '' AND raw_line != '{_HEADER}'"
    ).withColumn("_fields", F.when(F.size(fields) == len(RUNS.columns), fields))
    field_exprs = {
        name: f"nullif(trim(_fields[{index}]), '')"
        for index, name in enumerate(RUNS.columns)
    }
    typed_df = split_df.withColumns(
        {
            name: _typed(F.expr(expr), RUNS.columns[name])
            for name, expr in field_exprs.items()
        }
    )
    has_parse_error = " OR ".join(
        f"({name} IS NULL AND {expr} IS NOT NULL)" for name, expr in field_exprs.items()
    )
    status = (
        F.when(F.isnull("_fields"), MALFORMED)
        .when(F.expr(has_parse_error), BAD_VALUE)
        .otherwise(OK)
    )
    return typed_df.withColumn("status", status).drop("_fields")


def _typed(raw_value: Column, data_type: str) -> Column:
    return (
        parse_strict_date(raw_value)
        if data_type == "date"
        else parse_strict_integer(raw_value, data_type)
    )
