"""File encoding and compression options for tables and scratch data."""

# Parquet v2 delta-encodes IDs and timestamps, which do not benefit from dictionary encoding.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def write_options(file_format: str) -> dict[str, str]:
    """Return the writer options for `file_format`. Formats other than Parquet use Spark's defaults."""
    return dict(PARQUET_OPTIONS) if file_format.lower() == "parquet" else {}
