"""A manufacturing lakehouse on PySpark: ingestion, validation, reporting and monitoring."""

__version__ = "0.1.0"
