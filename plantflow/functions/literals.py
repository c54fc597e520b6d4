"""Spark SQL literal and identifier formatting, for statements that cannot be parameterized."""

from datetime import date, datetime

SqlValue = str | int | date | datetime | None


def sql_literal(value: SqlValue) -> str:
    """Format `value` as a SQL literal. Datetimes are written without time zone conversion."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, int):
        return str(value)
    raise TypeError(f"cannot write a {type(value).__name__} as a literal")


def sql_name(name: str) -> str:
    """Quote a column name with backticks so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"
