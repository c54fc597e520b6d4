"""Column expressions and conventions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In Java regexes, whitespace means the space character and the range from tab to carriage return.
WORD_PATTERN = r"\S+"
ROW_COLUMN = "_row"


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def split_words(text: Column) -> Column:
    """Split `text` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words returned by `split_words`."""
    return F.size(split_words(text)).cast("long")


def pack_row(df: DataFrame, **exprs: Column) -> DataFrame:
    """Pack the input columns into a struct alongside `exprs`, avoiding name collisions with temporary columns."""
    return df.select(
        F.struct("*").alias(ROW_COLUMN),
        *(expr.alias(name) for name, expr in exprs.items())
    )


def unpack_row(df: DataFrame, *names: str, **exprs: Column) -> DataFrame:
    """Restore the columns packed by `pack_row`. Result columns replace those of the same name or are appended."""
    result_cols = {name: F.col(name) for name in names} | {
        name: expr.alias(name) for name, expr in exprs.items()
    }
    restored_cols = [
        result_cols.pop(name.lower(), F.col(ROW_COLUMN)[name].alias(name))
        for name in df.schema[ROW_COLUMN].dataType.names
    ]
    return df.select(*restored_cols, *result_cols.values())
