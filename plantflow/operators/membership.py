"""Check whether keys exist in another table, avoiding a shuffle where possible.

A set of integer ids is far smaller as a bitmap than as a table, so it can be broadcast when the table cannot.
The bitmap is exact and sparse, with one row per non-empty block of ids.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.operators.joins import fits_broadcast, lookup_join

_WORDS_PER_BLOCK = 16
_BLOCK = "shiftright({key}, 10)"
_WORD = "int(shiftright({key}, 6) & 15)"
_BIT = "int({key} & 63)"
# Caps the bitmap at 32 MB, enough for up to 268 million ids.
_MAX_BLOCKS = 2**18


def flag_key_exists(
    rows: DataFrame,
    parent: DataFrame,
    key: str,
    flag_col: str,
    sample_from: DataFrame | None = None,
    stored: bool = False,
) -> DataFrame:
    """Add `flag_col`: true if the row's `key` exists in `parent`, otherwise null. Rows are never duplicated.

    A `stored` parent is cheap to read twice, so its bitmap size is estimated first and the bitmap is broadcast
    if small enough. Otherwise this falls back to `lookup_join`, passing on `sample_from`.
    """
    parent_keys = parent.select(key)
    if stored and _should_use_bitmap(rows, parent_keys, key):
        is_bit_set = F.expr(f"bit_get(_words[{_WORD}], {_BIT}) = 1".format(key=key))
        with_block_id = rows.withColumn("_block", F.expr(_BLOCK.format(key=key)))
        joined = with_block_id.join(
            F.broadcast(_build_bitmap(parent_keys, key)), "_block", "left"
        )
        return joined.withColumn(flag_col, F.when(is_bit_set, True)).drop(
            "_block", "_words"
        )
    return lookup_join(
        rows,
        parent_keys.distinct().withColumn(flag_col, F.lit(True)),
        [key],
        "left",
        sample_from,
    )


def _should_use_bitmap(rows: DataFrame, parent_keys: DataFrame, key: str) -> bool:
    if not all(
        (key, "bigint") in df.dtypes for df in (rows, parent_keys)
    ) or fits_broadcast(parent_keys):
        return False
    (num_blocks,) = parent_keys.agg(
        F.approx_count_distinct(F.expr(_BLOCK.format(key=key)))
    ).first()
    return num_blocks <= _MAX_BLOCKS


def _build_bitmap(parent_keys: DataFrame, key: str) -> DataFrame:
    templates = (
        f"{_BLOCK} AS _block",
        f"{_WORD} AS word",
        f"shiftleft(1L, {_BIT}) AS bit",
    )
    bits = parent_keys.dropna().selectExpr(
        *(template.format(key=key) for template in templates)
    )
    word_exprs = ", ".join(
        f"bit_or(if(word = {word}, bit, 0))" for word in range(_WORDS_PER_BLOCK)
    )
    return bits.groupBy("_block").agg(F.expr(f"array({word_exprs}) AS _words"))
