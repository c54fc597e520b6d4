"""Sums across joins, pre-aggregated to avoid join fan-out.

Key uniqueness is not enforced, so a join pairs each child row with every duplicate of its parent. The sum
over those pairs equals the children's sum times the number of parent copies. Before the join, children
are therefore summed and parents are deduplicated, keeping their row counts in `copies`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_COPIES_PER_BLOCK = 65536


def sum_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and sum all other columns, keeping their names."""
    return df.groupBy(*keys).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in df.columns if name not in keys)
    )


def count_copies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct values of `columns`, each with its row count in `copies`."""
    return df.groupBy(*columns).agg(F.expr("count(*) AS copies"))


def preaggregate_hot_rows(
    df: DataFrame, keys: Sequence[str], is_hot: Column | None
) -> DataFrame:
    """Compute partial sums by `keys` for the rows matching `is_hot`, or for all rows if it is None.

    Other rows pass through, since shuffling them all would merge only a few. They are sorted by `keys` within
    partitions to compress well in the next shuffle. For best compression, list low-cardinality keys first.
    """
    if is_hot is None:
        return sum_by(df, keys)
    return (
        df.filter(~is_hot)
        .sortWithinPartitions(*keys)
        .unionByName(sum_by(df.filter(is_hot), keys))
    )


def roll_up_to_parent(
    children: DataFrame,
    parent: DataFrame,
    key: str,
    child_cols: Sequence[str],
    parent_cols: Sequence[str],
    is_hot: Column | None = None,
) -> DataFrame:
    """Return partial sums whose totals match the inner join of `children` and `parent` on `key`.

    The result keeps `child_cols` and `parent_cols`; all other non-key columns of `children` are
    measures. Each side is shuffled separately before the join, so adaptive query execution
    knows their actual sizes and can split any remaining skewed key.

    If `is_hot` identifies the hot keys, only their rows need that extra shuffle. All others are shuffled
    once, by `key`, and summed in the task that joins them.
    """

    def preaggregate(df: DataFrame, columns: Sequence[str]) -> DataFrame:
        partial_sums = preaggregate_hot_rows(df, [*columns, key], is_hot)
        return (
            partial_sums
            if is_hot is None
            else sum_by(partial_sums.repartition(key), [key, *columns])
        )

    measure_exprs = [
        f"{name} * copies AS {name}"
        for name in children.columns
        if name not in (key, *child_cols)
    ]
    joined = preaggregate(children, child_cols).join(
        preaggregate(parent.selectExpr(key, *parent_cols, "1L AS copies"), parent_cols),
        key,
    )
    return joined.selectExpr(*child_cols, *parent_cols, *measure_exprs)


def expand_copies(df: DataFrame) -> DataFrame:
    """Repeat each row `copies` times. Very large counts are first split into blocks and distributed across tasks."""
    is_large = F.col("copies") > _COPIES_PER_BLOCK
    blocks = (
        df.filter(is_large)
        .withColumn(
            "_done", F.expr(f"explode(sequence(0, copies - 1, {_COPIES_PER_BLOCK}))")
        )
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, "_done", *df.columns
        )
        .withColumn("copies", F.expr(f"least({_COPIES_PER_BLOCK}, copies - _done)"))
        .drop("_done")
    )
    copy_index = F.expr("explode(sequence(1, copies))")
    return (
        df.filter(~is_large)
        .union(blocks)
        .withColumn("copies", copy_index)
        .drop("copies")
    )


def join_labels_to_sums(
    sums: DataFrame, labels: DataFrame, key: str | list[str], measures: Sequence[str]
) -> DataFrame:
    """Left-join `labels` and scale `measures` by its `copies` column, as if joined before aggregation.

    A key with two labels produces two rows, and a label with two copies doubles the measures.
    """
    return (
        sums.join(labels, key, "left")
        .withColumns(
            {name: F.expr(f"{name} * coalesce(copies, 1)") for name in measures}
        )
        .drop("copies")
    )
