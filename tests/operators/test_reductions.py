"""Tests for aggregation operators: latest record per key, sums over duplicates, sketches and row counts."""

import pytest

from plantflow.operators.frames import map_in_parallel, row_counts
from plantflow.operators.latest import latest_per_key
from plantflow.operators.sketches import frequent_values, weighted_quantiles
from plantflow.operators.sums import count_copies, expand_copies, join_labels_to_sums
from tests.support import assert_same_rows, create_dataframe


def test_latest_per_key_keeps_entire_row_and_ranks_nulls_lowest(spark):
    rows = [
        (1, 1, "z"),
        (1, 2, None),
        (1, None, "z"),
        (2, 5, "a"),
        (2, 5, "b"),
        (2, 5, "b"),
    ]
    latest_df = latest_per_key(
        create_dataframe(spark, "key int, version int, note string", rows),
        ["key"],
        ["version"],
        "rows",
    )
    assert_same_rows(latest_df, [(1, 2, None, 3), (2, 5, "b", 3)])


def test_expand_and_count_copies_round_trip(spark):
    counts_df = create_dataframe(
        spark,
        "key string, copies bigint",
        [("one", 1), ("a block", 65536), ("more", 131073)],
    )
    assert_same_rows(count_copies(expand_copies(counts_df), ["key"]), counts_df)


def test_joining_labels_to_sums_matches_joining_before_aggregation(spark):
    sums_df = create_dataframe(
        spark, "key int, total bigint", [(1, 10), (2, 20), (3, 30)]
    )
    labels_df = create_dataframe(
        spark,
        "key int, label string, copies bigint",
        [(1, "twice", 2), (2, "a", 1), (2, "b", 1)],
    )
    assert_same_rows(
        join_labels_to_sums(sums_df, labels_df, "key", ["total"]),
        [(1, 20, "twice"), (2, 20, "a"), (2, 20, "b"), (3, 30, None)],
    )


def test_finds_frequent_value_in_high_cardinality_column(spark):
    code_expr = "CASE WHEN id % 2 = 1 THEN NULL WHEN id % 200 = 0 THEN -1 WHEN id % 250 = 2 THEN -2 ELSE id END AS code"
    df = spark.range(0, 40_000, 1, 4).selectExpr(code_expr)
    assert_same_rows(frequent_values(df, "code", 0.01), [(-1, 200, 20_000)])


def test_quantiles_account_for_row_weights(spark):
    df = spark.range(1, 1001).selectExpr(
        "1 AS key", "double(id) AS value", "if(id = 900, 1001, 1L) AS weight"
    )
    (quantiles,) = weighted_quantiles(
        df, ["key"], "value", "weight", {"low": 0.25, "middle": 0.5}
    ).collect()
    assert (quantiles.total_weight, quantiles.middle) == (2000, 900)
    assert quantiles.low == pytest.approx(500, abs=4)


def test_row_counts_include_empty_tables(spark):
    counts_df = row_counts({"it's full": spark.range(3), "empty": spark.range(0)})
    assert_same_rows(counts_df, [("it's full", 3), ("empty", 0)])


def test_all_parallel_actions_finish_before_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        map_in_parallel(
            spark,
            lambda size: results.append(6 // spark.range(size).count()),
            [0, 2, 3],
        )
    assert sorted(results) == [2, 3]
