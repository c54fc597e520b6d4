from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from plantflow.operators import joins
from plantflow.operators.joins import (
    broadcast_if_tiny,
    semi_join_parent,
    lookup_join,
    narrow_parent,
)
from plantflow.session import session_settings
from tests.support import assert_same_rows, physical_plan, create_dataframe, values


@pytest.fixture
def children(spark):
    """Skewed child table: half of the rows have key 0, and a few have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 101 != 0 THEN id END AS key"
    return spark.range(0, 4000, 1, 32).selectExpr("id", key_expr)


@pytest.fixture
def parents(spark):
    return spark.range(3000).selectExpr("if(id = 2, 0, id) AS key", "id * 10 AS label")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(children, parents, large_tables, how):
    salted_df = lookup_join(children, parents, ["key"], how)
    assert "_salt" in physical_plan(salted_df)
    assert_same_rows(salted_df, children.join(parents, "key", how))


def test_hot_key_is_distributed_across_partitions(children, parents, large_tables):
    def get_max_partition_rows(joined_df):
        return max(values(joined_df.groupBy(F.spark_partition_id()).count(), "count"))

    parent_keys_df = parents.select("key").distinct()
    assert get_max_partition_rows(children.join(parent_keys_df, "key")) > 2000
    assert get_max_partition_rows(lookup_join(children, parent_keys_df, ["key"])) < 1000


def test_sampling_runs_once_per_table_and_finds_all_hot_keys(
    spark, parents, large_tables
):
    df = spark.range(6000).selectExpr("id % 1500 AS key")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        with patch.object(
            joins, "_hot_key_hashes", wraps=joins._hot_key_hashes
        ) as sampling_spy:
            for left_df in (df, df.filter("key > 5")):
                lookup_join(left_df, parents, ["key"], sample_from=df)
    assert sampling_spy.call_count == 1 and [
        len(hashes) for hashes in joins._hot_keys[df].values()
    ] == [1500]


def test_uniformly_distributed_keys_are_not_salted(spark, parents, large_tables):
    assert "_salt" not in physical_plan(
        lookup_join(spark.range(4000).toDF("key"), parents, ["key"])
    )


def test_small_lookup_is_broadcast_without_salting(children, parents):
    plan = physical_plan(lookup_join(children, parents, ["key"]))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_lookup_join_rejects_full_outer_join(children, parents):
    with pytest.raises(ValueError, match="full"):
        lookup_join(children, parents, ["key"], "full")


def test_semi_join_does_not_duplicate_rows_or_match_null_keys(spark):
    child_df = create_dataframe(
        spark, "name string, key int", [("a", 1), ("b", 2), ("c", None)]
    )
    parent_df = create_dataframe(spark, "key int", [(1,), (1,), (None,)])
    assert_same_rows(semi_join_parent(child_df, parent_df, "key"), [("a", 1)])


def test_prefilters_parent_only_when_parent_is_large_and_child_is_small(spark):
    small_df = spark.range(5, 8)
    large_df = spark.range(10**7)
    assert values(narrow_parent(large_df, small_df, "id"), "id") == [5, 6, 7]
    assert (
        narrow_parent(large_df, large_df, "id") is large_df
        and narrow_parent(small_df, small_df, "id") is small_df
    )


@pytest.mark.parametrize(("size", "is_broadcast"), [(100, True), (10**7, False)])
def test_only_tiny_tables_get_broadcast_hint(spark, large_tables, size, is_broadcast):
    joined_df = spark.range(10).join(broadcast_if_tiny(spark.range(size)), "id")
    assert ("BroadcastHashJoin" in physical_plan(joined_df)) == is_broadcast
