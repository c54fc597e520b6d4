import pytest
from pyspark.errors import SparkRuntimeException

from plantflow.operators.frames import map_in_parallel
from plantflow.storage.tables import TOMBSTONE, in_partitions
from plantflow.storage.versions import unused_folders
from tests.factory import day
from tests.support import (
    InjectedFailure,
    assert_same_rows,
    data_files,
    drop_catalog_metadata,
    outage,
    create_dataframe,
    values,
)

SCHEMA = "amount int, day date"


@pytest.fixture
def daily(spark, lake):
    table = lake.table("daily", ["day"], SCHEMA)
    table.append(create_dataframe(spark, SCHEMA, [(1, day(1)), (2, day(2)), (3, None)]))
    return table


def test_declared_table_is_empty_before_first_write(lake):
    table = lake.table("daily", ["day"], SCHEMA)
    assert not table.exists()
    assert table.read().columns == ["amount", "day"] and table.read().isEmpty()


def test_overwrite_replaces_rows_and_schema(spark, lake):
    table = lake.table("snapshot")
    table.overwrite(spark.range(5))
    assert_same_rows(
        table.overwrite(create_dataframe(spark, "name string", [("new",)])), [("new",)]
    )


def test_overwrite_rejects_data_without_partition_columns(spark, daily):
    with pytest.raises(ValueError, match="partitioned"):
        daily.overwrite(spark.range(1))


def test_replace_partitions_preserves_files_in_other_partitions(spark, daily):
    files_before = data_files(daily)
    daily.replace_partitions(
        create_dataframe(spark, "day date, amount int", [(day(2), 20), (None, 30)])
    )
    assert_same_rows(daily.read(), [(1, day(1)), (20, day(2)), (30, None)])
    assert files_before & data_files(daily) == {
        path for path in files_before if str(day(1)) in path
    }


def test_concurrent_partition_writes_can_share_table_instance(spark, lake):
    table = lake.table("shared", ["writer"])
    map_in_parallel(
        spark,
        lambda writer: table.replace_partition(
            spark.range(writer * 1000), writer=writer
        ),
        range(1, 7),
    )
    assert values(table.read().groupBy("writer").count(), "count") == list(
        range(1000, 7000, 1000)
    )


def test_replace_partition_with_empty_dataframe_clears_partition(daily):
    daily.replace_partition(
        daily.spark.range(0).selectExpr("int(id) AS amount"), day=None
    )
    assert values(daily.read(), "amount") == [1, 2]


@pytest.mark.parametrize(
    ("days", "amounts"), [([], []), ([None], [3]), ([day(1), None], [1, 3])]
)
def test_partition_filter_is_null_safe(spark, days, amounts):
    df = create_dataframe(spark, SCHEMA, [(1, day(1)), (2, day(2)), (3, None)])
    assert values(df.filter(in_partitions("day", days)), "amount") == amounts


def test_read_raises_on_partitioning_mismatch(spark, lake, daily):
    lake.table("snapshot").overwrite(daily.read())
    drop_catalog_metadata(lake)
    for name in ("daily", "snapshot"):
        with pytest.raises(ValueError, match="not partitioned by amount"):
            lake.table(name, ["amount"], SCHEMA).read()


def test_replace_partitions_rejects_unpartitioned_table(spark, lake):
    lake.table("snapshot").overwrite(create_dataframe(spark, "amount int", [(1,)]))
    with pytest.raises(ValueError, match="not partitioned by day"):
        lake.table("snapshot", ["day"]).replace_partitions(
            create_dataframe(spark, SCHEMA, [(2, day(2))])
        )
    assert values(lake.table("snapshot").read(), "amount") == [1]


def test_tables_are_recovered_after_catalog_loss(spark, lake, daily):
    lake.table("snapshot").overwrite(spark.range(2))
    drop_catalog_metadata(lake)
    assert values(lake.table("snapshot").read(), "id") == [0, 1]
    assert values(lake.table("daily").read(), "amount") == [1, 2, 3]
    daily.replace_partitions(create_dataframe(spark, SCHEMA, [(20, day(2))]))
    assert values(daily.read(), "amount") == [1, 3, 20]


def test_failed_overwrite_preserves_existing_rows_even_after_catalog_loss(spark, lake):
    table = lake.table("snapshot")
    table.overwrite(spark.range(2))
    with pytest.raises(SparkRuntimeException, match="connection lost"):
        table.overwrite(
            spark.range(0, 4000, 1, 4).filter(
                "assert_true(id < 3999, 'connection lost') IS NULL"
            )
        )
    assert values(spark.table(table.qualified_name), "id") == [0, 1]
    drop_catalog_metadata(lake)
    assert values(table.read(), "id") == [0, 1]
    assert values(table.overwrite(table.read().selectExpr("id + 5 AS id")), "id") == [
        5,
        6,
    ]

    unused = unused_folders(spark, lake.location)
    assert len(unused) == 2 and not any(
        folder.rpartition("/")[2] in str(data_files(table)) for folder in unused
    )


def test_append_folder_is_unused_only_after_overwrite(spark, lake, daily):
    lake.table("undeclared").append(spark.range(2))
    assert unused_folders(spark, lake.location) == []
    daily.overwrite(daily.read())
    assert unused_folders(spark, lake.location) == [f"{lake.location}/daily"]


def test_overwrite_drops_stale_partitions_and_accepts_empty_input(spark, lake, daily):
    for rows in ([(7, None)], []):
        daily.overwrite(create_dataframe(spark, SCHEMA, rows))
        drop_catalog_metadata(lake)
        assert lake.table("daily").read().dtypes == [("amount", "int"), ("day", "date")]
        assert_same_rows(daily.read(), rows)


def test_next_write_recovers_partitions_lost_in_interrupted_rewrite(
    spark, daily, tmp_path
):
    with outage("apply_staged", daily.name), pytest.raises(InjectedFailure):
        daily.rewrite_partitions(
            daily.read().selectExpr(
                "amount * 10 AS amount", "day", f"amount = 2 AS {TOMBSTONE}"
            ),
            "x",
        )
    for file in tmp_path.glob("lake/daily/*/*.parquet"):
        file.unlink()
    daily.append(create_dataframe(spark, SCHEMA, [(4, day(1))]))
    assert values(daily.read(), "amount") == [4, 10, 30]


def test_interrupted_rewrite_is_not_replayed_after_overwrite(spark, daily):
    with outage("apply_staged", daily.name), pytest.raises(InjectedFailure):
        daily.rewrite_partitions(
            daily.read().selectExpr("amount * 10 AS amount", "day"), "x"
        )
    daily.overwrite(create_dataframe(spark, SCHEMA, [(7, day(1))]))
    daily.append(create_dataframe(spark, SCHEMA, [(8, day(3))]))
    assert_same_rows(daily.read(), [(7, day(1)), (8, day(3))])
