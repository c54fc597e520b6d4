import random

from pyspark.sql import functions as F

from plantflow.operators.ordering import number_rows, running_totals, sort_evenly
from tests.support import assert_same_rows, create_dataframe, values


def test_row_numbers_are_sequential_across_range_partitions(spark, large_tables):
    numbers = random.Random(1).sample(range(10**6), 500)
    numbered_df = number_rows(
        create_dataframe(spark, "number int", zip(numbers)),
        [F.desc("number")],
        "position",
    )
    assert_same_rows(numbered_df, zip(sorted(numbers, reverse=True), range(1, 501)))


def test_tied_rows_are_split_across_partitions_and_numbered_in_order(
    spark, large_tables
):
    df = spark.range(3000, numPartitions=24).selectExpr(
        "if(id % 2 = 0, 1500, id) AS number"
    )
    partition_counts_df = (
        sort_evenly(df, ["number"]).groupBy(F.spark_partition_id()).count()
    )
    assert max(values(partition_counts_df, "count")) < 600
    assert_same_rows(
        number_rows(df, ["number"], "position"),
        zip(values(df, "number"), range(1, 3001)),
    )


def test_number_rows_handles_empty_input(spark):
    assert number_rows(spark.range(0), ["id"], "position").isEmpty()


def test_running_totals_accumulate_across_range_partitions(spark, large_tables):
    rng = random.Random(2)
    rows = [
        (rng.choice(["big", "big", "big", "small", None]), step, rng.randint(-5, 50))
        for step in range(400)
    ]
    totals_df = running_totals(
        create_dataframe(spark, "key string, step int, amount int", rows),
        ["key"],
        ["step"],
        {"sum": F.col("amount")},
    )

    def sum_up_to(key, last_step):
        return sum(
            amount
            for row_key, step, amount in rows
            if row_key == key and step <= last_step
        )

    assert_same_rows(
        totals_df,
        [
            (key, step, amount, sum_up_to(key, step), sum_up_to(key, 400))
            for key, step, amount in rows
        ],
    )
