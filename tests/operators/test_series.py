from pyspark.sql import functions as F

from plantflow.operators.series import as_of_join, daily_balances, fill_missing_days
from tests.factory import day
from tests.support import assert_same_rows, create_dataframe

DAILY_SCHEMA = "key string, day date, amount bigint"


def test_gaps_are_filled_with_zero(spark):
    daily_df = create_dataframe(
        spark, DAILY_SCHEMA, [("a", day(1), 5), ("a", day(3), 7), (None, day(2), 1)]
    )
    assert_same_rows(
        fill_missing_days(daily_df, ["key"], "day"),
        [("a", day(1), 5), ("a", day(2), 0), ("a", day(3), 7), (None, day(2), 1)],
    )


def test_series_is_padded_to_given_date_range(spark):
    filled_df = fill_missing_days(
        create_dataframe(spark, DAILY_SCHEMA, [("a", day(2), 5)]),
        ["key"],
        "day",
        F.lit(day(1)),
        F.lit(day(3)),
    )
    assert_same_rows(filled_df, [("a", day(1), 0), ("a", day(2), 5), ("a", day(3), 0)])


def test_balances_are_forward_filled_and_ignore_movements_after_end_date(spark):
    movements_df = create_dataframe(
        spark,
        DAILY_SCHEMA,
        [("a", day(1), 5), ("a", day(1), 2), ("a", day(3), -4), ("a", day(9), 99)],
    )
    balances_df = daily_balances(movements_df, ["key"], "day", F.lit(day(4)))
    assert_same_rows(
        balances_df,
        [("a", day(1), 7), ("a", day(2), 7), ("a", day(3), 3), ("a", day(4), 3)],
    )


def test_as_of_join_matches_latest_entry_on_or_before_date(spark):
    series_df = create_dataframe(
        spark,
        DAILY_SCHEMA,
        [("a", day(2), 20), ("a", day(5), None), (None, day(1), 1), ("a", None, 7)],
    )
    left_rows = [
        ("a", day(1)),
        ("a", day(2)),
        ("a", day(4)),
        ("a", day(4)),
        ("a", day(9)),
        (None, day(3)),
        ("a", None),
    ]
    expected_matches = [
        (None, None),
        (day(2), 20),
        (day(2), 20),
        (day(2), 20),
        (day(5), None),
        (None, None),
        (None, None),
    ]
    joined_df = as_of_join(
        create_dataframe(spark, "key string, asked date", left_rows),
        series_df,
        ["key"],
        "asked",
        "day",
    )
    assert_same_rows(
        joined_df,
        [
            left_row + right_row
            for left_row, right_row in zip(left_rows, expected_matches)
        ],
    )
