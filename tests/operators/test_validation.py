import pytest

from plantflow.operators.validation import (
    ForeignKeyRule,
    RowRule,
    count_by_category,
    count_violations,
    flag_violations,
    filter_clean_rows,
)
from tests.support import assert_same_rows, create_dataframe, values

RULES = (
    RowRule("not negative", "it's below 0", broken_when="weight < 0"),
    RowRule("even", "it is odd", broken_when="weight % 2 != 0"),
    ForeignKeyRule("has_box", "no such box", column="box", parent="boxes"),
)


@pytest.fixture
def parts(spark):
    rows = [
        ("good", 2, 1),
        ("all wrong", -1, 9),
        ("no box", 2, None),
        ("no weight", None, 1),
        ("neither", None, 9),
    ]
    return create_dataframe(spark, "name string, weight int, box int", rows)


@pytest.fixture
def parents(spark):
    return {"boxes": create_dataframe(spark, "box int", [(1,), (1,), (None,)])}.get


def test_flags_each_row_with_status_and_first_violation_reason(parts, parents):
    assert_same_rows(
        flag_violations(parts, RULES, parents).select("name", "dq_status", "dq_reason"),
        [
            ("good", "clean", None),
            ("all wrong", "quarantined", "it's below 0"),
            ("no box", "quarantined", "no such box"),
            ("no weight", "undecided", "Unknown"),
            ("neither", "quarantined", "no such box"),
        ],
    )


def test_filter_keeps_only_clean_rows(parts, parents):
    assert values(filter_clean_rows(parts, RULES, parents), "name") == ["good"]


def test_row_is_counted_for_every_violated_rule(parts, parents):
    counts_df = count_violations(flag_violations(parts, RULES, parents), RULES)
    assert_same_rows(
        counts_df, [("not negative", 1, 5), ("even", 1, 5), ("has_box", 3, 5)]
    )


def test_row_is_counted_once_per_category(parts, parents):
    counts_df = count_by_category(flag_violations(parts, RULES, parents), RULES)
    assert_same_rows(counts_df, [("validity", 1, 5), ("integrity", 3, 5)])


def test_all_rows_are_clean_without_rules(parts):
    assert set(values(flag_violations(parts, ()), "dq_status")) == {"clean"}
