from datetime import date, datetime

import pytest

from plantflow.functions.dates import hour_start
from plantflow.functions.literals import sql_literal, sql_name
from plantflow.functions.ratios import safe_divide
from plantflow.functions.text import clip, normalize_label
from plantflow.session import session_settings
from tests.support import create_dataframe, values


def test_safe_divide_handles_zero_and_null_denominators(spark):
    df = create_dataframe(spark, "part int, whole int", [(3, 2), (3, 0), (3, None)])
    assert values(df.select(safe_divide("part", "whole").alias("rate")), "rate") == [
        None,
        0.0,
        1.5,
    ]


def test_clip_truncates_by_code_points(spark):
    assert values(
        create_dataframe(spark, "name string", [("🔩é🔩x",)]).select(clip("name", 3)),
        "name",
    ) == ["🔩é🔩"]


def test_normalize_label_only_trims_spaces_and_lowercases_ascii(spark):
    df = create_dataframe(spark, "label string", [("  Short Fill ",), ("\tÉRAFLURE",)])
    assert values(df.select(normalize_label("label").alias("label")), "label") == [
        "\tÉraflure",
        "short fill",
    ]


def test_hour_start_preserves_hour_in_session_timezone_dst_gap(spark):
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        df = create_dataframe(
            spark, "time timestamp_ntz", [(datetime(2024, 3, 10, 2, 30),)]
        )
        assert values(df.select(hour_start("time").alias("hour")), "hour") == [
            datetime(2024, 3, 10, 2)
        ]


def test_literals_and_identifiers_round_trip_through_sql(spark):
    literals = [
        None,
        "it's a \\ and a '' too",
        -(2**40),
        date(2024, 2, 29),
        datetime(2024, 3, 10, 2, 30, 0, 7),
    ]
    names = [f"odd `name` {index}" for index in range(len(literals))]
    select_list = ", ".join(
        f"{sql_literal(value)} AS {sql_name(name)}"
        for value, name in zip(literals, names)
    )
    assert spark.sql(f"SELECT {select_list}").first().asDict() == dict(
        zip(names, literals)
    )


def test_sql_literal_rejects_unsupported_type():
    with pytest.raises(TypeError):
        sql_literal([1])
