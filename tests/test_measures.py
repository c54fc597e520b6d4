import re

from plantflow.layers import Layers
from plantflow.measures import daily_output, defect_totals
from tests.factory import InMemorySource, day, inspection, order, run
from tests.support import assert_same_rows, physical_plan

UNSKEWED_RECORDS = [
    record for i in range(100) for record in (order(i), run(i, i), inspection(i, i))
]


def test_shuffles_once_per_join_side_and_once_for_aggregation(spark, large_tables):
    layers = Layers(InMemorySource(spark, *UNSKEWED_RECORDS))
    plans = map(
        physical_plan,
        (daily_output(layers), defect_totals(layers, {"date": "inspection_date"})),
    )
    assert [len(re.findall(r"\(\d+\) Exchange", plan)) for plan in plans] == [3, 5]


def test_totals_are_correct_for_skewed_and_unskewed_keys(spark, large_tables):
    skewed_records = (
        [order(500, plant_id=2)] * 30
        + [run(500, 500)] * 40
        + [inspection(500, 500)] * 50
    )
    null_key_records = [run(501, None), inspection(501, None)] * 40
    layers = Layers(
        InMemorySource(
            spark, *UNSKEWED_RECORDS, *skewed_records, *null_key_records, order(7)
        )
    )
    assert "Union" in physical_plan(daily_output(layers))
    assert_same_rows(
        daily_output(layers), [(day(2), 1, 1, 5050, 505), (day(2), 2, 1, 60_000, 6000)]
    )
    assert_same_rows(defect_totals(layers, {}), [(1, 1, 202), (2, 1, 120_000)])
