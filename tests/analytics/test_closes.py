from datetime import date

from plantflow.analytics.closes import production_as_reported
from tests.factory import InMemorySource, timestamp_at, change, day, order, run
from tests.support import assert_same_rows

JANUARY, FEBRUARY, APRIL = (date(2024, month, 1) for month in (1, 2, 4))


def test_late_run_and_reassigned_order_restate_closed_month(spark):
    runs = [
        run(1, actual=10, scrap=1),
        run(2, actual=5, scrap=0, on=day(30), recorded=timestamp_at(70)),
    ]
    plant_change = change(
        1, plant_id=2, made=timestamp_at(40), recorded=timestamp_at(40)
    )
    stale_delete = change(2, deleted=True, recorded=timestamp_at(65))
    assert_same_rows(
        production_as_reported(
            spark, InMemorySource(spark, order(), *runs, plant_change, stale_delete)
        ),
        [
            (FEBRUARY, 1, JANUARY, 10, 1, None),
            (APRIL, 1, JANUARY, 0, 0, 10),
            (APRIL, 2, JANUARY, 15, 1, None),
        ],
    )
