import math
from datetime import timedelta

import pytest

from plantflow.models.forecast import production_forecast, production_outlook
from tests.factory import InMemorySource, day, order, run
from tests.support import assert_same_rows, query_duckdb

DAILY_OUTPUT_SQL = """SELECT plant_id, run_date, sum(actual_quantity) FROM production_rows
                  WHERE plant_id IS NOT NULL AND run_date IS NOT NULL GROUP BY ALL"""


def daily_output(folder: str) -> dict:
    return {
        (plant_id, run_date): output
        for plant_id, run_date, output in query_duckdb(folder, DAILY_OUTPUT_SQL)
    }


def test_forecast_beats_seasonal_naive_baseline(spark, medium_folder):
    output = daily_output(medium_folder)
    rows = production_forecast(spark, medium_folder).collect()
    holdout_start = min(row.date for row in rows)

    def predict_seasonal_naive(row) -> int:
        return output.get(
            (
                row.plant_id,
                row.date - timedelta(weeks=1 + (row.date - holdout_start).days // 7),
            ),
            0,
        )

    error = sum(abs(row.forecast_qty - row.actual_qty) for row in rows)
    assert error < sum(
        abs(predict_seasonal_naive(row) - row.actual_qty) for row in rows
    )


def test_forecast_covers_all_holdout_dates_for_plants_with_history(
    spark, awkward_folder
):
    output = daily_output(awkward_folder)
    holdout_dates = [
        max(run_date for _, run_date in output) - timedelta(days=offset)
        for offset in range(14)
    ]
    plant_ids = {
        plant_id for plant_id, run_date in output if run_date < min(holdout_dates)
    }
    rows = production_forecast(spark, awkward_folder).collect()
    expected = [
        (plant_id, date, output.get((plant_id, date), 0))
        for plant_id in plant_ids
        for date in holdout_dates
    ]
    assert_same_rows([row[:-1] for row in rows], expected)
    assert all(0 <= row.forecast_qty < math.inf for row in rows)


def test_forecast_continues_weekly_pattern_without_holdout_leakage(spark):
    def get_seasonal_qty(day_number: int) -> int:
        return 100 if day(day_number).weekday() < 5 else 20

    runs = [
        run(day_number, actual=get_seasonal_qty(day_number), on=day(day_number))
        for day_number in range(1, 22)
    ]
    forecast = production_forecast(
        spark, InMemorySource(spark, order(), *runs, run(99, actual=9999, on=day(35)))
    )
    assert [row.forecast_qty for row in sorted(forecast.collect())] == pytest.approx(
        list(map(get_seasonal_qty, range(22, 36)))
    )
    assert_same_rows(
        production_outlook(spark, InMemorySource(spark, order(), *runs)),
        forecast.drop("actual_qty"),
    )


@pytest.mark.parametrize("report", [production_forecast, production_outlook])
def test_empty_input_returns_no_rows(spark, empty_folder, report):
    assert report(spark, empty_folder).isEmpty()
