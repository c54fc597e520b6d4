"""Test the business reports against small, hand-computed examples."""

from datetime import date

from plantflow.analytics.defects import (
    defect_pareto,
    defect_rate_daily,
    inspection_lead_times,
)
from plantflow.analytics.orders import (
    plant_open_orders_daily,
    schedule_adherence,
    workorder_attainment,
)
from plantflow.analytics.production import (
    plant_scorecard,
    product_abc_classes,
    production_to_date,
)
from plantflow.analytics.stock import inventory_daily_balance, stockout_spells
from tests.factory import (
    InMemorySource,
    timestamp_at,
    day,
    inspection,
    order,
    plant,
    product,
    reading,
    run,
)
from tests.support import assert_same_rows


def test_order_completes_on_day_dated_runs_reach_planned_quantity(spark):
    orders = [order(order_id, quantity=100, end=day(5)) for order_id in (1, 2, 3, 4)]
    runs = [
        run(1, 1, 60, on=day(2)),
        run(2, 1, 40, on=day(5)),
        run(3, 2, 150, on=day(6)),
        run(4, 3, 100, on=None),
    ]
    attainment_df = workorder_attainment(spark, InMemorySource(spark, *orders, *runs))
    assert_same_rows(
        attainment_df.select("work_order_id", "attainment", "completed_date", "status"),
        [
            (1, 1.0, day(5), "on_time"),
            (2, 1.5, day(6), "late"),
            (3, 1.0, None, "open"),
            (4, 0.0, None, "not_started"),
        ],
    )


def test_open_ended_order_does_not_extend_date_range(spark):
    orders = [
        order(1, quantity=5, end=day(1)),
        order(2, quantity=7, start=day(3), end=date(2099, 12, 31)),
    ]
    assert_same_rows(
        plant_open_orders_daily(spark, InMemorySource(spark, *orders)),
        [(1, day(1), 1, 5), (1, day(3), 1, 7)],
    )


def test_schedule_adherence_includes_planned_start_and_end_dates(spark):
    runs = [run(number, actual=number, on=day(number)) for number in (1, 2, 3, 4)]
    adherence_df = schedule_adherence(
        spark, InMemorySource(spark, order(start=day(2), end=day(3)), *runs)
    )
    assert_same_rows(adherence_df, [(1, day(1), 1, 5, 4, 0.5)])


def test_year_boundary_resets_to_date_totals_but_not_rolling_week(spark):
    runs = [
        run(1, actual=10, scrap=10, on=day(0)),
        run(2, actual=30, scrap=0, on=day(2)),
    ]
    assert_same_rows(
        production_to_date(spark, InMemorySource(spark, order(), *runs)),
        [
            (1, day(0), 10, 10, 10, 1.0),
            (1, day(1), 0, 0, 0, 1.0),
            (1, day(2), 30, 30, 30, 0.25),
        ],
    )


def test_defects_count_in_run_month_and_previous_output_is_null_after_gap(spark):
    records = [
        order(),
        run(1, on=day(31)),
        run(2, on=day(61)),
        inspection(1, 1, count=10, on=day(61)),
    ]
    scorecard_df = plant_scorecard(spark, InMemorySource(spark, *records)).select(
        "month", "defect_rate", "previous_actual_qty"
    )
    assert_same_rows(scorecard_df, [(day(1), 0.2, None), (day(61), 0.0, None)])


def test_product_crossing_abc_threshold_stays_in_higher_class(spark):
    quantities = {1: 70, 2: 20, 3: 5, 4: 5}
    records = [
        record
        for key in quantities
        for record in (order(key, product_id=key), run(key, key, quantities[key]))
    ]
    classes_df = product_abc_classes(spark, InMemorySource(spark, *records)).select(
        "product_id", "abc_class"
    )
    assert_same_rows(classes_df, [(1, "A"), (2, "A"), (3, "B"), (4, "C")])


def test_multiple_inspections_do_not_double_count_output(spark):
    inspections = [
        inspection(1, count=2, on=day(2)),
        inspection(2, count=3, on=day(2)),
        inspection(3, count=4, on=day(3)),
    ]
    assert_same_rows(
        defect_rate_daily(
            spark,
            InMemorySource(spark, order(), run(actual=50, on=day(2)), *inspections),
        ),
        [(day(2), 1, 1, 50, 5, 0.1), (day(3), 1, 1, None, 4, None)],
    )


def test_pareto_normalizes_defect_types_and_flags_top_80_percent(spark):
    counts = {"Dent": 5, " DENT": 3, None: 1, "Burr": 1, "Rust": 0}
    inspections = [
        inspection(kind=defect_type, count=count)
        for defect_type, count in counts.items()
    ]
    assert_same_rows(
        defect_pareto(spark, InMemorySource(spark, order(), run(), *inspections)).drop(
            "plant_id"
        ),
        [
            ("dent", 8, 1, 0.8, True),
            ("burr", 1, 2, 0.9, False),
            ("unknown", 1, 3, 1.0, False),
        ],
    )


def test_lead_time_uses_first_inspection_after_run(spark):
    records = [
        order(),
        run(1, on=day(2)),
        run(2),
        inspection(1, 1, on=day(9)),
        inspection(2, 1, on=day(5)),
    ]
    inspected_before_run = [
        inspection(3, 1, on=day(1)),
        run(3, on=day(2)),
        inspection(4, 3, on=day(1)),
    ]
    lead_times_df = inspection_lead_times(
        spark,
        InMemorySource(
            spark, *records, *inspected_before_run, run(4), inspection(5, 4, on=None)
        ),
    )
    null_lead_time_rows = [
        (1, status, None, 1, None)
        for status in ("never_inspected", "only_before_run", "undated")
    ]
    assert_same_rows(
        lead_times_df, [(1, "inspected", 3, 1, 0.25), *null_lead_time_rows]
    )


def test_days_without_a_reading_do_not_end_a_stockout(spark):
    readings = [
        reading(quantity=quantity, taken=timestamp_at(day_number))
        for day_number, quantity in {1: 0, 4: 0, 6: 9, 8: 0}.items()
    ]
    stockouts_df = stockout_spells(
        spark, InMemorySource(spark, plant(), product(), *readings)
    ).drop("plant_id", "product_id")
    assert_same_rows(stockouts_df, [(day(1), 2, day(6), 5), (day(8), 1, None, None)])


def test_daily_balance_forward_fills_stock_level_per_product(spark):
    readings = [
        reading(1, 1, quantity=10, taken=timestamp_at(1)),
        reading(2, 2, quantity=0, taken=timestamp_at(3)),
    ]
    balance_df = inventory_daily_balance(
        spark, InMemorySource(spark, plant(), product(1), product(2), *readings)
    )
    assert_same_rows(
        balance_df,
        [(1, day(1), 1, 0, 10), (1, day(2), 1, 0, 10), (1, day(3), 2, 1, 10)],
    )
