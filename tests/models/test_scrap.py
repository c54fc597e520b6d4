"""Test the scrap models against row-by-row reference implementations and holdout runs."""

import math
import random
from collections import Counter, defaultdict
from datetime import date
from fractions import Fraction
from statistics import mean, pvariance

import pytest
from pyspark.sql import functions as F

from plantflow.models.control_limits import scrap_control_limits
from plantflow.models.expected_scrap import scrap_quantity_model
from plantflow.models.plant_effects import plant_scrap_effects
from plantflow.models.rate_changes import scrap_change_drivers
from tests.factory import InMemorySource, day, order, plant, product, run
from tests.support import assert_same_rows, query_duckdb, values

PRODUCTIVE_RUNS_SQL = """SELECT production_run_id, plant_id, product_id, run_date, actual_quantity, scrap_quantity
                FROM production_rows WHERE actual_quantity > 0"""


@pytest.fixture(params=["small_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_control_limits_match_reference_sigma_clipping(spark, folder):
    rates = defaultdict(list)
    for _, plant_id, _, _, actual, scrap in query_duckdb(
        folder, f"{PRODUCTIVE_RUNS_SQL} AND plant_id IS NOT NULL"
    ):
        rates[plant_id].append(Fraction(scrap / actual))

    expected = []
    for plant_id, inliers in rates.items():
        for _ in range(10):
            center, variance = mean(inliers), pvariance(inliers)
            inliers = [rate for rate in inliers if (rate - center) ** 2 <= 9 * variance]
        center = float(mean(inliers))
        expected.append(
            (
                plant_id,
                len(rates[plant_id]),
                len(inliers),
                center,
                center + 3 * math.sqrt(pvariance(inliers)),
            )
        )
    assert_same_rows(scrap_control_limits(spark, folder), expected)


def test_sigma_clipping_keeps_constant_and_boundary_rates(spark):
    constant_runs = [run(1, 1, actual=10, scrap=1)] * 7
    boundary_runs = [run(2, 2, actual=10, scrap=0)] * 9 + [
        run(3, 2, actual=10, scrap=7)
    ]
    limits = scrap_control_limits(
        spark,
        InMemorySource(
            spark, order(1), order(2, plant_id=2), *constant_runs, *boundary_runs
        ),
    )
    assert_same_rows(limits, [(1, 7, 7, 0.1, 0.1), (2, 10, 10, 0.07, 0.7)])


def test_sigma_clipping_stops_after_max_passes(spark):
    runs = [run(scrap=0)] * 20 + [run(scrap=scrap) for scrap in (10, 1000, 100_000)]
    assert values(
        scrap_control_limits(
            spark, InMemorySource(spark, order(), *runs), max_passes=2
        ),
        "kept_rows",
    ) == [21]


def test_plant_factors_match_reference_fit(spark, folder):
    rows = query_duckdb(
        folder,
        f"{PRODUCTIVE_RUNS_SQL} AND plant_id IS NOT NULL AND product_id IS NOT NULL",
    )

    def fit(group_column: int, fixed_column: int, weights) -> dict:
        scrap, exposure = Counter(), Counter()
        for row in rows:
            *_, actual_quantity, scrap_quantity = row
            scrap[row[group_column]] += scrap_quantity
            exposure[row[group_column]] += actual_quantity * weights[row[fixed_column]]
        return {
            key: scrap[key] / exposure[key] if exposure[key] else 0.0 for key in scrap
        }

    plant_column, product_column = 1, 2
    factors = unit_weights = defaultdict(lambda: 1.0)
    for _ in range(20):
        factors = fit(
            plant_column, product_column, fit(product_column, plant_column, factors)
        )
    raw_rates = fit(plant_column, product_column, unit_weights)
    assert_same_rows(
        plant_scrap_effects(spark, folder),
        [(key, raw_rates[key], factors[key]) for key in raw_rates],
    )


def test_expected_scrap_beats_overall_rate_baseline_on_holdout_runs(
    spark, medium_folder
):
    training_rows = query_duckdb(
        medium_folder, f"{PRODUCTIVE_RUNS_SQL} AND run_date < DATE '2024-03-01'"
    )
    overall_rate = sum(row[-1] for row in training_rows) / sum(
        row[-2] for row in training_rows
    )
    predictions = scrap_quantity_model(spark, medium_folder).collect()
    error = sum(abs(row.expected_scrap - row.scrap_quantity) for row in predictions)
    assert error <= 0.9 * sum(
        abs(overall_rate * row.actual_quantity - row.scrap_quantity)
        for row in predictions
    )


def test_every_holdout_run_has_finite_non_negative_prediction(spark, awkward_folder):
    predictions = scrap_quantity_model(spark, awkward_folder).collect()
    holdout_runs = query_duckdb(
        awkward_folder, f"{PRODUCTIVE_RUNS_SQL} AND run_date >= DATE '2024-03-01'"
    )
    assert_same_rows([row[:-1] for row in predictions], holdout_runs)
    assert predictions and all(
        0 <= row.expected_scrap < math.inf for row in predictions
    )


def test_holdout_scrap_does_not_leak_into_predictions(spark):
    holdout_runs = [
        run(2, scrap=0, on=date(2024, 3, 5)),
        run(3, scrap=999, on=date(2024, 3, 5)),
    ]
    predictions = scrap_quantity_model(
        spark, InMemorySource(spark, order(), run(1, scrap=5), *holdout_runs)
    )
    assert values(predictions, "expected_scrap") == pytest.approx([5, 5])


def test_contributions_per_dimension_sum_to_overall_rate_change(spark, small_folder):
    segments = scrap_change_drivers(spark, small_folder, top=10**6)
    by_dimension = segments.groupBy(
        "measure", "month", "dimension", F.expr("overall_rate - previous_overall_rate")
    )
    sums = by_dimension.agg(F.sum(F.col("rate_effect") + F.col("mix_effect"))).collect()
    assert sums and all(
        total_effect == pytest.approx(rate_change, abs=1e-12)
        for *_, rate_change, total_effect in sums
    )


def test_separates_rate_effect_from_mix_effect(spark):
    master_data = [
        plant(1, "Worse"),
        plant(2, "Grown"),
        product(),
        order(1),
        order(2, plant_id=2),
    ]
    january = [run(1, 1, 100, 0, day(1)), run(2, 2, 100, 20, day(1))]
    february = [run(3, 1, 100, 40, day(32)), run(4, 2, 300, 60, day(32))]
    drivers = scrap_change_drivers(
        spark, InMemorySource(spark, *master_data, *january, *february)
    )
    plant_drivers = drivers.filter("measure = 'scrap_rate' AND dimension = 'plant'")
    assert_same_rows(
        plant_drivers.select(
            "segment_rank", "segment_name", "rate_effect", "mix_effect", "is_driver"
        ),
        [(1, "Worse", 0.1, 0.025, True), (2, "Grown", 0.0, 0.025, False)],
    )


def test_no_drivers_flagged_when_monthly_rate_decreases(spark):
    january = [run(1, 1, 100, 0, day(1)), run(2, 2, 100, 90, day(1))]
    february = [run(3, 1, 100, 40, day(32)), run(4, 2, 100, 0, day(32))]
    segments = scrap_change_drivers(
        spark,
        InMemorySource(spark, order(1), order(2, plant_id=2), *january, *february),
    )
    assert set(values(segments, "is_driver")) == {False}


def test_injected_fault_is_attributed_to_plant_category_and_week(spark):
    rng = random.Random(5)
    product_plant_by_order = {
        order_id: (1 + order_id % 4, 1 + order_id // 4) for order_id in range(12)
    }
    records = [
        product(product_id, category="Seals" if product_id < 3 else "Gears")
        for product_id in range(1, 5)
    ]
    for order_id, (product_id, plant_id) in product_plant_by_order.items():
        records.append(order(order_id, product_id, plant_id))
        for run_day in range(1, 61):
            is_faulty = plant_id == 2 and product_id < 3 and 43 <= run_day < 50
            records.append(
                run(
                    len(records),
                    order_id,
                    1000,
                    rng.randint(10, 30) + 90 * is_faulty,
                    day(run_day),
                )
            )

    drivers = (
        scrap_change_drivers(spark, InMemorySource(spark, *records))
        .filter("measure = 'scrap_rate'")
        .collect()
    )
    top_segments = {row.dimension: row for row in drivers if row.segment_rank == 1}
    assert [
        top_segments[dimension].segment for dimension in ("plant", "plant_category")
    ] == ["2", "2 / seals"]
    assert all(row.worst_week == day(43) for row in top_segments.values())
    assert [
        row.segment
        for row in drivers
        if row.dimension == "plant_category" and row.is_driver
    ] == ["2 / seals"]


@pytest.mark.parametrize(
    "model",
    [
        scrap_control_limits,
        plant_scrap_effects,
        scrap_quantity_model,
        scrap_change_drivers,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_folder, model):
    assert model(spark, empty_folder).isEmpty()
