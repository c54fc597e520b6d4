"""Test that approximate results stay within their error bounds of the exact values."""

import math

import pytest

from plantflow.analytics.estimates import (
    approx_key_counts,
    approx_scrap_quantiles,
    audit_run_pick,
)
from tests.factory import InMemorySource, day, order, run
from tests.support import assert_same_rows, query_duckdb, values

DATED_RUNS_SQL = (
    "FROM production_rows WHERE plant_id IS NOT NULL AND run_date IS NOT NULL"
)


@pytest.fixture(params=["medium_folder", "awkward_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_key_counts_are_within_five_percent(spark, folder):
    query = f"""SELECT plant_id, month, count(*), count(DISTINCT production_run_id), count(DISTINCT work_order_id),
                       count(DISTINCT product_id)
                FROM (SELECT *, date_trunc('month', run_date)::DATE AS month {DATED_RUNS_SQL})
                GROUP BY ROLLUP (plant_id, month) HAVING count(*) > 0"""
    exact = {row[:3]: row[3:] for row in query_duckdb(folder, query)}
    estimated = approx_key_counts(spark, folder).collect()
    assert_same_rows([row[:3] for row in estimated], exact)
    assert all(
        row[3:] == pytest.approx(exact[row[:3]], rel=0.05, abs=2) for row in estimated
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    query = """SELECT plant_id, list_sort(list(scrap_quantity / actual_quantity))
               FROM production_rows WHERE actual_quantity > 0 GROUP BY ALL"""
    exact = dict(query_duckdb(folder, query))
    estimated = approx_scrap_quantiles(spark, folder).collect()
    assert_same_rows(
        [row[:2] for row in estimated],
        [(plant_id, len(rates)) for plant_id, rates in exact.items()],
    )
    for plant_id, row_count, *quantiles in estimated:
        assert quantiles == sorted(quantiles)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * row_count), 1)
            max_rank = min(math.ceil((probability + 0.005) * row_count) + 1, row_count)
            assert (
                exact[plant_id][min_rank - 1]
                <= quantile
                <= exact[plant_id][max_rank - 1]
            )


def test_audit_samples_one_run_per_plant_and_day(spark, folder):
    query = f"SELECT plant_id, run_date, list(DISTINCT production_run_id) {DATED_RUNS_SQL} GROUP BY ALL"
    candidates = {
        (plant_id, run_date, len(ids)): ids
        for plant_id, run_date, ids in query_duckdb(folder, query)
    }
    sampled_rows = audit_run_pick(spark, folder).collect()
    assert_same_rows([row[:3] for row in sampled_rows], candidates)
    assert all(row.production_run_id in candidates[row[:3]] for row in sampled_rows)


def test_audit_sample_is_unaffected_by_duplicates_and_row_order(spark):
    runs = [
        run(run_id, on=day(day_number))
        for day_number in range(400)
        for run_id in (1, 1, 1, 1, 2)
    ]
    sample_df = audit_run_pick(spark, InMemorySource(spark, order(), *runs))
    assert 160 < values(sample_df, "production_run_id").count(2) < 240
    assert_same_rows(
        audit_run_pick(spark, InMemorySource(spark, order(), *reversed(runs))),
        sample_df,
    )
    assert not sample_df.exceptAll(
        audit_run_pick(spark, InMemorySource(spark, order(), *runs), seed=1)
    ).isEmpty()
