import re
from collections import Counter
from unittest.mock import patch

from plantflow.layers import Layers
from plantflow.operators import day_grid
from plantflow.plans.gold import gold_inventory_snapshot
from plantflow.plans.warehouse import fact_inventory_snapshot
from plantflow.session import session_settings
from plantflow.storage.tables import Table
from tests.factory import InMemorySource, timestamp_at, day, plant, product, reading
from tests.support import assert_same_rows, physical_plan

DAYS = {
    None: None,
    **{timestamp_at(number): day(number) for number in (-30_000, 1, 2, 9)},
}
RECORDS = [
    plant(),
    *(product(number) for number in range(40)),
    *(
        reading(number, number, taken=timestamp)
        for number in range(40)
        for timestamp in DAYS
        for _ in range(2)
    ),
]


def test_gold_does_not_shuffle_labeled_sums_and_fact_load_has_no_shuffle(
    spark, lake, large_tables
):
    with patch.object(
        Table, "write_unpublished", autospec=True, side_effect=Table.write_unpublished
    ) as write_spy:
        gold_inventory_snapshot(spark, InMemorySource(spark, *RECORDS), lake)
        fact_df = fact_inventory_snapshot(spark, lake)
    gold_plan, fact_plan = (
        physical_plan(call.args[1]) for call in write_spy.call_args_list
    )
    shuffle_inputs = [
        columns
        for columns in re.findall(r"\) Exchange\nInput (.*)", gold_plan)
        if "product_name" in columns
    ]
    assert shuffle_inputs and not any(
        "qty_on_hand" in columns for columns in shuffle_inputs
    )
    assert "Exchange" not in fact_plan
    assert len(fact_df.inputFiles()) == len(DAYS)


def test_large_table_writes_one_file_per_day_and_slice(spark, lake, large_tables):
    layers = Layers(InMemorySource(spark, *RECORDS, product(0), product(1, "Latch")))
    with patch.object(day_grid, "_SCANNED_BYTES_PER_TASK", 1):
        with session_settings(spark, {"spark.sql.shuffle.partitions": "24"}):
            snapshot_df = gold_inventory_snapshot(spark, layers, lake)
    assert list(
        Counter(path.split("/")[-2] for path in snapshot_df.inputFiles()).values()
    ) == [3] * len(DAYS)
    expected_daily_rows = [
        (0, "Hinge", 40),
        (1, "Latch", 20),
        *((product_id, "Hinge", 20) for product_id in range(1, 40)),
    ]
    assert_same_rows(
        snapshot_df.select("date", "product_id", "product_name", "qty_on_hand"),
        [(date, *row) for date in DAYS.values() for row in expected_daily_rows],
    )
