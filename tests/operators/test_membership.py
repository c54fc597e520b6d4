import re
from unittest.mock import patch

import pytest

from plantflow.entities import RUNS, WORK_ORDERS
from plantflow.layers import Layers
from plantflow.operators import membership
from plantflow.operators.membership import flag_key_exists
from plantflow.plans.silver import validate_table
from plantflow.storage.tables import Table
from tests.factory import InMemorySource, order, run
from tests.support import assert_same_rows, physical_plan, create_dataframe

KNOWN_KEYS = [-(2**63), -1025, -64, -1, 0, 63, 63, 1023, 1024, 2**40 + 5, 2**63 - 1]
UNKNOWN_KEYS = [
    1 - 2**63,
    -1024,
    -65,
    -2,
    1,
    31,
    64,
    127,
    1025,
    2047,
    2**32,
    2**41 + 5,
    2**63 - 2,
    None,
]


@pytest.mark.parametrize(("max_blocks", "is_broadcast"), [(100, True), (2, False)])
def test_key_membership_is_exact_with_or_without_bitmap_broadcast(
    spark, large_tables, max_blocks, is_broadcast
):
    child_df, parent_df = (
        create_dataframe(spark, "key bigint", zip(keys))
        for keys in (KNOWN_KEYS + UNKNOWN_KEYS, [*KNOWN_KEYS, None])
    )
    with patch.object(membership, "_MAX_BLOCKS", max_blocks):
        flagged_df = flag_key_exists(child_df, parent_df, "key", "known", stored=True)
    assert ("BroadcastHashJoin" in physical_plan(flagged_df)) == is_broadcast
    assert_same_rows(
        flagged_df,
        [(key, key in KNOWN_KEYS or None) for key in KNOWN_KEYS + UNKNOWN_KEYS],
    )


def test_silver_validation_does_not_shuffle_input_rows(spark, lake, large_tables):
    layers = Layers(InMemorySource(spark, order(1), run(1, 1), run(2, 2)))
    validate_table(layers, lake, WORK_ORDERS)
    with patch.object(
        Table, "write_unpublished", autospec=True, side_effect=Table.write_unpublished
    ) as write_spy:
        flagged_df = validate_table(layers, lake, RUNS)
    assert re.findall(
        r"hashpartitioning\((\w+)#", physical_plan(write_spy.call_args.args[1])
    ) == ["_block"]
    assert_same_rows(
        flagged_df.select("production_run_id", "dq_status"),
        [(1, "clean"), (2, "quarantined")],
    )
