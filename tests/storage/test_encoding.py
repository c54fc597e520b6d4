import pytest

from plantflow.storage.scratch import materialize
from tests.support import values


@pytest.mark.parametrize("way", ["overwrite", "append", "stage", "materialize"])
def test_sequential_ids_are_encoded_in_under_one_byte_each(spark, lake, way):
    ids_df = spark.range(3 * 10**9, 3 * 10**9 + 20_000, 1, 1)
    table = lake.table("ids")
    writers = {
        "overwrite": table.overwrite,
        "append": table.append,
        "stage": table.staging.write,
    }
    stored_df = writers.get(way, materialize)(ids_df) or table.read()
    (size_bytes,) = values(
        spark.read.format("binaryFile").load(stored_df.inputFiles()), "length"
    )
    assert size_bytes < 20_000
    assert values(stored_df, "id") == list(range(3 * 10**9, 3 * 10**9 + 20_000))
