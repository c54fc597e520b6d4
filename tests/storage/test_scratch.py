from types import SimpleNamespace

import pytest

from plantflow.storage.scratch import (
    LOCAL_SCRATCH_VARIABLE,
    materialize,
    scratch_folder,
)
from tests.support import assert_same_rows


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert_same_rows(materialized_df, [(0,), (1,), (2,)])


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_raises_on_cluster_without_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(session, "step")


def test_local_master_falls_back_to_env_var_then_warehouse_dir(monkeypatch):
    spark_context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "/warehouse"}, sparkContext=spark_context
    )
    monkeypatch.setenv(LOCAL_SCRATCH_VARIABLE, "/named")
    assert scratch_folder(session, "step").startswith("/named/")
    monkeypatch.delenv(LOCAL_SCRATCH_VARIABLE)
    assert scratch_folder(session, "step").startswith("/warehouse/")
