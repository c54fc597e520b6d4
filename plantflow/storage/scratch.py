"""Scratch space in the shared folder that the cluster names in `spark.checkpoint.dir`.

Everything here gets a folder of its own and nothing is deleted, because a lazy DataFrame may
still read it. Let the storage's expiry policy clear the shared folder.

Only a local master may do without the setting. It then uses `$PLANTFLOW_LOCAL_SCRATCH`, or else the
session's warehouse folder.
"""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from plantflow.storage.encoding import PARQUET_OPTIONS

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
LOCAL_SCRATCH_VARIABLE = "PLANTFLOW_LOCAL_SCRATCH"


def unique_name(prefix: str) -> str:
    """Return a name that is unique across runs and valid as a directory or catalog namespace."""
    return f"{prefix}_{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    return f"{_shared_root(spark).rstrip('/')}/plantflow/{unique_name(prefix)}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared storage and read them back.

    This truncates the lineage in a way that survives executor loss, freezes non-deterministic
    values, and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, "step")
    rows.write.options(**PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return os.environ.get(LOCAL_SCRATCH_VARIABLE) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )
