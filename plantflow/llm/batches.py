"""Helpers for running Python code on Arrow batches, with memory use independent of partition size."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_SLICE_LENGTH = 2**20
_LIBRARY_ROOT = str(Path(__file__).resolve().parents[2])


def ship_library_to_workers(spark: SparkSession) -> None:
    """Add this library to the workers' PYTHONPATH so they can import it from an uninstalled checkout."""
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if _LIBRARY_ROOT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, _LIBRARY_ROOT])


def convert_column(
    spark: SparkSession,
    column: Column,
    convert: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply `convert` to a string or array column in chunks from `iter_slices`. No other column leaves the JVM."""

    def convert_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch):
                yield convert(batch[row_slice])

    ship_library_to_workers(spark)
    return F.arrow_udf(convert_batches, return_type)(column)


def iter_slices(values: pa.Array, max_length: int = _SLICE_LENGTH) -> Iterator[slice]:
    """Yield slices totalling at most `max_length` bytes or list items. An oversized value gets its own slice."""
    offsets = get_offsets(values)
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_length, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the start offset of each string or list in the shared buffer, plus the final end offset."""
    is_large_type = values.type in (
        pa.large_string(),
        pa.large_binary(),
    ) or pa.types.is_large_list(values.type)
    offsets = np.frombuffer(
        values.buffers()[1],
        np.int64 if is_large_type else np.int32,
        values.offset + len(values) + 1,
    )
    return offsets[values.offset :].astype(np.int64)


def flatten_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of its values."""
    offsets = get_offsets(values)
    data = values.buffers()[2]
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def split_bytes(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `data` at `offsets` into a binary array, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_items(items: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Split `items` at `offsets` into a list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(items))
