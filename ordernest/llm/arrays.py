"""Numeric arrays carried in binary columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordernest.session import stored

# Tasks that add up arrays side by side before the last one combines them.
PARTIAL_SUMS = 32
# Bytes of an Arrow batch on its way to Python. Spark's own limit lets each task hold
# several times 64 MB outside its heap when rows are long.
BATCH_BYTES = 4 << 20


def flat(value: pa.Scalar, dtype) -> np.ndarray:
    """The numbers in one binary value, without a copy."""
    return np.frombuffer(value.as_buffer(), dtype=dtype)


def binary(values: list) -> pa.Array:
    """A binary column of arrays or byte strings."""
    return pa.array([v if isinstance(v, bytes) else np.ascontiguousarray(v).tobytes() for v in values], pa.binary())


def by_place(values: np.ndarray) -> bytes:
    """64-bit numbers as bytes, all lowest ones first. Small numbers are then mostly one
    run of zeros, which a shuffle compresses."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()


def from_places(value: pa.Scalar, dtype) -> np.ndarray:
    """The numbers that :func:`by_place` turned into one binary value."""
    return np.ascontiguousarray(flat(value, np.uint8).reshape(8, -1).T).view(dtype).reshape(-1)


def summed_arrays(df: DataFrame, column: str, size: int) -> np.ndarray:
    """Element-wise sum of the int64 arrays of ``size`` numbers in ``column``.

    Rows are added up within tasks first, so the last task and the result are
    a few arrays of the given size, however many rows there are.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += flat(value, np.int64)
        yield pa.RecordBatch.from_arrays([binary([total])], names=["total"])

    partial = df.select(column).repartition(PARTIAL_SUMS).mapInArrow(add, "total binary")
    rows = partial.select(F.col("total").alias(column)).coalesce(1).mapInArrow(add, "total binary").collect()
    total = np.zeros(size, dtype=np.int64)
    for row in rows:
        total += np.frombuffer(row["total"], dtype=np.int64)
    return total


def stored_in_small_batches(df: DataFrame, name: str) -> DataFrame:
    """As :func:`stored`, for a table whose Arrow functions read long rows."""
    conf, key = df.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    before = conf.get(key)
    conf.set(key, str(BATCH_BYTES))
    try:
        return stored(df, name)
    finally:
        conf.set(key, before)
