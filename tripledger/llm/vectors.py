"""Integer vectors in columns of Spark tables, and sums over all of them."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of a batch worked on at once.
BLOCK_ROWS = 4096
# Beyond this many input files, tasks add up the sums of other tasks before the driver gets them.
DIRECT_FILES = 64


def whole_steps(vector: str, scale: int, limit: int) -> tuple[Column, Column]:
    """Whether a vector can be used, and its entries as ``floor(scale * entry)``.

    It can't when it is NULL or empty, or holds an entry that is NULL, not finite or not below ``limit`` in size.
    """
    small = lambda x: F.coalesce(F.abs(x.cast("double") * scale) < float(limit), F.lit(False))
    usable = F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(vector, small)
    return usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def matrices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches in slices, each with its vectors as the rows of an integer matrix; all have the same length."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(at, BLOCK_ROWS)
            values = part.column(column).flatten().to_numpy(zero_copy_only=False)
            yield part, values.astype(np.int64, copy=False).reshape(part.num_rows, -1)


def total(vectors: DataFrame, column: str, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum of ``part(matrix)`` over all vectors, or None without rows.

    ``part`` returns an array of a size that doesn't depend on the rows. Each task sends one such array.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for _, matrix in matrices(batches, column):
            held = part(matrix) if held is None else held + part(matrix)
        if held is not None:
            yield pa.record_batch({"kind": [held.dtype.str], "shape": [list(held.shape)], "part": [held.tobytes()]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for row in batch.to_pylist():
                held = _array(row) if held is None else held + _array(row)
        if held is not None:
            yield pa.record_batch({"kind": [held.dtype.str], "shape": [list(held.shape)], "part": [held.tobytes()]})

    schema = "kind string, shape array<long>, part binary"
    sums = vectors.select(column).mapInArrow(add, schema)
    files = len(vectors.inputFiles())
    if files > DIRECT_FILES:
        sums = sums.repartition(min(math.isqrt(files), DIRECT_FILES)).mapInArrow(merge, schema)
    # One array for each task of a small table, or for at most DIRECT_FILES merging tasks.
    parts = [_array(row) for row in sums.collect()]
    return sum(parts[1:], parts[0]) if parts else None


def _array(row) -> np.ndarray:
    return np.frombuffer(row["part"], row["kind"]).reshape(row["shape"])
