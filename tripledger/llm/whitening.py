"""Whitening of embeddings: principal components with unit variance, found without forming the covariance.

Entries are put on a grid of whole numbers, so that counts and sums are exact. Each distinct vector counts once
in the fit. The eigenpairs of its covariance come from products with a few vectors at a time; each product is
one pass over the distinct vectors, with entries centred before anything is multiplied.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripledger.llm.eigen import leading_eigenpairs
from tripledger.llm.tables import written
from tripledger.llm.vectors import matrices, total, whole_steps

SCALE, OFFSET = 64, 1_000_000
# Grid values beyond this size have no exact place in a double once they are centred.
LARGEST = 1 << 52
# Components with less than this part of the largest eigenvalue are directions in which the data don't vary.
LEAST_VARIANCE = 1e-10


@dataclass
class Whitener:
    """A fitted whitening: ``rows`` distinct vectors with exact ``sums``, and one row of figures for each component."""

    rows: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray
    identity_error: float

    def __post_init__(self) -> None:
        # The mean as a whole number and a rest below one: subtracting them in turn loses no digits.
        self.near = np.array([(2 * s + self.rows) // (2 * self.rows) for s in self.sums], np.int64)
        rest = [s - self.rows * int(m) for s, m in zip(self.sums, self.near)]
        self.rest = np.array([float(Fraction(r, self.rows)) for r in rest])
        self.whole_rest = rest

    def centred(self, grid: np.ndarray) -> np.ndarray:
        return (grid - self.near).astype(np.float64) - self.rest

    def deviations(self, grid: np.ndarray) -> list[int | None]:
        """Exact sums of (rows * entry - sum) squared, or None where they don't fit a long."""
        away = grid - self.near
        most = (int(np.abs(away).max(initial=0)) + 1) * self.rows
        if most * most * grid.shape[1] < 1 << 63:
            return ((away * self.rows - np.array(self.whole_rest, np.int64)) ** 2).sum(1).tolist()
        exact = [sum((self.rows * a - r) ** 2 for a, r in zip(row, self.whole_rest)) for row in away.tolist()]
        return [v if v < 1 << 63 else None for v in exact]


def on_grid(vectors: DataFrame, column: str = "embedding", scale: int = SCALE, offset: int = OFFSET) -> DataFrame:
    """Rows whose vector can be used, with ``grid``: floor(scale * entry) + offset for each entry.

    Vectors that are NULL or empty, or hold entries that are NULL, not finite or beyond about 2^52 / scale, are
    left out, and so are those of another length than most (of the longer one when two are as frequent).
    """
    usable, steps = whole_steps(column, scale, LARGEST)
    rows = vectors.where(usable).withColumn("grid", F.transform(steps, lambda x: x + offset))
    length = rows.groupBy(F.size("grid").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("grid") == (length["length"] if length else 0))


def fit_whitener(grid: DataFrame, components: int = 16) -> Whitener | None:
    """Fit on each distinct ``grid`` vector once; None without rows.

    There are fewer components than asked for when the vectors vary in fewer directions.
    """
    fit = written(grid.select("grid").distinct(), "whitening-fit")
    halves = total(fit, "grid", lambda m: np.array([np.full(m.shape[1], len(m)), (m >> 32).sum(0), (m & 0xFFFFFFFF).sum(0)]))
    if halves is None:
        return None
    counts, high, low = halves.tolist()
    n, sums = counts[0], [(h << 32) + l for h, l in zip(high, low)]
    size = len(sums)
    model = Whitener(n, sums, np.zeros((size, 0)), np.zeros(0), np.zeros(0), 0.0)
    centred = model.centred
    variance = float(total(fit, "grid", lambda m: (centred(m) ** 2).sum(keepdims=True))[0, 0]) / n
    if variance == 0:
        return model

    def product(vectors: np.ndarray) -> np.ndarray:
        def part(m: np.ndarray) -> np.ndarray:
            away = centred(m)
            return away.T @ (away @ vectors)
        return total(fit, "grid", part) / n

    values, found = leading_eigenpairs(product, size, components)
    kept = values > LEAST_VARIANCE * values[0]
    values, found = values[kept], found[:, kept]
    scaled = found / np.sqrt(values)
    spread = scaled.T @ product(scaled)
    return Whitener(n, sums, found, values, values / variance, float(np.abs(spread - np.eye(len(values))).max()))


def whiten(vectors: DataFrame, components: int = 16, row_id: str = "vec_id",
           column: str = "embedding") -> tuple[DataFrame, Whitener | None]:
    """Every usable row (:func:`on_grid`) with its whitened vector, and the model it comes from.

    Returns the row's id, ``whitened`` (an array with one value for each component, by falling eigenvalue) and
    ``deviation``, its exact squared distance from the mean times the squared number of distinct vectors (NULL
    beyond a long). Repeated rows are returned as often as they occur. Without usable rows the result is empty.
    """
    grid = on_grid(vectors.select(row_id, column), column)
    model = fit_whitener(grid, components)
    schema = T.StructType([grid.schema[row_id], T.StructField("whitened", T.ArrayType(T.DoubleType())),
                           T.StructField("deviation", T.LongType())])
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema), None
    scaled = model.components / np.sqrt(model.eigenvalues)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, matrix in matrices(batches, "grid"):
            values = model.centred(matrix) @ scaled
            ends = pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32())
            yield pa.record_batch({row_id: rows.column(row_id),
                                   "whitened": pa.ListArray.from_arrays(ends, pa.array(values.reshape(-1))),
                                   "deviation": pa.array(model.deviations(matrix), pa.int64())})

    return grid.select(row_id, "grid").mapInArrow(project, schema), model
