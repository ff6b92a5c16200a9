"""Clustering by centroids on whole numbers, with an exact search that skips most centroids.

Centroids are sorted by the mean of their components. The search for a vector starts at its own mean and moves
outwards. Means and deviations bound the distance from below: once the difference of means alone exceeds the
best distance, every centroid further out is ruled out as well. What remains is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripledger.llm.tables import written
from tripledger.llm.vectors import matrices, total, whole_steps

SCALE = 64
# Entries below this size keep squared distances of a few hundred components within a long.
LARGEST = 1 << 26
# Bounds are computed in floating point, so they only rule out what is worse by more than its rounding.
SLACK = 1 - 1e-9


class CentroidSearch:
    """Finds the nearest of some centroids, the one with the smaller number among equals."""

    def __init__(self, centroids: np.ndarray):
        self.sums, self.spreads = self._figures(centroids)
        self.order = np.argsort(self.sums, kind="stable")
        self.sums, self.spreads = self.sums[self.order], self.spreads[self.order]
        self.centroids = centroids[self.order]

    @staticmethod
    def _figures(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sums of components, and their deviations times the square root of the length."""
        sums = vectors.sum(1).astype(np.float64)
        squares = (vectors.astype(np.float64) ** 2).sum(1) * vectors.shape[1]
        return sums, np.sqrt(np.maximum(squares - sums**2, 0))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Number of the nearest centroid, the squared distance to it, and how many distances were computed."""
        length, count = vectors.shape[1], len(self.centroids)
        sums, spreads = self._figures(vectors)
        # Sentinels at both ends: infinitely far, so a search never moves past them.
        means = np.concatenate([[-np.inf], self.sums, [np.inf]])
        above = np.searchsorted(self.sums, sums) + 1
        below = above - 1
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        number = np.full(len(vectors), count)
        live, compared = np.arange(len(vectors)), 0
        while len(live):
            down, up = sums[live] - means[below[live]], means[above[live]] - sums[live]
            take = np.where(down <= up, below[live], above[live])
            apart = np.minimum(down, up)
            reach = best[live].astype(np.float64) * length
            near = np.isfinite(apart) & (apart**2 * SLACK <= reach)
            live, take, apart, reach = live[near], take[near], apart[near], reach[near]
            at = take - 1
            close = (apart**2 + (spreads[live] - self.spreads[at]) ** 2) * SLACK <= reach
            rows, at = live[close], at[close]
            distance = ((vectors[rows] - self.centroids[at]) ** 2).sum(1)
            compared += len(rows)
            better = (distance < best[rows]) | ((distance == best[rows]) & (self.order[at] < number[rows]))
            best[rows[better]], number[rows[better]] = distance[better], self.order[at[better]]
            down = take == below[live]
            below[live[down]] -= 1
            above[live[~down]] += 1
        return number, best, compared


def _first_centroids(kept: DataFrame, count: int, row_id: str) -> np.ndarray:
    """The vectors whose ids have the smallest hashes: a choice at random that every run makes alike."""
    mark = F.sha2(F.concat(F.lit("1:"), F.col(row_id).cast("string")), 256)
    first = kept.select(mark.alias("mark"), "steps").orderBy(F.asc_nulls_last("mark"), "steps").limit(count)
    return np.array([r["steps"] for r in first.collect()], np.int64)


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64,
                    row_id: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Assign every vector to one of ``clusters`` centroids after ``rounds`` of moving them to their means.

    Entries become floor(64 * entry); centroids are whole numbers too (the floor of each mean), so results don't
    depend on how rows are split among tasks. Left out are vectors of another length than ``dimensions`` and
    those with entries that are NULL, not finite or beyond about a million. Returns the row's id, cluster,
    distance (squared), cluster_inertia and inertia (distance summed over the cluster and over all), and
    centroid (an array). Repeated rows are returned as often as they occur; with fewer rows than clusters, each
    row starts one.
    """
    usable, steps = whole_steps(column, SCALE, LARGEST)
    kept = written(vectors.where(usable & (F.size(column) == dimensions)).select(row_id, steps.alias("steps")), "vectors")
    centroids = _first_centroids(kept, clusters, row_id)
    schema = T.StructType([kept.schema[row_id], T.StructField("cluster", T.IntegerType()),
                           T.StructField("distance", T.LongType())])
    if not len(centroids):
        empty = kept.sparkSession.createDataFrame([], schema)
        return empty.selectExpr("*", "0L as cluster_inertia", "0L as inertia", "array(0L) as centroid")
    for _ in range(rounds):
        centroids = _moved(kept, centroids)
    search = CentroidSearch(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, matrix in matrices(batches, "steps"):
            number, distance, _ = search.nearest(matrix)
            yield pa.record_batch({row_id: rows.column(row_id), "cluster": pa.array(number, pa.int32()),
                                   "distance": pa.array(distance, pa.int64())})

    assigned = written(kept.mapInArrow(assign, schema), "assigned")
    # One row for each cluster.
    sums = {r["cluster"]: r["inertia"] for r in
            assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    figures = kept.sparkSession.createDataFrame(
        [(c, s, sum(sums.values()), centroids[c].tolist()) for c, s in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(figures), "cluster").select(
        row_id, "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def _moved(kept: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floor of the mean of its vectors; one without vectors stays."""
    search = CentroidSearch(centroids)

    def part(matrix: np.ndarray) -> np.ndarray:
        number, _, _ = search.nearest(matrix)
        order = np.argsort(number, kind="stable")
        found, first = np.unique(number[order], return_index=True)
        sums = np.zeros((len(centroids), matrix.shape[1] + 1), np.int64)
        sums[found, :-1] = np.add.reduceat(matrix[order], first)
        sums[found, -1] = np.diff(np.append(first, len(matrix)))
        return sums

    sums = total(kept, "steps", part)
    counts = sums[:, -1:]
    return np.where(counts > 0, sums[:, :-1] // np.maximum(counts, 1), centroids)
