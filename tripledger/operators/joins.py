"""Join helpers for the zone dimension against trip-sized data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.session import scratch_folder

# A dimension is broadcast only when its row count is at most this bound.
MAX_BROADCAST_DIMENSION_ROWS = 1_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_DIMENSION_ROWS) -> DataFrame:
    """Hint a broadcast of a dimension after checking its size; beyond the bound, a shuffle join.

    The zone lookup has a few hundred rows, so the check is one cheap count and
    the trip side is never shuffled for the join.
    """
    if dim.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dim)
    return dim


def written_dimension(dim: DataFrame, purpose: str) -> DataFrame:
    """A small side that is costly to compute, written once so that neither the size check nor the join repeats it."""
    path = scratch_folder(dim.sparkSession, purpose)
    dim.write.parquet(path)
    return bounded_broadcast(dim.sparkSession.read.schema(dim.schema).parquet(path))
