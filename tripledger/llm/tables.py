"""Intermediate tables of multi-step operators, written to the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripledger.session import scratch_folder


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a new Parquet table, so that later steps neither recompute it nor depend on executors.

    The tables stay below the shared folder for the session's other steps and are the cluster's to clear.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
