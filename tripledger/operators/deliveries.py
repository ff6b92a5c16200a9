"""Deliveries of trips that differ from what is stored, or from one another."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger import schemas as S
from tripledger.sources.conform import SchemaMismatch


def delivery_diff(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per pickup date: rows stored, delivered, unchanged, removed and added, and the change of the total amount.

    Both sides are bronze trips. Rows are equal when all columns are, NULLs included. Repeats count: a row stored
    n times and delivered m times is unchanged min(n, m) times. Trips without a pickup time form one row. Equal
    rows are counted before the shuffle, so a row repeated very often costs one count for each task.
    """
    columns = S.BRONZE_TRIP_COLUMNS
    both = stored.select(*columns, F.lit(1).alias("s"), F.lit(0).alias("d")).unionByName(
        delivered.select(*columns, F.lit(0).alias("s"), F.lit(1).alias("d")))
    rows = both.groupBy(*columns).agg(F.sum("s").alias("s"), F.sum("d").alias("d"))
    amount = F.coalesce(F.sum(F.col("total_amount") * (F.col("d") - F.col("s")).cast("decimal(18,0)")), F.lit(0))
    return rows.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date")).agg(
        F.sum("s").alias("stored_rows"), F.sum("d").alias("delivered_rows"),
        F.sum(F.least("s", "d")).alias("unchanged_rows"),
        F.sum(F.greatest(F.col("s") - F.col("d"), F.lit(0))).alias("removed_rows"),
        F.sum(F.greatest(F.col("d") - F.col("s"), F.lit(0))).alias("added_rows"),
        amount.cast(S.REVENUE).alias("amount_change"))


def delivered_by_name(raw: DataFrame) -> DataFrame:
    """A trip delivery with its columns put in the delivered order by name, whatever their case.

    A column that the delivery lacks is NULL; an unknown or repeated name fails.
    """
    found: Mapping[str, str] = {c.lower(): c for c in raw.columns}
    known = {f.name.lower(): f for f in S.RAW_TRIP_SCHEMA.fields}
    unknown = sorted(set(found) - set(known))
    if unknown or len(found) < len(raw.columns):
        raise SchemaMismatch(f"unknown or repeated trip columns: {', '.join(unknown) or ', '.join(raw.columns)}")
    return raw.select(*[
        (F.col(f"`{found[name]}`") if name in found else F.lit(None).cast(field.dataType)).alias(field.name)
        for name, field in known.items()])
