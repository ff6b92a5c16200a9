"""Quality gates between layers: run the checks, audit the outcome, stop on the first failure."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger import schemas as S
from tripledger.operators import quality as Q
from tripledger.operators.marts import DEFAULT_MIN_ROUTE_TRIPS
from tripledger.plans.layers import (
    BRONZE_VALIDATION,
    GOLD_VALIDATION,
    SILVER_VALIDATION,
    audited,
)
from tripledger.sources.warehouse import Warehouse


class GateFailed(ValueError):
    """A quality gate found a violation; the run must stop."""


def _stack(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def bronze_checks(warehouse: Warehouse) -> DataFrame:
    """Both bronze tables have rows; no trip lacks a pickup or dropoff time."""
    trips = warehouse.read(S.BRONZE_TRIPS.name)
    return _stack([
        Q.table_checks(warehouse.read(S.BRONZE_ZONES.name), S.BRONZE_ZONES.name,
                       {"not_empty": Q.empty_violation()}),
        Q.table_checks(trips, S.BRONZE_TRIPS.name,
                       {"not_empty": Q.empty_violation(), "null_timestamps": Q.null_timestamp_violations()}),
    ])


def silver_checks(warehouse: Warehouse) -> DataFrame:
    """Silver trips and zones have rows, no negative totals or distances, no repeated zone id."""
    clean = warehouse.read(S.CLEAN_TRIPS.name)
    zones = warehouse.read(S.SILVER_ZONES.name)
    return _stack([
        Q.table_checks(clean, S.CLEAN_TRIPS.name, {
            "not_empty": Q.empty_violation(),
            "negative_total_amount": F.count_if(F.col("total_amount") < 0),
            "negative_trip_distance": F.count_if(F.col("trip_distance") < 0),
        }),
        Q.table_checks(zones, S.SILVER_ZONES.name, {"not_empty": Q.empty_violation()}),
        Q.duplicate_key_check(zones, S.SILVER_ZONES.name, ["location_id"]),
    ])


def gold_checks(warehouse: Warehouse, min_trips: int = DEFAULT_MIN_ROUTE_TRIPS) -> DataFrame:
    """Every mart has rows, shares lie in 0-100, routes meet the threshold, date and hour keys are unique."""
    frames = [Q.table_checks(warehouse.read(t.name), t.name, {"not_empty": Q.empty_violation()})
              for t in S.GOLD_TABLES]
    frames += [
        Q.table_checks(warehouse.read(S.PAYMENT_MART.name), S.PAYMENT_MART.name,
                       {"percentage_range": Q.percentage_violations()}),
        Q.table_checks(warehouse.read(S.ROUTE_MART.name), S.ROUTE_MART.name,
                       {"route_support": F.count_if(F.col("trip_count") < min_trips)}),
        Q.duplicate_key_check(warehouse.read(S.DAILY_MART.name), S.DAILY_MART.name, ["summary_date"]),
        Q.duplicate_key_check(warehouse.read(S.HOURLY_MART.name), S.HOURLY_MART.name, ["hour_slot"]),
    ]
    return _stack(frames)


ROW_COUNT = "_rows"


def row_count(df: DataFrame, table_name: str) -> DataFrame:
    """A table's row count as a check row, for the gate's audit record; it never fails."""
    return df.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
        F.lit(ROW_COUNT).alias("check_name"), F.lit(table_name).alias("table_name"), "violations",
        F.lit(True).alias("passed"))


def run_gate(warehouse: Warehouse, run_id: str, stage: str, object_name: str, checks: DataFrame) -> DataFrame:
    """Evaluate a gate's checks in one job, audit the outcome, and raise on the first failed check.

    The audited row count is the sum of the ``_rows`` entries of the checks.
    """
    spark = warehouse.spark
    with audited(warehouse, run_id, stage, object_name) as attempt:
        # One row per check: a bounded result.
        collected = checks.collect()
        attempt.rows_affected = sum(r["violations"] for r in collected if r["check_name"] == ROW_COUNT)
        rows = [r for r in collected if r["check_name"] != ROW_COUNT]
        for r in rows:
            if not r["passed"]:
                raise GateFailed(f"{stage}: check {r['check_name']} on {r['table_name']} "
                                 f"found {r['violations']} violations")
    return spark.createDataFrame(rows, "check_name string, table_name string, violations bigint, passed boolean")


def bronze_gate(warehouse: Warehouse, run_id: str) -> DataFrame:
    """Gate before silver, audited as ``bronze_validation`` with the bronze trip count."""
    checks = bronze_checks(warehouse).unionByName(
        row_count(warehouse.read(S.BRONZE_TRIPS.name), S.BRONZE_TRIPS.name))
    return run_gate(warehouse, run_id, BRONZE_VALIDATION, S.BRONZE_TRIPS.name, checks)


def silver_gate(warehouse: Warehouse, run_id: str) -> DataFrame:
    """Gate before gold, audited as ``silver_validation`` with the clean trip count."""
    checks = silver_checks(warehouse).unionByName(
        row_count(warehouse.read(S.CLEAN_TRIPS.name), S.CLEAN_TRIPS.name))
    return run_gate(warehouse, run_id, SILVER_VALIDATION, S.CLEAN_TRIPS.name, checks)


def gold_gate(warehouse: Warehouse, run_id: str, min_trips: int = DEFAULT_MIN_ROUTE_TRIPS) -> DataFrame:
    """Gate after gold, audited as ``gold_validation`` with the sum of the mart row counts."""
    checks = _stack([gold_checks(warehouse, min_trips),
                     *[row_count(warehouse.read(t.name), t.name) for t in S.GOLD_TABLES]])
    return run_gate(warehouse, run_id, GOLD_VALIDATION, "gold.*", checks)
