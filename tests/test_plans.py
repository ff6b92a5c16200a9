"""Physical plans: pushed filters, pruned scans, equi-joins only, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io

import pytest

from tripledger.operators import marts as M
from tripledger.operators import quality as Q
from tripledger.plans import catalog as C

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def lazy_marts(spark, folder):
    s = C.Sources(spark, folder)
    return M.build_marts(s.zones, s.clean)


@pytest.mark.parametrize("name", [
    "zone_trip_join", "conditional_aggregates", "constraint_foreign_key", "mart_consistency",
    "bronze_reconciliation", "clean_trips", "duplicate_trip_rows", "zone_outcome_rates",
])
def test_no_pairwise_join_or_python(spark, sf0001, name):
    text = plan(getattr(C, name)(spark, sf0001))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


def test_marts_plan_no_pairwise_join_or_python(spark, sf0001):
    for name, df in lazy_marts(spark, sf0001).items():
        text = plan(df)
        for op in FORBIDDEN:
            assert op not in text, f"{name} plans {op}"


def test_period_and_null_tests_reach_the_scan(spark, sf0001):
    text = plan(C.valid_trips(spark, sf0001))
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime)" in text
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2026-01-01T00:00)" in text
    assert "LessThan(tpep_pickup_datetime,2026-02-01T00:00)" in text


def test_marts_read_only_the_columns_they_use(spark, sf0001):
    text = plan(lazy_marts(spark, sf0001)["gold.daily_trip_summary"])
    scan = [line for line in text.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert scan, text
    joined = " ".join(scan)
    for unused in ("store_and_fwd_flag", "RatecodeID", "tolls_amount", "cbd_congestion_fee", "mta_tax"):
        assert unused not in joined, f"daily summary reads {unused}"


def test_hot_keys_are_pre_aggregated(spark, sf0001):
    text = plan(lazy_marts(spark, sf0001)["gold.zone_performance_summary"])
    assert "partial_count" in text or "partial_sum" in text


@pytest.mark.parametrize("name, scans", [
    ("mart_consistency", 1), ("constraint_primary_key", 4), ("table_row_counts", 3), ("check_not_empty", 2), ("layer_row_total", 2)])
def test_trips_are_read_once_for_each_table(spark, sf0001, name, scans):
    tree = plan(getattr(C, name)(spark, sf0001))
    assert 0 < sum("Location" in line and "taxi_trips" in line for line in tree.splitlines()) <= scans


def test_primary_key_counts_repeated_values_and_null_rows(spark):
    rows = [(1, "a"), (1, "b"), (1, "c"), (2, "d"), (3, "e"), (3, "f"), (None, "g"), (None, "h")]
    zones = spark.createDataFrame(rows, "location_id int, zone string")
    found = Q.constraint_primary_key({"silver.taxi_zones": zones, "bronze.raw_taxi_zones": zones.limit(0)})
    assert {r.table_name: (r.duplicate_keys, r.null_keys) for r in found.collect()} == {
        "silver.taxi_zones": (2, 2), "bronze.raw_taxi_zones": (0, 0)}
