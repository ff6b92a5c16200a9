"""Jobs that correct a filled warehouse end like a build from scratch, can be repeated, and fail as a whole."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import as_multiset
from tests.test_failures import raw_row, raw_trips, zones_frame
from tests.test_medallion import contents
from tripledger import schemas as S
from tripledger.operators.merge import RepeatedSourceKey
from tripledger.operators.staging import fill_unknown, snake_case_columns
from tripledger.plans import closing, corrections, layers
from tripledger.sources.conform import SchemaMismatch
from tripledger.sources.warehouse import Warehouse

WEEK = (dt.date(2026, 1, 12), dt.date(2026, 1, 18))
WIDER = (dt.date(2025, 12, 29), dt.date(2026, 2, 1))
BUILT = (*S.SILVER_TABLES, *S.GOLD_TABLES)


def filled(spark, trips, zones, period=None, gold=True):
    warehouse = Warehouse.scratch(spark, "test-corrections")
    layers.load_bronze(warehouse, fill_unknown(snake_case_columns(zones)), trips)
    layers.build_silver(warehouse, period)
    if gold:
        layers.build_gold(warehouse)
    return warehouse


@pytest.fixture(scope="module")
def delivered(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/taxi_trips.parquet"), spark.read.parquet(f"{sf0001}/taxi_zones.parquet")


def distinct_ids(warehouse):
    for table, key in ((S.CLEAN_TRIPS.name, "trip_id"), (S.QUALITY_ISSUES.name, "issue_id")):
        rows = warehouse.read(table)
        assert rows.count() == rows.select(key).distinct().count() > 0


def test_reload_equals_a_build_from_the_corrected_trips(spark, delivered):
    trips, zones = delivered
    warehouse = filled(spark, trips, zones)
    corrected = trips.distinct()
    first = corrections.period_reload(warehouse, corrected, "run", WEEK)
    inside = F.to_date("tpep_pickup_datetime").between(*map(F.lit, WEEK))
    expected = filled(spark, trips.where(~F.coalesce(inside, F.lit(False))).union(corrected.where(inside)), zones)
    for table in (S.BRONZE_TRIPS, *BUILT):
        assert contents(warehouse, table.name) == contents(expected, table.name)
    distinct_ids(warehouse)

    other_days = [p for p in warehouse.current()[S.BRONZE_TRIPS.name] if "2026-01-1" not in p]
    report = as_multiset(first.collect())
    again = corrections.period_reload(Warehouse(spark, warehouse.root), corrected, "run", WEEK)
    assert as_multiset(again.collect()) == report == as_multiset(corrections.dated_rows(expected).collect())
    assert set(other_days) <= set(Warehouse(spark, warehouse.root).current()[S.BRONZE_TRIPS.name])
    distinct_ids(Warehouse(spark, warehouse.root))


def test_failed_reload_keeps_every_table(spark, delivered, monkeypatch):
    warehouse = filled(spark, *delivered)
    before = warehouse.current()
    monkeypatch.setattr(layers, "build_gold", lambda *a: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        corrections.period_reload(warehouse, delivered[0].limit(10), "run", WEEK)
    assert warehouse.current() == before == Warehouse(spark, warehouse.root).current()
    status = {r["stage"]: r["status"] for r in warehouse.audit.events().where("status <> 'STARTED'").collect()}
    assert status == {layers.BRONZE_LOAD: "SUCCESS", layers.SILVER_TRANSFORM: "SUCCESS", layers.GOLD_BUILD: "FAILED"}


def test_reload_can_empty_a_period(spark):
    warehouse = filled(spark, raw_trips(spark, [raw_row(), raw_row()]), zones_frame(spark))
    out = corrections.period_reload(warehouse, raw_trips(spark, []), "run", (dt.date(2026, 1, 5), dt.date(2026, 1, 5)))
    assert out.count() == 0 and warehouse.read(S.CLEAN_TRIPS.name).count() == 0
    corrections.period_reload(warehouse, raw_trips(spark, [raw_row()]), "run", (dt.date(2026, 1, 5), dt.date(2026, 1, 5)))
    assert warehouse.read(S.CLEAN_TRIPS.name).count() == warehouse.read(S.BRONZE_TRIPS.name).count() == 1


def test_release_equals_silver_of_the_wider_period(spark, delivered):
    warehouse = filled(spark, *delivered, gold=False)
    before = warehouse.read(S.QUALITY_ISSUES.name).count()
    out = corrections.quarantine_release(warehouse, "run", WIDER)
    rows = {(r["issue_type"], r["outcome"]): r["rows"] for r in out.collect()}
    assert rows["Outside Date Range", "released"] > 0 and sum(rows.values()) == before
    expected = filled(spark, *delivered, period=WIDER, gold=False)
    for table in S.SILVER_TABLES:
        assert contents(warehouse, table.name) == contents(expected, table.name)
    distinct_ids(warehouse)
    again = corrections.quarantine_release(warehouse, "run", WIDER)
    assert {r["outcome"] for r in again.collect()} == {"kept"}
    with pytest.raises(ValueError, match="must contain"):
        corrections.quarantine_release(warehouse, "run", WEEK)


def test_revised_zones_move_trips_between_boroughs(spark):
    trips = raw_trips(spark, [raw_row(), raw_row(), raw_row(PULocationID=2)])
    warehouse = filled(spark, trips, zones_frame(spark))
    revision = spark.createDataFrame([(1, "b", "New", None), (9, "C", "Z9", "Core")],
                                     "LocationID int, Borough string, Zone string, service_zone string")
    out = {r["borough"]: tuple(r)[1:] for r in corrections.zone_revision_rollout(warehouse, revision, "run").collect()}
    assert out == {"B": (3, 2, 3, 1, 45, 15), "b": (0, 1, 0, 2, 0, 30), "C": (0, 1, 0, 0, 0, 0)}
    mart = {r["location_id"]: (r["zone"], r["total_pickups"]) for r in warehouse.read(S.ZONE_MART.name).collect()}
    assert mart == {1: ("New", 2), 2: ("Z2", 1), 3: ("Z3", 0), 9: ("Z9", 0)}
    again = corrections.zone_revision_rollout(warehouse, revision, "run").collect()
    assert all((r[1], r[3], r[5]) == (r[2], r[4], r[6]) for r in again)
    before = warehouse.current()
    with pytest.raises(RepeatedSourceKey):
        corrections.zone_revision_rollout(warehouse, revision.union(revision), "run")
    assert warehouse.current() == before


def test_backfill_binds_by_name_and_repeats_nothing(spark):
    old = raw_trips(spark, [raw_row(), raw_row()]).drop("cbd_congestion_fee").withColumnRenamed("Airport_fee", "AIRPORT_FEE")
    new = raw_trips(spark, [raw_row(trip_distance=3.0)])
    new = new.select(*reversed(new.columns)).withColumn("VendorID", F.col("VendorID").cast("long"))
    loads = []
    for deliveries in ({"2024": old, "2025": new}, {"2025": new, "2024": old}):
        warehouse = Warehouse.scratch(spark, "test-backfill")
        for _ in range(2):
            counts = corrections.history_backfill(warehouse, deliveries, "run")
        assert {r[0]: r[1] for r in counts.collect()} == {"2024": 2, "2025": 1}
        loads.append(contents(warehouse, S.BRONZE_TRIPS.name))
    assert loads[0] == loads[1] and sum(loads[0].values()) == 3
    assert warehouse.read(S.BRONZE_TRIPS.name).where("cbd_congestion_fee is null").count() == 2
    before = warehouse.current()
    with pytest.raises(SchemaMismatch, match="colour"):
        corrections.history_backfill(warehouse, {"2026": new, "2027": new.withColumn("colour", F.lit(1))}, "run")
    assert warehouse.current() == before


def test_closing_reports_are_logged_for_each_run(spark):
    warehouse = filled(spark, raw_trips(spark, [raw_row(), raw_row()]), zones_frame(spark))
    assert closing.logged_analytics(warehouse).count() == 0
    first = closing.log_business_analytics(warehouse, "one").collect()
    assert {(r["report"], r["item"]) for r in first} >= {("busiest_dates", "2026-01-05"), ("peak_hours", "8"),
                                                         ("top_zones", "1 Z1"), ("payment_mix", "Credit Card")}
    second = closing.log_business_analytics(warehouse, "two").collect()
    assert as_multiset(first) == as_multiset(second)
    assert closing.logged_analytics(warehouse).groupBy("run_id").count().count() == 2
