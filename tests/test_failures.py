"""Loads, builds and gates fail on corrupted inputs and leave the previous tables readable."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.conftest import bronze_row
from tripledger import schemas as S
from tripledger.operators import marts as M
from tripledger.plans import gates, layers
from tripledger.sources.conform import SchemaMismatch, conform_schema
from tripledger.sources.warehouse import Warehouse

RUN = "test-run"


def raw_trips(spark, rows):
    return spark.createDataFrame(rows, S.RAW_TRIP_SCHEMA)


def raw_row(**changes):
    # A made-up delivered trip for the test; tests corrupt single fields of it.
    row = {"VendorID": 1, "tpep_pickup_datetime": dt.datetime(2026, 1, 5, 8),
           "tpep_dropoff_datetime": dt.datetime(2026, 1, 5, 8, 10), "passenger_count": 1.0,
           "trip_distance": 2.0, "RatecodeID": 1.0, "store_and_fwd_flag": b"N", "PULocationID": 1,
           "DOLocationID": 2, "payment_type": 1, "fare_amount": 10.0, "extra": 0.0, "mta_tax": 0.5,
           "tip_amount": 2.0, "tolls_amount": 0.0, "improvement_surcharge": 1.0, "total_amount": 15.0,
           "congestion_surcharge": 2.5, "Airport_fee": None, "cbd_congestion_fee": 0.0, **changes}
    return tuple(row[f.name] for f in S.RAW_TRIP_SCHEMA.fields)


def zones_frame(spark, ids=(1, 2, 3)):
    return spark.createDataFrame([(i, "B", f"Z{i}", "Core") for i in ids],
                                 "LocationID int, Borough string, Zone string, service_zone string")


@pytest.mark.parametrize("width", [19, 21])
def test_wrong_column_count_fails(spark, width):
    df = raw_trips(spark, [raw_row()])
    df = df.drop("cbd_congestion_fee") if width == 19 else df.withColumn("extra_col", F.lit(1))
    with pytest.raises(SchemaMismatch):
        conform_schema(df, S.BRONZE_TRIP_SCHEMA)


def test_fractional_passengers_fail_and_keep_previous(spark):
    wh = Warehouse.scratch(spark, "test-fraction")
    layers.load_bronze(wh, zones_frame(spark), raw_trips(spark, [raw_row()]))
    before = wh.current()
    with pytest.raises(PySparkException):
        layers.load_bronze(wh, zones_frame(spark), raw_trips(spark, [raw_row(passenger_count=1.5)]))
    assert Warehouse(spark, wh.root).current() == before
    assert wh.read(S.BRONZE_TRIPS.name).count() == 1


def test_nan_passengers_become_null(spark):
    out = conform_schema(raw_trips(spark, [raw_row(passenger_count=float("nan"))]), S.BRONZE_TRIP_SCHEMA)
    assert out.first()["passenger_count"] is None


def test_repeated_zone_id_fails_load(spark):
    wh = Warehouse.scratch(spark, "test-zones")
    layers.load_bronze(wh, zones_frame(spark), raw_trips(spark, [raw_row()]))
    with pytest.raises(layers.ConstraintViolation):
        layers.load_bronze(wh, zones_frame(spark, (1, 1, 2)), None)
    with pytest.raises(layers.ConstraintViolation):
        layers.load_bronze(wh, zones_frame(spark), None, mode="append")
    assert wh.read(S.BRONZE_ZONES.name).count() == 3


def test_append_adds_rows(spark):
    wh = Warehouse.scratch(spark, "test-append")
    layers.load_bronze(wh, zones_frame(spark), raw_trips(spark, [raw_row()]))
    layers.load_bronze(wh, None, raw_trips(spark, [raw_row(), raw_row()]), mode="append")
    assert wh.read(S.BRONZE_TRIPS.name).count() == 3


def load(spark, rows, zone_ids=(1, 2, 3), purpose="test-load"):
    wh = Warehouse.scratch(spark, purpose)
    layers.load_bronze(wh, zones_frame(spark, zone_ids), raw_trips(spark, rows))
    return wh


def test_bronze_gate_fails_on_null_times(spark):
    wh = load(spark, [raw_row(), raw_row(tpep_pickup_datetime=None)], purpose="test-gate-null")
    with pytest.raises(gates.GateFailed, match="null_timestamps"):
        gates.bronze_gate(wh, RUN)
    audit = wh.audit.events().filter("status = 'FAILED'").collect()
    assert len(audit) == 1 and audit[0]["stage"] == layers.BRONZE_VALIDATION


def test_bronze_gate_fails_without_trips(spark):
    wh = load(spark, [], purpose="test-gate-empty")
    with pytest.raises(gates.GateFailed, match="not_empty"):
        gates.bronze_gate(wh, RUN)


@pytest.mark.parametrize("changes", [{"PULocationID": 999}, {"store_and_fwd_flag": b"YY"},
                                     {"fare_amount": 100_000_000.0}])
def test_silver_build_refuses_bad_rows_and_keeps_previous(spark, changes):
    wh = load(spark, [raw_row()], purpose="test-silver-bad")
    layers.silver_transform(wh, RUN)
    good = wh.current()
    layers.load_bronze(wh, zones_frame(spark), raw_trips(spark, [raw_row(), raw_row(**changes)]))
    with pytest.raises((layers.ConstraintViolation, PySparkException)):
        layers.silver_transform(wh, RUN)
    now = Warehouse(spark, wh.root).current()
    for t in S.SILVER_TABLES:
        assert now[t.name] == good[t.name]
    assert wh.read(S.CLEAN_TRIPS.name).count() == 1


def test_silver_gate_catches_planted_negative(spark):
    wh = load(spark, [raw_row()] * 3, purpose="test-silver-gate")
    layers.silver_transform(wh, RUN)
    clean = wh.read(S.CLEAN_TRIPS.name)
    planted = clean.withColumn("total_amount", F.lit(Decimal("-1.00")).cast(S.MONEY))
    wh.publish({S.CLEAN_TRIPS.name: planted}, tag="planted")
    with pytest.raises(gates.GateFailed, match="negative_total_amount"):
        gates.silver_gate(wh, RUN)


def test_gold_gate_fails_without_routes(spark):
    wh = load(spark, [raw_row()] * 9, purpose="test-gold-none")
    layers.silver_transform(wh, RUN)
    layers.gold_build(wh, RUN)
    with pytest.raises(gates.GateFailed, match="not_empty on gold.route_performance_summary"):
        gates.gold_gate(wh, RUN)


def test_gold_gate_catches_planted_rows(spark):
    wh = load(spark, [raw_row()] * 10, purpose="test-gold-planted")
    layers.silver_transform(wh, RUN)
    layers.gold_build(wh, RUN)
    assert all(r["passed"] for r in gates.gold_checks(wh).collect())
    daily = wh.read(S.DAILY_MART.name)
    wh.publish({S.DAILY_MART.name: daily.unionByName(daily)}, tag="planted")
    routes = wh.read(S.ROUTE_MART.name).withColumn("trip_count", F.lit(9).cast("long"))
    wh.publish({S.ROUTE_MART.name: routes}, tag="planted")
    failed = {(r["check_name"], r["table_name"]) for r in gates.gold_checks(wh).collect() if not r["passed"]}
    assert failed == {("duplicate_keys", S.DAILY_MART.name), ("route_support", S.ROUTE_MART.name)}


def test_bronze_row_helper_matches_schema():
    assert len(bronze_row()) == len(S.BRONZE_TRIP_COLUMNS)
    assert M.DEFAULT_MIN_ROUTE_TRIPS == 10


def test_published_tables_are_queryable_with_sql(spark):
    wh = load(spark, [raw_row()] * 2, purpose="test-views")
    assert "bronze_raw_taxi_trips" in wh.register_views()
    assert spark.sql("SELECT count(*) AS n FROM bronze_raw_taxi_trips").first()["n"] == 2
