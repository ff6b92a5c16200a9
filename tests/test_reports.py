"""Reports beyond the marts: against plain statements on the delivered tables, and on single trips."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tests.conftest import as_multiset
from tests.test_reference_sql import duck
from tripledger import schemas as S
from tripledger.operators import anomalies, fleet, reporting, revenue
from tripledger.operators import silver as SV
from tripledger.operators.deliveries import delivery_diff
from tripledger.operators.report_sql import REPORT_SQL
from tripledger.plans import catalog as C

QUERIES = {"revenue_by_charge": C.revenue_by_charge, "distance_outliers": C.distance_outliers,
           "zone_quality_drift": C.zone_quality_drift, "trips_under_way": C.trips_under_way,
           "trips_with_zones": C.trips_with_zones}
DAY = dt.date(2026, 1, 5)


@pytest.mark.parametrize("name", sorted(REPORT_SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_equals_statement(spark, data_dir, name, scale):
    df = QUERIES[name](spark, f"{data_dir}/{scale}").drop("trip_id", "updated_at")
    rel = duck(f"{data_dir}/{scale}").sql(REPORT_SQL[name])
    assert df.columns == rel.columns
    assert as_multiset(df.collect()) == as_multiset(rel.fetchall())


def void(**changes):
    return {"fare_amount": D(-10), "total_amount": D(-15), **changes}


@pytest.mark.parametrize("rows,expected", [
    ([{}, void()], (1, 15, 1, 1, 0)),
    # Each void cancels one charge, and each charge is cancelled once.
    ([{}, {}, {}, void(), void()], (3, 45, 2, 2, 15)),
    ([{}, void(), void(), void()], (1, 15, 3, 1, 0)),
    ([{}, void(trip_distance=D("2.001"))], (1, 15, 1, 0, 15)),
    ([{}, void(vendor_id=2), void(total_amount=D(-14))], (1, 15, 2, 0, 15)),
    # NULL equals nothing.
    ([{"vendor_id": None}, void(vendor_id=None)], (1, 15, 1, 0, 15)),
    ([void()], (0, 0, 1, 0, 0)),
])
def test_voids_cancel_charges_one_to_one(bronze_frame, rows, expected):
    out = revenue.net_daily_revenue(bronze_frame(rows)).collect()
    assert [tuple(r) for r in out] == [(DAY, *expected)]
    assert revenue.net_daily_revenue(bronze_frame(rows), ("2025-01-01", "2025-01-31")).count() == 0


def test_charges_add_up_to_revenue(bronze_frame):
    rows = [{"total_amount": D(17)}, {"total_amount": D(11), "mta_tax": None, "fare_amount": D(10)}, void()]
    out = {r["charge"]: (r["trips"], r["amount"]) for r in revenue.revenue_by_charge(bronze_frame(rows)).collect()}
    # 17 - 16 charged, and 11 - 15.5 charged.
    assert out["unexplained"] == (2, D("-3.50")) and out["mta_tax"] == (1, D("0.50")) and out["airport_fee"] == (0, 0)
    assert len(out) == 10 and sum(a for _, a in out.values()) == 28


@pytest.mark.parametrize("distances,median,far", [
    ([1, 1, 3, 3], "2.000", []),
    ([1, 2, 3, 20, 21], "3.000", []),
    ([1, 2, 2, 20, 21], "2.000", [21]),
    ([0, 0, 0, 0, "0.01"], "0.000", ["0.01"]),
    ([1, "1.01", 11, "0.01"], "1.005", [11]),
    ([1, 1, 50], None, []),
])
def test_outliers_of_a_route(bronze_frame, distances, median, far):
    clean = SV.clean_trips(bronze_frame([{"trip_distance": D(d)} for d in distances]), with_ids=False)
    medians = [r["route_median_distance"] for r in anomalies.route_medians(clean, min_trips=4).collect()]
    assert medians == ([D(median)] if median else [])
    out = anomalies.distance_outliers(clean, min_trips=4).collect()
    assert [r["trip_distance"] for r in out] == [D(d) for d in far]


def test_drift_flags_only_a_clear_rise(bronze_frame):
    def day(number, rows, bad):
        at = dt.datetime(2026, 1, number, 8)
        trip = {"tpep_pickup_datetime": at, "tpep_dropoff_datetime": at + dt.timedelta(minutes=5)}
        return [{**trip, "passenger_count": None if i < bad else 1} for i in range(rows)]

    # Shares 0, 0.1, 0.2, 0.3 and 1; the median is 0.2, so 0.3 is exactly 0.10 above it.
    rows = day(1, 10, 0) + day(2, 10, 1) + day(3, 10, 2) + day(4, 10, 3) + day(5, 9, 9)
    out = {r["pickup_date"].day: r for r in anomalies.zone_quality_drift(bronze_frame(rows)).collect()}
    assert {r["zone_median_share"] for r in out.values()} == {D("0.2")}
    assert out[4]["rise"] == D("0.1") and out[5]["rise"] == D("0.8") and out[1]["rise"] == D("-0.2")
    assert not any(r["degraded"] for r in out.values())
    lower = anomalies.zone_quality_drift(bronze_frame(rows), max_rise="0.0999", min_rows=9).where("degraded").collect()
    assert {r["pickup_date"].day for r in lower} == {4, 5}


def test_a_trip_that_ends_as_another_starts_does_not_overlap_it(bronze_frame):
    at = lambda *t: dt.datetime(2026, 1, *t)
    trips = [(at(5, 8, 0), at(5, 8, 30)), (at(5, 8, 30), at(5, 9, 15)), (at(5, 8, 59), at(5, 9, 0)),
             (at(31, 23, 30), dt.datetime(2026, 2, 3))]
    clean = SV.clean_trips(bronze_frame([{"tpep_pickup_datetime": a, "tpep_dropoff_datetime": b} for a, b in trips]),
                           with_ids=False)
    out = {r["hour_start"]: tuple(r)[1:] for r in fleet.trips_under_way(clean).collect()}
    assert len(out) == 744
    assert out[at(5, 8)] == (2, at(5, 8, 59), D("1.02"))
    assert out[at(5, 9)] == (1, at(5, 9), D("0.25"))
    assert out[at(31, 23)] == (1, at(31, 23, 30), D("0.50")) and out[at(7, 3)] == (0, at(7, 3), 0)


def test_trips_keep_unknown_zones(spark, bronze_frame):
    zones = spark.createDataFrame([(1, "B", " Port ", "Unknown", None)], S.SILVER_ZONE_SCHEMA)
    clean = SV.clean_trips(bronze_frame([{}, {}, {"do_location_id": 1}]), with_ids=False)
    out = reporting.trips_with_zones(clean, zones)
    assert out.count() == 3 and out.agg(F.sum("total_amount")).first()[0] == 45
    ends = as_multiset(out.select("pickup_zone", "pickup_service_zone", "dropoff_zone").collect())
    assert ends == {(" Port ", "Unknown", None): 2, (" Port ", "Unknown", " Port "): 1}


def test_ranks_break_ties_by_key(spark):
    zones = spark.createDataFrame([(i, "B", f"Z{i}", "S", None) for i in (1, 2)], S.SILVER_ZONE_SCHEMA)
    marts = {t.name: spark.createDataFrame([], t.schema) for t in S.GOLD_TABLES}
    marts[S.ROUTE_MART.name] = spark.createDataFrame(
        [(1, 2, 1, 5, None, None, None), (2, 1, 2, 5, None, None, None), (3, 1, 3, 9, None, None, None)], S.ROUTE_SCHEMA)
    marts[S.PAYMENT_MART.name] = spark.createDataFrame(
        [(n, 1, D(1), D(1), D(share), None) for n, share in (("b", 40), ("a", 40), ("c", 20))], S.PAYMENT_SCHEMA)
    out = reporting.business_analytics(marts, zones, limit=2).collect()
    assert [tuple(r) for r in out] == [
        ("payment_mix", 1, "a", D(40)), ("payment_mix", 2, "b", D(40)),
        ("top_routes", 1, "1 Z1 > 3", D(9)), ("top_routes", 2, "1 Z1 > 2 Z2", D(5))]


def test_forecast_beats_the_plain_mean(spark, data_dir):
    out = C.zone_demand_forecast(spark, f"{data_dir}/sf0.01").toPandas()
    assert len(out) == 265 * 168 == len(out.drop_duplicates(["location_id", "hour_start"]))
    assert (out.predicted_trips >= 0).all()
    clean = C.Sources(spark, f"{data_dir}/sf0.01").clean
    learned = clean.where("pickup_datetime < timestamp_ntz'2026-01-25'").groupBy(
        F.col("pulocation_id").alias("location_id"), F.col("pickup_hour").alias("hour")).count().toPandas()
    plain = out.assign(hour=out.hour_start.dt.hour).merge(learned, how="left")["count"].fillna(0).values / 24
    came = clean.where("pickup_datetime >= timestamp_ntz'2026-01-25' and pickup_datetime < timestamp_ntz'2026-02-01'")
    assert out.actual_trips.sum() == came.count()
    error = lambda guess: ((guess - out.actual_trips.values) ** 2).sum()
    assert error(out.predicted_trips.values) <= error(plain)


def test_difference_of_deliveries_counts_repeats(bronze_frame):
    stored = bronze_frame([{}, {}, {}, {"vendor_id": None}, {"tpep_pickup_datetime": None, "total_amount": None}])
    again = bronze_frame([{}, {"vendor_id": None}, {"trip_distance": D(3), "total_amount": D(20)}])
    out = {r["pickup_date"]: tuple(r)[1:] for r in delivery_diff(stored, again).collect()}
    assert out == {DAY: (4, 3, 2, 2, 1, D(-10)), None: (1, 0, 0, 1, 0, D(0))}
    assert delivery_diff(stored, stored).where("removed_rows + added_rows > 0 or amount_change <> 0").count() == 0
