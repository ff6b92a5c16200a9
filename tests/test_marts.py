"""The five marts on a twelve-trip fixture with hand-derived expected rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from tripledger.operators import marts as M
from tripledger.operators import silver as SV


def trip(pickup, seconds, pu, do, pay, dist, fare, tip, total):
    return {"tpep_pickup_datetime": pickup, "tpep_dropoff_datetime": pickup + dt.timedelta(seconds=seconds),
            "pu_location_id": pu, "do_location_id": do, "payment_type": pay, "trip_distance": D(dist),
            "fare_amount": D(fare), "tip_amount": None if tip is None else D(tip), "total_amount": D(total)}


@pytest.fixture
def fixture(spark, bronze_frame):
    rows = [trip(dt.datetime(2026, 1, 5, 8), 600, 1, 2, 1, "2.000", "10.00", "2.00", "15.00")] * 10
    rows += [trip(dt.datetime(2026, 1, 6, 8, 30), 1200, 1, 1, 2, "1.235", "20.00", None, "21.00"),
             trip(dt.datetime(2026, 1, 3, 23), 100, 2, 3, 0, "0.000", "0.00", "0.00", "0.00")]
    clean = SV.clean_trips(bronze_frame(rows))
    zones = spark.createDataFrame([(i, f"B{i}", f"Z{i}", "Core") for i in range(1, 5)],
                                  "location_id int, borough string, zone string, service_zone string")
    return zones, clean


def rows_of(df, drop=("updated_at",)):
    return sorted(tuple(r) for r in df.drop(*drop).collect())


def test_daily(fixture):
    _, clean = fixture
    assert rows_of(M.daily_trip_summary(clean)) == [
        (dt.date(2026, 1, 3), 1, D("0.00"), D("0.00"), D("0.00"), D("1.67"), 1, 1),
        (dt.date(2026, 1, 5), 10, D("150.00"), D("10.00"), D("2.00"), D("10.00"), 1, 1),
        (dt.date(2026, 1, 6), 1, D("21.00"), D("20.00"), D("1.24"), D("20.00"), 1, 1),
    ]


def test_hourly(fixture):
    _, clean = fixture
    assert rows_of(M.hourly_demand_summary(clean)) == [(8, D("5.50"), 10, D("171.00")), (23, D("1.00"), 1, D("0.00"))]


def test_zone(fixture):
    zones, clean = fixture
    assert rows_of(M.zone_performance_summary(zones, clean), ("updated_at", "borough", "zone")) == [
        (1, 11, 1, D("171.00"), D("10.91"), D("2.00")),
        (2, 1, 10, D("0.00"), D("0.00"), D("0.00")),
        (3, 0, 1, D("0.00"), D("0.00"), D("0.00")),
        (4, 0, 0, D("0.00"), D("0.00"), D("0.00")),
    ]


def test_payment(fixture):
    _, clean = fixture
    assert rows_of(M.payment_behavior_summary(clean)) == sorted([
        ("Credit Card", 10, D("150.00"), D("2.00"), D("83.33")),
        ("Cash", 1, D("21.00"), D("0.00"), D("8.33")),
        ("Other", 1, D("0.00"), D("0.00"), D("8.33")),
    ])


def test_route(fixture):
    _, clean = fixture
    assert rows_of(M.route_performance_summary(clean), ("updated_at", "route_id")) == [(1, 2, 10, D("10.00"), D("10.00"))]
    assert M.route_performance_summary(clean, min_trips=1).count() == 3
    assert M.route_performance_summary(clean, min_trips=11).count() == 0


def test_zone_trip_join_law(fixture):
    zones, clean = fixture
    pairs = M.zone_trip_join(zones, clean)
    per_zone = {r["location_id"]: r["count"] for r in pairs.groupBy("location_id").count().collect()}
    # Zone 1: 11 pickups + 1 dropoff - 1 same-zone trip; zone 4 is idle and appears once.
    assert per_zone == {1: 11, 2: 11, 3: 1, 4: 1}
    idle = pairs.filter("location_id = 4").first()
    assert idle["trip_id"] is None and idle["total_amount"] is None


def test_conditional_aggregates_leave_gaps(fixture):
    zones, clean = fixture
    got = {r["location_id"]: tuple(r)[1:] for r in M.conditional_aggregates(zones, clean).collect()}
    assert got[1] == (11, 1, D("171.00"), D("120.00"), 10)
    assert got[4] == (0, 0, None, None, 0)
    assert {r["location_id"]: r["pickup_revenue"] for r in M.zone_pickup_revenue(zones, clean).collect()}[4] == D("0.00")


def test_distinct_and_approximate_zone_counts(fixture):
    _, clean = fixture
    exact = {r[0]: tuple(r)[1:] for r in M.distinct_zone_counts(clean).collect()}
    approx = {r[0]: tuple(r)[1:] for r in M.approx_daily_zone_counts(clean).collect()}
    assert exact == approx == {dt.date(2026, 1, 3): (1, 1), dt.date(2026, 1, 5): (1, 1), dt.date(2026, 1, 6): (1, 1)}


def test_share_of_total(fixture):
    _, clean = fixture
    assert sorted(tuple(r) for r in M.share_of_total(clean).collect()) == sorted(
        [("Credit Card", 10, D("83.33")), ("Cash", 1, D("8.33")), ("Other", 1, D("8.33"))])


def test_marts_from_groups_equal_marts_from_trips(fixture):
    zones, clean = fixture
    groups = M.trip_groups(clean)
    # Three times, routes, pickup zones of a date and dropoff zones of a date.
    assert sorted(r["count"] for r in groups.groupBy("grouping").count().collect()) == [3, 3, 3, 3]
    from_groups = M.build_marts(zones, groups, min_trips=1)
    for name, mart in M.build_marts(zones, clean, min_trips=1).items():
        assert from_groups[name].dtypes == mart.dtypes
        assert rows_of(from_groups[name]) == rows_of(mart)


def test_groups_do_not_grow_with_the_combinations_of_their_keys(spark, bronze_frame):
    # Every trip has a date, hour and zone pair of its own.
    rows = [trip(dt.datetime(2026, 1, 1 + i % 5, i // 5 % 7), 600, 1 + i // 35 % 3, 1 + i // 105, 1, "2.000", "10.00", "2.00", "15.00")
            for i in range(420)]
    clean = SV.clean_trips(bronze_frame(rows))
    assert M.trip_groups(clean).count() == 5 * 7 + 3 * 4 + 5 * 3 + 5 * 4
    assert sum(r["total_trips"] for r in M.daily_trip_summary(M.trip_groups(clean)).collect()) == 420
