"""Column functions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripledger.functions import calendar as cal
from tripledger.functions.codes import payment_type_label
from tripledger.functions.ids import run_uuid, with_row_ids
from tripledger.functions.numeric import decimal_from_float, exact_mean, integer_from_float, share_pct
from tripledger.functions.text import NameCollision, decode_utf8, snake_case, snake_case_names


@pytest.mark.parametrize("name,expected", [
    ("VendorID", "vendor_id"), ("RatecodeID", "ratecode_id"), ("LocationID", "location_id"),
    ("PULocationID", "pulocation_id"), ("DOLocationID", "dolocation_id"),
    ("Airport_fee", "airport_fee"), ("tripDistance", "trip_distance"), ("a__B", "a_b"),
    ("ID", "id"), ("UUID", "uu_id"), ("Trip Distance", "trip distance"),
    ("tpep_pickup_datetime", "tpep_pickup_datetime"),
])
def test_snake_case(name, expected):
    assert snake_case(name) == expected


def test_snake_case_refuses_collisions():
    with pytest.raises(NameCollision):
        snake_case_names(["tripDistance", "trip_distance"])


def test_run_uuid_matches_python(spark):
    names = ["scheduled__2026-01-05T00:00:00+00:00", "manual__x", "", "ünïcode run"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = {r["n"]: r["u"] for r in df.select("n", run_uuid(F.col("n")).alias("u")).collect()}
    for n in names:
        assert got[n] == str(uuid.uuid5(uuid.NAMESPACE_OID, n))


def test_run_uuid_random_without_name(spark):
    df = spark.createDataFrame([(None,), (None,)], "n string")
    ids = [r[0] for r in df.select(run_uuid(F.col("n"))).collect()]
    assert len(set(ids)) == 2 and all(uuid.UUID(i).version == 4 for i in ids)


def test_calendar_columns(spark):
    rows = [(dt.datetime(2026, 1, 5, h, 0),) for h in (4, 5, 11, 12, 16, 17, 21, 22)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    periods = [r[0] for r in df.select(cal.time_period(cal.pickup_hour(F.col("ts")))).collect()]
    assert periods == ["Night", "Morning", "Morning", "Afternoon", "Afternoon", "Evening", "Evening", "Night"]
    days = spark.createDataFrame([(dt.datetime(2026, 1, d, 12),) for d in (3, 4, 5, 7)], "ts timestamp_ntz")
    out = days.select(cal.pickup_day_name(F.col("ts")), cal.is_weekend(F.col("ts"))).collect()
    assert [tuple(r) for r in out] == [("Saturday ", True), ("Sunday   ", True), ("Monday   ", False),
                                       ("Wednesday", False)]


def test_duration_rounds_half_away_from_zero(spark):
    start = dt.datetime(2026, 1, 5, 8, 0, 0)
    cases = [(100, Decimal("1.67")), (600, Decimal("10.00")), (0, Decimal("0.00")), (-100, Decimal("-1.67")),
             (0.3, Decimal("0.01")), (0.29, Decimal("0.00"))]
    df = spark.createDataFrame([(start, start + dt.timedelta(seconds=s)) for s, _ in cases],
                               "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(cal.duration_minutes(F.col("a"), F.col("b"))).collect()]
    assert got == [e for _, e in cases]


def test_decimal_from_float_uses_shortest_form(spark):
    df = spark.createDataFrame([(10.005,), (1.2345,), (-0.004,), (2.675,), (float("nan"),), (None,)], "x double")
    got = [r[0] for r in df.select(decimal_from_float(F.col("x"), T.DecimalType(12, 2), "x")).collect()]
    assert got == [Decimal("10.01"), Decimal("1.23"), Decimal("0.00"), Decimal("2.68"), None, None]
    three = [r[0] for r in df.select(decimal_from_float(F.col("x"), T.DecimalType(12, 3), "x")).collect()]
    assert three[:3] == [Decimal("10.005"), Decimal("1.235"), Decimal("-0.004")]


@pytest.mark.parametrize("bad", [float("inf"), 1e12])
def test_decimal_from_float_fails_beyond_precision(spark, bad):
    df = spark.createDataFrame([(bad,)], "x double")
    with pytest.raises(PySparkException):
        df.select(decimal_from_float(F.col("x"), T.DecimalType(12, 2), "x")).collect()


def test_integer_from_float(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (float("nan"),), (None,), (-3.0,)], "x double")
    assert [r[0] for r in df.select(integer_from_float(F.col("x"), "x")).collect()] == [1, 0, None, None, -3]


@pytest.mark.parametrize("bad", [1.5, float("inf"), 3e9])
def test_integer_from_float_fails(spark, bad):
    df = spark.createDataFrame([(bad,)], "x double")
    with pytest.raises(PySparkException):
        df.select(integer_from_float(F.col("x"), "x")).collect()


def test_exact_mean_is_not_prerounded(spark):
    # 10,000 values of 0.01 and 10,001 zeros: the exact mean is just below half a cent.
    df = spark.range(20001).select(F.when(F.col("id") < 10000, F.lit(Decimal("0.01"))).otherwise(
        F.lit(Decimal("0.00"))).cast("decimal(10,2)").alias("x"))
    got = df.agg(exact_mean(F.sum("x"), F.count("x")).alias("m")).first()["m"]
    assert got == Decimal("0.00")


def test_share_pct_rounding(spark):
    df = spark.createDataFrame([(10, 12), (1, 12), (0, 5), (1, 3), (2, 3), (1, 8)], "n long, total long")
    got = [r[0] for r in df.select(share_pct(F.col("n"), F.col("total"))).collect()]
    assert got == [Decimal("83.33"), Decimal("8.33"), Decimal("0.00"), Decimal("33.33"), Decimal("66.67"),
                   Decimal("12.50")]


def test_payment_labels(spark):
    df = spark.createDataFrame([(c,) for c in (1, 2, 3, 4, 5, 6, 0, 7, None)], "c int")
    got = [r[0] for r in df.select(payment_type_label(F.col("c"))).collect()]
    assert got == ["Credit Card", "Cash", "No Charge", "Dispute", "Unknown", "Voided Trip", "Other", "Other",
                   "Other"]


def test_decode_utf8_replaces_invalid_bytes(spark):
    # Deliberately corrupted bytes, made up for the test.
    df = spark.createDataFrame([(b"N",), (b"\xff",), (None,), (b"Y\xc3",)], "b binary")
    assert [r[0] for r in df.select(decode_utf8(F.col("b"))).collect()] == ["N", "�", None, "Y�"]


def test_row_ids_are_distinct_across_partitions(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumn("k", F.col("id") % 3)
    out = with_row_ids(df, "rid")
    rows = out.agg(F.count("*"), F.count_distinct("rid"), F.min("rid"), F.max("rid")).first()
    assert tuple(rows) == (1000, 1000, 0, 999)
    assert dict(out.dtypes)["rid"] == "int"


def test_calendar_ignores_session_time_zone(spark):
    # A trip across the spring clock change in New York: two wall-clock hours.
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2026, 3, 8, 1, 30), dt.datetime(2026, 3, 8, 3, 30))],
                                   "a timestamp_ntz, b timestamp_ntz")
        row = df.select(cal.duration_minutes(F.col("a"), F.col("b")), cal.pickup_hour(F.col("a")),
                        cal.pickup_day_name(F.col("a")), cal.pickup_date(F.col("a"))).first()
        assert tuple(row) == (Decimal("120.00"), 1, "Sunday   ", dt.date(2026, 3, 8))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
