"""Shared fixtures: one local Spark session, the test data folder, and row builders."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from tripledger import schemas as S


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tripledger-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.ansi.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tripledger-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_dir) -> str:
    return f"{data_dir}/sf0.001"


def normalise(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else value
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    return value


def as_multiset(rows) -> collections.Counter:
    return collections.Counter(tuple(normalise(v) for v in r) for r in rows)


# A valid trip in January 2026: Monday 08:00, ten minutes, zone 1 to zone 2, card payment.
BASE_TRIP = {
    "vendor_id": 1,
    "tpep_pickup_datetime": dt.datetime(2026, 1, 5, 8, 0, 0),
    "tpep_dropoff_datetime": dt.datetime(2026, 1, 5, 8, 10, 0),
    "passenger_count": 1,
    "trip_distance": Decimal("2.000"),
    "ratecode_id": 1,
    "store_and_fwd_flag": "N",
    "pu_location_id": 1,
    "do_location_id": 2,
    "payment_type": 1,
    "fare_amount": Decimal("10.00"),
    "extra": Decimal("0.00"),
    "mta_tax": Decimal("0.50"),
    "tip_amount": Decimal("2.00"),
    "tolls_amount": Decimal("0.00"),
    "improvement_surcharge": Decimal("1.00"),
    "total_amount": Decimal("15.00"),
    "congestion_surcharge": Decimal("2.50"),
    "airport_fee": None,
    "cbd_congestion_fee": Decimal("0.00"),
}


def bronze_row(**changes) -> tuple:
    row = {**BASE_TRIP, **changes}
    return tuple(row[c] for c in S.BRONZE_TRIP_COLUMNS)


@pytest.fixture
def bronze_frame(spark):
    def build(rows):
        return spark.createDataFrame([bronze_row(**r) for r in rows], S.BRONZE_TRIP_SCHEMA)
    return build
