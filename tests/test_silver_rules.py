"""Hand-derived outcomes of the silver rules on single changed trips."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tripledger import schemas as S
from tripledger.operators import silver as SV
from tripledger.sources.warehouse import Warehouse

T0 = dt.datetime(2026, 1, 5, 8, 0, 0)

# (changes to the base trip, expected outcome, issue type, severity)
CASES = [
    ({}, "clean", None, None),
    ({"trip_distance": Decimal("0.000"), "fare_amount": Decimal("0.00"), "total_amount": Decimal("0.00")},
     "clean", None, None),
    ({"payment_type": 0}, "clean", None, None),
    ({"payment_type": None}, "clean", None, None),
    ({"tpep_pickup_datetime": dt.datetime(2026, 1, 31, 23, 59, 59),
      "tpep_dropoff_datetime": dt.datetime(2026, 2, 1, 0, 20, 0)}, "clean", None, None),
    ({"passenger_count": None}, "undecided", None, None),
    ({"trip_distance": None}, "undecided", None, None),
    ({"fare_amount": None}, "undecided", None, None),
    ({"total_amount": None}, "undecided", None, None),
    ({"passenger_count": None, "fare_amount": Decimal("-1.00")}, "quarantined", "Negative Fare", "MEDIUM"),
    ({"passenger_count": 0}, "quarantined", "Invalid Passenger Count", "HIGH"),
    ({"trip_distance": Decimal("-0.004")}, "quarantined", "Negative Trip Distance", "MEDIUM"),
    ({"fare_amount": Decimal("-1.00"), "total_amount": Decimal("-1.00")}, "quarantined", "Negative Fare", "HIGH"),
    ({"total_amount": Decimal("-1.00")}, "quarantined", "Negative Total Amount", "HIGH"),
    ({"pu_location_id": None}, "quarantined", "Missing Location", "LOW"),
    ({"do_location_id": None}, "quarantined", "Missing Location", "LOW"),
    ({"tpep_dropoff_datetime": T0}, "quarantined", "Invalid Time", "LOW"),
    ({"tpep_pickup_datetime": dt.datetime(2025, 12, 31, 23, 59, 59),
      "tpep_dropoff_datetime": dt.datetime(2026, 1, 1, 0, 10, 0)}, "quarantined", "Outside Date Range", "LOW"),
    ({"tpep_pickup_datetime": dt.datetime(2026, 2, 1, 0, 0, 0),
      "tpep_dropoff_datetime": dt.datetime(2026, 2, 1, 0, 10, 0)}, "quarantined", "Outside Date Range", "LOW"),
    ({"tpep_pickup_datetime": None}, "quarantined", "Other", "LOW"),
]


@pytest.mark.parametrize("changes,outcome,issue,severity", CASES)
def test_outcome_issue_and_severity(bronze_frame, changes, outcome, issue, severity):
    bronze = bronze_frame([changes])
    assert bronze.select(SV.outcome().alias("o")).first()["o"] == outcome
    issues = SV.quarantine_trips(bronze, with_ids=False).collect()
    if outcome == "quarantined":
        assert [(r["issue_type"], r["severity"]) for r in issues] == [(issue, severity)]
    else:
        assert issues == []
    assert SV.clean_trips(bronze, with_ids=False).count() == (1 if outcome == "clean" else 0)


def test_split_is_exact_on_repeats_and_nulls(bronze_frame):
    rows = [c for c, *_ in CASES] * 2
    bronze = bronze_frame(rows)
    valid = SV.valid_trips(bronze).count()
    rejected = SV.rejected_trips(bronze).count()
    undecided = SV.undecided_trips(bronze).count()
    assert valid + rejected + undecided == bronze.count()
    assert (valid, rejected, undecided) == (10, 22, 8)


def test_clean_row_enrichment(bronze_frame):
    bronze = bronze_frame([{}, {"trip_distance": Decimal("1.235"),
                                "tpep_dropoff_datetime": T0 + dt.timedelta(seconds=100)},
                           {"payment_type": 7}])
    rows = SV.clean_trips(bronze).orderBy("trip_distance").collect()
    first = rows[0]
    assert first["trip_distance"] == Decimal("1.24") and first["trip_duration_minutes"] == Decimal("1.67")
    base = rows[1]
    assert base["payment_type_label"] == "Credit Card"
    assert base["pickup_day_name"] == "Monday   " and base["is_weekend"] is False
    assert base["time_period"] == "Morning" and base["trip_duration_minutes"] == Decimal("10.00")
    assert base["pickup_date"] == dt.date(2026, 1, 5) and base["pickup_hour"] == 8
    assert {r["payment_type_label"] for r in rows} == {"Credit Card", "Other"}
    assert len({r["trip_id"] for r in rows}) == 3
    assert SV.clean_trips(bronze).columns == S.CLEAN_TRIP_SCHEMA.fieldNames()


def test_repeated_rows_all_kept(bronze_frame):
    bronze = bronze_frame([{}, {}])
    clean = SV.clean_trips(bronze)
    assert clean.count() == 2 and clean.select("trip_id").distinct().count() == 2


def test_quarantine_json_round_trip(bronze_frame):
    changes = [{"passenger_count": 0, "airport_fee": None, "store_and_fwd_flag": "�",
                "tpep_dropoff_datetime": dt.datetime(2026, 1, 5, 8, 10, 0, 123400)},
               {"total_amount": Decimal("-1.00")}]
    bronze = bronze_frame(changes)
    issues = SV.quarantine_trips(bronze)
    text = issues.orderBy("issue_type").first()["raw_data"]
    parsed = json.loads(text)
    assert list(parsed) == S.BRONZE_TRIP_COLUMNS
    assert parsed["airport_fee"] is None and parsed["store_and_fwd_flag"] == "�"
    assert parsed["tpep_pickup_datetime"] == "2026-01-05T08:00:00"
    assert parsed["tpep_dropoff_datetime"] == "2026-01-05T08:10:00.1234"
    restored = SV.parse_raw_data(issues)
    assert sorted(map(tuple, restored.collect()), key=str) == sorted(map(tuple, bronze.collect()), key=str)


def test_period_is_a_parameter(bronze_frame):
    bronze = bronze_frame([{"tpep_pickup_datetime": dt.datetime(2024, 1, 9, 10),
                            "tpep_dropoff_datetime": dt.datetime(2024, 1, 9, 10, 5)}])
    assert SV.valid_trips(bronze).count() == 0
    assert SV.valid_trips(bronze, ("2024-01-01", "2024-01-31")).count() == 1
    assert SV.period_filter(bronze, (dt.date(2024, 1, 9), dt.date(2024, 1, 9))).count() == 1


def test_zone_dimension_copies_values(spark):
    zones = spark.createDataFrame([(1, " Port ", "N/A", None), (2, "B", "ÿzone", "")],
                                  "location_id int, borough string, zone string, service_zone string")
    out = SV.zone_dimension(zones).drop("updated_at").orderBy("location_id").collect()
    assert [tuple(r) for r in out] == [(1, " Port ", "N/A", None), (2, "B", "ÿzone", "")]
    assert SV.zone_dimension(zones).select(F.count_distinct("updated_at")).first()[0] == 1


def test_wide_ids_are_distinct_and_need_no_counting_pass(bronze_frame):
    bronze = bronze_frame([c for c, *_ in CASES] * 5).repartition(3)
    clean, issues, offsets = SV.split_silver(bronze, id_type="bigint")
    assert offsets is None
    for wide, narrow, key in zip((clean, issues), SV.split_silver(bronze), ("trip_id", "issue_id")):
        assert wide.columns == narrow.columns and dict(wide.dtypes)[key] == "bigint"
        ids = [r[key] for r in wide.collect()]
        assert len(ids) == len(set(ids)) == narrow.count() > 0


def test_omitted_severity_gets_its_declared_default(spark):
    table = S.QUALITY_ISSUES.name
    issue = spark.createDataFrame([(1, "Other", "d", "{}", T0)], "issue_id int, issue_type string, description string, "
                                                                 "raw_data string, updated_at timestamp_ntz")
    warehouse = Warehouse.scratch(spark, "test-defaults")
    warehouse.publish({table: issue})
    assert warehouse.read(table).columns == S.ISSUE_SCHEMA.fieldNames()
    assert warehouse.read(table).first()["severity"] == "MEDIUM"
    warehouse.publish({table: issue.withColumn("severity", F.lit(None).cast("string"))})
    assert warehouse.read(table).first()["severity"] is None
