"""Silver operators: typed bronze rows to clean trips, quarantine records and the zone dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger import schemas as S
from tripledger.functions import calendar as cal
from tripledger.functions.codes import payment_type_label
from tripledger.functions.ids import assign_ids, file_offsets, stored_rows, with_row_ids
from tripledger.functions.numeric import decimal_exact
from tripledger.functions.text import row_to_json
from tripledger.operators import rules as R
from tripledger.sources.conform import conform_schema

ISSUE_DESCRIPTION = "Row violates business rules"
CLEAN, QUARANTINED, UNDECIDED = "clean", "quarantined", "undecided"
OUTCOMES = (CLEAN, QUARANTINED, UNDECIDED)


def bronze_trips(raw: DataFrame) -> DataFrame:
    """Delivered (or staged) trips bound by position to the bronze trip schema."""
    return conform_schema(raw, S.BRONZE_TRIP_SCHEMA)


def bronze_zones(raw: DataFrame) -> DataFrame:
    """Delivered (or staged) zones bound by position to the bronze zone schema."""
    return conform_schema(raw, S.BRONZE_ZONE_SCHEMA)


def period_filter(bronze: DataFrame, period=None) -> DataFrame:
    """Trips whose pickup date lies in the period, both ends included; NULL pickups drop out."""
    return bronze.filter(R.Period.of(period).contains(F.col("tpep_pickup_datetime")))


def valid_trips(bronze: DataFrame, period=None) -> DataFrame:
    """Trips passing all ten validity tests; repeats kept."""
    return bronze.filter(R.valid(R.trip_rules(period)))


def rejected_trips(bronze: DataFrame, period=None) -> DataFrame:
    """Trips with at least one test known to fail: the quarantine's input."""
    return bronze.filter(~R.valid(R.trip_rules(period)))


def undecided_trips(bronze: DataFrame, period=None) -> DataFrame:
    """Trips no test rejects but a NULL measure leaves undecided; they reach no silver table."""
    return bronze.filter(R.valid(R.trip_rules(period)).isNull())


def outcome(period=None) -> Column:
    """``clean``, ``quarantined`` or ``undecided`` for a bronze row."""
    ok = R.valid(R.trip_rules(period))
    return F.when(ok, CLEAN).when(~ok, QUARANTINED).otherwise(UNDECIDED)


def stamp(value: dt.datetime | None) -> Column:
    """The stage's update time as a constant ``timestamp_ntz`` column."""
    from tripledger.sources.warehouse import utc_now

    return cal.ntz_literal(value or utc_now())


def clean_columns(updated_at: dt.datetime | None = None) -> list[Column]:
    """Silver projection of a valid bronze row: renames, two-decimal measures and derived columns."""
    pickup = F.col("tpep_pickup_datetime")
    dropoff = F.col("tpep_dropoff_datetime")
    hour = cal.pickup_hour(pickup)
    money = [decimal_exact(F.col(c), S.MONEY, c).alias(c) for c in S.MONEY_COLUMNS]
    return [
        F.col("vendor_id"),
        pickup.alias("pickup_datetime"),
        dropoff.alias("dropoff_datetime"),
        F.col("passenger_count"),
        decimal_exact(F.col("trip_distance"), S.MONEY, "trip_distance").alias("trip_distance"),
        F.col("ratecode_id"),
        F.col("store_and_fwd_flag"),
        F.col("pu_location_id").alias("pulocation_id"),
        F.col("do_location_id").alias("dolocation_id"),
        F.col("payment_type"),
        payment_type_label(F.col("payment_type")).alias("payment_type_label"),
        *money,
        cal.pickup_date(pickup).alias("pickup_date"),
        hour.alias("pickup_hour"),
        cal.pickup_day_name(pickup).alias("pickup_day_name"),
        cal.is_weekend(pickup).alias("is_weekend"),
        cal.time_period(hour).alias("time_period"),
        cal.duration_minutes(pickup, dropoff).alias("trip_duration_minutes"),
        stamp(updated_at).alias("updated_at"),
    ]


def clean_trips(bronze: DataFrame, period=None, updated_at: dt.datetime | None = None,
                with_ids: bool = True) -> DataFrame:
    """Silver clean trips: valid rows renamed, narrowed and enriched; no de-duplication.

    Measures are rounded from the bronze value half away from zero (1.235 gives
    1.24); a value too wide for decimal(10,2) fails the job.  ``trip_id`` is a
    distinct int in no set order.
    """
    rows = valid_trips(bronze, period).select(*clean_columns(updated_at))
    if not with_ids:
        return rows
    return with_row_ids(rows, "trip_id").select(*S.CLEAN_TRIP_SCHEMA.fieldNames())


def quarantine_trips(bronze: DataFrame, period=None, updated_at: dt.datetime | None = None,
                     with_ids: bool = True) -> DataFrame:
    """One quarantine record per rejected row: issue type, severity, description and row JSON."""
    rules = R.trip_rules(period)
    rows = bronze.filter(~R.valid(rules)).select(
        R.issue_type(rules).alias("issue_type"),
        R.severity(rules).alias("severity"),
        F.lit(ISSUE_DESCRIPTION).alias("description"),
        row_to_json(bronze, S.BRONZE_TRIP_COLUMNS).alias("raw_data"),
        stamp(updated_at).alias("updated_at"),
    )
    if not with_ids:
        return rows
    return with_row_ids(rows, "issue_id").select(*S.ISSUE_SCHEMA.fieldNames())


def split_silver(bronze: DataFrame, period=None, updated_at: dt.datetime | None = None,
                 id_type: str = "int") -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Clean trips and quarantine records of one bronze table, with ids from one counting pass.

    Returns (clean trips, quarantine records, counts).  The counts are a small
    table (one row per bronze file, with its ``clean`` and ``quarantined`` rows)
    shared by both outputs; cache it when both are written, so bronze is counted
    once.  ``int`` ids number at most 2^31 bronze rows.  With ``id_type``
    ``bigint`` there is no limit, no counting pass and no counts.
    """
    if id_type == "bigint":
        clean = with_row_ids(clean_trips(bronze, period, updated_at, with_ids=False), "trip_id", id_type)
        issues = with_row_ids(quarantine_trips(bronze, period, updated_at, with_ids=False), "issue_id", id_type)
        return clean.select(*S.CLEAN_TRIP_SCHEMA.fieldNames()), issues.select(*S.ISSUE_SCHEMA.fieldNames()), None
    bronze = stored_rows(bronze)
    ok = R.valid(R.trip_rules(period))
    counts = file_offsets(bronze, {CLEAN: ok, QUARANTINED: ~ok})
    clean = assign_ids(clean_trips(bronze, period, updated_at, with_ids=False), counts, "trip_id")
    issues = assign_ids(quarantine_trips(bronze, period, updated_at, with_ids=False), counts, "issue_id")
    return clean.select(*S.CLEAN_TRIP_SCHEMA.fieldNames()), issues.select(*S.ISSUE_SCHEMA.fieldNames()), counts


def with_trip(issues: DataFrame) -> DataFrame:
    """Quarantine records with the bronze row restored from their JSON as a struct column ``trip``."""
    return issues.withColumn("trip", F.from_json("raw_data", S.BRONZE_TRIP_SCHEMA, {
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}))


def parse_raw_data(issues: DataFrame) -> DataFrame:
    """Bronze rows restored from quarantine JSON."""
    return with_trip(issues).select("trip.*")


def zone_dimension(zones: DataFrame, updated_at: dt.datetime | None = None) -> DataFrame:
    """Silver zone dimension: the four bronze columns copied unchanged, plus the update time."""
    return zones.select("location_id", "borough", "zone", "service_zone",
                        stamp(updated_at).alias("updated_at"))
