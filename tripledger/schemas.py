"""Declared tables of the warehouse: names, column types and constraints.

Types follow the declared warehouse schema; counts are widened to bigint and
revenue sums to decimal(20,2) so that large inputs cannot overflow them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
BRONZE_MONEY = T.DecimalType(12, 2)
BRONZE_DISTANCE = T.DecimalType(12, 3)
REVENUE = T.DecimalType(20, 2)
PERCENT = T.DecimalType(5, 2)
NTZ = T.TimestampNTZType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Delivered trip file, in delivered column order.
RAW_TRIP_SCHEMA = _struct(
    ("VendorID", T.IntegerType()),
    ("tpep_pickup_datetime", NTZ),
    ("tpep_dropoff_datetime", NTZ),
    ("passenger_count", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.DoubleType()),
    ("store_and_fwd_flag", T.BinaryType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("Airport_fee", T.DoubleType()),
    ("cbd_congestion_fee", T.DoubleType()),
)

MONEY_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
]

# Bronze trips: bound to the delivered file by position, never by name.
BRONZE_TRIP_SCHEMA = _struct(
    ("vendor_id", T.IntegerType()),
    ("tpep_pickup_datetime", NTZ),
    ("tpep_dropoff_datetime", NTZ),
    ("passenger_count", T.IntegerType()),
    ("trip_distance", BRONZE_DISTANCE),
    ("ratecode_id", T.IntegerType()),
    ("store_and_fwd_flag", T.StringType()),
    ("pu_location_id", T.IntegerType()),
    ("do_location_id", T.IntegerType()),
    ("payment_type", T.IntegerType()),
    *[(c, BRONZE_MONEY) for c in MONEY_COLUMNS],
    ("cbd_congestion_fee", BRONZE_MONEY),
)
BRONZE_TRIP_COLUMNS = BRONZE_TRIP_SCHEMA.fieldNames()

BRONZE_ZONE_SCHEMA = _struct(
    ("location_id", T.IntegerType()),
    ("borough", T.StringType()),
    ("zone", T.StringType()),
    ("service_zone", T.StringType()),
)

SILVER_ZONE_SCHEMA = _struct(
    ("location_id", T.IntegerType()),
    ("borough", T.StringType()),
    ("zone", T.StringType()),
    ("service_zone", T.StringType()),
    ("updated_at", NTZ),
)

CLEAN_TRIP_SCHEMA = _struct(
    ("trip_id", T.IntegerType()),
    ("vendor_id", T.IntegerType()),
    ("pickup_datetime", NTZ),
    ("dropoff_datetime", NTZ),
    ("passenger_count", T.IntegerType()),
    ("trip_distance", MONEY),
    ("ratecode_id", T.IntegerType()),
    ("store_and_fwd_flag", T.StringType()),
    ("pulocation_id", T.IntegerType()),
    ("dolocation_id", T.IntegerType()),
    ("payment_type", T.IntegerType()),
    ("payment_type_label", T.StringType()),
    *[(c, MONEY) for c in MONEY_COLUMNS],
    ("pickup_date", T.DateType()),
    ("pickup_hour", T.IntegerType()),
    ("pickup_day_name", T.StringType()),
    ("is_weekend", T.BooleanType()),
    ("time_period", T.StringType()),
    ("trip_duration_minutes", MONEY),
    ("updated_at", NTZ),
)

ISSUE_SCHEMA = _struct(
    ("issue_id", T.IntegerType()),
    ("issue_type", T.StringType()),
    ("severity", T.StringType()),
    ("description", T.StringType()),
    ("raw_data", T.StringType()),
    ("updated_at", NTZ),
)

DAILY_SCHEMA = _struct(
    ("summary_date", T.DateType()),
    ("total_trips", T.LongType()),
    ("total_revenue", REVENUE),
    ("avg_fare", MONEY),
    ("avg_trip_distance", MONEY),
    ("avg_duration_min", MONEY),
    ("unique_pickup_zones", T.LongType()),
    ("unique_dropoff_zones", T.LongType()),
    ("updated_at", NTZ),
)

HOURLY_SCHEMA = _struct(
    ("hour_slot", T.IntegerType()),
    ("avg_trips", MONEY),
    ("max_trips", T.LongType()),
    ("total_revenue", REVENUE),
    ("updated_at", NTZ),
)

ZONE_MART_SCHEMA = _struct(
    ("location_id", T.IntegerType()),
    ("borough", T.StringType()),
    ("zone", T.StringType()),
    ("total_pickups", T.LongType()),
    ("total_dropoffs", T.LongType()),
    ("total_revenue", REVENUE),
    ("avg_fare", MONEY),
    ("avg_tip", MONEY),
    ("updated_at", NTZ),
)

PAYMENT_SCHEMA = _struct(
    ("payment_type_label", T.StringType()),
    ("total_trips", T.LongType()),
    ("total_revenue", REVENUE),
    ("avg_tip", MONEY),
    ("percentage_of_total", PERCENT),
    ("updated_at", NTZ),
)

ROUTE_SCHEMA = _struct(
    ("route_id", T.IntegerType()),
    ("pickup_zone_id", T.IntegerType()),
    ("dropoff_zone_id", T.IntegerType()),
    ("trip_count", T.LongType()),
    ("avg_fare", MONEY),
    ("avg_duration", MONEY),
    ("updated_at", NTZ),
)

# Append-only audit events; the audit table is their reduction per attempt.
AUDIT_EVENT_SCHEMA = _struct(
    ("event_id", T.LongType()),
    ("audit_id", T.LongType()),
    ("run_id", T.StringType()),
    ("stage", T.StringType()),
    ("object_name", T.StringType()),
    ("status", T.StringType()),
    ("rows_affected", T.LongType()),
    ("message", T.StringType()),
    ("event_at", NTZ),
)

AUDIT_SCHEMA = _struct(
    ("audit_id", T.LongType()),
    ("run_id", T.StringType()),
    ("stage", T.StringType()),
    ("object_name", T.StringType()),
    ("rows_affected", T.LongType()),
    ("status", T.StringType()),
    ("message", T.StringType()),
    ("started_at", NTZ),
    ("finished_at", NTZ),
)


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table with its declared schema and constraints."""

    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)
    references: dict[str, str] = field(default_factory=dict)
    defaults: dict[str, str] = field(default_factory=dict)

    @property
    def layer(self) -> str:
        return self.name.split(".", 1)[0]


BRONZE_ZONES = TableSpec("bronze.raw_taxi_zones", BRONZE_ZONE_SCHEMA, key=("location_id",),
                         required=("location_id",))
BRONZE_TRIPS = TableSpec("bronze.raw_taxi_trips", BRONZE_TRIP_SCHEMA)
SILVER_ZONES = TableSpec(
    "silver.taxi_zones", SILVER_ZONE_SCHEMA, key=("location_id",),
    required=("location_id", "borough", "zone"),
    widths={"borough": 50, "zone": 100, "service_zone": 50},
)
CLEAN_TRIPS = TableSpec(
    "silver.taxi_trips_cleaned", CLEAN_TRIP_SCHEMA, key=("trip_id",),
    required=("pickup_datetime", "dropoff_datetime", "pulocation_id", "dolocation_id",
              "fare_amount", "total_amount", "pickup_date", "pickup_hour", "pickup_day_name",
              "is_weekend", "time_period"),
    widths={"store_and_fwd_flag": 1, "payment_type_label": 30, "pickup_day_name": 10,
            "time_period": 20},
    references={"pulocation_id": "location_id", "dolocation_id": "location_id"},
)
QUALITY_ISSUES = TableSpec("silver.data_quality_issues", ISSUE_SCHEMA, key=("issue_id",),
                           required=("issue_id", "issue_type"),
                           widths={"issue_type": 50, "severity": 20},
                           defaults={"severity": "MEDIUM"})
DAILY_MART = TableSpec("gold.daily_trip_summary", DAILY_SCHEMA, key=("summary_date",),
                       required=("summary_date", "total_trips", "total_revenue"))
HOURLY_MART = TableSpec("gold.hourly_demand_summary", HOURLY_SCHEMA, key=("hour_slot",),
                        required=("hour_slot",))
ZONE_MART = TableSpec("gold.zone_performance_summary", ZONE_MART_SCHEMA, key=("location_id",),
                      required=("location_id",), references={"location_id": "location_id"})
PAYMENT_MART = TableSpec("gold.payment_behavior_summary", PAYMENT_SCHEMA,
                         key=("payment_type_label",), required=("payment_type_label",))
ROUTE_MART = TableSpec("gold.route_performance_summary", ROUTE_SCHEMA, key=("route_id",),
                       required=("route_id",),
                       references={"pickup_zone_id": "location_id",
                                   "dropoff_zone_id": "location_id"})
AUDIT_TABLE = TableSpec("audit.load_audit", AUDIT_SCHEMA, key=("audit_id",),
                        required=("audit_id", "run_id", "stage", "object_name", "status",
                                  "started_at"))

SILVER_TABLES = (SILVER_ZONES, CLEAN_TRIPS, QUALITY_ISSUES)
GOLD_TABLES = (DAILY_MART, HOURLY_MART, ZONE_MART, PAYMENT_MART, ROUTE_MART)
DATA_TABLES = (BRONZE_ZONES, BRONZE_TRIPS, *SILVER_TABLES, *GOLD_TABLES)
TABLES = {t.name: t for t in (*DATA_TABLES, AUDIT_TABLE)}
