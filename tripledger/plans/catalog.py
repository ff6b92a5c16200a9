"""Named reports over a folder of delivered tables.

Every function takes a Spark session and a folder holding the delivered
tables as Parquet (``taxi_trips``, ``taxi_zones``, ``zone_updates``,
``audit_events``) and returns a lazy DataFrame.  Reports that describe
written tables (loads, gates, runs) first run the jobs they describe into a
new warehouse below the cluster's shared folder.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger import schemas as S
from tripledger.functions import calendar as cal
from tripledger.functions.codes import payment_type_label as label_of
from tripledger.functions.numeric import decimal_exact, decimal_from_float
from tripledger.operators import anomalies, fleet, forecast, reporting, revenue
from tripledger.operators import audit as A
from tripledger.operators import marts as M
from tripledger.operators import quality as Q
from tripledger.operators import reconcile as RC
from tripledger.operators import silver as SV
from tripledger.operators.merge import upsert
from tripledger.operators.rules import DEFAULT_PERIOD
from tripledger.operators import staging as ST
from tripledger.plans import closing, corrections, gates, layers, medallion
from tripledger.session import scratch_folder
from tripledger.sources import files
from tripledger.sources.conform import conform_schema, decode_binary, nullable_integers
from tripledger.sources.warehouse import Warehouse, utc_now

INTEGER_COLUMNS = ("vendor_id", "passenger_count", "ratecode_id", "payment_type", "pulocation_id",
                   "dolocation_id")
# Run name under which the job reports below audit their stage attempts.
REPORT_RUN_NAME = "scheduled__2026-02-01T00:00:00+00:00"
# The reporting period with the days around it whose trips are delivered with it.
WIDER_PERIOD = (dt.date(2025, 12, 29), dt.date(2026, 2, 1))
# The forecast learns from the days of the reporting period before this one.
FORECAST_FROM = dt.date(2026, 1, 25)


class Sources:
    """The delivered tables of one folder and the layers derived from them, lazy but for ``trip_groups``."""

    def __init__(self, spark: SparkSession, folder: str, period=None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.period = period
        self.updated_at = utc_now()

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    @cached_property
    def raw_trips(self) -> DataFrame:
        return files.parquet_scan(self.spark, self.path("taxi_trips"))

    @cached_property
    def raw_zones(self) -> DataFrame:
        return files.parquet_scan(self.spark, self.path("taxi_zones"))

    @cached_property
    def zone_updates(self) -> DataFrame:
        return files.parquet_scan(self.spark, self.path("zone_updates"))

    @cached_property
    def audit_events(self) -> DataFrame:
        return files.parquet_scan(self.spark, self.path("audit_events"))

    @cached_property
    def staged_trips(self) -> DataFrame:
        return ST.snake_case_columns(self.raw_trips)

    @cached_property
    def staged_zones(self) -> DataFrame:
        return ST.fill_unknown(ST.snake_case_columns(self.raw_zones))

    @cached_property
    def bronze(self) -> DataFrame:
        return SV.bronze_trips(self.raw_trips)

    @cached_property
    def bronze_zones(self) -> DataFrame:
        return SV.bronze_zones(self.staged_zones)

    @cached_property
    def zones(self) -> DataFrame:
        return SV.zone_dimension(self.bronze_zones, self.updated_at)

    @cached_property
    def clean(self) -> DataFrame:
        """Clean trips without ids, for aggregates that never read them."""
        return SV.clean_trips(self.bronze, self.period, self.updated_at, with_ids=False)

    @cached_property
    def clean_with_ids(self) -> DataFrame:
        return SV.clean_trips(self.bronze, self.period, self.updated_at)

    @cached_property
    def issues(self) -> DataFrame:
        return SV.quarantine_trips(self.bronze, self.period, self.updated_at)

    @cached_property
    def audit(self) -> DataFrame:
        return A.audit_current_state(self.audit_events)

    @cached_property
    def trip_groups(self) -> DataFrame:
        """Clean trips summed for the marts; written when first asked for."""
        return layers.written_trip_groups(self.clean)

    def marts(self) -> dict[str, DataFrame]:
        return M.build_marts(self.zones, self.trip_groups, self.updated_at)


def _src(spark: SparkSession, folder: str) -> Sources:
    return Sources(spark, folder)


def _written(spark: SparkSession, table: str, df: DataFrame) -> DataFrame:
    """Publish ``df`` as ``table`` in a new warehouse and return the table as written."""
    warehouse = Warehouse.scratch(spark, table.replace(".", "-"))
    warehouse.publish({table: df}, tag="report")
    return warehouse.read(table)


# Bronze and silver splits.

def valid_trips(spark: SparkSession, folder: str) -> DataFrame:
    return SV.valid_trips(_src(spark, folder).bronze)


def rejected_trips(spark: SparkSession, folder: str) -> DataFrame:
    return SV.rejected_trips(_src(spark, folder).bronze)


def undecided_trips(spark: SparkSession, folder: str) -> DataFrame:
    return SV.undecided_trips(_src(spark, folder).bronze)


def period_filter(spark: SparkSession, folder: str) -> DataFrame:
    return SV.period_filter(_src(spark, folder).bronze)


def clean_trips(spark: SparkSession, folder: str) -> DataFrame:
    return _src(spark, folder).clean_with_ids


def quarantine_trips(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, S.QUALITY_ISSUES.name, _src(spark, folder).issues)


def issue_type(spark: SparkSession, folder: str) -> DataFrame:
    return RC.issue_type_counts(_src(spark, folder).bronze)


def issue_severity(spark: SparkSession, folder: str) -> DataFrame:
    return RC.issue_severity_counts(_src(spark, folder).bronze)


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return RC.quarantine_summary(SV.quarantine_trips(s.bronze, s.period, s.updated_at, with_ids=False))


def bronze_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return RC.bronze_reconciliation(_src(spark, folder).bronze)


def daily_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    return RC.daily_outcome_counts(_src(spark, folder).bronze)


def zone_outcome_rates(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return RC.zone_outcome_rates(s.bronze, s.zones)


def duplicate_trip_rows(spark: SparkSession, folder: str) -> DataFrame:
    return RC.duplicate_trip_rows(_src(spark, folder).raw_trips)


def raw_row_json(spark: SparkSession, folder: str) -> DataFrame:
    from tripledger.functions.text import row_to_json

    bronze = _src(spark, folder).bronze
    return bronze.select(row_to_json(bronze, S.BRONZE_TRIP_COLUMNS).alias("raw_data"))


def zone_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The silver zone dimension; a repeated or missing value or a too long text fails the job."""
    zones = _src(spark, folder).zones
    layers.check_zones(zones)
    return zones


# Row-level functions, reported per distinct value.

def trip_duration_minutes(spark: SparkSession, folder: str) -> DataFrame:
    bronze = _src(spark, folder).bronze
    both = bronze.filter(F.col("tpep_pickup_datetime").isNotNull() & F.col("tpep_dropoff_datetime").isNotNull())
    return both.groupBy(
        cal.duration_minutes(F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime"))
        .alias("trip_duration_minutes")
    ).agg(F.count(F.lit(1)).alias("rows"))


def decimal_rounding(spark: SparkSession, folder: str) -> DataFrame:
    raw = _src(spark, folder).raw_trips
    distances = raw.select(F.col("trip_distance")).distinct()
    bronze = decimal_from_float(F.col("trip_distance"), S.BRONZE_DISTANCE, "trip_distance")
    return distances.select(
        "trip_distance",
        bronze.alias("bronze_distance"),
    ).select("trip_distance", "bronze_distance",
             decimal_exact(F.col("bronze_distance"), S.MONEY, "trip_distance").alias("silver_distance"))


def payment_type_label(spark: SparkSession, folder: str) -> DataFrame:
    bronze = _src(spark, folder).bronze
    return bronze.groupBy("payment_type").agg(F.count(F.lit(1)).alias("rows")).select(
        "payment_type", label_of(F.col("payment_type")).alias("payment_type_label"), "rows")


def _pickups(spark: SparkSession, folder: str) -> DataFrame:
    return _src(spark, folder).bronze.filter(F.col("tpep_pickup_datetime").isNotNull())


def pickup_calendar(spark: SparkSession, folder: str) -> DataFrame:
    p = F.col("tpep_pickup_datetime")
    return _pickups(spark, folder).groupBy(
        cal.pickup_date(p).alias("pickup_date"), cal.pickup_hour(p).alias("pickup_hour")
    ).agg(F.count(F.lit(1)).alias("rows"))


def _pickup_dates(spark: SparkSession, folder: str) -> DataFrame:
    return _pickups(spark, folder).select(cal.pickup_date(F.col("tpep_pickup_datetime")).alias("pickup_date")).distinct()


def pickup_day_name(spark: SparkSession, folder: str) -> DataFrame:
    d = F.col("pickup_date").cast("timestamp_ntz")
    return _pickup_dates(spark, folder).select("pickup_date", cal.pickup_day_name(d).alias("pickup_day_name"))


def is_weekend(spark: SparkSession, folder: str) -> DataFrame:
    d = F.col("pickup_date").cast("timestamp_ntz")
    return _pickup_dates(spark, folder).select("pickup_date", cal.is_weekend(d).alias("is_weekend"))


def time_period(spark: SparkSession, folder: str) -> DataFrame:
    hours = _pickups(spark, folder).groupBy(cal.pickup_hour(F.col("tpep_pickup_datetime")).alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("rows"))
    return hours.select("pickup_hour", cal.time_period(F.col("pickup_hour")).alias("time_period"), "rows")


# Gold marts and their building blocks.

def daily_trip_summary(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return _written(spark, S.DAILY_MART.name, M.daily_trip_summary(s.clean, s.updated_at))


def hourly_demand_summary(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return _written(spark, S.HOURLY_MART.name, M.hourly_demand_summary(s.clean, s.updated_at))


def zone_performance_summary(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return _written(spark, S.ZONE_MART.name, M.zone_performance_summary(s.zones, s.clean, s.updated_at))


def payment_behavior_summary(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return _written(spark, S.PAYMENT_MART.name, M.payment_behavior_summary(s.clean, s.updated_at))


def route_performance_summary(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return _written(spark, S.ROUTE_MART.name, M.route_performance_summary(s.clean, s.updated_at))


def distinct_zone_counts(spark: SparkSession, folder: str) -> DataFrame:
    return M.distinct_zone_counts(_src(spark, folder).clean)


def approx_daily_zone_counts(spark: SparkSession, folder: str) -> DataFrame:
    return M.approx_daily_zone_counts(_src(spark, folder).clean)


def conditional_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return M.conditional_aggregates(s.zones, s.clean)


def zone_trip_join(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return M.zone_trip_join(s.zones, s.clean_with_ids)


def share_of_total(spark: SparkSession, folder: str) -> DataFrame:
    return M.share_of_total(_src(spark, folder).clean)


def zero_if_null(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return M.zone_pickup_revenue(s.zones, s.clean)


# Reports beyond the marts.

def revenue_by_charge(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.revenue_by_charge(_src(spark, folder).bronze)


def distance_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return anomalies.distance_outliers(_src(spark, folder).clean)


def zone_quality_drift(spark: SparkSession, folder: str) -> DataFrame:
    return anomalies.zone_quality_drift(_src(spark, folder).bronze)


def trips_under_way(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.trips_under_way(_src(spark, folder).clean)


def zone_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return forecast.zone_demand_forecast(s.clean, s.zones, DEFAULT_PERIOD[0], FORECAST_FROM)


def trips_with_zones(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return reporting.trips_with_zones(s.clean_with_ids, s.zones)


# Checks and declared constraints.

def _run_tables(s: Sources) -> dict[str, DataFrame]:
    return {
        S.BRONZE_ZONES.name: s.bronze_zones,
        S.BRONZE_TRIPS.name: s.bronze,
        S.SILVER_ZONES.name: s.zones,
        S.CLEAN_TRIPS.name: s.clean,
        S.QUALITY_ISSUES.name: SV.quarantine_trips(s.bronze, s.period, s.updated_at, with_ids=False),
        **s.marts(),
    }


def check_not_empty(spark: SparkSession, folder: str) -> DataFrame:
    tables = _run_tables(_src(spark, folder))
    tables.pop(S.QUALITY_ISSUES.name)
    return Q.check_not_empty(tables)


def check_null_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_null_timestamps(_src(spark, folder).bronze)


def check_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_non_negative(_src(spark, folder).bronze)


def check_percentage_range(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return Q.check_percentage_range(M.payment_behavior_summary(s.clean, s.updated_at))


def check_route_support(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_route_support(M.route_counts(_src(spark, folder).clean))


def constraint_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    tables = {
        S.BRONZE_ZONES.name: s.bronze_zones,
        S.SILVER_ZONES.name: s.zones,
        S.CLEAN_TRIPS.name: s.clean_with_ids,
        S.QUALITY_ISSUES.name: s.issues,
        **s.marts(),
        S.AUDIT_TABLE.name: s.audit,
    }
    return Q.constraint_primary_key(tables)


def constraint_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    marts = s.marts()
    return Q.constraint_foreign_key(s.zones, [
        (S.CLEAN_TRIPS.name, s.clean, ["pulocation_id", "dolocation_id"]),
        (S.ZONE_MART.name, marts[S.ZONE_MART.name], ["location_id"]),
        (S.ROUTE_MART.name, marts[S.ROUTE_MART.name], ["pickup_zone_id", "dropoff_zone_id"]),
    ])


def constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return Q.constraint_check(s.bronze, s.audit)


def constraint_width(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return Q.constraint_width({S.SILVER_ZONES.name: s.zones, S.CLEAN_TRIPS.name: s.clean})


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return Q.table_row_counts(_run_tables(_src(spark, folder)))


def layer_row_total(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return Q.layer_row_total(s.bronze, s.clean, s.marts())


def mart_consistency(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return RC.mart_consistency(s.clean, s.marts())


# Audit trail.

def audit_current_state(spark: SparkSession, folder: str) -> DataFrame:
    return _src(spark, folder).audit


def recent_audit(spark: SparkSession, folder: str) -> DataFrame:
    return A.recent_audit(_src(spark, folder).audit)


def run_report(spark: SparkSession, folder: str) -> DataFrame:
    return A.run_report(_src(spark, folder).audit)


def stage_retry_summary(spark: SparkSession, folder: str) -> DataFrame:
    return A.stage_retry_summary(_src(spark, folder).audit)


def stage_durations(spark: SparkSession, folder: str) -> DataFrame:
    return A.stage_durations(_src(spark, folder).audit)


# Staging and sources.

def snake_case_columns(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    rows = [(table, pos, src, dst)
            for table, df in (("taxi_trips", s.raw_trips), ("taxi_zones", s.raw_zones))
            for pos, src, dst in ST.column_name_map(df)]
    return spark.createDataFrame(rows, "table_name string, position int, source_name string, target_name string")


def fill_unknown_zones(spark: SparkSession, folder: str) -> DataFrame:
    return ST.fill_unknown(_src(spark, folder).raw_zones)


def decode_binary_trips(spark: SparkSession, folder: str) -> DataFrame:
    return decode_binary(_src(spark, folder).raw_trips)


def nullable_integer_trips(spark: SparkSession, folder: str) -> DataFrame:
    return nullable_integers(_src(spark, folder).staged_trips, INTEGER_COLUMNS)


def conform_trips(spark: SparkSession, folder: str) -> DataFrame:
    return conform_schema(_src(spark, folder).staged_trips, S.BRONZE_TRIP_SCHEMA)


def trip_parquet_scan(spark: SparkSession, folder: str) -> DataFrame:
    return _src(spark, folder).raw_trips


def parquet_sink(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_folder(spark, "parquet-sink") + "/taxi_trips.parquet"
    return files.parquet_sink(_src(spark, folder).staged_trips, out)


def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_folder(spark, "csv-sink") + "/taxi_zones.csv"
    return files.csv_sink(_src(spark, folder).staged_zones, out)


def delimited_export(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_folder(spark, "delimited") + "/bronze_trips"
    files.delimited_export(_src(spark, folder).bronze, out)
    return files.delimited_read(spark, out, S.BRONZE_TRIP_SCHEMA)


def zone_upsert(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    updates = ST.snake_case_columns(s.zone_updates)
    merged = upsert(s.zones, updates, ["location_id"], ["borough", "zone", "service_zone"])
    return _written(spark, S.SILVER_ZONES.name, merged)


# Jobs run into a new warehouse below the shared folder.

def _warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse.scratch(spark, purpose)


def _staged(wh: Warehouse, s: Sources) -> layers.StagedSources:
    staged, _ = layers.stage_sources(s.spark, s.path("taxi_zones"), s.path("taxi_trips"), f"{wh.root}/staging")
    return staged


def _run_id() -> str:
    from tripledger.functions.ids import run_uuid_of

    return run_uuid_of(REPORT_RUN_NAME)


def stage_sources(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    _, summary = layers.stage_sources(spark, s.path("taxi_zones"), s.path("taxi_trips"),
                                      scratch_folder(spark, "staging"))
    return summary


def _loaded(spark: SparkSession, folder: str, purpose: str) -> tuple[Warehouse, DataFrame]:
    s = _src(spark, folder)
    wh = _warehouse(spark, purpose)
    staged = _staged(wh, s)
    summary = layers.bronze_load(wh, staged.zones, staged.trips, _run_id())
    return wh, summary


def bronze_load(spark: SparkSession, folder: str) -> DataFrame:
    return _loaded(spark, folder, "bronze-load")[1]


def load_trips_parquet(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = _loaded(spark, folder, "load-trips")
    return wh.read(S.BRONZE_TRIPS.name)


def source_row_count(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    wh, _ = _loaded(spark, folder, "source-count")
    source_rows = files.source_row_count(spark, s.path("taxi_trips"))
    loaded = wh.read(S.BRONZE_TRIPS.name).agg(F.count(F.lit(1)).cast("long").alias("rows_loaded"))
    return loaded.select(F.lit(S.BRONZE_TRIPS.name).alias("table_name"),
                         F.lit(source_rows).cast("long").alias("source_rows"), "rows_loaded")


def bronze_gate(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = _loaded(spark, folder, "bronze-gate")
    return gates.bronze_gate(wh, _run_id())


def _silver(spark: SparkSession, folder: str, purpose: str) -> tuple[Warehouse, DataFrame]:
    wh, _ = _loaded(spark, folder, purpose)
    return wh, layers.silver_transform(wh, _run_id())


def silver_transform(spark: SparkSession, folder: str) -> DataFrame:
    return _silver(spark, folder, "silver-transform")[1]


def silver_gate(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = _silver(spark, folder, "silver-gate")
    return gates.silver_gate(wh, _run_id())


def trip_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = _silver(spark, folder, "surrogate-keys")
    frames = []
    for spec, key in ((S.CLEAN_TRIPS, "trip_id"), (S.QUALITY_ISSUES, "issue_id")):
        frames.append(wh.read(spec.name).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(key).alias("distinct_ids"),
            F.count_if(F.col(key).isNull()).alias("null_ids"),
        ).select(F.lit(spec.name).alias("table_name"), *[F.col(c).cast("long") for c in ("rows", "distinct_ids", "null_ids")]))
    return frames[0].unionByName(frames[1])


def _gold(spark: SparkSession, folder: str, purpose: str) -> tuple[Warehouse, DataFrame]:
    wh, _ = _silver(spark, folder, purpose)
    return wh, layers.gold_build(wh, _run_id())


def gold_build(spark: SparkSession, folder: str) -> DataFrame:
    return _gold(spark, folder, "gold-build")[1]


def gold_gate(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = _gold(spark, folder, "gold-gate")
    return gates.gold_gate(wh, _run_id())


def business_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """The closing report of a run that built gold, as its log holds it."""
    wh, _ = _gold(spark, folder, "business-analytics")
    return closing.log_business_analytics(wh, _run_id())


def quarantine_release(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined trips judged again after the reporting period is widened to the days around it."""
    wh, _ = _silver(spark, folder, "quarantine-release")
    return corrections.quarantine_release(wh, _run_id(), WIDER_PERIOD)


def zone_revision_rollout(spark: SparkSession, folder: str) -> DataFrame:
    """The revised zone lookup rolled out over a filled silver layer."""
    wh, _ = _silver(spark, folder, "zone-revision")
    return corrections.zone_revision_rollout(wh, _src(spark, folder).zone_updates, _run_id())


def init_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Set up a filled warehouse again: bronze and audit rows stay, silver and gold end empty."""
    wh, _ = _gold(spark, folder, "init-tables")
    return layers.init_tables(wh)


def column_defaults(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = _gold(spark, folder, "column-defaults")
    frames = [
        wh.read(t.name).agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.count_distinct("updated_at").cast("long").alias("distinct_stamps"),
            F.count_if(F.col("updated_at").isNull()).cast("long").alias("null_stamps"),
        ).select(F.lit(t.name).alias("table_name"), "rows", "distinct_stamps", "null_stamps")
        for t in (*S.SILVER_TABLES, *S.GOLD_TABLES)
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    wh = _warehouse(spark, "full-refresh")
    for _ in range(2):
        wh.publish({S.DAILY_MART.name: M.daily_trip_summary(s.clean, utc_now())}, tag="gold")
    return wh.read(S.DAILY_MART.name)


def medallion_run(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    wh = _warehouse(spark, "medallion")
    config = medallion.RunConfig(s.path("taxi_zones"), s.path("taxi_trips"), REPORT_RUN_NAME)
    return medallion.medallion_run(wh, config)

