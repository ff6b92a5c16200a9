"""Each query equals its DuckDB statement, as a multiset of rows, on the delivered tables."""

from __future__ import annotations

import duckdb
import pytest

from tests.conftest import as_multiset
from tripledger.operators import reference_sql as R
from tripledger.plans import catalog as C
from tripledger.plans.gates import GateFailed

QUERIES = {
    "valid_trips": C.valid_trips,
    "rejected_trips": C.rejected_trips,
    "undecided_trips": C.undecided_trips,
    "period_filter": C.period_filter,
    "issue_type": C.issue_type,
    "issue_severity": C.issue_severity,
    "quarantine_summary": C.quarantine_summary,
    "bronze_reconciliation": C.bronze_reconciliation,
    "daily_outcome_counts": C.daily_outcome_counts,
    "duplicate_trip_rows": C.duplicate_trip_rows,
    "trip_duration_minutes": C.trip_duration_minutes,
    "payment_type_label": C.payment_type_label,
    "pickup_calendar": C.pickup_calendar,
    "pickup_day_name": C.pickup_day_name,
    "is_weekend": C.is_weekend,
    "time_period": C.time_period,
    "distinct_zone_counts": C.distinct_zone_counts,
    "share_of_total": C.share_of_total,
    "zero_if_null": C.zero_if_null,
    "conditional_aggregates": C.conditional_aggregates,
    "check_null_timestamps": C.check_null_timestamps,
    "check_non_negative": C.check_non_negative,
    "check_route_support": C.check_route_support,
    "check_not_empty": C.check_not_empty,
    "table_row_counts": C.table_row_counts,
    "layer_row_total": C.layer_row_total,
    "constraint_check": C.constraint_check,
    "fill_unknown": C.fill_unknown_zones,
    "audit_current_state": C.audit_current_state,
    "recent_audit": C.recent_audit,
    "run_report": C.run_report,
    "stage_retry_summary": C.stage_retry_summary,
    "stage_durations": C.stage_durations,
    "zone_outcome_rates": C.zone_outcome_rates,
    "daily_trip_summary": C.daily_trip_summary,
    "hourly_demand_summary": C.hourly_demand_summary,
    "zone_performance_summary": C.zone_performance_summary,
    "payment_behavior_summary": C.payment_behavior_summary,
    "route_performance_summary": C.route_performance_summary,
    "trip_parquet_scan": C.trip_parquet_scan,
    "conform_schema": C.conform_trips,
    "decode_binary": C.decode_binary_trips,
    "nullable_integers": C.nullable_integer_trips,
    "check_percentage_range": C.check_percentage_range,
    "constraint_foreign_key": C.constraint_foreign_key,
    "mart_consistency": C.mart_consistency,
    "parquet_sink": C.parquet_sink,
    "csv_sink": C.csv_sink,
    "delimited_export": C.delimited_export,
    "source_row_count": C.source_row_count,
    "stage_sources": C.stage_sources,
    "load_trips_parquet": C.load_trips_parquet,
    "bronze_load": C.bronze_load,
    "bronze_gate": C.bronze_gate,
    "silver_transform": C.silver_transform,
    "silver_gate": C.silver_gate,
    "trip_surrogate_keys": C.trip_surrogate_keys,
    "gold_build": C.gold_build,
    "gold_gate": C.gold_gate,
    "column_defaults": C.column_defaults,
    "medallion_run": C.medallion_run,
}
# Jobs that a gate must stop on the irregular tables, whose trips lack timestamps.
GATED = {"bronze_gate", "medallion_run"}
# Columns a statement cannot state: run timestamps and generated ids.
UNSTATED = ("updated_at", "route_id")
STATEMENTS = {**R.REFERENCE_SQL, **R.MART_SQL}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in ("taxi_trips", "taxi_zones", "zone_updates", "audit_events"):
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_equals_statement(spark, data_dir, name, scale):
    folder = f"{data_dir}/{scale}"
    if scale == "odd" and name in GATED:
        with pytest.raises(GateFailed, match="null_timestamps"):
            QUERIES[name](spark, folder)
        return
    df = QUERIES[name](spark, folder)
    df = df.drop(*[c for c in UNSTATED if c in df.columns])
    rel = duck(folder).sql(STATEMENTS[name])
    assert df.columns == rel.columns
    assert as_multiset(df.collect()) == as_multiset(rel.fetchall())
