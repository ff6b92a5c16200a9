"""Layer jobs: stage the delivered files, load bronze, build silver, build gold.

Each job reads its inputs lazily, writes its tables as new versions,
checks them and publishes them together, and leaves a STARTED event and a
SUCCESS or FAILED event in the audit log.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripledger import schemas as S
from tripledger.operators import marts as M
from tripledger.operators import quality as Q
from tripledger.operators import silver as SV
from tripledger.operators.audit import audit_current_state
from tripledger.operators.staging import fill_unknown, snake_case_columns
from tripledger.session import compiled_conversions, scratch_folder
from tripledger.sources.files import csv_scan, parquet_scan, save_frame, source_row_count, spread
from tripledger.sources.versions import current_version, make_current, new_version
from tripledger.sources.warehouse import Attempt, Warehouse, utc_now

BRONZE_LOAD = "bronze_load"
BRONZE_VALIDATION = "bronze_validation"
SILVER_TRANSFORM = "silver_transform"
SILVER_VALIDATION = "silver_validation"
GOLD_BUILD = "gold_build"
GOLD_VALIDATION = "gold_validation"
STAGES = (BRONZE_LOAD, BRONZE_VALIDATION, SILVER_TRANSFORM, SILVER_VALIDATION, GOLD_BUILD,
          GOLD_VALIDATION)


class ConstraintViolation(ValueError):
    """A table breaks a declared constraint and was not published."""


@contextmanager
def audited(warehouse: Warehouse, run_id: str, stage: str, object_name: str) -> Iterator[Attempt]:
    """Record a stage attempt: STARTED now, then SUCCESS with its row count or FAILED with the error."""
    log = warehouse.audit
    attempt = log.start(run_id, stage, object_name)
    try:
        yield attempt
    except BaseException as exc:
        log.failure(attempt, f"{type(exc).__name__}: {exc}")
        raise
    log.success(attempt, attempt.rows_affected, attempt.message)


def _summary(spark: SparkSession, counts: Mapping[str, int]) -> DataFrame:
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()],
                                 "table_name string, rows_written bigint")


def read_zones_source(spark: SparkSession, path: str) -> DataFrame:
    """The delivered zone lookup: a headed CSV (missing-value tokens become NULL) or Parquet."""
    if path.rstrip("/").lower().endswith(".csv"):
        return csv_scan(spark, path)
    return parquet_scan(spark, path)


@dataclass(frozen=True)
class StagedSources:
    """Where one staging run put the zone CSV and the trip Parquet."""

    zones: str
    trips: str

    @classmethod
    def current(cls, spark: SparkSession, staging_dir: str) -> StagedSources:
        """The files that the latest complete staging run left in a staging folder."""
        return cls(*[current_version(spark, path) for path in _staged_paths(staging_dir)])


def _staged_paths(staging_dir: str) -> tuple[str, str]:
    folder = staging_dir.rstrip("/")
    return f"{folder}/taxi_zones.csv", f"{folder}/taxi_trips.parquet"


def stage_sources(spark: SparkSession, zones_path: str, trips_path: str, staging_dir: str,
                  trip_partitions: int | None = None) -> tuple[StagedSources, DataFrame]:
    """Stage delivered files: snake-case names, zone gaps filled with ``Unknown``.

    They replace what was staged in ``staging_dir`` before, once both are
    complete (:mod:`tripledger.sources.versions`).  Both sources are opened
    before anything is written, so a missing file writes nothing.  ``trip_partitions``
    spreads a trip file that Spark can't split over so many tasks.  Returns the staged
    paths and one summary row per file (rows written, staged column names).
    """
    zones = fill_unknown(snake_case_columns(read_zones_source(spark, zones_path)))
    trips = snake_case_columns(parquet_scan(spark, trips_path))
    if trip_partitions:
        trips = spread(trips, trip_partitions)
    paths = _staged_paths(staging_dir)
    staged = StagedSources(*map(new_version, paths))
    counts = {}
    for name, df, path, single in (("taxi_zones", zones, staged.zones, True),
                                   ("taxi_trips", trips, staged.trips, False)):
        seen = Observation(f"staged_{name}_{uuid.uuid4().hex[:8]}")
        save_frame(df.observe(seen, F.count(F.lit(1)).alias("rows")), path, single_file=single)
        counts[name] = (int(seen.get["rows"]), ",".join(df.columns))
    for path, version in zip(paths, (staged.zones, staged.trips)):
        make_current(spark, path, version)
    summary = spark.createDataFrame(
        [(k, n, cols) for k, (n, cols) in counts.items()],
        "table_name string, rows_written bigint, column_names string",
    )
    return staged, summary


def zone_key_checks(frames: Mapping[str, DataFrame]) -> None:
    """Raise unless bronze zone ids are unique and never NULL."""
    zones = frames.get(S.BRONZE_ZONES.name)
    if zones is None:
        return
    result = Q.constraint_primary_key({S.BRONZE_ZONES.name: zones}).first()
    if result["duplicate_keys"] or result["null_keys"]:
        raise ConstraintViolation(
            f"{S.BRONZE_ZONES.name}: {result['duplicate_keys']} repeated and "
            f"{result['null_keys']} NULL location_id values")


def load_bronze(warehouse: Warehouse, zones: DataFrame | None, trips: DataFrame | None,
                mode: str = "replace") -> dict[str, int]:
    """Bind raw zones and trips to the bronze schemas and publish them together.

    ``mode`` is ``replace`` (the default) or ``append``.  A wrong column count,
    an unconvertible value or a repeated or NULL zone id fails the load and
    leaves the previous tables current.
    """
    if mode not in ("replace", "append"):
        raise ValueError(f"mode must be replace or append, not {mode!r}")
    frames = {}
    if zones is not None:
        frames[S.BRONZE_ZONES.name] = SV.bronze_zones(zones)
    if trips is not None:
        frames[S.BRONZE_TRIPS.name] = SV.bronze_trips(trips)
    append = set(frames) if mode == "append" else set()
    with compiled_conversions(warehouse.spark):
        return warehouse.publish(frames, tag="bronze", checks=zone_key_checks, append=append)


def bronze_load(warehouse: Warehouse, zones_path: str, trips_path: str, run_id: str,
                mode: str = "replace", staging_dir: str | None = None,
                trip_partitions: int | None = None) -> DataFrame:
    """Load zones (CSV or Parquet) and trips (Parquet) into bronze, audited as ``bronze_load``.

    The files are staged ones; with ``staging_dir`` they are delivered ones and are staged first, as
    part of the audited attempt, so that a failure in staging leaves a trace as well.
    """
    spark = warehouse.spark
    with audited(warehouse, run_id, BRONZE_LOAD, S.BRONZE_TRIPS.name) as attempt:
        if staging_dir:
            staged, _ = stage_sources(spark, zones_path, trips_path, staging_dir, trip_partitions)
            zones_path, trips_path = staged.zones, staged.trips
        counts = load_bronze(warehouse, read_zones_source(spark, zones_path),
                             parquet_scan(spark, trips_path), mode)
        loaded = counts[S.BRONZE_TRIPS.name]
        source = source_row_count(spark, trips_path)
        attempt.rows_affected = loaded
        attempt.message = f"{BRONZE_LOAD} loaded {loaded} of {source} source rows into {S.BRONZE_TRIPS.name}"
    return _summary(spark, counts)


def _zone_checks(zones: DataFrame) -> list[DataFrame]:
    """Violations of the zone dimension's key, required columns and text widths."""
    frames = {S.SILVER_ZONES.name: zones}
    return [
        Q.constraint_primary_key(frames)
        .select("table_name", F.concat(F.lit("primary key "), "key_columns").alias("check"),
                (F.col("duplicate_keys") + F.col("null_keys")).alias("violations")),
        Q.constraint_not_null(frames)
        .select("table_name", F.concat(F.lit("not null "), "column_name").alias("check"), "violations"),
        Q.constraint_width(frames)
        .select("table_name", F.concat(F.lit("width "), "column_name").alias("check"), "violations"),
    ]


def check_zones(zones: DataFrame) -> None:
    """Raise unless the zone dimension keeps its declared constraints."""
    _raise_on_violations(_zone_checks(zones))


def init_tables(warehouse: Warehouse) -> DataFrame:
    """Set up the warehouse: create missing tables, keep bronze and audit rows, empty silver and gold.

    One row per table: table_name, column_names, rows_before and rows_after.
    """
    def rows() -> dict[str, int]:
        counted = {t.name: warehouse.read(t.name).count() for t in S.DATA_TABLES}
        return counted | {S.AUDIT_TABLE.name: audit_current_state(warehouse.audit.events()).count()}

    before = rows()
    missing = [t for t in S.DATA_TABLES if not warehouse.has(t.name)]
    warehouse.ensure_tables({t.name: t for t in (*missing, *S.SILVER_TABLES, *S.GOLD_TABLES)}.values(), reset=True)
    after = rows()
    return warehouse.spark.createDataFrame(
        [(name, ",".join(S.TABLES[name].schema.fieldNames()), before[name], after[name]) for name in before],
        "table_name string, column_names string, rows_before bigint, rows_after bigint")


def silver_constraints(frames: Mapping[str, DataFrame]) -> None:
    """Declared silver constraints; raise listing every failed one.

    Clean trips are scanned twice in all: one aggregation counts NULLs in
    required columns, values wider than their column and broken value rules,
    and one anti join against the broadcast zone keys finds unknown zones.
    Trip and issue ids are distinct by construction, so only NULL ids are
    counted; the zone key is checked for repeats.
    """
    zones = frames[S.SILVER_ZONES.name]
    clean = frames[S.CLEAN_TRIPS.name]
    issues = frames[S.QUALITY_ISSUES.name]
    spec = S.CLEAN_TRIPS
    counts = {f"not null {c}": F.count_if(F.col(c).isNull()) for c in (*spec.required, "trip_id")}
    counts.update({f"width {c}": F.count_if(F.length(F.col(c)) > n) for c, n in spec.widths.items()})
    counts.update({f"check {n}": F.count_if(~r) for n, r in Q.trip_value_rules("pickup_datetime")})
    results = [
        Q.table_checks(clean, spec.name, counts).select("table_name", F.col("check_name").alias("check"),
                                                        "violations"),
        Q.table_checks(issues, S.QUALITY_ISSUES.name,
                       {"not null issue_id": F.count_if(F.col("issue_id").isNull())})
        .select("table_name", F.col("check_name").alias("check"), "violations"),
        *_zone_checks(zones),
        Q.constraint_foreign_key(zones, [(spec.name, clean, ["pulocation_id", "dolocation_id"])])
        .select("table_name", F.concat(F.lit("foreign key "), "column_name").alias("check"), "violations"),
    ]
    _raise_on_violations(results)


def gold_constraints(frames: Mapping[str, DataFrame], zones: DataFrame) -> None:
    """Declared gold constraints: mart keys and zone references."""
    results = [
        Q.constraint_primary_key(dict(frames))
        .select("table_name", F.concat(F.lit("primary key "), "key_columns").alias("check"),
                (F.col("duplicate_keys") + F.col("null_keys")).alias("violations")),
        Q.constraint_foreign_key(zones, [
            (S.ZONE_MART.name, frames[S.ZONE_MART.name], ["location_id"]),
            (S.ROUTE_MART.name, frames[S.ROUTE_MART.name], ["pickup_zone_id", "dropoff_zone_id"]),
        ]).select("table_name", F.concat(F.lit("foreign key "), "column_name").alias("check"), "violations"),
    ]
    _raise_on_violations(results)


def _raise_on_violations(results: list[DataFrame]) -> None:
    stacked = results[0]
    for r in results[1:]:
        stacked = stacked.unionByName(r)
    # One row per constraint: a bounded result.
    failed = stacked.filter(F.col("violations") > 0).collect()
    if failed:
        detail = "; ".join(f"{r['table_name']} {r['check']}: {r['violations']}" for r in failed)
        raise ConstraintViolation(f"constraints violated: {detail}")


def build_silver(warehouse: Warehouse, period=None, updated_at: dt.datetime | None = None,
                 id_type: str = "int") -> dict[str, int]:
    """Zone dimension, clean trips and quarantine from bronze, checked and published together.

    ``id_type`` is the type of trip and issue ids; more than 2^31 rows need ``bigint``.
    """
    stamp_at = updated_at or utc_now()
    bronze_t = warehouse.read(S.BRONZE_TRIPS.name)
    clean, issues, counts = SV.split_silver(bronze_t, period, stamp_at, id_type)
    expected = {}
    # One counting pass over bronze serves the ids of both outputs.
    if counts is not None:
        counts.cache()
        totals = counts.agg(F.sum(SV.CLEAN), F.sum(SV.QUARANTINED)).first()
        expected = {S.CLEAN_TRIPS.name: totals[0] or 0, S.QUALITY_ISSUES.name: totals[1] or 0}

    def checks(frames: dict[str, DataFrame]) -> None:
        all_rows_written(frames, expected)
        silver_constraints(frames)

    try:
        frames = {
            S.SILVER_ZONES.name: SV.zone_dimension(warehouse.read(S.BRONZE_ZONES.name), stamp_at),
            S.CLEAN_TRIPS.name: clean,
            S.QUALITY_ISSUES.name: issues,
        }
        return warehouse.publish(frames, tag="silver", checks=checks)
    finally:
        if counts is not None:
            counts.unpersist()


def all_rows_written(frames: Mapping[str, DataFrame], expected: Mapping[str, int]) -> None:
    """Raise unless each table holds as many rows as its source was counted to give it."""
    for name, rows in expected.items():
        found = frames[name].count()
        if found != rows:
            raise ConstraintViolation(f"{name}: {found} rows written, but {rows} expected")


def silver_transform(warehouse: Warehouse, run_id: str, period=None,
                     updated_at: dt.datetime | None = None, id_type: str = "int") -> DataFrame:
    """Build silver, audited as ``silver_transform`` with the clean trip count."""
    with audited(warehouse, run_id, SILVER_TRANSFORM, S.CLEAN_TRIPS.name) as attempt:
        counts = build_silver(warehouse, period, updated_at, id_type)
        attempt.rows_affected = counts[S.CLEAN_TRIPS.name]
    return _summary(warehouse.spark, counts)


def written_trip_groups(clean: DataFrame) -> DataFrame:
    """The groups that all marts follow from, written once below the shared folder and read back."""
    path = scratch_folder(clean.sparkSession, "trip-groups")
    M.trip_groups(clean).write.parquet(path)
    return clean.sparkSession.read.parquet(path)


def build_gold(warehouse: Warehouse, min_trips: int = M.DEFAULT_MIN_ROUTE_TRIPS,
               updated_at: dt.datetime | None = None) -> dict[str, int]:
    """The five marts from silver, checked and published together; earlier rows never survive."""
    zones = warehouse.read(S.SILVER_ZONES.name)
    trips = written_trip_groups(warehouse.read(S.CLEAN_TRIPS.name))
    frames = M.build_marts(zones, trips, updated_at or utc_now(), min_trips)
    return warehouse.publish(frames, tag="gold", checks=lambda f: gold_constraints(f, zones))


def gold_build(warehouse: Warehouse, run_id: str, min_trips: int = M.DEFAULT_MIN_ROUTE_TRIPS,
               updated_at: dt.datetime | None = None) -> DataFrame:
    """Build gold, audited as ``gold_build`` with the sum of the mart row counts."""
    with audited(warehouse, run_id, GOLD_BUILD, "gold.*") as attempt:
        counts = build_gold(warehouse, min_trips, updated_at)
        attempt.rows_affected = sum(counts.values())
    return _summary(warehouse.spark, counts)
