"""The end-to-end run: stage, set up tables, load bronze, gate, build silver, gate, build gold, gate.

One Spark application runs the stages in order and stops at the first
failure.  Every stage attempt is audited under the run id, a name-based UUID
of the run name, so a restart of the same run shares its id.  Because each
stage publishes whole new table versions, rerunning a stage never duplicates
rows, and a failed stage leaves the last good tables readable.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger import schemas as S
from tripledger.functions.ids import run_uuid_of
from tripledger.operators.audit import SUCCESS, audit_current_state, run_report
from tripledger.operators.marts import DEFAULT_MIN_ROUTE_TRIPS
from tripledger.operators.rules import Period
from tripledger.plans import gates, layers
from tripledger.sources.warehouse import Warehouse, utc_now

StageHook = Callable[[str], None]
LOG = logging.getLogger("tripledger")


@dataclass
class RunConfig:
    """Inputs of one run; ``id_type`` must be ``bigint`` for more than 2^31 trips."""

    zones_path: str
    trips_path: str
    run_name: str | None = None
    period: Period = field(default_factory=Period)
    min_trips: int = DEFAULT_MIN_ROUTE_TRIPS
    reset_tables: bool = False
    trip_partitions: int | None = None
    id_type: str = "int"


def completed_stages(warehouse: Warehouse, run_id: str) -> set[str]:
    """The stages that the latest start of this run finished, up to the first that it didn't.

    A success counts only if the stage's last attempt succeeded and began after the stage before it: an
    earlier start's success says nothing about tables that were loaded again since.
    """
    audit = audit_current_state(warehouse.audit.events().filter(F.col("run_id") == run_id))
    order = F.struct("started_at", "audit_id")
    last = audit.groupBy("stage").agg(F.max_by(F.struct("status", "started_at"), order).alias("a"))
    # One row per stage: a bounded result.
    attempts = {r["stage"]: r["a"] for r in last.collect()}
    done, previous = set(), None
    for stage in layers.STAGES:
        attempt = attempts.get(stage)
        if attempt is None or attempt["status"] != SUCCESS or (previous and attempt["started_at"] < previous):
            break
        done.add(stage)
        previous = attempt["started_at"]
    return done


def medallion_run(warehouse: Warehouse, config: RunConfig, staging_dir: str | None = None,
                  resume: bool = False, before_stage: StageHook | None = None) -> DataFrame:
    """Run every stage for one named run; raise at the first failed stage.

    With ``resume``, the stages that the run's latest start finished are
    skipped; the first unfinished stage and all after it run.
    ``before_stage`` is called with each stage name before it starts, for
    monitoring; an exception it raises fails that stage.  Returns the last
    attempt of each audited stage of the run.
    """
    run_id = run_uuid_of(config.run_name)
    done = completed_stages(warehouse, run_id) if resume else set()
    staging = staging_dir or f"{warehouse.root}/staging"

    warehouse.ensure_tables((*S.SILVER_TABLES, *S.GOLD_TABLES), reset=config.reset_tables and not done)
    stages: list[tuple[str, Callable[[], object]]] = [
        (layers.BRONZE_LOAD, lambda: layers.bronze_load(
            warehouse, config.zones_path, config.trips_path, run_id, staging_dir=staging,
            trip_partitions=config.trip_partitions)),
        (layers.BRONZE_VALIDATION, lambda: gates.bronze_gate(warehouse, run_id)),
        (layers.SILVER_TRANSFORM, lambda: layers.silver_transform(
            warehouse, run_id, config.period, id_type=config.id_type)),
        (layers.SILVER_VALIDATION, lambda: gates.silver_gate(warehouse, run_id)),
        (layers.GOLD_BUILD, lambda: layers.gold_build(warehouse, run_id, config.min_trips)),
        (layers.GOLD_VALIDATION, lambda: gates.gold_gate(warehouse, run_id, config.min_trips)),
    ]
    for stage, work in stages:
        if stage in done:
            continue
        if before_stage is not None:
            _hooked(warehouse, run_id, stage, before_stage)
        work()
    log_report(warehouse, config.run_name)
    return run_summary(warehouse, run_id)


def _hooked(warehouse: Warehouse, run_id: str, stage: str, hook: StageHook) -> None:
    """Call a stage hook; if it raises, audit the stage attempt as failed and re-raise."""
    try:
        hook(stage)
    except BaseException:
        with layers.audited(warehouse, run_id, stage, "hook"):
            raise


def run_summary(warehouse: Warehouse, run_id: str) -> DataFrame:
    """Per audited stage of a run: status and rows of its last attempt."""
    audit = audit_current_state(warehouse.audit.events().filter(F.col("run_id") == run_id))
    last = audit.groupBy("stage").agg(
        F.max_by(F.struct("status", "rows_affected"), F.struct("started_at", "audit_id")).alias("a"))
    return last.select("stage", F.col("a.status").alias("status"), F.col("a.rows_affected").alias("rows_affected"))


def log_report(warehouse: Warehouse, run_name: str | None) -> None:
    """Log the run's report line: id, date, start and end in report time, duration, status."""
    # One row for one run.
    for row in report(warehouse, run_name).collect():
        LOG.info("run %s on %s: %s to %s, %s s, %s stages, %s", row["run_id"], row["run_date"],
                 row["run_start"], row["run_end"], row["duration_seconds"], row["stages"], row["status"])


def report(warehouse: Warehouse, run_name: str | None = None) -> DataFrame:
    """Run report from the audit trail, for one run or all runs."""
    events = warehouse.audit.events()
    if run_name is not None:
        events = events.filter(F.col("run_id") == run_uuid_of(run_name))
    return run_report(audit_current_state(events))


def manual_run_name() -> str:
    """Run name for a run started by hand rather than by a scheduler."""
    return f"manual__{utc_now():%Y-%m-%dT%H:%M:%S}"


def run_from_files(spark: SparkSession, zones_path: str, trips_path: str, warehouse_root: str,
                   run_name: str | None = None, period=None, min_trips: int = DEFAULT_MIN_ROUTE_TRIPS,
                   resume: bool = False, id_type: str = "int") -> DataFrame:
    """Convenience entry point: run the whole pipeline into the warehouse at ``warehouse_root``."""
    config = RunConfig(zones_path, trips_path, run_name or manual_run_name(),
                       Period.of(period), min_trips, id_type=id_type)
    return medallion_run(Warehouse(spark, warehouse_root), config, resume=resume)

