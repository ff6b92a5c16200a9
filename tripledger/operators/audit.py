"""Audit trail: append-only stage events reduced to attempts, runs and stage statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.functions.calendar import seconds_between

SUCCESS, FAILED, STARTED = "SUCCESS", "FAILED", "STARTED"
STATUSES = (STARTED, SUCCESS, FAILED)
DEFAULT_SUCCESS_MESSAGE = "Stage execution completed successfully"
MAX_ERROR_CHARS = 1000
REPORT_TIME_ZONE = "Asia/Jakarta"


def audit_current_state(events: DataFrame) -> DataFrame:
    """One current record per attempt (audit id) from its events.

    Repeated deliveries of an event change nothing: the reduction uses min
    and arg-max, not counts.  The final event is the latest non-STARTED one
    (ties by larger event id).  A crashed attempt keeps status STARTED.
    """
    is_end = F.col("status") != STARTED
    final = F.max_by(
        F.when(is_end, F.struct("status", "rows_affected", "message", "event_at")),
        F.when(is_end, F.struct("event_at", "event_id")),
    )
    per_attempt = events.groupBy("audit_id").agg(
        F.max("run_id").alias("run_id"),
        F.max("stage").alias("stage"),
        F.max("object_name").alias("object_name"),
        F.min(F.when(F.col("status") == STARTED, F.col("event_at"))).alias("started_at"),
        final.alias("final"),
    )
    status = F.coalesce(F.col("final.status"), F.lit(STARTED))
    message = (
        F.when(status == SUCCESS,
               F.when(F.coalesce(F.col("final.message"), F.lit("")) == "", F.lit(DEFAULT_SUCCESS_MESSAGE))
               .otherwise(F.col("final.message")))
        .when(status == FAILED, F.substring(F.col("final.message"), 1, MAX_ERROR_CHARS))
    )
    return per_attempt.select(
        "audit_id",
        "run_id",
        "stage",
        "object_name",
        F.when(status == SUCCESS, F.coalesce(F.col("final.rows_affected"), F.lit(0)))
        .otherwise(F.lit(0)).cast("long").alias("rows_affected"),
        status.alias("status"),
        message.alias("message"),
        "started_at",
        F.col("final.event_at").alias("finished_at"),
    )


def recent_audit(audit: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` latest attempts by start time, ties by larger audit id: a top-k, not a sort."""
    return audit.orderBy(F.desc("started_at"), F.desc("audit_id")).limit(n).select(
        "audit_id", "run_id", "stage", "status", "rows_affected", "started_at", "finished_at"
    )


def run_report(audit: DataFrame, time_zone: str = REPORT_TIME_ZONE) -> DataFrame:
    """Per run: start, end and whole-second duration in local report time, and overall status.

    A run succeeded when the last attempt of every stage it attempted succeeded.
    """
    per_stage = audit.groupBy("run_id", "stage").agg(
        F.min("started_at").alias("first_start"),
        F.max("started_at").alias("last_start"),
        F.max("finished_at").alias("last_finish"),
        F.max_by("status", F.struct("started_at", "audit_id")).alias("last_status"),
    )
    per_run = per_stage.groupBy("run_id").agg(
        F.min("first_start").alias("start_utc"),
        F.coalesce(F.max("last_finish"), F.max("last_start")).alias("end_utc"),
        F.count(F.lit(1)).alias("stages"),
        F.bool_and(F.col("last_status") == SUCCESS).alias("ok"),
    )

    def local(c: str):
        return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), F.col(c))

    return per_run.select(
        "run_id",
        F.to_date(local("start_utc")).alias("run_date"),
        local("start_utc").alias("run_start"),
        local("end_utc").alias("run_end"),
        F.floor(seconds_between(F.col("start_utc"), F.col("end_utc"))).cast("long").alias("duration_seconds"),
        F.col("stages").cast("long").alias("stages"),
        F.when(F.col("ok"), SUCCESS).otherwise(FAILED).alias("status"),
    )


def stage_retry_summary(audit: DataFrame) -> DataFrame:
    """Per stage: attempts, runs, outcomes, and runs that needed more than one attempt."""
    per_run = audit.groupBy("stage", "run_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == SUCCESS).alias("succeeded"),
        F.count_if(F.col("status") == FAILED).alias("failed"),
        F.count_if(F.col("status") == STARTED).alias("unfinished"),
    )
    return per_run.groupBy("stage").agg(
        F.sum("attempts").cast("long").alias("attempts"),
        F.count(F.lit(1)).cast("long").alias("runs"),
        F.sum("succeeded").cast("long").alias("succeeded"),
        F.sum("failed").cast("long").alias("failed"),
        F.sum("unfinished").cast("long").alias("unfinished"),
        F.count_if(F.col("attempts") > 1).cast("long").alias("retried_runs"),
    )


def stage_durations(audit: DataFrame) -> DataFrame:
    """Per stage: successful attempts and the least, mean and greatest duration in whole seconds.

    Slow stages and drifting run times show here before a schedule is missed.
    """
    from tripledger.functions.numeric import exact_mean

    done = audit.filter((F.col("status") == SUCCESS) & F.col("finished_at").isNotNull()).select(
        "stage", F.floor(seconds_between(F.col("started_at"), F.col("finished_at"))).cast("long").alias("s"))
    return done.groupBy("stage").agg(
        F.count(F.lit(1)).cast("long").alias("successes"),
        F.min("s").alias("min_seconds"),
        exact_mean(F.sum("s"), F.count("s"), dtype="decimal(12,2)").alias("avg_seconds"),
        F.max("s").alias("max_seconds"),
    )
