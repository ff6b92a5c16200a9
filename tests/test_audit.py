"""Audit histories reduce to the expected attempt records, runs and stage statistics."""

from __future__ import annotations

import datetime as dt

from tripledger import schemas as S
from tripledger.operators import audit as A

T = dt.datetime(2026, 1, 10, 17, 0, 0)
RUN_A, RUN_B = "a" * 36, "b" * 36


def ev(event_id, audit_id, run, stage, status, minutes, rows=None, message=None):
    return (event_id, audit_id, run, stage, f"obj.{stage}", status, rows, message,
            T + dt.timedelta(minutes=minutes))


def history(spark):
    # A made-up failure text for the test, longer than the stored limit.
    long_error = "x" * 1200 + "é" * 300
    events = [
        ev(1, 10, RUN_A, "bronze_load", "STARTED", 0),
        ev(2, 10, RUN_A, "bronze_load", "SUCCESS", 5, rows=100, message=""),
        ev(2, 10, RUN_A, "bronze_load", "SUCCESS", 5, rows=100, message=""),
        ev(3, 11, RUN_A, "silver_transform", "STARTED", 6),
        ev(4, 11, RUN_A, "silver_transform", "FAILED", 7, message=long_error),
        ev(5, 12, RUN_A, "silver_transform", "STARTED", 8),
        ev(6, 12, RUN_A, "silver_transform", "SUCCESS", 9, rows=90, message="done"),
        ev(7, 20, RUN_B, "bronze_load", "STARTED", 30),
    ]
    return spark.createDataFrame(events, S.AUDIT_EVENT_SCHEMA)


def test_current_state(spark):
    cur = {r["audit_id"]: r for r in A.audit_current_state(history(spark)).collect()}
    assert cur[10]["status"] == "SUCCESS" and cur[10]["rows_affected"] == 100
    assert cur[10]["message"] == A.DEFAULT_SUCCESS_MESSAGE
    assert cur[11]["status"] == "FAILED" and cur[11]["rows_affected"] == 0
    assert len(cur[11]["message"]) == 1000
    assert cur[12]["message"] == "done" and cur[12]["finished_at"] == T + dt.timedelta(minutes=9)
    assert cur[20]["status"] == "STARTED" and cur[20]["finished_at"] is None and cur[20]["message"] is None


def test_run_report_and_retries(spark):
    cur = A.audit_current_state(history(spark))
    report = {r["run_id"]: r for r in A.run_report(cur).collect()}
    a = report[RUN_A]
    assert a["status"] == "SUCCESS" and a["stages"] == 2 and a["duration_seconds"] == 540
    assert a["run_start"] == dt.datetime(2026, 1, 11, 0, 0, 0) and a["run_date"] == dt.date(2026, 1, 11)
    assert report[RUN_B]["status"] == "FAILED" and report[RUN_B]["duration_seconds"] == 0
    stages = {r["stage"]: tuple(r)[1:] for r in A.stage_retry_summary(cur).collect()}
    assert stages["silver_transform"] == (2, 1, 1, 1, 0, 1)
    assert stages["bronze_load"] == (2, 2, 1, 0, 1, 0)


def test_recent_audit_is_top_k(spark):
    cur = A.audit_current_state(history(spark))
    assert [r["audit_id"] for r in A.recent_audit(cur, 2).collect()] == [20, 12]
