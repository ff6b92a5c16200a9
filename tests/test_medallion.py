"""End-to-end runs: every stage audited, reruns stable, restarts resume without duplicates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import as_multiset
from tripledger import schemas as S
from tripledger.plans import layers, medallion
from tripledger.sources.warehouse import Warehouse

NAME = "scheduled__2026-02-01T00:00:00+00:00"


def config(folder):
    return medallion.RunConfig(f"{folder}/taxi_zones.parquet", f"{folder}/taxi_trips.parquet", NAME)


def contents(wh, table):
    df = wh.read(table).drop("updated_at", "trip_id", "issue_id", "route_id")
    return as_multiset(df.collect())


def test_run_rerun_and_restart(spark, sf0001):
    wh = Warehouse.scratch(spark, "test-medallion")
    summary = {r["stage"]: (r["status"], r["rows_affected"]) for r in medallion.medallion_run(wh, config(sf0001)).collect()}
    assert set(summary) == set(layers.STAGES)
    assert all(status == "SUCCESS" for status, _ in summary.values())
    bronze = wh.read(S.BRONZE_TRIPS.name).count()
    clean = wh.read(S.CLEAN_TRIPS.name).count()
    gold = sum(wh.read(t.name).count() for t in S.GOLD_TABLES)
    assert summary[layers.BRONZE_LOAD][1] == summary[layers.BRONZE_VALIDATION][1] == bronze
    assert summary[layers.SILVER_TRANSFORM][1] == summary[layers.SILVER_VALIDATION][1] == clean
    assert summary[layers.GOLD_BUILD][1] == summary[layers.GOLD_VALIDATION][1] == gold
    first = {t.name: contents(wh, t.name) for t in S.DATA_TABLES}

    other = Warehouse.scratch(spark, "test-medallion-restart")
    fired = []

    def outage(stage):
        if stage == layers.SILVER_TRANSFORM and not fired:
            fired.append(stage)
            raise RuntimeError("injected outage for the test")

    try:
        medallion.medallion_run(other, config(sf0001), before_stage=outage)
    except RuntimeError:
        pass
    assert other.read(S.CLEAN_TRIPS.name).count() == 0
    medallion.medallion_run(other, config(sf0001), resume=True)
    assert {t.name: contents(other, t.name) for t in S.DATA_TABLES} == first
    attempts = other.audit.events().filter(F.col("stage") == layers.SILVER_TRANSFORM).groupBy("status").count()
    assert {r["status"]: r["count"] for r in attempts.collect()} == {"STARTED": 2, "FAILED": 1, "SUCCESS": 1}
    report = medallion.report(other, NAME).first()
    assert report["status"] == "SUCCESS" and report["stages"] == 6


def test_resume_after_a_changed_delivery(spark, sf0001, tmp_path):
    """A rerun on a smaller file that stops, then resumes, ends like an uninterrupted run on that file."""
    smaller = str(tmp_path / "taxi_trips.parquet")
    spark.read.parquet(f"{sf0001}/taxi_trips.parquet").limit(3000).write.parquet(smaller)
    changed = medallion.RunConfig(f"{sf0001}/taxi_zones.parquet", smaller, NAME, min_trips=1)
    whole = Warehouse.scratch(spark, "test-resume-whole")
    medallion.medallion_run(whole, changed)
    for stop in (layers.BRONZE_LOAD, layers.SILVER_TRANSFORM):
        wh = Warehouse.scratch(spark, "test-resume")
        medallion.medallion_run(wh, config(sf0001))

        def outage(stage, stop=stop):
            if stage == stop:
                raise RuntimeError("injected outage for the test")

        with pytest.raises(RuntimeError):
            medallion.medallion_run(wh, changed, before_stage=outage)
        medallion.medallion_run(wh, changed, resume=True)
        for table in (S.CLEAN_TRIPS, S.DAILY_MART, S.ROUTE_MART):
            assert contents(wh, table.name) == contents(whole, table.name)
    setup = {r.table_name: r for r in layers.init_tables(wh).collect()}
    assert setup[S.BRONZE_TRIPS.name].rows_after == setup[S.BRONZE_TRIPS.name].rows_before == 3000
    assert setup[S.AUDIT_TABLE.name].rows_after == setup[S.AUDIT_TABLE.name].rows_before > 6
    assert setup[S.CLEAN_TRIPS.name].rows_before > setup[S.CLEAN_TRIPS.name].rows_after == 0
    assert len(setup) == 11
