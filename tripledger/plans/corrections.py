"""Jobs that correct a filled warehouse: reload a period, release quarantined trips, revise zones, add history.

Each job changes all of its tables together or none, and leaves an audit event for each stage attempt.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger import schemas as S
from tripledger.functions.ids import with_row_ids
from tripledger.operators import marts as M
from tripledger.operators import rules as R
from tripledger.operators import silver as SV
from tripledger.operators.deliveries import delivered_by_name
from tripledger.operators.merge import upsert
from tripledger.operators.staging import fill_unknown, snake_case_columns
from tripledger.plans import layers
from tripledger.sources.warehouse import Warehouse, utc_now

RELEASED, UNDECIDED, KEPT = "released", "undecided", "kept"


def continued_ids(rows: DataFrame, key: str, table: DataFrame) -> DataFrame:
    """``rows`` with their distinct ids moved beyond the largest that ``table`` holds; an overflow fails the job."""
    last = table.agg(F.max(key)).first()[0]
    if last is None:
        return rows
    moved = F.col(key).cast("long") + (last + 1)
    if dict(rows.dtypes)[key] == "int":
        moved = F.when(moved <= 2**31 - 1, moved.cast("int")).otherwise(
            F.raise_error(F.lit(f"{key}: no int ids are left; rebuild the table or use bigint")))
    return rows.withColumn(key, moved)


def issue_day() -> Column:
    """Pickup date of a quarantine record, read from its source row."""
    return F.to_date(F.get_json_object("raw_data", "$.tpep_pickup_datetime").cast("timestamp_ntz"))


def period_reload(warehouse: Warehouse, delivered: DataFrame, run_id: str, reload, period=None,
                  min_trips: int = M.DEFAULT_MIN_ROUTE_TRIPS) -> DataFrame:
    """Replace the bronze trips of one period by those of a corrected delivery; bring silver and gold in line.

    ``delivered`` holds raw trips; those picked up outside ``reload`` are ignored. ``period`` is the reporting
    period that silver was built with. Trips and quarantine records are kept in one folder for each date, so
    only the period's dates are rewritten and only they are judged again. Running the job again changes no
    count or sum. Returns, per pickup date of bronze: bronze_rows, clean_rows, quarantined_rows, total_revenue.
    """
    span = R.Period.of(reload)
    days = (span.start, span.end)
    with warehouse.together() as draft:
        with layers.audited(draft, run_id, layers.BRONZE_LOAD, S.BRONZE_TRIPS.name) as attempt:
            rows = SV.period_filter(SV.bronze_trips(delivered), span)
            attempt.rows_affected = draft.replace_days(
                S.BRONZE_TRIPS.name, rows, F.to_date("tpep_pickup_datetime"), *days)
        with layers.audited(draft, run_id, layers.SILVER_TRANSFORM, S.CLEAN_TRIPS.name) as attempt:
            attempt.rows_affected = _judge_days(draft, period, *days)
        layers.gold_build(draft, run_id, min_trips)
    return dated_rows(warehouse, period)


def _judge_days(warehouse: Warehouse, period, first: dt.date, last: dt.date) -> int:
    """Replace the silver rows of some days by what bronze now gives; returns the clean trips written."""
    bronze = warehouse.read_days(S.BRONZE_TRIPS.name, first, last)
    trips, issues = warehouse.read(S.CLEAN_TRIPS.name), warehouse.read(S.QUALITY_ISSUES.name)
    clean, rejected, _ = SV.split_silver(bronze, period, utc_now(), dict(trips.dtypes)["trip_id"])
    valid = R.valid(R.trip_rules(period))
    expected = bronze.agg(F.count_if(valid), F.count_if(~valid)).first()
    written = (
        warehouse.replace_days(S.CLEAN_TRIPS.name, continued_ids(clean, "trip_id", trips), F.col("pickup_date"),
                               first, last),
        warehouse.replace_days(S.QUALITY_ISSUES.name, continued_ids(rejected, "issue_id", issues), issue_day(),
                               first, last))
    if written != tuple(expected):
        raise layers.ConstraintViolation(f"silver rows written: {written}, but expected: {tuple(expected)}")
    layers.silver_constraints({t.name: warehouse.read(t.name) for t in S.SILVER_TABLES})
    return written[0]


def dated_rows(warehouse: Warehouse, period=None) -> DataFrame:
    """Per pickup date of bronze trips: rows, clean and quarantined rows, and the daily mart's revenue."""
    dated = lambda df, day, name: df.groupBy(day.alias("pickup_date")).agg(F.count(F.lit(1)).alias(name))
    bronze = dated(warehouse.read(S.BRONZE_TRIPS.name).where("tpep_pickup_datetime is not null"),
                   F.to_date("tpep_pickup_datetime"), "bronze_rows")
    clean = dated(warehouse.read(S.CLEAN_TRIPS.name), F.col("pickup_date"), "clean_rows")
    issues = dated(warehouse.read(S.QUALITY_ISSUES.name), issue_day(), "quarantined_rows")
    daily = warehouse.read(S.DAILY_MART.name).select(F.col("summary_date").alias("pickup_date"), "total_revenue")
    # One row for each date on every side.
    out = bronze
    for side in (clean, issues, daily):
        out = out.join(side, "pickup_date", "left")
    zero = lambda c, dtype: F.coalesce(F.col(c), F.lit(0)).cast(dtype).alias(c)
    return out.select("pickup_date", "bronze_rows", zero("clean_rows", "long"), zero("quarantined_rows", "long"),
                      zero("total_revenue", S.REVENUE))


def quarantine_release(warehouse: Warehouse, run_id: str, period) -> DataFrame:
    """Judge quarantined trips again under a wider reporting period, and move those now valid to clean trips.

    Released trips are appended with ids that continue the table's. Records whose trip is now undecided leave
    the quarantine as well; the others stay under the issue type they now have. Both tables change together,
    and a second run releases nothing. Gold follows with the next ``gold_build``. Returns, per former issue
    type and outcome, the records and their total amount. A period that leaves out clean trips is refused.
    """
    trips, issues = warehouse.read(S.CLEAN_TRIPS.name), warehouse.read(S.QUALITY_ISSUES.name)
    outside = ~R.Period.of(period).contains(F.col("pickup_datetime"))
    if not trips.where(outside).isEmpty():
        raise ValueError("the new period must contain the one that clean trips were built with")
    rules = R.trip_rules(period, prefix="trip.")
    valid = R.valid(rules)
    judged = SV.with_trip(issues).withColumn(
        "outcome", F.when(valid, RELEASED).when(~valid, KEPT).otherwise(UNDECIDED))
    with layers.audited(warehouse, run_id, layers.SILVER_TRANSFORM, S.CLEAN_TRIPS.name) as attempt:
        released = judged.where(F.col("outcome") == RELEASED).select("trip.*").select(*SV.clean_columns(utc_now()))
        released = with_row_ids(released, "trip_id", dict(trips.dtypes)["trip_id"])
        kept = judged.where(F.col("outcome") == KEPT).withColumns(
            {"issue_type": R.issue_type(rules), "severity": R.severity(rules)})
        counts = warehouse.publish({
            S.CLEAN_TRIPS.name: continued_ids(released, "trip_id", trips).select(*trips.columns),
            S.QUALITY_ISSUES.name: kept.select(*issues.columns),
        }, tag="release", append={S.CLEAN_TRIPS.name}, checks=lambda frames: layers.silver_constraints(
            {**frames, S.SILVER_ZONES.name: warehouse.read(S.SILVER_ZONES.name)}))
        attempt.rows_affected = counts[S.CLEAN_TRIPS.name]
    # The records as they were: versions that a warehouse has published never change.
    return judged.groupBy("issue_type", "outcome").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("trip.total_amount"), F.lit(0)).cast(S.REVENUE).alias("total_amount"))


def zone_revision_rollout(warehouse: Warehouse, revision: DataFrame, run_id: str) -> DataFrame:
    """Merge a revised zone lookup into the zone dimension and rebuild the zone mart on it, both together.

    ``revision`` holds zones as delivered; gaps become ``Unknown``, and a repeated zone id fails. Returns, per
    borough before or after: its zones, and the clean trips and revenue that start there.
    """
    zones = warehouse.read(S.SILVER_ZONES.name)
    groups = layers.written_trip_groups(warehouse.read(S.CLEAN_TRIPS.name))
    with layers.audited(warehouse, run_id, layers.SILVER_TRANSFORM, S.SILVER_ZONES.name) as attempt:
        staged = fill_unknown(snake_case_columns(revision))
        merged = upsert(zones, staged, ["location_id"], ["borough", "zone", "service_zone"], utc_now())
        counts = warehouse.publish({
            S.SILVER_ZONES.name: merged, S.ZONE_MART.name: M.zone_performance_summary(merged, groups, utc_now()),
        }, tag="zones", checks=lambda frames: layers.check_zones(frames[S.SILVER_ZONES.name]))
        attempt.rows_affected = counts[S.SILVER_ZONES.name]
    return _borough_moves(zones, warehouse.read(S.SILVER_ZONES.name), groups)


def _borough_moves(before: DataFrame, after: DataFrame, groups: DataFrame) -> DataFrame:
    starts = M.zone_activity(groups).select("location_id", "pickups", F.col("revenue_sum").alias("revenue"))
    # One row for each zone and side.
    sides = [zones.join(starts, "location_id", "left").select("borough", F.lit(side).alias("side"), "pickups", "revenue")
             for side, zones in (("before", before), ("after", after))]
    figures = []
    for name, value, dtype in (("zones", F.lit(1), "long"), ("pickups", F.col("pickups"), "long"),
                               ("revenue", F.col("revenue"), S.REVENUE)):
        figures += [F.coalesce(F.sum(F.when(F.col("side") == side, value)), F.lit(0)).cast(dtype).alias(f"{name}_{side}")
                    for side in ("before", "after")]
    return sides[0].unionByName(sides[1]).groupBy("borough").agg(*figures)


def history_backfill(warehouse: Warehouse, deliveries: Mapping[str, DataFrame], run_id: str) -> DataFrame:
    """Add trip deliveries whose columns differ in presence, case, order and type to the bronze trips.

    Columns are bound by name (:func:`delivered_by_name`). Each delivery has a name of its own; loading one again
    replaces its earlier rows, so a rerun adds none, and the order of deliveries doesn't matter. All are loaded
    or none. Returns the rows written for each delivery.
    """
    counts = {}
    with layers.audited(warehouse, run_id, layers.BRONZE_LOAD, S.BRONZE_TRIPS.name) as attempt, \
            warehouse.together() as draft:
        for name, raw in deliveries.items():
            tag = f"delivery-{hashlib.sha256(name.encode()).hexdigest()[:16]}"
            rows = draft.publish({S.BRONZE_TRIPS.name: SV.bronze_trips(delivered_by_name(raw))}, tag=tag,
                                 append={S.BRONZE_TRIPS.name}, once=True)
            counts[name] = rows[S.BRONZE_TRIPS.name]
        attempt.rows_affected = sum(counts.values())
    return warehouse.spark.createDataFrame(list(counts.items()), "delivery string, rows_written bigint")
