"""Reconciliation reports: where every bronze row went and whether the layers agree."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger import schemas as S
from tripledger.operators import rules as R
from tripledger.operators.silver import CLEAN, OUTCOMES, QUARANTINED, UNDECIDED, outcome


def bronze_reconciliation(bronze: DataFrame, period=None) -> DataFrame:
    """Per outcome (clean, quarantined, undecided): bronze rows and their total amount.

    One global aggregation, so all three outcomes are present even when empty.
    """
    o = outcome(period)
    tagged = bronze.select(o.alias("o"), "total_amount")
    agg = tagged.agg(*[
        expr
        for name in OUTCOMES
        for expr in (
            F.count_if(F.col("o") == name).alias(f"n_{name}"),
            F.sum(F.when(F.col("o") == name, F.col("total_amount"))).alias(f"s_{name}"),
        )
    ])
    rows = F.array(*[
        F.struct(
            F.lit(name).alias("outcome"),
            F.col(f"n_{name}").cast("long").alias("rows"),
            F.coalesce(F.col(f"s_{name}"), F.lit(0)).cast(S.REVENUE).alias("total_amount"),
        )
        for name in OUTCOMES
    ])
    return agg.select(F.inline(rows))


def daily_outcome_counts(bronze: DataFrame, period=None) -> DataFrame:
    """Per pickup date of bronze (outside the period too): rows by outcome."""
    o = outcome(period)
    return (
        bronze.filter(F.col("tpep_pickup_datetime").isNotNull())
        .select(F.to_date("tpep_pickup_datetime").alias("pickup_date"), o.alias("o"))
        .groupBy("pickup_date")
        .agg(
            F.count(F.lit(1)).cast("long").alias("bronze_rows"),
            F.count_if(F.col("o") == CLEAN).cast("long").alias("clean_rows"),
            F.count_if(F.col("o") == QUARANTINED).cast("long").alias("quarantined_rows"),
            F.count_if(F.col("o") == UNDECIDED).cast("long").alias("undecided_rows"),
        )
    )


def zone_outcome_rates(bronze: DataFrame, zones: DataFrame, period=None) -> DataFrame:
    """Per pickup zone of bronze trips (NULL included): rows by outcome and the share kept out of silver.

    A zone whose trips are often quarantined or undecided points at faulty
    meters or a bad delivery in that area.  One partial aggregation by zone;
    the zone name comes from a left join of the few aggregated rows.
    """
    o = outcome(period)
    per_zone = bronze.select(F.col("pu_location_id").alias("location_id"), o.alias("o")).groupBy(
        "location_id").agg(
        F.count(F.lit(1)).cast("long").alias("bronze_rows"),
        F.count_if(F.col("o") == CLEAN).cast("long").alias("clean_rows"),
        F.count_if(F.col("o") == QUARANTINED).cast("long").alias("quarantined_rows"),
        F.count_if(F.col("o") == UNDECIDED).cast("long").alias("undecided_rows"),
    )
    from tripledger.functions.numeric import share_pct

    names = zones.select("location_id", "borough", "zone")
    return per_zone.join(names, "location_id", "left").select(
        "location_id", "borough", "zone", "bronze_rows", "clean_rows", "quarantined_rows", "undecided_rows",
        share_pct(F.col("quarantined_rows") + F.col("undecided_rows"), F.col("bronze_rows")).alias("not_clean_pct"),
    )


def duplicate_trip_rows(raw: DataFrame) -> DataFrame:
    """How many delivered rows exactly repeat another (NULL matches NULL, NaN matches NaN).

    Grouping by the whole row is pre-aggregated on the map side, so even one
    row repeated a billion times shuffles one partial count per task.
    """
    groups = raw.groupBy(*[F.col(f"`{c}`") for c in raw.columns]).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.sum("n").cast("long").alias("total_rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        F.count_if(F.col("n") >= 2).cast("long").alias("repeated_groups"),
    ).select(
        F.coalesce(F.col("total_rows"), F.lit(0)).alias("total_rows"),
        "distinct_rows",
        "repeated_groups",
        (F.coalesce(F.col("total_rows"), F.lit(0)) - F.col("distinct_rows")).alias("surplus_rows"),
    )


def issue_type_counts(bronze: DataFrame, period=None) -> DataFrame:
    """Rejected rows per issue type, classified straight from the bronze columns."""
    rules = R.trip_rules(period)
    return bronze.filter(~R.valid(rules)).groupBy(R.issue_type(rules).alias("issue_type")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"))


def issue_severity_counts(bronze: DataFrame, period=None) -> DataFrame:
    """Rejected rows per severity grade."""
    rules = R.trip_rules(period)
    return bronze.filter(~R.valid(rules)).groupBy(R.severity(rules).alias("severity")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"))


def quarantine_summary(issues: DataFrame) -> DataFrame:
    """Quarantine records per (issue type, severity)."""
    return issues.groupBy("issue_type", "severity").agg(F.count(F.lit(1)).cast("long").alias("rows"))


def mart_consistency(clean: DataFrame, marts: Mapping[str, DataFrame]) -> DataFrame:
    """Trip counts and revenue of the marts against clean trips; ``agrees`` per figure."""
    daily = marts[S.DAILY_MART.name].agg(
        F.sum("total_trips").alias("t"), F.sum("total_revenue").alias("r"))
    hourly = marts[S.HOURLY_MART.name].agg(F.sum("total_revenue").alias("r"))
    zone = marts[S.ZONE_MART.name].agg(
        F.sum("total_pickups").alias("p"), F.sum("total_dropoffs").alias("d"),
        F.sum("total_revenue").alias("r"))
    payment = marts[S.PAYMENT_MART.name].agg(
        F.sum("total_trips").alias("t"), F.sum("total_revenue").alias("r"))
    base = clean.agg(F.count(F.lit(1)).alias("t"), F.sum("total_amount").alias("r"))

    def figures(df: DataFrame, source: dict[str, tuple[str, str]]) -> DataFrame:
        """One row of sums as a row for each figure, so that its table is read once."""
        return df.select(F.inline(F.array(*[
            F.struct(F.lit(measure).alias("measure"), F.lit(name).alias("source"),
                     F.coalesce(F.col(col).cast(S.REVENUE), F.lit(0).cast(S.REVENUE)).alias("value"))
            for col, (measure, name) in source.items()
        ])))

    stacked = figures(base, {"t": ("trips", "clean_trips"), "r": ("revenue", "clean_trips")})
    for df, source in (
        (daily, {"t": ("trips", "daily"), "r": ("revenue", "daily")}),
        (hourly, {"r": ("revenue", "hourly")}),
        (zone, {"p": ("trips", "zone_pickups"), "d": ("trips", "zone_dropoffs"), "r": ("revenue", "zone")}),
        (payment, {"t": ("trips", "payment"), "r": ("revenue", "payment")}),
    ):
        stacked = stacked.unionByName(figures(df, source))
    # Ten rows: the clean-trip figure of each measure is a window over a handful of rows.
    from pyspark.sql import Window

    ref = F.max(F.when(F.col("source") == "clean_trips", F.col("value"))).over(Window.partitionBy("measure"))
    return stacked.select("measure", "source", "value", (F.col("value") == ref).alias("agrees"))
