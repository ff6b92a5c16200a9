"""Gold marts and the aggregate operators they are built from.

Every mart reads silver clean trips, or the groups that ``trip_groups`` makes
of them: building all marts from groups reads the trips once.  Aggregations
are partial on the map side, so a hot zone or a hot day costs one
pre-aggregated row per task in the shuffle, never a hot partition of raw
trips.  Averages are exact means rounded once, half away from zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger import schemas as S
from tripledger.functions.numeric import exact_mean, share_pct, zero_if_null
from tripledger.operators.joins import bounded_broadcast
from tripledger.operators.silver import stamp

DEFAULT_MIN_ROUTE_TRIPS = 10
# Relative standard deviation of the approximate distinct counts (HyperLogLog++).
APPROX_DISTINCT_RSD = 0.01


# What the marts group trips by, and the measures that they sum.
GROUP_KEYS = ("pickup_date", "pickup_hour", "pulocation_id", "dolocation_id", "payment_type_label")
MEASURES = ("total_amount", "fare_amount", "tip_amount", "trip_distance", "trip_duration_minutes")
# The groupings that the marts follow from. Grouping by all keys at once would give nearly a group for each trip.
TIMES = ("pickup_date", "pickup_hour", "payment_type_label")
ROUTES = ("pulocation_id", "dolocation_id")
DAILY_PICKUPS = ("pickup_date", "pulocation_id")
DAILY_DROPOFFS = ("pickup_date", "dolocation_id")


def _grouping(keys: tuple[str, ...]) -> int:
    """Spark's grouping id of some of the group keys: a bit is set for each key that is left out."""
    return int("".join("0" if c in keys else "1" for c in GROUP_KEYS), 2)


def trip_groups(clean: DataFrame) -> DataFrame:
    """Clean trips summed by time and payment label, and by route, with each date's zones; all marts follow from these rows.

    ``grouping`` tells the groupings apart. Rows by time or route have their number of trips and, per measure,
    the sum and (``_n``) the number of non-NULL values; a date's zones have none, so that each trip counts once
    beside them. However many trips there are, there are only as many rows as hours, routes and zones a date.
    """
    groupings = (TIMES, ROUTES, DAILY_PICKUPS, DAILY_DROPOFFS)
    summed = F.grouping_id().isin(_grouping(TIMES), _grouping(ROUTES))
    figures = {"trips": F.count(F.lit(1)), **{c: F.sum(c) for c in MEASURES}, **{f"{c}_n": F.count(c) for c in MEASURES}}
    return clean.groupingSets([[F.col(c) for c in keys] for keys in groupings], *GROUP_KEYS).agg(
        F.grouping_id().alias("grouping"), *[F.when(summed, figure).alias(name) for name, figure in figures.items()])


def _grouped(trips: DataFrame, *groupings: tuple[str, ...]) -> DataFrame:
    """Of groups, those of the given groupings; clean trips as groups of one trip each, without a shuffle."""
    if "grouping" in trips.columns:
        return trips.where(F.col("grouping").isin(*map(_grouping, groupings)))
    return trips.select(*GROUP_KEYS, F.lit(1).cast("long").alias("trips"), *MEASURES,
                        *[F.col(c).isNotNull().cast("long").alias(f"{c}_n") for c in MEASURES])


def _total(col: str) -> Column:
    return F.sum(col).cast(S.REVENUE)


def _mean(col: str, out: str) -> Column:
    return exact_mean(_total(col), F.sum(f"{col}_n")).alias(out)


def daily_trip_summary(clean: DataFrame, updated_at: dt.datetime | None = None) -> DataFrame:
    """Per pickup date: trips, revenue, exact mean fare, distance and duration, distinct zones.

    Distinct zones are counted from per-group sets, which stay as small as
    the zone dimension whatever the number of trips.
    """
    return _grouped(clean, TIMES, DAILY_PICKUPS, DAILY_DROPOFFS).groupBy(F.col("pickup_date").alias("summary_date")).agg(
        F.sum("trips").alias("total_trips"),
        _total("total_amount").alias("total_revenue"),
        _mean("fare_amount", "avg_fare"),
        _mean("trip_distance", "avg_trip_distance"),
        _mean("trip_duration_minutes", "avg_duration_min"),
        F.size(F.collect_set("pulocation_id")).cast("long").alias("unique_pickup_zones"),
        F.size(F.collect_set("dolocation_id")).cast("long").alias("unique_dropoff_zones"),
    ).withColumn("updated_at", stamp(updated_at))


def hourly_demand_summary(clean: DataFrame, updated_at: dt.datetime | None = None) -> DataFrame:
    """Per hour of day: mean and peak trips per date having trips in that hour, and revenue."""
    per_date = _grouped(clean, TIMES).groupBy("pickup_hour", "pickup_date").agg(
        F.sum("trips").alias("trips"), _total("total_amount").alias("revenue")
    )
    return per_date.groupBy(F.col("pickup_hour").alias("hour_slot")).agg(
        exact_mean(F.sum("trips"), F.count("trips")).alias("avg_trips"),
        F.max("trips").cast("long").alias("max_trips"),
        F.sum("revenue").cast(S.REVENUE).alias("total_revenue"),
    ).withColumn("updated_at", stamp(updated_at))


def zone_activity(clean: DataFrame) -> DataFrame:
    """Per zone used by a trip: pickups, dropoffs, and pickup sums and non-NULL counts, in one scan.

    Each row counts once for its pickup zone and once for its dropoff zone; amounts belong to the pickup.
    """
    measures = [c for m in ("total_amount", "fare_amount", "tip_amount") for c in (m, f"{m}_n")]
    roles = _grouped(clean, ROUTES).select(F.inline(F.array(
        F.struct(F.col("pulocation_id").alias("location_id"), F.lit(True).alias("is_pickup")),
        F.struct(F.col("dolocation_id").alias("location_id"), F.lit(False).alias("is_pickup")),
    )), "trips", *measures)
    at_pickup = lambda c: F.sum(F.when(F.col("is_pickup"), F.col(c)))
    return roles.groupBy("location_id").agg(
        F.coalesce(at_pickup("trips"), F.lit(0)).alias("pickups"),
        F.sum(F.when(F.col("is_pickup"), 0).otherwise(F.col("trips"))).alias("dropoffs"),
        at_pickup("total_amount").cast(S.REVENUE).alias("revenue_sum"),
        at_pickup("fare_amount").cast(S.REVENUE).alias("fare_sum"),
        at_pickup("fare_amount_n").alias("fare_n"),
        at_pickup("tip_amount").cast(S.REVENUE).alias("tip_sum"),
        at_pickup("tip_amount_n").alias("tip_n"),
    )


def zone_performance_summary(zones: DataFrame, clean: DataFrame,
                             updated_at: dt.datetime | None = None) -> DataFrame:
    """Per zone of the dimension: pickups, dropoffs, pickup revenue and exact mean fare and tip.

    A same-zone trip is one pickup and one dropoff and its revenue counts
    once.  Dropoff-only and idle zones report 0, never NULL.  The join is an
    equi-join of the dimension with per-zone aggregates, both small.
    """
    activity = zone_activity(clean)
    return zones.select("location_id", "borough", "zone").join(activity, "location_id", "left").select(
        "location_id", "borough", "zone",
        zero_if_null(F.col("pickups"), "long").alias("total_pickups"),
        zero_if_null(F.col("dropoffs"), "long").alias("total_dropoffs"),
        zero_if_null(F.col("revenue_sum"), S.REVENUE).alias("total_revenue"),
        zero_if_null(exact_mean(F.col("fare_sum"), F.col("fare_n")), S.MONEY).alias("avg_fare"),
        zero_if_null(exact_mean(F.col("tip_sum"), F.col("tip_n")), S.MONEY).alias("avg_tip"),
        stamp(updated_at).alias("updated_at"),
    )


def conditional_aggregates(zones: DataFrame, clean: DataFrame) -> DataFrame:
    """Per zone: counts of trips starting and ending there, pickup-only sums left NULL when empty."""
    activity = zone_activity(clean)
    return zones.select("location_id").join(activity, "location_id", "left").select(
        "location_id",
        zero_if_null(F.col("pickups"), "long").alias("pickups"),
        zero_if_null(F.col("dropoffs"), "long").alias("dropoffs"),
        F.col("revenue_sum").cast(S.REVENUE).alias("pickup_revenue"),
        F.col("fare_sum").cast(S.REVENUE).alias("pickup_fare_sum"),
        zero_if_null(F.col("tip_n"), "long").alias("pickup_tips"),
    )


def zone_pickup_revenue(zones: DataFrame, clean: DataFrame) -> DataFrame:
    """Per zone: pickup revenue of clean trips, 0 where a zone has none."""
    revenue = clean.groupBy(F.col("pulocation_id").alias("location_id")).agg(
        F.sum("total_amount").alias("revenue")
    )
    return zones.select("location_id").join(revenue, "location_id", "left").select(
        "location_id", zero_if_null(F.col("revenue"), S.REVENUE).alias("pickup_revenue")
    )


def zone_trip_join(zones: DataFrame, clean: DataFrame) -> DataFrame:
    """Each zone paired with every trip starting or ending there; idle zones once with NULLs.

    The OR condition becomes an equi-join: each trip is exploded to its
    distinct zones (one for a same-zone trip) and joined with the broadcast
    dimension, so trips are never shuffled or compared pairwise.  Idle zones
    come from an anti join against the small set of zones in use.
    """
    ids = zones.select("location_id")
    pairs = clean.select(
        F.explode(F.array_distinct(F.array("pulocation_id", "dolocation_id"))).alias("location_id"),
        "trip_id", "pulocation_id", "dolocation_id", "total_amount",
    )
    matched = pairs.join(bounded_broadcast(ids), "location_id", "inner")
    used = pairs.select("location_id").distinct()
    idle = ids.join(used, "location_id", "left_anti").select(
        "location_id",
        F.lit(None).cast("int").alias("trip_id"),
        F.lit(None).cast("int").alias("pulocation_id"),
        F.lit(None).cast("int").alias("dolocation_id"),
        F.lit(None).cast(S.MONEY).alias("total_amount"),
    )
    return matched.unionByName(idle)


def payment_behavior_summary(clean: DataFrame, updated_at: dt.datetime | None = None) -> DataFrame:
    """Per payment label: trips, revenue, exact mean tip (0 when all NULL) and share of all trips."""
    per_label = _grouped(clean, TIMES).groupBy("payment_type_label").agg(
        F.sum("trips").alias("total_trips"),
        _total("total_amount").alias("revenue"),
        _mean("tip_amount", "tip_mean"),
    )
    # One row per label: the grand total is a window over a handful of rows.
    everyone = F.sum("total_trips").over(Window.partitionBy())
    return per_label.select(
        "payment_type_label",
        "total_trips",
        zero_if_null(F.col("revenue"), S.REVENUE).alias("total_revenue"),
        zero_if_null(F.col("tip_mean"), S.MONEY).alias("avg_tip"),
        share_pct(F.col("total_trips"), everyone).alias("percentage_of_total"),
        stamp(updated_at).alias("updated_at"),
    )


def share_of_total(clean: DataFrame) -> DataFrame:
    """Per payment label: its trips and their share of all clean trips against one grand total."""
    per_label = clean.groupBy("payment_type_label").agg(F.count(F.lit(1)).alias("trips"))
    everyone = F.sum("trips").over(Window.partitionBy())
    return per_label.select("payment_type_label", "trips",
                            share_pct(F.col("trips"), everyone).alias("share_pct"))


def route_counts(clean: DataFrame) -> DataFrame:
    """Per directed (pickup, dropoff) zone pair: trips and the route means."""
    return _grouped(clean, ROUTES).groupBy(
        F.col("pulocation_id").alias("pickup_zone_id"), F.col("dolocation_id").alias("dropoff_zone_id")
    ).agg(
        F.sum("trips").alias("trip_count"),
        _mean("fare_amount", "avg_fare"),
        _mean("trip_duration_minutes", "avg_duration"),
    )


def route_performance_summary(clean: DataFrame, updated_at: dt.datetime | None = None,
                              min_trips: int = DEFAULT_MIN_ROUTE_TRIPS) -> DataFrame:
    """Per directed zone pair with at least ``min_trips`` trips: count, mean fare and duration.

    ``route_id`` numbers the kept routes by zone pair; there are at most as
    many routes as zone pairs, so this window runs over aggregated rows only.
    """
    kept = route_counts(clean).filter(F.col("trip_count") >= min_trips)
    return kept.select(
        F.row_number().over(Window.orderBy("pickup_zone_id", "dropoff_zone_id")).cast("int").alias("route_id"),
        "pickup_zone_id",
        "dropoff_zone_id",
        "trip_count",
        "avg_fare",
        "avg_duration",
        stamp(updated_at).alias("updated_at"),
    )


def distinct_zone_counts(clean: DataFrame) -> DataFrame:
    """Per pickup date: exact numbers of distinct pickup and dropoff zones."""
    return clean.groupBy("pickup_date").agg(
        F.size(F.collect_set("pulocation_id")).cast("long").alias("pickup_zones"),
        F.size(F.collect_set("dolocation_id")).cast("long").alias("dropoff_zones"),
    )


def approx_daily_zone_counts(clean: DataFrame, rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """Per pickup date: HyperLogLog++ estimates of distinct pickup and dropoff zones.

    Each group keeps a fixed-size sketch, so memory does not depend on how
    many distinct values or rows a date has.
    """
    return clean.groupBy("pickup_date").agg(
        F.approx_count_distinct("pulocation_id", rsd).cast("long").alias("approx_pickup_zones"),
        F.approx_count_distinct("dolocation_id", rsd).cast("long").alias("approx_dropoff_zones"),
    )


def build_marts(zones: DataFrame, clean: DataFrame, updated_at: dt.datetime | None = None,
                min_trips: int = DEFAULT_MIN_ROUTE_TRIPS) -> dict[str, DataFrame]:
    """The five gold marts by table name; pass ``trip_groups``, written once, to read the trips only once."""
    return {
        S.DAILY_MART.name: daily_trip_summary(clean, updated_at),
        S.HOURLY_MART.name: hourly_demand_summary(clean, updated_at),
        S.ZONE_MART.name: zone_performance_summary(zones, clean, updated_at),
        S.PAYMENT_MART.name: payment_behavior_summary(clean, updated_at),
        S.ROUTE_MART.name: route_performance_summary(clean, updated_at, min_trips),
    }
