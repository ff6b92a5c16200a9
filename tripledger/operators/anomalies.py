"""Reports of what looks wrong although it breaks no rule: implausible distances and zones that got worse."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripledger.functions.numeric import ratio_half_up
from tripledger.operators import rules as R
from tripledger.operators.joins import written_dimension

SHARE = T.DecimalType(5, 4)
MEDIAN_SHARE = T.DecimalType(6, 5)
MEDIAN_DISTANCE = T.DecimalType(12, 3)
ROUTE = ("pulocation_id", "dolocation_id")


def route_medians(clean: DataFrame, min_trips: int = 10) -> DataFrame:
    """Per route with at least ``min_trips`` trips: their number and exact median distance.

    Trips are first counted by route and distance. The median follows from running counts over the distinct
    distances, so a route with billions of trips costs no more than its few thousand distances.
    """
    counts = clean.groupBy(*ROUTE, "trip_distance").agg(F.count(F.lit(1)).alias("n"))
    route = Window.partitionBy(*ROUTE)
    counts = counts.select(*ROUTE, "trip_distance", F.sum("n").over(route).alias("route_trips"),
                           F.sum("n").over(route.orderBy("trip_distance")).alias("up_to")).where(
        F.col("route_trips") >= min_trips)
    # The two middle places, counted from 1; they are the same for an odd number of trips.
    middle = [F.min(F.when(F.col("up_to") * 2 >= F.col("route_trips") + k, F.col("trip_distance"))) for k in (0, 1)]
    return counts.groupBy(*ROUTE, "route_trips").agg(
        ((middle[0] + middle[1]) / 2).cast(MEDIAN_DISTANCE).alias("route_median_distance"))


def distance_outliers(clean: DataFrame, min_trips: int = 10, max_ratio: Decimal | int = 10) -> DataFrame:
    """Clean trips longer than ``max_ratio`` times the median distance of their route.

    Routes are directed zone pairs; those with fewer than ``min_trips`` trips aren't judged. With a median of 0,
    every trip that covers a distance is reported. Repeated trips give repeated rows.
    """
    # A median is kept for each zone pair at most, so this side stays small; its size is checked all the same.
    medians = written_dimension(route_medians(clean, min_trips), "route-medians")
    far = F.col("trip_distance") > F.lit(Decimal(max_ratio)).cast("decimal(12,3)") * F.col("route_median_distance")
    return clean.join(medians, list(ROUTE)).where(far).select(
        "pickup_datetime", "dropoff_datetime", *ROUTE, "trip_distance", "total_amount", "route_trips",
        "route_median_distance")


def zone_quality_drift(bronze: DataFrame, period=None, max_rise: Decimal | str = "0.10", min_rows: int = 10) -> DataFrame:
    """Per pickup zone and date: the share of trips that aren't clean, beside the zone's own median date.

    ``degraded`` marks dates with at least ``min_rows`` trips whose share lies more than ``max_rise`` above that
    median. Each date with trips weighs the same in it. Trips are counted in one partial aggregation; what
    follows works on one row for each zone and date.
    """
    pickup = F.col("tpep_pickup_datetime")
    clean = F.coalesce(R.valid(R.trip_rules(period)), F.lit(False))
    rows = bronze.where(R.Period.of(period).contains(pickup) & F.col("pu_location_id").isNotNull())
    daily = rows.select(F.col("pu_location_id").alias("location_id"), F.to_date(pickup).alias("pickup_date"),
                        clean.alias("clean")).groupBy("location_id", "pickup_date").agg(
        F.count(F.lit(1)).alias("bronze_rows"), F.count_if(~F.col("clean")).alias("not_clean_rows"))
    daily = daily.withColumn("not_clean_share", ratio_half_up(F.col("not_clean_rows"), F.col("bronze_rows"), SHARE))
    # At most one share for each date of the period.
    shares = F.sort_array(F.collect_list("not_clean_share").over(Window.partitionBy("location_id")))
    daily = daily.withColumn("_shares", shares)
    middle = [F.element_at("_shares", F.floor((F.size("_shares") + k) / 2).cast("int")) for k in (1, 2)]
    daily = daily.withColumn("zone_median_share", ((middle[0] + middle[1]) / 2).cast(MEDIAN_SHARE)).withColumn(
        "rise", (F.col("not_clean_share") - F.col("zone_median_share")).cast(MEDIAN_SHARE))
    return daily.select(
        "location_id", "pickup_date", "bronze_rows", "not_clean_rows", "not_clean_share", "zone_median_share", "rise",
        ((F.col("rise") > F.lit(Decimal(max_rise))) & (F.col("bronze_rows") >= min_rows)).alias("degraded"))
