"""Forecast of the trips that start in each zone and hour."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.functions.calendar import ntz_literal

# How many trips' worth of trust the city's daily pattern gets beside a zone's own.
PATTERN_WEIGHT = 50


def zone_demand_forecast(clean: DataFrame, zones: DataFrame, first: dt.date, cutoff: dt.date, days: int = 7,
                         pattern_weight: float = PATTERN_WEIGHT) -> DataFrame:
    """Per zone and clock hour of the ``days`` from ``cutoff`` on: trips predicted and trips that came.

    The prediction learns from trips picked up from ``first`` until the day before ``cutoff``. A zone's mean for
    an hour of day is drawn towards what its daily mean and the whole city's daily pattern suggest: quiet zones,
    whose own hours are mostly chance, follow the city, and busy ones keep their own pattern. Trips are counted
    by zone and hour in one aggregation; the rest works on those counts.
    """
    end = cutoff + dt.timedelta(days=days)
    pickup = F.col("pickup_datetime")
    counts = clean.where((pickup >= ntz_literal(first)) & (pickup < ntz_literal(end))).groupBy(
        F.col("pulocation_id").alias("location_id"), F.to_date(pickup).alias("day"), F.hour(pickup).alias("hour")
    ).agg(F.count(F.lit(1)).alias("trips"))
    seen = F.col("day") < F.lit(cutoff)
    learned = counts.where(seen).groupBy("location_id", "hour").agg(F.sum("trips").alias("own"))
    learned_days = (cutoff - first).days
    city = learned.groupBy("hour").agg(F.sum("own").alias("city")).withColumn(
        "part", F.col("city") / F.sum("city").over(Window.partitionBy()))
    zone = learned.groupBy("location_id").agg(F.sum("own").alias("zone"))
    grid = zones.select("location_id", F.explode(F.sequence(F.lit(0), F.lit(days * 24 - 1))).alias("step")).select(
        "location_id", F.date_add(F.lit(cutoff), F.floor(F.col("step") / 24).cast("int")).alias("day"),
        (F.col("step") % 24).alias("hour"))
    # Zones times hours: a few ten thousand rows, whatever the number of trips.
    out = grid.join(counts.where(~seen), ["location_id", "day", "hour"], "left").join(
        learned, ["location_id", "hour"], "left").join(city.select("hour", "part"), "hour", "left").join(
        zone, "location_id", "left")
    own, expected = F.coalesce("own", F.lit(0)), F.coalesce(F.col("zone") * F.col("part"), F.lit(0.0))
    trust = own / (own + F.lit(float(pattern_weight)))
    return out.select(
        "location_id",
        (F.col("day").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hour"))).alias("hour_start"),
        ((trust * own + (1 - trust) * expected) / learned_days).alias("predicted_trips"),
        F.coalesce("trips", F.lit(0)).cast("long").alias("actual_trips"))
