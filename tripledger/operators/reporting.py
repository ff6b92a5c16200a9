"""Tables and reports made for readers: trips with zone names, and the closing report of a run."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger import schemas as S
from tripledger.operators.joins import bounded_broadcast

ZONE_TEXTS = ("borough", "zone", "service_zone")


def trips_with_zones(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Clean trips with borough, zone name and service class of both ends.

    Every trip stays, once; an end that the dimension lacks has NULLs. The checked dimension is broadcast for
    both ends, so trips aren't shuffled.
    """
    out = clean
    zones = bounded_broadcast(zones.select("location_id", *ZONE_TEXTS))
    for end, key in (("pickup", "pulocation_id"), ("dropoff", "dolocation_id")):
        named = zones.select(F.col("location_id").alias(key), *[F.col(c).alias(f"{end}_{c}") for c in ZONE_TEXTS])
        out = out.join(named, key, "left")
    return out.select(*clean.columns, *[f"{end}_{c}" for end in ("pickup", "dropoff") for c in ZONE_TEXTS])


def business_analytics(marts: Mapping[str, DataFrame], zones: DataFrame, limit: int = 10) -> DataFrame:
    """The highest rows of each mart: report, rank, item and the value ranked by.

    Ties go to the smaller date, hour, zone, label or zone pair. Marts are small beside trips, and each gives at
    most ``limit`` rows.
    """
    def place(key: str, name: str) -> Column:
        return F.concat_ws(" ", F.col(key).cast("string"), F.col(name))

    names = zones.select("location_id", "zone")
    named = lambda df, key, name: df.join(
        names.select(F.col("location_id").alias(key), F.col("zone").alias(name)), key, "left")
    routes = named(named(marts[S.ROUTE_MART.name], "pickup_zone_id", "_from"), "dropoff_zone_id", "_to")
    reports = [
        ("busiest_dates", marts[S.DAILY_MART.name], "total_trips", ["summary_date"], F.col("summary_date").cast("string")),
        ("peak_hours", marts[S.HOURLY_MART.name], "avg_trips", ["hour_slot"], F.col("hour_slot").cast("string")),
        ("top_zones", marts[S.ZONE_MART.name], "total_revenue", ["location_id"], place("location_id", "zone")),
        ("payment_mix", marts[S.PAYMENT_MART.name], "percentage_of_total", ["payment_type_label"],
         F.col("payment_type_label")),
        ("top_routes", routes, "trip_count", ["pickup_zone_id", "dropoff_zone_id"],
         F.concat_ws(" > ", place("pickup_zone_id", "_from"), place("dropoff_zone_id", "_to"))),
    ]
    out = None
    for report, mart, value, ties, item in reports:
        order = [F.col(value).desc(), *[F.col(c).asc() for c in ties]]
        top = mart.orderBy(*order).limit(limit).select(
            F.lit(report).alias("report"), F.row_number().over(Window.orderBy(*order)).alias("rank"),
            item.alias("item"), F.col(value).cast(S.REVENUE).alias("value"))
        out = top if out is None else out.unionByName(top)
    return out
