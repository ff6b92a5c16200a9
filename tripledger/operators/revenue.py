"""Revenue reports beyond the marts: net of voided trips, and broken down by charge."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger import schemas as S
from tripledger.operators import rules as R

# What a void repeats of the charge that it cancels, besides the amount with its sign turned.
VOID_KEY = ("vendor_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "pu_location_id", "do_location_id",
            "trip_distance")
# The parts of a trip's total amount.
CHARGES = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
           "congestion_surcharge", "airport_fee", "cbd_congestion_fee")
UNEXPLAINED = "unexplained"


def net_daily_revenue(bronze: DataFrame, period=None) -> DataFrame:
    """Per pickup date: valid trips and their revenue, voids, and the revenue left after matched voids.

    A void is a record with a negative total picked up in the period. It cancels one valid trip with the same
    vendor, times, zones and distance and the opposite total; a NULL in any of these matches nothing. Matching
    compares counts: n charges and m voids alike cancel min(n, m) times, however often records repeat. One
    aggregation by what must match does this, so no row is joined to another.
    """
    charge = F.coalesce(R.valid(R.trip_rules(period)), F.lit(False))
    void = (F.col("total_amount") < 0) & R.Period.of(period).contains(F.col("tpep_pickup_datetime"))
    rows = bronze.select(*VOID_KEY, F.abs("total_amount").alias("amount"), charge.alias("charge"),
                         F.coalesce(void, F.lit(False)).alias("void")).where("charge or void")
    alike = rows.groupBy(*VOID_KEY, "amount").agg(F.count_if("charge").alias("charges"), F.count_if("void").alias("voids"))
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in VOID_KEY])
    alike = alike.withColumn("matched", F.when(complete, F.least("charges", "voids")).otherwise(0))
    money = lambda n: F.coalesce(F.sum(F.col("amount") * F.col(n).cast("decimal(18,0)")), F.lit(0)).cast(S.REVENUE)
    return alike.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date")).agg(
        F.sum("charges").alias("charges"), money("charges").alias("gross_revenue"), F.sum("voids").alias("voids"),
        F.sum("matched").alias("matched_voids"), money("matched").alias("cancelled"),
    ).select("pickup_date", "charges", "gross_revenue", "voids", "matched_voids",
             (F.col("gross_revenue") - F.col("cancelled")).cast(S.REVENUE).alias("net_revenue"))


def revenue_by_charge(bronze: DataFrame, period=None) -> DataFrame:
    """Per pickup date and charge of valid trips: trips that paid it and its amount.

    ``unexplained`` is what a trip's total holds beyond its charges, so the ten amounts of a date add up to its
    revenue. NULL charges count as 0. Trips are read once and summed before the shuffle; the ten figures of a
    date become rows afterwards.
    """
    zero = F.lit(0).cast(S.BRONZE_MONEY)
    parts = {c: F.coalesce(F.col(c), zero) for c in CHARGES}
    parts[UNEXPLAINED] = F.col("total_amount") - reduce(lambda a, b: a + b, parts.values())
    valid = bronze.where(R.valid(R.trip_rules(period)))
    daily = valid.select(F.to_date("tpep_pickup_datetime").alias("pickup_date"), *[c.alias(n) for n, c in parts.items()])
    daily = daily.groupBy("pickup_date").agg(*[
        F.struct(F.lit(n).alias("charge"), F.count_if(F.col(n) != 0).alias("trips"),
                 F.sum(n).cast(S.REVENUE).alias("amount")).alias(n) for n in parts])
    return daily.select("pickup_date", F.inline(F.array(*parts)))
