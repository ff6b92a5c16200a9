"""How many trips are on the road at once, to size the fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripledger.functions.calendar import ntz_literal, seconds_between
from tripledger.functions.numeric import ratio_half_up
from tripledger.operators import rules as R

HOUR = 3_600_000_000
AVERAGE = T.DecimalType(12, 2)


def trips_under_way(clean: DataFrame, period=None) -> DataFrame:
    """Per clock hour of the period: the most trips under way at once, when that was first, and the average.

    A trip is under way from its pickup until just before its dropoff. Each trip adds one at its pickup and
    takes one away at its dropoff. These changes are summed by instant, then by minute. The sums of all minutes
    before give each minute its starting level, so the running level inside a minute needs only that minute's
    instants: no task holds a whole hour, and no trip is repeated for each hour that it touches.
    """
    span = R.Period.of(period)
    start = ntz_literal(span.start)
    hours = ((span.end - span.start).days + 1) * 24
    # Microseconds since the start of the period.
    since = lambda c: (seconds_between(start, F.col(c)) * 1_000_000).cast("long")
    changes = clean.select(F.inline(F.array(
        F.struct(since("pickup_datetime").alias("at"), F.lit(1).alias("change")),
        F.struct(since("dropoff_datetime").alias("at"), F.lit(-1).alias("change")),
    ))).where((F.col("at") >= 0) & (F.col("at") < hours * HOUR))
    # An empty change at each full hour shows the level that the hour starts with.
    ticks = clean.sparkSession.range(hours).select((F.col("id") * HOUR).alias("at"), F.lit(0).alias("change"))
    instants = changes.unionByName(ticks).groupBy("at").agg(F.sum("change").alias("change")).withColumn(
        "minute", F.floor(F.col("at") / 60_000_000))
    minutes = instants.groupBy("minute").agg(F.sum("change").alias("change"))
    # One row for each minute of the period at most.
    before = F.coalesce(F.sum("change").over(Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    levels = instants.join(minutes.select("minute", before.alias("before")), "minute").withColumn(
        "level", F.col("before") + F.sum("change").over(Window.partitionBy("minute").orderBy("at")))
    hour = F.floor(F.col("at") / HOUR)
    on_the_hour = F.col("at") % HOUR == 0
    # Time under way: the starting level for the whole hour, then each later change until the hour ends.
    time = F.when(on_the_hour, F.col("level")).otherwise(F.col("change")).cast("decimal(20,0)") * (
        HOUR - F.col("at") % HOUR).cast("decimal(10,0)")
    peaks = levels.groupBy(hour.alias("hour")).agg(
        F.max(F.struct("level", (-F.col("at")).alias("earliest"))).alias("peak"), F.sum(time).alias("time"))
    instant = lambda c: start + F.make_dt_interval(secs=(c.cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)"))
    return peaks.select(
        instant(F.col("hour") * HOUR).alias("hour_start"), F.col("peak.level").alias("peak_trips"),
        instant(-F.col("peak.earliest")).alias("peak_at"),
        ratio_half_up(F.col("time"), F.lit(HOUR), AVERAGE).alias("average_trips"))
