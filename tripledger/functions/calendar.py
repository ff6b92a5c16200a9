"""Calendar columns derived from wall-clock (zone-less) trip times.

Times are ``timestamp_ntz`` throughout, so no session time zone or daylight
saving rule ever shifts a value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parts of the day by pickup hour: (label, first hour, last hour); other hours are Night.
DAY_PARTS = (
    ("Morning", 5, 11),
    ("Afternoon", 12, 16),
    ("Evening", 17, 21),
)
NIGHT = "Night"

# English weekday names in Spark's dayofweek order (1 = Sunday ... 7 = Saturday).
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")
# Weekday names are padded to nine characters, the width of the longest name.
DAY_NAME_WIDTH = 9


def ntz_literal(value: dt.datetime | dt.date | str) -> Column:
    """A constant ``timestamp_ntz``; folding keeps comparisons pushable to the scan."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def pickup_date(ts: Column) -> Column:
    """Calendar date of a wall-clock time."""
    return F.to_date(ts)


def pickup_hour(ts: Column) -> Column:
    """Hour of day, 0 to 23."""
    return F.hour(ts)


def pickup_day_name(ts: Column) -> Column:
    """English weekday name, blank-padded on the right to nine characters.

    Looked up from the calendar date, so neither the session time zone nor
    the session locale can change it.
    """
    names = F.array(*[F.lit(n.ljust(DAY_NAME_WIDTH)) for n in WEEKDAY_NAMES])
    return F.element_at(names, F.dayofweek(F.to_date(ts)))


def is_weekend(ts: Column) -> Column:
    """True on Saturday and Sunday (Spark numbers Sunday 1 and Saturday 7)."""
    return F.dayofweek(F.to_date(ts)).isin(1, 7)


def time_period(hour: Column) -> Column:
    """Part of day of an hour: Morning, Afternoon, Evening or Night."""
    expr = None
    for label, first, last in DAY_PARTS:
        cond = hour.between(first, last)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(NIGHT)


def seconds_between(start: Column, end: Column) -> Column:
    """Exact wall-clock seconds from start to end, microseconds included, as decimal(20,6).

    Zone-less times are subtracted as they are (an interval), so no time zone
    or daylight-saving rule takes part.
    """
    return (end - start).cast("interval second").cast("decimal(20,6)")


def duration_minutes(start: Column, end: Column) -> Column:
    """Minutes from start to end, fractions of seconds included, as decimal(10,2).

    The exact seconds are divided by 60 and rounded half away from zero; a
    result too wide for decimal(10,2) fails the job.
    """
    return F.round(seconds_between(start, end) / F.lit(60), 2).cast("decimal(10,2)")
