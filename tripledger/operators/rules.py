"""The silver validity rules, declared once.

The same declarations build the keep predicate of clean trips, the reject
predicate of the quarantine, the issue type and the severity.  SQL's
three-valued logic is kept on purpose: a test on a NULL measure is unknown,
so a row can be neither valid nor rejected ("undecided").
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripledger.functions.calendar import ntz_literal

DEFAULT_PERIOD = (dt.date(2026, 1, 1), dt.date(2026, 1, 31))
OTHER_ISSUE = "Other"
DEFAULT_SEVERITY = "LOW"


@dataclass(frozen=True)
class Period:
    """Inclusive range of pickup dates."""

    start: dt.date = DEFAULT_PERIOD[0]
    end: dt.date = DEFAULT_PERIOD[1]

    @classmethod
    def of(cls, value: Period | tuple | None) -> Period:
        if value is None:
            return cls()
        if isinstance(value, Period):
            return value
        start, end = value
        return cls(_as_date(start), _as_date(end))

    def contains(self, ts: Column) -> Column:
        """Pickup date within the period, written on the bare column so the scan can prune."""
        return (ts >= ntz_literal(self.start)) & (ts < ntz_literal(self.end + dt.timedelta(days=1)))


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class Rule:
    """One validity test; ``issue`` names the rejection it causes, if it has its own name."""

    name: str
    passes: Column
    issue: str | None


def trip_rules(period: Period | tuple | None = None, prefix: str = "") -> list[Rule]:
    """The ten tests a bronze trip must pass, in the order issue types are assigned."""
    p = Period.of(period)

    def c(name: str) -> Column:
        return F.col(prefix + name)

    pickup, dropoff = c("tpep_pickup_datetime"), c("tpep_dropoff_datetime")
    return [
        Rule("passenger_count", c("passenger_count") > 0, "Invalid Passenger Count"),
        Rule("trip_distance", c("trip_distance") >= 0, "Negative Trip Distance"),
        Rule("fare_amount", c("fare_amount") >= 0, "Negative Fare"),
        Rule("total_amount", c("total_amount") >= 0, "Negative Total Amount"),
        Rule("pu_location_id", c("pu_location_id").isNotNull(), "Missing Location"),
        Rule("do_location_id", c("do_location_id").isNotNull(), "Missing Location"),
        Rule("pickup_present", pickup.isNotNull(), None),
        Rule("dropoff_present", dropoff.isNotNull(), None),
        Rule("dropoff_after_pickup", dropoff > pickup, "Invalid Time"),
        Rule("in_period", p.contains(pickup), "Outside Date Range"),
    ]


# Severity grades, checked in order: a grade applies when any listed test is known to fail.
SEVERITY_GRADES = (
    ("HIGH", ("passenger_count", "total_amount")),
    ("MEDIUM", ("trip_distance", "fare_amount")),
)


def valid(rules: list[Rule]) -> Column:
    """TRUE when every test passes, FALSE when one fails, NULL when undecided."""
    return reduce(lambda a, b: a & b, [r.passes for r in rules])


def issue_type(rules: list[Rule]) -> Column:
    """Name of the first test known to fail; ``Other`` when none is known to."""
    expr = None
    for rule in rules:
        if rule.issue is None:
            continue
        fails = ~rule.passes
        expr = F.when(fails, rule.issue) if expr is None else expr.when(fails, rule.issue)
    return expr.otherwise(OTHER_ISSUE)


def severity(rules: list[Rule]) -> Column:
    """Severity grade, decided from the tests themselves and never from the issue type."""
    by_name = {r.name: r for r in rules}
    expr = None
    for grade, names in SEVERITY_GRADES:
        fails = reduce(lambda a, b: a | b, [~by_name[n].passes for n in names])
        expr = F.when(fails, grade) if expr is None else expr.when(fails, grade)
    return expr.otherwise(DEFAULT_SEVERITY)
