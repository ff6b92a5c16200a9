"""Exact numeric conversions and rounding.

Every rounding is half away from zero (``ROUND_HALF_UP`` on decimals), never
to even.  Averages are computed as an exact decimal quotient and rounded once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

def _fail(message: str, value: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message), F.coalesce(value.cast("string"), F.lit("NULL"))))


def integer_from_float(c: Column, name: str) -> Column:
    """Float holding an integer back to a nullable int.

    NULL and NaN become NULL; a fraction, an infinity or a value outside the
    int range fails the job.  The cast is evaluated once per value.
    """
    as_int = c.try_cast("int")
    kept = F.when(as_int == c, as_int)
    return F.when(F.isnan(c), F.lit(None).cast("int")).otherwise(
        F.coalesce(kept, F.when(c.isNotNull(), _fail(f"{name}: not an integer in the int range: ", c)))
    )


def integer_exact(c: Column, name: str) -> Column:
    """Any integral or text value to int, failing instead of overflowing."""
    return F.coalesce(c.try_cast("int"), F.when(c.isNotNull(), _fail(f"{name}: not a valid int: ", c)))


def decimal_from_float(c: Column, dtype: T.DecimalType, name: str) -> Column:
    """Float to decimal through its shortest decimal form, rounded half away from zero.

    NaN becomes NULL (a missing measure); an infinity or a value beyond the
    precision fails the job.  10.005 gives 10.01 at scale 2.
    """
    fail = F.when(c.isNotNull(), _fail(f"{name}: value does not fit {dtype.simpleString()}: ", c))
    return F.when(F.isnan(c), F.lit(None).cast(dtype)).otherwise(F.coalesce(c.try_cast(dtype), fail))


def decimal_exact(c: Column, dtype: T.DecimalType, name: str) -> Column:
    """Decimal or integer to another decimal, rounding half away from zero, failing on overflow."""
    fail = F.when(c.isNotNull(), _fail(f"{name}: value does not fit {dtype.simpleString()}: ", c))
    return F.coalesce(c.try_cast(dtype), fail)


def round_half_up(c: Column, scale: int = 2) -> Column:
    """Round half away from zero (``F.round``; ``F.bround`` would round to even)."""
    return F.round(c, scale)


def exact_mean(total: Column, count: Column, scale: int = 2,
               dtype: T.DecimalType = T.DecimalType(10, 2)) -> Column:
    """Mean as exact sum over count of non-NULL values, rounded once; NULL when count is 0.

    Spark's ``avg`` of a decimal rounds to six places before the final
    rounding, which can move a result by a cent; dividing the exact sum does not.
    """
    quotient = F.try_divide(total, count.cast("decimal(20,0)"))
    return F.round(quotient, scale).cast(dtype)


def share_pct(part: Column, whole: Column) -> Column:
    """100 * part / whole, rounded half away from zero to 2 decimals, as decimal(5,2).

    Computed in whole hundredths, floor((20000 * part + whole) / (2 * whole)),
    so the rounding is exact at any row count.  NULL when whole is 0.
    """
    numerator = (part.cast("decimal(20,0)") * 20000 + whole.cast("decimal(20,0)")).cast("decimal(20,0)")
    denominator = (whole.cast("decimal(20,0)") * 2).cast("decimal(20,0)")
    hundredths = F.floor(numerator / denominator)
    return F.when(whole > 0, (hundredths / 100).cast("decimal(5,2)"))


def zero_if_null(c: Column, dtype: T.DataType | None = None) -> Column:
    """An empty aggregate (NULL) becomes 0, optionally cast to a declared type."""
    filled = F.coalesce(c, F.lit(0))
    return filled.cast(dtype) if dtype is not None else filled


def ratio_half_up(part: Column, whole: Column, dtype: T.DecimalType) -> Column:
    """part / whole of whole numbers, neither negative, rounded once, half away from zero, to ``dtype``'s scale.

    The rounding is done on whole numbers, so it is exact at any size. NULL when whole is 0.
    """
    integer = T.DecimalType(38, 0)
    unit = 10 ** dtype.scale
    doubled = (whole.cast("decimal(25,0)") * 2).cast(integer)
    numerator = (part.cast("decimal(30,0)") * (2 * unit) + whole.cast("decimal(25,0)")).cast(integer)
    steps = ((numerator - numerator % doubled) / doubled).cast("decimal(28,0)")
    return F.when(whole > 0, (steps / unit).cast(dtype))
