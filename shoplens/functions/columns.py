"""Column-level building blocks: money, integer rounding, calendar arithmetic.

Every helper returns a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, FractionalType, IntegralType

MONEY = DecimalType(10, 2)
MONEY_LIMIT = 100_000_000


def cents(col: Column | str, name: str = "amount") -> Column:
    """A double rounded to cents as decimal(10,2).

    Spark converts a double through its shortest decimal text and rounds half
    up, so 1.005 becomes 1.01. Magnitudes of 100,000,000 or more do not fit the
    type and raise an error instead of becoming NULL, whatever the ANSI setting.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(
        F.abs(c) >= MONEY_LIMIT,
        F.raise_error(F.concat(F.lit(f"{name} does not fit decimal(10,2): "), c.cast("string"))),
    ).otherwise(c.cast(MONEY))


def rounded_int(col: Column | str, source_type: DataType | None = None) -> Column:
    """Cast to int, rounding a fraction half away from zero."""
    c = F.col(col) if isinstance(col, str) else col
    if source_type is not None and isinstance(source_type, IntegralType):
        return c.cast("int")
    if source_type is not None and not isinstance(source_type, FractionalType):
        return c.cast("int")
    return F.round(c).cast("int")


def day_start(col: Column | str) -> Column:
    """Midnight at the start of the day, as timestamp_ntz (zone independent)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c).cast("timestamp_ntz")


def month_start(col: Column | str) -> Column:
    """Midnight on the first day of the month, as timestamp_ntz."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(F.to_date(c), "month").cast("timestamp_ntz")


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from start to end, truncated toward zero."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("DAY", s, e)


def whole_months(start: Column | str, end: Column | str) -> Column:
    """Whole calendar months from start to end, for start <= end.

    12 x year difference + month difference, less one when the end's day of
    month and time of day fall before the start's.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    months = (F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)
    within = "ddHHmmssSSSSSS"
    earlier = F.date_format(e, within) < F.date_format(s, within)
    return (months - F.when(earlier, 1).otherwise(0)).cast("int")


def percent(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator x 100 as a double; NULL for a zero or NULL divisor."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double")) * F.lit(100.0)


def ntz(value) -> Column:
    """A timestamp_ntz literal built from its text, independent of any time zone.

    Accepts a datetime, a date (midnight) or ISO text.
    """
    import datetime as dt

    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def significant(col: Column | str, digits: int = 12) -> Column:
    """A double rounded to ``digits`` significant digits (NULL stays NULL).

    Floating-point sums depend on the order in which partial aggregates are
    combined, which depends on partitioning; reporting statistics to a fixed
    number of significant digits makes them repeatable across runs and
    cluster layouts.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull(), F.format_string(f"%.{digits - 1}e", c).cast("double"))


def decimals(col: Column | str, places: int = 12) -> Column:
    """A double rounded to ``places`` decimal places (NULL stays NULL), for values of order one
    such as correlation coefficients, where significant digits would over-state precision near zero.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull(), F.format_string(f"%.{places}f", c).cast("double"))
