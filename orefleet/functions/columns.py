"""Column expressions shared by the fleet operators. All are built-in Spark expressions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from orefleet.schemas import NORMAL_LABEL


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_alert(label: str | Column = "alert_label") -> Column:
    """An alert reading carries a label that is not null and not exactly 'Normal'.

    The label is compared as stored: an empty label is an alert, and so are 'NORMAL' and ' Normal'.
    A null label is not an alert.
    """
    c = col(label)
    return c.isNotNull() & (c != F.lit(NORMAL_LABEL))


def is_anomaly_label(label: str | Column = "alert_label") -> Column:
    """Training label of the classifier: anything but exactly 'Normal' is an anomaly, null too."""
    c = col(label)
    return F.when(c == F.lit(NORMAL_LABEL), F.lit(0.0)).otherwise(F.lit(1.0))


def shown_label(label: str | Column = "alert_label") -> Column:
    """Label as a dashboard shows it: 'Normal' when null or empty."""
    c = col(label)
    return F.when(c.isNull() | (c == F.lit("")), F.lit(NORMAL_LABEL)).otherwise(c)


def unscaled(value: str | Column, scale: int) -> Column:
    """The exact integer ``value * 10**scale`` of a decimal of that scale, as decimal(38,0)."""
    return (col(value).cast(f"decimal(38,{scale})") * F.lit(10**scale)).cast("decimal(38,0)")


def floor_div(num: Column, den: Column) -> Column:
    """Exact floor of ``num / den`` for integer-valued decimals with ``den > 0``."""
    return ((num - F.pmod(num, den)) / den).cast("long")


def exact_mean(
    total: str | Column, count: str | Column, value_scale: int, digits: int
) -> Column:
    """Mean ``total / count`` rounded half away from zero to ``digits``, as a scaled long.

    ``total`` is an exact decimal sum whose scale is ``value_scale``. The division runs on integers,
    so the result is the exact mean rounded once, with no intermediate rounding of the quotient.
    Returns the rounded mean times ``10**digits`` (a long), or null when count is 0.
    """
    num = unscaled(total, value_scale)
    if digits > value_scale:
        num = (num * F.lit(10 ** (digits - value_scale))).cast("decimal(38,0)")
    den = col(count).cast("decimal(38,0)")
    if value_scale > digits:
        den = (den * F.lit(10 ** (value_scale - digits))).cast("decimal(38,0)")
    mag = floor_div((F.abs(num) * 2 + den).cast("decimal(38,0)"), (den * 2).cast("decimal(38,0)"))
    return F.when(col(count) > 0, mag * F.signum(num).cast("long"))


def scaled_to_double(scaled: Column, digits: int) -> Column:
    """A long holding ``x * 10**digits``, as the double nearest to x."""
    return scaled.cast("double") / F.lit(float(10**digits))


def scaled_to_decimal(scaled: Column, precision: int, digits: int) -> Column:
    """A long holding ``x * 10**digits``, as an exact decimal(precision, digits)."""
    step = F.lit(Decimal(1).scaleb(-digits))
    return (scaled.cast("decimal(20,0)") * step).cast(f"decimal({precision},{digits})")


def zero_if_null(c: str | Column) -> Column:
    return F.coalesce(col(c).cast("double"), F.lit(0.0))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(col(ts), F.current_timezone()))


def utc_time(text: str) -> Column:
    """A time written without zone (such as '2026-06-01 00:00:00'), read as UTC."""
    return F.to_timestamp(F.lit(text.strip() + "Z"), "yyyy-MM-dd HH:mm:ssXXX")


def utc_hour(ts: str | Column) -> Column:
    """Start of the whole UTC hour holding a timestamp (epoch-aligned, zone independent)."""
    return F.window(col(ts), "1 hour").start
