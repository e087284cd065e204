"""Exact arithmetic for hours and money.

Rounding is always half away from zero on exact values. Ratios are computed in
whole units with integer division, which avoids the double rounding of wide
decimal division and the platform differences of floating point.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000
CENT_TEXT = Decimal("0.01")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(a: Column, b: Column) -> Column:
    """Whole-number division truncated toward zero, as a long."""
    return F.call_function("div", a.cast(WIDE), b.cast(WIDE))


def round_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded half away from zero to a whole number (long).

    Both are whole numbers and the denominator is positive. Products are held as
    DECIMAL(38,0), which cannot overflow for any amount and hours the tables store.
    """
    num = numerator.cast(WIDE)
    den = denominator.cast(WIDE)
    return F.signum(num).cast("long") * int_div(F.abs(num) * 2 + den, den * 2)


def prorate(amount: Column | str, weight: Column | str, total: Column | str) -> Column:
    """amount x weight / total, rounded half away from zero to cents, as DECIMAL(14,2).

    amount has two places (money); weight and total have at most four (hours) and
    total is positive. The share is computed exactly in whole cents and ten
    thousandths of an hour.
    """
    cents = (_col(amount) * 100).cast(WIDE)
    w = (_col(weight) * 10000).cast(WIDE)
    big_w = (_col(total) * 10000).cast(WIDE)
    share_cents = round_ratio(cents * w, big_w)
    return cents_to_money(share_cents)


def cents_to_money(cents: Column) -> Column:
    """Whole cents (long) to DECIMAL(14,2)."""
    return (cents.cast("decimal(20,0)") * F.lit(CENT_TEXT)).cast("decimal(14,2)")


def _micros_of_day(ts: Column) -> Column:
    return (
        F.hour(ts).cast("long") * MICROS_PER_HOUR
        + F.minute(ts).cast("long") * MICROS_PER_MINUTE
        + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    )


def hour_number(ts: Column | str) -> Column:
    """Full clock hours from the start of 1970 to a TIMESTAMP_NTZ value."""
    return F.unix_date(F.to_date(_col(ts))).cast("long") * 24 + F.hour(_col(ts))


def hour_start(number: Column | str) -> Column:
    """The TIMESTAMP_NTZ at which an hour of `hour_number` starts."""
    day = F.date_from_unix_date(F.floor(_col(number) / 24).cast("int"))
    return day.cast("timestamp_ntz") + F.make_dt_interval(hours=F.pmod(_col(number), F.lit(24)).cast("int"))


def micros_of_hour(ts: Column | str) -> Column:
    """Microseconds since the last full clock hour."""
    return F.pmod(_micros_of_day(_col(ts)), F.lit(MICROS_PER_HOUR))


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Microseconds from start to end of TIMESTAMP_NTZ values; negative when end is earlier.

    Computed from the calendar days between the two dates and the wall-clock time
    of day of each, so neither the session time zone nor a daylight-saving gap can
    change it (timestamp_diff places NTZ values in the session zone first).
    """
    s, e = _col(start), _col(end)
    days = F.date_diff(F.to_date(e), F.to_date(s)).cast("long")
    return days * MICROS_PER_DAY + _micros_of_day(e) - _micros_of_day(s)


def whole_minutes(start: Column | str, end: Column | str) -> Column:
    """Whole minutes elapsed, truncated toward zero."""
    return int_div(elapsed_micros(start, end), F.lit(MICROS_PER_MINUTE))


def pay_hours(start: Column | str, end: Column | str) -> Column:
    """Whole minutes elapsed / 60, rounded half away from zero to 2 places, DECIMAL(10,2)."""
    hundredths = round_ratio(whole_minutes(start, end) * 100, F.lit(60))
    return (hundredths.cast("decimal(20,0)") * F.lit(CENT_TEXT)).cast("decimal(10,2)")


def audit_hours(start: Column | str, end: Column | str) -> Column:
    """Elapsed time in hours from exact microseconds, rounded half away from zero to 2 places."""
    hundredths = round_ratio(elapsed_micros(start, end) * 100, F.lit(MICROS_PER_HOUR))
    return (hundredths.cast("decimal(20,0)") * F.lit(CENT_TEXT)).cast("decimal(10,2)")


def month_start(date_col: Column | str) -> Column:
    """First day of the calendar month."""
    return F.trunc(_col(date_col), "month")


def week_start(date_col: Column | str) -> Column:
    """The Monday on or before the date."""
    d = _col(date_col)
    return F.date_sub(d, F.weekday(d))


def ntz_literal(value) -> Column:
    """A Python datetime as a TIMESTAMP_NTZ literal, built from its text so that
    neither the Python nor the session time zone can shift it."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
