"""Small hand-made inputs for tests. All names, amounts and times are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from poolwise.schemas import AUDIT_LOG, SHIFTS, TAKINGS

VENUE = 7


def ts(day: str, hhmmss: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"{day} {hhmmss}")


def shift(day, name, start, hours=None, out=None, flag=False, venue=VENUE, loaded=None, stated=True):
    """A raw shift row; the clock-out defaults to start plus the stated hours."""
    begin = ts(day, start)
    if out is None and hours is not None:
        out = begin + dt.timedelta(hours=float(hours))
    return (
        dt.date.fromisoformat(day), venue, name, begin, out,
        Decimal(str(hours)) if (hours is not None and stated) else None, flag, loaded,
    )


def takings(day, sales, cash, credit, venue=VENUE, loaded=None):
    def money(v):
        return None if v is None else Decimal(str(v))
    return (dt.date.fromisoformat(day), venue, money(sales), money(cash), money(credit), loaded)


def shifts_df(spark, rows):
    return spark.createDataFrame(rows, SHIFTS)


def takings_df(spark, rows):
    return spark.createDataFrame(rows, TAKINGS)


def empty_log(spark):
    return spark.createDataFrame([], AUDIT_LOG)


# Four made-up business days of one venue: a day split 3 to 1, one with a split and a zero-hour shift, and two shared
# equally by three people, where cents get lost in rounding.
SHIFT_ROWS = [
    shift("2025-09-12", "Noor", "07:30:00", 9), shift("2025-09-12", "Ines", "18:15:00", 3),
    shift("2025-09-13", "Tomasz", "06:45:00", 2.5, flag=True), shift("2025-09-13", "Tomasz", "15:00:00", 5.5),
    shift("2025-09-13", "Noor", "13:00:00", 8), shift("2025-09-13", "Ines", "17:00:00", 0),
    *(shift("2025-09-14", name, "16:30:00", 5) for name in ("Noor", "Ines", "Tomasz")),
    *(shift("2025-09-15", name, "09:00:00", 4) for name in ("Kofi", "Ines", "Noor")),
]
TAKINGS_ROWS = [
    takings("2025-09-12", 1200, 60, 36), takings("2025-09-13", 2000, 100, 20),
    takings("2025-09-14", 1000, 50, 10), takings("2025-09-15", 100, 1, 1),
]
