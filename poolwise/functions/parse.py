"""Strict readers for the text fields of export files and spreadsheet cells.

Each reader returns NULL for text it cannot read, so a caller can tell a blank
cell (NULL input) from an unreadable one (non-NULL input, NULL output).

Readers work in steps on columns of a DataFrame (`with_*` functions): the text
is stripped once into its own column, the clock layout is classified once and
the fields are split once, each step a separate projection. Spark keeps a
projected column that later steps use several times instead of inlining and
re-evaluating it, so every regular expression runs once per value and the
generated code stays small enough for whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolwise.functions.text import strip_unicode

DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
# Clock layouts: yyyy-mm-dd HH:MM:SS, yyyy-mm-dd HH:MM and m/d/yyyy H:MM, each
# field except the year with one or two digits.
CLOCK_YMD_HMS = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"
CLOCK_YMD_HM = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}$"
CLOCK_MDY_HM = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}$"
CLOCK_ANY = "|".join((CLOCK_YMD_HMS, CLOCK_YMD_HM, CLOCK_MDY_HM))
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
NAN_PATTERN = r"^[+-]?[nN][aA][nN]$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def read_date(text: Column | str) -> Column:
    """Stripped text as year-month-day (one- or two-digit month and day); NULL unless a real date."""
    t = _c(text)
    parts = F.split(t, "-")
    day = F.try_make_timestamp_ntz(
        F.get(parts, 0).cast("int"), F.get(parts, 1).cast("int"), F.get(parts, 2).cast("int"), F.lit(0), F.lit(0), F.lit(0)
    )
    return F.when(t.rlike(DATE_PATTERN), day.cast("date"))


def read_decimal(text: Column | str, precision: int, scale: int) -> Column:
    """Stripped plain signed decimal text, rounded half away from zero to `scale` places.

    Exponents, thousands separators, currency signs and NaN do not read.
    """
    t = _c(text)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(f"decimal({precision},{scale})"))


def read_nan(text: Column | str) -> Column:
    """True for stripped text NaN in any case, optionally signed."""
    return F.coalesce(_c(text).rlike(NAN_PATTERN), F.lit(False))


def with_clock(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add column `out`: stripped text column `text` read as a wall-clock TIMESTAMP_NTZ.

    Layouts are yyyy-mm-dd HH:MM:SS, yyyy-mm-dd HH:MM and m/d/yyyy H:MM. One regular
    expression validates the text; the fields are split on single characters and
    rebuilt with try_make_timestamp_ntz, so no time zone is involved, and
    impossible values such as 25:00, minute 60 or 30 February give NULL.
    """
    parts = f"_{out}_parts"
    t = F.col(text)
    df = df.withColumn(parts, F.when(t.rlike(CLOCK_ANY), F.split(F.translate(t, "-/:", "   "), " ")))

    def part(i: int) -> Column:
        return F.get(F.col(parts), i).cast("int")

    mdy = F.instr(t, "/") > 0
    year = F.when(mdy, part(2)).otherwise(part(0))
    month = F.when(mdy, part(0)).otherwise(part(1))
    day = F.when(mdy, part(1)).otherwise(part(2))
    second = F.coalesce(part(5), F.lit(0))
    in_range = (part(3) <= 23) & (part(4) <= 59) & (second <= 59)
    value = F.when(F.col(parts).isNotNull() & in_range, F.try_make_timestamp_ntz(year, month, day, part(3), part(4), second))
    return df.withColumn(out, value).drop(parts)


def parse_date(col: Column | str) -> Column:
    """read_date of the Unicode-stripped text."""
    return read_date(strip_unicode(_c(col)))


def parse_decimal(col: Column | str, precision: int, scale: int) -> Column:
    """read_decimal of the Unicode-stripped text."""
    return read_decimal(strip_unicode(_c(col)), precision, scale)


def fence(df: DataFrame, *keys: str) -> DataFrame:
    """Return the same rows, their parsed columns emitted by a one-row generator so later filters stay above it.

    Catalyst pushes a filter below the projections it reads by substituting each
    projected column with its expression. Over parsed text that would repeat every
    strip, regular expression and split inside the filter, and can grow the
    generated code past the JVM's method size limit. Columns produced by a
    generator cannot be substituted, so filters written after the fence (quarantine
    splits, date selections, audit rules) run on the parsed values. The `keys` are passed on outside the generator, so
    filters on them still reach the scan.
    """
    parsed = [F.col(c) for c in df.columns if c not in keys]
    return df.select(*keys, F.inline(F.array(F.struct(*parsed))))
