"""Who is on the clock when: staffing levels of every venue by clock hour."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poolwise.functions.arithmetic import (
    MICROS_PER_DAY, MICROS_PER_HOUR, hour_number, hour_start, int_div, micros_of_hour, round_ratio,
)
from poolwise.functions.text import strip_unicode


def _number(time: Column | str, unit: int) -> Column:
    """The whole unit of time (a day or an hour) that holds a count of microseconds."""
    time = F.col(time) if isinstance(time, str) else time
    return int_div(time - F.pmod(time, F.lit(unit)), F.lit(unit))


def hourly_staffing(shifts: DataFrame) -> DataFrame:
    """Staff on the clock in every venue and clock hour: how many in all, at most at once, and for how long.

    Shifts are cut at midnight and shuffled once, by venue and day; everything else happens within a venue's day. There,
    each employee's pieces lose what earlier ones cover, so overlapping and repeated shifts count once. What is left is cut
    at full hours, and a sweep over the distinct times of an hour finds its peak. Shifts without a later clock-out count for
    nothing.
    """
    day, hour = ["venue_id", "day"], ["venue_id", "day", "hour"]

    def micros(time: str) -> Column:
        return hour_number(time) * MICROS_PER_HOUR + micros_of_hour(time)

    def pieces(rows: DataFrame, name: str, unit: int) -> DataFrame:
        """Rows cut into one piece for each unit of time that they touch; `name` is its number."""
        cut = rows.select("*", F.explode(F.sequence(_number("start", unit), _number(F.col("stop") - 1, unit))).alias(name))
        begin = F.col(name) * unit
        return cut.withColumns({"start": F.greatest("start", begin), "stop": F.least("stop", begin + unit)})

    clocked = shifts.where(F.col("clock_out") > F.col("clock_in")).select(
        "venue_id", strip_unicode("employee_name").alias("employee_name"), micros("clock_in").alias("start"), micros("clock_out").alias("stop")
    )
    by_day = pieces(clocked, "day", MICROS_PER_DAY).repartition(*day)
    earlier = Window.partitionBy(*day, "employee_name").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    apart = by_day.withColumn("covered", F.max("stop").over(earlier)).withColumn("start", F.greatest("start", "covered")).where("stop > start")
    # Someone who was there earlier in the hour has been counted.
    arrived = (F.col("covered").isNull() | (F.col("covered") <= F.col("hour") * MICROS_PER_HOUR)).cast("int")

    def change(at: str, step: int, arrived: Column, time: Column) -> Column:
        return F.struct(F.col(at).alias("at"), F.lit(step).alias("step"), arrived.alias("arrived"), time.alias("time"))

    none = F.lit(0)
    changes = pieces(apart, "hour", MICROS_PER_HOUR).select(*hour, F.inline(F.array(
        change("start", 1, arrived, F.col("stop") - F.col("start")), change("stop", -1, none, none.cast("long"))
    )))
    times = changes.groupBy(*hour, "at").agg(*(F.sum(name).alias(name) for name in ("step", "arrived", "time")))
    present = F.sum("step").over(Window.partitionBy(*hour).orderBy("at"))
    levels = times.withColumn("present", present).groupBy(*hour).agg(
        F.sum("arrived").alias("staff"), F.max("present").alias("peak_staff"), F.sum("time").alias("time")
    )
    hours = round_ratio(F.col("time") * 10_000, F.lit(MICROS_PER_HOUR)).cast("decimal(20,0)") * F.lit(Decimal("0.0001"))
    return levels.select(
        "venue_id", hour_start("hour").alias("hour"), "staff", "peak_staff", hours.cast("decimal(20,4)").alias("staff_hours")
    )
