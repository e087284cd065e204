"""Diagnostics on the raw tables: rows the payout rules accept but a manager should see.

Most are a filter and a projection (one codegen stage, no shuffle); the rest are
one or two hash aggregates with partial aggregation before the shuffle. Overlap
detection sorts the distinct clock-ins of an employee-day and compares each with
its neighbours, never emitting pairs.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poolwise.functions.arithmetic import audit_hours, pay_hours
from poolwise.functions.text import strip_unicode
from poolwise.operators.payouts import daily_staff_hours, employee_daily_hours
from poolwise.operators.staging import stage_shifts, tip_pool
from poolwise.schemas import SHIFTS
from poolwise.settings import DEFAULT_SETTINGS, PoolSettings
from poolwise.sources.roster import roster_entries



def _stripped_name() -> Column:
    return strip_unicode("employee_name").alias("employee_name")


def _negative_fields(*names: str) -> Column:
    return F.array_compact(F.array(*[F.when(F.col(n) < 0, F.lit(n)) for n in names]))


def component_total_mismatch(payouts: DataFrame) -> DataFrame:
    """Payout rows whose three rounded components do not add up to the rounded total."""
    total = (F.col("auto_gratuity_share") + F.col("cash_share") + F.col("credit_share")).cast("decimal(14,2)")
    return payouts.select(
        "venue_id", "shift_date", "employee_name", total.alias("component_sum"), "total_payout",
        (total - F.col("total_payout")).cast("decimal(14,2)").alias("gap"),
    ).where(F.col("gap") != 0)


def orphan_dates(shifts: DataFrame, takings: DataFrame, settings: PoolSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Venue-days with payable hours but no pool, or a pool but no payable hours."""
    hours = daily_staff_hours(stage_shifts(shifts)).withColumnRenamed("total_hours_all_staff", "staff_hours")
    pools = tip_pool(takings, settings).groupBy("venue_id", "shift_date").agg(
        F.count(F.lit(1)).alias("pool_rows"), F.sum("total_tip_pool").cast("decimal(14,2)").alias("total_tip_pool")
    )
    both = hours.join(pools, ["venue_id", "shift_date"], "full_outer")
    kind = F.when(F.col("pool_rows").isNull(), F.lit("hours_without_pool")).when(
        F.col("staff_hours").isNull(), F.lit("pool_without_hours")
    )
    return both.select(
        "venue_id", "shift_date", kind.alias("kind"), "staff_hours",
        F.coalesce("pool_rows", F.lit(0)).alias("pool_rows"), "total_tip_pool",
    ).where(F.col("kind").isNotNull())


def duplicate_shift_rows(shifts: DataFrame) -> DataFrame:
    """Rows of the raw shift table stored more than once, compared on all columns as stored."""
    cols = [f.name for f in SHIFTS.fields]
    return shifts.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def overlapping_shifts(shifts: DataFrame) -> DataFrame:
    """Employee-days with shifts whose [clock_in, clock_out) intervals overlap.

    Shifts that start together always overlap, so they are first merged into one row per start. A start then overlaps an
    earlier one when the latest earlier clock-out is after it, and a later one when its own clock-out is after the next
    start. The sorted window holds distinct clock times only, however many rows an employee-day has.
    """
    keys = ["venue_id", "shift_date", "employee_name"]
    starts = (
        shifts.where(F.col("clock_out") > F.col("clock_in"))
        .groupBy("venue_id", "shift_date", _stripped_name(), "clock_in")
        .agg(F.max("clock_out").alias("clock_out"), F.count(F.lit(1)).alias("rows"))
    )
    day = Window.partitionBy(*keys).orderBy("clock_in")
    before = day.rowsBetween(Window.unboundedPreceding, -1)
    overlaps = (
        (F.col("rows") > 1)
        | F.coalesce(F.max("clock_out").over(before) > F.col("clock_in"), F.lit(False))
        | F.coalesce(F.lead("clock_in").over(day) < F.col("clock_out"), F.lit(False))
    )
    # Of several shifts with one start, all count; of a single one, its own clock-out decides.
    return starts.withColumn("overlapping", F.when(overlaps, F.col("rows")).otherwise(0)).groupBy(*keys).agg(
        F.sum("overlapping").alias("overlapping_rows"), F.sum("rows").alias("shift_rows")
    ).where(F.col("overlapping_rows") > 0)


def duplicate_takings_days(takings: DataFrame) -> DataFrame:
    """Venue-days with more than one takings row, with distinct amount versions and last load."""
    return takings.groupBy("venue_id", "shift_date").agg(
        F.count(F.lit(1)).alias("takings_rows"),
        F.count_distinct(F.struct("gross_sales", "cash_tips", "credit_tips")).alias("versions"),
        F.max("loaded_at").alias("last_loaded"),
    ).where(F.col("takings_rows") > 1)


def negative_amounts(takings: DataFrame) -> DataFrame:
    """Takings rows with a negative sales or tip amount, naming the negative fields."""
    fields = _negative_fields("gross_sales", "cash_tips", "credit_tips")
    return takings.select(
        "venue_id", "shift_date", "gross_sales", "cash_tips", "credit_tips", fields.alias("negative_fields")
    ).where(F.size("negative_fields") > 0)


def roster_conflicts(roster: DataFrame) -> DataFrame:
    """People listed more than once on a venue roster with differing role or activity."""
    return roster_entries(roster).groupBy("venue_id", "employee_name").agg(
        F.count(F.lit(1)).alias("entries"),
        F.array_sort(F.collect_set("role")).alias("roles"),
        F.bool_or("is_active").alias("any_active"),
        F.count_distinct("is_active").alias("_activity_values"),
    ).where(
        (F.col("entries") >= 2) & ((F.size("roles") > 1) | (F.col("_activity_values") > 1))
    ).drop("_activity_values")


def hour_formula_gaps(shifts: DataFrame) -> DataFrame:
    """Derived-hour shifts whose pay hours (whole minutes) and audit hours (seconds) differ."""
    return shifts.where(F.col("hours_worked").isNull() & F.col("clock_out").isNotNull()).select(
        "shift_date", "venue_id", _stripped_name(), "clock_in", "clock_out",
        pay_hours("clock_in", "clock_out").alias("pay_hours"),
        audit_hours("clock_in", "clock_out").alias("audit_hours"),
    ).where(F.col("pay_hours") != F.col("audit_hours"))


def open_shifts(shifts: DataFrame) -> DataFrame:
    """Shifts with no clock-out, and whether stated hours still pay them."""
    return shifts.where(F.col("clock_out").isNull()).select(
        "shift_date", "venue_id", _stripped_name(), "clock_in", "hours_worked",
        F.coalesce(F.col("hours_worked") > 0, F.lit(False)).alias("paid"),
    )


def hours_conflicts(shifts: DataFrame, threshold: Decimal = Decimal("0.25")) -> DataFrame:
    """Shifts whose stated hours differ from their clocks by more than `threshold` hours."""
    clock_hours = pay_hours("clock_in", "clock_out")
    return shifts.where(F.col("hours_worked").isNotNull() & F.col("clock_out").isNotNull()).select(
        "shift_date", "venue_id", _stripped_name(), "clock_in", "clock_out", "hours_worked",
        clock_hours.alias("clock_hours"),
    ).where(F.abs(F.col("hours_worked") - F.col("clock_hours")) > F.lit(threshold))


def overnight_shifts(shifts: DataFrame) -> DataFrame:
    """Shifts whose clock-in or clock-out falls on a calendar day other than the business date."""
    starts = F.to_date("clock_in") != F.col("shift_date")
    ends = F.coalesce(F.to_date("clock_out") != F.col("shift_date"), F.lit(False))
    return shifts.select(
        "shift_date", "venue_id", _stripped_name(), "clock_in", "clock_out",
        starts.alias("starts_other_day"), ends.alias("ends_other_day"),
    ).where(F.col("starts_other_day") | F.col("ends_other_day"))


def late_loaded_rows(shifts: DataFrame, takings: DataFrame, days: int = 2) -> DataFrame:
    """Shift and takings rows loaded more than `days` calendar days after their business date."""
    delay = F.date_diff(F.to_date("loaded_at"), F.col("shift_date")).cast("int")
    s = shifts.where(F.col("loaded_at").isNotNull()).select(
        F.lit("shift_entries").alias("source"), "venue_id", "shift_date", _stripped_name(), "loaded_at",
        delay.alias("delay_days"),
    )
    t = takings.where(F.col("loaded_at").isNotNull()).select(
        F.lit("daily_takings").alias("source"), "venue_id", "shift_date",
        F.lit(None).cast("string").alias("employee_name"), "loaded_at", delay.alias("delay_days"),
    )
    return s.unionByName(t).where(F.col("delay_days") > days)


def name_variants(shifts: DataFrame) -> DataFrame:
    """Names within a venue that differ only in letter case."""
    names = shifts.groupBy("venue_id", _stripped_name()).agg(F.count(F.lit(1)).alias("rows"))
    return names.groupBy("venue_id", F.lower("employee_name").alias("folded_name")).agg(
        F.array_sort(F.collect_list("employee_name")).alias("variants"),
        F.sum("rows").cast("long").alias("shift_rows"),
    ).where(F.size("variants") >= 2)


def unrostered_shift_workers(shifts: DataFrame, roster: DataFrame) -> DataFrame:
    """Paid employees missing from their venue roster ('absent') or listed only inactive."""
    people = employee_daily_hours(stage_shifts(shifts)).groupBy("venue_id", "employee_name").agg(
        F.count(F.lit(1)).alias("days"), F.sum("hours_worked").cast("decimal(20,4)").alias("hours")
    )
    listed = roster_entries(roster).groupBy("venue_id", "employee_name").agg(F.bool_or("is_active").alias("active"))
    status = F.when(F.col("active").isNull(), F.lit("absent")).when(~F.col("active"), F.lit("inactive"))
    return people.join(listed, ["venue_id", "employee_name"], "left").select(
        "venue_id", "employee_name", status.alias("status"), "days", "hours"
    ).where(F.col("status").isNotNull())


