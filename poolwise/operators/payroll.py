"""Payroll documents: registers, statements, settlements, the close check of each pay period and the history of payouts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poolwise.functions.arithmetic import WIDE, cents_to_money, month_start, prorate, round_ratio
from poolwise.functions.text import strip_unicode
from poolwise.operators.diagnostics import (
    duplicate_shift_rows, duplicate_takings_days, open_shifts, orphan_dates, overlapping_shifts,
)
from poolwise.operators.payouts import DAY_KEYS, EMPLOYEE_DAY_KEYS, employee_daily_hours, employee_payouts
from poolwise.operators.staging import payable_hours, stage_shifts, stage_tips, tip_pool
from poolwise.sources.roster import roster_entries

SHARES = ("auto_gratuity_share", "cash_share", "credit_share", "total_payout")
# What must be cleared up before a pay period can close.
OPEN_POINTS = (
    "days_without_pool", "days_without_hours", "repeated_takings_days", "repeated_shifts", "overlapping_staff_days",
    "unpaid_open_shifts",
)
# Stands for the load date of rows without one, which have always been known.
ALWAYS = "0001-01-01"


def _sum(name: str, scale: int = 2) -> Column:
    return F.sum(name).cast(f"decimal(20,{scale})").alias(name)


def payout_register(payouts: DataFrame, periods: DataFrame) -> DataFrame:
    """Each employee's payout per venue and pay period, with the days and pools it came from.

    Days outside every period are left out, and periods without payouts give no rows. `days` is bounded by the length
    of a period, so gathering it is safe for any number of venues.
    """
    dates = F.explode(F.sequence("period_start", "period_end")).alias("shift_date")
    matched = payouts.join(periods.where("period_start <= period_end").select("*", dates), list(DAY_KEYS))
    by_day = F.array_sort(F.collect_list(F.struct("shift_date", "total_tip_pool", "hours_worked", "total_payout")))
    days = F.transform(
        by_day,
        lambda day: F.struct(*(day[name].alias(name) for name in ("shift_date", "hours_worked", "total_tip_pool", "total_payout"))),
    )
    return matched.groupBy("venue_id", "period_start", "period_end", "employee_name").agg(
        _sum("hours_worked", 4), *map(_sum, SHARES), days.alias("days")
    )


def payout_statement(shifts: DataFrame, takings: DataFrame) -> DataFrame:
    """Daily pay of every employee, also for days that earned nothing.

    One row per employee and date with any shift row. Filters on venue_id, employee_name or shift_date narrow it to one
    person's statement. Unpaid shifts are those without payable hours.
    """
    paid = F.col("hours") > 0
    worked = (
        shifts.select(*DAY_KEYS, strip_unicode("employee_name").alias("employee_name"), payable_hours().alias("hours"))
        .groupBy(*DAY_KEYS, "employee_name")
        .agg(
            F.sum(F.when(paid, F.col("hours")).otherwise(0)).cast("decimal(20,4)").alias("hours_worked"),
            F.count_if(~F.coalesce(paid, F.lit(False))).alias("unpaid_shifts"),
        )
    )
    staff = worked.groupBy(*DAY_KEYS).agg(_sum("hours_worked", 4)).select(
        *DAY_KEYS, F.nullif("hours_worked", F.lit(0).cast("decimal(20,4)")).alias("total_hours_all_staff")
    )
    pools = tip_pool(takings).groupBy(*DAY_KEYS).agg(_sum("total_tip_pool"))
    earned = employee_payouts(shifts, takings).groupBy(*DAY_KEYS, "employee_name").agg(*map(_sum, SHARES))
    earned = earned.withColumnRenamed("employee_name", "paid_name")
    days = worked.join(staff, list(DAY_KEYS), "left").join(pools, list(DAY_KEYS), "left").alias("d")
    same = [F.col(f"d.{key}") == F.col(f"e.{key}") for key in DAY_KEYS]
    joined = days.join(earned.alias("e"), [*same, F.col("employee_name").eqNullSafe(F.col("paid_name"))], "left")
    share = F.col("hours_worked").cast("double") / F.col("total_hours_all_staff").cast("double")
    return joined.select(
        "d.venue_id", "employee_name", "d.shift_date", "hours_worked", "unpaid_shifts", "total_hours_all_staff",
        share.alias("hours_share_pct"), "total_tip_pool", *SHARES,
    )


def payout_dashboard(payouts: DataFrame, pools: DataFrame) -> DataFrame:
    """Totals at every level of venue, month and weekday; a column that is totalled is NULL.

    Rows are first summed per employee-day and venue-day, so the eight levels aggregate small tables. A pool counts once
    per takings row, and an employee is a name at a venue.
    """
    levels = {"month": F.trunc("shift_date", "month"), "weekday": F.weekday("shift_date") + 1}
    people = payouts.withColumns(levels).groupBy("venue_id", "month", "weekday", "employee_name").agg(
        _sum("hours_worked", 4), _sum("total_payout")
    ).withColumn("person", F.struct("venue_id", "employee_name"))
    days = payouts.select(*DAY_KEYS).distinct().join(
        pools.groupBy(*DAY_KEYS).agg(_sum("total_tip_pool")), list(DAY_KEYS)
    ).withColumns(levels)
    keys = ["venue_id", "month", "weekday"]
    staff = people.cube(*keys).agg(
        F.grouping_id().alias("level"),
        F.count_distinct("person").alias("staff"),
        _sum("hours_worked", 4).alias("hours"),
        _sum("total_payout").alias("paid"),
    )
    pool = days.cube(*keys).agg(
        F.grouping_id().alias("level"), F.count("*").alias("venue_days"), _sum("total_tip_pool").alias("pool")
    )
    same = [F.col(f"s.{key}").eqNullSafe(F.col(f"p.{key}")) for key in [*keys, "level"]]
    return staff.alias("s").join(pool.alias("p"), same).select(
        *(f"s.{key}" for key in keys), "staff", "venue_days", "hours", "pool", "paid"
    )


def _last_of_version(rows: DataFrame, version: str, following: str) -> DataFrame:
    """One row for each version, of rows in order of their version that also have the version of the row after them.

    The rows are sorted for their running totals anyway. Dropping repeats there takes far less memory than grouping them
    first, which holds nearly every row in a hash table.
    """
    return rows.where(F.col(following).isNull() | (F.col(following) != F.col(version)))


def _payouts_over_time(shifts: DataFrame, takings: DataFrame, about_day: tuple[str, ...] = ()) -> DataFrame:
    """Every payout that an employee-day ever had, with the `version` from which on it held and the payout `before` it.

    Both tables are staged, and their `version` says from when on a row counts. People of a venue-day with the same hours
    get the same payout, so each version of a day is split once per distinct hours and not once per person. Only then do
    people take the payouts of the time in which they had these hours. Versions that leave a payout as it was give no row.
    The result keeps the columns `about_day` of the takings, which must be the same for all rows of a venue-day.
    """
    person = [*DAY_KEYS, "employee_name"]
    by_version = Window.partitionBy(*person).orderBy("version")
    # One shuffle by employee-day serves all three uses.
    added = shifts.select(*person, "version", "hours_worked").repartition(*person)
    held = _last_of_version(
        added.select(
            *person, F.sum("hours_worked").over(by_version).cast("decimal(20,4)").alias("hours"),
            F.col("version").alias("since"), F.lead("version").over(by_version).alias("until"),
        ), "since", "until",
    )
    pools = takings.groupBy(*DAY_KEYS, *about_day, "version", "total_tip_pool").agg(F.count("*").alias("copies"))
    no_hours = F.lit(0).cast("decimal(20,4)").alias("hours_worked")
    versions = added.groupBy(*DAY_KEYS, "version").agg(_sum("hours_worked", 4)).union(pools.select(*DAY_KEYS, "version", no_hours))
    all_hours = F.sum("hours_worked").over(Window.partitionBy(*DAY_KEYS).orderBy("version")).cast("decimal(20,4)")
    days = versions.groupBy(*DAY_KEYS, "version").agg(_sum("hours_worked", 4)).select(*DAY_KEYS, "version", all_hours.alias("all_hours"))
    known_pools = days.join(pools.withColumnRenamed("version", "entered"), list(DAY_KEYS)).where("entered <= version and all_hours > 0")

    level = [*DAY_KEYS, "hours"]
    split = held.groupBy(*level).agg(F.min("since").alias("first")).join(known_pools, list(DAY_KEYS)).where("version >= first")
    share = prorate("total_tip_pool", "hours", "all_hours") * F.col("copies")
    shares = split.select(*level, *about_day, "version", share.alias("share"))
    by_level = Window.partitionBy(*level).orderBy("version")
    same_version = by_level.rangeBetween(Window.currentRow, Window.currentRow)
    paid = _last_of_version(
        shares.select(
            *level, *about_day, "version", F.sum("share").over(same_version).cast("decimal(20,2)").alias("total_payout"),
            F.lead("version").over(by_level).alias("next"),
        ), "version", "next",
    ).drop("next")
    changed = paid.withColumn("last", F.lag("total_payout").over(by_level)).where(~F.col("total_payout").eqNullSafe(F.col("last")))
    rates = changed.select(*level, *about_day, "version", F.lead("version").over(by_level).alias("replaced"), "total_payout")

    at_once = (F.col("until").isNull() | (F.col("version") < F.col("until"))) & (F.col("replaced").isNull() | (F.col("replaced") > F.col("since")))
    totals = held.join(rates, level).where(at_once).select(
        *person, *about_day, F.greatest("since", "version").alias("version"), "total_payout"
    )
    before = totals.withColumn("before", F.lag("total_payout").over(by_version))
    return before.where(~F.col("total_payout").eqNullSafe(F.col("before")))


def payout_history(shifts: DataFrame, takings: DataFrame) -> DataFrame:
    """Every payout that an employee-day ever had, with the first and last date on which it was known.

    known_from is NULL where rows without a load time suffice for the payout, and known_to is NULL for the current one.
    Loads that leave a payout as it was make no new version.
    """
    always = F.lit(ALWAYS).cast("date")
    known = F.coalesce(F.to_date("loaded_at"), always)
    changed = _payouts_over_time(stage_shifts(shifts).withColumn("version", known), stage_tips(takings).withColumn("version", known))
    day = Window.partitionBy(*DAY_KEYS, "employee_name").orderBy("version")
    return changed.select(
        *DAY_KEYS, "employee_name", F.row_number().over(day).cast("long").alias("version"),
        F.nullif("version", always).alias("known_from"), F.date_sub(F.lead("version").over(day), 1).alias("known_to"),
        "total_payout", (F.col("total_payout") - F.col("before")).cast("decimal(20,2)").alias("change"),
    )


def payouts_known_on(history: DataFrame, day: dt.date) -> DataFrame:
    """The payouts of a history as they stood at the end of a date."""
    begun = F.col("known_from").isNull() | (F.col("known_from") <= F.lit(day))
    return history.where(begun & (F.col("known_to").isNull() | (F.col("known_to") >= F.lit(day))))


def pay_period_readiness(shifts: DataFrame, takings: DataFrame, periods: DataFrame) -> DataFrame:
    """What still needs clearing up before each pay period closes, what it pays, and the pools that nobody would get.

    Findings are summed per venue-day before they meet the periods, so a period joins at most one row for each of its
    days. Periods without any findings are ready.
    """
    orphans = orphan_dates(shifts, takings)
    no_hours = F.col("kind") == "pool_without_hours"
    findings = [
        orphans.select(
            *DAY_KEYS, F.when(no_hours, 0).otherwise(1).alias("days_without_pool"),
            F.when(no_hours, 1).otherwise(0).alias("days_without_hours"), F.when(no_hours, F.col("total_tip_pool")).alias("unpaid_pool"),
        ),
        duplicate_takings_days(takings).select(*DAY_KEYS, F.lit(1).alias("repeated_takings_days")),
        duplicate_shift_rows(shifts).select(*DAY_KEYS, (F.col("copies") - 1).alias("repeated_shifts")),
        overlapping_shifts(shifts).select(*DAY_KEYS, F.lit(1).alias("overlapping_staff_days")),
        open_shifts(shifts).where(~F.col("paid")).select(*DAY_KEYS, F.lit(1).alias("unpaid_open_shifts")),
        employee_payouts(shifts, takings).select(*DAY_KEYS, F.col("total_payout").alias("payable")),
    ]
    together = findings[0]
    for found in findings[1:]:
        together = together.unionByName(found, allowMissingColumns=True)
    measures = [*OPEN_POINTS, "payable", "unpaid_pool"]
    days = together.groupBy(*DAY_KEYS).agg(*(F.sum(name).alias(name) for name in measures)).alias("d")
    within = (F.col("p.venue_id") == F.col("d.venue_id")) & F.col("shift_date").between(F.col("period_start"), F.col("period_end"))
    sums = {name: F.coalesce(F.sum(name), F.lit(0)) for name in measures}
    closing = periods.alias("p").join(days, within, "left").groupBy("p.venue_id", "period_start", "period_end").agg(
        *(sums[name].cast("long").alias(name) for name in OPEN_POINTS),
        *(sums[name].cast("decimal(20,2)").alias(name) for name in ("payable", "unpaid_pool")),
    )
    ready = F.greatest(*OPEN_POINTS) == 0
    return closing.select("venue_id", "period_start", "period_end", *OPEN_POINTS, ready.alias("ready"), "payable", "unpaid_pool")


def pay_period_settlement(shifts: DataFrame, takings: DataFrame, periods: DataFrame, grace_days: int = 2) -> DataFrame:
    """What payroll owes each employee at every period close, with corrections to periods already settled.

    A close counts the rows loaded up to `grace_days` after it. Each raw row therefore belongs to all closes from the
    first that knows it. A venue-day only changes at closes that bring it new rows, so it is split once per such close,
    and the differences between consecutive splits are the amounts to settle.
    """
    by_close = Window.partitionBy("venue_id").orderBy("period_end")
    closes = periods.select("venue_id", "period_end").distinct().select(
        "venue_id", F.col("period_end").alias("close"), F.lag("period_end").over(by_close).alias("close_before")
    )
    # greatest() passes over a missing load time.
    known = F.greatest(F.col("shift_date"), F.date_sub(F.to_date("loaded_at"), grace_days))
    # The closes are looked up once for each date of a venue, so large venues cost no more than small ones.
    dates = F.explode(F.array("shift_date", known)).alias("date")
    in_time = (F.col("date") <= F.col("close")) & (F.col("close_before").isNull() | (F.col("date") > F.col("close_before")))
    first_close = shifts.select("venue_id", dates).union(takings.select("venue_id", dates)).distinct().join(closes, "venue_id").where(
        in_time
    ).drop("close_before")

    def with_close(rows: DataFrame, date: Column, name: str) -> DataFrame:
        """The rows with the first close of their venue on or after a date."""
        return rows.withColumn("date", date).join(first_close, ["venue_id", "date"]).drop("date").withColumnRenamed("close", name)

    # The period of a date is looked up for its few pools, and not for each payout.
    pools = with_close(with_close(stage_tips(takings), known, "version"), F.col("shift_date"), "close")
    totals = _payouts_over_time(with_close(stage_shifts(shifts), known, "version"), pools, ("close",))
    settled = totals.withColumn("change", F.col("total_payout") - F.coalesce("before", F.lit(0)))
    in_period = F.col("version") == F.col("close")

    def amount(when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col("change"))), F.lit(0)).cast("decimal(20,2)")

    return (
        settled.groupBy("venue_id", F.col("version").alias("period_end"), "employee_name")
        .agg(
            amount(in_period).alias("current_payout"), amount(~in_period).alias("adjustment"),
            F.sum("change").cast("decimal(20,2)").alias("amount_due"), F.bool_or(in_period).alias("paid"),
        )
        .where(F.col("paid") | (F.col("adjustment") != 0))
        .drop("paid")
    )


def role_weight_impact(shifts: DataFrame, takings: DataFrame, roster: DataFrame, role_weights: DataFrame) -> DataFrame:
    """Each employee's monthly gain or loss if their venue split its pools by hours times its own role weights.

    A role weighs what its latest entry says on the business date. Of several roles the heaviest counts, and an employee
    without a weighted role weighs 1.
    """
    def role() -> Column:
        return F.lower(strip_unicode("role")).alias("role")

    by_date = Window.partitionBy("venue_id", "role").orderBy("valid_from")
    spans = role_weights.groupBy("venue_id", role(), "valid_from").agg(F.max("weight").alias("weight")).withColumn(
        "valid_to", F.lead("valid_from").over(by_date)
    )
    roles = roster_entries(roster).where("is_active").select("venue_id", "employee_name", role()).distinct()
    weights = roles.join(spans, ["venue_id", "role"]).select(
        F.col("venue_id").alias("w_venue"), F.col("employee_name").alias("w_name"), "valid_from", "valid_to", "weight"
    )
    day = F.col("shift_date")
    holds = (
        (F.col("venue_id") == F.col("w_venue")) & (F.col("employee_name") == F.col("w_name"))
        & (day >= F.col("valid_from")) & (F.col("valid_to").isNull() | (day < F.col("valid_to")))
    )
    worked = employee_daily_hours(stage_shifts(shifts)).join(weights, holds, "left").groupBy(*EMPLOYEE_DAY_KEYS, "hours_worked").agg(
        (F.col("hours_worked") * F.coalesce(F.max("weight"), F.lit(1).cast("decimal(5,2)"))).cast("decimal(26,6)").alias("weighted")
    )
    staff = worked.groupBy(*DAY_KEYS).agg(
        F.sum("hours_worked").cast("decimal(20,4)").alias("all_hours"), F.sum("weighted").cast("decimal(26,6)").alias("all_weighted")
    )
    paired = worked.join(staff.join(tip_pool(takings), list(DAY_KEYS)).select(*DAY_KEYS, "all_hours", "all_weighted", "total_tip_pool"), list(DAY_KEYS))
    product = (F.col("total_tip_pool") * 100).cast(WIDE) * (F.col("weighted") * 1_000_000).cast(WIDE)
    weighted_payout = cents_to_money(round_ratio(product.cast(WIDE), (F.col("all_weighted") * 1_000_000).cast(WIDE)))
    return paired.groupBy("venue_id", "employee_name", month_start("shift_date").alias("month")).agg(
        F.sum(prorate("total_tip_pool", "hours_worked", "all_hours")).cast("decimal(20,2)").alias("hours_payout"),
        F.sum(weighted_payout).cast("decimal(20,2)").alias("weighted_payout"),
    ).withColumn("change", (F.col("weighted_payout") - F.col("hours_payout")).cast("decimal(20,2)"))
