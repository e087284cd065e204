"""Hours per employee-day and the proportional split of each venue's daily pool.

Plan shape: staged shifts are aggregated once per employee-day (partial and
final hash aggregate). Venue-day totals come from that result through another
partial aggregate and are joined to the pools (one row per takings row). The
venue-day side has one row per venue-day and pool row, so adaptive execution
broadcasts it into the employee-day stream once it has measured it, and falls
back to a sort-merge join with skew splitting beyond the broadcast limit. No
window is used for the totals, so no venue-day is ever forced into one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poolwise.functions.arithmetic import WIDE, cents_to_money, int_div, prorate, round_ratio
from poolwise.operators.staging import stage_shifts, stage_tips, tip_pool
from poolwise.schemas import PAYOUT_COLUMNS
from poolwise.settings import DEFAULT_SETTINGS, PoolSettings
from poolwise.sources.roster import roster_entries

DAY_KEYS = ("venue_id", "shift_date")
EMPLOYEE_DAY_KEYS = ("shift_date", "venue_id", "employee_name")
POOL_COLUMNS = ("gross_sales", "auto_gratuity_amount", "cash_tips", "credit_tips", "total_tip_pool")


def employee_daily_hours(staged_shifts: DataFrame) -> DataFrame:
    """Summed payable hours and shift count per employee, venue and business date."""
    return staged_shifts.groupBy(*EMPLOYEE_DAY_KEYS).agg(
        F.sum("hours_worked").cast("decimal(20,4)").alias("hours_worked"),
        F.count(F.lit(1)).alias("shift_count"),
    )


def daily_staff_hours(staged_shifts: DataFrame) -> DataFrame:
    """All-staff payable hours per venue and business date: the divisor of every share."""
    return staged_shifts.groupBy("shift_date", "venue_id").agg(
        F.sum("hours_worked").cast("decimal(20,4)").alias("total_hours_all_staff")
    )


def _venue_days(hours: DataFrame, pools: DataFrame, weight: str = "hours_worked", total: str = "total_hours_all_staff") -> DataFrame:
    """Venue-day totals of `weight` over the employee-day rows, paired with the pool rows.

    The totals also count the day's shifts and keep days with at least one, which
    every venue-day has. That keeps both of the employee-day aggregate's results in
    use on this side, so its plan matches the employee-day side exactly and Spark
    reuses one scan and one shuffle for both.
    """
    totals = hours.groupBy(*DAY_KEYS).agg(F.sum(weight).alias(total), F.sum("shift_count").alias("_day_shifts"))
    return totals.where(F.col("_day_shifts") > 0).drop("_day_shifts").join(pools, list(DAY_KEYS), "inner")


def split_pools(hours: DataFrame, pools: DataFrame) -> DataFrame:
    """Pair every employee-day with every pool row of its venue-day and split by hours.

    Each share is rounded on its own from the exact product, so components may
    miss the total by a cent and totals may miss the pool (no remainder is moved).
    """
    paired = hours.join(_venue_days(hours, pools), list(DAY_KEYS), "inner").withColumn(
        "total_hours_all_staff", F.col("total_hours_all_staff").cast("decimal(20,4)")
    )

    def share(amount: str) -> Column:
        return prorate(amount, "hours_worked", "total_hours_all_staff")

    return paired.select(
        "shift_date",
        "venue_id",
        "employee_name",
        "hours_worked",
        "shift_count",
        "total_hours_all_staff",
        (F.col("hours_worked").cast("double") / F.col("total_hours_all_staff").cast("double")).alias("hours_share_pct"),
        *POOL_COLUMNS,
        share("auto_gratuity_amount").alias("auto_gratuity_share"),
        share("cash_tips").alias("cash_share"),
        share("credit_tips").alias("credit_share"),
        share("total_tip_pool").alias("total_payout"),
    )


def employee_payouts(
    shifts: DataFrame, takings: DataFrame, settings: PoolSettings = DEFAULT_SETTINGS, by_day: bool = False
) -> DataFrame:
    """The payout mart from the raw shift and takings tables.

    `by_day` says that the shifts come out of a join by venue and date, as those of a warehouse do. Spark would then add
    up hours and split pools in the tasks of that join, and do the join once for the hours and once for their totals.
    A shuffle of the hours keeps these steps in tasks of their own, and serves both uses.
    """
    hours = employee_daily_hours(stage_shifts(shifts))
    if by_day:
        hours = hours.repartition(*EMPLOYEE_DAY_KEYS)
    return split_pools(hours, tip_pool(takings, settings)).select(*PAYOUT_COLUMNS)


def payouts_by_version(shifts: DataFrame, takings: DataFrame, settings: PoolSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Total payout per employee-day in several versions of the raw tables at once.

    A raw row comes once per version that it is part of, with the version in place of its `loaded_at`. Each version of a
    venue-day is split by itself, so comparing versions takes one pass over the tables instead of one per version.
    """
    day = [*DAY_KEYS, "version"]
    hours = stage_shifts(shifts).withColumnRenamed("loaded_at", "version").groupBy(*day, "employee_name").agg(
        F.sum("hours_worked").cast("decimal(20,4)").alias("hours_worked")
    )
    staff = hours.groupBy(*day).agg(F.sum("hours_worked").cast("decimal(20,4)").alias("total_hours_all_staff"))
    pools = stage_tips(takings, settings).withColumnRenamed("loaded_at", "version").select(*day, "total_tip_pool")
    payout = prorate("total_tip_pool", "hours_worked", "total_hours_all_staff")
    return hours.join(staff.join(pools, day), day).groupBy(*day, "employee_name").agg(
        F.sum(payout).cast("decimal(20,2)").alias("total_payout")
    )


def payout_report(payouts: DataFrame) -> DataFrame:
    """Every payout row ordered by date, venue and employee name (binary order)."""
    return payouts.orderBy("shift_date", "venue_id", "employee_name")


def _floor_div(a: Column, b: Column) -> Column:
    """Floor of a / b for whole decimals with b > 0, as a long."""
    q = int_div(a, b)
    return F.when((a < 0) & (q.cast(WIDE) * b != a), q - 1).otherwise(q)


def exact_remainder_split(shifts: DataFrame, takings: DataFrame, settings: PoolSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Hours-based split in which each pool row's payouts add up exactly to the pool.

    Each employee first gets the floor of the exact quota P x hours / total in
    cents; the cents left over go one each to the largest fractional parts, ties to
    the smaller name. People with the same hours have the same quota, so quotas are
    worked out and ordered once per distinct hours of a venue-day. Only people with
    equal fractions are ranked by name. Identical pool rows are split once and the
    result repeated.
    """
    hours = employee_daily_hours(stage_shifts(shifts))
    pools = tip_pool(takings, settings).groupBy(*DAY_KEYS, "total_tip_pool").agg(F.count(F.lit(1)).alias("copies"))
    # Counting shifts as well keeps this side's plan equal to the employee-day side, so that both share one shuffle.
    levels = hours.groupBy(*DAY_KEYS, "hours_worked").agg(F.count(F.lit(1)).alias("people"), F.sum("shift_count").alias("_shifts"))
    levels = levels.where(F.col("_shifts") > 0).drop("_shifts")
    staff = levels.groupBy(*DAY_KEYS).agg(F.sum(F.col("hours_worked") * F.col("people")).cast("decimal(20,4)").alias("total_hours_all_staff"))
    cents = (F.col("total_tip_pool") * 100).cast(WIDE)
    big_w = (F.col("total_hours_all_staff") * 10000).cast(WIDE)
    product = (cents * (F.col("hours_worked") * 10000).cast(WIDE)).cast(WIDE)
    quotas = levels.join(staff.join(pools, list(DAY_KEYS)), list(DAY_KEYS)).withColumn("floor_cents", _floor_div(product, big_w))
    quotas = quotas.withColumn("remainder", (product - F.col("floor_cents").cast(WIDE) * big_w).cast(WIDE))
    pool = [*DAY_KEYS, "total_tip_pool"]
    group = Window.partitionBy(*pool)
    # The running count includes everyone with the same fraction.
    upto = F.sum("people").over(group.orderBy(F.col("remainder").desc()))
    places = cents.cast("long") - F.sum(F.col("floor_cents") * F.col("people")).over(group)
    quotas = quotas.withColumns({"upto": upto, "places": places, "tied": F.sum("people").over(Window.partitionBy(*pool, "remainder"))})
    split = hours.drop("shift_count").join(
        quotas.select(*pool, "hours_worked", "total_hours_all_staff", "copies", "floor_cents", "remainder",
                      (F.col("places") - F.col("upto") + F.col("tied")).alias("places")),
        [*DAY_KEYS, "hours_worked"],
    )
    place = F.row_number().over(Window.partitionBy(*pool, "remainder").orderBy("employee_name"))
    paid = F.col("floor_cents") + (F.col("place") <= F.col("places")).cast("long")
    return split.withColumn("place", place).select(
        "venue_id", "shift_date", "employee_name", "hours_worked", "total_hours_all_staff",
        "total_tip_pool", cents_to_money(paid).alias("total_payout"),
        F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("_copy"),
    ).drop("_copy")


# Pool weight per role for the role-weighted split; roles not listed weigh 1.
ROLE_WEIGHTS = {
    "bartender": Decimal("1.25"),
    "server": Decimal("1.00"),
    "barback": Decimal("0.75"),
    "runner": Decimal("0.75"),
    "busser": Decimal("0.75"),
    "host": Decimal("0.50"),
    "cook": Decimal("0.50"),
}
DEFAULT_ROLE_WEIGHT = Decimal("1.00")


def _weight_of(role: Column, weights: dict[str, Decimal]) -> Column:
    table = F.create_map(*[x for k, v in weights.items() for x in (F.lit(k), F.lit(v).cast("decimal(6,2)"))])
    return F.coalesce(F.try_element_at(table, F.lower(F.trim(role))), F.lit(DEFAULT_ROLE_WEIGHT).cast("decimal(6,2)"))


def role_weighted_split(
    shifts: DataFrame,
    takings: DataFrame,
    roster: DataFrame,
    weights: dict[str, Decimal] | None = None,
    settings: PoolSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Split each pool by hours times the employee's role weight.

    An employee's role comes from their venue roster, matched on the stripped
    name; with several entries the highest weight counts, and people missing from
    the roster weigh as servers. Shares are rounded half away from zero from the
    exact weighted product, as in the hours-only split.
    """
    weights = ROLE_WEIGHTS if weights is None else weights
    entries = roster_entries(roster).select(
        "venue_id", "employee_name", F.lower(F.trim("role")).alias("role"), _weight_of(F.col("role"), weights).alias("w")
    )
    per_person = entries.groupBy("venue_id", "employee_name").agg(
        F.max_by("role", F.struct("w", "role")).alias("role"), F.max("w").alias("role_weight")
    )
    hours = employee_daily_hours(stage_shifts(shifts)).join(per_person, ["venue_id", "employee_name"], "left").select(
        *EMPLOYEE_DAY_KEYS,
        "hours_worked",
        "shift_count",
        F.coalesce("role", F.lit("server")).alias("role"),
        F.coalesce("role_weight", _weight_of(F.lit("server"), weights)).alias("role_weight"),
    ).withColumn("weighted_hours", (F.col("hours_worked") * F.col("role_weight")).cast("decimal(26,6)"))
    paired = hours.join(
        _venue_days(hours, tip_pool(takings, settings), "weighted_hours", "total_weighted_hours"), list(DAY_KEYS), "inner"
    )
    cents = (F.col("total_tip_pool") * 100).cast(WIDE)
    w = (F.col("weighted_hours") * 1_000_000).cast(WIDE)
    big_w = (F.col("total_weighted_hours") * 1_000_000).cast(WIDE)
    return paired.select(
        "shift_date", "venue_id", "employee_name", "role", "role_weight", "hours_worked", "weighted_hours",
        F.col("total_weighted_hours").cast("decimal(26,6)").alias("total_weighted_hours"),
        "total_tip_pool",
        cents_to_money(round_ratio((cents * w).cast(WIDE), big_w)).alias("total_payout"),
    )
