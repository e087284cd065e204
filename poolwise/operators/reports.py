"""Roll-ups of the payout mart and the takings table for payroll and managers.

All are grouped aggregates (partial aggregation before each shuffle). Top-k per
group uses a row_number filter, which Spark plans with a partial window group
limit, so each task keeps at most k rows per group before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poolwise.functions.arithmetic import month_start, ntz_literal, week_start
from poolwise.operators.payouts import payouts_by_version
from poolwise.operators.staging import stage_shifts
from poolwise.settings import DEFAULT_SETTINGS, PoolSettings


def venue_daily_summary(payouts: DataFrame, pools: DataFrame) -> DataFrame:
    """One line per venue-day of the mart: staff, hours, pool, amount paid and drift."""
    paid = payouts.groupBy("venue_id", "shift_date").agg(
        F.count_distinct("employee_name").alias("staff"),
        F.max("total_hours_all_staff").alias("staff_hours"),
        F.sum("total_payout").cast("decimal(20,2)").alias("paid"),
    )
    pool = pools.groupBy("venue_id", "shift_date").agg(F.sum("total_tip_pool").cast("decimal(20,2)").alias("pool"))
    return paid.join(pool, ["venue_id", "shift_date"], "inner").select(
        "venue_id", "shift_date", "staff", "staff_hours", "pool", "paid",
        (F.col("pool") - F.col("paid")).cast("decimal(20,2)").alias("drift"),
    )


def employee_monthly_payouts(payouts: DataFrame) -> DataFrame:
    """Hours and payout per employee and calendar month, with the number of paid days."""
    return payouts.groupBy("venue_id", "employee_name", month_start("shift_date").alias("month")).agg(
        F.count_distinct("shift_date").alias("days"),
        F.sum("hours_worked").cast("decimal(20,4)").alias("hours"),
        F.sum("total_payout").cast("decimal(20,2)").alias("total_payout"),
    )


def employee_weekly_hours(daily_hours: DataFrame) -> DataFrame:
    """Payable hours, shifts and days per employee and week starting Monday."""
    return daily_hours.groupBy("venue_id", "employee_name", week_start("shift_date").alias("week_start")).agg(
        F.sum("hours_worked").cast("decimal(20,4)").alias("hours"),
        F.sum("shift_count").cast("long").alias("shifts"),
        F.count(F.lit(1)).alias("days"),
    )


def tip_rate_by_venue_month(staged_tips: DataFrame) -> DataFrame:
    """Monthly sales, voluntary tips, auto-gratuity and tip rate per venue."""
    agg = staged_tips.groupBy("venue_id", month_start("shift_date").alias("month")).agg(
        F.count(F.lit(1)).alias("takings_rows"),
        F.sum("gross_sales").cast("decimal(20,2)").alias("sales"),
        F.sum(F.col("cash_tips") + F.col("credit_tips")).cast("decimal(20,2)").alias("tips"),
        F.sum("auto_gratuity_amount").cast("decimal(20,2)").alias("auto_gratuity"),
    )
    rate = F.when(F.col("sales") != 0, F.col("tips").cast("double") / F.col("sales").cast("double"))
    return agg.withColumn("tip_rate", rate)


def top_earners_by_venue_month(monthly: DataFrame, k: int = 5) -> DataFrame:
    """The k largest monthly payouts per venue and month; ties to the smaller name."""
    order = Window.partitionBy("venue_id", "month").orderBy(F.col("total_payout").desc(), F.col("employee_name").asc())
    return monthly.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "venue_id", "month", F.col("rank").cast("int").alias("rank"), "employee_name",
        "hours", "total_payout",
    )


def employee_tip_rate(monthly: DataFrame) -> DataFrame:
    """Monthly payout per payable hour; NULL for zero hours."""
    rate = F.when(F.col("hours") != 0, F.col("total_payout").cast("double") / F.col("hours").cast("double"))
    return monthly.select("venue_id", "employee_name", "month", "hours", "total_payout", rate.alias("payout_per_hour"))


def approx_staff_per_venue_month(shifts: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Estimated distinct staff with payable shifts per venue and month.

    The sketch keeps small groups exactly and is within 5 % for large ones. It is merged across partitions, so a
    venue with a third of all rows still aggregates in parallel.
    """
    # The sketch skips empty strings, which count as a name here.
    sketch = F.hll_sketch_agg(F.concat(F.lit("="), "employee_name"), log2_buckets)
    return stage_shifts(shifts).groupBy("venue_id", month_start("shift_date").alias("month")).agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("staff_estimate")
    )


def payout_quantiles(payouts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of daily payouts per venue and month.

    percentile_approx keeps a mergeable quantile summary per group, with rank
    error at most 1/accuracy of the group's row count.
    """
    q = F.percentile_approx("total_payout", [0.1, 0.5, 0.9], accuracy)
    return payouts.groupBy("venue_id", month_start("shift_date").alias("month")).agg(
        F.count(F.lit(1)).alias("payout_rows"), q.alias("q")
    ).select(
        "venue_id", "month", "payout_rows",
        F.col("q")[0].cast("decimal(14,2)").alias("p10"),
        F.col("q")[1].cast("decimal(14,2)").alias("p50"),
        F.col("q")[2].cast("decimal(14,2)").alias("p90"),
    )


def loaded_by(df: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Rows whose load time is unknown or not after the cut-off."""
    return df.where(F.col("loaded_at").isNull() | (F.col("loaded_at") <= ntz_literal(cutoff)))


def late_venue_days(shifts: DataFrame, takings: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Venue-days with any shift or takings row loaded after the cut-off."""
    late = F.col("loaded_at") > ntz_literal(cutoff)
    return (
        shifts.where(late).select("venue_id", "shift_date")
        .unionByName(takings.where(late).select("venue_id", "shift_date"))
        .distinct()
    )


def payout_corrections(
    shifts: DataFrame, takings: DataFrame, cutoff: dt.datetime, settings: PoolSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Per employee-day payout totals before and after the rows loaded since `cutoff`.

    Pools are per venue-day, so only venue-days with a late row can change. Their rows are split in both versions in one
    pass, which keeps the work proportional to the late data.
    """
    days = ["venue_id", "shift_date"]
    touched = late_venue_days(shifts, takings, cutoff)

    def versions(rows: DataFrame) -> DataFrame:
        late = F.coalesce(F.col("loaded_at") > ntz_literal(cutoff), F.lit(False))
        parts = F.when(late, F.array(F.lit("after"))).otherwise(F.array(F.lit("before"), F.lit("after")))
        others = [name for name in rows.columns if name != "loaded_at"]
        return rows.join(touched, days, "left_semi").select(*others, F.explode(parts).alias("loaded_at"))

    def total(version: str) -> Column:
        return F.sum(F.when(F.col("version") == version, F.col("total_payout"))).cast("decimal(20,2)").alias(f"{version}_total")

    both = payouts_by_version(versions(shifts), versions(takings), settings).groupBy(*days, "employee_name").agg(
        total("before"), total("after")
    )
    change = (F.coalesce("after_total", F.lit(0)) - F.coalesce("before_total", F.lit(0))).cast("decimal(20,2)")
    return both.where(~F.col("before_total").eqNullSafe(F.col("after_total"))).withColumn("change", change)


def load_counts(shifts: DataFrame, takings: DataFrame, log: DataFrame) -> DataFrame:
    """Rows per venue and business date in each raw table, 0 where a table has none.

    The three tables are unioned with an indicator per source and counted in one
    aggregate, so there is one shuffle (after partial aggregation) and no join.
    """
    def tagged(df: DataFrame, source: str) -> DataFrame:
        return df.select("venue_id", "shift_date", F.lit(source).alias("source"))

    rows = tagged(shifts, "shift").unionByName(tagged(takings, "takings")).unionByName(tagged(log, "audit"))
    return rows.groupBy("venue_id", "shift_date").agg(
        F.count_if(F.col("source") == "shift").alias("shift_rows"),
        F.count_if(F.col("source") == "takings").alias("takings_rows"),
        F.count_if(F.col("source") == "audit").alias("audit_rows"),
    )
