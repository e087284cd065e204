"""Staged relations: the cleaned raw tables every downstream job reads.

Each is a projection (and for shifts a filter) of one raw table, so it runs in
the scan's codegen stage; names are stripped, NULL defaults filled and derived
amounts computed in exact decimal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolwise.functions.arithmetic import pay_hours
from poolwise.functions.text import strip_unicode
from poolwise.settings import DEFAULT_SETTINGS, PoolSettings



def zero_money() -> F.Column:
    return F.lit(0).cast("decimal(14,2)")


def payable_hours() -> F.Column:
    """Stated hours win; else whole minutes / 60 to 2 places; else 0 with no clock-out."""
    return F.coalesce(
        F.col("hours_worked"),
        F.when(F.col("clock_out").isNotNull(), pay_hours("clock_in", "clock_out")).otherwise(F.lit(0)),
    ).cast("decimal(10,4)")


def stage_shifts(shifts: DataFrame) -> DataFrame:
    """Payable shifts: stripped names, resolved hours, NULL flag as false, hours above 0 only.

    Rows are dropped per shift, before any summing, so a zero or negative shift
    neither adds hours nor counts. Repeated rows are kept.
    """
    return shifts.select(
        "shift_date",
        "venue_id",
        strip_unicode("employee_name").alias("employee_name"),
        "clock_in",
        "clock_out",
        payable_hours().alias("hours_worked"),
        F.coalesce(F.col("is_mid_shift_clockout"), F.lit(False)).alias("is_mid_shift_clockout"),
        "loaded_at",
    ).where(F.col("hours_worked") > 0)


def _pool_columns(settings: PoolSettings) -> list[F.Column]:
    rate = F.lit(settings.auto_gratuity_rate)
    cash = F.coalesce(F.col("cash_tips"), zero_money())
    credit = F.coalesce(F.col("credit_tips"), zero_money())
    exact_gratuity = F.col("gross_sales") * rate
    return [
        cash.alias("cash_tips"),
        credit.alias("credit_tips"),
        F.round(exact_gratuity, 2).cast("decimal(14,2)").alias("auto_gratuity_amount"),
        F.round(exact_gratuity + cash + credit, 2).cast("decimal(14,2)").alias("total_tip_pool"),
    ]


def stage_tips(takings: DataFrame, settings: PoolSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every takings row with NULL tips as 0, the auto-gratuity and the total pool.

    The pool adds the unrounded gratuity to the tips and rounds once; decimal
    rounding is half away from zero. Repeats and corrections are all kept.
    """
    return takings.select(
        "shift_date", "venue_id", "gross_sales", *_pool_columns(settings), "loaded_at"
    )


def tip_pool(takings: DataFrame, settings: PoolSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The pool relation used for proration: staged takings without their load time."""
    return stage_tips(takings, settings).drop("loaded_at")


def stage_audit_log(log: DataFrame) -> DataFrame:
    """The audit log with stripped employee names; everything else as stored."""
    return log.withColumn("employee_name", strip_unicode("employee_name"))
