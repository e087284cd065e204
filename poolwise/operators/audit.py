"""Early clock-out audit: classify shifts, build snapshots, and analyse the audit log.

Audit hours differ from pay hours on purpose: they come from exact seconds, not
whole minutes, so a 7:59:45 shift pays 7.98 hours but audits as 8.00.
An audit event is identified by venue, stripped name, date, both clocks and the
hours, with NULL equal to NULL; grouping on those columns treats NULLs as equal,
and joins on them use null-safe equality.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poolwise.functions.arithmetic import audit_hours as elapsed_audit_hours
from poolwise.functions.arithmetic import month_start, ntz_literal
from poolwise.functions.text import strip_unicode
from poolwise.settings import DEFAULT_SETTINGS, PoolSettings

EVENT_KEYS = ("venue_id", "employee_name", "shift_date", "clock_in", "clock_out", "hours_at_snapshot")
AUDIT_COLUMNS = (
    "audit_id", "venue_id", "employee_name", "shift_date", "snapshot_timestamp", "clock_in",
    "clock_out", "hours_at_snapshot", "event_type", "loaded_at",
)


def audit_hours() -> Column:
    """Stated hours; else 0 with no clock-out; else exact elapsed seconds / 3600 to 2 places."""
    return F.coalesce(
        F.col("hours_worked"),
        F.when(F.col("clock_out").isNull(), F.lit(0)).otherwise(elapsed_audit_hours("clock_in", "clock_out")),
    ).cast("decimal(10,4)")


def early_reason(settings: PoolSettings = DEFAULT_SETTINGS) -> Column:
    """'flagged' for a flagged shift, 'short' for a completed one under the expected
    hours and above 0, else NULL. A NULL flag is false."""
    hours = audit_hours()
    short = F.col("clock_out").isNotNull() & (hours > 0) & (hours < F.lit(settings.expected_shift_hours))
    return F.when(F.coalesce(F.col("is_mid_shift_clockout"), F.lit(False)), F.lit("flagged")).when(short, F.lit("short"))


def early_clockouts(shifts: DataFrame, settings: PoolSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every shift row (repeats kept) that counts as an early clock-out, with audit hours and reason."""
    return shifts.select(
        "shift_date", "venue_id", strip_unicode("employee_name").alias("employee_name"),
        "clock_in", "clock_out", audit_hours().alias("audit_hours"), early_reason(settings).alias("reason"),
    ).where(F.col("reason").isNotNull())


def audit_snapshots(
    shifts: DataFrame,
    batch_time: dt.datetime | Column,
    audit_id: Column | None = None,
    settings: PoolSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Audit log rows for the early clock-outs among `shifts` (typed shift rows).

    One row per qualifying shift, per shift and not per day. The batch time fills
    both snapshot_timestamp and loaded_at. The id defaults to a random UUID per
    row; Spark seeds it per partition, so a retried task regenerates the same ids.
    `audit_id` can compute another one from all columns of `shifts`.
    """
    when = batch_time if isinstance(batch_time, Column) else ntz_literal(batch_time)
    rows = shifts.select(
        "venue_id", strip_unicode("employee_name").alias("employee_name"), "shift_date",
        "clock_in", "clock_out", "hours_worked", "is_mid_shift_clockout",
        *([] if audit_id is None else [audit_id.alias("audit_id")]),
    ).where(early_reason(settings).isNotNull())
    return rows.select(
        (F.uuid() if audit_id is None else F.col("audit_id")).alias("audit_id"),
        "venue_id", "employee_name", "shift_date",
        when.alias("snapshot_timestamp"),
        "clock_in", "clock_out",
        audit_hours().alias("hours_at_snapshot"),
        F.lit(settings.audit_event_type).alias("event_type"),
        when.alias("loaded_at"),
    )


def named_uuid(name: Column) -> Column:
    """A UUID that follows from a name: the same name always gets the same one."""
    digest = F.md5(name)
    return F.concat_ws(
        "-", F.substring(digest, 1, 8), F.substring(digest, 9, 4), F.concat(F.lit("3"), F.substring(digest, 14, 3)),
        F.substring(digest, 17, 4), F.substring(digest, 21, 12),
    )


def event_id() -> Column:
    """A name-based UUID of the audit event: the same event always gets the same id."""
    parts = [
        F.col("venue_id").cast("string"),
        F.col("employee_name"),
        F.col("shift_date").cast("string"),
        F.col("clock_in").cast("string"),
        F.coalesce(F.col("clock_out").cast("string"), F.lit("-")),
        F.col("hours_at_snapshot").cast("string"),
    ]
    return named_uuid(F.concat_ws("\u001f", *parts))


def _null_safe_on(left: DataFrame, right: DataFrame, keys: tuple[str, ...]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def new_events(snapshots: DataFrame, log: DataFrame) -> DataFrame:
    """Snapshot rows for events not yet in `log`, one per distinct event, with event ids.

    The log side is first cut to the snapshot dates, which prunes the audit table's
    date partitions before the anti join.
    """
    dates = snapshots.select("shift_date").distinct()
    logged = stage_events(log.join(dates, "shift_date", "left_semi")).select(*EVENT_KEYS).distinct()
    fresh = snapshots.dropDuplicates(list(EVENT_KEYS))
    return (
        fresh.join(logged, _null_safe_on(fresh, logged, EVENT_KEYS), "left_anti")
        .withColumn("audit_id", event_id())
        .select(*AUDIT_COLUMNS)
    )


def stage_events(log: DataFrame) -> DataFrame:
    """Audit log rows with the stripped name that identifies their event."""
    return log.withColumn("employee_name", strip_unicode("employee_name"))


def audit_rerun_duplicates(log: DataFrame) -> DataFrame:
    """Events logged more than once, with distinct ids, rows and first and last snapshot."""
    return stage_events(log).groupBy(*EVENT_KEYS).agg(
        F.count_distinct("audit_id").alias("copies"),
        F.count(F.lit(1)).alias("log_rows"),
        F.min("snapshot_timestamp").alias("first_snapshot"),
        F.max("snapshot_timestamp").alias("last_snapshot"),
    ).where(F.col("log_rows") > 1)


def audit_summary_by_employee(log: DataFrame) -> DataFrame:
    """Distinct early clock-out events, log rows and event hours per employee and month."""
    events = stage_events(log).groupBy(*EVENT_KEYS).agg(F.count(F.lit(1)).alias("rows"))
    return events.groupBy("venue_id", "employee_name", month_start("shift_date").alias("month")).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("rows").cast("long").alias("log_rows"),
        F.sum("hours_at_snapshot").cast("decimal(20,4)").alias("event_hours"),
    )


def audit_with_payouts(log: DataFrame, payouts: DataFrame) -> DataFrame:
    """Each distinct logged event beside that day's payout rows of the same employee."""
    events = stage_events(log).select(*EVENT_KEYS).distinct()
    paid = payouts.select(
        "venue_id", "shift_date", "employee_name",
        F.col("hours_worked").alias("day_hours"), "total_payout",
    )
    return events.join(paid, ["venue_id", "shift_date", "employee_name"], "left").select(
        "venue_id", "shift_date", "employee_name", "clock_in", "clock_out", "hours_at_snapshot",
        "day_hours", "total_payout",
    )


def reconcile_log(shifts: DataFrame, log: DataFrame, settings: PoolSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Early clock-outs that were never logged ('unlogged'), and logged ones that no shift supports ('unsupported').

    Repeats on either side count once. `corrected` tells whether the other side knows a shift with the same start in
    another form. Both sides meet in one aggregate, so each table is read once.
    """
    start = ["venue_id", "employee_name", "shift_date", "clock_in"]
    event = [*start, "clock_out", "hours"]
    worked = shifts.select(
        *start, "clock_out", audit_hours().alias("hours"), early_reason(settings).isNotNull().alias("early"),
        F.lit(True).alias("worked"), F.lit(False).alias("logged"),
    )
    logged = log.select(
        *start, "clock_out", F.col("hours_at_snapshot").alias("hours"), F.lit(False).alias("early"),
        F.lit(False).alias("worked"), F.lit(True).alias("logged"),
    )
    sides = [F.bool_or(side).alias(side) for side in ("early", "worked", "logged")]
    events = stage_events(worked.unionByName(logged)).groupBy(*event).agg(*sides)
    same_start = Window.partitionBy(*start)
    known = events.withColumns({name: F.bool_or(side).over(same_start) for name, side in (("in_shifts", "worked"), ("in_log", "logged"))})
    return known.where(F.col("early") != F.col("logged")).select(
        *event,
        F.when(F.col("early"), F.lit("unlogged")).otherwise(F.lit("unsupported")).alias("status"),
        F.when(F.col("early"), F.col("in_log")).otherwise(F.col("in_shifts")).alias("corrected"),
    )
