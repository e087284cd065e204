"""Every job as a function of (spark, folder), where folder holds the raw tables as Parquet.

Read-only jobs return their DataFrame lazily. Jobs that write open a fresh
warehouse under the cluster's shared checkpoint folder, import the folder's raw
tables as the existing state, run, and return the written table read back.
Parameters a job needs but the folder cannot state are derived from the data:
the run date is the latest business date in the export lines, the batch time
is now (UTC), and the cut-off for late rows is 30 days before the latest load.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolwise.operators import audit, backfill, checks, diagnostics, payouts, payroll, reports, staffing, staging
from poolwise.plans import jobs, layers
from poolwise.plans.warehouse import Warehouse, shared_root
from poolwise.sources import exports, grid, roster
from poolwise.sources.tables import Tables

LATE_CUTOFF_LOOKBACK = dt.timedelta(days=30)
BACKFILL_DAYS = 7


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def _payouts(t: Tables) -> DataFrame:
    return payouts.employee_payouts(t.shift_entries, t.daily_takings)


def _relations(t: Tables) -> dict[str, DataFrame]:
    return {
        "staged_shifts": staging.stage_shifts(t.shift_entries),
        "staged_tips": staging.stage_tips(t.daily_takings),
        "staged_audit_log": staging.stage_audit_log(t.clockout_log),
        "employee_payouts": _payouts(t),
    }


def run_date_of(t: Tables) -> dt.date:
    """The latest business date stated by any conforming export line."""
    return jobs.latest_export_date(t.shift_csv, t.tip_csv)


def late_cutoff_of(t: Tables) -> dt.datetime:
    """30 days before the latest load time in the shift and takings tables."""
    latest = t.shift_entries.select("loaded_at").unionByName(t.daily_takings.select("loaded_at")).agg(F.max("loaded_at")).first()[0]
    return latest - LATE_CUTOFF_LOOKBACK


RAW = ("shift_entries", "daily_takings", "clockout_log")


def open_workspace(spark: SparkSession, folder: str, label: str, tables: tuple[str, ...] = RAW) -> Warehouse:
    """A fresh warehouse holding the folder's rows of `tables` (the job's existing state)."""
    wh = Warehouse.open(spark, shared_root(spark, "poolwise-runs", f"{label}-{uuid.uuid4().hex[:12]}"))
    t = _t(spark, folder)
    for name in tables:
        wh.append(name, getattr(t, name))
    return wh


# Staging, hours and payouts.

def staged_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_shifts(_t(spark, folder).shift_entries)


def staged_tips(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_tips(_t(spark, folder).daily_takings)


def tip_pool(spark: SparkSession, folder: str) -> DataFrame:
    return staging.tip_pool(_t(spark, folder).daily_takings)


def staged_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_audit_log(_t(spark, folder).clockout_log)


def employee_daily_hours(spark: SparkSession, folder: str) -> DataFrame:
    return payouts.employee_daily_hours(staged_shifts(spark, folder))


def daily_staff_hours(spark: SparkSession, folder: str) -> DataFrame:
    return payouts.daily_staff_hours(staged_shifts(spark, folder))


def employee_payouts(spark: SparkSession, folder: str) -> DataFrame:
    return _payouts(_t(spark, folder))


def payout_report(spark: SparkSession, folder: str) -> DataFrame:
    return payouts.payout_report(employee_payouts(spark, folder))


def exact_remainder_payouts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return payouts.exact_remainder_split(t.shift_entries, t.daily_takings)


def role_weighted_payouts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return payouts.role_weighted_split(t.shift_entries, t.daily_takings, t.staff_roster)


# Audit.

def early_clockouts(spark: SparkSession, folder: str) -> DataFrame:
    return audit.early_clockouts(_t(spark, folder).shift_entries)


def audit_rerun_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return audit.audit_rerun_duplicates(_t(spark, folder).clockout_log)


def audit_summary_by_employee(spark: SparkSession, folder: str) -> DataFrame:
    return audit.audit_summary_by_employee(_t(spark, folder).clockout_log)


def audit_with_payouts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return audit.audit_with_payouts(t.clockout_log, _payouts(t))


def reconcile_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Early clock-outs that only the shifts or only the audit log know."""
    t = _t(spark, folder)
    return audit.reconcile_log(t.shift_entries, t.clockout_log)


# Checks.

def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_not_null(_relations(_t(spark, folder)))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_unique(_relations(_t(spark, folder)))


def check_grain(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_grain(employee_payouts(spark, folder))


def check_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return checks.check_reconciliation(staging.tip_pool(t.daily_takings), _payouts(t))


def check_suite(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return checks.check_suite(_relations(t), staging.tip_pool(t.daily_takings))


# Diagnostics.

def component_total_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.component_total_mismatch(employee_payouts(spark, folder))


def orphan_dates(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return diagnostics.orphan_dates(t.shift_entries, t.daily_takings)


def duplicate_shift_rows(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.duplicate_shift_rows(_t(spark, folder).shift_entries)


def overlapping_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.overlapping_shifts(_t(spark, folder).shift_entries)


def duplicate_takings_days(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.duplicate_takings_days(_t(spark, folder).daily_takings)


def negative_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.negative_amounts(_t(spark, folder).daily_takings)


def roster_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.roster_conflicts(_t(spark, folder).staff_roster)


def hour_formula_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.hour_formula_gaps(_t(spark, folder).shift_entries)


def open_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.open_shifts(_t(spark, folder).shift_entries)


def hours_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.hours_conflicts(_t(spark, folder).shift_entries)


def overnight_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.overnight_shifts(_t(spark, folder).shift_entries)


def late_loaded_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return diagnostics.late_loaded_rows(t.shift_entries, t.daily_takings)


def name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.name_variants(_t(spark, folder).shift_entries)


def unrostered_shift_workers(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return diagnostics.unrostered_shift_workers(t.shift_entries, t.staff_roster)


# Reports.

def hourly_staffing(spark: SparkSession, folder: str) -> DataFrame:
    """Staff on the clock in every venue and hour, to plan rosters."""
    return staffing.hourly_staffing(_t(spark, folder).shift_entries)


def venue_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.venue_daily_summary(_payouts(t), staging.tip_pool(t.daily_takings))


def employee_monthly_payouts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.employee_monthly_payouts(employee_payouts(spark, folder))


def employee_weekly_hours(spark: SparkSession, folder: str) -> DataFrame:
    return reports.employee_weekly_hours(employee_daily_hours(spark, folder))


def tip_rate_by_venue_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.tip_rate_by_venue_month(staged_tips(spark, folder))


def top_earners_by_venue_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_earners_by_venue_month(employee_monthly_payouts(spark, folder))


def employee_tip_rate(spark: SparkSession, folder: str) -> DataFrame:
    return reports.employee_tip_rate(employee_monthly_payouts(spark, folder))


def approx_staff_per_venue_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_staff_per_venue_month(_t(spark, folder).shift_entries)


def payout_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.payout_quantiles(employee_payouts(spark, folder))


def payout_corrections(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.payout_corrections(t.shift_entries, t.daily_takings, late_cutoff_of(t))


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.load_counts(t.shift_entries, t.daily_takings, t.clockout_log)


# Sources.

def csv_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return exports.conform_shift_lines(_t(spark, folder).shift_csv)


def csv_tips(spark: SparkSession, folder: str) -> DataFrame:
    return exports.conform_tip_lines(_t(spark, folder).tip_csv)


def rejected_shift_lines(spark: SparkSession, folder: str) -> DataFrame:
    return exports.rejected_shift_lines(_t(spark, folder).shift_csv)


def rejected_tip_lines(spark: SparkSession, folder: str) -> DataFrame:
    return exports.rejected_tip_lines(_t(spark, folder).tip_csv)


def csv_employees(spark: SparkSession, folder: str) -> DataFrame:
    return roster.conform_roster(_t(spark, folder).staff_roster)


def grid_records(spark: SparkSession, folder: str) -> DataFrame:
    return grid.grid_records(_t(spark, folder).sheet_grid)


def grid_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return grid.grid_shifts(_t(spark, folder).sheet_grid)


def grid_tips(spark: SparkSession, folder: str) -> DataFrame:
    return grid.grid_tips(_t(spark, folder).sheet_grid)


def rejected_grid_rows(spark: SparkSession, folder: str) -> DataFrame:
    return grid.rejected_grid_rows(_t(spark, folder).sheet_grid)


def grid_header_check(spark: SparkSession, folder: str) -> DataFrame:
    return grid.grid_header_check(_t(spark, folder).sheet_grid)


def shifts_for_date(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return exports.for_dates(exports.conform_shift_lines(t.shift_csv), [run_date_of(t)])


def tips_for_date(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return exports.for_dates(exports.conform_tip_lines(t.tip_csv), [run_date_of(t)])


def extract_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return jobs.extract_counts(t.shift_csv, t.tip_csv, run_date_of(t))


# Jobs that write.

def replace_shifts_date(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    wh = open_workspace(spark, folder, "replace-shifts", ("shift_entries",))
    jobs.replace_shift_dates(wh, jobs.extract_batch(wh, [run_date_of(t)], shift_lines=t.shift_csv), jobs.utc_now())
    return wh.table("shift_entries")


def replace_tips_date(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    wh = open_workspace(spark, folder, "replace-tips", ("daily_takings",))
    jobs.replace_tip_dates(wh, jobs.extract_batch(wh, [run_date_of(t)], tip_lines=t.tip_csv), jobs.utc_now())
    return wh.table("daily_takings")


def capture_audit_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    wh = open_workspace(spark, folder, "capture-audit", ("clockout_log",))
    batch = exports.for_dates(exports.conform_shift_lines(t.shift_csv), [run_date_of(t)])
    return wh.rows_of("clockout_log", jobs.capture_audit(wh, batch, jobs.utc_now()))


def append_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    wh = open_workspace(spark, folder, "append-audit", ("clockout_log",))
    batch = exports.for_dates(exports.conform_shift_lines(t.shift_csv), [run_date_of(t)])
    jobs.capture_audit(wh, batch, jobs.utc_now())
    return wh.table("clockout_log")


def idempotent_audit_append(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    wh = open_workspace(spark, folder, "idempotent-audit", ("clockout_log",))
    batch = exports.for_dates(exports.conform_shift_lines(t.shift_csv), [run_date_of(t)])
    jobs.append_new_events(wh, batch, jobs.utc_now())
    return wh.table("clockout_log")


def load_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    wh = open_workspace(spark, folder, "load-raw", ("shift_entries", "daily_takings"))
    return jobs.load_raw_tables(wh, t.shift_csv, t.tip_csv, run_date_of(t), jobs.utc_now())


def load_raw_tables_from_sheets(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    wh = open_workspace(spark, folder, "load-sheets", ("shift_entries", "daily_takings"))
    d = grid.grid_shifts(t.sheet_grid).agg(F.max("shift_date")).first()[0]
    return jobs.load_from_sheets(wh, t.sheet_grid, d, jobs.utc_now())


def load_and_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    wh = open_workspace(spark, folder, "load-audit")
    return jobs.load_and_audit(wh, t.shift_csv, t.tip_csv, run_date_of(t), jobs.utc_now())


def backfill_dates(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    wh = open_workspace(spark, folder, "backfill")
    last = run_date_of(t)
    dates = [last - dt.timedelta(days=i) for i in range(BACKFILL_DAYS)]
    return jobs.backfill(wh, t.shift_csv, t.tip_csv, dates, jobs.utc_now())


def build_payout_mart(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.build_payout_mart(open_workspace(spark, folder, "build-mart"))


def daily_run(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    wh = open_workspace(spark, folder, "daily-run")
    return jobs.daily_run(wh, t.shift_csv, t.tip_csv, run_date_of(t), jobs.utc_now(), fail_on_check=False)


# Payroll documents.

def _exported(frame: DataFrame, label: str, folder: str | None = None, *order: str) -> DataFrame:
    """Write a result to its own shared folder for other tools, and read it back.

    It can be split into a folder for each value of one column. Rows are then sorted by `order` in their files, so that a
    filter on these columns reads only a part of a file.
    """
    place = shared_root(frame.sparkSession, "poolwise-exports", f"{label}-{uuid.uuid4().hex[:12]}")
    if folder is None:
        frame.write.parquet(place)
    else:
        # Rebalanced rather than repartitioned, so that a large folder is written by several tasks.
        frame.hint("rebalance", folder).sortWithinPartitions(folder, *order).write.partitionBy(folder).parquet(place)
    return frame.sparkSession.read.schema(frame.schema).parquet(place).select(*frame.columns)


def venue_payout_register(spark: SparkSession, folder: str) -> DataFrame:
    """The payroll register, exported with a folder for each start of a pay period, and sorted by venue.

    Folders follow the calendar and not the number of venues, which would need one for each venue and period.
    """
    t = _t(spark, folder)
    return _exported(payroll.payout_register(_payouts(t), t.pay_periods), "register", "period_start", "venue_id")


def payout_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Every employee's daily pay, to settle disputes."""
    t = _t(spark, folder)
    return payroll.payout_statement(t.shift_entries, t.daily_takings)


def payout_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of the payout mart by venue, month and weekday, written for a dashboard."""
    t = _t(spark, folder)
    return _exported(payroll.payout_dashboard(_payouts(t), staging.tip_pool(t.daily_takings)), "dashboard")


def pay_period_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """What payroll owes each employee at every period close."""
    t = _t(spark, folder)
    return payroll.pay_period_settlement(t.shift_entries, t.daily_takings, t.pay_periods)


def pay_period_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """What still needs clearing up before each pay period closes."""
    t = _t(spark, folder)
    return payroll.pay_period_readiness(t.shift_entries, t.daily_takings, t.pay_periods)


def payout_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each daily payout, written as a table that can be read as of any date."""
    t = _t(spark, folder)
    wh = open_workspace(spark, folder, "payout-history", ())
    return jobs.write_payout_history(wh, t.shift_entries, t.daily_takings)


def role_weight_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly gains and losses under each venue's own role weights."""
    t = _t(spark, folder)
    return payroll.role_weight_impact(t.shift_entries, t.daily_takings, t.staff_roster, t.role_weights)


def backfill_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Venue-dates whose raw tables no longer match their sources."""
    t = _t(spark, folder)
    return backfill.backfill_candidates(t.shift_csv, t.tip_csv, t.sheet_grid, t.shift_entries, t.daily_takings)


def daily_run_all_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Load, audit and pay out every venue and date from the venue's own source."""
    t = _t(spark, folder)
    wh = open_workspace(spark, folder, "all-sources")
    return jobs.run_all_sources(wh, t.shift_csv, t.tip_csv, t.sheet_grid, jobs.utc_now(), fail_on_check=False)


def repair_changed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Reload, audit and pay out just the venue-dates whose raw tables no longer match their sources."""
    t = _t(spark, folder)
    wh = open_workspace(spark, folder, "repair")
    jobs.build_payout_mart(wh)
    return jobs.repair_changed_dates(wh, t.shift_csv, t.tip_csv, t.sheet_grid, jobs.utc_now())


def check_history(spark: SparkSession, folder: str) -> DataFrame:
    """All fifteen data checks per business date, kept so that later runs recheck only what changed."""
    wh = open_workspace(spark, folder, "check-history")
    jobs.build_payout_mart(wh)
    jobs.recheck_changed_dates(wh)
    return wh.table("check_history").drop("state")


def load_roster_files(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the employees of every venue with those of its roster file."""
    t = _t(spark, folder)
    return jobs.load_roster(open_workspace(spark, folder, "roster", ()), t.staff_roster, jobs.utc_now().date())


def publish_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the views and the mart, and list what a later session finds under their names."""
    wh = open_workspace(spark, folder, "layers")
    jobs.build_payout_mart(wh)
    found = layers.published_layers(spark.newSession(), wh)
    return spark.createDataFrame(found.collect(), found.schema)
