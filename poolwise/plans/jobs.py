"""Entry points: load business dates into the raw tables, capture audits, build the mart, check it.

Each job extracts its dates once: the conformed batch is written to the
warehouse's staging area and every later step reads that copy. Loads touch only
the venues and dates they are about, and leave in the load log what they wrote
and a fingerprint of the source rows. From it, later runs tell which venues have
changed files, and jobs report their counts.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolwise.functions.arithmetic import ntz_literal
from poolwise.operators.audit import audit_snapshots, new_events
from poolwise.operators.backfill import backfill_candidates
from poolwise.operators.checks import DEFAULT_TOLERANCE, SUITE, DataCheckFailed, checks_by_date, raise_on_failures
from poolwise.operators.payouts import employee_payouts
from poolwise.operators.payroll import payout_history
from poolwise.operators.staging import stage_audit_log, stage_shifts, stage_tips, tip_pool
from poolwise.plans.layers import publish_views
from poolwise.plans.warehouse import RUN_LOG, Warehouse, fingerprint
from poolwise.settings import DEFAULT_SETTINGS, PoolSettings
from poolwise.sources.exports import for_dates, stated_dates
from poolwise.sources.extract import LINES, SHEETS, SHIFT_COLUMNS, TAKINGS_COLUMNS, accepted, read_rows, source_venues
from poolwise.sources.roster import read_roster_lines

def utc_now() -> dt.datetime:
    """The current UTC time as a naive datetime, truncated to microseconds."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def latest_export_date(shift_lines: DataFrame, tip_lines: DataFrame) -> dt.date | None:
    """The latest business date any conforming export line states (one scalar)."""
    return stated_dates(shift_lines, tip_lines).agg(F.max("shift_date")).first()[0]


@dataclass
class Batch:
    """One extract of the sources for some business dates: every source is parsed once and kept in typed form.

    `venues` has venue_id and source ('sheets' or 'csv') of every venue that the sources are about.
    """

    dates: list[dt.date]
    shifts: DataFrame | None
    tips: DataFrame | None
    venues: DataFrame

    def days(self, rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
        """Each venue on each of the batch's dates, with a fingerprint of its rows there."""
        seen = rows.groupBy("venue_id", F.col("shift_date").alias("day")).agg(fingerprint(*columns).alias("fingerprint"))
        days = F.array(*[F.lit(d) for d in self.dates]).cast("array<date>")
        every = self.venues.select("venue_id", "source", F.explode(days).alias("day"))
        return every.join(seen, ["venue_id", "day"], "left").withColumn("fingerprint", F.coalesce("fingerprint", F.lit("0")))


def quarantine(wh: Warehouse, refused: DataFrame, source: str, venues: DataFrame, run_date: dt.date) -> str:
    """Record the refused lines of one source under the run's date, in place of earlier ones of its venues."""
    fresh = refused.select("source", "file_name", "line_no", "venue_id", "bad_fields", F.lit(run_date).alias("run_date"))
    covered = venues.select("venue_id", F.lit(run_date).alias("day"), F.lit(source).alias("source"))
    return wh.load("quarantine", fresh, covered, part=source)


def extract_batch(
    wh: Warehouse,
    dates: list[dt.date] | None,
    shift_lines: DataFrame | None = None,
    tip_lines: DataFrame | None = None,
    sheets: DataFrame | None = None,
) -> Batch:
    """Parse the given sources once, before any write, and quarantine what they refuse.

    Without `dates`, all dates that the sources hold are taken. Refused rows may have no readable date, so all of them
    are recorded under the last date. Export lines of venues with a spreadsheet are left out.
    """
    given = {"shifts": shift_lines, "takings": tip_lines}
    staged = {
        kind: wh.stage(read_rows(kind, lines, sheets), f"{kind}_rows")
        for kind, lines in given.items() if lines is not None or sheets is not None
    }
    typed = {kind: accepted(rows) for kind, rows in staged.items()}
    if dates is None:
        dates = sorted({row[0] for rows in typed.values() for row in rows.select("shift_date").distinct().collect()})
    venues = wh.stage(source_venues(sheets, *(staged[kind] for kind, lines in given.items() if lines is not None)), "venues")
    refused = None
    for rows in staged.values():
        bad = rows.where(F.size("bad_fields") > 0)
        refused = bad if refused is None else refused.unionByName(bad, allowMissingColumns=True)
    run_date = max(dates, default=utc_now().date())
    read = {LINES[kind]: "csv" for kind, lines in given.items() if lines is not None} | ({SHEETS: "sheets"} if sheets is not None else {})
    for source, kept_in in read.items():
        quarantine(wh, refused.where(F.col("source") == source), source, venues.where(F.col("source") == kept_in), run_date)
    batch = {kind: for_dates(rows, dates) for kind, rows in typed.items()}
    return Batch(dates, batch.get("shifts"), batch.get("takings"), venues)


def shift_rows(typed_shifts: DataFrame, batch_time: dt.datetime) -> DataFrame:
    """Typed shift rows as raw-table rows loaded at `batch_time`."""
    return typed_shifts.select(*SHIFT_COLUMNS, ntz_literal(batch_time).alias("loaded_at"))


def takings_rows(typed_tips: DataFrame, batch_time: dt.datetime) -> DataFrame:
    """Typed takings rows as raw-table rows loaded at `batch_time`."""
    return typed_tips.select(*TAKINGS_COLUMNS, ntz_literal(batch_time).alias("loaded_at"))


def _counts(wh: Warehouse, keys: dict[str, str], loads: dict[str, str], *more: Column) -> DataFrame:
    """Rows that each named load wrote, by columns of the load log (its column -> the name in the result)."""
    counted = [
        F.sum(F.when(F.col("load_id") == load_id, F.col("rows")).otherwise(0)).alias(name) for name, load_id in loads.items()
    ]
    by = [F.col(column).alias(name) for column, name in keys.items()]
    return wh.loads(*loads.values()).groupBy(*by).agg(*more, *counted)


VENUE, VENUE_DAY = {"venue_id": "venue_id"}, {"venue_id": "venue_id", "day": "shift_date"}


def _only(rows: DataFrame, days: DataFrame | None, date: str = "shift_date") -> DataFrame:
    """Rows of the given venues and days, or all."""
    return rows if days is None else rows.join(days.select("venue_id", F.col("day").alias(date)), ["venue_id", date], "left_semi")


def replace_shift_dates(wh: Warehouse, batch: Batch, batch_time: dt.datetime, days: DataFrame | None = None) -> str:
    """Replace the batch's dates in the shift table, for the batch's venues, with its rows; returns the load's id.

    With `days` (venue_id, day), only those are replaced.
    """
    covered = _only(batch.days(batch.shifts, SHIFT_COLUMNS), days, "day")
    return wh.load("shift_entries", shift_rows(_only(batch.shifts, days), batch_time), covered)


def replace_tip_dates(wh: Warehouse, batch: Batch, batch_time: dt.datetime, days: DataFrame | None = None) -> str:
    """Replace the batch's dates in the takings table like `replace_shift_dates`."""
    covered = _only(batch.days(batch.tips, TAKINGS_COLUMNS), days, "day")
    return wh.load("daily_takings", takings_rows(_only(batch.tips, days), batch_time), covered)


def capture_audit(
    wh: Warehouse, typed_shifts: DataFrame, batch_time: dt.datetime, settings: PoolSettings = DEFAULT_SETTINGS,
    covered: DataFrame | None = None,
) -> str:
    """Append one audit row per early clock-out among `typed_shifts`; returns the load's id.

    Nothing is de-duplicated: a re-run logs events again. `covered` (venue_id, day, fingerprint) notes which source rows
    have been audited, also where none of them was early.
    """
    return wh.load("clockout_log", audit_snapshots(typed_shifts, batch_time, settings=settings), covered, replaces=False)


def append_new_events(wh: Warehouse, typed_shifts: DataFrame, batch_time: dt.datetime, settings: PoolSettings = DEFAULT_SETTINGS) -> str:
    """Append only events not yet logged, with ids derived from the event; safe to re-run."""
    return wh.load("clockout_log", new_events(audit_snapshots(typed_shifts, batch_time, settings=settings), wh.table("clockout_log")))


def load_raw_tables(wh: Warehouse, shift_lines: DataFrame, tip_lines: DataFrame, run_date: dt.date, batch_time: dt.datetime) -> DataFrame:
    """Replace `run_date` of every export venue in both raw tables; counts per venue."""
    batch = extract_batch(wh, [run_date], shift_lines, tip_lines)
    loads = {"shifts_loaded": replace_shift_dates(wh, batch, batch_time), "tips_loaded": replace_tip_dates(wh, batch, batch_time)}
    return _counts(wh, VENUE, loads)


def load_and_audit(wh: Warehouse, shift_lines: DataFrame, tip_lines: DataFrame, run_date: dt.date, batch_time: dt.datetime,
                   settings: PoolSettings = DEFAULT_SETTINGS, sheets: DataFrame | None = None) -> DataFrame:
    """One extract feeds the raw-table load and the audit append; counts per venue."""
    return backfill(wh, shift_lines, tip_lines, [run_date], batch_time, settings, sheets).drop("shift_date")


def load_and_audit_batch(
    wh: Warehouse, batch: Batch, batch_time: dt.datetime, settings: PoolSettings = DEFAULT_SETTINGS, days: DataFrame | None = None
) -> dict[str, str]:
    """Load and audit a batch, or only some of its venues and days; returns the loads by what they count."""
    return {
        "shifts_loaded": replace_shift_dates(wh, batch, batch_time, days),
        "tips_loaded": replace_tip_dates(wh, batch, batch_time, days),
        "audits_appended": capture_audit(
            wh, _only(batch.shifts, days), batch_time, settings, _only(batch.days(batch.shifts, SHIFT_COLUMNS), days, "day")
        ),
    }


def backfill(wh: Warehouse, shift_lines: DataFrame, tip_lines: DataFrame, dates: list[dt.date], batch_time: dt.datetime,
             settings: PoolSettings = DEFAULT_SETTINGS, sheets: DataFrame | None = None) -> DataFrame:
    """Load and audit a list of dates in one job; counts per venue and date.

    All dates are replaced in one load per table, and a requested
    date with no lines is cleared. Re-running after a stop rebuilds the same raw
    tables; audit rows of re-run dates are appended again, as a fresh run would.
    Venues with rows in `sheets` are read from there.
    """
    batch = extract_batch(wh, sorted(set(dates)), shift_lines, tip_lines, sheets)
    return _counts(wh, VENUE_DAY, load_and_audit_batch(wh, batch, batch_time, settings))


def run_all_sources(
    wh: Warehouse,
    shift_lines: DataFrame,
    tip_lines: DataFrame,
    sheets: DataFrame,
    batch_time: dt.datetime,
    dates: list[dt.date] | None = None,
    tolerance: Decimal = DEFAULT_TOLERANCE,
    fail_on_check: bool = True,
    settings: PoolSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Load, audit and pay out every venue from its own source, then run all checks.

    Takes all dates that the sources hold unless `dates` names some. Returns what each venue and date brought and what
    it pays. The mart is published before the checks, whose failures fail the run.
    """
    batch = extract_batch(wh, dates, shift_lines, tip_lines, sheets)
    loaded = _counts(wh, VENUE_DAY, load_and_audit_batch(wh, batch, batch_time, settings), F.max("source").alias("source"))
    paid = build_payout_mart(wh, settings).groupBy("venue_id", "shift_date").agg(
        F.count("*").alias("payout_rows"), F.sum("total_payout").alias("paid")
    )
    failures = run_checks(wh, tolerance, settings).collect()
    if fail_on_check:
        raise_on_failures(failures)
    return loaded.join(paid, ["venue_id", "shift_date"], "left").select(
        *loaded.columns, F.coalesce("payout_rows", F.lit(0)).alias("payout_rows"),
        F.coalesce("paid", F.lit(0)).cast("decimal(20,2)").alias("paid"),
    )


def load_roster(wh: Warehouse, roster_lines: DataFrame, run_date: dt.date) -> DataFrame:
    """Replace the employees of every venue that sent roster lines, and quarantine refused lines; counts per venue."""
    lines = wh.stage(read_roster_lines(roster_lines), "roster_lines")
    fits = F.size("bad_fields") == 0
    refused = lines.where(~fits).select(
        F.lit("staff_roster").alias("source"), F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("int").alias("line_no"), "venue_id", "bad_fields",
    )
    quarantine(wh, refused, "staff_roster", lines.select("venue_id").distinct(), run_date)
    others = wh.table("employees").join(lines.select("venue_id").distinct(), "venue_id", "left_anti")
    employees = others.unionByName(lines.where(fits).drop("bad_fields"))
    wh.rebuild("employees", wh.stage(employees, "employees"))
    return lines.groupBy("venue_id").agg(
        F.count("*").alias("lines_read"), F.count_if(fits).alias("employees_loaded"),
        F.count_if(fits & F.col("is_active")).alias("active_loaded"), F.count_if(~fits).alias("lines_rejected"),
    )


def extract_counts(
    shift_lines: DataFrame | None, tip_lines: DataFrame | None, run_date: dt.date, sheets: DataFrame | None = None
) -> DataFrame:
    """Rows each venue's source yields for a date, without writing anything."""
    venues = source_venues(sheets, shift_lines, tip_lines).select("venue_id")
    counted = venues
    for name, kind, lines in (("shifts_extracted", "shifts", shift_lines), ("tips_extracted", "takings", tip_lines)):
        rows = for_dates(accepted(read_rows(kind, lines, sheets)), [run_date])
        counted = counted.join(rows.groupBy("venue_id").agg(F.count("*").alias(name)), "venue_id", "left")
    return counted.select("venue_id", *(F.coalesce(name, F.lit(0)).alias(name) for name in ("shifts_extracted", "tips_extracted")))


def load_from_sheets(wh: Warehouse, grid: DataFrame, run_date: dt.date, batch_time: dt.datetime) -> DataFrame:
    """Replace `run_date` in both raw tables from spreadsheet exports, per sheet venue.

    A venue whose sheet has any refused data row, on any date, is blocked and
    keeps its rows; the others are replaced, an empty batch clearing the date.
    """
    batch = extract_batch(wh, [run_date], sheets=grid)
    refused = wh.table("quarantine").where((F.col("source") == SHEETS) & (F.col("run_date") == F.lit(run_date)))
    blocked = refused.select("venue_id", F.lit(True).alias("blocked")).distinct()
    status = wh.stage(
        batch.venues.join(blocked, "venue_id", "left").select("venue_id", F.col("blocked").isNull().alias("loaded")),
        "sheet_venues",
    )
    free = status.where("loaded").select("venue_id", F.lit(run_date).alias("day"))
    loads = {
        "shifts_loaded": replace_shift_dates(wh, batch, batch_time, free),
        "tips_loaded": replace_tip_dates(wh, batch, batch_time, free),
    }
    counts = status.join(_counts(wh, VENUE, loads), "venue_id", "left")
    return counts.select("venue_id", "loaded", *(F.coalesce(name, F.lit(0)).alias(name) for name in loads))


def repair_changed_dates(
    wh: Warehouse, shift_lines: DataFrame, tip_lines: DataFrame, sheets: DataFrame | None, batch_time: dt.datetime,
    candidates: DataFrame | None = None, settings: PoolSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Reload, audit and pay out only the venues and dates whose raw rows no longer match their source.

    `candidates` are those of `backfill_candidates`, which is run if none are given. Where the source has no row left,
    the tables stay as they are, so history whose files are gone survives. Returns what each repaired venue and date
    brought and what it paid before and after. A second run repairs nothing.
    """
    if candidates is None:
        candidates = backfill_candidates(shift_lines, tip_lines, sheets, wh.table("shift_entries"), wh.table("daily_takings"))
    wanted = wh.stage(candidates.select("venue_id", F.col("shift_date").alias("day")).distinct(), "candidates")
    dates = [row[0] for row in wanted.select("day").distinct().orderBy("day").collect()]
    batch = extract_batch(wh, dates, shift_lines, tip_lines, sheets)
    held = batch.shifts.select("venue_id", "shift_date").unionByName(batch.tips.select("venue_id", "shift_date")).distinct()
    days = wh.stage(wanted.join(held.withColumnRenamed("shift_date", "day"), ["venue_id", "day"], "left_semi"), "repaired")

    def paid(name: str) -> DataFrame:
        rows = employee_payouts(*(_only(wh.table(t).where(F.col("shift_date").isin(dates)), days) for t in ("shift_entries", "daily_takings")), settings, by_day=True)
        return rows.groupBy("venue_id", "shift_date").agg(F.sum("total_payout").cast("decimal(20,2)").alias(name))

    before = wh.stage(paid("paid_before"), "paid_before")
    loads = load_and_audit_batch(wh, batch, batch_time, settings, days)
    refresh_mart_days(wh, days, settings)
    nothing = F.lit(0).cast("decimal(20,2)")
    result = _counts(wh, VENUE_DAY, loads).join(before, ["venue_id", "shift_date"], "left")
    result = result.join(paid("paid_after"), ["venue_id", "shift_date"], "left")
    return result.select(
        "venue_id", "shift_date", *loads, *(F.coalesce(name, nothing).alias(name) for name in ("paid_before", "paid_after"))
    )


def staged_relations(wh: Warehouse, settings: PoolSettings = DEFAULT_SETTINGS) -> dict[str, DataFrame]:
    """The staged relations over the warehouse tables, and the published mart."""
    return {
        "staged_shifts": stage_shifts(wh.table("shift_entries")),
        "staged_tips": stage_tips(wh.table("daily_takings"), settings),
        "staged_audit_log": stage_audit_log(wh.table("clockout_log")),
        "employee_payouts": wh.table("payout_mart"),
    }


def build_payout_mart(wh: Warehouse, settings: PoolSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Publish the views and rebuild the payout mart in full from the raw tables."""
    publish_views(wh, settings)
    wh.rebuild("payout_mart", employee_payouts(wh.table("shift_entries"), wh.table("daily_takings"), settings, by_day=True))
    return wh.table("payout_mart")


def write_payout_history(wh: Warehouse, shifts: DataFrame, takings: DataFrame) -> DataFrame:
    """Keep every version of each daily payout in a table; `payroll.payouts_known_on` reads it as of any date."""
    wh.rebuild("payout_history", payout_history(shifts, takings))
    return wh.table("payout_history")


def refresh_mart_dates(wh: Warehouse, dates: list[dt.date], settings: PoolSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Rebuild the mart's rows for `dates` only (every venue of them); other dates stay as published."""
    dates = sorted(set(dates))
    on_dates = F.col("shift_date").isin(dates)
    fresh = employee_payouts(wh.table("shift_entries").where(on_dates), wh.table("daily_takings").where(on_dates), settings, by_day=True)
    wh.replace_dates("payout_mart", fresh, dates)
    return wh.table("payout_mart")


def refresh_mart_days(wh: Warehouse, days: DataFrame, settings: PoolSettings = DEFAULT_SETTINGS) -> None:
    """Rebuild the mart's rows of some venues and days (venue_id, day); everything else stays as published."""
    dates = [row[0] for row in days.select("day").distinct().orderBy("day").collect()]
    on_dates = F.col("shift_date").isin(dates)
    fresh = employee_payouts(*(_only(wh.table(t).where(on_dates), days) for t in ("shift_entries", "daily_takings")), settings, by_day=True)
    others = wh.table("payout_mart").where(on_dates).join(
        days.select("venue_id", F.col("day").alias("shift_date")), ["venue_id", "shift_date"], "left_anti"
    )
    wh.replace_dates("payout_mart", others.unionByName(fresh), dates)


def run_checks(wh: Warehouse, tolerance: Decimal = DEFAULT_TOLERANCE, settings: PoolSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The fifteen checks over the raw tables' staged views and the published mart.

    Results are kept per business date. Only dates with a load since their last check are read again, and the results of
    all dates are added up.
    """
    recheck_changed_dates(wh, tolerance, settings)
    suite = wh.spark.createDataFrame([(i, *check) for i, check in enumerate(SUITE)], "place int, check string, relation string, columns string")
    found = wh.table("check_history").groupBy("check", "relation", "columns").agg(F.sum("failures").alias("failures"))
    return suite.join(found, ["check", "relation", "columns"], "left").orderBy("place").select(
        "check", "relation", "columns", F.coalesce("failures", F.lit(0)).alias("failures")
    )


def recheck_changed_dates(wh: Warehouse, tolerance: Decimal = DEFAULT_TOLERANCE, settings: PoolSettings = DEFAULT_SETTINGS) -> list[dt.date]:
    """Check every business date whose raw rows or audit log changed since its last check; returns those dates."""
    rules = f"{tolerance}:{settings.auto_gratuity_rate}"
    loads = wh.table("load_log").where(F.col("relation").isin("shift_entries", "daily_takings", "clockout_log"))
    now = loads.groupBy(F.col("day").alias("shift_date")).agg(
        F.concat_ws(":", F.lit(rules), F.count_distinct("load_id").cast("string"), F.max("load_id")).alias("now")
    )
    checked = wh.table("check_history").select("shift_date", "state").distinct()
    due = now.join(checked, "shift_date", "left").where(~F.col("now").eqNullSafe(F.col("state"))).select("shift_date", "now")
    states = {row[0]: row[1] for row in due.collect()}
    if states:
        dates = sorted(states)
        on_dates = F.col("shift_date").isin(dates)
        relations = {name: rows.where(on_dates) for name, rows in staged_relations(wh, settings).items()}
        results = checks_by_date(relations, tip_pool(wh.table("daily_takings").where(on_dates), settings), tolerance)
        state = wh.spark.createDataFrame(list(states.items()), "shift_date date, state string")
        wh.replace_dates("check_history", results.join(F.broadcast(state), "shift_date"), dates)
    return sorted(states)


def record_step(wh: Warehouse, run_date: dt.date, batch_time: dt.datetime, step: str) -> None:
    """Note in the run log that `step` of the run (run_date, batch_time) finished, and on which raw rows."""
    row = [(run_date, batch_time, step, utc_now(), wh.state())]
    wh.append("run_log", wh.spark.createDataFrame(row, RUN_LOG))


def _changed_days(wh: Warehouse, batch: Batch) -> DataFrame:
    """Venues and days (venue_id, day) of a batch whose source rows are not those that were last loaded and audited."""
    changed = None
    for relation, rows, columns in (
        ("shift_entries", batch.shifts, SHIFT_COLUMNS), ("daily_takings", batch.tips, TAKINGS_COLUMNS),
        ("clockout_log", batch.shifts, SHIFT_COLUMNS),
    ):
        last = wh.last_loads(relation).withColumnRenamed("fingerprint", "loaded")
        days = batch.days(rows, columns).join(last, ["venue_id", "day"], "left")
        part = days.where(~F.col("fingerprint").eqNullSafe(F.col("loaded"))).select("venue_id", "day")
        changed = part if changed is None else changed.unionByName(part)
    return wh.stage(changed.distinct(), "changed_days")


def daily_run(
    wh: Warehouse,
    shift_lines: DataFrame,
    tip_lines: DataFrame,
    run_date: dt.date | None = None,
    batch_time: dt.datetime | None = None,
    tolerance: Decimal = DEFAULT_TOLERANCE,
    fail_on_check: bool = True,
    resume: bool = False,
    settings: PoolSettings = DEFAULT_SETTINGS,
    sheets: DataFrame | None = None,
) -> DataFrame:
    """Load and audit a date (yesterday by default), rebuild the mart, run all checks.

    The mart is published before the checks; a failing check then fails the run
    (DataCheckFailed) without withdrawing it.

    With `resume`, the run does only what is still open, whatever stopped an earlier one. The load log tells which source
    rows each venue was last loaded and audited from: a venue whose files have changed since is loaded and audited
    again, and one whose files are the same is not. The mart is rebuilt if anything was loaded since it was last built.
    """
    run_date = run_date or (dt.date.today() - dt.timedelta(days=1))
    batch_time = batch_time or utc_now()
    record_step(wh, run_date, batch_time, "started")
    batch = extract_batch(wh, [run_date], shift_lines, tip_lines, sheets)
    days = _changed_days(wh, batch) if resume else None
    if days is None or not days.isEmpty():
        load_and_audit_batch(wh, batch, batch_time, settings, days)
        record_step(wh, run_date, batch_time, "load")
    built = wh.table("run_log").where("step = 'mart'").agg(F.max_by("state", "finished_at")).first()[0]
    if not resume or built != wh.state():
        build_payout_mart(wh, settings)
        record_step(wh, run_date, batch_time, "mart")
    rows = run_checks(wh, tolerance, settings).collect()
    if all(row.failures == 0 for row in rows):
        record_step(wh, run_date, batch_time, "checks")
    result = wh.spark.createDataFrame(rows, "check string, relation string, columns string, failures bigint")
    if fail_on_check:
        raise_on_failures(rows)
    return result
