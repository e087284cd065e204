"""Command-line entry for scheduled runs, e.g. with spark-submit.

    spark-submit -m poolwise.plans.main daily    --warehouse ROOT SOURCES [--date D]
    spark-submit -m poolwise.plans.main backfill --warehouse ROOT SOURCES --dates D1,D2
    spark-submit -m poolwise.plans.main load     --warehouse ROOT SOURCES [--date D]
    spark-submit -m poolwise.plans.main audit    --warehouse ROOT SOURCES [--date D]
    spark-submit -m poolwise.plans.main repair   --warehouse ROOT SOURCES
    spark-submit -m poolwise.plans.main counts   SOURCES [--date D]
    spark-submit -m poolwise.plans.main roster   --warehouse ROOT --roster P
    spark-submit -m poolwise.plans.main build-mart --warehouse ROOT
    spark-submit -m poolwise.plans.main history  --warehouse ROOT
    spark-submit -m poolwise.plans.main checks   --warehouse ROOT [--tolerance 0.02]
    spark-submit -m poolwise.plans.main statement --warehouse ROOT --venue N --employee NAME --month 2025-03

SOURCES are --shift-lines P --tip-lines P for export files, --sheets P for spreadsheet exports, or all three; a venue with
a spreadsheet is read from there. Export lines and rosters are read from a Parquet table, or from CSV files when the path
ends in `.csv` (a glob such as `exports/venue=*/shifts_*.csv`); sheets are a Parquet table of their rows. The date is
yesterday unless given. A statement lists one person's pay by day, also for days that earned nothing. The process exits with status 1 when a data check fails.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolwise.operators.checks import DataCheckFailed, raise_on_failures
from poolwise.operators.payroll import payout_statement
from poolwise.plans import jobs
from poolwise.plans.warehouse import Warehouse
from poolwise.schemas import ROSTER, SHEET_GRID, SHIFT_LINES, TIP_LINES
from poolwise.sources.exports import read_export_files

SCHEMAS = {"shifts": SHIFT_LINES, "tips": TIP_LINES, "roster": ROSTER, "sheets": SHEET_GRID}
WITH_SOURCES = ("daily", "backfill", "load", "audit", "repair", "counts")


def _rows(spark: SparkSession, path: str | None, kind: str) -> DataFrame | None:
    """The table or files at a path; without one, nothing, or no export lines."""
    if path is None:
        return None if kind == "sheets" else spark.createDataFrame([], SCHEMAS[kind])
    if path.endswith(".csv"):
        return read_export_files(spark, path, kind)
    return spark.read.parquet(path).select(*SCHEMAS[kind].fieldNames())


def _dates(text: str) -> list[dt.date]:
    return [dt.date.fromisoformat(day) for day in text.split(",") if day]


def _month(text: str) -> dt.date:
    return dt.date.fromisoformat(f"{text}-01")


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="poolwise", description="Tip-pool payroll jobs")
    sub = p.add_subparsers(dest="command", required=True)
    for name in (*WITH_SOURCES, "roster", "build-mart", "history", "checks", "statement"):
        c = sub.add_parser(name)
        if name != "counts":
            c.add_argument("--warehouse", required=True)
        if name in WITH_SOURCES:
            for source in ("--shift-lines", "--tip-lines", "--sheets"):
                c.add_argument(source)
        if name == "roster":
            c.add_argument("--roster", required=True)
        if name == "backfill":
            c.add_argument("--dates", required=True, type=_dates)
        if name == "statement":
            c.add_argument("--venue", required=True, type=int)
            c.add_argument("--employee", required=True)
            c.add_argument("--month", required=True, type=_month)
        c.add_argument("--date", type=dt.date.fromisoformat, default=None)
        c.add_argument("--batch-time", type=dt.datetime.fromisoformat, default=None)
        c.add_argument("--tolerance", type=Decimal, default=Decimal("0.02"))
    return p


def run(spark: SparkSession, argv: list[str]) -> DataFrame:
    """Run one command; returns its result rows (counts or check rows)."""
    p = parser()
    args = p.parse_args(argv)
    day = args.date or (dt.date.today() - dt.timedelta(days=1))
    when = args.batch_time or jobs.utc_now()
    sources = ()
    if args.command in WITH_SOURCES:
        if not (args.shift_lines or args.tip_lines or args.sheets):
            p.error("name at least one source")
        sources = (_rows(spark, args.shift_lines, "shifts"), _rows(spark, args.tip_lines, "tips"))
        sheets = _rows(spark, args.sheets, "sheets")
    if args.command == "counts":
        return jobs.extract_counts(*sources, day, sheets)
    wh = Warehouse.open(spark, args.warehouse)
    if args.command == "build-mart":
        return jobs.build_payout_mart(wh)
    if args.command == "history":
        return jobs.write_payout_history(wh, wh.table("shift_entries"), wh.table("daily_takings"))
    if args.command == "statement":
        # Pay depends on nothing outside the venue and day, so every scan can skip the rest.
        days = (F.col("venue_id") == args.venue) & F.col("shift_date").between(F.lit(args.month), F.last_day(F.lit(args.month)))
        statement = payout_statement(wh.table("shift_entries").where(days), wh.table("daily_takings").where(days))
        return statement.where(F.col("employee_name") == args.employee).orderBy("shift_date")
    if args.command == "checks":
        rows = jobs.run_checks(wh, args.tolerance).collect()
        raise_on_failures(rows)
        return spark.createDataFrame(rows)
    if args.command == "roster":
        return jobs.load_roster(wh, _rows(spark, args.roster, "roster"), day)
    if args.command == "daily":
        return jobs.daily_run(wh, *sources, day, when, args.tolerance, resume=True, sheets=sheets)
    if args.command == "backfill":
        return jobs.backfill(wh, *sources, args.dates, when, sheets=sheets)
    if args.command == "repair":
        return jobs.repair_changed_dates(wh, *sources, sheets, when)
    if args.command == "audit":
        return wh.rows_of("clockout_log", jobs.capture_audit(wh, jobs.extract_batch(wh, [day], *sources, sheets).shifts, when))
    return jobs.load_and_audit(wh, *sources, day, when, sheets=sheets)


def main(argv: list[str] | None = None) -> int:
    spark = SparkSession.builder.appName("poolwise").getOrCreate()
    try:
        run(spark, sys.argv[1:] if argv is None else argv).show(100, truncate=False)
    except DataCheckFailed as failed:
        print(failed, file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
