"""Reading export lines, rosters and spreadsheet grids. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from poolwise.schemas import ROSTER, SHEET_GRID, SHIFT_LINES, TIP_LINES
from poolwise.sources import exports, grid, roster


def _lines(spark, rows):
    full = [("venue=1/shifts.csv", 1, i + 2, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, SHIFT_LINES)


def test_clock_layouts_read_the_same(spark):
    rows = [(" 2024-03-07 ", "Ana", c, None, None, None) for c in ("2024-03-07 09:05:00", "2024-03-07 09:05", "3/7/2024 9:05")]
    got = exports.conform_shift_lines(_lines(spark, rows)).collect()
    assert {r.clock_in for r in got} == {dt.datetime(2024, 3, 7, 9, 5)}
    assert {r.shift_date for r in got} == {dt.date(2024, 3, 7)}


def test_bad_clock_out_is_null_but_bad_clock_in_rejects(spark):
    rows = [
        ("2024-3-7", "Ana", "2024-03-07 09:00", "junk", "eight", "Yes"),
        ("2024-03-07", "Bo", "25:00", "2024-03-07 12:00", "8.0", "t"),
        ("2024-02-30", None, "2024-03-07 09:00", None, None, None),
        ("n/a", "Cy", "2024-03-07 09:00:60", None, " 7.75 ", " y "),
    ]
    lines = _lines(spark, rows)
    ok = exports.conform_shift_lines(lines).collect()
    assert [(r.employee_name, r.clock_out, r.hours_worked, r.is_mid_shift_clockout) for r in ok] == [("Ana", None, None, True)]
    bad = sorted((r.line_no, r.bad_fields) for r in exports.rejected_shift_lines(lines).collect())
    assert bad == [(3, ["clock_in"]), (4, ["shift_date", "employee_name"]), (5, ["shift_date", "clock_in"])]


def test_flags(spark):
    words = ["TRUE", " y ", "1", "Yes", "t", "on", "1.0", "", None, "N"]
    rows = [("2024-03-07", f"E{i}", "2024-03-07 09:00", None, None, w) for i, w in enumerate(words)]
    got = {r.employee_name: r.is_mid_shift_clockout for r in exports.conform_shift_lines(_lines(spark, rows)).collect()}
    assert [got[f"E{i}"] for i in range(len(words))] == [True, True, True, True, False, False, False, False, False, False]


def test_tip_lines(spark):
    rows = [
        ("venue=2/tips.csv", 2, 2, "2024-03-07", "12.345", "NaN", None),
        ("venue=2/tips.csv", 2, 3, "2024-03-08", "1,250.00", "5", "5"),
        ("venue=2/tips.csv", 2, 4, "2024-03-09", " 980 ", "n/a", "-3.005"),
        ("venue=2/tips.csv", 2, 5, "2024-03-10", "$980.00", None, None),
    ]
    lines = spark.createDataFrame(rows, TIP_LINES)
    ok = exports.conform_tip_lines(lines).collect()
    assert [(str(r.gross_sales), str(r.cash_tips), str(r.credit_tips)) for r in ok] == [("12.35", "0.00", "0.00")]
    bad = sorted((r.line_no, r.bad_fields) for r in exports.rejected_tip_lines(lines).collect())
    assert bad == [(3, ["gross_sales"]), (4, ["cash_tips"]), (5, ["gross_sales"])]


def test_roster_defaults_and_rejects(spark):
    rows = [(1, "Ana", None, None), (1, " bo ", "Bartender", "off"), (1, "Cy", "host", ""), (1, None, "host", "yes"), (1, "Di", "runner", "maybe")]
    got = roster.conform_roster(spark.createDataFrame(rows, ROSTER)).collect()
    assert [(r.employee_name, r.role, r.is_active) for r in got] == [("Ana", "server", True), (" bo ", "Bartender", False)]


def _grid(spark, header, rows, tab="Shifts"):
    data = [(9, "S" * 44, tab, 0, header)] + [(9, "S" * 44, tab, i + 1, r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, SHEET_GRID)


def test_grid_binds_by_name_last_duplicate_wins(spark):
    header = [" employee_name", "shift_date", "hours_worked", "clock_in", "hours_worked", "notes"]
    rows = [["Ana", "2024-03-07", "1", "2024-03-07 09:00", "6.5"], ["Bo", "2024-03-07", "1", "3/7/2024 9:00"], []]
    g = _grid(spark, header, rows)
    records = {(r.row_no, r.field): r.value for r in grid.grid_records(g).collect()}
    assert records[(1, "hours_worked")] == "6.5" and records[(2, "hours_worked")] == "" and records[(3, "employee_name")] == ""
    assert len(records) == 3 * 5
    shifts = {r.row_no: r for r in grid.grid_shifts(g).collect()}
    assert shifts[1].hours_worked == Decimal("6.5000") and shifts[2].hours_worked is None and shifts[2].clock_out is None
    assert [(r.row_no, r.bad_fields) for r in grid.rejected_grid_rows(g).collect()] == [(3, ["shift_date", "clock_in"])]


def test_grid_bad_clock_out_rejects(spark):
    header = ["shift_date", "employee_name", "clock_in", "clock_out"]
    g = _grid(spark, header, [["2024-03-07", "Ana", "2024-03-07 09:00", "9.30am"]])
    assert grid.grid_shifts(g).count() == 0
    assert grid.rejected_grid_rows(g).first().bad_fields == ["clock_out"]


def test_grid_tips_and_header_check(spark):
    header = ["shift_date", "gross_sales", "credit_tips", "credit_tips"] + [f"x{i}" for i in range(24)]
    rows = [["2024-03-07", " 100.005 ", "abc"], ["2024-03-08", "10", "1", "abc"]]
    g = _grid(spark, header, rows, tab="DailyTips")
    tips = grid.grid_tips(g).collect()
    assert [(str(r.gross_sales), str(r.cash_tips), str(r.credit_tips)) for r in tips] == [("100.01", "0.00", "0.00")]
    assert [(r.row_no, r.bad_fields) for r in grid.rejected_grid_rows(g).collect()] == [(2, ["credit_tips"])]
    check = grid.grid_header_check(g).first()
    assert (check.missing, check.repeated, check.cut_cells) == ([], ["credit_tips"], 2)


def test_read_export_files_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="exports-")
    os.makedirs(os.path.join(folder, "venue=12"))
    with open(os.path.join(folder, "venue=12", "shifts_2024-03-07.csv"), "w") as fh:
        fh.write("employee_name,shift_date,clock_in,clock_out,hours_worked\n")
        fh.write('"Ana, Jr.",2024-03-07,2024-03-07 09:00,,6\n')
        fh.write("Bo,2024-03-07,3/7/2024 9:00,2024-03-07 15:00,\n")
    lines = exports.read_export_files(spark, os.path.join(folder, "venue=*", "*.csv"), "shifts")
    got = sorted((r.file_name, r.venue_id, r.line_no, r.employee_name, r.clock_out, r.hours_worked, r.is_mid_shift_clockout) for r in lines.collect())
    assert got == [
        ("venue=12/shifts_2024-03-07.csv", 12, 2, "Ana, Jr.", None, "6", None),
        ("venue=12/shifts_2024-03-07.csv", 12, 3, "Bo", "2024-03-07 15:00", None, None),
    ]
    assert exports.conform_shift_lines(lines).count() == 2


def test_read_export_files_of_any_width(spark):
    folder = tempfile.mkdtemp(prefix="exports-")
    os.makedirs(os.path.join(folder, "venue=13"))
    spare = ",".join(f"extra{i}" for i in range(37))
    with open(os.path.join(folder, "venue=13", "wide.csv"), "w") as fh:
        fh.write(f"{spare},employee_name,shift_date,clock_in\n")
        fh.write("," * 37 + '"Ana\nMaria ""A""",2024-03-07,2024-03-07 09:00\n')
    with open(os.path.join(folder, "venue=13", "narrow.csv"), "w") as fh:
        fh.write("shift_date,clock_in,employee_name\n2024-03-08,2024-03-08 10:00,Bo\n")
    lines = exports.read_export_files(spark, os.path.join(folder, "venue=*", "*.csv"), "shifts")
    got = sorted((r.file_name, r.line_no, r.employee_name, r.shift_date, r.clock_in) for r in lines.collect())
    assert got == [
        ("venue=13/narrow.csv", 2, "Bo", "2024-03-08", "2024-03-08 10:00"),
        ("venue=13/wide.csv", 2, 'Ana\nMaria "A"', "2024-03-07", "2024-03-07 09:00"),
    ]


def test_read_roster_files(spark):
    folder = tempfile.mkdtemp(prefix="rosters-")
    os.makedirs(os.path.join(folder, "venue=14"))
    with open(os.path.join(folder, "venue=14", "roster.csv"), "w") as fh:
        fh.write("is_active,employee_name\nyes,Ana\n,Bo\n")
    lines = exports.read_export_files(spark, os.path.join(folder, "venue=*", "*.csv"), "roster")
    assert sorted(map(tuple, lines.collect()), key=str) == [(14, "Ana", None, "yes"), (14, "Bo", None, None)]


def test_rows_without_a_header_are_refused_and_a_missing_header_cell_is_no_name(spark):
    data = [
        (1, "A" * 44, "Shifts", 1, ["2024-03-07", "Ana", "2024-03-07 09:00"]),
        (2, "B" * 44, "Shifts", 0, ["shift_date", None, "employee_name", "clock_in"]),
        (2, "B" * 44, "Shifts", 1, ["2024-03-07", "x", "Bo", "2024-03-07 09:00"]),
    ]
    g = spark.createDataFrame(data, SHEET_GRID)
    assert [(r.venue_id, r.bad_fields) for r in grid.rejected_grid_rows(g).collect()] == [
        (1, ["shift_date", "employee_name", "clock_in"])
    ]
    assert [r.employee_name for r in grid.grid_shifts(g).collect()] == ["Bo"]
