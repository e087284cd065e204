"""The command-line entry runs the scheduled jobs against a warehouse root."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from poolwise.operators.checks import DataCheckFailed
from poolwise.plans.main import run
from poolwise.plans.warehouse import shared_root
from poolwise.schemas import ROSTER, SHEET_GRID, SHIFT_LINES, TIP_LINES


def _sources(spark, root: str) -> dict[str, list[str]]:
    """Made-up export lines of venue 1 and a spreadsheet of venue 2."""
    tables = {
        "--shift-lines": ([("s.csv", 1, 2, "2025-03-02", "Ana", "2025-03-02 10:00", "2025-03-02 13:00", None, None)], SHIFT_LINES),
        "--tip-lines": ([("t.csv", 1, 2, "2025-03-02", "100", "5", None)], TIP_LINES),
        "--sheets": ([
            (2, "B" * 44, "Shifts", 0, ["shift_date", "employee_name", "clock_in", "clock_out"]),
            (2, "B" * 44, "Shifts", 1, ["2025-03-02", "Ola", "2025-03-02 10:00", "2025-03-02 19:00"]),
            (2, "B" * 44, "DailyTips", 0, ["shift_date", "gross_sales"]),
            (2, "B" * 44, "DailyTips", 1, ["2025-03-02", "200"]),
        ], SHEET_GRID),
    }
    for option, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{option[2:]}")
    return {option: [option, f"{root}/{option[2:]}"] for option in tables}


def test_every_command_takes_either_source(spark):
    root = shared_root(spark, "tests", "cli-" + uuid.uuid4().hex)
    sources, place = _sources(spark, root), ["--warehouse", f"{root}/warehouse"]
    files, sheets, day = sources["--shift-lines"] + sources["--tip-lines"], sources["--sheets"], ["--date", "2025-03-02"]

    def result(*argv: str) -> list[tuple]:
        return sorted(map(tuple, run(spark, list(argv)).collect()))

    assert result("counts", *files, *day) == [(1, 1, 1)]
    assert result("counts", *sheets, *day) == [(2, 1, 1)]
    assert result("load", *place, *files, *day) == [(1, 1, 1, 1)]
    assert [r[3] for r in result("daily", *place, *files, *sheets, *day)] == [0] * 15
    assert {(r[1], r[2]) for r in result("build-mart", *place)} == {(1, "Ana"), (2, "Ola")}
    statement = run(spark, ["statement", *place, "--venue", "1", "--employee", "Ana", "--month", "2025-03"]).collect()
    assert [(r["shift_date"], r["hours_worked"], r["total_tip_pool"], r["total_payout"]) for r in statement] == [
        (dt.date(2025, 3, 2), 3, 24, 24)
    ]
    assert result("statement", *place, "--venue", "2", "--employee", "Ana", "--month", "2025-03") == []
    assert result("statement", *place, "--venue", "1", "--employee", "Ana", "--month", "2025-02") == []
    assert [r[2] for r in result("audit", *place, *files, *sheets, *day)] == ["Ana"]
    assert result("backfill", *place, *sheets, "--dates", "2025-03-01,2025-03-02") == [
        (2, dt.date(2025, 3, 1), 0, 0, 0), (2, dt.date(2025, 3, 2), 1, 1, 0)
    ]
    assert result("repair", *place, *files, *sheets) == []
    spark.createDataFrame([(1, "Ana", "cook", "yes")], ROSTER).write.parquet(f"{root}/roster")
    assert result("roster", *place, "--roster", f"{root}/roster") == [(1, 1, 1, 1, 0)]


def test_a_failing_check_fails_the_command(spark):
    root = shared_root(spark, "tests", "cli-" + uuid.uuid4().hex)
    sources, place = _sources(spark, root), ["--warehouse", f"{root}/warehouse"]
    spark.createDataFrame([("t.csv", 1, 3, "2025-03-02", "90", None, None)], TIP_LINES).write.mode("append").parquet(f"{root}/tip-lines")
    with pytest.raises(DataCheckFailed):
        run(spark, ["daily", *place, *sources["--shift-lines"], *sources["--tip-lines"], "--date", "2025-03-02"])
    with pytest.raises(DataCheckFailed):
        run(spark, ["checks", *place])
