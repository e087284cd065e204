"""Streaming jobs: restarts pick up only new arrivals and end equal to the batch results.

All rows are made up.
"""

from __future__ import annotations

import uuid
from collections import Counter

from poolwise.operators import audit, payouts
from poolwise.plans.warehouse import Warehouse, shared_root
from poolwise.schemas import SHIFT_LINES, TIP_LINES
from poolwise.sources.exports import conform_shift_lines
from poolwise.streaming.audit_capture import start_audit_capture
from poolwise.streaming.continuous_run import start_continuous_run


def _lines(spark, start, rows):
    return spark.createDataFrame([("venue=3/s.csv", 3, start + i, *r) for i, r in enumerate(rows)], SHIFT_LINES)


FIRST = [("2025-05-01", "Ana", "2025-05-01 10:00", "2025-05-01 14:00", None, None),
         ("2025-05-01", "Bo", "2025-05-01 10:00", "2025-05-01 19:00", None, "y"),
         ("bad", "Cy", "2025-05-01 10:00", None, None, None)]
SECOND = [("2025-05-02", "Ana", "2025-05-02 10:00", "2025-05-02 18:30", "6", None),
          ("2025-05-02", "Di", "2025-05-02 10:00", "2025-05-02 18:30", None, None)]


def _event(r):
    return (r.venue_id, r.employee_name, r.shift_date, r.clock_in, r.clock_out, r.hours_at_snapshot, r.event_type)


def test_audit_capture_resumes_without_relogging(spark):
    root = shared_root(spark, "tests", "stream-" + uuid.uuid4().hex)
    wh = Warehouse.open(spark, f"{root}/warehouse")
    _lines(spark, 2, FIRST).write.parquet(f"{root}/landing/a1")

    def run(checkpoint="ck"):
        start_audit_capture(wh, f"{root}/landing/*", f"{root}/{checkpoint}", files_per_batch=1).awaitTermination()

    run()
    assert wh.table("clockout_log").count() == 2
    _lines(spark, 10, SECOND).write.parquet(f"{root}/landing/a2")
    run()
    run()
    run("another checkpoint")
    got = wh.table("clockout_log").collect()
    all_lines = _lines(spark, 2, FIRST).unionByName(_lines(spark, 10, SECOND))
    expected = audit.audit_snapshots(conform_shift_lines(all_lines), __import__("datetime").datetime(2025, 1, 1)).collect()
    assert Counter(map(_event, got)) == Counter(map(_event, expected))
    assert len({r.audit_id for r in got}) == len(got)
    assert all(r.snapshot_timestamp == r.loaded_at for r in got)
    assert [(r.source, r.line_no, r.bad_fields) for r in wh.table("quarantine").collect()] == [("shift_csv", 4, ["shift_date"])]


def test_continuous_run_loads_each_line_once(spark):
    root = shared_root(spark, "tests", "stream-" + uuid.uuid4().hex)
    wh = Warehouse.open(spark, f"{root}/warehouse")
    tips = [("venue=3/t.csv", 3, 2, "2025-05-01", "100", "10", None), ("venue=3/t.csv", 3, 3, "2025-05-02", "x", None, None)]

    def run():
        start_continuous_run(wh, f"{root}/shifts/*", f"{root}/tips/*", f"{root}/ck", files_per_batch=1).awaitTermination()
        return [Counter(map(tuple, wh.table(t).collect())) for t in ("shift_entries", "daily_takings", "clockout_log", "payout_mart")]

    _lines(spark, 2, FIRST).write.parquet(f"{root}/shifts/a1")
    spark.createDataFrame(tips, TIP_LINES).write.parquet(f"{root}/tips/a1")
    run()
    _lines(spark, 10, SECOND).write.parquet(f"{root}/shifts/a2")
    held = run()
    expected = payouts.employee_payouts(wh.table("shift_entries"), wh.table("daily_takings"))
    assert held[3] == Counter(map(tuple, expected.collect())) and [sum(rows.values()) for rows in held] == [4, 1, 3, 2]
    assert wh.table("quarantine").count() == 2
    _lines(spark, 2, FIRST).write.parquet(f"{root}/shifts/again")  # a file picked up twice
    assert run() == held


def _folders(rows):
    return {file.rpartition("/")[0] for file in rows.inputFiles()}


def test_audit_rows_of_many_dates_arrive_in_one_folder(spark):
    root = shared_root(spark, "tests", "stream-" + uuid.uuid4().hex)
    wh = Warehouse.open(spark, f"{root}/warehouse")
    days = [f"2025-03-{day:02}" for day in range(1, 31)]
    _lines(spark, 2, [(day, "Ana", f"{day} 10:00", f"{day} 14:00", None, "y") for day in days]).write.parquet(f"{root}/landing/a1")
    start_audit_capture(wh, f"{root}/landing/*", f"{root}/ck").awaitTermination()
    assert wh.table("clockout_log").count() == 30
    assert len(_folders(wh.spark.table(wh.name("clockout_log_scattered")))) == 1
