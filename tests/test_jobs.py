"""Jobs that write: date replacement, audit appends, backfill, daily run and resume.

Every export line and table row here is made up.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from poolwise.plans import jobs
from poolwise.plans.warehouse import Warehouse, shared_root
from poolwise.schemas import SHIFT_LINES, TIP_LINES
from tests.rows import shift, shifts_df, takings, takings_df

D1, D2, D3 = dt.date(2025, 3, 1), dt.date(2025, 3, 2), dt.date(2025, 3, 3)
T1 = dt.datetime(2025, 3, 4, 2, 0, 0)
T2 = dt.datetime(2025, 3, 5, 2, 0, 0)
T3 = dt.datetime(2025, 3, 6, 2, 0, 0)


def _warehouse(spark):
    wh = Warehouse.open(spark, shared_root(spark, "tests", uuid.uuid4().hex))
    existing = [shift(d.isoformat(), n, "10:00:00", 4, venue=v) for d in (D1, D2, D3) for v in (1, 2) for n in ("Old", "Keep")]
    wh.append("shift_entries", shifts_df(spark, existing))
    wh.append("daily_takings", takings_df(spark, [takings(d.isoformat(), 100, 1, 1, venue=v) for d in (D1, D2, D3) for v in (1, 2)]))
    return wh


def _shift_lines(spark, rows):
    return spark.createDataFrame(
        [(f"venue={v}/shifts.csv", v, i + 2, d, n, cin, cout, h, f) for i, (v, d, n, cin, cout, h, f) in enumerate(rows)], SHIFT_LINES
    )


def _tip_lines(spark, rows):
    return spark.createDataFrame([(f"venue={v}/tips.csv", v, i + 2, d, s, c, cr) for i, (v, d, s, c, cr) in enumerate(rows)], TIP_LINES)


SHIFT_EXPORT = [
    (1, "2025-03-02", "New", "2025-03-02 10:00", "2025-03-02 13:00", None, "no"),
    (1, "2025-03-02", "New", "2025-03-02 10:00", "2025-03-02 13:00", None, "no"),
    (1, "2025-03-03", "Later", "2025-03-03 10:00", "2025-03-03 18:00", None, "yes"),
    (1, "bad date", "Nobody", "2025-03-02 10:00", None, None, None),
]
TIP_EXPORT = [(1, "2025-03-02", "200", "10", None), (1, "2025-3-3", "50", None, "NaN")]


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_replace_one_date_of_export_venues(spark):
    wh = _warehouse(spark)
    counts = jobs.load_raw_tables(wh, _shift_lines(spark, SHIFT_EXPORT), _tip_lines(spark, TIP_EXPORT), D2, T1)
    assert sorted(tuple(r) for r in counts.collect()) == [(1, 2, 1)]
    table = wh.table("shift_entries").collect()
    on_d2 = sorted((r.venue_id, r.employee_name, r.loaded_at) for r in table if r.shift_date == D2)
    assert on_d2 == [(1, "New", T1), (1, "New", T1), (2, "Keep", None), (2, "Old", None)]
    assert sum(1 for r in table if r.shift_date in (D1, D3)) == 8
    before = _rows(wh.table("shift_entries"))
    jobs.load_raw_tables(wh, _shift_lines(spark, SHIFT_EXPORT), _tip_lines(spark, TIP_EXPORT), D2, T1)
    assert _rows(wh.table("shift_entries")) == before
    tips_d2 = [(r.venue_id, str(r.gross_sales), str(r.credit_tips)) for r in wh.table("daily_takings").collect() if r.shift_date == D2]
    assert sorted(tips_d2) == [(1, "200.00", "0.00"), (2, "100.00", "1.00")]


def test_empty_batch_clears_the_date(spark):
    wh = _warehouse(spark)
    jobs.load_raw_tables(wh, _shift_lines(spark, SHIFT_EXPORT), _tip_lines(spark, TIP_EXPORT), D1, T1)
    d1 = [r for r in wh.table("shift_entries").collect() if r.shift_date == D1]
    assert sorted({r.venue_id for r in d1}) == [2]
    cleared = Warehouse.open(spark, shared_root(spark, "tests", uuid.uuid4().hex))
    cleared.append("shift_entries", shifts_df(spark, [shift("2025-03-01", "Solo", "10:00:00", 4, venue=1)]))
    jobs.load_raw_tables(cleared, _shift_lines(spark, SHIFT_EXPORT), _tip_lines(spark, TIP_EXPORT), D1, T1)
    assert cleared.table("shift_entries").count() == 0


def test_backfill_equals_date_by_date(spark):
    lines, tips = _shift_lines(spark, SHIFT_EXPORT), _tip_lines(spark, TIP_EXPORT)
    one = _warehouse(spark)
    out = jobs.backfill(one, lines, tips, [D3, D2, D2], T1)
    assert sorted(tuple(r) for r in out.collect()) == [(1, D2, 2, 1, 2), (1, D3, 1, 1, 1)]
    other = _warehouse(spark)
    for d in (D2, D3):
        jobs.load_and_audit(other, lines, tips, d, T1)
    for table in ("shift_entries", "daily_takings"):
        assert _rows(one.table(table)) == _rows(other.table(table))
    def without_ids(df):
        return Counter(tuple(r)[1:] for r in df.collect())

    assert without_ids(one.table("clockout_log")) == without_ids(other.table("clockout_log"))


def test_audit_append_is_not_idempotent_but_event_append_is(spark):
    lines = _shift_lines(spark, SHIFT_EXPORT)
    wh = _warehouse(spark)
    from poolwise.sources.exports import conform_shift_lines, for_dates
    batch = for_dates(conform_shift_lines(lines), [D2])
    first = wh.rows_of("clockout_log", jobs.capture_audit(wh, batch, T1)).collect()
    jobs.capture_audit(wh, batch, T2)
    log = wh.table("clockout_log").collect()
    assert len(first) == 2 and len(log) == 4 and len({r.audit_id for r in log}) == 4
    fresh = Warehouse.open(spark, shared_root(spark, "tests", uuid.uuid4().hex))
    jobs.append_new_events(fresh, batch, T1)
    jobs.append_new_events(fresh, batch, T2)
    events = fresh.table("clockout_log").collect()
    assert len(events) == 1 and events[0].snapshot_timestamp == T1


def test_daily_run_resume_does_only_what_is_open(spark):
    lines, tips = _shift_lines(spark, SHIFT_EXPORT), _tip_lines(spark, TIP_EXPORT)
    wh = _warehouse(spark)
    jobs.load_and_audit_batch(wh, jobs.extract_batch(wh, [D3], lines, tips), T1)
    audited = wh.table("clockout_log").count()
    rows = jobs.daily_run(wh, lines, tips, D3, T2, fail_on_check=False, resume=True).collect()
    assert wh.table("clockout_log").count() == audited == 1
    assert {r.loaded_at for r in wh.table("shift_entries").collect() if (r.venue_id, r.shift_date) == (1, D3)} == {T1}
    assert len(rows) == 15
    assert wh.table("payout_mart").count() > 0
    assert {r.step for r in wh.table("run_log").collect()} == {"started", "mart", "checks"}


def test_a_load_that_stopped_before_its_entry_does_not_count(spark, monkeypatch):
    wh = _warehouse(spark)
    lines, tips = _shift_lines(spark, SHIFT_EXPORT), _tip_lines(spark, TIP_EXPORT)
    before = _rows(wh.table("shift_entries"))
    batch = jobs.extract_batch(wh, [D2], lines, tips)
    with monkeypatch.context() as stopped:
        stopped.setattr(wh, "_enter", lambda *_: (_ for _ in ()).throw(InterruptedError()))
        for write in (jobs.replace_shift_dates, lambda *a: jobs.capture_audit(wh, batch.shifts, T1)):
            with pytest.raises(InterruptedError):
                write(wh, batch, T1)
    assert _rows(wh.table("shift_entries")) == before and wh.table("clockout_log").isEmpty()
    jobs.daily_run(wh, lines, tips, D2, T2, fail_on_check=False, resume=True)
    assert wh.table("clockout_log").count() == 2


def test_loads_of_one_date_at_the_same_time_lose_nothing(spark):
    wh = _warehouse(spark)
    batches = [
        jobs.extract_batch(wh, [D2], _shift_lines(spark, [(venue, *SHIFT_EXPORT[0][1:])]), _tip_lines(spark, [(venue, *TIP_EXPORT[0][1:])]))
        for venue in (1, 2)
    ]
    files = set(wh.spark.table(wh.name("shift_entries_loads")).inputFiles())
    with ThreadPoolExecutor(2) as pool:
        list(pool.map(lambda batch: jobs.replace_shift_dates(wh, batch, T1), batches))
    assert sorted((r.venue_id, r.employee_name) for r in wh.table("shift_entries").collect() if r.shift_date == D2) == [(1, "New"), (2, "New")]
    assert files < set(wh.spark.table(wh.name("shift_entries_loads")).inputFiles())


def test_daily_run_fails_on_checks_after_publishing(spark):
    wh = _warehouse(spark)
    dup = _tip_lines(spark, [(1, "2025-03-02", "200", "10", None), (1, "2025-03-02", "300", "10", None)])
    with pytest.raises(jobs.DataCheckFailed):
        jobs.daily_run(wh, _shift_lines(spark, SHIFT_EXPORT), dup, D2, T1)
    assert wh.table("payout_mart").count() > 0


def test_retry_after_failed_checks_loads_only_corrected_files(spark):
    wh = _warehouse(spark)
    lines = _shift_lines(spark, SHIFT_EXPORT)
    repeated = _tip_lines(spark, [(1, "2025-03-02", "200", "10", None), (1, "2025-03-02", "300", "10", None)])
    first = jobs.daily_run(wh, lines, repeated, D2, T1, fail_on_check=False).collect()
    audited = wh.table("clockout_log").count()
    assert any(r.failures for r in first) and audited > 0
    jobs.daily_run(wh, lines, repeated, D2, T2, fail_on_check=False, resume=True)
    assert wh.table("clockout_log").count() == audited
    assert {r.step for r in wh.table("run_log").collect() if r.batch_time == T2} == {"started"}

    corrected = _tip_lines(spark, [(1, "2025-03-02", "300", "10", None)])
    passed = jobs.daily_run(wh, lines, corrected, D2, T3, resume=True).collect()
    assert not any(r.failures for r in passed)
    assert [(str(r.gross_sales), r.loaded_at) for r in wh.table("daily_takings").collect() if (r.venue_id, r.shift_date) == (1, D2)] == [("300.00", T3)]


def test_loads_keep_the_quarantine_of_other_sources(spark):
    wh = _warehouse(spark)
    lines, tips = _shift_lines(spark, SHIFT_EXPORT), _tip_lines(spark, [*TIP_EXPORT, (1, "n/a", "1", None, None)])
    kept = lambda: sorted((r.source, r.venue_id) for r in wh.table("quarantine").collect())
    jobs.extract_batch(wh, [D2], lines, tips)
    assert kept() == [("shift_csv", 1), ("tip_csv", 1)]
    jobs.extract_batch(wh, [D2], sheets=_sheets(spark))
    assert kept() == [("sheet_grid", 2), ("shift_csv", 1), ("tip_csv", 1)]
    jobs.extract_batch(wh, [D2], shift_lines=_shift_lines(spark, SHIFT_EXPORT[:1]))
    assert kept() == [("sheet_grid", 2), ("tip_csv", 1)]


def test_repair_changes_only_what_differs(spark):
    wh = _warehouse(spark)
    lines, tips, sheets = _shift_lines(spark, SHIFT_EXPORT), _tip_lines(spark, TIP_EXPORT), _sheets(spark)
    jobs.build_payout_mart(wh)
    jobs.backfill(wh, lines, tips, [D3], T1)
    repaired = jobs.repair_changed_dates(wh, lines, tips, sheets, T2)
    # Both venues had 21 to pay on that date; the files bring sales of 200 and 100, with 10 of cash tips at venue 1.
    assert sorted(tuple(map(str, r)) for r in repaired.collect()) == [
        ("1", "2025-03-02", "2", "1", "2", "21.00", "48.00"), ("2", "2025-03-02", "1", "1", "1", "21.00", "19.00"),
    ]
    times = {(r.venue_id, r.shift_date): r.loaded_at for r in wh.table("shift_entries").collect()}
    assert times == {(1, D1): None, (2, D1): None, (1, D2): T2, (2, D2): T2, (1, D3): T1, (2, D3): None}
    mart = {(r.venue_id, r.shift_date, r.employee_name) for r in wh.table("payout_mart").collect()}
    assert (1, D2, "New") in mart and (2, D2, "Ola") in mart and (1, D1, "Old") in mart and (1, D3, "Old") in mart
    assert jobs.repair_changed_dates(wh, lines, tips, sheets, T3).isEmpty()


def test_checks_look_again_only_at_changed_dates(spark):
    from poolwise.operators.checks import check_suite
    from poolwise.operators.staging import tip_pool

    wh = _warehouse(spark)
    jobs.build_payout_mart(wh)
    assert jobs.recheck_changed_dates(wh) == [D1, D2, D3] and jobs.recheck_changed_dates(wh) == []
    twice = _tip_lines(spark, [(1, "2025-03-02", "200", "10", None), (1, "2025-03-02", "300", "10", None)])
    jobs.load_and_audit(wh, _shift_lines(spark, SHIFT_EXPORT), twice, D2, T1)
    jobs.build_payout_mart(wh)
    before = {tuple(r) for r in wh.table("check_history").collect() if r.shift_date != D2}
    assert jobs.recheck_changed_dates(wh) == [D2]
    after = wh.table("check_history").collect()
    assert {tuple(r) for r in after if r.shift_date != D2} == before
    failed = {(r.check, r.rows_checked, r.failures, r.failing_venues) for r in after if r.failures}
    assert failed == {("unique", 3, 1, 1), ("grain", 4, 1, 1), ("reconciliation", 4, 2, 1)}
    suite = check_suite(jobs.staged_relations(wh), tip_pool(wh.table("daily_takings")))
    assert _rows(jobs.run_checks(wh)) == _rows(suite)


def test_extract_counts_per_venue(spark):
    shifts = _shift_lines(spark, [*SHIFT_EXPORT, (3, "n/a", "Nobody", "2025-03-02 10:00", None, None, None)])
    counts = jobs.extract_counts(shifts, _tip_lines(spark, [*TIP_EXPORT, (4, "2025-03-01", "5", None, None)]), D2)
    assert sorted(map(tuple, counts.collect())) == [(1, 2, 1), (3, 0, 0), (4, 0, 0)]
    both = jobs.extract_counts(shifts, _tip_lines(spark, TIP_EXPORT), D2, _sheets(spark))
    assert sorted(map(tuple, both.collect())) == [(1, 2, 1), (2, 1, 1), (3, 0, 0)]


def test_refresh_dates_equals_full_rebuild(spark):
    wh = _warehouse(spark)
    jobs.build_payout_mart(wh)
    jobs.load_raw_tables(wh, _shift_lines(spark, SHIFT_EXPORT), _tip_lines(spark, TIP_EXPORT), D2, T1)
    jobs.refresh_mart_dates(wh, [D2])
    refreshed = _rows(wh.table("payout_mart"))
    jobs.build_payout_mart(wh)
    assert refreshed == _rows(wh.table("payout_mart"))


def test_sheet_load_blocks_venues_with_bad_rows(spark):
    from poolwise.schemas import SHEET_GRID

    shift_header = ["shift_date", "employee_name", "clock_in", "clock_out"]
    tip_header = ["shift_date", "gross_sales"]
    # Made-up sheets: venue 1 is clean, venue 2 has one unreadable clock on another date.
    grid_rows = [
        (1, "A" * 44, "Shifts", 0, shift_header), (1, "A" * 44, "Shifts", 1, ["2025-03-02", "Nia", "2025-03-02 10:00", "2025-03-02 15:00"]),
        (1, "A" * 44, "DailyTips", 0, tip_header), (1, "A" * 44, "DailyTips", 1, ["2025-03-02", "300"]),
        (2, "B" * 44, "Shifts", 0, shift_header), (2, "B" * 44, "Shifts", 1, ["2025-03-02", "Ola", "2025-03-02 10:00", "2025-03-02 12:00"]),
        (2, "B" * 44, "Shifts", 2, ["2025-03-01", "Ola", "9.30am", ""]),
        (2, "B" * 44, "DailyTips", 0, tip_header),
    ]
    wh = _warehouse(spark)
    status = jobs.load_from_sheets(wh, spark.createDataFrame(grid_rows, SHEET_GRID), D2, T1)
    assert sorted(tuple(r) for r in status.collect()) == [(1, True, 1, 1), (2, False, 0, 0)]
    on_d2 = sorted((r.venue_id, r.employee_name) for r in wh.table("shift_entries").collect() if r.shift_date == D2)
    assert on_d2 == [(1, "Nia"), (2, "Keep"), (2, "Old")]


def _sheets(spark):
    from poolwise.schemas import SHEET_GRID

    # Made-up sheets of venue 2, with one unreadable clock.
    return spark.createDataFrame([
        (2, "B" * 44, "Shifts", 0, ["shift_date", "employee_name", "clock_in", "clock_out"]),
        (2, "B" * 44, "Shifts", 1, ["2025-03-02", "Ola", "2025-03-02 10:00", "2025-03-02 12:00"]),
        (2, "B" * 44, "Shifts", 2, ["2025-03-02", "Ola", "9.30am", ""]),
        (2, "B" * 44, "DailyTips", 0, ["shift_date", "gross_sales"]),
        (2, "B" * 44, "DailyTips", 1, ["2025-03-02", "100"]),
    ], SHEET_GRID)


def test_every_venue_is_loaded_from_its_own_source(spark):
    wh = _warehouse(spark)
    shift_export = [*SHIFT_EXPORT, (2, "2025-03-02", "Ignored", "2025-03-02 10:00", "2025-03-02 13:00", None, "no")]
    out = jobs.run_all_sources(
        wh, _shift_lines(spark, shift_export), _tip_lines(spark, TIP_EXPORT), _sheets(spark), T1, fail_on_check=False
    )
    assert out.columns == [
        "venue_id", "shift_date", "source", "shifts_loaded", "tips_loaded", "audits_appended", "payout_rows", "paid"
    ]
    # 19 % of the sales of 200 and 100, with 10 of cash tips at venue 1.
    assert sorted(tuple(map(str, r)) for r in out.collect()) == [
        ("1", "2025-03-02", "csv", "2", "1", "2", "1", "48.00"), ("1", "2025-03-03", "csv", "1", "1", "1", "1", "9.50"),
        ("2", "2025-03-02", "sheets", "1", "1", "1", "1", "19.00"), ("2", "2025-03-03", "sheets", "0", "0", "0", "0", "0.00"),
    ]
    refused = {(r.source, r.venue_id, tuple(r.bad_fields)) for r in wh.table("quarantine").collect()}
    assert refused == {("shift_csv", 1, ("shift_date",)), ("sheet_grid", 2, ("clock_in",))}


def test_rosters_replace_the_employees_of_their_venues(spark):
    from poolwise.schemas import ROSTER

    wh = _warehouse(spark)
    jobs.load_roster(wh, spark.createDataFrame([(1, "Old", "cook", "yes"), (3, "Kept", None, None)], ROSTER), D1)
    roster = spark.createDataFrame([(1, "Nia", None, "off"), (1, "Nia", None, "off"), (1, None, "host", "?"), (2, "Bo", "host", "?")], ROSTER)
    counts = jobs.load_roster(wh, roster, D1)
    assert sorted(map(tuple, counts.collect())) == [(1, 3, 2, 0, 1), (2, 1, 0, 0, 1)]
    assert sorted(map(tuple, wh.table("employees").collect())) == [
        (1, "Nia", "server", False), (1, "Nia", "server", False), (3, "Kept", "server", True)
    ]
    assert sorted(r.bad_fields for r in wh.table("quarantine").collect()) == [["employee_name", "is_active"], ["is_active"]]


def test_other_sessions_read_the_published_views(spark):
    from poolwise.operators import payouts, staging

    wh = _warehouse(spark)
    names = jobs.publish_views(wh)
    odd_clocks = [shift("2025-03-05", "\u3000Ana\t", "10:00:59", out=dt.datetime(2025, 3, 6, 1, 7, 58)), shift("2025-03-05", "Bo", "10:00:00")]
    wh.append("shift_entries", shifts_df(spark, odd_clocks))
    other = spark.newSession()
    shifts = staging.stage_shifts(wh.table("shift_entries"))
    expected = {
        "staged_shifts": shifts, "staged_tips": staging.stage_tips(wh.table("daily_takings")),
        "staged_audit_log": staging.stage_audit_log(wh.table("clockout_log")),
        "employee_daily_hours": payouts.employee_daily_hours(shifts), "tip_pool": staging.tip_pool(wh.table("daily_takings")),
    }
    for view, relation in expected.items():
        published = other.table(names[view])
        assert published.dtypes == relation.dtypes and _rows(published) == _rows(relation), view


def test_the_log_of_a_large_load_is_written_by_several_tasks(spark):
    wh = Warehouse.open(spark, shared_root(spark, "tests", uuid.uuid4().hex))
    rows = takings_df(spark, [takings("2025-03-01", 1, 1, 1, venue=venue) for venue in range(500)])
    # Stands for a load of many venues, whose entries adaptive execution leaves in several parts.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        wh.append("daily_takings", rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    log = wh.table("load_log")
    assert log.count() == 500 and len(log.inputFiles()) > 1
