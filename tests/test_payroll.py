"""Payroll documents worked out by hand for the four-day scenario."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from poolwise import entrypoints
from poolwise.operators import payroll
from poolwise.operators.payouts import employee_payouts
from poolwise.operators.staging import tip_pool
from poolwise.schemas import PAY_PERIODS
from tests.rows import SHIFT_ROWS, TAKINGS_ROWS, VENUE, shift, shifts_df, takings, takings_df


def _mart(spark):
    return employee_payouts(shifts_df(spark, SHIFT_ROWS), takings_df(spark, TAKINGS_ROWS))


def test_register_sums_the_days_of_a_period(spark):
    day = lambda d: dt.date(2025, 9, d)
    periods = spark.createDataFrame([(VENUE, day(1), day(13)), (VENUE, day(14), day(14)), (99, day(1), day(30))], PAY_PERIODS)
    rows = {(r.period_start.day, r.employee_name): r for r in payroll.payout_register(_mart(spark), periods).collect()}
    assert {key: str(r.total_payout) for key, r in rows.items()} == {
        (1, "Noor"): "493.00", (1, "Ines"): "81.00", (1, "Tomasz"): "250.00",
        (14, "Noor"): "83.33", (14, "Ines"): "83.33", (14, "Tomasz"): "83.33",
    }
    assert [(d.shift_date.day, str(d.total_tip_pool), str(d.total_payout)) for d in rows[1, "Noor"].days] == [
        (12, "324.00", "243.00"), (13, "500.00", "250.00"),
    ]


def test_statement_shows_days_that_earned_nothing(spark):
    statement = payroll.payout_statement(shifts_df(spark, SHIFT_ROWS), takings_df(spark, TAKINGS_ROWS))
    rows = {(r.shift_date.day, r.employee_name): r for r in statement.collect()}
    assert len(rows) == 11
    nothing, split = rows[13, "Ines"], rows[13, "Tomasz"]
    assert (nothing.hours_worked, nothing.unpaid_shifts, nothing.total_payout) == (0, 1, None)
    assert (split.hours_worked, split.unpaid_shifts, split.total_payout) == (8, 0, Decimal("250.00"))
    assert (split.hours_share_pct, split.total_tip_pool) == (0.5, Decimal("500.00"))


def test_dashboard_levels(spark):
    board = payroll.payout_dashboard(_mart(spark), tip_pool(takings_df(spark, TAKINGS_ROWS))).collect()
    rows = {(r.venue_id, r.month, r.weekday): r for r in board}
    assert len(rows) == len(board) == 20  # 4 weekdays and their total, at each of 4 levels of venue and month
    total, sunday = rows[None, None, None], rows[VENUE, None, 7]
    assert (total.staff, total.venue_days, total.hours, total.pool, total.paid) == (4, 4, 55, 1095, Decimal("1094.99"))
    assert (sunday.staff, sunday.venue_days, sunday.pool, sunday.paid) == (3, 1, 250, Decimal("249.99"))


def test_history_can_be_read_as_of_any_date(spark):
    """A pool of 100 that one person has alone, until a colleague's shift and then more tips are entered late."""
    loaded = lambda day: dt.datetime(2025, 9, day, 23, 59)
    shifts = [shift("2025-09-01", "Noor", "09:00:00", 4), shift("2025-09-01", "Ines", "09:00:00", 4, loaded=loaded(5))]
    pools = [takings("2025-09-01", 0, 100, 0, loaded=loaded(2)), takings("2025-09-01", 0, 20, 0, loaded=loaded(9))]
    history = payroll.payout_history(shifts_df(spark, shifts), takings_df(spark, pools)).cache()

    def known(day):
        return {r.employee_name: int(r.total_payout) for r in payroll.payouts_known_on(history, dt.date(2025, 9, day)).collect()}

    assert [known(day) for day in (1, 2, 4, 5, 8, 9)] == [
        {}, {"Noor": 100}, {"Noor": 100}, {"Noor": 50, "Ines": 50}, {"Noor": 50, "Ines": 50}, {"Noor": 60, "Ines": 60},
    ]
    noor = history.where("employee_name = 'Noor'").orderBy("version").collect()
    assert [(r.version, r.known_from.day, r.known_to and r.known_to.day, r.change) for r in noor] == [
        (1, 2, 4, None), (2, 5, 8, -50), (3, 9, None, 10),
    ]


def test_periods_are_ready_once_nothing_is_open(spark):
    day = lambda d: dt.date(2025, 9, d)
    periods = spark.createDataFrame([(VENUE, day(12), day(14)), (VENUE, day(15), day(30)), (99, day(1), day(30))], PAY_PERIODS)
    shifts = [*SHIFT_ROWS, SHIFT_ROWS[-1], shift("2025-09-16", "Noor", "09:00:00")]
    pools = [*TAKINGS_ROWS, takings("2025-09-20", 0, 70, 5)]
    rows = {(r.venue_id, r.period_start.day): r for r in payroll.pay_period_readiness(shifts_df(spark, shifts), takings_df(spark, pools), periods).collect()}
    assert [rows[key].ready for key in ((VENUE, 12), (VENUE, 15), (99, 1))] == [True, False, True]
    late = rows[VENUE, 15]
    assert (late.repeated_shifts, late.overlapping_staff_days, late.unpaid_open_shifts, late.days_without_hours) == (1, 1, 1, 1)
    assert (late.days_without_pool, late.unpaid_pool, late.payable) == (0, 75, 21)
    assert (rows[99, 1].payable, rows[99, 1].unpaid_pool) == (0, 0)


def test_register_needs_no_folder_for_each_venue(spark, small_folder):
    register = entrypoints.venue_payout_register(spark, small_folder)
    folders = {file.rpartition("/")[0] for file in register.inputFiles()}
    assert len(folders) == register.select("period_start").distinct().count()
    assert register.select("venue_id", "period_start").distinct().count() > len(folders)


def test_late_shifts_of_a_large_day_are_split_once_per_distinct_hours(spark):
    """300 people with four different hours, whose shifts come in over 20 days: most versions change nobody's cents."""
    rng = random.Random(3)
    loaded = lambda: dt.datetime(2025, 9, rng.randint(1, 20), 12)
    shifts = [shift("2025-09-01", f"E{i}", "09:00:00", rng.choice([2, 4, 6.5, 8]), loaded=loaded()) for i in range(300)]
    shifts += [shift("2025-09-01", f"E{i}", "19:00:00", 2, loaded=loaded()) for i in range(20)]
    pools = [takings("2025-09-01", 0, 50, 0, loaded=loaded()), takings("2025-09-01", 0, 7, 3, loaded=loaded())]
    history = payroll.payout_history(shifts_df(spark, shifts), takings_df(spark, pools)).cache()
    for day in (1, 8, 20):
        seen = lambda rows: [row for row in rows if row[-1].day <= day]
        expected = employee_payouts(shifts_df(spark, seen(shifts)), takings_df(spark, seen(pools))).groupBy("employee_name").sum("total_payout")
        known = payroll.payouts_known_on(history, dt.date(2025, 9, day)).select("employee_name", "total_payout")
        assert sorted(map(tuple, known.collect())) == sorted(map(tuple, expected.collect()))
    # The people meet the versions of the day only after these have been split.
    plan = payroll.payout_history(shifts_df(spark, shifts), takings_df(spark, pools))._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join Inner" in line]
    assert joins and "hours" in joins[0]


def test_a_late_shift_corrects_the_settled_period_at_the_next_close(spark):
    day = lambda d: dt.date(2025, 9, d)
    periods = spark.createDataFrame([(VENUE, day(1), day(7)), (VENUE, day(8), day(14))], PAY_PERIODS)
    late = dt.datetime(2025, 9, 12)
    shifts = [shift("2025-09-01", "Noor", "09:00:00", 4), shift("2025-09-01", "Ines", "09:00:00", 4, loaded=late), shift("2025-09-10", "Noor", "09:00:00", 4)]
    pools = [takings("2025-09-01", 0, 100, 0), takings("2025-09-10", 0, 30, 0)]
    due = payroll.pay_period_settlement(shifts_df(spark, shifts), takings_df(spark, pools), periods).collect()
    assert {(r.period_end.day, r.employee_name): (r.current_payout, r.adjustment, r.amount_due) for r in due} == {
        (7, "Noor"): (100, 0, 100), (14, "Noor"): (30, -50, -20), (14, "Ines"): (0, 50, 50),
    }


def test_settlement_adds_up_shifts_and_pools_without_grouping_employee_days(spark):
    """Employee-days are by far the most rows, so hash tables of them would take most of a task's memory."""
    day = lambda d: dt.date(2025, 9, d)
    periods = spark.createDataFrame([(VENUE, day(1), day(7))], PAY_PERIODS)
    shifts = [shift("2025-09-01", "Noor", "09:00:00", 2), shift("2025-09-01", "Noor", "15:00:00", 4), shift("2025-09-01", "Ines", "09:00:00", 3)]
    pools = [takings("2025-09-01", 0, 90, 0), takings("2025-09-01", 0, 90, 0), takings("2025-09-01", 0, 30, 0)]
    due = payroll.pay_period_settlement(shifts_df(spark, shifts), takings_df(spark, pools), periods)
    assert {r.employee_name: r.amount_due for r in due.collect()} == {"Noor": 140, "Ines": 70}
    plan = due._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line.partition("Aggregate [")[2].partition("]")[0] for line in plan.splitlines() if "Aggregate [" in line]
    assert grouped and not [keys for keys in grouped if "shift_date" in keys and "employee_name" in keys]
