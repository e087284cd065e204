"""The four-day scenario worked out by hand: pools, payouts and audit rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from poolwise.operators import audit, checks, payouts, staging
from tests.rows import SHIFT_ROWS, TAKINGS_ROWS, shifts_df, takings_df

# date, employee, hours, shifts, day hours, auto share, cash share, credit share, total
EXPECTED_PAYOUTS = [
    ("2025-09-12", "Noor", "9", 1, "12", "171.00", "45.00", "27.00", "243.00"),
    ("2025-09-12", "Ines", "3", 1, "12", "57.00", "15.00", "9.00", "81.00"),
    ("2025-09-13", "Tomasz", "8", 2, "16", "190.00", "50.00", "10.00", "250.00"),
    ("2025-09-13", "Noor", "8", 1, "16", "190.00", "50.00", "10.00", "250.00"),
    *(("2025-09-14", name, "5", 1, "15", "63.33", "16.67", "3.33", "83.33") for name in ("Noor", "Ines", "Tomasz")),
    *(("2025-09-15", name, "4", 1, "12", "6.33", "0.33", "0.33", "7.00") for name in ("Kofi", "Ines", "Noor")),
]


def test_pools(spark):
    pools = staging.tip_pool(takings_df(spark, TAKINGS_ROWS)).orderBy("shift_date").collect()
    assert [(str(r.auto_gratuity_amount), str(r.total_tip_pool)) for r in pools] == [
        ("228.00", "324.00"), ("380.00", "500.00"), ("190.00", "250.00"), ("19.00", "21.00"),
    ]


def test_payouts(spark):
    rows = payouts.employee_payouts(shifts_df(spark, SHIFT_ROWS), takings_df(spark, TAKINGS_ROWS))
    got = sorted(
        (r.shift_date.isoformat(), r.employee_name, r.hours_worked.normalize(), r.shift_count,
         r.total_hours_all_staff.normalize(), str(r.auto_gratuity_share), str(r.cash_share), str(r.credit_share),
         str(r.total_payout))
        for r in rows.collect()
    )
    expected = sorted(
        (d, n, Decimal(h).normalize(), c, Decimal(t).normalize(), a, ca, cr, tot)
        for d, n, h, c, t, a, ca, cr, tot in EXPECTED_PAYOUTS
    )
    assert got == expected


def test_rounding_misses_are_kept(spark):
    rows = payouts.employee_payouts(shifts_df(spark, SHIFT_ROWS), takings_df(spark, TAKINGS_ROWS))
    by_day = {}
    for row in rows.collect():
        by_day.setdefault(row.shift_date.day, []).append(row)
    assert sum(r.total_payout for r in by_day[14]) == Decimal("249.99")
    assert all(r.auto_gratuity_share + r.cash_share + r.credit_share == Decimal("6.99") for r in by_day[15])


def test_audit_rows(spark):
    got = audit.early_clockouts(shifts_df(spark, SHIFT_ROWS)).collect()
    assert sorted((r.shift_date.isoformat(), r.employee_name, r.clock_in.strftime("%H:%M"), r.audit_hours.normalize(), r.reason) for r in got) == sorted([
        ("2025-09-12", "Ines", "18:15", Decimal("3"), "short"),
        ("2025-09-13", "Tomasz", "06:45", Decimal("2.5"), "flagged"),
        ("2025-09-13", "Tomasz", "15:00", Decimal("5.5"), "short"),
        *(("2025-09-14", name, "16:30", Decimal("5"), "short") for name in ("Noor", "Ines", "Tomasz")),
        *(("2025-09-15", name, "09:00", Decimal("4"), "short") for name in ("Kofi", "Ines", "Noor")),
    ])


def test_all_checks_pass(spark):
    shifts, tips = shifts_df(spark, SHIFT_ROWS), takings_df(spark, TAKINGS_ROWS)
    relations = {
        "staged_shifts": staging.stage_shifts(shifts),
        "staged_tips": staging.stage_tips(tips),
        "staged_audit_log": staging.stage_audit_log(audit.audit_snapshots(shifts, dt.datetime(2025, 9, 16, 3, 0))),
        "employee_payouts": payouts.employee_payouts(shifts, tips),
    }
    suite = checks.check_suite(relations, staging.tip_pool(tips)).collect()
    assert len(suite) == 15
    assert all(r.failures == 0 for r in suite), suite
