"""Hour and audit rules on single shifts, and pool edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from poolwise.operators import audit, checks, payouts, staging
from tests.rows import shift, shifts_df, takings, takings_df

D = "2025-07-01"


def _one(spark, row):
    df = shifts_df(spark, [row])
    staged = staging.stage_shifts(df).collect()
    logged = audit.early_clockouts(df).collect()
    return (staged[0].hours_worked if staged else None), (logged[0].audit_hours if logged else None)


@pytest.mark.parametrize(
    "start,out,hours,flag,pay,audited",
    [
        ("10:00:00", "17:59:45", None, False, "7.98", None),
        ("10:00:00", "10:00:45", None, False, None, "0.01"),
        ("10:00:00", None, None, False, None, None),
        ("10:00:00", None, None, True, None, "0"),
        ("10:00:00", None, "5", False, "5", None),
        ("10:00:00", "18:00:00", "3", False, "3", "3"),
        ("10:00:00", "19:00:00", "9", True, "9", "9"),
        ("10:00:00", "08:00:00", None, False, None, None),
        ("10:00:00", "08:00:00", None, True, None, "-2"),
        ("22:00:00", "next 06:00:00", None, False, "8", None),
    ],
)
def test_hours_and_audit(spark, start, out, hours, flag, pay, audited):
    if out is None:
        clock_out = None
    elif out.startswith("next "):
        clock_out = dt.datetime.fromisoformat(f"2025-07-02 {out[5:]}")
    else:
        clock_out = dt.datetime.fromisoformat(f"{D} {out}")
    row = shift(D, "Ana", start, hours=hours, out=clock_out, flag=flag)
    row = row[:4] + (clock_out,) + row[5:]
    got_pay, got_audit = _one(spark, row)
    assert (None if got_pay is None else got_pay.normalize()) == (None if pay is None else Decimal(pay).normalize())
    assert (None if got_audit is None else got_audit.normalize()) == (None if audited is None else Decimal(audited).normalize())


def _split(spark, n, pool):
    rows = [shift(D, f"E{i}", "10:00:00", 5) for i in range(n)]
    return payouts.employee_payouts(shifts_df(spark, rows), takings_df(spark, [takings(D, 0, pool, 0)]))


def test_six_equal_shares_pass_reconciliation(spark):
    p = _split(spark, 6, 100)
    assert {str(r.total_payout) for r in p.collect()} == {"16.67"}
    tips = takings_df(spark, [takings(D, 0, 100, 0)])
    assert checks.check_reconciliation(staging.tip_pool(tips), p).count() == 0


def test_seven_equal_shares_fail_reconciliation(spark):
    p = _split(spark, 7, 100)
    assert {str(r.total_payout) for r in p.collect()} == {"14.29"}
    tips = takings_df(spark, [takings(D, 0, 100, 0)])
    bad = checks.check_reconciliation(staging.tip_pool(tips), p).collect()
    assert [(str(r.summed_payouts), str(r.payout_diff)) for r in bad] == [("100.03", "0.03")]


def test_half_cent_gratuity_rounds_away_from_zero(spark):
    row = staging.tip_pool(takings_df(spark, [takings(D, "1.50", None, None)])).first()
    assert (str(row.auto_gratuity_amount), str(row.total_tip_pool)) == ("0.29", "0.29")
    neg = staging.tip_pool(takings_df(spark, [takings(D, "-1.50", None, None)])).first()
    assert str(neg.auto_gratuity_amount) == "-0.29"


def test_orphan_days_give_no_payouts(spark):
    shifts = shifts_df(spark, [shift(D, "Ana", "10:00:00", 5)])
    tips = takings_df(spark, [takings("2025-07-02", 100, 0, 0)])
    assert payouts.employee_payouts(shifts, tips).count() == 0
    from poolwise.operators.diagnostics import orphan_dates
    kinds = sorted(r.kind for r in orphan_dates(shifts, tips).collect())
    assert kinds == ["hours_without_pool", "pool_without_hours"]


def test_two_takings_rows_fan_out_and_fail_checks(spark):
    shifts = shifts_df(spark, [shift(D, "Ana", "10:00:00", 5), shift(D, "Bo", "10:00:00", 5)])
    tips = takings_df(spark, [takings(D, 100, 0, 0), takings(D, 100, 0, 0)])
    p = payouts.employee_payouts(shifts, tips)
    assert p.count() == 4
    assert checks.check_grain(p).count() == 2
    relations = {"staged_tips": staging.stage_tips(tips), "staged_audit_log": staging.stage_audit_log(
        audit.audit_snapshots(shifts, dt.datetime(2025, 7, 2)))}
    assert [r.relation for r in checks.check_unique(relations).collect()] == ["staged_tips"]
    assert checks.check_reconciliation(staging.tip_pool(tips), p).count() == 1


def test_names_are_stripped_and_case_sensitive(spark):
    # Made-up names with a no-break space, an ideographic space and a tab.
    rows = [shift(D, " Ana　", "10:00:00", 2), shift(D, "Ana", "12:00:00", 2), shift(D, "ana\t", "14:00:00", 2)]
    hours = payouts.employee_daily_hours(staging.stage_shifts(shifts_df(spark, rows))).collect()
    assert sorted((r.employee_name, r.shift_count) for r in hours) == [("Ana", 2), ("ana", 1)]


def test_exact_remainder_adds_up(spark):
    rows = [shift(D, f"E{i}", "10:00:00", 5) for i in range(7)] + [shift(D, "X", "10:00:00", 3)]
    tips = takings_df(spark, [takings(D, 0, 100, 0), takings(D, 0, 100, 0), takings(D, 0, "-0.05", 0)])
    got = payouts.exact_remainder_split(shifts_df(spark, rows), tips).collect()
    by_pool = {}
    for r in got:
        by_pool.setdefault(r.total_tip_pool, []).append(r)
    assert sum(r.total_payout for r in by_pool[Decimal("100.00")]) == Decimal("200.00")
    assert sum(r.total_payout for r in by_pool[Decimal("-0.05")]) == Decimal("-0.05")
    for r in got:
        quota = r.total_tip_pool * r.hours_worked / r.total_hours_all_staff
        assert abs(r.total_payout - quota) < Decimal("0.01")


def test_role_weights_split_the_whole_pool(spark):
    from poolwise.schemas import ROSTER

    # Made-up roster: a bartender listed twice (the higher weight counts) and an unlisted runner.
    roster = spark.createDataFrame(
        [(7, "Ana", "Bartender", "yes"), (7, " Ana ", "host", "yes"), (7, "Bo", "server", None)], ROSTER
    )
    rows = [shift(D, "Ana", "10:00:00", 4), shift(D, "Bo", "10:00:00", 4), shift(D, "Cy", "10:00:00", 2)]
    tips = takings_df(spark, [takings(D, 0, 100, 0)])
    got = {r.employee_name: r for r in payouts.role_weighted_split(shifts_df(spark, rows), tips, roster).collect()}
    assert (got["Ana"].role, str(got["Ana"].role_weight)) == ("bartender", "1.25")
    assert (got["Cy"].role, str(got["Cy"].role_weight)) == ("server", "1.00")
    assert got["Ana"].total_weighted_hours == Decimal("11")
    assert [str(got[n].total_payout) for n in ("Ana", "Bo", "Cy")] == ["45.45", "36.36", "18.18"]


def test_hours_do_not_depend_on_the_session_time_zone(spark):
    # 02:26 on 9 March 2025 does not exist in New York (clocks skip an hour); wall-clock hours still count.
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = shift("2025-03-08", "Ana", "20:11:00", out=dt.datetime(2025, 3, 9, 2, 26), stated=False)
        staged = staging.stage_shifts(shifts_df(spark, [row])).first()
        logged = audit.early_clockouts(shifts_df(spark, [row])).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert staged.hours_worked == Decimal("6.25")
    assert logged.audit_hours == Decimal("6.25")


def test_leftover_cents_of_a_very_large_staff(spark):
    """100,000 people with one of two hours: the pool comes out exactly, and the first names get the cents left over."""
    people = spark.range(100_000).select(
        F.lit(dt.date(2025, 5, 1)).alias("shift_date"), F.lit(7).alias("venue_id"), F.format_string("P%06d", "id").alias("employee_name"),
        F.lit("2025-05-01 08:00:00").cast("timestamp_ntz").alias("clock_in"), F.lit(None).cast("timestamp_ntz").alias("clock_out"),
        F.when(F.col("id") < 50_000, 8).otherwise(4).cast("decimal(10,4)").alias("hours_worked"),
        F.lit(False).alias("is_mid_shift_clockout"), F.lit(None).cast("timestamp_ntz").alias("loaded_at"),
    )
    tips = takings_df(spark, [takings("2025-05-01", 0, "6000.10", 0)])
    paid = payouts.exact_remainder_split(people, tips).groupBy("hours_worked", "total_payout").agg(F.count("*"), F.max("employee_name"))
    # Quotas are 8.00013 and 4.00007 cents, which leaves 10 cents for the longer hours.
    assert sorted(tuple(map(str, row)) for row in paid.collect()) == [
        ("4.0000", "0.04", "50000", "P099999"), ("8.0000", "0.08", "49990", "P049999"), ("8.0000", "0.09", "10", "P000009"),
    ]
