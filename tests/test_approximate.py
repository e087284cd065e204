"""Approximate aggregates stay within their stated error on real tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from poolwise import entrypoints
from poolwise.functions.arithmetic import month_start
from poolwise.operators import reports
from tests.rows import shift, shifts_df


def test_staff_estimates_within_five_percent(spark, medium_folder):
    est = entrypoints.approx_staff_per_venue_month(spark, medium_folder)
    exact = entrypoints.staged_shifts(spark, medium_folder).groupBy("venue_id", month_start("shift_date").alias("month")).agg(
        F.count_distinct("employee_name").alias("n")
    )
    rows = est.join(exact, ["venue_id", "month"], "full_outer").collect()
    assert rows and all(r.staff_estimate is not None and r.n is not None for r in rows)
    assert all(abs(r.staff_estimate - r.n) <= 0.05 * r.n for r in rows)


def test_quantiles_within_rank_error(spark, medium_folder):
    q = {(r.venue_id, r.month): r for r in entrypoints.payout_quantiles(spark, medium_folder).collect()}
    values = {}
    for r in entrypoints.employee_payouts(spark, medium_folder).select("venue_id", month_start("shift_date").alias("month"), "total_payout").collect():
        values.setdefault((r.venue_id, r.month), []).append(r.total_payout)
    assert set(q) == set(values)
    for key, vals in values.items():
        n = len(vals)
        assert q[key].payout_rows == n
        for p, level in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            v = getattr(q[key], p)
            assert v in vals
            assert sum(1 for x in vals if x <= v) >= (level - 0.01) * n
            assert sum(1 for x in vals if x >= v) >= (1 - level - 0.01) * n


def test_small_groups_are_estimated_closely(spark):
    shifts = shifts_df(spark, [shift("2025-09-12", "x", "09:00:00", 4)]).drop("venue_id", "employee_name")
    people = spark.range(3_000).selectExpr("id as venue_id").crossJoin(spark.range(12).selectExpr("id as n"))
    named = people.selectExpr("venue_id", "concat(venue_id, '/', n) as employee_name").crossJoin(shifts)
    estimates = reports.approx_staff_per_venue_month(named)
    assert estimates.where("abs(staff_estimate - 12) > 0.6").count() == 0
