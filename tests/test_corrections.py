"""Payout corrections computed on touched venue-days only equal the full before/after comparison."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from poolwise import entrypoints
from poolwise.operators import payouts, reports
from poolwise.sources.tables import Tables


def test_corrections_match_full_recomputation(spark, medium_folder):
    t = Tables(spark, medium_folder)
    cutoff = entrypoints.late_cutoff_of(t)
    fast = reports.payout_corrections(t.shift_entries, t.daily_takings, cutoff)
    keys = ["venue_id", "shift_date", "employee_name"]

    def totals(shifts, takings, name):
        return payouts.employee_payouts(shifts, takings).groupBy(*keys).agg(F.sum("total_payout").cast("decimal(20,2)").alias(name))

    before = totals(reports.loaded_by(t.shift_entries, cutoff), reports.loaded_by(t.daily_takings, cutoff), "before_total")
    after = totals(t.shift_entries, t.daily_takings, "after_total")
    full = before.join(after, keys, "full_outer").where(~F.col("before_total").eqNullSafe(F.col("after_total")))
    expected = Counter(
        (r.venue_id, r.shift_date, r.employee_name, r.before_total, r.after_total,
         (r.after_total or 0) - (r.before_total or 0))
        for r in full.collect()
    )
    got = Counter(tuple(r) for r in fast.collect())
    assert got == expected
    assert sum(got.values()) > 0
