"""Hourly staffing levels against counting minute by minute."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from poolwise.operators.staffing import hourly_staffing
from tests.rows import shifts_df

DAY = dt.date(2025, 4, 1)


def test_levels_match_a_count_of_every_minute(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(150):
        start = dt.datetime(2025, 4, 1, 20) + dt.timedelta(minutes=rng.randint(0, 300))
        name = f"E{rng.randint(0, 6)}" + " " * rng.randint(0, 1)
        rows.append((DAY, rng.randint(1, 2), name, start, start + dt.timedelta(minutes=rng.randint(-30, 200)), None, False, None))
    rows += [*rows[:10], (DAY, 1, "E0", dt.datetime(2025, 4, 1, 20), None, Decimal(8), False, None)]
    present = defaultdict(set)
    for _, venue, name, start, end, *_ in rows:
        while end is not None and start < end:
            present[venue, start].add(name.strip())
            start += dt.timedelta(minutes=1)
    hours = defaultdict(list)
    for (venue, minute), names in present.items():
        hours[venue, minute.replace(minute=0)].append(names)
    expected = {
        key: (len(set().union(*sets)), max(map(len, sets)), (Decimal(sum(map(len, sets))) / 60).quantize(Decimal("0.0001"), "ROUND_HALF_UP"))
        for key, sets in hours.items()
    }
    assert {(r.venue_id, r.hour): (r.staff, r.peak_staff, r.staff_hours) for r in hourly_staffing(shifts_df(spark, rows)).collect()} == expected


def test_one_shift_after_another_is_one_person(spark):
    times = [dt.datetime(2025, 4, 1, 9, minute) for minute in (0, 30, 45)]
    rows = [(DAY, 1, "Ines", a, b, None, False, None) for a, b in zip(times, times[1:])]
    assert [tuple(r)[2:] for r in hourly_staffing(shifts_df(spark, rows)).collect()] == [(1, 1, Decimal("0.7500"))]
    assert hourly_staffing(shifts_df(spark, [])).count() == 0


def test_overlaps_across_midnight_count_once_and_shifts_are_shuffled_once(spark):
    late, early = dt.datetime(2025, 4, 1, 23, 30), dt.datetime(2025, 4, 2, 0, 15)
    rows = [(DAY, 1, "Ines", late, early, None, False, None)] * 3 + [(DAY, 1, "Ines", late, early + dt.timedelta(hours=1), None, False, None)]
    levels = hourly_staffing(shifts_df(spark, rows))
    assert {r.hour.hour: (r.staff, r.peak_staff, r.staff_hours) for r in levels.collect()} == {
        23: (1, 1, Decimal("0.5000")), 0: (1, 1, Decimal(1)), 1: (1, 1, Decimal("0.2500")),
    }
    assert levels._jdf.queryExecution().executedPlan().initialPlan().toString().count("Exchange hashpartitioning") == 1
