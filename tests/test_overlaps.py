"""The overlap sweep agrees with a pairwise brute force on random made-up shifts."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from poolwise.operators.diagnostics import overlapping_shifts
from tests.rows import shifts_df


def test_sweep_matches_pairs(spark):
    rng = random.Random(3)
    base = dt.datetime(2025, 4, 1, 8, 0)
    rows = []
    for i in range(300):
        name = f"E{rng.randint(0, 9)}" + (" " if rng.random() < 0.1 else "")
        day = dt.date(2025, 4, 1 + rng.randint(0, 2))
        start = base + dt.timedelta(minutes=15 * rng.randint(0, 40))
        end = start + dt.timedelta(minutes=15 * rng.randint(-2, 12))
        rows.append((day, 5, name, start, end, None, False, None))
        if rng.random() < 0.1:
            rows.append(rows[-1])
    got = Counter(tuple(r) for r in overlapping_shifts(shifts_df(spark, rows)).collect())

    considered = [(r[1], r[0], r[2].strip(), r[3], r[4]) for r in rows if r[4] > r[3]]
    by_day = {}
    for i, r in enumerate(considered):
        by_day.setdefault(r[:3], []).append((i, r[3], r[4]))
    expected = Counter()
    for key, shifts in by_day.items():
        hit = sum(1 for i, a, b in shifts if any(j != i and c < b and a < d for j, c, d in shifts))
        if hit:
            expected[(*key, hit, len(shifts))] += 1
    assert got == expected
