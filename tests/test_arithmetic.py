"""Exact arithmetic against Python's Decimal on many random and tie cases."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from poolwise.functions.arithmetic import audit_hours, pay_hours, prorate


def _half_away(x: Decimal, places: str) -> Decimal:
    return x.quantize(Decimal(places), rounding=ROUND_HALF_UP)


def test_prorate_matches_decimal(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(400):
        total = Decimal(rng.randint(1, 400000)) / 10000
        part = min(total, Decimal(rng.randint(1, 400000)) / 10000)
        amount = Decimal(rng.randint(-5_000_000, 50_000_000)) / 100
        rows.append((amount, part, total))
    rows += [(Decimal("1.00"), Decimal("1"), Decimal("8")), (Decimal("-0.05"), Decimal("1"), Decimal("2")),
             (Decimal("0.01"), Decimal("1"), Decimal("2")), (Decimal("100.00"), Decimal("1"), Decimal("3"))]
    schema = T.StructType([T.StructField("a", T.DecimalType(14, 2)), T.StructField("w", T.DecimalType(20, 4)),
                           T.StructField("t", T.DecimalType(20, 4))])
    got = spark.createDataFrame(rows, schema).select("a", "w", "t", prorate("a", "w", "t").alias("s")).collect()
    for r in got:
        assert r.s == _half_away(r.a * r.w / r.t, "0.01"), r


def test_hours_match_decimal(spark):
    rng = random.Random(11)
    start = dt.datetime(2025, 3, 8, 20, 0)
    rows = [(start, start + dt.timedelta(microseconds=rng.randint(-10 * 3600 * 10**6, 30 * 3600 * 10**6))) for _ in range(400)]
    # Exact ties: 18 seconds is 0.005 hours; 30 seconds is half a minute.
    rows += [(start, start + dt.timedelta(seconds=18)), (start, start - dt.timedelta(seconds=18)),
             (start, start + dt.timedelta(minutes=479, seconds=45))]
    schema = T.StructType([T.StructField("s", T.TimestampNTZType()), T.StructField("e", T.TimestampNTZType())])
    got = spark.createDataFrame(rows, schema).select("s", "e", pay_hours("s", "e").alias("pay"), audit_hours("s", "e").alias("audit")).collect()
    for r in got:
        micros = (r.e - r.s) // dt.timedelta(microseconds=1)
        minutes = abs(micros) // 60_000_000 * (1 if micros >= 0 else -1)
        assert r.pay == _half_away(Decimal(minutes) / 60, "0.01"), r
        assert r.audit == _half_away(Decimal(micros) / Decimal(3_600_000_000), "0.01"), r
