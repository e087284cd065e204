"""Plan shape: no Python evaluation, no pair products, and date filters prune partitions."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from poolwise import entrypoints
from poolwise.plans import jobs
from poolwise.plans.warehouse import Warehouse, shared_root
from tests.rows import shift, shifts_df

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "employee_payouts", "check_suite", "overlapping_shifts", "exact_remainder_payouts", "role_weighted_payouts",
    "csv_shifts", "grid_shifts", "grid_records", "top_earners_by_venue_month", "payout_corrections", "audit_with_payouts",
])
def test_no_python_or_pair_products(spark, small_folder, name):
    plan = _plan(getattr(entrypoints, name)(spark, small_folder))
    assert not [f for f in FORBIDDEN if f in plan], plan


def test_top_k_limits_before_the_shuffle(spark, small_folder):
    plan = _plan(entrypoints.top_earners_by_venue_month(spark, small_folder))
    assert "WindowGroupLimit" in plan


def test_payout_totals_are_not_a_window(spark, small_folder):
    plan = _plan(entrypoints.employee_payouts(spark, small_folder))
    assert "Window" not in plan


def test_date_filter_prunes_table_partitions(spark):
    wh = Warehouse.open(spark, shared_root(spark, "tests", uuid.uuid4().hex))
    wh.append("shift_entries", shifts_df(spark, [shift(f"2025-08-0{d}", "Ana", "10:00:00", 3) for d in range(1, 6)]))
    df = wh.table("shift_entries").where(F.col("shift_date") == dt.date(2025, 8, 3))
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(shift_date" in plan or "PartitionFilters: [(shift_date" in plan, plan
    assert df.count() == 1


def test_payouts_read_and_shuffle_the_shift_table_once(spark, small_folder):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(entrypoints.employee_payouts(spark, small_folder))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert "ReusedExchange" in plan
    assert plan.count("shift_entries.parquet") == 1, plan


def test_venue_filters_and_needed_columns_reach_the_export_scan(spark, small_folder):
    plan = _plan(entrypoints.csv_shifts(spark, small_folder).where("venue_id = 1001"))
    assert "EqualTo(venue_id,1001)" in plan, plan
    from poolwise.sources.exports import stated_dates
    from poolwise.sources.tables import Tables

    tables = Tables(spark, small_folder)
    plan = _plan(stated_dates(tables.shift_csv, tables.tip_csv))
    assert "ReadSchema: struct<shift_date:string,employee_name:string,clock_in:string>" in plan, plan


def test_rebuilding_the_mart_joins_each_table_with_the_load_log_once(spark, monkeypatch):
    wh = Warehouse.open(spark, shared_root(spark, "tests", uuid.uuid4().hex))
    plans = []
    monkeypatch.setattr(wh, "rebuild", lambda table, df: plans.append(_plan(df)))
    # Sort-merge joins, as large tables get them.
    large = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in large}
    for key, value in large.items():
        spark.conf.set(key, value)
    try:
        jobs.build_payout_mart(wh)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert plans[0].count("array_contains(_loads") == 2, plans[0]
